"""Iterative ratings, models and sketches against brute-force computations in plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from paddock.operators import ratings, sketches
from paddock.sources.raw import RawArchive
from tests.compare import duck
from tests.conftest import data_root


def _roots() -> list[str]:
    roots = [f"{data_root()}/sf0.001"]
    if os.path.isdir(f"{data_root()}/odd"):
        roots.append(f"{data_root()}/odd")
    return roots


ROOTS = pytest.mark.parametrize("root", _roots(), ids=os.path.basename)


def _unique_results(root: str):
    return duck(root).execute(
        "SELECT DISTINCT resultId, raceId, driverId, constructorId, positionOrder FROM results"
    ).fetchall()


@ROOTS
def test_teammate_components_match_union_find(spark, root):
    rows = duck(root).execute(
        "SELECT DISTINCT driverId, raceId, constructorId FROM results WHERE driverId IS NOT NULL"
    ).fetchall()
    parent = {d: d for d, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    cars = defaultdict(list)
    for d, race, team in rows:
        cars[(race, team)].append(d)
    for members in cars.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for d in parent:
        groups[find(d)].append(d)
    want = {d: (min(g), len(g)) for g in groups.values() for d in g}
    got = {
        r.driver_id: (r.component_id, r.component_size)
        for r in ratings.teammate_components(RawArchive(spark, root).results).collect()
    }
    assert got == want


def _dense_pagerank(rows, damping=0.85):
    order = {}
    for _, race, driver, _, pos in rows:
        if driver is None or pos is None:
            continue
        key = (race, driver)
        order[key] = min(order.get(key, pos), pos)
    drivers = sorted({d for _, d in order})
    index = {d: i for i, d in enumerate(drivers)}
    n = len(drivers)
    weight = np.zeros((n, n))
    by_race = defaultdict(list)
    for (race, d), o in order.items():
        by_race[race].append((d, o))
    for members in by_race.values():
        for u, ou in members:
            for v, ov in members:
                if ou > ov:
                    weight[index[u], index[v]] += 1
    out = weight.sum(axis=1)
    transition = np.zeros((n, n))
    for u in range(n):
        if out[u] > 0:
            transition[:, u] = weight[u] / out[u]
        else:
            transition[:, u] = 1.0 / n
    score = np.linalg.solve(np.eye(n) - damping * transition, np.full(n, (1 - damping) / n))
    return dict(zip(drivers, score))


@ROOTS
def test_pagerank_matches_dense_solve(spark, root):
    want = _dense_pagerank(_unique_results(root))
    got = {r.driver_id: r.score for r in ratings.head_to_head_pagerank(RawArchive(spark, root).results).collect()}
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for d, s in want.items():
        assert got[d] == pytest.approx(s, rel=1e-7, abs=1e-11)


def _plain_elo(root):
    rows = duck(root).execute(
        """SELECT r.raceId, ra.date, r.driverId, min(r.positionOrder)
           FROM (SELECT DISTINCT * FROM results) r JOIN races ra ON r.raceId = ra.raceId
           WHERE r.driverId IS NOT NULL AND ra.date IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    races = defaultdict(list)
    for race, date, driver, order in rows:
        races[(date, race)].append((driver, order))
    rating, count = defaultdict(lambda: 1500.0), defaultdict(int)
    for key in sorted(races):
        field = races[key]
        n = len(field)
        before = {d: rating[d] for d, _ in field}
        for d, o in field:
            count[d] += 1
            if n < 2:
                continue
            total = 0.0
            for e, p in field:
                if e == d:
                    continue
                s = 1.0 if o < p else 0.5 if o == p else 0.0
                total += s - 1.0 / (1.0 + 10 ** ((before[e] - before[d]) / 400.0))
            rating[d] = before[d] + 32.0 / (n - 1) * total
    return {d: (rating[d], count[d]) for d in count}


@ROOTS
def test_elo_matches_plain_loop(spark, root):
    want = _plain_elo(root)
    a = RawArchive(spark, root)
    got = {r.driver_id: (r.rating, r.races) for r in ratings.driver_elo_ratings(a.results, a.races).collect()}
    assert set(got) == set(want)
    for d, (rating, races) in want.items():
        assert got[d][1] == races
        assert got[d][0] == pytest.approx(rating, rel=1e-9)


@ROOTS
def test_approximate_distinct_within_five_percent(spark, root):
    a = RawArchive(spark, root)
    exact = dict(
        duck(root).execute(
            """SELECT ra.year, count(DISTINCT r.driverId) FROM results r
               JOIN races ra ON r.raceId = ra.raceId WHERE r.driverId IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    got = sketches.approx_distinct_drivers_per_season(a.results, a.races).collect()
    assert {r.race_year for r in got} == set(exact)
    for r in got:
        assert abs(r.approx_drivers - exact[r.race_year]) <= 0.05 * exact[r.race_year]


@ROOTS
def test_approximate_quantiles_within_rank_error(spark, root):
    a = RawArchive(spark, root)
    values = defaultdict(list)
    for circuit, ms in duck(root).execute(
        """SELECT ra.circuitId, l.milliseconds FROM lap_times l JOIN races ra ON l.raceId = ra.raceId
           WHERE ra.circuitId IS NOT NULL"""
    ).fetchall():
        values[circuit].append(ms)
    got = sketches.approx_lap_time_quantiles(a.lap_times, a.races).collect()
    assert {r.circuit_id for r in got} == set(values)
    for r in got:
        sorted_ms = sorted(values[r.circuit_id])
        n = len(sorted_ms)
        assert r.laps == n and r.p10 <= r.p50 <= r.p90
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            exact = int(np.ceil(q * n))
            lo = np.searchsorted(sorted_ms, v, side="left") + 1
            hi = np.searchsorted(sorted_ms, v, side="right")
            assert v in sorted_ms
            assert lo - 0.01 * n <= exact <= hi + 0.01 * n
