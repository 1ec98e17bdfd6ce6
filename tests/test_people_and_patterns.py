"""Matching driver records, pace phases, chance ranges, season summaries and stint patterns, each
against a plain and complete computation over small tables."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from paddock.operators import laps, phases, sketches, strategies
from paddock.operators.identities import driver_matches
from paddock.operators.intervals import era_report_intervals
from paddock.operators.presentation import ERAS
from paddock.plans import jobs
from paddock.sources.raw import RawArchive

DRIVERS = "driverId long, name struct<forename: string, surname: string>, dob string"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


# ---------------------------------------------------------------- one person, several records


def _one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _people(rows: list[tuple]) -> list[tuple]:
    plain = []
    for driver, name, dob in rows:
        if name and None not in name:
            text = unicodedata.normalize("NFD", " ".join(name).lower())
            text = "".join(c for c in text if not unicodedata.combining(c)).strip(" ")
            plain.append((driver, text, dob if dob and dob[0].isdigit() and dob != "1980-02-31" else None))
    group = {driver: driver for driver, _, _ in plain}
    for (a, name_a, dob_a), (b, name_b, dob_b) in combinations(plain, 2):
        if (dob_a == dob_b or not (dob_a and dob_b)) and _one_apart(name_a, name_b):
            low, high = sorted((group[a], group[b]))
            group = {driver: low if g == high else g for driver, g in group.items()}
    size, dates = Counter(group.values()), defaultdict(set)
    for driver, _, dob in plain:
        dates[group[driver]] |= {dob} - {None}
    return sorted(((d, g, size[g], len(dates[g]) > 1) for d, g in group.items() if size[g] > 1), key=repr)


def test_records_of_one_person(spark):
    rng = random.Random(51)
    names = [("José", "Álvarez"), ("Jose", "Alvarez "), ("JOSE", "Alvare"), ("José", "Alvar"), ("Li", "Wu"), ("Li", "W"), ("L", "Wu"),
             ("", "Li"), ("Anna", None), None, ("Ann", "Lee"), ("Ann", "Leigh"), ("Anne", "Lee")]
    dates = ["1980-01-02", "1980-01-02", "1981-05-06", "\\N", None, "1980-02-31", "1990-01-01"]
    for _ in range(4):
        rows = [(rng.randrange(-40, 40), rng.choice(names), rng.choice(dates)) for _ in range(45)]
        assert _rows(driver_matches(spark.createDataFrame(rows, DRIVERS))) == _people(rows)


# ---------------------------------------------------------------- phases of steady pace


def _cuts(n: int, begin: int = 0):
    yield [begin]
    for following in range(begin + 5, n - 4):
        yield from ([begin, *rest] for rest in _cuts(n, following))


@pytest.mark.parametrize("spread", [1, 3000, 20_000])
def test_the_cheapest_cut(spread):
    rng = np.random.default_rng(52)
    for n in (1, 4, 9, 10, 11, 17, 24):
        for _ in range(15):
            times = rng.integers(0, 4, n) * spread + np.repeat(rng.integers(0, 3, -(-n // 6)), 6)[:n] * 2000

            def cost(begins, times=times):
                parts = np.split(times, begins[1:])
                return sum(np.abs(p - np.median(p)).sum() for p in parts) + 3000 * (len(begins) - 1), len(begins), begins

            assert phases.cheapest_cut(times) == min(map(cost, _cuts(n)))[2]


def test_drivers_of_a_race_are_cut_as_if_alone():
    chance = np.random.default_rng(5)
    drivers = [90_000 + chance.integers(0, 4_000, n) + 3_000 * (np.arange(n) > n // 2) for n in (1, 4, 9, 10, 23, 60)]
    cuts = phases.cheapest_cuts(drivers)
    assert cuts == [phases.cheapest_cut(times) for times in drivers]
    assert [len(cut) > 1 for cut in cuts[:3]] == [False] * 3 and len(cuts[-1]) > 1


def test_phases_leave_out_neutralised_laps(spark):
    times = [90_000] * 4 + [99_000] + [90_000] * 3 + [180_000] * 2 + [90_000] * 3 + [93_000] * 7
    rows = [(1, d, float(lap + 1), 1, ms + d) for d in (3, 4) for lap, ms in enumerate(times)] * 2
    rows.append((2, 3, 1.0, 1, 80_000))
    found = phases.pace_changes(spark.createDataFrame(rows, "raceId long, driverId long, lap double, position int, milliseconds int"))
    assert _rows(found) == [
        *[row for d in (3, 4) for row in ((1, d, 1, 1.0, 13.0, 11, 90_000.0 + d, None), (1, d, 2, 14.0, 20.0, 7, 93_000.0 + d, 3000.0))],
        (2, 3, 1, 1.0, 1.0, 1, 80_000.0, None),
    ]


def test_phases_of_odd_races(spark):
    unknown = [(None, 3, lap, 1, ms) for lap, ms in ((1.0, 90_000), (2.0, 90_000), (3.0, 180_000))]
    unnumbered = [(1, 3, lap, 1, ms) for lap, ms in ((1.0, 90_000), (2.0, 90_000), (3.0, 180_000), (None, 180_000))]
    all_slow = [(2, 3, float(lap), 1, -10) for lap in range(3)]  # made up: each lap exceeds 1.25 times the median
    laps = spark.createDataFrame(
        unknown + unnumbered + all_slow, "raceId long, driverId long, lap double, position int, milliseconds int")
    assert {(r.race_id, r.laps, r.median_ms) for r in phases.pace_changes(laps).collect()} == {
        (None, 3, 90_000.0),  # laps of no known race are never neutralised
        (1, 3, 90_000.0),  # nor is a lap without a number left out
    }


# ---------------------------------------------------------------- ranges of chance


def test_ranges_hold_95_percent_of_redrawn_means(spark):
    rng = np.random.default_rng(53)
    own = {"steady": [4.5] * 60, "mixed": rng.choice([0.0, 1, 2, 25], 80).tolist(), "rare": [0.0] * 59 + [10.0],
           "silent": [None] * 55, None: [1.0, 3.0] * 30 + [None] * 9, "few": [1.0] * 49}
    rows = [(2014, name, "a team", points) for name, all_points in own.items() for points in all_points] + [(1990, "old", "a team", 1.0)] * 60
    table = spark.createDataFrame(rows, "race_year int, driver_name string, team string, points double").repartition(3)
    found = {(r.report, r.name): tuple(r)[2:] for r in era_report_intervals(table).collect()}
    assert found == {(r.report, r.name): tuple(r)[2:] for r in era_report_intervals(table.coalesce(1)).collect()}
    assert len(found) == 2 * 5 + 2
    for report in (report for report, (key, *_) in ERAS.items() if key == "driver_name"):
        assert found[report, "steady"] == (4.5, 4.5, 4.5) and found[report, "silent"] == (None, None, None)
        for name in ("mixed", "rare", None):
            points = [p for p in own[name] if p is not None]
            average, low, high = found[report, name]
            assert average == pytest.approx(np.mean(points))
            means = rng.choice(points, (100_000, len(points))).mean(axis=1)
            off = 1e-9
            assert (means < low - off).mean() <= 0.035 and (means <= low + off).mean() >= 0.015
            assert (means < high - off).mean() <= 0.985 and (means <= high + off).mean() >= 0.965


# ---------------------------------------------------------------- summaries of seasons


def test_ranges_of_seasons_from_summaries(spark, sf_small):
    season = {r.raceId: r.year for r in RawArchive(spark, sf_small).races.collect()}
    driven = defaultdict(list)
    for r in RawArchive(spark, sf_small).lap_times.collect():
        if r.raceId in season:
            driven[season[r.raceId]].append((r.driverId, r.milliseconds))
    found = jobs.season_sketches(spark, sf_small).collect()
    assert {(r.first_year, r.last_year) for r in found} == {(a, b) for a in driven for b in driven if a <= b}
    for r in found:
        rows = [row for year, own in driven.items() if r.first_year <= year <= r.last_year for row in own]
        drivers, times = len({d for d, _ in rows}), np.array([ms for _, ms in rows])
        assert r.laps == len(rows) and abs(r.approx_drivers - drivers) <= 0.05 * drivers
        assert r.p10 <= r.p50 <= r.p90
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert value in times
            assert (times < value).sum() < (q + 0.01) * len(rows) and (times <= value).sum() >= (q - 0.01) * len(rows)


def test_a_summary_does_not_grow_with_its_season(spark):
    races = spark.createDataFrame([(1, 2000), (2, 2001)], "raceId long, year int")
    many = spark.range(2_000_000).selectExpr("1 + int(id < 100000) as raceId", "id % 50000 as driverId", "int(pmod(hash(id), 90000)) as milliseconds")
    sizes = sketches.season_summaries(many, races).selectExpr("length(drivers) + length(times) as size", "laps").orderBy("laps").collect()
    assert sizes[1].laps == 19 * sizes[0].laps and sizes[1].size < 1.5 * sizes[0].size < 100_000


# ---------------------------------------------------------------- stint patterns


def test_patterns_of_podium_stints(spark, sf_small):
    raw = RawArchive(spark, sf_small)
    podiums = {(r.raceId, r.driverId) for r in raw.results.where("trim(position) rlike '^0*[123]$'").collect()}
    stopped = {r.raceId for r in raw.pit_stops.collect()}
    own = defaultdict(list)
    for r in laps.stints(raw.lap_times, raw.pit_stops).orderBy("stint").collect():
        if (r.race_id, r.driver_id) in podiums and r.race_id in stopped:
            own[r.race_id, r.driver_id].append(r.laps)
    found = Counter()
    for lengths in own.values():
        words = [("short", "medium", "long")[(4 * n >= sum(lengths)) + (2 * n >= sum(lengths))] for n in lengths]
        found.update({pattern for size in range(1, len(words) + 1) for pattern in combinations(words, size)})
    for percent in (5, 30):
        expected = {pattern: n for pattern, n in found.items() if 100 * n >= percent * len(own)}
        rows = strategies.strategy_patterns(raw.results, raw.lap_times, raw.pit_stops, percent).collect()
        assert {tuple(r.pattern): r.podiums for r in rows} == expected and len(rows) == len(expected)
        assert all(r.share == pytest.approx(r.podiums / len(own)) for r in rows)


def test_no_podiums_no_patterns(spark, sf_small):
    raw = RawArchive(spark, sf_small)
    assert strategies.strategy_patterns(raw.results.limit(0), raw.lap_times, raw.pit_stops).count() == 0
