"""Team-mate distances, undercuts, decided titles, remembered states and live stints.

Expected answers come from plain Python over small random archives that the tests build.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from paddock.operators import laps, pits, ratings
from paddock.sources.history import as_of, changes_between, record_load
from paddock.sources.keyed import read_keyed_table
from paddock.streaming import live
from tests.compare import assert_same, duck, rows_of_spark

RESULTS = "resultId long, raceId long, driverId long, constructorId long, points double"
LAPS = "raceId long, driverId long, lap double, position int, milliseconds int"
STOPS = "raceId long, driverId long, stop int, lap double"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


# ---------------------------------------------------------------- team-mate distances


def _chains(seats: set[tuple], champion: int) -> list[tuple]:
    cars = defaultdict(set)
    for race, driver, team in seats:
        cars[race, team].add(driver)
    mates = defaultdict(set)
    for drivers in cars.values():
        for driver in drivers:
            mates[driver] |= drivers - {driver}
    distance = {champion: 0} if champion in mates else {}
    level = list(distance)
    while level:
        level = sorted({m for d in level for m in mates[d]} - distance.keys())
        distance |= {d: max(distance.values()) + 1 for d in level}
    return sorted(
        ((d, distance.get(d), min((m for m in mates[d] if distance.get(d) and distance.get(m) == distance[d] - 1), default=None))
         for d in mates), key=repr,
    )


@pytest.mark.parametrize("champion", [1, 999])
def test_chains_of_team_mates(spark, champion):
    rng = random.Random(41)
    # Neighbours by number share cars, so chains are long; drivers from 60 on are apart.
    seats = {(rng.randrange(90), rng.choice([d, d + 1, d + 2]), 5) for d in range(1, 40) for _ in range(2)}
    seats = {(race * 100 + driver // 3, driver, team) for race, driver, team in seats}
    seats |= {(9999, 60, 1), (9999, 61, 1), (9998, 1, 7), (9998, 2, 8)}
    rows = [(i, *seat, 1.0) for i, seat in enumerate(sorted(seats) * 2)] + [(5000, 9999, None, 1, 0.0)]
    found = ratings.driver_distance(spark.createDataFrame(rows, RESULTS), champion)
    assert _rows(found) == _chains(seats, champion)


# ---------------------------------------------------------------- undercuts


def test_undercuts_in_a_small_race(spark):
    # Driver 2 stops on lap 3 behind driver 1, who answers on lap 5 and is passed; driver 3 stops on
    # lap 4 behind driver 1 too, because 2 and 3 share a place; driver 4 never has anyone one place ahead.
    places = {1: [1, 1, 1, 1, 1, 3, 3], 2: [2, 2, 3, 3, 2, 1, 1], 3: [3, 3, 2, 2, 3, 2, None], 4: [9, 9, 9, 9, 9, 9, 9]}
    lap_times = [(7, driver, float(i + 1), place, 90_000) for driver, own in places.items() for i, place in enumerate(own)]
    stops = [(7, 2, 1, 3.0), (7, 2, 2, 3.0), (7, 3, 1, 4.0), (7, 1, 1, 5.0), (7, 4, 1, 2.0), (7, 1, 2, 7.0)]
    found = pits.undercut_attempts(spark.createDataFrame(lap_times * 2, LAPS), spark.createDataFrame(stops * 2, STOPS))
    assert _rows(found) == [(7, 2, 3.0, 1, 5.0, True), (7, 3, 4.0, 1, 5.0, True)]
    ended = [row for row in lap_times if row[2] < 6]
    found = pits.undercut_attempts(spark.createDataFrame(ended, LAPS), spark.createDataFrame(stops, STOPS))
    assert [row[5] for row in _rows(found)] == [None, None]


# ---------------------------------------------------------------- decided titles


def _decided(season: list[dict], most: float) -> tuple:
    """``season`` holds each race's points by driver, in order."""
    drivers = {d for race in season for d in race}
    after = []
    for n in range(len(season)):
        after.append({d: sum(race.get(d, 0) for race in season[:n + 1]) for d in drivers})
    top = [d for d in drivers if after[-1][d] == max(after[-1].values())]
    if len(top) > 1:
        return None, None, None
    first = len(season)
    for n in reversed(range(len(season))):
        if any(after[n][top[0]] - after[n][d] <= most * (len(season) - 1 - n) for d in drivers - {top[0]}):
            break
        first = n
    return top[0], first, len(season) - 1 - first


# ---------------------------------------------------------------- states of a table


def test_every_state_stays_readable(spark, scratch_dir):
    path, rng, state, states = f"{scratch_dir}/history", random.Random(43), {}, []
    for load in range(1, 6):
        rows = {rng.randrange(30): rng.choice([None, 1.0, 2.0]) for _ in range(12)}
        gone = {rng.randrange(30) for _ in range(6)} if load > 1 else set()
        for _ in range(2):  # repeating the latest load changes nothing
            record_load(
                spark.createDataFrame(list(rows.items()), "id long, points double"), path, "id", load,
                spark.createDataFrame([(i,) for i in gone], "id long") if gone else None,
            )
        state = {k: v for k, v in state.items() if k not in gone} | rows
        states.append(state)
    for load, expected in enumerate(states, 1):
        assert dict(map(tuple, as_of(spark, path, "id", load).collect())) == expected
    with pytest.raises(ValueError, match="closed"):
        record_load(spark.createDataFrame([(1, 1.0)], "id long, points double"), path, "id", 2)
    before, after = states[1], states[4]
    expected = [
        (i, "added" if i not in before else "removed" if i not in after else "changed", before.get(i), after.get(i))
        for i in before.keys() | after.keys() if (i in before) != (i in after) or before[i] != after[i]
    ]
    found = changes_between(as_of(spark, path, "id", 2), as_of(spark, path, "id", 5), "id", "points")
    assert _rows(found) == sorted(expected, key=repr)


# ---------------------------------------------------------------- live stints


def test_live_stints_are_corrected_and_survive_a_restart(spark, sf_small, scratch_dir):
    run = f"{scratch_dir}/live-stints"
    parts = {"lap_times": 3, "pit_stops": 2}
    files = {name: spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(n, "driverId").toArrow() for name, n in parts.items()}

    def deliver(name: str, part: int) -> None:
        table, n = files[name], parts[name]
        size = -(-len(table) // n)
        os.makedirs(f"{run}/{name}", exist_ok=True)
        pq.write_table(table.slice(part * size, size), f"{run}/{name}/{part}.parquet")

    def go_on(first: bool) -> None:
        feeds = live.lap_stream(spark, f"{run}/lap_times", 1), live.pit_stream(spark, f"{run}/pit_stops", 1)
        live.stints_sink(*feeds, run, f"{run}/checkpoint", new_sink=first).awaitTermination()

    deliver("lap_times", 0), deliver("pit_stops", 1)
    go_on(first=True)
    early = read_keyed_table(spark, f"{run}/stints", live.STINT_KEY)
    seen = [spark.read.parquet(f"{run}/{name}") for name in parts]
    assert rows_of_spark(early) == rows_of_spark(laps.stints(*seen))
    deliver("lap_times", 1), deliver("lap_times", 2), deliver("pit_stops", 0)
    go_on(first=False)
    assert_same(read_keyed_table(spark, f"{run}/stints", live.STINT_KEY), duck(sf_small), laps.STINTS_SQL)
