"""Lap and pit reports of one small race, with answers worked out by hand.

Driver 20 has no record of lap 3, both drivers are shown first on lap 5, and some rows occur twice.
"""

from __future__ import annotations

import pytest

from paddock.operators import laps, pits

LAPS = [
    (10, 1.0, 1, 100), (10, 2.0, 2, 90), (10, 3.0, 1, 95), (10, 4.0, 2, 200), (10, 5.0, 1, 92), (10, 2.0, 2, 90),
    (20, 1.0, 2, 110), (20, 2.0, 1, 85), (20, 4.0, 1, 91), (20, 5.0, 1, 90), (20, 2.0, 1, 85),
]
STOPS = [(1, 2.0, 20000.0), (2, 4.0, 30000.0), (1, 2.0, 20000.0)]


@pytest.fixture(scope="module")
def lap_times(spark):
    rows = [(1, driver, lap, place, "\\N", ms) for driver, lap, place, ms in LAPS]
    return spark.createDataFrame(rows, "raceId long, driverId long, lap double, position int, time string, milliseconds int")


@pytest.fixture(scope="module")
def pit_stops(spark):
    rows = [(1, 10, stop, lap, "\\N", "\\N", ms) for stop, lap, ms in STOPS]
    return spark.createDataFrame(
        rows, "raceId long, driverId long, stop int, lap double, time string, duration string, milliseconds double"
    )


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_leaders_and_places(lap_times):
    assert _rows(laps.lead_changes(lap_times)) == [(1, 5, 2, 3)]
    assert _rows(laps.overtakes_per_race(lap_times)) == [(1, 10, 2, 2), (1, 20, 1, 0)]
    assert _rows(laps.fastest_lap_per_race(lap_times)) == [(1, 20, 2.0, 85)]
    assert _rows(laps.lap_gaps(lap_times)) == [(1, 20, 3)]


def test_elapsed_times(lap_times):
    assert _rows(laps.gap_to_leader(lap_times)) == [
        (1, 10, 1.0, 100, 0), (1, 10, 2.0, 190, 0), (1, 10, 3.0, 285, 0), (1, 10, 4.0, 485, 199), (1, 10, 5.0, 577, 201),
        (1, 20, 1.0, 110, 10), (1, 20, 2.0, 195, 5), (1, 20, 4.0, 286, 0), (1, 20, 5.0, 376, 0),
    ]


def test_stops_and_stints(lap_times, pit_stops):
    assert _rows(pits.pit_stop_summary(pit_stops)) == [(1, 10, 2, 50000.0, 25000.0, 30000.0, 2.0)]
    assert _rows(laps.stints(lap_times, pit_stops)) == [
        (1, 10, 1, 1.0, 2.0, 2, 95.0), (1, 10, 2, 3.0, 4.0, 2, 147.5), (1, 10, 3, 5.0, 5.0, 1, 92.0),
        (1, 20, 1, 1.0, 5.0, 4, 94.0),
    ]
