"""Laps at which a driver's pace shifted for good, found by the cheapest cut of a race into phases."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.common import laps_by_race, race_partitions
from paddock.operators.laps import neutralized_laps

SHORTEST_PHASE = 5
PHASE_COST = 3000  # milliseconds that a further phase must save
COLUMNS = "race_id long, driver_id long, phase int, first_lap double, last_lap double, laps long, median_ms double, shift_ms double"


def pace_changes(lap_times: DataFrame) -> DataFrame:
    """Each driver's race cut into phases of steady pace, neutralised laps left out.

    A phase costs what its laps differ from their median, in all, and ``PHASE_COST`` if it is not the
    first; no phase has fewer than ``SHORTEST_PHASE`` laps. The cheapest cut holds; among equals the one
    with the fewest phases, then with the earliest beginnings. One slow lap costs less than a phase of
    its own, so only lasting shifts show. ``shift_ms`` is the change of the median from the phase before.
    A race's laps are handled together; they are as many as its cars can drive. Neutralised laps are
    found in the same partitions, so the laps are shuffled once.
    """
    # The work is in the computing, so small tables are spread over a fixed number of partitions too.
    at_least = int(lap_times.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(at_least, race_partitions(lap_times))
    slow = neutralized_laps(lap_times, partitions=partitions).select("race_id", F.col("lap").alias("slow_lap"))
    # These few rows are moved once more, so that they are found before the phases: a task that did both
    # at a time would hold its laps twice.
    slow = slow.repartition("race_id", "slow_lap")
    laps = laps_by_race(lap_times, partitions).select("raceId", "driverId", "lap", "milliseconds")
    return laps.groupBy("raceId").cogroup(slow.groupBy("race_id")).applyInPandas(_phases_of_race, COLUMNS)


def _phases_of_race(race: pd.DataFrame, slow: pd.DataFrame) -> pd.DataFrame:
    found, names = [], [column.split()[0] for column in COLUMNS.split(", ")]
    race = race[~race["lap"].isin(slow["slow_lap"].dropna())].sort_values(["driverId", "lap"])
    if race.empty:
        return pd.DataFrame(columns=names)
    race_id, drivers, laps = race["raceId"].iloc[0], race["driverId"].to_numpy(), race["lap"].to_numpy()
    times = race["milliseconds"].to_numpy(dtype=np.int64)
    firsts = np.flatnonzero(np.append(True, drivers[1:] != drivers[:-1]))
    own_times = np.split(times, firsts[1:])
    for first, own, begins in zip(firsts, own_times, cheapest_cuts(own_times), strict=True):
        before = None
        for phase, (begin, end) in enumerate(zip(begins, [*begins[1:], len(own)], strict=True), 1):
            median = float(np.median(own[begin:end]))
            found.append((
                race_id, drivers[first], phase, laps[first + begin], laps[first + end - 1], end - begin, median,
                None if before is None else median - before,
            ))
            before = median
    return pd.DataFrame(found, columns=names)


def cheapest_cut(times: np.ndarray) -> list[int]:
    """Where the phases of one driver's laps begin."""
    return cheapest_cuts([times])[0]


def cheapest_cuts(drivers: list[np.ndarray]) -> list[list[int]]:
    """Where the phases begin, for each driver of a race, all worked out side by side from the last lap back."""
    n = max(map(len, drivers))
    times = np.zeros((n, len(drivers)), dtype=np.int32)  # every driver's last lap comes last
    for driver, own in enumerate(drivers):
        times[n - len(own):, driver] = own
    cost = _phase_costs(times)
    # From each lap on: the cost of the best cut, its number of phases, and where the next one begins.
    best, phases = np.zeros((2, n + 1, len(drivers)), dtype=np.int64)
    following = np.full((n + 1, len(drivers)), n)
    best[n] = -PHASE_COST
    for begin in range(n - SHORTEST_PHASE, -1, -1):
        ends = np.append(np.arange(begin + SHORTEST_PHASE, n - SHORTEST_PHASE + 1), n)
        costs = cost[begin, ends] + PHASE_COST + best[ends]
        best[begin] = costs.min(axis=0)
        fewest = np.where(costs == best[begin], phases[ends], n + 1)
        following[begin] = ends[fewest.argmin(axis=0)]
        phases[begin] = 1 + fewest.min(axis=0)
    found = []
    for after, own in zip(following.T.tolist(), drivers, strict=True):
        begins = [n - len(own)]
        while after[begins[-1]] < n:
            begins.append(after[begins[-1]])
        found.append([begin - begins[0] for begin in begins])
    return found


def _phase_costs(times: np.ndarray) -> np.ndarray:
    """What a phase from one lap up to before another costs each driver.

    All phases grow by a lap at a time. Their times stay sorted, and a further one adds its distance
    to the middle of those before it.
    """
    n, drivers = times.shape
    cost = np.zeros((n + 1, n + 1, drivers), dtype=np.int64)
    total, ordered = np.zeros((n, drivers), dtype=np.int64), times[None]
    for size in range(1, n):
        new = times[size:]
        total, ordered = total[:-1], ordered[:, :-1]
        middle = np.clip(new, ordered[(size - 1) // 2], ordered[size // 2])
        total = total + np.abs(new.astype(np.int64) - middle)
        longer = np.empty((size + 1, *new.shape), dtype=times.dtype)
        np.minimum(ordered, new, out=longer[:-1])
        longer[-1] = new
        np.maximum(longer[1:], ordered, out=longer[1:])
        ordered = longer
        begins = np.arange(n - size)
        cost[begins, begins + size + 1] = total
    return cost
