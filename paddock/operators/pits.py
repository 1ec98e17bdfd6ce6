"""Pit stops: per-driver summaries, pit-crew speed, what strategies brought, and undercuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import whole_number
from paddock.operators.common import race_partitions, unique_pit_stops, unique_results

# Stops this long or longer happened during a race suspension, not a normal service.
SUSPENSION_MS = 60000


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Per race and driver: stops, total, mean and longest stop time, and first stop lap."""
    return unique_pit_stops(pit_stops).groupBy(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")
    ).agg(
        F.countDistinct("stop").alias("stops"),
        F.sum("milliseconds").alias("total_ms"),
        F.avg("milliseconds").alias("mean_ms"),
        F.max("milliseconds").alias("longest_ms"),
        F.min("lap").alias("first_stop_lap"),
    )


def pit_crew_performance(pit_stops: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Pit crew speed per season and team: stops, exact median and best stop time.

    Stops during a suspension are left out. A stop belongs to the team of each results row of
    the same race and driver, and to that race's season; unmatched stops are dropped.
    """
    stops = unique_pit_stops(pit_stops).where(F.col("milliseconds") < SUSPENSION_MS)
    cars = unique_results(results).select("raceId", "driverId", "constructorId")
    season = races.select("raceId", F.col("year").alias("race_year"))
    return (
        stops.join(cars, ["raceId", "driverId"], "inner")
        .join(season, "raceId", "inner")
        .groupBy("race_year", F.col("constructorId").alias("constructor_id"))
        .agg(
            F.count(F.lit(1)).alias("stops"),
            F.median("milliseconds").alias("median_ms"),
            F.min("milliseconds").alias("best_ms"),
        )
    )


def stop_strategy_outcomes(results: DataFrame, races: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """What each number of pit stops has brought at each circuit.

    Counts the classified finishers of races with recorded stops: how many there were, how many
    won, their mean finish and the mean of places gained from the grid (pit-lane starters left
    out of that mean). A finisher without a recorded stop made none.
    """
    made = pit_stops.groupBy("raceId", "driverId").agg(F.countDistinct("stop").alias("stops"))
    recorded = pit_stops.select("raceId").distinct()
    venue = races.where(F.col("circuitId").isNotNull()).select("raceId", "circuitId")
    finishers = (
        unique_results(results)
        .withColumn("finish", whole_number("position"))
        .where(F.col("driverId").isNotNull() & F.col("finish").isNotNull())
        .join(venue.join(recorded, "raceId", "left_semi"), "raceId")
        .join(made, ["raceId", "driverId"], "left")
    )
    return finishers.groupBy(
        F.col("circuitId").alias("circuit_id"), F.coalesce("stops", F.lit(0)).alias("stops")
    ).agg(
        F.count(F.lit(1)).alias("finishers"),
        F.count_if(F.col("finish") == 1).alias("wins"),
        F.avg("finish").alias("mean_finish"),
        F.avg(F.when(F.col("grid") >= 1, F.col("grid") - F.col("finish"))).alias("mean_gained"),
    )


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

PIT_STOP_SUMMARY_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT stop) AS stops,
       sum(milliseconds) AS total_ms, avg(milliseconds) AS mean_ms,
       max(milliseconds) AS longest_ms, min(lap) AS first_stop_lap
FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY ALL
"""

PIT_CREW_PERFORMANCE_SQL = """
SELECT ra.year AS race_year, r.constructorId AS constructor_id, count(*) AS stops,
       CAST(median(p.milliseconds) AS DOUBLE) AS median_ms, min(p.milliseconds) AS best_ms
FROM (SELECT DISTINCT * FROM pit_stops) p
JOIN (SELECT DISTINCT * FROM results) r ON p.raceId = r.raceId AND p.driverId = r.driverId
JOIN races ra ON p.raceId = ra.raceId
WHERE p.milliseconds < 60000
GROUP BY ALL
"""

STOP_STRATEGY_OUTCOMES_SQL = """
WITH finish AS (
    SELECT DISTINCT re.resultId, re.raceId, re.driverId, re.grid, ra.circuitId,
           CAST(trim(re.position) AS INTEGER) AS finish
    FROM results re JOIN races ra ON re.raceId = ra.raceId
    WHERE re.driverId IS NOT NULL AND ra.circuitId IS NOT NULL AND regexp_full_match(trim(re.position), '[0-9]+')
      AND re.raceId IN (SELECT raceId FROM pit_stops)
), made AS (SELECT raceId, driverId, count(DISTINCT stop) AS stops FROM pit_stops GROUP BY ALL)
SELECT circuitId AS circuit_id, coalesce(stops, 0) AS stops, count(*) AS finishers,
       count(*) FILTER (finish = 1) AS wins, avg(finish) AS mean_finish,
       avg(grid - finish) FILTER (grid >= 1) AS mean_gained
FROM finish LEFT JOIN made USING (raceId, driverId) GROUP BY ALL
"""


def undercut_attempts(lap_times: DataFrame, pit_stops: DataFrame, within: int = 3) -> DataFrame:
    """Stops made one to ``within`` laps before the car directly ahead stopped, and their outcome.

    The rival of a driver who stops on lap L is whoever is exactly one place ahead on lap L - 1; it is
    an attempt if the rival's first stop from L on comes on one of the ``within`` laps after L.
    ``won`` tells whether the driver is ahead on the lap after the rival's stop (NULL if either has no
    position there). Several stops on a lap count once.

    Laps and stops are shuffled together once, by race. Every lap then looks along its driver's own
    race for the next stop and the positions after it, and along its lap for the car ahead, so nothing
    is joined and no group is larger than a race.
    """
    lap = F.col("lap")
    rows = (
        lap_times.select("raceId", "driverId", "lap", "position", F.lit(False).alias("is_stop"))
        .unionByName(pit_stops.select("raceId", "driverId", "lap", F.lit(None).cast("int").alias("position"),
                                      F.lit(True).alias("is_stop")))
        .repartition(race_partitions(lap_times, pit_stops), "raceId")
        .dropDuplicates(["raceId", "driverId", "lap", "is_stop"])
    )
    own_race = Window.partitionBy("raceId", "driverId").orderBy("lap")
    later = own_race.rangeBetween(1, Window.unboundedFollowing)
    # The lap after the rival's stop comes three laps after L - 1 at the earliest.
    after = F.array(*[F.max("position").over(own_race.rangeBetween(n, n)) for n in range(3, within + 3)])
    ahead = Window.partitionBy("raceId", "lap").orderBy("position").rangeBetween(-1, -1)
    laps = (
        rows.withColumn("next_stop", F.min(F.when(F.col("is_stop"), lap)).over(later)).withColumn("after", after)
        .where(~F.col("is_stop") & F.col("position").isNotNull())
        .withColumn("rivals", F.collect_list(F.struct("driverId", "next_stop", "after")).over(ahead))
        .where(F.col("next_stop") == lap + 1)
        .select("raceId", "driverId", F.col("next_stop").alias("lap"), "after", F.explode("rivals").alias("rival"))
    )
    laps_later = (F.col("rival.next_stop") - lap).cast("int")
    return laps.where(laps_later.between(1, within)).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
        F.col("rival.driverId").alias("rival_id"), F.col("rival.next_stop").alias("rival_lap"),
        (F.get("after", laps_later - 1) < F.get("rival.after", laps_later - 1)).alias("won"),
    )


UNDERCUT_ATTEMPTS_SQL = """
WITH laps AS (SELECT DISTINCT raceId, driverId, lap, position FROM lap_times),
stops AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
duels AS (
  SELECT s.raceId, s.driverId, s.lap, r.driverId AS rival_id,
         (SELECT min(n.lap) FROM stops n
          WHERE n.raceId = s.raceId AND n.driverId = r.driverId AND n.lap >= s.lap) AS rival_lap
  FROM stops s
  JOIN laps d ON d.raceId = s.raceId AND d.driverId = s.driverId AND d.lap = s.lap - 1
  JOIN laps r ON r.raceId = s.raceId AND r.lap = s.lap - 1 AND r.position = d.position - 1)
SELECT u.raceId AS race_id, u.driverId AS driver_id, u.lap, u.rival_id, u.rival_lap,
       a.position < b.position AS won
FROM duels u
LEFT JOIN laps a ON a.raceId = u.raceId AND a.driverId = u.driverId AND a.lap = u.rival_lap + 1
LEFT JOIN laps b ON b.raceId = u.raceId AND b.driverId = u.rival_id AND b.lap = u.rival_lap + 1
WHERE u.rival_lap - u.lap BETWEEN 1 AND 3
"""
