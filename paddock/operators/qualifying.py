"""Qualifying: best session times, gaps to pole and pole-to-win conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import lap_time_ms, whole_number
from paddock.operators.common import unique_qualifying, unique_results
from paddock.operators.presentation import sql_whole_number


def qualifying_best_times(qualifying: DataFrame) -> DataFrame:
    """Each entry's best session time in milliseconds and the session that set it.

    Only ``m:ss.SSS`` times count; on a tie the later session is named.
    """
    q = unique_qualifying(qualifying).select(
        "qualifyId", "raceId", "driverId",
        *[lap_time_ms(s).alias(f"{s}_ms") for s in ("q1", "q2", "q3")],
    )
    best = F.least("q1_ms", "q2_ms", "q3_ms")
    session = (
        F.when(F.col("q3_ms") == best, "q3")
        .when(F.col("q2_ms") == best, "q2")
        .when(F.col("q1_ms") == best, "q1")
    )
    return q.select(
        F.col("qualifyId").alias("qualifying_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        best.alias("best_ms"),
        session.alias("best_session"),
    )


def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Each timed entry's gap to the fastest time of its race, in milliseconds and percent."""
    timed = qualifying_best_times(qualifying).where(F.col("best_ms").isNotNull())
    pole = F.min("best_ms").over(Window.partitionBy("race_id"))
    return timed.withColumn("pole_ms", pole).select(
        "qualifying_id",
        "race_id",
        "driver_id",
        "best_ms",
        "pole_ms",
        (F.col("best_ms") - F.col("pole_ms")).alias("gap_ms"),
        (F.lit(100.0) * (F.col("best_ms") - F.col("pole_ms")) / F.col("pole_ms")).alias("gap_pct"),
    )


def pole_to_win_conversion(qualifying: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season: races with a pole sitter, and how many a pole sitter went on to win."""
    poles = (
        qualifying.where(F.col("position") == 1)
        .select("raceId", "driverId")
        .distinct()
        .join(races.select("raceId", "year"), "raceId", "inner")
    )
    winners = (
        unique_results(results)
        .where(whole_number("position") == 1)
        .select("raceId", "driverId", F.lit(True).alias("won"))
        .distinct()
    )
    per_race = (
        poles.join(winners, ["raceId", "driverId"], "left")
        .groupBy("raceId", "year")
        .agg(F.max(F.coalesce("won", F.lit(False))).alias("converted"))
    )
    return per_race.groupBy(F.col("year").alias("race_year")).agg(
        F.count(F.lit(1)).alias("poles"),
        F.count_if("converted").alias("pole_wins"),
    ).withColumn("conversion", F.col("pole_wins") / F.col("poles"))


# ---------------------------------------------------------------- expected results as SQL (DuckDB)


def _sql_ms(c: str) -> str:
    pattern = "'^([0-9]+):([0-9]{2})\\.([0-9]{3})$'"
    return (
        f"CASE WHEN regexp_matches({c}, {pattern}) THEN "
        f"CAST(regexp_extract({c}, {pattern}, 1) AS INTEGER) * 60000 + "
        f"CAST(regexp_extract({c}, {pattern}, 2) AS INTEGER) * 1000 + "
        f"CAST(regexp_extract({c}, {pattern}, 3) AS INTEGER) END"
    )


QUALIFYING_BEST_TIMES_SQL = f"""
WITH t AS (
  SELECT qualifyId, raceId, driverId, {_sql_ms('q1')} AS a, {_sql_ms('q2')} AS b,
         {_sql_ms('q3')} AS c
  FROM (SELECT DISTINCT * FROM qualifying))
SELECT qualifyId AS qualifying_id, raceId AS race_id, driverId AS driver_id,
       least(a, b, c) AS best_ms,
       CASE WHEN c = least(a, b, c) THEN 'q3' WHEN b = least(a, b, c) THEN 'q2'
            WHEN a = least(a, b, c) THEN 'q1' END AS best_session
FROM t
"""

QUALIFYING_GAP_TO_POLE_SQL = f"""
WITH b AS (SELECT * FROM ({QUALIFYING_BEST_TIMES_SQL}) WHERE best_ms IS NOT NULL),
p AS (SELECT *, min(best_ms) OVER (PARTITION BY race_id) AS pole_ms FROM b)
SELECT qualifying_id, race_id, driver_id, best_ms, pole_ms, best_ms - pole_ms AS gap_ms,
       100.0 * (best_ms - pole_ms) / pole_ms AS gap_pct
FROM p
"""

POLE_TO_WIN_CONVERSION_SQL = f"""
WITH poles AS (
  SELECT DISTINCT q.raceId, q.driverId, ra.year
  FROM qualifying q JOIN races ra ON q.raceId = ra.raceId WHERE q.position = 1),
wins AS (
  SELECT DISTINCT raceId, driverId FROM results WHERE {sql_whole_number('position')} = 1),
pr AS (
  SELECT p.raceId, p.year, bool_or(w.raceId IS NOT NULL) AS converted
  FROM poles p LEFT JOIN wins w ON p.raceId = w.raceId AND p.driverId = w.driverId
  GROUP BY ALL)
SELECT year AS race_year, count(*) AS poles, count(*) FILTER (WHERE converted) AS pole_wins,
       count(*) FILTER (WHERE converted) / count(*) AS conversion
FROM pr GROUP BY year
"""


def qualifying_to_race_pace(
    qualifying: DataFrame, lap_times: DataFrame, races: DataFrame
) -> DataFrame:
    """Per race and driver: best qualifying time against best and median race lap.

    ``race_to_qualifying`` is the best race lap over the best qualifying time (above 1 means
    slower in the race, as usual with fuel and tyres). Only drivers with both a timed
    qualifying entry and recorded laps in a known race appear.
    """
    from paddock.operators.common import laps_by_race

    quali = (
        qualifying_best_times(qualifying)
        .where(F.col("best_ms").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(F.min("best_ms").alias("qualifying_ms"))
    )
    pace = laps_by_race(lap_times).groupBy(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")
    ).agg(
        F.min("milliseconds").alias("best_lap_ms"),
        F.median("milliseconds").alias("median_lap_ms"),
    )
    season = races.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"))
    return (
        quali.join(pace, ["race_id", "driver_id"], "inner")
        .join(season, "race_id", "inner")
        .select(
            "race_id", "race_year", "driver_id", "qualifying_ms", "best_lap_ms", "median_lap_ms",
            (F.col("best_lap_ms") / F.col("qualifying_ms")).alias("race_to_qualifying"),
        )
    )


QUALIFYING_TO_RACE_PACE_SQL = f"""
WITH q AS (SELECT race_id, driver_id, min(best_ms) AS qualifying_ms
           FROM ({QUALIFYING_BEST_TIMES_SQL}) WHERE best_ms IS NOT NULL GROUP BY ALL),
p AS (SELECT raceId AS race_id, driverId AS driver_id, min(milliseconds) AS best_lap_ms,
             CAST(median(milliseconds) AS DOUBLE) AS median_lap_ms
      FROM (SELECT DISTINCT * FROM lap_times) GROUP BY ALL)
SELECT q.race_id, ra.year AS race_year, q.driver_id, q.qualifying_ms, p.best_lap_ms,
       p.median_lap_ms, p.best_lap_ms / q.qualifying_ms AS race_to_qualifying
FROM q JOIN p ON q.race_id = p.race_id AND q.driver_id = p.driver_id
JOIN races ra ON q.race_id = ra.raceId
"""
