"""Races, venues and circuits: the calendar of each season, circuit usage and lap records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def race_venues(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Each race with its circuit's name, location and country; unknown circuits drop out."""
    venue = circuits.select(
        "circuitId",
        F.col("name").alias("circuit_name"),
        F.col("location").alias("circuit_location"),
        "country",
    )
    return races.join(venue, "circuitId", "inner").select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        F.col("name").alias("race_name"),
        F.col("date").alias("race_date"),
        F.col("circuitId").alias("circuit_id"),
        "circuit_name",
        "circuit_location",
        "country",
    )


def race_calendar(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Per season: races, first and last dates, circuits, countries visited, last round.

    ``circuits`` counts distinct circuit ids, known or not; ``countries`` only those of races
    whose circuit exists.
    """
    countries = circuits.select("circuitId", "country")
    return (
        races.join(countries, "circuitId", "left")
        .groupBy(F.col("year").alias("race_year"))
        .agg(
            F.count(F.lit(1)).alias("races"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.countDistinct("circuitId").alias("circuits"),
            F.countDistinct("country").alias("countries"),
            F.max("round").alias("max_round"),
        )
    )


def circuit_usage(circuits: DataFrame, races: DataFrame) -> DataFrame:
    """How often and over which seasons each circuit hosted races, unused circuits included."""
    hosted = races.select("circuitId", "raceId", "year")
    return (
        circuits.select("circuitId", F.col("name").alias("circuit_name"))
        .join(hosted, "circuitId", "left")
        .groupBy(F.col("circuitId").alias("circuit_id"), "circuit_name")
        .agg(
            F.count("raceId").alias("races"),
            F.countDistinct("year").alias("seasons"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def circuit_lap_records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Race lap record of every circuit: the fastest lap ever run there, ties kept.

    Only minima are shuffled: first each race's fastest time, combined before the exchange, then
    each circuit's record over those. The few races that hold a record are joined back to the
    laps, and only the record laps are deduplicated.
    """
    race_best = lap_times.groupBy("raceId").agg(F.min("milliseconds").alias("milliseconds"))
    venue = races.where(F.col("circuitId").isNotNull()).select("raceId", "circuitId", "year")
    race_best = race_best.join(venue, "raceId")
    record = race_best.groupBy("circuitId").agg(F.min("milliseconds").alias("milliseconds"))
    holders = race_best.join(record, ["circuitId", "milliseconds"])
    return (
        lap_times.join(holders, ["raceId", "milliseconds"])
        .dropDuplicates(["raceId", "driverId", "lap"])
        .select(
            F.col("circuitId").alias("circuit_id"),
            F.col("raceId").alias("race_id"),
            F.col("year").alias("race_year"),
            F.col("driverId").alias("driver_id"),
            "lap",
            "milliseconds",
            "time",
        )
    )


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

RACE_VENUES_SQL = """
SELECT r.raceId AS race_id, r.year AS race_year, r.name AS race_name, r.date AS race_date,
       r.circuitId AS circuit_id, c.name AS circuit_name, c.location AS circuit_location, c.country
FROM races r JOIN circuits c ON r.circuitId = c.circuitId
"""

RACE_CALENDAR_SQL = """
SELECT r.year AS race_year, count(*) AS races, min(r.date) AS first_date, max(r.date) AS last_date,
       count(DISTINCT r.circuitId) AS circuits, count(DISTINCT c.country) AS countries,
       max(r.round) AS max_round
FROM races r LEFT JOIN circuits c ON r.circuitId = c.circuitId GROUP BY r.year
"""

CIRCUIT_USAGE_SQL = """
SELECT c.circuitId AS circuit_id, c.name AS circuit_name, count(r.raceId) AS races,
       count(DISTINCT r.year) AS seasons, min(r.year) AS first_year, max(r.year) AS last_year
FROM circuits c LEFT JOIN races r ON r.circuitId = c.circuitId GROUP BY ALL
"""

CIRCUIT_LAP_RECORDS_SQL = """
WITH l AS (
  SELECT r.circuitId, l.raceId, r.year, l.driverId, l.lap, l.milliseconds, l.time
  FROM (SELECT DISTINCT * FROM lap_times) l JOIN races r ON l.raceId = r.raceId
  WHERE r.circuitId IS NOT NULL)
SELECT circuitId AS circuit_id, raceId AS race_id, year AS race_year, driverId AS driver_id,
       lap, milliseconds, time
FROM l WHERE milliseconds = (SELECT min(milliseconds) FROM l l2 WHERE l2.circuitId = l.circuitId)
"""
