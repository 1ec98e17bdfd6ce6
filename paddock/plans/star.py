"""The archive as a star schema for dashboards: a fact row per race entry and four dimensions.

Every id of a fact row is in its dimension exactly once. What the archive leaves out or does not know
points to a row with id -1, so joins to the dimensions neither lose nor multiply entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, whole_number
from paddock.operators.common import unique_results
from paddock.sources.raw import RawArchive
from paddock.sources.sinks import write_counted, write_table

UNKNOWN = -1
DIMENSIONS = {"race": "races", "driver": "drivers", "constructor": "constructors", "circuit": "circuits"}


def dimensions(raw: RawArchive) -> dict[str, DataFrame]:
    """Each dimension with one row per id, and the unknown one. Where an id has several rows, any one
    is kept."""
    found = {
        "race": raw.races.select(F.col("raceId").alias("race_id"), "name", F.col("year").alias("race_year"), "round", "date"),
        "driver": raw.drivers.select(F.col("driverId").alias("driver_id"), full_name("name").alias("name"), "code", "nationality"),
        "constructor": raw.constructors.select(F.col("constructorId").alias("constructor_id"), "name", "nationality"),
        "circuit": raw.circuits.select(F.col("circuitId").alias("circuit_id"), "name", "location", "country"),
    }
    for name, rows in found.items():
        key = f"{name}_id"
        unknown = rows.sparkSession.range(1).select(F.lit(UNKNOWN).cast("bigint").alias(key))
        found[name] = rows.where(F.col(key).isNotNull()).dropDuplicates([key]).unionByName(unknown, allowMissingColumns=True)
    return found


def facts(raw: RawArchive) -> DataFrame:
    """One row per result, copies once, with ids that their dimensions have."""
    circuits = raw.circuits.select(F.col("circuitId").alias("circuit_id")).distinct()
    races = (
        raw.races.select("raceId", F.col("year").alias("race_year"), "circuitId").dropDuplicates(["raceId"])
        .join(circuits, F.col("circuitId") == F.col("circuit_id"), "left")
        .select(F.col("raceId").alias("race_id"), "race_year", "circuit_id")
    )
    drivers = raw.drivers.select(F.col("driverId").alias("driver_id")).distinct()
    constructors = raw.constructors.select(F.col("constructorId").alias("constructor_id")).distinct()
    known = (
        unique_results(raw.results)
        .join(races, F.col("raceId") == F.col("race_id"), "left")
        .join(drivers, F.col("driverId") == F.col("driver_id"), "left")
        .join(constructors, F.col("constructorId") == F.col("constructor_id"), "left")
    )
    return known.select(
        F.col("resultId").alias("result_id"),
        *[F.coalesce(f"{name}_id", F.lit(UNKNOWN)).cast("bigint").alias(f"{name}_id") for name in DIMENSIONS],
        F.col("race_year").cast("int"), "points", F.coalesce(whole_number("position") == 1, F.lit(False)).alias("is_win"),
    )


def publish(spark: SparkSession, raw: RawArchive, root: str) -> DataFrame:
    """Write the dimensions and the fact table under ``root``, check them, and return the facts.

    The check joins the stored facts to all stored dimensions and raises an error unless exactly the
    stored rows come out.
    """
    for name, rows in dimensions(raw).items():
        write_table(rows, f"{root}/{DIMENSIONS[name]}")
    written = write_counted(facts(raw), f"{root}/results")
    stored = joined = spark.read.parquet(f"{root}/results")
    for name, table in DIMENSIONS.items():
        joined = joined.join(spark.read.parquet(f"{root}/{table}").select(f"{name}_id"), f"{name}_id")
    rows, results = joined.agg(F.count(F.lit(1)), F.count_distinct("result_id")).first()
    if not written == rows == results:
        raise ValueError(f"{written} entries were stored, but joining their dimensions gives {rows} rows of {results}")
    return stored.select("result_id", "race_id", "driver_id", "constructor_id", "circuit_id", "race_year", "points", "is_win")


STAR_SCHEMA_SQL = """
SELECT re.resultId AS result_id, coalesce(ra.raceId, -1) AS race_id, coalesce(d.driverId, -1) AS driver_id,
       coalesce(co.constructorId, -1) AS constructor_id, coalesce(ci.circuitId, -1) AS circuit_id,
       CAST(ra.year AS INTEGER) AS race_year, re.points, coalesce(regexp_full_match(trim(re.position), '0*1'), false) AS is_win
FROM (SELECT DISTINCT resultId, raceId, driverId, constructorId, points, position FROM results) re
LEFT JOIN races ra ON ra.raceId = re.raceId
LEFT JOIN circuits ci ON ci.circuitId = ra.circuitId
LEFT JOIN (SELECT DISTINCT driverId FROM drivers) d ON d.driverId = re.driverId
LEFT JOIN constructors co ON co.constructorId = re.constructorId
"""
