"""Raw to processed: rename, reshape and audit-stamp each of the eight datasets.

Each ``clean_*`` function is a pure projection of its raw dataset (no filter, no dedup, so one
output row per input row). ``stamp`` appends the two audit columns. ``ingest`` and
``ingest_all`` add the I/O: read with the declared schema, clean, stamp, and overwrite the
processed table. Nothing here shuffles; every ingest is a map-only scan-project-write.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, start_timestamp
from paddock.sources.raw import RawSource, read_raw
from paddock.sources.schemas import DATASETS
from paddock.sources.sinks import write_counted

AUDIT_COLUMNS = ("data_source", "ingestion_date")


def load_time() -> dt.datetime:
    """One load time for a run, taken once so every table of the run carries the same value."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def stamp(df: DataFrame, data_source: str, at: dt.datetime | None = None) -> DataFrame:
    """Append ``data_source`` (the load's label) and ``ingestion_date`` (the load time), last."""
    at = at or load_time()
    body = [c for c in df.columns if c.lower() not in AUDIT_COLUMNS]
    return df.select(
        *body,
        F.lit(data_source).cast("string").alias("data_source"),
        F.lit(at).cast("timestamp").alias("ingestion_date"),
    )


def clean_circuits(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitRef").alias("circuit_ref"),
        "name",
        "location",
        "country",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
    )


def clean_races(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "round",
        F.col("circuitId").alias("circuit_id"),
        "name",
        "date",
        "time",
        start_timestamp("date", "time").alias("race_timestamp"),
    )


def clean_constructors(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        "name",
        "nationality",
    )


def clean_drivers(raw: DataFrame) -> DataFrame:
    return raw.select(
        "code",
        "dob",
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        full_name("name").alias("name"),
        "nationality",
        "number",
    )


def clean_results(raw: DataFrame) -> DataFrame:
    """17 of the 18 raw fields, snake-cased and reordered; ``statusId`` is not carried."""
    return raw.select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "number",
        "grid",
        "position",
        F.col("positionText").alias("position_text"),
        F.col("positionOrder").alias("position_order"),
        "points",
        "laps",
        "time",
        "milliseconds",
        F.col("fastestLap").alias("fastest_lap"),
        "rank",
        F.col("fastestLapTime").alias("fastest_lap_time"),
        F.col("fastestLapSpeed").alias("fastest_lap_speed"),
    )


def clean_pit_stops(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "stop",
        "lap",
        "time",
        "duration",
        "milliseconds",
    )


def clean_lap_times(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "lap",
        "position",
        "time",
        "milliseconds",
    )


def clean_qualifying(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("qualifyId").alias("qualifying_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "number",
        "position",
        "q1",
        "q2",
        "q3",
    )


CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "circuits": clean_circuits,
    "races": clean_races,
    "constructors": clean_constructors,
    "drivers": clean_drivers,
    "results": clean_results,
    "pit_stops": clean_pit_stops,
    "lap_times": clean_lap_times,
    "qualifying": clean_qualifying,
}

# Column order of each processed table, before the two audit columns.
PROCESSED_COLUMNS: dict[str, tuple[str, ...]] = {
    "circuits": ("circuit_id", "circuit_ref", "name", "location", "country", "latitude",
                 "longitude", "altitude"),
    "races": ("race_id", "race_year", "round", "circuit_id", "name", "date", "time",
              "race_timestamp"),
    "constructors": ("constructor_id", "constructor_ref", "name", "nationality"),
    "drivers": ("code", "dob", "driver_id", "driver_ref", "name", "nationality", "number"),
    "results": ("result_id", "race_id", "driver_id", "constructor_id", "number", "grid",
                "position", "position_text", "position_order", "points", "laps", "time",
                "milliseconds", "fastest_lap", "rank", "fastest_lap_time", "fastest_lap_speed"),
    "pit_stops": ("race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds"),
    "lap_times": ("race_id", "driver_id", "lap", "position", "time", "milliseconds"),
    "qualifying": ("qualifying_id", "race_id", "driver_id", "constructor_id", "number",
                   "position", "q1", "q2", "q3"),
}

# Processed tables stored partitioned, by dataset.
PARTITION_COLUMNS: dict[str, str] = {"races": "race_year"}


def processed(raw: DataFrame, name: str, data_source: str, at: dt.datetime) -> DataFrame:
    """The processed form of one raw dataset: cleaned and stamped."""
    return stamp(CLEANERS[name](raw), data_source, at)


def ingest(
    spark: SparkSession,
    name: str,
    raw_root: str,
    processed_root: str,
    data_source: str,
    at: dt.datetime | None = None,
    layout: dict[str, RawSource] | None = None,
) -> tuple[str, int]:
    """Read one raw dataset, clean and stamp it, and overwrite its processed table.

    Returns the path written and the number of rows written, observed during the write
    itself rather than by scanning the table again.
    """
    out = f"{processed_root.rstrip('/')}/{name}"
    df = processed(read_raw(spark, raw_root, name, layout), name, data_source, at or load_time())
    return out, write_counted(df, out, PARTITION_COLUMNS.get(name))


def read_processed(spark: SparkSession, processed_root: str, name: str) -> DataFrame:
    """Read a processed table back with its columns in their defined order.

    A partitioned table comes back with its partition column last, so columns are selected by
    name; a NULL partition value reads back as NULL.
    """
    df = spark.read.parquet(f"{processed_root.rstrip('/')}/{name}")
    return df.select(*PROCESSED_COLUMNS[name], *AUDIT_COLUMNS)


def ingest_all(
    spark: SparkSession,
    raw_root: str,
    processed_root: str,
    data_source: str,
    at: dt.datetime | None = None,
    layout: dict[str, RawSource] | None = None,
) -> DataFrame:
    """Refresh the whole processed layer: the eight ingests in order, one label, one load time.

    Each table is overwritten on its own, so a run that stops part way leaves mixed
    generations; running again from the start replaces all eight. Returns one row per table
    with the number of rows written.
    """
    at = at or load_time()
    counts = []
    for name in DATASETS:
        _, rows = ingest(spark, name, raw_root, processed_root, data_source, at, layout)
        counts.append((name, rows))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
