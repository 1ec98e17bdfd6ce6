"""End-to-end runs over a raw root: the presentation build and the full refresh.

Layers are three folders given as arguments: raw (read only), processed and presentation.
Every table write replaces the previous copy, so rerunning a stopped refresh from the start
converges on the result of an uninterrupted run: nothing is appended twice and no table of an
older generation survives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import presentation as P
from paddock.operators.ingest import CLEANERS, ingest_all, load_time, read_processed
from paddock.sources.raw import RawArchive, RawSource
from paddock.sources.sinks import write_counted

PRESENTATION_TABLES = ("race_results", "driver_standings", "constructor_standings")


def processed_view(archive: RawArchive, name: str) -> DataFrame:
    """The processed form of a raw dataset, computed on the fly (not stamped, not stored)."""
    return CLEANERS[name](archive.table(name))


def race_results_from_raw(archive: RawArchive) -> DataFrame:
    """race_results built straight from the raw datasets' processed forms."""
    return P.race_results(
        processed_view(archive, "results"),
        processed_view(archive, "races"),
        processed_view(archive, "circuits"),
        processed_view(archive, "drivers"),
        processed_view(archive, "constructors"),
    )


def race_results_from_processed(spark: SparkSession, processed_root: str) -> DataFrame:
    """race_results built from the stored processed layer."""
    tables = {
        name: read_processed(spark, processed_root, name)
        for name in ("results", "races", "circuits", "drivers", "constructors")
    }
    return P.race_results(
        tables["results"], tables["races"], tables["circuits"], tables["drivers"],
        tables["constructors"],
    )


def write_race_results(df: DataFrame, presentation_root: str) -> tuple[str, int]:
    """Store race_results in its defined order; returns the path and the rows written."""
    path = f"{presentation_root.rstrip('/')}/race_results"
    return path, write_counted(P.stored_order(df), path)


def build_presentation(
    spark: SparkSession, race_results_df: DataFrame, presentation_root: str
) -> dict[str, tuple[str, int]]:
    """Write race_results, then both standings computed from the stored copy.

    The standings read the written race_results rather than recomputing the joins, which cuts
    the lineage at a durable table and shares the join work between the two. Returns the path
    and the rows written of each table.
    """
    root = presentation_root.rstrip("/")
    written = {"race_results": write_race_results(race_results_df, root)}
    stored = spark.read.parquet(written["race_results"][0])
    for name, build in (
        ("driver_standings", P.driver_standings),
        ("constructor_standings", P.constructor_standings),
    ):
        path = f"{root}/{name}"
        written[name] = (path, write_counted(build(stored), path))
    return written


def refresh_all(
    spark: SparkSession,
    raw_root: str,
    processed_root: str,
    presentation_root: str,
    data_source: str,
    at: dt.datetime | None = None,
    layout: dict[str, RawSource] | None = None,
) -> DataFrame:
    """Rebuild everything from raw to presentation in dependency order.

    Runs the eight ingests, then race_results from the processed layer, then both standings.
    Returns one row per written table: layer, table_name and the rows written.
    """
    at = at or load_time()
    processed_counts = ingest_all(spark, raw_root, processed_root, data_source, at, layout)
    rows = [("processed", r.table_name, r.row_count) for r in processed_counts.collect()]
    written = build_presentation(
        spark, race_results_from_processed(spark, processed_root), presentation_root
    )
    rows += [("presentation", name, written[name][1]) for name in PRESENTATION_TABLES]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
