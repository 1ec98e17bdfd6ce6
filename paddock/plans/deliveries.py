"""New deliveries of race results, brought through every stored layer.

A store keeps the processed results keyed by race (``paddock.sources.keyed``), and the wide race
results and both standings in folders by season. A delivery replaces the results of its races and
then rewrites only the seasons of those races; it reads no other season, and neither does a report on
a range of seasons. Each step can be repeated, so loading a delivery again, or after a stop, ends in
the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import presentation as P
from paddock.operators.ingest import CLEANERS, load_time, stamp
from paddock.plans.pipeline import processed_view
from paddock.sources.keyed import create_empty_keyed_table, read_keyed_table, upsert
from paddock.sources.raw import RawArchive
from paddock.sources.sinks import replace_partitions

SEASON = "race_year"
SEASONAL = {
    "race_results": lambda race_results: race_results,
    "driver_standings": P.driver_standings,
    "constructor_standings": P.constructor_standings,
}


def create_store(spark: SparkSession, raw: RawArchive, results: DataFrame, root: str, data_source: str) -> None:
    """Start a store at ``root`` from raw ``results`` and the other tables of ``raw``."""
    at = load_time()
    empty = stamp(CLEANERS["results"](results.limit(0)), data_source, at)
    create_empty_keyed_table(spark, empty.schema, f"{root}/results")
    load_delivery(spark, raw, results, root, data_source, at)


def load_delivery(
    spark: SparkSession, raw: RawArchive, delivered: DataFrame, root: str, data_source: str, at: dt.datetime | None = None
) -> None:
    """Replace the stored results of the delivered races, add new races, and bring their seasons
    up to date in every table. Races that are not delivered keep what is stored."""
    batch = stamp(CLEANERS["results"](delivered), data_source, at or load_time())
    upsert(batch, f"{root}/results", "race_id", one_row_per_key=False)
    seasons = (
        raw.races.join(delivered.select("raceId").distinct(), "raceId", "left_semi")
        .select(F.col("year").alias(SEASON)).distinct()
    )
    years = [row[SEASON] for row in seasons.collect()]  # one number per season of the delivery
    races = raw.races.where(F.col("year").isin(years)).select(F.col("raceId").alias("race_id"))
    results = read_keyed_table(spark, f"{root}/results", "race_id", only=races)
    fresh = _race_results(raw, results, years)
    for name, build in SEASONAL.items():
        # A season may lose its last row: a mark without values replaces what was stored. One more,
        # without a season, keeps the table readable while it has no season at all.
        marks = seasons.union(spark.sql("select cast(null as int)")).withColumn("present", F.lit(False))
        rows = build(fresh).withColumn("present", F.lit(True)).unionByName(marks, allowMissingColumns=True)
        replace_partitions(rows, f"{root}/{name}", SEASON)
        if name == "race_results":
            fresh = read_stored(spark, root, name).where(F.col(SEASON).isin(years))


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A seasonal table of the store (see ``SEASONAL``) as it stands now; a filter on ``race_year``
    reads only those seasons."""
    table = spark.read.parquet(f"{root}/{name}").where("present").drop("present")
    return table.select(SEASON, *[column for column in table.columns if column != SEASON])


def _race_results(raw: RawArchive, results: DataFrame, years: list[int]) -> DataFrame:
    races = processed_view(raw, "races").where(F.col(SEASON).isin(years))
    others = (processed_view(raw, name) for name in ("circuits", "drivers", "constructors"))
    return P.race_results(results, races, *others)
