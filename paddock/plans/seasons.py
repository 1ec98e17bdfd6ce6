"""Season-partitioned storage of race_results and in-place reloads of a range of seasons.

Storing race_results partitioned by ``race_year`` lets every season-range report prune to the
partitions it needs. A reload replaces only the partitions of the seasons in range: seasons
with fresh rows are rewritten with Spark's dynamic partition overwrite, and a season in range
that no longer has rows is emptied with a static-partition ``INSERT OVERWRITE`` through a
temporary external table over the same folder. Every other season's files stay untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.presentation import RACE_RESULTS_COLUMNS
from paddock.sources.sinks import replace_partitions, write_table

SEASON = "race_year"


def store_by_season(df: DataFrame, path: str) -> None:
    """Write race_results partitioned by season, replacing every season already stored."""
    write_table(df, path, SEASON)


def read_by_season(spark: SparkSession, path: str) -> DataFrame:
    """Read the season-partitioned table back with its columns in race_results order."""
    return spark.read.parquet(path).select(*RACE_RESULTS_COLUMNS)


def _stored_seasons(spark: SparkSession, table: str) -> set[int]:
    seasons = set()
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        value = row[0].split("=", 1)[1]
        if value != "__HIVE_DEFAULT_PARTITION__":
            seasons.add(int(value))
    return seasons


def reload_seasons(
    spark: SparkSession,
    race_results_df: DataFrame,
    path: str,
    staging_path: str,
    first_year: int,
    last_year: int,
) -> None:
    """Replace the stored seasons ``first_year`` to ``last_year`` with fresh race_results rows.

    The fresh rows of the range are first written to ``staging_path`` (a fresh folder owned
    by this run), which cuts the lineage and tells which seasons have rows. Rerunning with the
    same inputs leaves the table unchanged.
    """
    fresh = race_results_df.where(F.col(SEASON).between(first_year, last_year))
    store_by_season(fresh, staging_path)
    staged = read_by_season(spark, staging_path)
    refreshed = {r[0] for r in staged.select(SEASON).distinct().collect()}

    tag = uuid.uuid4().hex[:12]
    table, view = f"paddock_reload_{tag}", f"paddock_staged_{tag}"
    staged.createOrReplaceTempView(view)
    body = [c for c in RACE_RESULTS_COLUMNS if c != SEASON]
    ddl = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in staged.schema.fields if f.name != SEASON
    )
    spark.sql(
        f"CREATE TABLE {table} ({ddl}, {SEASON} int) USING parquet "
        f"PARTITIONED BY ({SEASON}) LOCATION '{path}'"
    )
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        emptied = {
            y for y in _stored_seasons(spark, table) if first_year <= y <= last_year
        } - refreshed
        if refreshed:
            replace_partitions(staged, path, SEASON)
        for year in sorted(emptied):
            spark.sql(
                f"INSERT OVERWRITE {table} PARTITION ({SEASON} = {int(year)}) "
                f"SELECT {', '.join(body)} FROM {view} WHERE false"
            )
    finally:
        # An external table: dropping it forgets the name and keeps the files.
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.dropTempView(view)
