"""SQL access: expose tables to Spark SQL by name, and read stored Parquet by path in SQL.

For analysts who write SQL rather than DataFrame code: the same plans come out of Catalyst
either way, with the same pushdown and pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: dict[str, DataFrame]) -> None:
    """Make each DataFrame queryable from ``spark.sql`` under its name (session-scoped)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored Parquet table read through SQL on its path; partition columns come back too."""
    return spark.sql(f"SELECT * FROM parquet.`{path}`")
