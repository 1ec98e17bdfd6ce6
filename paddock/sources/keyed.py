"""Parquet tables that accept upserts by key without a table format.

Every batch of changes is stored as a numbered change of its own, and nothing stored before is
touched. Readers take each key's rows from the newest change that has the key. A write that is
stopped half way is repeated under the same number and replaces what the first try left, so no
row is lost or counted twice, and the table grows by the batches, not by copies of itself.
``compact_keyed_table`` writes the current rows as a new table once many changes have gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.sources.sinks import write_table

CHANGE = "change"


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def create_keyed_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the first change of a new keyed table at ``path``."""
    write_table(df, f"{path.rstrip('/')}/{CHANGE}=0")


def create_empty_keyed_table(spark: SparkSession, schema: StructType, path: str) -> None:
    """Start an empty keyed table at ``path`` for rows of ``schema``."""
    create_keyed_table(spark.createDataFrame([], schema), path)


def read_keyed_table(
    spark: SparkSession, path: str, key: str | list[str], up_to: int | None = None, only: DataFrame | None = None
) -> DataFrame:
    """The current rows: for each key (NULL included), those of the newest change that has it.

    With ``up_to``, the rows as they were after that change; later changes are not read. With
    ``only``, just the keys that it holds. Only keys are aggregated, so a key with very many rows
    never gathers in one task.
    """
    keys = _keys(key)
    changes = spark.read.parquet(path)
    if up_to is not None:
        changes = changes.where(F.col(CHANGE) <= up_to)
    if only is not None:
        changes = changes.join(only, keys, "left_semi")
    newest = changes.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max(CHANGE).alias("_newest"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return changes.join(newest, [*same, F.col(CHANGE) == F.col("_newest")], "left_semi").drop(CHANGE)


def upsert(
    batch: DataFrame, path: str, key: str | list[str], change: int | None = None, one_row_per_key: bool = True
) -> None:
    """Merge ``batch`` into the keyed table at ``path``: replace matching keys, insert new ones.

    ``change`` numbers the batch; a repeated number replaces that change, which makes a retry
    safe. By default the batch comes after all stored changes. With ``one_row_per_key=False`` the
    batch may carry several rows per key, which together replace every stored row of that key.
    """
    if one_row_per_key:
        batch = batch.dropDuplicates(_keys(key))
    if change is None:
        change = (batch.sparkSession.read.parquet(path).agg(F.max(CHANGE)).first()[0] or 0) + 1
    write_table(batch, f"{path.rstrip('/')}/{CHANGE}={change}")


def compact_keyed_table(spark: SparkSession, path: str, key: str | list[str], new_path: str) -> None:
    """Write the current rows of the table at ``path`` as a new keyed table at ``new_path``."""
    create_keyed_table(read_keyed_table(spark, path, key), new_path)
