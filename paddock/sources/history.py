"""Keyed tables that remember: every state of the rows can be read as it stood after any load.

A load brings new and corrected rows and withdraws keys. It is stored as a numbered change of a
keyed table (``paddock.sources.keyed``) and touches nothing stored before, so a correction costs its
own rows only. Rows carry whether they are in force; a withdrawn key is stored without values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.keyed import CHANGE, read_keyed_table, upsert

IN_FORCE = "in_force"


def record_load(rows: DataFrame, path: str, key: str, load: int, withdrawn: DataFrame | None = None) -> None:
    """Store load number ``load``: ``rows`` replace those of equal ``key``, and the keys in
    ``withdrawn`` are no longer in force, unless ``rows`` has them too.

    Recording the latest load again replaces it, so a load can be repeated after a stop. Earlier
    loads are closed: what came later was made from them.
    """
    spark = rows.sparkSession
    if load > 1:
        latest = spark.read.parquet(path).agg(F.max(CHANGE)).first()[0] or 0
        if load < latest:
            raise ValueError(f"load {load} is closed: load {latest} has been recorded after it")
    changes = rows.withColumn(IN_FORCE, F.lit(True))
    if withdrawn is not None:
        gone = withdrawn.select(key).distinct().join(rows, key, "left_anti").withColumn(IN_FORCE, F.lit(False))
        changes = changes.unionByName(gone, allowMissingColumns=True)
    upsert(changes, path, key, change=load)


def as_of(spark: SparkSession, path: str, key: str, load: int) -> DataFrame:
    """The rows in force right after ``load``, whatever came later."""
    return read_keyed_table(spark, path, key, up_to=load).where(IN_FORCE).drop(IN_FORCE)


def changes_between(before: DataFrame, after: DataFrame, key: str, value: str) -> DataFrame:
    """The keys that only one of two states has or whose ``value`` differs.

    ``change`` is 'added', 'removed' or 'changed'. ``<value>_before`` and ``<value>_after`` are NULL
    where a state lacks the key or the value; all other columns are those of the later state that
    has the key.
    """
    others = [c for c in after.columns if c not in (key, value)]
    old, new = before.alias("old"), after.alias("new")
    is_old, is_new = F.col(f"old.{key}").isNotNull(), F.col(f"new.{key}").isNotNull()
    change = (
        F.when(~is_old, "added").when(~is_new, "removed")
        .when(~F.col(f"old.{value}").eqNullSafe(F.col(f"new.{value}")), "changed")
    )
    return old.join(new, F.col(f"old.{key}") == F.col(f"new.{key}"), "full").select(
        F.coalesce(f"new.{key}", f"old.{key}").alias(key),
        *[F.when(is_new, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in others],
        change.alias("change"), F.col(f"old.{value}").alias(f"{value}_before"), F.col(f"new.{value}").alias(f"{value}_after"),
    ).where(F.col("change").isNotNull())
