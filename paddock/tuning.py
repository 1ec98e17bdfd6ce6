"""Sizing of shuffle partitions to the data a job actually moves.

Iterative jobs run many small shuffles over one row per entry or per driver. With a fixed
session-wide partition count (200 by default) each step would schedule hundreds of near-empty
tasks; with a count derived from the rows involved, a small archive runs each step in one
task and a large one gets proportionally many.
"""

from __future__ import annotations

import contextlib
import math
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Rows of the narrow iteration tables (ids, a few numbers) per shuffle partition.
ROWS_PER_PARTITION = 200_000


def partitions_for(rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    return max(1, math.ceil(rows / rows_per_partition))


@contextlib.contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def shuffle_partitions(spark: SparkSession, count: int) -> contextlib.AbstractContextManager[None]:
    """Run the enclosed actions with ``spark.sql.shuffle.partitions`` set to ``count``."""
    return _setting(spark, "spark.sql.shuffle.partitions", str(count))


def read_partitions(spark: SparkSession, count: int) -> contextlib.AbstractContextManager[None]:
    """Let the enclosed actions read files in about ``count`` tasks or more.

    By default Spark sizes these tasks by bytes, and well compressed files hold very many rows in few bytes.
    """
    return _setting(spark, "spark.sql.files.minPartitionNum", str(count))


def joins_in_place(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Let joins on several keys in the enclosed actions use tables that are partitioned by one of them.

    By default Spark shuffles such tables again for every join.
    """
    return _setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")
