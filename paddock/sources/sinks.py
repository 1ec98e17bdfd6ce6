"""Parquet sinks and the shared working folder.

Every write replaces its target (a full refresh), so a rerun after a failure converges on the
result of an uninterrupted run. Partitioned writes can instead replace only the partitions
present in the batch (``replace_partitions``).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: str | list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing whatever was there (every partition).

    A partitioned table is rebalanced on its partition columns first: a small partition becomes
    one file instead of one from every task, and a large one is split.
    """
    if partition_by:
        df = _rebalanced(df, partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)


def _rebalanced(df: DataFrame, partition_by: str | list[str]) -> DataFrame:
    cols = [partition_by] if isinstance(partition_by, str) else partition_by
    return df.hint("rebalance", *[F.col(c) for c in cols])


def write_counted(df: DataFrame, path: str, partition_by: str | list[str] | None = None) -> int:
    """``write_table`` that also returns the number of rows written.

    The count is an observed metric of the write job itself, so the table is not scanned again.
    """
    written = Observation(f"rows_written_{uuid.uuid4().hex[:8]}")
    write_table(df.observe(written, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return int(written.get["rows"])


def replace_partitions(df: DataFrame, path: str, partition_by: str | list[str]) -> None:
    """Overwrite only the partitions that ``df`` has rows for; all others stay as stored."""
    cols = [partition_by] if isinstance(partition_by, str) else partition_by
    (
        _rebalanced(df, cols).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def shared_root(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. Only a local session without it gets a fresh
    temporary folder, which is then also registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if not root and sc is not None:
        root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        master = sc.master if sc is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="paddock-")
        if sc is not None:
            sc.setCheckpointDir(root)
        else:
            spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run's tables."""
    return f"{shared_root(spark)}/paddock-runs/{label}-{uuid.uuid4().hex[:12]}"
