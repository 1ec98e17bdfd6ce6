"""Intermediate tables of a job, written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paddock.sources.sinks import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet and read back, so nothing before it is computed again.

    A lost executor costs only the tasks it was running: the files are in the shared folder.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
