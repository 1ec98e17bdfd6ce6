"""Readers for the raw layer.

A *layout* says where each dataset lives under a raw root and in which format. Two layouts ship:

* ``ARCHIVE_LAYOUT`` is the archive's own delivery: header CSV for circuits and races, JSON Lines
  for constructors, drivers and results, one multi-line JSON document for pit stops, headerless
  CSV split over many files for lap times and multi-line JSON split over many files for
  qualifying.
* ``PARQUET_LAYOUT`` keeps each dataset as ``<name>.parquet`` under the root, in the raw shape.

Every read applies the declared schema from :mod:`paddock.sources.schemas` and Spark's default
``PERMISSIVE`` mode, so a malformed field becomes NULL and the row is kept. Callers can pass
reader options through (for example ``mode="FAILFAST"``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from paddock.sources.schemas import RAW_SCHEMAS


@dataclass(frozen=True)
class RawSource:
    """Where one raw dataset lives relative to the raw root, and how to parse it."""

    path: str
    format: str
    options: dict[str, str] = field(default_factory=dict)


ARCHIVE_LAYOUT: dict[str, RawSource] = {
    "circuits": RawSource("circuits.csv", "csv", {"header": "true"}),
    "races": RawSource("races.csv", "csv", {"header": "true"}),
    "constructors": RawSource("constructors.json", "json"),
    "drivers": RawSource("drivers.json", "json"),
    "results": RawSource("results.json", "json"),
    # One JSON array per file: such a file cannot be split, so parallelism is the file count.
    "pit_stops": RawSource("pit_stops.json", "json", {"multiLine": "true"}),
    "lap_times": RawSource("lap_times/lap_times_split*.csv", "csv", {"header": "false"}),
    "qualifying": RawSource("qualifying/qualifying_split_*.json", "json", {"multiLine": "true"}),
}

PARQUET_LAYOUT: dict[str, RawSource] = {
    name: RawSource(f"{name}.parquet", "parquet") for name in RAW_SCHEMAS
}


def read_raw(
    spark: SparkSession,
    root: str,
    name: str,
    layout: dict[str, RawSource] | None = None,
    **options: str,
) -> DataFrame:
    """Read one raw dataset with its declared schema; ``options`` override the layout's."""
    source = (layout or PARQUET_LAYOUT)[name]
    declared = RAW_SCHEMAS[name]
    is_text = source.format != "parquet"
    reader = spark.read.schema(_ids_as_decimals(declared) if is_text else declared).format(source.format)
    merged = {**source.options, **options}
    if merged:
        reader = reader.options(**merged)
    df = reader.load(f"{root.rstrip('/')}/{source.path}")
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) if f.dataType == LongType() else f.name
                      for f in declared]) if is_text else df


def _ids_as_decimals(schema: StructType) -> StructType:
    """``schema`` for text files, where an id may be written 18 or 18.0: both are read exactly."""
    return StructType([
        StructField(f.name, DecimalType(21, 2) if f.dataType == LongType() else f.dataType, True) for f in schema
    ])


class RawArchive:
    """The eight raw datasets under one root, read lazily with their declared schemas."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: dict[str, RawSource] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.layout = layout or PARQUET_LAYOUT

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name, self.layout)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
