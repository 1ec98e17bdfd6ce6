"""Declared schemas of the raw archive datasets.

Raw files are never schema-inferred: every reader gets one of these. Field order follows the
archive's files, which matters for CSV because CSV binds columns by position. Field names keep
the archive's camelCase. Ids are 64-bit because they can exceed the 32-bit range.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CIRCUITS = _schema(
    ("circuitId", LongType()),
    ("circuitRef", StringType()),
    ("name", StringType()),
    ("location", StringType()),
    ("country", StringType()),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
    ("alt", IntegerType()),
    ("url", StringType()),
)

RACES = _schema(
    ("raceId", LongType()),
    ("year", IntegerType()),
    ("round", IntegerType()),
    ("circuitId", LongType()),
    ("name", StringType()),
    ("date", DateType()),
    ("time", StringType()),
    ("url", StringType()),
)

CONSTRUCTORS = _schema(
    ("constructorId", LongType()),
    ("constructorRef", StringType()),
    ("name", StringType()),
    ("nationality", StringType()),
    ("url", StringType()),
)

DRIVER_NAME = _schema(("forename", StringType()), ("surname", StringType()))

DRIVERS = _schema(
    ("driverId", LongType()),
    ("driverRef", StringType()),
    ("number", StringType()),
    ("code", StringType()),
    ("name", DRIVER_NAME),
    ("dob", StringType()),
    ("nationality", StringType()),
    ("url", StringType()),
)

RESULTS = _schema(
    ("resultId", LongType()),
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("constructorId", LongType()),
    ("number", StringType()),
    ("grid", DoubleType()),
    ("position", StringType()),
    ("positionText", StringType()),
    ("positionOrder", DoubleType()),
    ("points", DoubleType()),
    ("laps", DoubleType()),
    ("time", StringType()),
    ("milliseconds", StringType()),
    ("fastestLap", StringType()),
    ("rank", StringType()),
    ("fastestLapTime", StringType()),
    ("fastestLapSpeed", StringType()),
    ("statusId", LongType()),
)

QUALIFYING = _schema(
    ("qualifyId", LongType()),
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("constructorId", LongType()),
    ("number", IntegerType()),
    ("position", IntegerType()),
    ("q1", StringType()),
    ("q2", StringType()),
    ("q3", StringType()),
)

PIT_STOPS = _schema(
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("stop", IntegerType()),
    ("lap", DoubleType()),
    ("time", StringType()),
    ("duration", StringType()),
    ("milliseconds", DoubleType()),
)

LAP_TIMES = _schema(
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("lap", DoubleType()),
    ("position", IntegerType()),
    ("time", StringType()),
    ("milliseconds", IntegerType()),
)

# The eight datasets in the order a full refresh loads them.
RAW_SCHEMAS: dict[str, StructType] = {
    "circuits": CIRCUITS,
    "races": RACES,
    "constructors": CONSTRUCTORS,
    "drivers": DRIVERS,
    "results": RESULTS,
    "pit_stops": PIT_STOPS,
    "lap_times": LAP_TIMES,
    "qualifying": QUALIFYING,
}

DATASETS: tuple[str, ...] = tuple(RAW_SCHEMAS)
