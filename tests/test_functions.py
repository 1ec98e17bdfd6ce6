"""Strict text parsing: what reads as a number, a lap time, a date or a start time."""

from __future__ import annotations

import datetime as dt

import pytest

from paddock.functions import columns as C


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr("v").alias("out")).first().out


@pytest.mark.parametrize(
    "text, expected",
    [("1", 1), (" 1 ", 1), ("01", 1), ("007", 7), ("1.0", None), ("1.9", None), ("\\N", None),
     ("R", None), ("", None), (None, None), ("+1", None), ("-1", None), ("99999999999", None)],
)
def test_whole_number(spark, text, expected):
    assert _one(spark, C.whole_number, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("1:23.456", 83456), ("10:00.001", 600001), ("0:59.999", 59999), ("1:2.345", None),
     ("1:23.45", None), ("\\N", None), ("", None), (None, None), (" 1:23.456", None)],
)
def test_lap_time_ms(spark, text, expected):
    assert _one(spark, C.lap_time_ms, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("212.5", 212.5), ("200", 200.0), (" 199.25 ", 199.25), (".5", 0.5), ("\\N", None),
     ("NaN", None), ("1e3", None), ("", None), (None, None)],
)
def test_decimal_value(spark, text, expected):
    assert _one(spark, C.decimal_value, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("5400123", 5400123), ("\\N", None), ("+12", None), ("1.5", None), (None, None)],
)
def test_digits_value(spark, text, expected):
    assert _one(spark, C.digits_value, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("1990-01-02", dt.date(1990, 1, 2)), ("1990-02-30", None), ("\\N", None), ("1990-1-2", None),
     ("", None), (None, None)],
)
def test_iso_date(spark, text, expected):
    assert _one(spark, C.iso_date, text) == expected


@pytest.mark.parametrize(
    "time, expected",
    [("14:10:00", dt.datetime(2020, 3, 1, 14, 10)), ("14:00", None), ("\\N", None),
     ("25:00:00", None), (None, None)],
)
def test_start_timestamp(spark, time, expected):
    df = spark.createDataFrame([(dt.date(2020, 3, 1), time)], "d date, t string")
    assert df.select(C.start_timestamp("d", "t").alias("out")).first().out == expected


def test_full_name_keeps_text_and_nulls(spark):
    df = spark.createDataFrame(
        [((" Ana", "ASH"),), (("Bo", None),), (None,)], "n struct<forename string, surname string>"
    )
    assert [r.out for r in df.select(C.full_name("n").alias("out")).collect()] == [" Ana ASH", None, None]
