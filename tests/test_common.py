"""The skew-safe helpers agree with plain window functions, heavy keys and NULLs included."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators.common import rank_by_levels, rows_at_extreme, sequence_numbers


def _rows(seed: int = 7):
    rnd = random.Random(seed)
    out = []
    for i in range(3000):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 40)  # key 1 holds about 40% of rows
        year = rnd.randint(1990, 2020)
        points = rnd.choice([None, 0.0, 0.5, 1.0, 2.0, 10.0])
        wins = rnd.choice([None, 0, 1, 2])
        season = rnd.choice([None, 2000, 2001, 2002])
        out.append((i, key, year, rnd.randint(0, 5), points, wins, season))
    return out


SCHEMA = "id long, k long, year int, day int, points double, wins int, season int"


def test_sequence_numbers_match_row_number(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    order = ["year", "day", "id"]
    got = sequence_numbers(df, ["k"], order, "year", "n").select("id", "n")
    want = df.select("id", F.row_number().over(Window.partitionBy("k").orderBy(*order)).alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_rank_by_levels_matches_rank(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    got = rank_by_levels(df, ["season"], [("points", True), ("wins", True)], "r").select("id", "r")
    window = Window.partitionBy("season").orderBy(
        F.col("points").desc_nulls_last(), F.col("wins").desc_nulls_last()
    )
    want = df.select("id", F.rank().over(window).alias("r"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_rows_at_extreme_keeps_ties(spark):
    df = spark.createDataFrame(_rows(), SCHEMA).where(F.col("points").isNotNull())
    got = rows_at_extreme(df, ["k"], "points", largest=True).select("id")
    best = F.max("points").over(Window.partitionBy("k"))
    want = df.withColumn("b", best).where(F.col("points") == F.col("b")).select("id")
    assert sorted(r.id for r in got.collect()) == sorted(r.id for r in want.collect())
