"""Approximate aggregates with stated error bounds: distinct counts and lap-time quantiles.

Both use mergeable sketches (HyperLogLog++ and Greenwald-Khanna summaries) that Spark builds
per partition and merges after the shuffle, so a heavy season or circuit costs one small sketch
per task rather than a gathered list of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; a 5% bound is then about five
# standard deviations away.
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile sketch: the returned value's rank is within n / accuracy of the
# exact rank, well inside a 1% bound.
QUANTILE_ACCURACY = 10_000


def approx_distinct_drivers_per_season(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season: exact entries and an estimate of the distinct drivers (within 5%)."""
    rows = results.where(F.col("driverId").isNotNull()).join(
        races.select("raceId", F.col("year").alias("race_year")), "raceId", "inner"
    )
    return rows.groupBy("race_year").agg(
        F.count(F.lit(1)).alias("entries"),
        F.approx_count_distinct("driverId", rsd=DISTINCT_RSD).alias("approx_drivers"),
    )


def approx_lap_time_quantiles(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Per circuit: exact lap count and approximate 10th, 50th and 90th percentile lap times."""
    rows = lap_times.select("raceId", "milliseconds").join(
        races.where(F.col("circuitId").isNotNull()).select("raceId", "circuitId"), "raceId", "inner"
    )
    q = F.percentile_approx("milliseconds", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy(F.col("circuitId").alias("circuit_id")).agg(
        F.count(F.lit(1)).alias("laps"), q.alias("q")
    ).select(
        "circuit_id",
        "laps",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )


# Sizes of the stored summaries: 2 ** 14 registers keep distinct counts within about 1 %, and 1000
# kept values keep ranks within about 0.5 %, both far inside the bounds below.
DISTINCT_REGISTERS = 14
KEPT_VALUES = 1000


def season_summaries(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """One row per season with laps: their number, and sketches of who drove them and how fast.

    A summary has a fixed size, however many laps its season has, and can be merged with others.
    """
    season = races.select("raceId", F.col("year").alias("race_year"))
    return lap_times.select("raceId", "driverId", "milliseconds").join(season, "raceId").groupBy("race_year").agg(
        F.count(F.lit(1)).alias("laps"),
        F.hll_sketch_agg("driverId", F.lit(DISTINCT_REGISTERS)).alias("drivers"),
        F.kll_sketch_agg_bigint(F.col("milliseconds").cast("bigint"), F.lit(KEPT_VALUES)).alias("times"),
    )


def season_ranges(summaries: DataFrame) -> DataFrame:
    """Laps, distinct drivers (within 5 %) and lap-time quantiles (rank within 1 %) of every range of
    seasons, from the stored ``season_summaries`` alone.

    All ranges that begin in one season are answered in one go, merging one more summary for each.
    """
    years = [row.race_year for row in summaries.select("race_year").collect()]  # one number per season
    first = F.filter(F.array(*map(F.lit, years)).cast("array<int>"), lambda year: year <= F.col("race_year"))
    so_far = Window.partitionBy("first_year").orderBy("race_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = summaries.withColumn("first_year", F.explode(first)).select(
        "first_year", F.col("race_year").cast("int").alias("last_year"), F.sum("laps").over(so_far).alias("laps"),
        F.hll_sketch_estimate(F.hll_union_agg("drivers").over(so_far)).alias("approx_drivers"),
        F.kll_merge_agg_bigint("times").over(so_far).alias("times"),
    )
    return merged.select("*", *[
        F.kll_sketch_get_quantile_bigint("times", F.lit(q)).cast("int").alias(name)
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))
    ]).drop("times")
