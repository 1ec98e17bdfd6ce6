"""How far the means of the era reports could be chance."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.presentation import ERAS

REDRAWN = 10_000
TAIL = 0.025


def era_report_intervals(race_results: DataFrame, min_entries: int = 50) -> DataFrame:
    """For each row of the era reports its mean points and the range, ``low`` to ``high``, in which 95 %
    of the means would fall if as many results were drawn anew from its own.

    ``REDRAWN`` such means are drawn; the chance to fall below ``low`` or above ``high`` is then right to
    about half a percentage point. The draws depend on the report and name only, so the same results
    give the same range. Without recorded points all three are NULL.

    The draws need only how often each number of points occurs. That is counted for all reports in one
    pass and is as short as the list of scores that exist, however many races there are.
    """
    in_reports = F.filter(F.array(*[
        F.when(F.col("race_year").between(first, last), F.struct(F.lit(report).alias("report"), F.col(key).alias("name")))
        for report, (key, first, last) in ERAS.items()
    ]), lambda row: row.isNotNull())
    scores = (
        race_results.select(F.explode(in_reports).alias("row"), F.col("points").try_cast("decimal(18,8)").alias("points"))
        .groupBy("row", "points").agg(F.count(F.lit(1)).alias("n"))
    )
    recorded = F.col("points").isNotNull()
    rows = scores.groupBy("row").agg(
        F.sum("n").alias("entries"), F.sum(F.when(recorded, F.col("n"))).alias("scored"), F.sum(F.col("points") * F.col("n")).alias("total"),
        F.array_sort(F.collect_list(F.when(recorded, F.struct(F.col("points").cast("double").alias("points"), "n")))).alias("scores"),
    ).where(F.col("entries") >= min_entries)
    redrawn = F.udf(_redrawn_range, "low double, high double", useArrow=True)
    average = F.col("total").cast("double") / F.col("scored")
    one_value = F.size("scores") == 1
    return rows.withColumn("range", redrawn("row.report", "row.name", "scores.points", "scores.n")).select(
        "row.report", "row.name", average.alias("average_points"),
        *[F.when(one_value, average).otherwise(F.col(f"range.{end}")).alias(end) for end in ("low", "high")],
    )


def _redrawn_range(report: str, name: str | None, points: list[float], counts: list[int]) -> tuple[float, float] | None:
    points, counts = np.array(points, dtype=float), np.array(counts, dtype=np.int64)
    if not len(points):
        return None
    random = np.random.default_rng(zlib.crc32(f"{report}:{name}".encode()))
    draws = random.multinomial(counts.sum(), counts / counts.sum(), size=REDRAWN)
    means = np.sort(draws @ points) / counts.sum()
    below = int(TAIL * REDRAWN)
    return float(means[below]), float(means[-below - 1])
