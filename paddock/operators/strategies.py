"""Orders of short, medium and long stints that recur among podium finishers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import whole_number
from paddock.operators.laps import stints
from paddock.sources.sinks import new_run_folder, write_table

WORDS = ("short", "medium", "long")


def strategy_patterns(results: DataFrame, lap_times: DataFrame, pit_stops: DataFrame, min_percent: int = 5) -> DataFrame:
    """Patterns of stints found in at least ``min_percent`` percent of the podiums of races with stops.

    A stint is short with less than a quarter of the driver's recorded laps, medium with less than half,
    else long. A podium has a pattern if its words come in that order among its stints, others between
    them or not. Podiums without recorded laps do not count.

    Podiums are first counted by their whole sequence of stints, of which there are few. Patterns then
    grow by a word at a time from those that were frequent, since a longer one is never more frequent
    than its beginning; each sequence is followed from where the pattern so far ends first.
    """
    spark = results.sparkSession
    place = whole_number("position")
    podiums = results.where(place.between(1, 3)).select("raceId", "driverId").distinct().join(
        pit_stops.select("raceId").distinct(), "raceId", "left_semi"
    )
    raced = stints(lap_times, pit_stops).join(
        podiums, (F.col("race_id") == F.col("raceId")) & (F.col("driver_id") == F.col("driverId")), "left_semi"
    )
    in_order = F.array_sort(F.collect_list(F.struct("stint", "laps")))
    path = f"{new_run_folder(spark, 'stint-sequences')}/sequences"
    write_table(
        raced.groupBy("race_id", "driver_id").agg(in_order.alias("stints"), F.sum("laps").alias("all_laps"))
        .select(F.transform(
            "stints", lambda stint: F.when(4 * stint["laps"] < F.col("all_laps"), WORDS[0])
            .when(2 * stint["laps"] < F.col("all_laps"), WORDS[1]).otherwise(WORDS[2]),
        ).alias("sequence"))
        .groupBy("sequence").agg(F.count(F.lit(1)).alias("n")), path,
    )
    sequences = spark.read.parquet(path)
    podium_count = sequences.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    found = []
    open_ends = sequences.select("sequence", "n", F.array().cast("array<string>").alias("pattern"), F.lit(0).alias("used"))
    while True:
        rest = F.slice("sequence", F.col("used") + 1, F.size("sequence"))
        longer = open_ends.withColumn("word", F.explode(F.array(*map(F.lit, WORDS)))).withColumn(
            "at", F.array_position(rest, F.col("word"))
        ).where("at > 0").select(
            "sequence", "n", F.array_append("pattern", F.col("word")).alias("pattern"), (F.col("used") + F.col("at")).cast("int").alias("used")
        )
        frequent = longer.groupBy("pattern").agg(F.sum("n").alias("podiums")).where(
            F.col("podiums") * 100 >= min_percent * podium_count
        )
        level = f"{new_run_folder(spark, 'stint-patterns')}/level"
        write_table(longer.join(frequent, "pattern"), level)
        open_ends = spark.read.parquet(level)
        if open_ends.isEmpty():
            break
        found.append(open_ends.select("pattern", "podiums").distinct())
    patterns = reduce(DataFrame.union, found) if found else open_ends.select("pattern", "podiums")
    return patterns.select("pattern", "podiums", (F.col("podiums") / podium_count).alias("share"))
