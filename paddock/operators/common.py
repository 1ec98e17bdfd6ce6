"""Building blocks shared by the analytic transforms over the raw tables.

Repeated rows are removed on the key the archive promises identifies a copy (``resultId`` for
results, ``qualifyId`` for qualifying, race-driver-stop for pit stops and race-driver-lap for
lap times). Deduplicating on that key, rather than on the whole row, lets column pruning keep
the scan narrow.

Lap data is clustered by race: every lap transform groups by race, or by race and something
finer, and a race holds a bounded number of laps, so one hash exchange on ``raceId`` serves the
deduplication, the per-driver windows and the per-lap aggregates that follow it, and no single
driver's laps (one driver holds about a tenth of them) can gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import whole_number
from paddock.tuning import partitions_for


def unique_results(results: DataFrame) -> DataFrame:
    return results.dropDuplicates(["resultId"])


def unique_qualifying(qualifying: DataFrame) -> DataFrame:
    return qualifying.dropDuplicates(["qualifyId"])


def unique_pit_stops(pit_stops: DataFrame) -> DataFrame:
    return pit_stops.dropDuplicates(["raceId", "driverId", "stop"])


def laps_by_race(lap_times: DataFrame, partitions: int | None = None) -> DataFrame:
    """Lap rows, one per race-driver-lap, hash-clustered by race for the work that follows.

    They go into ``partitions`` partitions. Without that number the laps are counted first.
    """
    partitions = partitions or race_partitions(lap_times)
    return lap_times.repartition(partitions, "raceId").dropDuplicates(["raceId", "driverId", "lap"])


def race_partitions(*tables: DataFrame) -> int:
    """Into how many partitions to cluster the rows of ``tables`` by race.

    It follows from their number, so that the memory in which a task groups and sorts its races stays
    the same however long the archive is. Counting the rows of a stored table reads none of its columns.
    """
    return partitions_for(sum(table.count() for table in tables))


def seasons(races: DataFrame, need_date: bool = False) -> DataFrame:
    """``raceId`` with its season and date; only races with a date when ``need_date``."""
    df = races.select(
        "raceId", F.col("year").alias("race_year"), F.col("date").alias("race_date")
    )
    return df.where(F.col("race_date").isNotNull()) if need_date else df


def entries(
    results: DataFrame,
    races: DataFrame,
    need_driver: bool = True,
    need_date: bool = False,
) -> DataFrame:
    """Results rows once per copy, in a known race, with ``race_year``, ``race_date``, ``finish``.

    ``finish`` is the classified place: ``position`` read as a whole number, else NULL.
    """
    df = unique_results(results)
    if need_driver:
        df = df.where(F.col("driverId").isNotNull())
    return df.join(seasons(races, need_date), "raceId", "inner").withColumn(
        "finish", whole_number("position")
    )


def flag_count(condition: Column) -> Column:
    """Rows where ``condition`` holds (NULL counts as false); 0 when none."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def rows_at_extreme(
    df: DataFrame, keys: list[str], value: str, largest: bool = False
) -> DataFrame:
    """Rows of ``df`` whose ``value`` equals the smallest (or largest) value of their group.

    Ties are all kept. The extreme is found with a partial aggregation and joined back on the
    group key, which adaptive execution broadcasts once it has measured the one-row-per-group
    side, so a heavy group never gathers in a single task.
    """
    agg = F.max(value) if largest else F.min(value)
    best = df.groupBy(*keys).agg(agg.alias("_best"))
    return (
        df.join(best, keys, "inner")
        .where(F.col(value) == F.col("_best"))
        .drop("_best")
    )


def teammate_battles(df: DataFrame, place: str) -> DataFrame:
    """Head-to-head of drivers sharing a team in a race, per season, team and driver pair.

    ``df`` has ``raceId``, ``race_year``, ``constructorId``, ``driverId`` and ``place``. Each
    driver's place for a team in a race is the smallest one; team-mates are drivers with rows
    for the same team in the same race. The pairing is an equi-join on (race, team), whose
    groups are the cars one team enters in one race.
    """
    best = df.groupBy("raceId", "race_year", "constructorId", "driverId").agg(
        F.min(place).alias("place")
    )
    a = best.select(
        "raceId", "race_year", "constructorId",
        F.col("driverId").alias("driver_a"), F.col("place").alias("place_a"),
    )
    b = best.select(
        "raceId", "constructorId",
        F.col("driverId").alias("driver_b"), F.col("place").alias("place_b"),
    )
    pairs = a.join(b, ["raceId", "constructorId"], "inner").where(
        F.col("driver_a") < F.col("driver_b")
    )
    return pairs.groupBy(
        "race_year", F.col("constructorId").alias("constructor_id"), "driver_a", "driver_b"
    ).agg(
        F.count(F.lit(1)).alias("races_together"),
        flag_count(F.col("place_a") < F.col("place_b")).alias("a_ahead"),
        flag_count(F.col("place_b") < F.col("place_a")).alias("b_ahead"),
    )


def sequence_numbers(
    df: DataFrame, key: list[str], order: list[str], chunk: str, name: str
) -> DataFrame:
    """Number the rows of each ``key`` group 1, 2, ... in ``order``, without one task per group.

    ``chunk`` must not decrease along ``order`` (for example the year of a date ordered by
    date). Rows are numbered within (key, chunk) by a window, and each chunk's offset is the
    number of the group's rows in earlier chunks, from a window over one row per chunk. A
    heavy group is thus spread over as many tasks as it has chunks.
    """
    local = F.row_number().over(Window.partitionBy(*key, chunk).orderBy(*order))
    sizes = df.groupBy(*key, chunk).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *key, chunk, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")
    )
    return (
        df.withColumn("_local", local)
        .join(offsets, [*key, chunk], "inner")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_local", "_offset")
    )


def rank_by_levels(
    df: DataFrame, partition: list[str], order: list[tuple[str, bool]], name: str
) -> DataFrame:
    """``rank()`` over ``partition`` ordered by ``order`` ((column, descending) pairs, NULLs
    last when descending and first when ascending, as Spark sorts by default), computed on the
    distinct ordering values instead of on every row.

    Ties share a rank and the next rank skips (1, 2, 2, 4). The distinct levels (partition and
    ordering values) are counted; a level's rank is one plus the rows in strictly earlier
    levels, from a window over the levels only; ranks are joined back NULL-safely. A partition
    with many rows but few distinct values (a season of standings: many drivers, few point
    totals) therefore never lands in one task whole.
    """
    columns = [c for c, _ in order]
    sort = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_first() for c, desc in order]
    levels = df.groupBy(*partition, *columns).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*partition).orderBy(*sort).rowsBetween(
        Window.unboundedPreceding, -1
    )
    keys = [*partition, *columns]
    ranked = levels.select(
        *[F.col(c).alias(f"_level_{i}") for i, c in enumerate(keys)],
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) + 1).cast("int").alias(name),
    )
    on = [F.col(c).eqNullSafe(F.col(f"_level_{i}")) for i, c in enumerate(keys)]
    return df.join(ranked, on, "inner").select(*df.columns, name)
