"""Lap-by-lap timing: fastest laps, pace, leaders, overtakes, gaps, stints and neutralised laps.

Every transform starts from :func:`paddock.operators.common.laps_by_race`, which removes
repeated rows (late copies included) and hash-clusters the laps by race. The windows and
aggregates that follow are keyed by race, race-driver or race-lap, so Spark reuses that one
exchange instead of shuffling the largest table again, and every group is bounded by the
size of one race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.common import flag_count, laps_by_race, race_partitions, unique_pit_stops

def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """The fastest lap of each race with its driver and lap number; ties are all kept.

    The minimum is combined before anything is shuffled (repeated rows cannot change it), and
    only the few laps that reach it are joined back and deduplicated.
    """
    best = lap_times.groupBy("raceId").agg(F.min("milliseconds").alias("milliseconds"))
    return (
        lap_times.join(best, ["raceId", "milliseconds"])
        .dropDuplicates(["raceId", "driverId", "lap"])
        .select(
            F.col("raceId").alias("race_id"),
            F.col("driverId").alias("driver_id"),
            "lap",
            "milliseconds",
        )
    )


def driver_race_pace(lap_times: DataFrame) -> DataFrame:
    """Per race and driver: laps, best, mean, exact median and sample deviation of lap times.

    Rows are unique per race, driver and lap here, so counting laps counts distinct laps.
    """
    return laps_by_race(lap_times).groupBy(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")
    ).agg(
        F.count("lap").alias("laps"),
        F.min("milliseconds").alias("best_ms"),
        F.avg("milliseconds").alias("mean_ms"),
        F.median("milliseconds").alias("median_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"),
    )


def lead_changes(lap_times: DataFrame) -> DataFrame:
    """Lead changes and distinct leaders per race from lap-by-lap positions.

    The leader of a lap is the one driver in position 1 (undefined when none or several). A
    change is counted at lap n when the leaders of laps n and n - 1 are both defined and differ.
    """
    per_lap = laps_by_race(lap_times).groupBy("raceId", "lap").agg(
        flag_count(F.col("position") == 1).alias("n_first"),
        F.max(F.when(F.col("position") == 1, F.col("driverId"))).alias("first_driver"),
    )
    leader = F.when(F.col("n_first") == 1, F.col("first_driver"))
    by_lap = Window.partitionBy("raceId").orderBy("lap")
    laps = per_lap.select("raceId", "lap", leader.alias("leader")).withColumn(
        "prev_lap", F.lag("lap").over(by_lap)
    ).withColumn("prev_leader", F.lag("leader").over(by_lap))
    changed = (
        (F.col("prev_lap") == F.col("lap") - 1)
        & F.col("leader").isNotNull()
        & F.col("prev_leader").isNotNull()
        & (F.col("leader") != F.col("prev_leader"))
    )
    return laps.groupBy(F.col("raceId").alias("race_id")).agg(
        F.count(F.lit(1)).alias("laps_recorded"),
        F.countDistinct("leader").alias("leaders"),
        flag_count(changed).alias("lead_changes"),
    )


def overtakes_per_race(lap_times: DataFrame) -> DataFrame:
    """Places each driver gained and lost on track from one lap to the next, per race.

    Only laps n and n - 1 both recorded are compared; nothing is compared across a gap.
    """
    by_lap = Window.partitionBy("raceId", "driverId").orderBy("lap")
    laps = laps_by_race(lap_times).withColumn("prev_lap", F.lag("lap").over(by_lap)).withColumn(
        "prev_position", F.lag("position").over(by_lap)
    )
    change = F.when(
        F.col("prev_lap") == F.col("lap") - 1, F.col("prev_position") - F.col("position")
    )
    return laps.groupBy(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")
    ).agg(
        F.coalesce(F.sum(F.when(change > 0, change)), F.lit(0)).cast("bigint").alias("places_gained"),
        F.coalesce(F.sum(F.when(change < 0, -change)), F.lit(0)).cast("bigint").alias("places_lost"),
    )


def gap_to_leader(lap_times: DataFrame) -> DataFrame:
    """Elapsed race time of every driver at every lap and its gap to the fastest at that lap."""
    running = (
        Window.partitionBy("raceId", "driverId")
        .orderBy("lap")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    elapsed = laps_by_race(lap_times).withColumn(
        "cumulative_ms", F.sum(F.col("milliseconds").cast("bigint")).over(running)
    )
    return elapsed.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "lap",
        "cumulative_ms",
        (
            F.col("cumulative_ms")
            - F.min("cumulative_ms").over(Window.partitionBy("raceId", "lap"))
        ).alias("gap_ms"),
    )


def stint_laps(lap_times: DataFrame, pit_stops: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every recorded lap with its stint number.

    Stint k holds the laps after the (k-1)-th distinct pit lap up to and including the k-th.
    Pit laps are merged into the lap stream as markers sorted just after the lap they share a
    number with, so a running count of markers gives each lap's stint without a range join. Laps and
    markers are shuffled together, once, by race, into ``partitions`` partitions. Without that number both
    tables are counted first.
    """
    pits = pit_stops.where(F.col("lap").isNotNull()).select(
        "raceId", "driverId", "lap", F.lit(None).cast("int").alias("milliseconds"), F.lit(1).alias("is_pit")
    )
    marked = (
        lap_times.select("raceId", "driverId", "lap", "milliseconds", F.lit(0).alias("is_pit")).unionByName(pits)
        .repartition(partitions or race_partitions(lap_times, pit_stops), "raceId")
        .dropDuplicates(["raceId", "driverId", "lap", "is_pit"])
    )
    before = (
        Window.partitionBy("raceId", "driverId")
        .orderBy("lap", "is_pit")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        marked
        .withColumn("stint", (F.sum("is_pit").over(before) + 1).cast("int"))
        .where(F.col("is_pit") == 0)
        .drop("is_pit")
    )


def stints(lap_times: DataFrame, pit_stops: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each driver's race split into stints between pit stops: lap range, length, mean pace."""
    return stint_laps(lap_times, pit_stops, partitions).groupBy(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stint"
    ).agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"),
        F.avg("milliseconds").alias("mean_ms"),
    )


def tyre_degradation(lap_times: DataFrame, pit_stops: DataFrame, min_laps: int = 5) -> DataFrame:
    """Least-squares slope of lap time on lap number within each stint of ``min_laps`` or more.

    The first and last recorded lap of the stint are left out of the fit.
    """
    stint = Window.partitionBy("raceId", "driverId", "stint")
    laps = (
        stint_laps(lap_times, pit_stops)
        .withColumn("n", F.count(F.lit(1)).over(stint))
        .withColumn("first", F.min("lap").over(stint))
        .withColumn("last", F.max("lap").over(stint))
        .where(
            (F.col("n") >= min_laps)
            & (F.col("lap") != F.col("first"))
            & (F.col("lap") != F.col("last"))
        )
    )
    return laps.groupBy(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stint"
    ).agg(
        F.count(F.lit(1)).alias("laps_used"),
        F.regr_slope(F.col("milliseconds").cast("double"), F.col("lap")).alias("slope_ms_per_lap"),
    )


def neutralized_laps(lap_times: DataFrame, factor: float = 1.25, partitions: int | None = None) -> DataFrame:
    """Laps whose median time exceeds ``factor`` times the race's median: the field slowed.

    Both medians are exact. The race's median is found beside its laps, which are clustered by race
    already, so the laps are read and shuffled once. A lap of no known race has no median to exceed.
    ``partitions`` is that of ``laps_by_race``.
    """
    race_median = F.when(F.col("raceId").isNotNull(), F.median("milliseconds").over(Window.partitionBy("raceId")))
    laps = laps_by_race(lap_times, partitions).withColumn("race_median_ms", race_median)
    per_lap = laps.groupBy(F.col("raceId").alias("race_id"), "lap").agg(
        F.count(F.lit(1)).alias("drivers"),
        F.median("milliseconds").alias("lap_median_ms"),
        F.first("race_median_ms").alias("race_median_ms"),
    )
    return per_lap.where(F.col("lap_median_ms") > F.lit(factor) * F.col("race_median_ms"))


def lap_gaps(lap_times: DataFrame) -> DataFrame:
    """Whole-number laps missing from a driver's record between lap 1 and the last recorded lap.

    Only the gaps are expanded: each recorded whole lap is compared with the previous one (a
    sentinel just past the last lap closes the range), so the work is proportional to the laps
    present plus the laps missing.
    """
    laps = lap_times.select("raceId", "driverId", "lap")
    whole = laps.where(F.col("lap") == F.floor("lap")).select(
        "raceId", "driverId", F.col("lap").cast("int").alias("n")
    )
    sentinel = laps.groupBy("raceId", "driverId").agg(
        (F.floor(F.max("lap")) + 1).cast("int").alias("n")
    )
    marks = whole.unionByName(sentinel).repartition(race_partitions(lap_times), "raceId").distinct()
    prev = F.lag("n", 1, 0).over(Window.partitionBy("raceId", "driverId").orderBy("n"))
    gaps = marks.withColumn("prev", prev).where(F.col("n") - F.col("prev") > 1)
    return gaps.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.explode(F.sequence(F.col("prev") + 1, F.col("n") - 1)).alias("missing_lap"),
    )


def dedupe_lap_times(lap_times: DataFrame) -> DataFrame:
    """One row per distinct whole lap row, late and repeated copies collapsed; ids snake-cased."""
    return (
        lap_times.select(
            F.col("raceId").alias("race_id"),
            F.col("driverId").alias("driver_id"),
            "lap",
            "position",
            "time",
            "milliseconds",
        )
        .repartition(race_partitions(lap_times), "race_id")
        .distinct()
    )


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_LAPS = "(SELECT DISTINCT * FROM lap_times)"

FASTEST_LAP_PER_RACE_SQL = f"""
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds
FROM (SELECT *, min(milliseconds) OVER (PARTITION BY raceId) AS best FROM {_LAPS})
WHERE milliseconds = best
"""

DRIVER_RACE_PACE_SQL = f"""
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT lap) AS laps,
       min(milliseconds) AS best_ms, avg(milliseconds) AS mean_ms,
       CAST(median(milliseconds) AS DOUBLE) AS median_ms, stddev_samp(milliseconds) AS stddev_ms
FROM {_LAPS} GROUP BY ALL
"""

LEAD_CHANGES_SQL = f"""
WITH pl AS (
  SELECT raceId, lap,
         CASE WHEN count(*) FILTER (WHERE position = 1) = 1
              THEN max(driverId) FILTER (WHERE position = 1) END AS leader
  FROM {_LAPS} GROUP BY ALL),
l AS (
  SELECT *, lag(lap) OVER w AS prev_lap, lag(leader) OVER w AS prev_leader
  FROM pl WINDOW w AS (PARTITION BY raceId ORDER BY lap))
SELECT raceId AS race_id, count(*) AS laps_recorded, count(DISTINCT leader) AS leaders,
       count(*) FILTER (WHERE prev_lap = lap - 1 AND leader <> prev_leader) AS lead_changes
FROM l GROUP BY raceId
"""

OVERTAKES_PER_RACE_SQL = f"""
WITH l AS (
  SELECT raceId, driverId,
         CASE WHEN lag(lap) OVER w = lap - 1 THEN lag(position) OVER w - position END AS ch
  FROM {_LAPS} WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap))
SELECT raceId AS race_id, driverId AS driver_id,
       CAST(coalesce(sum(ch) FILTER (WHERE ch > 0), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(-ch) FILTER (WHERE ch < 0), 0) AS BIGINT) AS places_lost
FROM l GROUP BY ALL
"""

GAP_TO_LEADER_SQL = f"""
WITH c AS (
  SELECT raceId, driverId, lap,
         CAST(sum(milliseconds) OVER (PARTITION BY raceId, driverId ORDER BY lap
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_ms
  FROM {_LAPS})
SELECT raceId AS race_id, driverId AS driver_id, lap, cumulative_ms,
       cumulative_ms - min(cumulative_ms) OVER (PARTITION BY raceId, lap) AS gap_ms
FROM c
"""

_STINT_LAPS = f"""
SELECT l.raceId, l.driverId, l.lap, l.milliseconds,
       CAST(1 + (SELECT count(DISTINCT p.lap) FROM pit_stops p
                 WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap < l.lap)
            AS INTEGER) AS stint
FROM {_LAPS} l
"""

STINTS_SQL = f"""
SELECT raceId AS race_id, driverId AS driver_id, stint, min(lap) AS first_lap,
       max(lap) AS last_lap, count(*) AS laps, avg(milliseconds) AS mean_ms
FROM ({_STINT_LAPS}) GROUP BY ALL
"""

TYRE_DEGRADATION_SQL = f"""
WITH s AS (
  SELECT *, count(*) OVER w AS n, min(lap) OVER w AS f, max(lap) OVER w AS l
  FROM ({_STINT_LAPS}) WINDOW w AS (PARTITION BY raceId, driverId, stint))
SELECT raceId AS race_id, driverId AS driver_id, stint, count(*) AS laps_used,
       regr_slope(milliseconds, lap) AS slope_ms_per_lap
FROM s WHERE n >= 5 AND lap <> f AND lap <> l GROUP BY ALL
"""

NEUTRALIZED_LAPS_SQL = f"""
WITH r AS (SELECT raceId, median(milliseconds) AS rm FROM {_LAPS} GROUP BY raceId),
pl AS (SELECT raceId, lap, count(*) AS drivers, median(milliseconds) AS lm FROM {_LAPS} GROUP BY ALL)
SELECT pl.raceId AS race_id, lap, drivers, CAST(lm AS DOUBLE) AS lap_median_ms,
       CAST(rm AS DOUBLE) AS race_median_ms
FROM pl JOIN r ON pl.raceId = r.raceId WHERE lm > 1.25 * rm
"""

LAP_GAPS_SQL = """
WITH m AS (SELECT raceId, driverId, max(lap) AS m FROM lap_times GROUP BY ALL),
n AS (SELECT raceId, driverId, CAST(unnest(range(1, CAST(floor(m) AS BIGINT) + 1)) AS INTEGER) AS n FROM m)
SELECT raceId AS race_id, driverId AS driver_id, n AS missing_lap FROM n
WHERE NOT EXISTS (SELECT 1 FROM lap_times l
                  WHERE l.raceId = n.raceId AND l.driverId = n.driverId AND l.lap = n.n)
"""

DEDUPE_LAP_TIMES_SQL = """
SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds
FROM lap_times
"""


def teammate_pace_gap(lap_times: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Lap-time gap between team-mates on the laps both completed, per season, team and pair.

    Team-mates are drivers with results rows (once per copy, known race) for the same team in
    the same race; ``driver_a`` < ``driver_b``. For each lap of that race recorded for both,
    the gap is driver_a's time minus driver_b's (positive: driver_a slower). ``laps_compared``,
    ``median_gap_ms`` (exact) and ``mean_gap_ms`` summarise the gaps of the season.

    The pairs come from an equi-join on (race, team), whose groups are one team's cars; each
    side's laps are then joined on (race, driver) and matched on (race, lap), so no lap is
    compared with any lap but the team-mate's.
    """
    from paddock.operators.common import entries

    cars = (
        entries(results, races)
        .select("raceId", "race_year", "constructorId", "driverId")
        .distinct()
    )
    a = cars.withColumnRenamed("driverId", "driver_a")
    b = cars.select("raceId", "constructorId", F.col("driverId").alias("driver_b"))
    pairs = a.join(b, ["raceId", "constructorId"]).where(F.col("driver_a") < F.col("driver_b"))
    laps = laps_by_race(lap_times).select("raceId", "driverId", "lap", "milliseconds")
    a_laps = laps.select(
        "raceId", F.col("driverId").alias("driver_a"), "lap", F.col("milliseconds").alias("ms_a")
    )
    b_laps = laps.select(
        "raceId", F.col("driverId").alias("driver_b"), "lap", F.col("milliseconds").alias("ms_b")
    )
    both = pairs.join(a_laps, ["raceId", "driver_a"]).join(b_laps, ["raceId", "driver_b", "lap"])
    return both.groupBy(
        "race_year", F.col("constructorId").alias("constructor_id"), "driver_a", "driver_b"
    ).agg(
        F.count(F.lit(1)).alias("laps_compared"),
        F.median(F.col("ms_a") - F.col("ms_b")).alias("median_gap_ms"),
        F.avg(F.col("ms_a") - F.col("ms_b")).alias("mean_gap_ms"),
    )


TEAMMATE_PACE_GAP_SQL = """
WITH cars AS (
  SELECT DISTINCT re.raceId, ra.year AS race_year, re.constructorId, re.driverId
  FROM (SELECT DISTINCT * FROM results) re JOIN races ra ON re.raceId = ra.raceId
  WHERE re.driverId IS NOT NULL),
pairs AS (
  SELECT a.raceId, a.race_year, a.constructorId, a.driverId AS driver_a, b.driverId AS driver_b
  FROM cars a JOIN cars b
    ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId),
laps AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times)
SELECT p.race_year, p.constructorId AS constructor_id, p.driver_a, p.driver_b,
       count(*) AS laps_compared,
       CAST(median(la.milliseconds - lb.milliseconds) AS DOUBLE) AS median_gap_ms,
       avg(la.milliseconds - lb.milliseconds) AS mean_gap_ms
FROM pairs p
JOIN laps la ON la.raceId = p.raceId AND la.driverId = p.driver_a
JOIN laps lb ON lb.raceId = p.raceId AND lb.driverId = p.driver_b AND lb.lap = la.lap
GROUP BY ALL
"""


def safety_car_impact(lap_times: DataFrame, pit_stops: DataFrame, factor: float = 1.25) -> DataFrame:
    """What neutralised laps did to each race that had them.

    Neutralised laps are those ``neutralized_laps`` finds. Per race: ``neutralized_laps``
    counts them; ``pit_stops`` counts distinct stops (race, driver, stop) made on them;
    ``places_changed`` sums, over drivers, the absolute position change into a neutralised
    lap n from lap n - 1 where both laps are recorded.
    """
    changed = F.when(F.col("prev_lap") == F.col("lap") - 1, F.abs(F.col("prev_position") - F.col("position")))
    slow = (
        _with_previous_lap(laps_by_race(lap_times), factor)
        .where("neutralized")
        .groupBy("raceId", "lap")
        .agg(F.sum(changed).alias("places"))
    )
    stops = unique_pit_stops(pit_stops).groupBy("raceId", "lap").agg(F.count(F.lit(1)).alias("stops"))
    return slow.join(stops, ["raceId", "lap"], "left").groupBy(F.col("raceId").alias("race_id")).agg(
        F.count(F.lit(1)).alias("neutralized_laps"),
        F.coalesce(F.sum("stops"), F.lit(0)).cast("bigint").alias("pit_stops"),
        F.coalesce(F.sum("places"), F.lit(0)).cast("bigint").alias("places_changed"),
    )


def _with_previous_lap(laps: DataFrame, factor: float) -> DataFrame:
    """``laps`` with the driver's ``prev_lap`` and ``prev_position``, and whether the field was
    ``neutralized`` on the lap. Laps clustered by race are not shuffled again."""
    by_lap = Window.partitionBy("raceId", "driverId").orderBy("lap")
    lap_median = F.median("milliseconds").over(Window.partitionBy("raceId", "lap"))
    race_median = F.median("milliseconds").over(Window.partitionBy("raceId"))
    return (
        laps.where(F.col("raceId").isNotNull())
        .withColumn("prev_lap", F.lag("lap").over(by_lap))
        .withColumn("prev_position", F.lag("position").over(by_lap))
        .withColumn("neutralized", F.coalesce(lap_median > F.lit(factor) * race_median, F.lit(False)))
    )


SAFETY_CAR_IMPACT_SQL = f"""
WITH slow AS (SELECT race_id AS raceId, lap FROM ({NEUTRALIZED_LAPS_SQL})),
stops AS (
  SELECT p.raceId, count(*) AS pit_stops
  FROM (SELECT DISTINCT * FROM pit_stops) p JOIN slow s ON p.raceId = s.raceId AND p.lap = s.lap
  GROUP BY p.raceId),
l AS (
  SELECT raceId, driverId, lap, position,
         lag(lap) OVER w AS prev_lap, lag(position) OVER w AS prev_position
  FROM {_LAPS} WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap)),
moves AS (
  SELECT l.raceId, sum(abs(l.prev_position - l.position)) AS places
  FROM l JOIN slow s ON l.raceId = s.raceId AND l.lap = s.lap
  WHERE l.prev_lap = l.lap - 1 GROUP BY l.raceId),
n AS (SELECT raceId, count(*) AS neutralized_laps FROM slow GROUP BY raceId)
SELECT n.raceId AS race_id, n.neutralized_laps,
       CAST(coalesce(stops.pit_stops, 0) AS BIGINT) AS pit_stops,
       CAST(coalesce(moves.places, 0) AS BIGINT) AS places_changed
FROM n LEFT JOIN stops ON n.raceId = stops.raceId LEFT JOIN moves ON n.raceId = moves.raceId
"""


def overtakes_under_green(
    lap_times: DataFrame, pit_stops: DataFrame, races: DataFrame, factor: float = 1.25
) -> DataFrame:
    """Places gained and lost on track per driver and season, racing laps only.

    A lap n is compared with lap n - 1 when both are recorded for the driver, n is not a
    neutralised lap of the race (as ``neutralized_laps`` finds them), and the driver made no
    pit stop on lap n or n - 1. ``laps_compared`` counts such laps.
    """
    columns = ["raceId", "driverId", "lap", "position", "milliseconds"]
    nothing = F.lit(None).cast("int")
    pits = pit_stops.where(F.col("driverId").isNotNull()).select(
        "raceId", "driverId", "lap", nothing.alias("position"), nothing.alias("milliseconds"), F.lit(True).alias("pit")
    )
    laps = (
        lap_times.select(*columns, F.lit(False).alias("pit")).unionByName(pits)
        .repartition(race_partitions(lap_times, pit_stops), "raceId")
        .groupBy("raceId", "driverId", "lap")
        .agg(
            F.max("position").alias("position"), F.max("milliseconds").alias("milliseconds"),
            F.max("pit").alias("pit"), F.min("pit").alias("unrecorded"),
        )
        .where(~F.col("unrecorded"))
    )
    prev_pit = F.lag("pit").over(Window.partitionBy("raceId", "driverId").orderBy("lap"))
    moves = (
        _with_previous_lap(laps.withColumn("prev_pit", prev_pit), factor)
        .where((F.col("prev_lap") == F.col("lap") - 1) & ~F.col("neutralized") & ~F.col("pit") & ~F.col("prev_pit"))
        .withColumn("change", F.col("prev_position") - F.col("position"))
    )
    season = races.select("raceId", F.col("year").alias("race_year"))
    return moves.join(season, "raceId").groupBy(
        "race_year", F.col("driverId").alias("driver_id")
    ).agg(
        F.count(F.lit(1)).alias("laps_compared"),
        F.coalesce(F.sum(F.when(F.col("change") > 0, F.col("change"))), F.lit(0)).cast("bigint").alias("places_gained"),
        F.coalesce(F.sum(F.when(F.col("change") < 0, -F.col("change"))), F.lit(0)).cast("bigint").alias("places_lost"),
    )


OVERTAKES_UNDER_GREEN_SQL = f"""
WITH slow AS (SELECT race_id AS raceId, lap FROM ({NEUTRALIZED_LAPS_SQL})),
pits AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
l AS (
  SELECT raceId, driverId, lap, position,
         lag(lap) OVER w AS prev_lap, lag(position) OVER w AS prev_position
  FROM {_LAPS} WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap)),
m AS (
  SELECT l.*, l.prev_position - l.position AS ch FROM l
  WHERE l.prev_lap = l.lap - 1
    AND NOT EXISTS (SELECT 1 FROM slow s WHERE s.raceId = l.raceId AND s.lap = l.lap)
    AND NOT EXISTS (SELECT 1 FROM pits p WHERE p.raceId = l.raceId AND p.driverId = l.driverId
                    AND (p.lap = l.lap OR p.lap = l.prev_lap)))
SELECT ra.year AS race_year, m.driverId AS driver_id, count(*) AS laps_compared,
       CAST(coalesce(sum(ch) FILTER (WHERE ch > 0), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(-ch) FILTER (WHERE ch < 0), 0) AS BIGINT) AS places_lost
FROM m JOIN races ra ON m.raceId = ra.raceId GROUP BY ALL
"""
