"""Processed to presentation: the wide race-results table, season standings and reports.

``race_results`` joins five processed tables into one row per race entry. ``standings`` ranks
any grouping of it per season (drivers and constructors are two presets), and ``dominance``
reports the entities with enough entries over a range of seasons (four era presets). The
reports built on top (champions, top three, decades, roll-ups, reconciliation) reuse them.

Grouping is by name, not id, throughout: that is the table's meaning, so namesakes merge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import exact_sum, whole_number
from paddock.operators.common import rank_by_levels

RACE_RESULTS_COLUMNS = (
    "race_year",
    "race_name",
    "race_date",
    "circuit_location",
    "grid",
    "fastest_lap",
    "race_time",
    "points",
    "position",
    "team",
    "driver_name",
    "driver_number",
    "driver_nationality",
)


def race_venues(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Each processed race with its circuit's location; races with no known circuit drop out."""
    venue = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    return races.select(
        "race_id",
        "race_year",
        "circuit_id",
        F.col("name").alias("race_name"),
        F.col("date").alias("race_date"),
    ).join(venue, "circuit_id", "inner")


def race_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
) -> DataFrame:
    """One wide row per race entry with its season, race, venue, team and driver.

    Inner joins on every key: an entry with a NULL or unknown race, circuit, driver or team
    drops out, repeated result rows stay, and a key repeated in a dimension multiplies rows.
    ``race_time`` is the entry's own time, not the race start. No ids, no audit columns.

    The fact table is joined once per dimension. Circuits and constructors are fixed-size and
    the planner broadcasts them by their measured size; drivers and races grow with the
    archive, so the planner (and adaptive execution at run time) chooses between a broadcast
    and a shuffle join from their actual size rather than from a hint.
    """
    teams = constructors.select("constructor_id", F.col("name").alias("team"))
    people = drivers.select(
        "driver_id",
        F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    entries = results.select(
        "race_id",
        "driver_id",
        "constructor_id",
        "grid",
        "fastest_lap",
        F.col("time").alias("race_time"),
        "points",
        "position",
    )
    return (
        entries.join(teams, "constructor_id", "inner")
        .join(people, "driver_id", "inner")
        .join(race_venues(races, circuits), "race_id", "inner")
        .select(*RACE_RESULTS_COLUMNS)
    )


def stored_order(df: DataFrame) -> DataFrame:
    """The stored order of race_results: race name ascending, then points descending.

    Remaining ties are unordered; a hash of the row is appended to the sort key (not to the
    output) so the range partitioner can split a heavy tie such as many zero-point entries of
    one race name across tasks instead of sending it to one.
    """
    return df.orderBy(
        F.col("race_name").asc(),
        F.col("points").desc(),
        F.xxhash64(*df.columns),
    )


def wins_count(position: Column | str = "position") -> Column:
    """Entries whose position reads as the whole number 1; 0 when there are none."""
    return F.count_if(F.coalesce(whole_number(position) == 1, F.lit(False)))


def standings(race_results_df: DataFrame, by: list[str]) -> DataFrame:
    """Season standings for any grouping: points, wins and rank within each season.

    One row per distinct ``(race_year, *by)`` (NULL values form their own group).
    ``total_points`` skips NULL and is NULL when all are NULL; ``rank`` orders by points
    descending with NULL last, then wins descending; full ties share a rank and the next rank
    skips (1, 2, 2, 4). Aggregation is partial-then-final, so a heavy group is combined
    map-side before the shuffle; the rank is then computed over the season's distinct
    (points, wins) levels rather than over all of its rows (see ``rank_by_levels``).
    """
    totals = race_results_df.groupBy("race_year", *by).agg(
        exact_sum("points").alias("total_points"),
        wins_count("position").alias("wins"),
    )
    return rank_by_levels(totals, ["race_year"], [("total_points", True), ("wins", True)], "rank")


DRIVER_KEYS = ["driver_name", "driver_nationality", "team"]
TEAM_KEYS = ["team"]


def driver_standings(race_results_df: DataFrame) -> DataFrame:
    return standings(race_results_df, DRIVER_KEYS)


def constructor_standings(race_results_df: DataFrame) -> DataFrame:
    return standings(race_results_df, TEAM_KEYS)


# Season ranges of the four era reports, inclusive at both ends. The eras overlap on purpose:
# the driver reports share 2014, and the team reports share 2014 and 2015.
ERAS: dict[str, tuple[str, int, int]] = {
    "dominant_drivers_recent": ("driver_name", 2014, 2025),
    "dominant_drivers_earlier": ("driver_name", 2004, 2014),
    "dominant_teams_recent": ("team", 2014, 2025),
    "dominant_teams_earlier": ("team", 2004, 2015),
}


def dominance_totals(df: DataFrame, keys: list[str], min_entries: int = 50) -> DataFrame:
    """Entries, total and mean points per group, for groups with at least ``min_entries`` rows.

    ``total_races`` counts rows (entries, non-finishers included). ``average_points`` is the
    mean of the non-NULL points, not total over count.
    """
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_races"),
            exact_sum("points").alias("total_points"),
            F.avg("points").alias("average_points"),
        )
        .where(F.col("total_races") >= min_entries)
    )


def dominance(
    race_results_df: DataFrame,
    key: str,
    first_year: int,
    last_year: int,
    min_entries: int = 50,
) -> DataFrame:
    """Dominant drivers or teams over seasons ``first_year`` to ``last_year`` inclusive.

    The season bounds are pushed to the scan as Parquet filters (and prune partitions when the
    table is partitioned by season). Ordered by mean points, best first.
    """
    in_range = race_results_df.where(F.col("race_year").between(first_year, last_year))
    return dominance_totals(in_range, [key], min_entries).orderBy(
        F.col("average_points").desc_nulls_last()
    )


# The era report as Spark SQL text over a view of race_results, for SQL users.
DOMINANCE_SPARK_SQL = """
SELECT {key}, count(*) AS total_races, sum(points) AS total_points, avg(points) AS average_points
FROM {view}
WHERE race_year BETWEEN {first} AND {last}
GROUP BY {key}
HAVING count(*) >= {min_entries}
ORDER BY average_points DESC NULLS LAST
"""


def dominance_sql(
    spark,
    view: str,
    key: str,
    first_year: int,
    last_year: int,
    min_entries: int = 50,
) -> DataFrame:
    """``dominance`` run as Spark SQL over a registered view of race_results."""
    if key not in ("driver_name", "team"):
        raise ValueError(f"unknown report key {key!r}")
    return spark.sql(
        DOMINANCE_SPARK_SQL.format(
            key=key, view=view, first=int(first_year), last=int(last_year),
            min_entries=int(min_entries),
        )
    )


def dominance_by_decade(race_results_df: DataFrame, min_entries: int = 50) -> DataFrame:
    """Dominant drivers per decade: entries, total and mean points for names with enough entries."""
    decades = race_results_df.where(F.col("race_year").isNotNull()).withColumn(
        "decade", (F.col("race_year") - F.pmod(F.col("race_year"), F.lit(10))).cast("int")
    )
    return dominance_totals(decades, ["decade", "driver_name"], min_entries).orderBy(
        F.col("decade").asc(), F.col("average_points").desc_nulls_last()
    )


def champions(standings_df: DataFrame, top: int = 1) -> DataFrame:
    """Standings rows ranked ``top`` or better in their season; ties are all kept."""
    return standings_df.where(F.col("rank") <= top)


def points_rollup(race_results_df: DataFrame) -> DataFrame:
    """Entries and points rolled up: season-team-driver, season-team, season, grand total.

    ``grouping_level`` 0 to 3 tells a rolled-up NULL from a NULL value. One ``rollup`` gives
    all four levels from a single partial aggregation (an Expand before the exchange).
    """
    return (
        race_results_df.rollup("race_year", "team", "driver_name")
        .agg(
            F.grouping_id().alias("gid"),
            F.count(F.lit(1)).alias("entries"),
            exact_sum("points").alias("total_points"),
        )
        .select(
            # grouping_id bits are 0b111 for the total: count the rolled-up columns.
            F.when(F.col("gid") == 0, 0)
            .when(F.col("gid") == 1, 1)
            .when(F.col("gid") == 3, 2)
            .otherwise(3)
            .cast("int")
            .alias("grouping_level"),
            "race_year",
            "team",
            "driver_name",
            "entries",
            "total_points",
        )
    )


class InconsistentSeasons(RuntimeError):
    """Raised when race results and standings disagree on a season's points."""


def season_points_reconciliation(
    race_results_df: DataFrame,
    driver_standings_df: DataFrame,
    constructor_standings_df: DataFrame,
) -> DataFrame:
    """Per season, the points total of race results, driver standings and team standings.

    One row per distinct season of race_results (NULL included); a total is 0 when the season
    has no non-NULL points. ``consistent`` says whether all three agree. The three inputs are
    reduced to one row per season before the (tiny) joins.
    """

    def per_season(df: DataFrame, column: str, alias: str) -> DataFrame:
        return df.groupBy(F.col("race_year").alias(f"{alias}_year")).agg(
            F.coalesce(exact_sum(column), F.lit(0.0)).alias(alias)
        )

    seasons = per_season(race_results_df, "points", "results_points")
    drivers = per_season(driver_standings_df, "total_points", "driver_points")
    teams = per_season(constructor_standings_df, "total_points", "constructor_points")
    year = F.col("results_points_year")
    joined = seasons.join(drivers, year.eqNullSafe(F.col("driver_points_year")), "left").join(
        teams, year.eqNullSafe(F.col("constructor_points_year")), "left"
    )
    rp = F.col("results_points")
    dp = F.coalesce(F.col("driver_points"), F.lit(0.0))
    cp = F.coalesce(F.col("constructor_points"), F.lit(0.0))
    return joined.select(
        year.alias("race_year"),
        rp.alias("results_points"),
        dp.alias("driver_points"),
        cp.alias("constructor_points"),
        ((rp == dp) & (rp == cp)).alias("consistent"),
    )


def assert_consistent(reconciliation: DataFrame) -> DataFrame:
    """Fail when any season is inconsistent; returns the reconciliation otherwise."""
    bad = reconciliation.where(~F.col("consistent")).select("race_year").limit(20).collect()
    if bad:
        raise InconsistentSeasons(f"points disagree in seasons {[r.race_year for r in bad]}")
    return reconciliation


def era_reports(spark: SparkSession, presentation_root: str) -> DataFrame:
    """The four era reports from the stored race results, one row per report and name.

    Reads only the stored table: raw data that changed since does not show, and a missing table
    is an error. Within a report the best mean comes first.
    """
    stored = spark.read.parquet(f"{presentation_root.rstrip('/')}/race_results")
    reports = []
    for report, (key, first, last) in ERAS.items():
        in_range = stored.where(F.col("race_year").between(first, last))
        reports.append(dominance_totals(in_range, [key]).select(
            F.lit(report).alias("report"), F.col(key).alias("name"), "total_races", "total_points", "average_points"
        ))
    return reduce(DataFrame.unionAll, reports).orderBy("report", F.col("average_points").desc_nulls_last())


def championship_what_if(race_results_df: DataFrame, points_scales: DataFrame) -> DataFrame:
    """Both championships of every season under every season's points scale.

    Entries are first counted per group and place. A group's total under a scale then follows
    from those few counts, so the number of scales multiplies groups, never entries. Entries
    without a place on the scale score nothing; recorded and half points play no part.
    """
    # One short list per season of the sport: the scales reach the driver whole.
    scales = F.array(*[
        F.struct(F.lit(row.year).cast("long").alias("scale_year"),
                 F.array(*[F.lit(p or 0.0).cast("decimal(18,8)") for p in row.points or []])
                 .cast("array<decimal(18,8)>").alias("points"))
        for row in points_scales.select("year", "points").orderBy("year").collect()
    ])
    place = race_results_df.withColumn("place", whole_number("position"))
    championships = []
    for name, keys in (("drivers", DRIVER_KEYS), ("constructors", TEAM_KEYS)):
        groups = (
            place.groupBy("race_year", *keys, "place").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("race_year", *keys).agg(F.collect_list(F.struct("place", "n")).alias("places"))
        )
        championships.append(groups.select(
            F.lit(name).alias("championship"), "race_year",
            *[(F.col(k) if k in keys else F.lit(None).cast("string")).alias(k) for k in DRIVER_KEYS],
            "places", F.explode(scales).alias("scale"),
        ))

    def scored(total: Column, entry: Column) -> Column:
        on_scale = (entry["place"] >= 1) & (entry["place"] <= F.size("scale.points"))
        points = F.when(on_scale, F.get("scale.points", entry["place"] - 1) * entry["n"])
        return (total + F.coalesce(points, F.lit(0))).cast("decimal(38,8)")

    won = F.filter("places", lambda entry: entry["place"] == 1)
    totals = championships[0].unionByName(championships[1]).select(
        "scale.scale_year", "championship", "race_year", *DRIVER_KEYS,
        F.aggregate("places", F.lit(0).cast("decimal(38,8)"), scored).cast("double").alias("total_points"),
        F.coalesce(F.get(won, F.lit(0))["n"], F.lit(0)).cast("long").alias("wins"),
    )
    return rank_by_levels(
        totals, ["scale_year", "championship", "race_year"], [("total_points", True), ("wins", True)], "rank"
    )


# ---------------------------------------------------------------- expected results as SQL (DuckDB)
# Statements of what the queries above return, over the raw tables registered as views under
# their own names. The tests run them in DuckDB and compare with the Spark results.


def sql_whole_number(text: str) -> str:
    """DuckDB text for ``whole_number``: digits only after trimming spaces, else NULL."""
    return (
        f"CASE WHEN regexp_full_match(trim({text}), '[0-9]+') "
        f"THEN TRY_CAST(trim({text}) AS INTEGER) END"
    )


RACE_RESULTS_SQL = """
SELECT ra.year AS race_year, ra.name AS race_name, ra.date AS race_date,
       ci.location AS circuit_location, re.grid, re.fastestLap AS fastest_lap,
       re.time AS race_time, re.points, re.position, co.name AS team,
       d.name.forename || ' ' || d.name.surname AS driver_name,
       d.number AS driver_number, d.nationality AS driver_nationality
FROM results re
JOIN constructors co ON re.constructorId = co.constructorId
JOIN drivers d ON re.driverId = d.driverId
JOIN races ra ON re.raceId = ra.raceId
JOIN circuits ci ON ra.circuitId = ci.circuitId
"""


def _standings_sql(keys: str) -> str:
    return f"""
WITH rr AS ({RACE_RESULTS_SQL}),
t AS (
  SELECT race_year, {keys}, sum(points) AS total_points,
         count(*) FILTER (WHERE {sql_whole_number('position')} = 1) AS wins
  FROM rr GROUP BY race_year, {keys})
SELECT *, CAST(rank() OVER (PARTITION BY race_year
                            ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM t
"""


DRIVER_STANDINGS_SQL = _standings_sql("driver_name, driver_nationality, team")
CONSTRUCTOR_STANDINGS_SQL = _standings_sql("team")


def _dominance_sql(key: str, first: int, last: int) -> str:
    return f"""
WITH rr AS ({RACE_RESULTS_SQL})
SELECT {key}, count(*) AS total_races, sum(points) AS total_points, avg(points) AS average_points
FROM rr WHERE race_year BETWEEN {first} AND {last}
GROUP BY {key} HAVING count(*) >= 50
ORDER BY average_points DESC NULLS LAST
"""


DOMINANCE_SQL = {report: _dominance_sql(*era) for report, era in ERAS.items()}

SEASON_CHAMPIONS_SQL = f"""
SELECT race_year, driver_name, driver_nationality, team, total_points, wins
FROM ({DRIVER_STANDINGS_SQL}) WHERE rank = 1
"""

CONSTRUCTOR_CHAMPIONS_SQL = f"""
SELECT race_year, team, total_points, wins FROM ({CONSTRUCTOR_STANDINGS_SQL}) WHERE rank = 1
"""

TOP3_DRIVERS_PER_SEASON_SQL = f"SELECT * FROM ({DRIVER_STANDINGS_SQL}) WHERE rank <= 3"

DOMINANCE_BY_DECADE_SQL = f"""
WITH rr AS ({RACE_RESULTS_SQL})
SELECT CAST(race_year - race_year % 10 AS INTEGER) AS decade, driver_name,
       count(*) AS total_races, sum(points) AS total_points, avg(points) AS average_points
FROM rr WHERE race_year IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 50
ORDER BY decade, average_points DESC NULLS LAST
"""

POINTS_ROLLUP_SQL = f"""
WITH rr AS ({RACE_RESULTS_SQL})
SELECT CAST(CASE grouping(race_year, team, driver_name)
              WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS grouping_level,
       race_year, team, driver_name, count(*) AS entries, sum(points) AS total_points
FROM rr GROUP BY ROLLUP (race_year, team, driver_name)
"""

SEASON_POINTS_RECONCILIATION_SQL = f"""
WITH rr AS ({RACE_RESULTS_SQL}),
s AS (SELECT race_year, coalesce(sum(points), 0) AS results_points FROM rr GROUP BY race_year),
d AS (SELECT race_year, sum(total_points) AS p FROM ({DRIVER_STANDINGS_SQL}) GROUP BY race_year),
c AS (SELECT race_year, sum(total_points) AS p FROM ({CONSTRUCTOR_STANDINGS_SQL}) GROUP BY race_year)
SELECT s.race_year, s.results_points,
       coalesce(d.p, 0) AS driver_points, coalesce(c.p, 0) AS constructor_points,
       s.results_points = coalesce(d.p, 0) AND s.results_points = coalesce(c.p, 0) AS consistent
FROM s LEFT JOIN d ON s.race_year IS NOT DISTINCT FROM d.race_year
       LEFT JOIN c ON s.race_year IS NOT DISTINCT FROM c.race_year
"""

_WHAT_IF_TOTALS = """
SELECT s.year AS scale_year, '{name}' AS championship, race_year, {driver}, team,
       sum(coalesce(s.points[{place}], 0)) AS total_points, count(*) FILTER ({place} = 1) AS wins
FROM race_results_view CROSS JOIN points_scales s GROUP BY ALL
"""
CHAMPIONSHIP_WHAT_IF_SQL = f"""
WITH race_results_view AS ({RACE_RESULTS_SQL}), totals AS (
{_WHAT_IF_TOTALS.format(name="drivers", driver="driver_name, driver_nationality", place=sql_whole_number("position"))}
UNION ALL
{_WHAT_IF_TOTALS.format(
    name="constructors", driver="NULL AS driver_name, NULL AS driver_nationality", place=sql_whole_number("position"))}
)
SELECT *, CAST(rank() OVER (PARTITION BY scale_year, championship, race_year ORDER BY total_points DESC, wins DESC)
               AS INTEGER) AS rank
FROM totals
"""
