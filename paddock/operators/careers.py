"""Driver and team records from the results table: careers, seasons, streaks, spells, duels.

All transforms take the raw ``results`` (and ``races`` and dimension tables where needed),
count repeated result rows once, and key on ids rather than names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import (
    PLACEHOLDER,
    decimal_value,
    digits_value,
    exact_sum,
    full_name,
    iso_date,
    whole_number,
)
from paddock.operators.common import (
    entries,
    flag_count,
    rank_by_levels,
    rows_at_extreme,
    seasons,
    sequence_numbers,
    teammate_battles,
    unique_qualifying,
    unique_results,
)
from paddock.operators.presentation import sql_whole_number


def driver_career_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    """Career totals per driver id: seasons, entries, wins, podiums, points and best finish."""
    e = entries(results, races)
    return e.groupBy(F.col("driverId").alias("driver_id")).agg(
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
        F.countDistinct("race_year").alias("seasons"),
        F.count(F.lit(1)).alias("entries"),
        flag_count(F.col("finish") == 1).alias("wins"),
        flag_count(F.col("finish").between(1, 3)).alias("podiums"),
        exact_sum("points").alias("total_points"),
        F.min("finish").alias("best_finish"),
    )


def constructor_season_summary(
    results: DataFrame, races: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Per team id and season: entries, wins, podiums, unclassified entries and rate, points."""
    e = entries(results, races, need_driver=False)
    per_season = e.groupBy(
        F.col("constructorId").alias("constructor_id"), "race_year"
    ).agg(
        F.count(F.lit(1)).alias("entries"),
        flag_count(F.col("finish") == 1).alias("wins"),
        flag_count(F.col("finish").between(1, 3)).alias("podiums"),
        flag_count(F.col("finish").isNull()).alias("not_classified"),
        exact_sum("points").alias("total_points"),
    )
    names = constructors.select(
        F.col("constructorId").alias("constructor_id"), F.col("name").alias("team")
    )
    return per_season.join(names, "constructor_id", "left").select(
        "constructor_id",
        "race_year",
        "team",
        "entries",
        "wins",
        "podiums",
        "not_classified",
        (F.col("not_classified") / F.col("entries")).alias("not_classified_rate"),
        "total_points",
    )


def win_streaks(results: DataFrame, races: DataFrame) -> DataFrame:
    """Longest run of consecutive race wins for every driver who won at least once.

    A driver's races are ordered by date, then race id; a race is a win when any of the
    driver's entries in it is classified first. Runs are found as islands: among the winning
    races, race number minus win number is constant along a run. Both numberings are built per
    driver and year (see ``sequence_numbers``), so a long career is spread over many tasks.
    """
    per_race = (
        entries(results, races, need_date=True)
        .groupBy("driverId", "raceId", "race_date")
        .agg(F.max(F.coalesce(F.col("finish") == 1, F.lit(False))).alias("won"))
        .withColumn("year", F.year("race_date"))
    )
    numbered = sequence_numbers(per_race, ["driverId"], ["race_date", "raceId"], "year", "race_no")
    wins = sequence_numbers(numbered.where("won"), ["driverId"], ["race_no"], "year", "win_no")
    runs = wins.groupBy("driverId", (F.col("race_no") - F.col("win_no")).alias("island")).agg(
        F.count(F.lit(1)).alias("length"),
        F.min("race_no").alias("start_no"),
        F.min_by("raceId", "race_no").alias("first_race"),
        F.max_by("raceId", "race_no").alias("last_race"),
    )
    # The longest run wins; among equally long runs the earliest (smallest start) wins.
    best = runs.groupBy("driverId").agg(
        F.max(
            F.struct(
                F.col("length"),
                (-F.col("start_no")).alias("neg_start"),
                F.col("first_race"),
                F.col("last_race"),
            )
        ).alias("best"),
        F.sum("length").alias("total_wins"),
    )
    return best.select(
        F.col("driverId").alias("driver_id"),
        F.col("best.length").alias("longest_streak"),
        F.col("best.first_race").alias("streak_first_race_id"),
        F.col("best.last_race").alias("streak_last_race_id"),
        "total_wins",
    )


def driver_team_history(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's spells with teams: maximal runs of consecutive entries with one team.

    Entries are ordered by date, race id and team id (result id breaks the remaining ties so
    both numberings agree); entry number minus the entry number within the team is constant
    along a spell. A return to an earlier team starts a new spell. Numbering is per driver and
    year, so a long career is spread over many tasks.
    """
    e = entries(results, races, need_date=True).withColumn("year", F.year("race_date"))
    order = ["race_date", "raceId", "constructorId", "resultId"]
    spells = sequence_numbers(
        sequence_numbers(e, ["driverId"], order, "year", "entry_no"),
        ["driverId", "constructorId"], order, "year", "team_no",
    )
    runs = spells.groupBy(
        "driverId", "constructorId", (F.col("entry_no") - F.col("team_no")).alias("island")
    ).agg(
        F.min("entry_no").alias("start_no"),
        F.min_by("raceId", "entry_no").alias("first_race_id"),
        F.max_by("raceId", "entry_no").alias("last_race_id"),
        F.min_by("race_date", "entry_no").alias("first_date"),
        F.max_by("race_date", "entry_no").alias("last_date"),
        F.count(F.lit(1)).alias("races"),
    )
    return runs.select(
        F.col("driverId").alias("driver_id"),
        F.row_number()
        .over(Window.partitionBy("driverId").orderBy("start_no"))
        .alias("spell"),
        F.col("constructorId").alias("constructor_id"),
        "first_race_id",
        "last_race_id",
        "first_date",
        "last_date",
        "races",
    )


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, team and team-mate pair: races together and who finished ahead."""
    return teammate_battles(entries(results, races), "positionOrder")


def teammate_qualifying_battle(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Qualifying head-to-head of team-mates per season, team and driver pair."""
    q = unique_qualifying(qualifying).join(
        races.select("raceId", F.col("year").alias("race_year")), "raceId", "inner"
    )
    return teammate_battles(q, "position")


def positions_gained(results: DataFrame) -> DataFrame:
    """Places gained (or lost, negative) from the starting grid to the classified finish."""
    r = unique_results(results).withColumn("finish", whole_number("position"))
    return r.where((F.col("grid") >= 1) & F.col("finish").isNotNull()).select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "grid",
        "finish",
        (F.col("grid") - F.col("finish")).cast("int").alias("gained"),
    )


def circuit_specialists(results: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    """For each circuit, the driver or drivers with the most wins there (ties kept)."""
    wins = (
        entries(results, races)
        .where(F.col("finish") == 1)
        .join(races.select("raceId", "circuitId"), "raceId", "inner")
        .join(circuits.select("circuitId"), "circuitId", "inner")
        .groupBy("circuitId", "driverId")
        .agg(F.count(F.lit(1)).alias("wins"))
    )
    best = rows_at_extreme(wins, ["circuitId"], "wins", largest=True)
    return best.join(
        circuits.select("circuitId", F.col("name").alias("circuit_name")), "circuitId", "inner"
    ).select(
        F.col("circuitId").alias("circuit_id"),
        "circuit_name",
        F.col("driverId").alias("driver_id"),
        "wins",
    )


def fastest_lap_speed_records(
    results: DataFrame, races: DataFrame, circuits: DataFrame
) -> DataFrame:
    """Highest recorded fastest-lap speed at each circuit, with the race and driver (ties kept)."""
    candidates = (
        unique_results(results)
        .withColumn("speed_kph", decimal_value("fastestLapSpeed"))
        .where(F.col("speed_kph").isNotNull())
        .join(races.select("raceId", "circuitId", F.col("year").alias("race_year")), "raceId")
        .join(circuits.select("circuitId"), "circuitId", "inner")
    )
    return rows_at_extreme(candidates, ["circuitId"], "speed_kph", largest=True).select(
        F.col("circuitId").alias("circuit_id"),
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        "race_year",
        F.col("driverId").alias("driver_id"),
        "speed_kph",
    )


def winning_margins(results: DataFrame, races: DataFrame) -> DataFrame:
    """Winning margin of each race in milliseconds, between the first and second placed entries.

    Only races with exactly one entry placed first and exactly one placed second, both with a
    total time of digits only.
    """
    r = unique_results(results).withColumn("ms", digits_value("milliseconds"))
    first, second = F.col("positionOrder") == 1, F.col("positionOrder") == 2
    per_race = r.groupBy("raceId").agg(
        flag_count(first).alias("n1"),
        flag_count(second).alias("n2"),
        F.max(F.when(first, F.col("ms"))).alias("ms1"),
        F.max(F.when(second, F.col("ms"))).alias("ms2"),
        F.max(F.when(first, F.col("driverId"))).alias("d1"),
        F.max(F.when(second, F.col("driverId"))).alias("d2"),
    ).where(
        (F.col("n1") == 1) & (F.col("n2") == 1) & F.col("ms1").isNotNull() & F.col("ms2").isNotNull()
    )
    return per_race.join(races.select("raceId", "year"), "raceId", "inner").select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        F.col("d1").alias("winner_driver_id"),
        F.col("d2").alias("second_driver_id"),
        (F.col("ms2") - F.col("ms1")).alias("margin_ms"),
    )


def grid_penalties(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Entries whose starting grid differs from their qualifying position, with places dropped.

    A pit-lane start (grid 0) always counts as a difference, with NULL places dropped.
    """
    r = unique_results(results).select("raceId", "driverId", "grid")
    q = unique_qualifying(qualifying).select(
        "raceId", "driverId", F.col("position").alias("qualifying_position")
    )
    pairs = r.join(q, ["raceId", "driverId"], "inner").where(
        F.col("grid") != F.col("qualifying_position")
    )
    return pairs.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "qualifying_position",
        "grid",
        F.when(F.col("grid") != 0, (F.col("grid") - F.col("qualifying_position")).cast("int"))
        .alias("places_dropped"),
    ).distinct()


def race_winners(
    results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame
) -> DataFrame:
    """The winning entry of every race with its season, date, driver, team and points.

    A driver id with several rows takes the smallest of its non-NULL full names.
    """
    wins = (
        unique_results(results)
        .where(whole_number("position") == 1)
        .join(races.select("raceId", "year", F.col("name").alias("race_name"), "date"), "raceId")
    )
    names = drivers.groupBy("driverId").agg(F.min(full_name("name")).alias("driver_name"))
    teams = constructors.select("constructorId", F.col("name").alias("team"))
    return (
        wins.join(names, "driverId", "left")
        .join(teams, "constructorId", "left")
        .select(
            F.col("raceId").alias("race_id"),
            F.col("year").alias("race_year"),
            "race_name",
            F.col("date").alias("race_date"),
            F.col("resultId").alias("result_id"),
            F.col("driverId").alias("driver_id"),
            "driver_name",
            F.col("constructorId").alias("constructor_id"),
            "team",
            "points",
        )
    )


def driver_age_at_first_win(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Each winner's first win (by date, then race id) and age in days on that date."""
    first = (
        entries(results, races, need_date=True)
        .where(F.col("finish") == 1)
        .groupBy("driverId")
        .agg(F.min(F.struct("race_date", "raceId")).alias("first"))
    )
    born = drivers.groupBy("driverId").agg(F.min(iso_date("dob")).alias("dob"))
    return first.join(born, "driverId", "left").select(
        F.col("driverId").alias("driver_id"),
        F.col("first.raceId").alias("first_win_race_id"),
        F.col("first.race_date").alias("first_win_date"),
        "dob",
        F.datediff(F.col("first.race_date"), F.col("dob")).alias("age_days"),
    )


def championship_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Running season points of each driver after every race entered, in calendar order."""
    per_race = entries(results, races, need_date=True).groupBy(
        "race_year", "raceId", "race_date", "driverId"
    ).agg(F.coalesce(exact_sum("points"), F.lit(0.0)).alias("race_points"))
    season = (
        Window.partitionBy("race_year", "driverId")
        .orderBy("race_date", "raceId")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_race.select(
        "race_year",
        F.col("raceId").alias("race_id"),
        "race_date",
        F.col("driverId").alias("driver_id"),
        "race_points",
        F.sum("race_points").over(season).alias("cumulative_points"),
    )


def season_rank_movement(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's championship rank per season and its move from the previous season."""
    per_season = entries(results, races).groupBy("race_year", "driverId").agg(
        F.coalesce(exact_sum("points"), F.lit(0.0)).alias("season_points"),
        flag_count(F.col("finish") == 1).alias("season_wins"),
    )
    ranked = rank_by_levels(
        per_season, ["race_year"], [("season_points", True), ("season_wins", True)], "season_rank"
    )
    career = Window.partitionBy("driverId").orderBy("race_year")
    moved = ranked.withColumn("previous_year", F.lag("race_year").over(career)).withColumn(
        "previous_rank", F.lag("season_rank").over(career)
    )
    return moved.select(
        "race_year",
        F.col("driverId").alias("driver_id"),
        "season_points",
        "season_wins",
        "season_rank",
        "previous_year",
        "previous_rank",
        (F.col("previous_rank") - F.col("season_rank")).alias("rank_change"),
    )


DECADES = tuple(range(1950, 2030, 10))


def driver_points_by_decade(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's points pivoted into one column per decade, 1950s to 2020s, and a total."""
    e = entries(results, races).where(F.col("race_year").isNotNull())
    decade = F.col("race_year") - F.pmod(F.col("race_year"), F.lit(10))
    return e.groupBy(F.col("driverId").alias("driver_id")).agg(
        *[
            exact_sum(F.when(decade == d, F.col("points"))).alias(f"points_{d}s")
            for d in DECADES
        ],
        exact_sum("points").alias("total_points"),
    )


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_WHOLE_POSITION = sql_whole_number("position")

# Results once per copy, known race, non-NULL driver; season, date and finish attached.
_ENTRIES = f"""
SELECT re.*, ra.year AS race_year, ra.date AS race_date, {_WHOLE_POSITION} AS finish
FROM (SELECT DISTINCT * FROM results) re JOIN races ra ON re.raceId = ra.raceId
WHERE re.driverId IS NOT NULL
"""

DRIVER_CAREER_SUMMARY_SQL = f"""
SELECT driverId AS driver_id, min(race_year) AS first_season, max(race_year) AS last_season,
       count(DISTINCT race_year) AS seasons, count(*) AS entries,
       count(*) FILTER (WHERE finish = 1) AS wins,
       count(*) FILTER (WHERE finish BETWEEN 1 AND 3) AS podiums,
       sum(points) AS total_points, min(finish) AS best_finish
FROM ({_ENTRIES}) GROUP BY driverId
"""

CONSTRUCTOR_SEASON_SUMMARY_SQL = f"""
WITH e AS (
  SELECT re.constructorId, ra.year AS race_year, re.points, {_WHOLE_POSITION} AS finish
  FROM (SELECT DISTINCT * FROM results) re JOIN races ra ON re.raceId = ra.raceId),
g AS (
  SELECT constructorId, race_year, count(*) AS entries,
         count(*) FILTER (WHERE finish = 1) AS wins,
         count(*) FILTER (WHERE finish BETWEEN 1 AND 3) AS podiums,
         count(*) FILTER (WHERE finish IS NULL) AS not_classified, sum(points) AS total_points
  FROM e GROUP BY ALL)
SELECT g.constructorId AS constructor_id, race_year, c.name AS team, entries, wins, podiums,
       not_classified, not_classified / entries AS not_classified_rate, total_points
FROM g LEFT JOIN constructors c ON g.constructorId = c.constructorId
"""

WIN_STREAKS_SQL = f"""
WITH pr AS (
  SELECT driverId, raceId, race_date, bool_or(coalesce(finish = 1, false)) AS won
  FROM ({_ENTRIES}) WHERE race_date IS NOT NULL GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY race_date, raceId) AS rn FROM pr),
w AS (SELECT *, rn - row_number() OVER (PARTITION BY driverId ORDER BY rn) AS island FROM n WHERE won),
runs AS (
  SELECT driverId, island, count(*) AS len, min(rn) AS start_no,
         arg_min(raceId, rn) AS first_race, arg_max(raceId, rn) AS last_race
  FROM w GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY len DESC, start_no) AS pick,
         sum(len) OVER (PARTITION BY driverId) AS total_wins
  FROM runs)
SELECT driverId AS driver_id, len AS longest_streak, first_race AS streak_first_race_id,
       last_race AS streak_last_race_id, CAST(total_wins AS BIGINT) AS total_wins
FROM ranked WHERE pick = 1
"""

DRIVER_TEAM_HISTORY_SQL = f"""
WITH e AS (SELECT * FROM ({_ENTRIES}) WHERE race_date IS NOT NULL),
n AS (
  SELECT *,
    row_number() OVER (PARTITION BY driverId ORDER BY race_date, raceId, constructorId, resultId)
    - row_number() OVER (PARTITION BY driverId, constructorId
                         ORDER BY race_date, raceId, constructorId, resultId) AS island,
    row_number() OVER (PARTITION BY driverId ORDER BY race_date, raceId, constructorId, resultId)
      AS entry_no
  FROM e),
runs AS (
  SELECT driverId, constructorId, island, min(entry_no) AS start_no,
         arg_min(raceId, entry_no) AS first_race_id, arg_max(raceId, entry_no) AS last_race_id,
         arg_min(race_date, entry_no) AS first_date, arg_max(race_date, entry_no) AS last_date,
         count(*) AS races
  FROM n GROUP BY ALL)
SELECT driverId AS driver_id,
       CAST(row_number() OVER (PARTITION BY driverId ORDER BY start_no) AS INTEGER) AS spell,
       constructorId AS constructor_id, first_race_id, last_race_id, first_date, last_date, races
FROM runs
"""


def _battle_sql(source: str, place: str) -> str:
    return f"""
WITH best AS (
  SELECT raceId, race_year, constructorId, driverId, min({place}) AS place
  FROM ({source}) GROUP BY ALL)
SELECT a.race_year, a.constructorId AS constructor_id, a.driverId AS driver_a,
       b.driverId AS driver_b, count(*) AS races_together,
       count(*) FILTER (WHERE a.place < b.place) AS a_ahead,
       count(*) FILTER (WHERE b.place < a.place) AS b_ahead
FROM best a JOIN best b
  ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY ALL
"""


TEAMMATE_HEAD_TO_HEAD_SQL = _battle_sql(_ENTRIES, "positionOrder")

TEAMMATE_QUALIFYING_BATTLE_SQL = _battle_sql(
    "SELECT q.*, ra.year AS race_year FROM (SELECT DISTINCT * FROM qualifying) q "
    "JOIN races ra ON q.raceId = ra.raceId",
    "position",
)

POSITIONS_GAINED_SQL = f"""
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, grid,
       {_WHOLE_POSITION} AS finish, CAST(grid - {_WHOLE_POSITION} AS INTEGER) AS gained
FROM (SELECT DISTINCT * FROM results)
WHERE grid >= 1 AND {_WHOLE_POSITION} IS NOT NULL
"""

CIRCUIT_SPECIALISTS_SQL = f"""
WITH w AS (
  SELECT ra.circuitId, e.driverId, count(*) AS wins
  FROM ({_ENTRIES}) e JOIN races ra ON e.raceId = ra.raceId
  JOIN circuits c ON ra.circuitId = c.circuitId
  WHERE e.finish = 1 GROUP BY ALL)
SELECT w.circuitId AS circuit_id, c.name AS circuit_name, w.driverId AS driver_id, w.wins
FROM w JOIN circuits c ON w.circuitId = c.circuitId
WHERE w.wins = (SELECT max(wins) FROM w w2 WHERE w2.circuitId = w.circuitId)
"""

FASTEST_LAP_SPEED_RECORDS_SQL = """
WITH c AS (
  SELECT ra.circuitId, re.resultId, re.raceId, ra.year AS race_year, re.driverId,
         TRY_CAST(trim(re.fastestLapSpeed) AS DOUBLE) AS speed_kph
  FROM (SELECT DISTINCT * FROM results) re JOIN races ra ON re.raceId = ra.raceId
  JOIN circuits ci ON ra.circuitId = ci.circuitId
  WHERE regexp_full_match(trim(re.fastestLapSpeed), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
SELECT circuitId AS circuit_id, resultId AS result_id, raceId AS race_id, race_year,
       driverId AS driver_id, speed_kph
FROM c WHERE speed_kph = (SELECT max(speed_kph) FROM c c2 WHERE c2.circuitId = c.circuitId)
"""

WINNING_MARGINS_SQL = """
WITH r AS (
  SELECT raceId, driverId, positionOrder,
         CASE WHEN regexp_full_match(milliseconds, '[0-9]+')
              THEN TRY_CAST(milliseconds AS BIGINT) END AS ms
  FROM (SELECT DISTINCT * FROM results)),
g AS (
  SELECT raceId,
         count(*) FILTER (WHERE positionOrder = 1) AS n1,
         count(*) FILTER (WHERE positionOrder = 2) AS n2,
         max(ms) FILTER (WHERE positionOrder = 1) AS ms1,
         max(ms) FILTER (WHERE positionOrder = 2) AS ms2,
         max(driverId) FILTER (WHERE positionOrder = 1) AS d1,
         max(driverId) FILTER (WHERE positionOrder = 2) AS d2
  FROM r GROUP BY raceId)
SELECT g.raceId AS race_id, ra.year AS race_year, d1 AS winner_driver_id,
       d2 AS second_driver_id, ms2 - ms1 AS margin_ms
FROM g JOIN races ra ON g.raceId = ra.raceId
WHERE n1 = 1 AND n2 = 1 AND ms1 IS NOT NULL AND ms2 IS NOT NULL
"""

GRID_PENALTIES_SQL = """
SELECT DISTINCT r.raceId AS race_id, r.driverId AS driver_id, q.position AS qualifying_position,
       r.grid, CASE WHEN r.grid <> 0 THEN CAST(r.grid - q.position AS INTEGER) END AS places_dropped
FROM (SELECT DISTINCT * FROM results) r
JOIN (SELECT DISTINCT * FROM qualifying) q ON r.raceId = q.raceId AND r.driverId = q.driverId
WHERE r.grid <> q.position
"""

RACE_WINNERS_SQL = f"""
WITH names AS (
  SELECT driverId, min(name.forename || ' ' || name.surname) AS driver_name
  FROM drivers GROUP BY driverId)
SELECT ra.raceId AS race_id, ra.year AS race_year, ra.name AS race_name, ra.date AS race_date,
       re.resultId AS result_id, re.driverId AS driver_id, n.driver_name,
       re.constructorId AS constructor_id, c.name AS team, re.points
FROM (SELECT DISTINCT * FROM results) re
JOIN races ra ON re.raceId = ra.raceId
LEFT JOIN names n ON re.driverId = n.driverId
LEFT JOIN constructors c ON re.constructorId = c.constructorId
WHERE {_WHOLE_POSITION.replace('position', 're.position')} = 1
"""

DRIVER_AGE_AT_FIRST_WIN_SQL = f"""
WITH w AS (
  SELECT driverId, raceId AS race_id, race_date AS d FROM (
    SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY race_date, raceId) AS k
    FROM ({_ENTRIES}) WHERE finish = 1 AND race_date IS NOT NULL) WHERE k = 1),
b AS (
  SELECT driverId,
         min(CASE WHEN regexp_full_match(dob, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  THEN TRY_CAST(dob AS DATE) END) AS dob
  FROM drivers GROUP BY driverId)
SELECT w.driverId AS driver_id, w.race_id AS first_win_race_id, w.d AS first_win_date, b.dob,
       CAST(w.d - b.dob AS INTEGER) AS age_days
FROM w LEFT JOIN b ON w.driverId = b.driverId
"""

CHAMPIONSHIP_PROGRESSION_SQL = f"""
WITH pr AS (
  SELECT race_year, raceId, race_date, driverId, coalesce(sum(points), 0) AS race_points
  FROM ({_ENTRIES}) WHERE race_date IS NOT NULL GROUP BY ALL)
SELECT race_year, raceId AS race_id, race_date, driverId AS driver_id, race_points,
       sum(race_points) OVER (PARTITION BY race_year, driverId ORDER BY race_date, raceId
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM pr
"""

SEASON_RANK_MOVEMENT_SQL = f"""
WITH s AS (
  SELECT race_year, driverId, coalesce(sum(points), 0) AS season_points,
         count(*) FILTER (WHERE finish = 1) AS season_wins
  FROM ({_ENTRIES}) GROUP BY ALL),
r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY race_year
                              ORDER BY season_points DESC, season_wins DESC) AS INTEGER) AS season_rank
  FROM s)
SELECT race_year, driverId AS driver_id, season_points, season_wins, season_rank,
       lag(race_year) OVER (PARTITION BY driverId ORDER BY race_year) AS previous_year,
       lag(season_rank) OVER (PARTITION BY driverId ORDER BY race_year) AS previous_rank,
       lag(season_rank) OVER (PARTITION BY driverId ORDER BY race_year) - season_rank AS rank_change
FROM r
"""

DRIVER_POINTS_BY_DECADE_SQL = f"""
SELECT driverId AS driver_id,
       {", ".join(f"sum(points) FILTER (WHERE race_year - race_year % 10 = {d}) AS points_{d}s" for d in DECADES)},
       sum(points) AS total_points
FROM ({_ENTRIES}) WHERE race_year IS NOT NULL GROUP BY driverId
"""


# ---------------------------------------------------------------- reliability

# Outcome codes of results.statusId: 1 finished on the lead lap, 11 to 14 finished one to four
# laps down, 2 disqualified; every other code is a retirement.
FINISHED_STATUSES = (1, 11, 12, 13, 14)
DISQUALIFIED_STATUS = 2


def constructor_reliability(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per team id and season: entries, finishes, retirements, disqualifications, retirement rate.

    Finishes include cars classified laps down; the rate is retirements over entries.
    """
    e = entries(results, races, need_driver=False)
    finished = F.col("statusId").isin(*FINISHED_STATUSES)
    disqualified = F.col("statusId") == DISQUALIFIED_STATUS
    return (
        e.groupBy(F.col("constructorId").alias("constructor_id"), "race_year")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            flag_count(finished).alias("finished"),
            flag_count(~finished & ~disqualified).alias("retired"),
            flag_count(disqualified).alias("disqualified"),
        )
        .withColumn("retirement_rate", F.col("retired") / F.col("entries"))
    )


CONSTRUCTOR_RELIABILITY_SQL = """
SELECT re.constructorId AS constructor_id, ra.year AS race_year, count(*) AS entries,
       count(*) FILTER (WHERE re.statusId IN (1, 11, 12, 13, 14)) AS finished,
       count(*) FILTER (WHERE re.statusId NOT IN (1, 11, 12, 13, 14, 2)) AS retired,
       count(*) FILTER (WHERE re.statusId = 2) AS disqualified,
       count(*) FILTER (WHERE re.statusId NOT IN (1, 11, 12, 13, 14, 2)) / count(*) AS retirement_rate
FROM (SELECT DISTINCT * FROM results) re JOIN races ra ON re.raceId = ra.raceId
GROUP BY ALL
"""


def driver_consistency(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per driver id and season: how steady the finishes were.

    ``classified`` counts entries with a classified place; ``mean_finish``, ``stddev_finish``
    (sample), ``best_finish`` and ``worst_finish`` are over those places; ``finish_rate`` is
    classified over entries. A low deviation with a high rate marks a steady driver.
    """
    e = entries(results, races)
    return e.groupBy(F.col("driverId").alias("driver_id"), "race_year").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("finish").alias("classified"),
        F.avg("finish").alias("mean_finish"),
        F.stddev_samp("finish").alias("stddev_finish"),
        F.min("finish").alias("best_finish"),
        F.max("finish").alias("worst_finish"),
        (F.count("finish") / F.count(F.lit(1))).alias("finish_rate"),
    )


DRIVER_CONSISTENCY_SQL = f"""
SELECT driverId AS driver_id, race_year, count(*) AS entries, count(finish) AS classified,
       avg(finish) AS mean_finish, stddev_samp(finish) AS stddev_finish,
       min(finish) AS best_finish, max(finish) AS worst_finish,
       count(finish) / count(*) AS finish_rate
FROM ({_ENTRIES}) GROUP BY ALL
"""


# ---------------------------------------------------------------- retirements and records

# Outcome codes of entries that did not retire: finished, disqualified, and one to four laps down.
NOT_RETIRED = (1, 2, 11, 12, 13, 14)


def retirement_causes(results: DataFrame, races: DataFrame, status: DataFrame) -> DataFrame:
    """What stopped each team's cars: retirements per season, team and cause, and their share of the
    team's retirements that season.

    A cause is the outcome code's text without regard to case and surrounding spaces, so codes with
    one text count together; codes without a text are 'unknown'.
    """
    text = F.lower(F.trim("status"))
    causes = status.select("statusId", F.when(~text.isin("", PLACEHOLDER.lower()), text).alias("cause"))
    counted = (
        unique_results(results).where(~F.col("statusId").isin(*NOT_RETIRED)).join(seasons(races), "raceId")
        .join(causes, "statusId", "left")
        .groupBy("race_year", F.col("constructorId").alias("constructor_id"), F.coalesce("cause", F.lit("unknown")).alias("cause"))
        .agg(F.count(F.lit(1)).alias("retirements"))
    )
    all_causes = F.sum("retirements").over(Window.partitionBy("race_year", "constructor_id"))
    return counted.withColumn("share", F.col("retirements") / all_causes)


RETIREMENT_CAUSES_SQL = r"""
SELECT ra.year AS race_year, re.constructorId AS constructor_id,
       CASE WHEN coalesce(trim(s.status), '') IN ('', '\N') THEN 'unknown' ELSE lower(trim(s.status)) END AS cause,
       count(*) AS retirements,
       count(*) / sum(count(*)) OVER (PARTITION BY ra.year, re.constructorId) AS share
FROM (SELECT DISTINCT resultId, raceId, constructorId, statusId FROM results) re
JOIN races ra ON ra.raceId = re.raceId LEFT JOIN status s ON s.statusId = re.statusId
WHERE re.statusId NOT IN (1, 2, 11, 12, 13, 14)
GROUP BY 1, 2, 3
"""


def record_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Every race that raised the all-time record for entries, podiums or wins, and who then held it.

    Totals and records run over the whole history, but no task has to: both are summed up within a
    calendar year first, and what earlier years add is one number per driver or per year.
    """
    dated = entries(results, races, need_date=True).withColumn("year", F.year("race_date"))
    counts = {"entries": F.lit(True), "podiums": F.col("finish").between(1, 3), "wins": F.col("finish") == 1}
    kinds = F.filter(F.array(*[F.when(counts[kind], F.lit(kind)) for kind in counts]), lambda kind: kind.isNotNull())
    race = ["record", "year", "race_date", "raceId"]
    scored = dated.withColumn("record", F.explode(kinds)).groupBy(*race, "driverId").agg(F.count(F.lit(1)).alias("n"))
    totals = _running(scored, ["record", "driverId"], F.sum("n"), "n", F.sum, "total", current=True)
    best = totals.groupBy(*race).agg(F.max("total").alias("best"))
    raised = _running(best, ["record"], F.max("best"), "best", F.max, "before", current=False).where(F.col("best") > F.col("before"))
    return totals.join(raised.select("record", "raceId", "best"), ["record", "raceId"]).where(F.col("total") == F.col("best")).select(
        "record", F.col("raceId").alias("race_id"), "race_date", F.col("driverId").alias("driver_id"), "total"
    )


def _running(df: DataFrame, keys: list[str], over_year: Column, value: str, combine, name: str, current: bool) -> DataFrame:
    """``combine`` (sum or max) of ``value`` over a group's races so far, as column ``name``; with or
    without the ``current`` race. Starts at 0."""
    in_year = Window.partitionBy(*keys, "year").orderBy("race_date", "raceId").rowsBetween(
        Window.unboundedPreceding, Window.currentRow if current else -1
    )
    earlier = Window.partitionBy(*keys).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    years = df.groupBy(*keys, "year").agg(over_year.alias("_year")).select(
        *keys, "year", F.coalesce(combine("_year").over(earlier), F.lit(0)).alias("_earlier")
    )
    so_far = F.coalesce(combine(value).over(in_year), F.lit(0))
    both = F.col("_earlier") + F.col("_now") if combine is F.sum else F.greatest("_earlier", "_now")
    return df.withColumn("_now", so_far).join(years, [*keys, "year"]).withColumn(name, both).drop("_now", "_earlier")


RECORD_PROGRESSION_SQL = """
WITH entries AS (
  SELECT re.resultId, re.driverId, re.raceId, ra.date,
         coalesce(regexp_full_match(trim(re.position), '0*[123]'), false) AS podium,
         coalesce(regexp_full_match(trim(re.position), '0*1'), false) AS won
  FROM (SELECT DISTINCT resultId, raceId, driverId, position FROM results) re JOIN races ra ON ra.raceId = re.raceId
  WHERE re.driverId IS NOT NULL AND ra.date IS NOT NULL),
scored AS (
  SELECT 'entries' AS record, driverId, date, raceId FROM entries
  UNION ALL SELECT 'podiums', driverId, date, raceId FROM entries WHERE podium
  UNION ALL SELECT 'wins', driverId, date, raceId FROM entries WHERE won),
totals AS (
  SELECT record, driverId, date, raceId,
         sum(count(*)) OVER (PARTITION BY record, driverId ORDER BY date, raceId) AS total
  FROM scored GROUP BY record, driverId, date, raceId),
best AS (
  SELECT record, date, raceId, max(total) AS best,
         coalesce(max(max(total)) OVER (PARTITION BY record ORDER BY date, raceId
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM totals GROUP BY record, date, raceId)
SELECT t.record, t.raceId AS race_id, t.date AS race_date, t.driverId AS driver_id, CAST(t.total AS BIGINT) AS total
FROM totals t JOIN best b ON b.record = t.record AND b.raceId = t.raceId
WHERE b.best > b.before AND t.total = b.best
"""
