"""Data quality of the raw layer: null and placeholder profile, quarantine, duplicate keys,
namesakes and lap-count disagreements.

The raw layer is kept as delivered; these transforms measure and separate what is wrong in it
so downstream reports can be trusted or explained.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paddock.functions.columns import PLACEHOLDER, full_name
from paddock.sources.schemas import RAW_SCHEMAS, RESULTS


def null_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Per top-level column: rows, NULLs, exact ``\\N`` placeholders and empty strings.

    All counts of a table come from one aggregation (one scan); the single result row is then
    unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(field.dataType, StringType):
            aggs.append(F.count_if(c == F.lit(PLACEHOLDER)).alias(f"p{i}"))
            aggs.append(F.count_if(c == F.lit("")).alias(f"e{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"p{i}"))
            aggs.append(F.lit(0).cast("bigint").alias(f"e{i}"))
    totals = df.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.col(f"n{i}").alias("null_count"),
                    F.col(f"p{i}").alias("placeholder_count"),
                    F.col(f"e{i}").alias("empty_count"),
                )
                for i, field in enumerate(df.schema.fields)
            ]
        )
    ).alias("c")
    return totals.select(F.col("rows"), per_column).select(
        F.lit(table_name).alias("table_name"),
        F.col("c.column_name").alias("column_name"),
        F.col("rows").alias("row_count"),
        F.col("c.null_count").cast("bigint").alias("null_count"),
        F.col("c.placeholder_count").cast("bigint").alias("placeholder_count"),
        F.col("c.empty_count").cast("bigint").alias("empty_count"),
    )


def raw_null_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The null profile of every raw table, one row per table and column."""
    return reduce(DataFrame.unionByName, [null_profile(name, df) for name, df in tables.items()])


QUARANTINE_REASONS = ("unknown_race", "unknown_driver", "unknown_constructor", "null_points",
                      "duplicate")


def _known(keys: DataFrame, column: str, flag: str) -> DataFrame:
    return keys.select(column).where(F.col(column).isNotNull()).distinct().withColumn(
        flag, F.lit(True)
    )


def classify_results(
    results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Every raw results row with ``reason``: the first check it fails, or NULL when clean.

    Checks in order: unknown race, unknown driver, unknown constructor, NULL points; among
    rows passing all four, every copy of a repeated row after the first is a duplicate. Key
    membership is a left join against the distinct keys of each dimension, so a key repeated
    in a dimension cannot multiply results rows.
    """
    flagged = (
        results.join(_known(races, "raceId", "race_ok"), "raceId", "left")
        .join(_known(drivers, "driverId", "driver_ok"), "driverId", "left")
        .join(_known(constructors, "constructorId", "team_ok"), "constructorId", "left")
    )
    first_failure = (
        F.when(F.col("race_ok").isNull(), "unknown_race")
        .when(F.col("driver_ok").isNull(), "unknown_driver")
        .when(F.col("team_ok").isNull(), "unknown_constructor")
        .when(F.col("points").isNull(), "null_points")
    )
    copies = Window.partitionBy(*[F.col(f"`{c}`") for c in results.columns]).orderBy(F.lit(1))
    classified = flagged.withColumn("reason", first_failure).withColumn(
        "copy_no",
        F.when(F.col("reason").isNull(), F.row_number().over(copies)),
    )
    return classified.withColumn(
        "reason", F.when(F.col("copy_no") > 1, "duplicate").otherwise(F.col("reason"))
    ).select(*results.columns, "reason")


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "reason",
    )


def clean(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).drop("reason")


DIMENSION_KEYS = {
    "circuits": "circuitId",
    "constructors": "constructorId",
    "races": "raceId",
    "drivers": "driverId",
}


def duplicate_keys(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Key values carried by two or more rows, with how many distinct whole rows they span."""
    whole_row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct(whole_row).alias("distinct_rows"))
        .where(F.col("row_count") >= 2)
        .select(F.lit(table_name).alias("table_name"), "key_value", "row_count", "distinct_rows")
    )


def duplicate_dimension_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys in the dimension tables, which would multiply rows in joins."""
    return reduce(
        DataFrame.unionByName,
        [duplicate_keys(name, tables[name], key) for name, key in DIMENSION_KEYS.items()],
    )


def namesake_drivers(drivers: DataFrame) -> DataFrame:
    """Full names shared by different driver ids, with the ids ascending."""
    named = drivers.select("driverId", full_name("name").alias("driver_name")).where(
        F.col("driver_name").isNotNull()
    )
    return (
        named.distinct()
        .groupBy("driver_name")
        .agg(
            F.count(F.lit(1)).alias("driver_count"),
            F.array_sort(F.collect_list("driverId")).alias("driver_ids"),
        )
        .where(F.col("driver_count") >= 2)
    )


def lap_count_mismatch(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Race-driver pairs whose completed laps in results disagree with the recorded laps.

    Only races with lap data count. A results row with no recorded laps has 0; a NULL
    ``laps`` always disagrees; a recorded driver with no results row appears with NULL
    ``result_laps``.
    """
    recorded = lap_times.groupBy("raceId", "driverId").agg(
        F.countDistinct("lap").alias("recorded_laps")
    )
    entered = (
        results.where(F.col("driverId").isNotNull() & F.col("raceId").isNotNull())
        .select("raceId", "driverId", "laps")
        .distinct()
    )
    counted = F.coalesce("recorded_laps", F.lit(0).cast("bigint"))
    return (
        entered.join(recorded, ["raceId", "driverId"], "full_outer")
        .withColumn("has_laps", F.max("recorded_laps").over(Window.partitionBy("raceId")).isNotNull())
        .where(F.col("has_laps") & (F.col("laps").isNull() | (F.col("laps") != counted)))
        .select(
            F.col("raceId").alias("race_id"),
            F.col("driverId").alias("driver_id"),
            F.col("laps").alias("result_laps"),
            counted.alias("recorded_laps"),
        )
    )


# Columns that refer to another table's column of the same name: table, column, table referred to.
REFERENCES = (
    ("races", "circuitId", "circuits"),
    *((table, "raceId", "races") for table in ("results", "qualifying", "pit_stops", "lap_times")),
    *((table, "driverId", "drivers") for table in ("results", "qualifying", "pit_stops", "lap_times")),
    *((table, "constructorId", "constructors") for table in ("results", "qualifying")),
)


def broken_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each referring column that are NULL or lead nowhere, to check before joining.

    Every table is first counted per key, combined before the shuffle, so a key with very many
    rows costs no more than a rare one. One row per reference, also when nothing is wrong.
    """
    reports = []
    for table, column, target in REFERENCES:
        keys = tables[table].groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        known = tables[target].select(F.col(column).alias("known")).distinct()
        missing = F.col("key").isNotNull() & F.col("known").isNull()
        reports.append(keys.join(known, F.col("key") == F.col("known"), "left").agg(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
            F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("unknown_rows"),
            F.count_if(missing).alias("unknown_keys"),
        ))
    return reduce(DataFrame.unionAll, reports)


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

QUARANTINE_RESULTS_SQL = """
WITH f AS (
  SELECT r.*,
    CASE WHEN r.raceId IS NULL OR r.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
           THEN 'unknown_race'
         WHEN r.driverId IS NULL
              OR r.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
           THEN 'unknown_driver'
         WHEN r.constructorId NOT IN (SELECT constructorId FROM constructors
                                      WHERE constructorId IS NOT NULL) THEN 'unknown_constructor'
         WHEN r.points IS NULL THEN 'null_points' END AS reason
  FROM results r),
d AS (
  SELECT *, CASE WHEN reason IS NULL THEN row_number() OVER (PARTITION BY {columns}) END AS k
  FROM f)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, CASE WHEN k > 1 THEN 'duplicate' ELSE reason END AS reason
FROM d WHERE reason IS NOT NULL OR k > 1
""".format(columns=", ".join(f.name for f in RESULTS.fields))

DUPLICATE_DIMENSION_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {key} AS key_value, count(*) AS row_count,
           count(DISTINCT t) AS distinct_rows
        FROM {name} t WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) >= 2"""
    for name, key in DIMENSION_KEYS.items()
)

NAMESAKE_DRIVERS_SQL = """
WITH n AS (
  SELECT DISTINCT driverId, name.forename || ' ' || name.surname AS driver_name FROM drivers)
SELECT driver_name, count(*) AS driver_count, list_sort(list(driverId)) AS driver_ids
FROM n WHERE driver_name IS NOT NULL GROUP BY driver_name HAVING count(*) >= 2
"""

LAP_COUNT_MISMATCH_SQL = """
WITH rec AS (SELECT raceId, driverId, count(DISTINCT lap) AS recorded_laps
             FROM lap_times GROUP BY ALL),
ent AS (SELECT DISTINCT raceId, driverId, laps FROM results
        WHERE driverId IS NOT NULL AND raceId IN (SELECT raceId FROM rec))
SELECT e.raceId AS race_id, e.driverId AS driver_id, e.laps AS result_laps,
       coalesce(r.recorded_laps, 0) AS recorded_laps
FROM ent e LEFT JOIN rec r ON e.raceId = r.raceId AND e.driverId = r.driverId
WHERE e.laps IS NULL OR e.laps <> coalesce(r.recorded_laps, 0)
UNION ALL
SELECT r.raceId, r.driverId, NULL, r.recorded_laps FROM rec r
WHERE NOT EXISTS (SELECT 1 FROM ent e WHERE e.raceId = r.raceId AND e.driverId = r.driverId)
"""


def _raw_null_report_sql() -> str:
    parts = []
    for name, schema in RAW_SCHEMAS.items():
        for field in schema.fields:
            col, is_text = field.name, isinstance(field.dataType, StringType)
            ph = f"count(*) FILTER (WHERE \"{col}\" = '\\N')" if is_text else "0"
            em = f"count(*) FILTER (WHERE \"{col}\" = '')" if is_text else "0"
            parts.append(
                f"SELECT '{name}' AS table_name, '{col}' AS column_name, count(*) AS row_count, "
                f"count(*) FILTER (WHERE \"{col}\" IS NULL) AS null_count, "
                f"CAST({ph} AS BIGINT) AS placeholder_count, CAST({em} AS BIGINT) AS empty_count "
                f"FROM {name}"
            )
    return " UNION ALL ".join(parts)


RAW_NULL_REPORT_SQL = _raw_null_report_sql()

BROKEN_REFERENCES_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) FILTER ({column} IS NULL) AS null_rows,
       count(*) FILTER ({column} NOT IN (SELECT {column} FROM {target} WHERE {column} IS NOT NULL)) AS unknown_rows,
       count(DISTINCT {column}) FILTER (
           {column} NOT IN (SELECT {column} FROM {target} WHERE {column} IS NOT NULL)) AS unknown_keys
FROM {table}
"""
    for table, column, target in REFERENCES
)
