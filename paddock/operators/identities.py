"""Driver records that are probably one person, despite another spelling or a missing birth date."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, iso_date
from paddock.operators.ratings import teammate_components
from paddock.sources.sinks import new_run_folder, write_table


def _plain(name: str | None) -> str | None:
    """``name`` in lower case, without accents and surrounding spaces."""
    if name is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c)).strip(" ")


def driver_matches(drivers: DataFrame) -> DataFrame:
    """Driver ids grouped by person: ``driver_id``, ``person_id`` (the group's smallest id), ``records``
    (its number of ids) and ``conflict`` (whether its rows hold different birth dates).

    Two rows match if at most one character sets their names apart, accents and case aside, and their
    birth dates are equal or one is missing. Matches chain. Only ids that match another id are
    returned; rows without a full name take no part.

    Names one character apart become equal when one character is left out of the longer or of both, so
    candidates are found by an equi-join on such shortened names, among distinct names. Rows with one
    name and birth date are represented by their smallest id. A missing birth date matches every date
    of a name, but two dates never match each other, so the links grow with the rows, not with the
    pairs of namesakes.
    """
    spark = drivers.sparkSession
    plain = F.udf(_plain, "string", useArrow=True)
    path = f"{new_run_folder(spark, 'driver-names')}/rows"
    write_table(
        drivers.select("driverId", plain(full_name("name")).alias("name"), iso_date("dob").alias("dob"))
        .where("name is not null").distinct(), path,
    )
    rows = spark.read.parquet(path)
    groups = rows.groupBy("name", "dob").agg(F.min("driverId").alias("first"))

    name, place = F.col("name"), F.sequence(F.lit(1), F.greatest(F.length("name"), F.lit(1)))
    shortened = F.transform(place, lambda i: F.concat(name.substr(F.lit(1), i - 1), name.substr(i + 1, F.length(name))))
    variants = rows.select("name").distinct().select(
        "name", F.explode(F.array_distinct(F.array_append(shortened, name))).alias("variant")
    )
    near = (
        variants.toDF("name_a", "variant").join(variants.toDF("name_b", "variant"), "variant")
        .where(F.levenshtein("name_a", "name_b") <= 1).select("name_a", "name_b").distinct()
    )
    left, right = groups.toDF("name_a", "dob_a", "a"), groups.toDF("name_b", "dob_b", "b")
    links = near.join(left, "name_a")
    same_date = links.withColumnRenamed("dob_a", "dob_b").join(right, ["name_b", "dob_b"])
    no_date = links.where("dob_a is null").join(right, "name_b")
    own = rows.join(groups, (groups["name"] == rows["name"]) & groups["dob"].eqNullSafe(rows["dob"]))
    pairs = (
        own.select(F.col("driverId").alias("a"), F.col("first").alias("b"))
        .union(same_date.select("a", "b")).union(no_date.select("a", "b"))
    )
    # A link is treated as a car that both drivers have shared.
    people = teammate_components(
        pairs.select(F.explode(F.array("a", "b")).alias("driverId"), F.col("a").alias("raceId"), F.col("b").alias("constructorId"))
    ).where("component_size > 1")
    dates = (
        people.join(rows, people["driver_id"] == rows["driverId"]).groupBy("component_id")
        .agg((F.count_distinct("dob") > 1).alias("conflict"))
    )
    return people.join(dates, "component_id").select(
        "driver_id", F.col("component_id").alias("person_id"), F.col("component_size").alias("records"), "conflict"
    )
