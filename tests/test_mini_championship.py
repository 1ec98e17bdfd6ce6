"""A hand-built mini championship covering ties, NULLs, team changes and unknown keys.

All names, teams and results are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from paddock.operators import ingest as I
from paddock.operators import presentation as P
from paddock.sources.schemas import CIRCUITS, CONSTRUCTORS, DRIVERS, RACES, RESULTS


@pytest.fixture(scope="module")
def race_results(spark):
    circuits = [(1, "n", "North Ring", "Northvale", "R1", 0.0, 0.0, None, "u"),
                (2, "s", "South Ring", "Southport", "R2", 0.0, 0.0, 10, "u"),
                (3, "x", "Unused", "Unused", "R3", 0.0, 0.0, 10, "u")]
    races = [(10, 2013, 1, 1, "Alpha GP", dt.date(2013, 3, 17), "\\N", "u"),
             (11, 2014, 1, 1, "Alpha GP", dt.date(2014, 3, 16), "06:00:00", "u"),
             (12, 2014, 2, 2, "Beta GP", dt.date(2014, 3, 30), "08:00:00", "u"),
             (13, 2015, 1, 2, "Beta GP", dt.date(2015, 3, 29), "07:00:00", "u"),
             (14, 2015, 2, 99, "Orphan GP", dt.date(2015, 4, 12), "06:00:00", "u")]
    teams = [(1, "red", "Red", "X", "u"), (2, "blue", "Blue", "X", "u"), (3, "green", "Green", "X", "u")]
    people = [(1, "a", "1", "AAA", ("Ana", "Ash"), "\\N", "A", "u"),
              (2, "b", "2", "BBB", ("Bo", "Birch"), "\\N", "B", "u"),
              (3, "c", "3", "CCC", ("Cy", "Cedar"), "\\N", "C", "u"),
              (4, "d", "4", "DDD", ("Di", "Dale"), "\\N", "D", "u"),
              (5, "e", "5", "EEE", ("Ed", None), "\\N", "E", "u"),
              (6, "f", "6", "FFF", ("Ana", "Ash"), "\\N", "F", "u")]
    entries = [  # resultId, raceId, driverId, constructorId, position, points
        (1, 10, 1, 1, "1", 10.0), (2, 10, 2, 2, "2", 6.0), (3, 10, 3, 3, "2", 6.0),
        (4, 10, 4, 3, "\\N", 0.0), (5, 11, 1, 1, "1", 10.0), (6, 11, 2, 2, "2", 6.0),
        (7, 11, 3, 3, "3", 4.0), (8, 12, 1, 1, "\\N", 0.0), (9, 12, 2, 2, "3", 4.0),
        (10, 12, 3, 2, "1", 4.5), (11, 12, 5, 3, "\\N", None), (12, 13, 6, 1, "1", 8.0),
        (13, 14, 1, 1, "1", 10.0), (14, 13, 99, 1, "2", 6.0), (15, 13, 2, 99, "3", 4.0),
        (16, 99, 2, 2, "1", 10.0),
    ]
    results = [(r, race, d, c, None, 1.0, pos, pos, 1.0, pts, 1.0, "\\N", "\\N", "\\N", "\\N",
                "\\N", "\\N", 1) for r, race, d, c, pos, pts in entries]
    df = P.race_results(
        I.clean_results(spark.createDataFrame(results, RESULTS)),
        I.clean_races(spark.createDataFrame(races, RACES)),
        I.clean_circuits(spark.createDataFrame(circuits, CIRCUITS)),
        I.clean_drivers(spark.createDataFrame(people, DRIVERS)),
        I.clean_constructors(spark.createDataFrame(teams, CONSTRUCTORS)),
    )
    return df.cache()


def test_race_results_drop_unknown_keys(race_results):
    assert race_results.count() == 12


def test_driver_standings(race_results):
    got = {(r.race_year, r.driver_name, r.driver_nationality, r.team): (r.total_points, r.wins, r.rank)
           for r in P.driver_standings(race_results).collect()}
    assert got == {
        (2013, "Ana Ash", "A", "Red"): (10.0, 1, 1),
        (2013, "Bo Birch", "B", "Blue"): (6.0, 0, 2),
        (2013, "Cy Cedar", "C", "Green"): (6.0, 0, 2),
        (2013, "Di Dale", "D", "Green"): (0.0, 0, 4),
        (2014, "Ana Ash", "A", "Red"): (10.0, 1, 1),
        (2014, "Bo Birch", "B", "Blue"): (10.0, 0, 2),
        (2014, "Cy Cedar", "C", "Blue"): (4.5, 1, 3),
        (2014, "Cy Cedar", "C", "Green"): (4.0, 0, 4),
        (2014, None, "E", "Green"): (None, 0, 5),
        (2015, "Ana Ash", "F", "Red"): (8.0, 1, 1),
    }


def test_constructor_standings(race_results):
    got = {(r.race_year, r.team): (r.total_points, r.wins, r.rank)
           for r in P.constructor_standings(race_results).collect()}
    assert got == {
        (2013, "Red"): (10.0, 1, 1), (2013, "Blue"): (6.0, 0, 2), (2013, "Green"): (6.0, 0, 2),
        (2014, "Blue"): (14.5, 1, 1), (2014, "Red"): (10.0, 1, 2), (2014, "Green"): (4.0, 0, 3),
        (2015, "Red"): (8.0, 1, 1),
    }


@pytest.mark.parametrize(
    "report, expected",
    [
        ("dominant_drivers_recent", {"Ana Ash": (3, 18.0, 6.0), "Bo Birch": (2, 10.0, 5.0),
                                     "Cy Cedar": (2, 8.5, 4.25)}),
        ("dominant_drivers_earlier", {"Ana Ash": (3, 20.0, 20 / 3), "Bo Birch": (3, 16.0, 16 / 3),
                                      "Cy Cedar": (3, 14.5, 14.5 / 3)}),
        ("dominant_teams_recent", {"Red": (3, 18.0, 6.0), "Blue": (3, 14.5, 14.5 / 3),
                                   "Green": (2, 4.0, 4.0)}),
        ("dominant_teams_earlier", {"Red": (4, 28.0, 7.0), "Blue": (4, 20.5, 5.125),
                                    "Green": (4, 10.0, 10 / 3)}),
    ],
)
def test_era_reports(race_results, report, expected):
    key, first, last = P.ERAS[report]
    rows = P.dominance(race_results, key, first, last, min_entries=2).collect()
    got = {r[0]: (r.total_races, r.total_points, r.average_points) for r in rows}
    assert set(got) == set(expected)
    for name, (races, total, mean) in expected.items():
        assert got[name][:2] == (races, total) and got[name][2] == pytest.approx(mean)
    means = [r.average_points for r in rows]
    assert means == sorted(means, reverse=True)


def test_fifty_entries_is_the_threshold(spark):
    rows = [(2020, "Forty Nine", 1.0)] * 49 + [(2020, "Fifty", 1.0)] * 50
    df = spark.createDataFrame(rows, "race_year int, driver_name string, points double")
    assert [r.driver_name for r in P.dominance(df, "driver_name", 2014, 2025).collect()] == ["Fifty"]


def test_wins_need_a_whole_number_one(spark):
    positions = ["1", " 1", "01", "1.0", "\\N", "R", None, "2"]
    df = spark.createDataFrame([(2020, "T", p, 1.0) for p in positions],
                               "race_year int, team string, position string, points double")
    assert P.constructor_standings(df).first().wins == 3


def test_era_report_in_sql_matches_the_dataframe_version(spark, race_results, scratch_dir):
    from paddock.sources.catalog import register_views, stored_table

    path = f"{scratch_dir}/race_results_sql"
    race_results.write.mode("overwrite").parquet(path)
    register_views({"race_results_view": stored_table(spark, path)})
    for report, (key, first, last) in P.ERAS.items():
        via_sql = P.dominance_sql(spark, "race_results_view", key, first, last, min_entries=2)
        via_df = P.dominance(race_results, key, first, last, min_entries=2)
        assert sorted(map(tuple, via_sql.collect()), key=repr) == sorted(map(tuple, via_df.collect()), key=repr)


def test_reconciliation_of_tables_built_from_one_frame(race_results):
    check = P.season_points_reconciliation(
        race_results, P.driver_standings(race_results), P.constructor_standings(race_results)
    )
    rows = {r.race_year: (r.results_points, r.driver_points, r.constructor_points, r.consistent)
            for r in check.collect()}
    assert rows == {2013: (22.0, 22.0, 22.0, True), 2014: (28.5, 28.5, 28.5, True),
                    2015: (8.0, 8.0, 8.0, True)}


def test_same_answers_with_ansi_off(spark, race_results):
    key = "spark.sql.ansi.enabled"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "false")
        lenient = sorted(map(tuple, P.driver_standings(race_results).collect()), key=repr)
        positions = ["1", " 1", "01", "1.0", "1.9", "\\N", "R", None]
        df = spark.createDataFrame([(2020, "T", p, 1.0) for p in positions],
                                   "race_year int, team string, position string, points double")
        assert P.constructor_standings(df).first().wins == 3
    finally:
        spark.conf.set(key, before)
    strict = sorted(map(tuple, P.driver_standings(race_results).collect()), key=repr)
    assert lenient == strict


def test_race_results_are_stored_in_their_order(spark, sf_mid, scratch_dir):
    import glob

    import pyarrow.parquet as pq

    from paddock.plans import pipeline
    from paddock.sources.raw import RawArchive

    # Keep the range partitions apart so the order is checked across several files.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        path, rows = pipeline.write_race_results(
            pipeline.race_results_from_raw(RawArchive(spark, sf_mid)), f"{scratch_dir}/ordered"
        )
    finally:
        spark.conf.unset(key)
    files = sorted(glob.glob(f"{path}/part-*.parquet"))
    stored = [r for f in files for r in pq.read_table(f, columns=["race_name", "points"]).to_pylist()]
    assert len(stored) == rows and len(files) > 1
    keys = [(r["race_name"] is not None, r["race_name"] or "", -(r["points"] if r["points"] is not None else float("-inf"))) for r in stored]
    assert keys == sorted(keys)
