"""Physical plans: filters and columns reach the scan, no Python and no Cartesian products."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from paddock.operators import common, laps, quality, ratings
from paddock.operators import presentation as P
from paddock.plans import jobs, pipeline, seasons
from paddock.sources.raw import RawArchive
from paddock.streaming import live


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_era_report_pushes_season_bounds_to_the_scan(spark, sf_small):
    df = jobs.dominant_drivers_recent(spark, sf_small)
    plan = _plan(df)
    assert "GreaterThanOrEqual(year,2014)" in plan and "LessThanOrEqual(year,2025)" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_race_results_reads_only_needed_columns(spark, sf_small):
    plan = _plan(pipeline.race_results_from_raw(RawArchive(spark, sf_small)))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "resultId" not in line]
    results_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "raceId:bigint,driverId" in line]
    assert results_scan and all("fastestLapSpeed" not in line for line in results_scan)
    assert all("url" not in line for line in scan)


def test_season_partitions_are_pruned(spark, sf_small, scratch_dir):
    path = f"{scratch_dir}/by_season"
    seasons.store_by_season(pipeline.race_results_from_raw(RawArchive(spark, sf_small)), path)
    plan = _plan(P.dominance(seasons.read_by_season(spark, path), "team", 2004, 2015))
    assert "PartitionFilters: [isnotnull(race_year" in plan


def test_lap_work_shuffles_laps_once(spark, sf_small):
    plan = _plan(laps.gap_to_leader(RawArchive(spark, sf_small).lap_times))
    tree = plan.split("\n\n")[0]
    assert len(re.findall(r"Exchange \(\d+\)", tree)) == 1


def test_lap_reports_read_the_lap_table_once(spark, sf_small):
    raw = RawArchive(spark, sf_small)
    for report in (
        laps.safety_car_impact(raw.lap_times, raw.pit_stops),
        laps.overtakes_under_green(raw.lap_times, raw.pit_stops, raw.races),
        quality.lap_count_mismatch(raw.results, raw.lap_times),
    ):
        assert len(re.findall(r"Location: .*lap_times\.parquet", _plan(report))) == 1


def test_phases_and_neutralised_laps_share_one_shuffle_of_the_laps(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else shared shuffles are found only as it runs
    try:
        plan = _plan(jobs.pace_changes(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(re.findall(r"Location: .*lap_times\.parquet", plan)) == 1
    # The other shuffles move only neutralised laps, by race_id.
    assert len(re.findall(r"Arguments: hashpartitioning\(raceId#", plan)) == 1 and "ReusedExchange" in plan


def _plans_of_steps(monkeypatch) -> list[str]:
    plans, cut = [], ratings._Steps.cut

    def noting(steps, df, *measures):
        plans.append(_plan(df))
        return cut(steps, df, *measures)

    monkeypatch.setattr(ratings._Steps, "cut", noting)
    return plans


def test_networks_of_team_mates_are_never_broadcast(spark, monkeypatch):
    plans = _plans_of_steps(monkeypatch)
    seats = spark.createDataFrame([(1, 1, 1), (2, 1, 1), (2, 2, 1), (3, 2, 1)], "driverId long, raceId long, constructorId long")
    assert {tuple(r) for r in ratings.teammate_components(seats).collect()} == {(d, 1, 3) for d in (1, 2, 3)}
    assert {tuple(r) for r in ratings.driver_distance(seats).collect()} == {(1, 0, None), (2, 1, 1), (3, 2, 2)}
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_pagerank_steps_leave_race_entries_in_place(spark, monkeypatch):
    plans = _plans_of_steps(monkeypatch)
    monkeypatch.setattr(ratings, "partitions_for", lambda rows: 3)
    entries = [(race * 10 + d, race, d, float((d * race) % 5)) for race in range(1, 9) for d in range(1, 5)]
    results = spark.createDataFrame(entries, "resultId long, raceId long, driverId long, positionOrder double")
    assert sum(r.score for r in ratings.head_to_head_pagerank(results).collect()) == pytest.approx(1.0)
    shuffled_by = set(re.findall(r"Arguments: hashpartitioning\((.*?), \d+\)", plans[-1]))
    # The blocks of each driver (driverId, block) are found once, before the first step.
    assert {re.sub(r"#\d+L?", "", keys) for keys in shuffled_by} <= {"driverId", "block", "driverId, block"}


REPORTS_BY_RACE = [
    "overtakes_under_green",
    "lap_time_forecast",
    "safety_car_impact",
    "undercut_attempts",
    "tyre_degradation",
    "gap_to_leader",
    "overtakes_per_race",
    "stints",
    "qualifying_to_race_pace",
    "lap_gaps",
    "lead_changes",
    "driver_race_pace",
    "teammate_pace_gap",
]


@pytest.mark.parametrize("report", REPORTS_BY_RACE)
def test_more_laps_are_clustered_in_more_partitions(spark, sf_small, monkeypatch, report):
    monkeypatch.setattr(common, "partitions_for", lambda rows: rows // 1000)
    assert re.search(r"hashpartitioning\(raceId#\d+L?, 13\)", _plan(getattr(jobs, report)(spark, sf_small)))


@pytest.mark.parametrize("report", ["strategy_patterns", "driver_car_effects", "live_stints"])
def test_reports_that_run_at_once_count_their_laps(spark, sf_small, monkeypatch, report):
    counted = []
    monkeypatch.setattr(common, "partitions_for", lambda rows: counted.append(rows) or 3)
    getattr(jobs, report)(spark, sf_small)
    assert max(counted) > 13_000


def test_a_longer_lap_feed_gives_more_tasks_not_larger_ones(spark, sf_small, monkeypatch):
    reads, plans, write, upsert = [], [], live.write_table, live.upsert

    def partitions_of_feed(*tables):
        reads.append(tables[0].rdd.getNumPartitions())
        return 13

    def write_feed(df, path):
        plans.append(_plan(df))
        write(df, path)

    def write_stints(df, *args, **options):
        plans.append(_plan(df))
        upsert(df, *args, **options)

    monkeypatch.setattr(live, "partitions_for", lambda *_: 20)
    monkeypatch.setattr(live, "race_partitions", partitions_of_feed, raising=False)
    monkeypatch.setattr(live, "write_table", write_feed)
    monkeypatch.setattr(live, "upsert", write_stints)
    spark.conf.set("spark.sql.files.openCostInBytes", "1024")  # so that small files are split too
    try:
        jobs.live_stints(spark, sf_small)
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert reads and reads[0] >= 20
    feed, stints = (re.findall(r"hashpartitioning\((.*?), (\d+)\)", plan) for plan in plans)
    assert {count for _, count in feed} == {"13"}
    # Only the batch's drivers, listed once for laps and once for stops, are found in the stream's own partitions.
    assert sorted(count for _, count in stints) == ["13"] * 5 + ["20"] * 2
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
