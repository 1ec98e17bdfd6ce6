"""Deliveries loaded into a store leave the same tables as a rebuild from all results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from paddock.operators import presentation as P
from paddock.plans import deliveries, pipeline
from paddock.sources.raw import RawArchive


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _seasons(path: str) -> dict[int, list[str]]:
    """The files of each season that a table is stored by."""
    return {int(d.split("=")[1]): sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("race_year=") and d[10:].isdigit()}


def test_a_delivery_updates_only_its_seasons(spark, sf_small, scratch_dir):
    raw, root = RawArchive(spark, sf_small), f"{scratch_dir}/store"
    season = {r.raceId: r.year for r in raw.races.collect()}
    emptied, latest = sorted(set(season.values()))[-2:]
    late = [race for race, year in season.items() if year in (emptied, latest)]
    results = raw.results
    stored = results.where(~F.coalesce(F.col("raceId").isin(late), F.lit(False)))
    deliveries.create_store(spark, raw, stored, root, "first")
    # One season loses its drivers, so nothing of it is left in the joined tables.
    correction = results.where(F.col("raceId").isin(late)).withColumn(
        "driverId", F.when(~F.col("raceId").isin([r for r in late if season[r] == emptied]), F.col("driverId"))
    )
    files = {name: _seasons(f"{root}/{name}") for name in deliveries.SEASONAL}
    for _ in range(2):
        deliveries.load_delivery(spark, raw, results.where(F.col("raceId").isin(late)), root, "second")
    deliveries.load_delivery(spark, raw, correction, root, "third")

    final = stored.unionByName(correction)
    processed = {name: pipeline.processed_view(raw, name) for name in ("races", "circuits", "drivers", "constructors")}
    rebuilt = P.race_results(pipeline.CLEANERS["results"](final), **processed)
    assert rebuilt.where(F.col("race_year") == latest).count() > 0 == rebuilt.where(F.col("race_year") == emptied).count()
    for name, build in deliveries.SEASONAL.items():
        assert _rows(deliveries.read_stored(spark, root, name)) == _rows(build(rebuilt)), name
        now = _seasons(f"{root}/{name}")
        assert {year for year in now if now[year] != files[name].get(year)} == {emptied, latest}
    assert len(os.listdir(f"{root}/results")) == 5


def test_a_season_report_reads_only_its_seasons(spark, sf_small, scratch_dir, capsys):
    raw, root = RawArchive(spark, sf_small), f"{scratch_dir}/pruned-store"
    deliveries.create_store(spark, raw, raw.results, root, "first")
    P.dominance(deliveries.read_stored(spark, root, "race_results"), "team", 2014, 2025).explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(race_year" in plan and "(race_year#" in plan


def test_a_store_may_start_empty(spark, sf_small, scratch_dir):
    raw, root = RawArchive(spark, sf_small), f"{scratch_dir}/empty-store"
    deliveries.create_store(spark, raw, raw.results.limit(0), root, "first")
    assert all(deliveries.read_stored(spark, root, name).count() == 0 for name in deliveries.SEASONAL)
    deliveries.load_delivery(spark, raw, raw.results, root, "second")
    assert deliveries.read_stored(spark, root, "driver_standings").count() > 0
