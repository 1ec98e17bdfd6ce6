"""Ingest, raw readers, season reloads, keyed upserts and streams that stop and restart."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paddock.operators import ingest as I
from paddock.operators import laps
from paddock.plans import jobs, pipeline, seasons
from paddock.sources.keyed import (
    compact_keyed_table, create_empty_keyed_table, create_keyed_table, read_keyed_table, upsert,
)
from paddock.sources.raw import ARCHIVE_LAYOUT, RawArchive, read_raw
from paddock.streaming import live
from tests.compare import assert_same, duck

AT = dt.datetime(2026, 1, 5, 10, 0, 0, tzinfo=dt.timezone.utc)


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-")


def test_ingest_all_stamps_every_table_once(spark, sf_small):
    processed = f"{_fresh('ingest')}/processed"
    counts = {r.table_name: r.row_count for r in I.ingest_all(spark, sf_small, processed, "test-load", AT).collect()}
    raw = RawArchive(spark, sf_small)
    for name in I.CLEANERS:
        assert counts[name] == raw.table(name).count()
        stored = I.read_processed(spark, processed, name)
        assert stored.columns == [*I.PROCESSED_COLUMNS[name], "data_source", "ingestion_date"]
        stamps = stored.select("data_source", "ingestion_date").distinct().collect()
        assert [(s.data_source, s.ingestion_date) for s in stamps] == [("test-load", AT.replace(tzinfo=None))]
    # A second run replaces rather than appends.
    again = {r.table_name: r.row_count for r in I.ingest_all(spark, sf_small, processed, "test-load", AT).collect()}
    assert again == counts


def test_ingest_races_keeps_bad_times_as_null(spark):
    # Made-up rows for the test: a good start time, a placeholder, a short time, a NULL date.
    rows = [
        (1, 2020, 1, 1, "A GP", dt.date(2020, 3, 1), "14:10:00", "u"),
        (2, 2020, 2, 1, "B GP", dt.date(2020, 3, 8), "\\N", "u"),
        (3, None, 3, 1, "C GP", dt.date(2020, 3, 15), "14:00", "u"),
        (4, 2021, 1, 1, "D GP", None, "14:10:00", "u"),
    ]
    from paddock.sources.schemas import RACES

    out = {r.race_id: r for r in I.clean_races(spark.createDataFrame(rows, RACES)).collect()}
    assert out[1].race_timestamp == dt.datetime(2020, 3, 1, 14, 10, 0)
    assert out[2].race_timestamp is None and out[2].time == "\\N"
    assert out[3].race_timestamp is None
    assert out[4].race_timestamp is None


def test_ingest_races_partitions_by_season_with_null_season(spark):
    from paddock.sources.schemas import RACES

    root = _fresh("races")
    rows = [(1, 2020, 1, 1, "A GP", dt.date(2020, 3, 1), "\\N", "u"), (2, None, 1, 1, "B", None, "\\N", "u")]
    spark.createDataFrame(rows, RACES).write.parquet(f"{root}/raw/races.parquet")
    I.ingest(spark, "races", f"{root}/raw", f"{root}/processed", "t", AT)
    assert sorted(os.listdir(f"{root}/processed/races"))[:2] == ["._SUCCESS.crc", "_SUCCESS"]
    back = I.read_processed(spark, f"{root}/processed", "races").collect()
    assert sorted((r.race_id, r.race_year) for r in back) == [(1, 2020), (2, None)]


def test_archive_layout_readers(spark):
    # Made-up raw files in the archive's delivery formats.
    root = _fresh("archive")
    with open(f"{root}/circuits.csv", "w") as f:
        f.write("circuitId,circuitRef,name,location,country,lat,lng,alt,url\n")
        f.write('1,alpha,"Alpha, Ring",Northvale,R1,1.5,2.5,\\N,u\n')
    with open(f"{root}/drivers.json", "w") as f:
        f.write(json.dumps({"driverId": 7, "driverRef": "ash", "number": "\\N", "code": "ASH",
                            "name": {"forename": "Ana", "surname": "Ash"}, "dob": "1990-01-02"}) + "\n")
        f.write(json.dumps({"driverId": 8, "driverRef": "bo", "name": {"forename": "Bo"}}) + "\n")
    with open(f"{root}/pit_stops.json", "w") as f:
        json.dump([{"raceId": 1, "driverId": 7, "stop": s, "lap": 10.0 * s, "time": "14:00:00",
                    "duration": "22.5", "milliseconds": 22500.0} for s in (1, 2, 3)], f)
    os.makedirs(f"{root}/lap_times")
    for part in (1, 2):
        with open(f"{root}/lap_times/lap_times_split_{part}.csv", "w") as f:
            f.write(f"1,7,{part}.0,1,1:30.000,90000\n")
    os.makedirs(f"{root}/qualifying")
    for part in (1, 2):
        with open(f"{root}/qualifying/qualifying_split_{part}.json", "w") as f:
            json.dump([{"qualifyId": part, "raceId": 1, "driverId": 7, "constructorId": 1,
                        "number": 7, "position": part, "q1": "1:20.000"}], f)

    circuits = read_raw(spark, root, "circuits", ARCHIVE_LAYOUT).collect()
    assert circuits[0].name == "Alpha, Ring" and circuits[0].alt is None
    drivers = I.clean_drivers(read_raw(spark, root, "drivers", ARCHIVE_LAYOUT)).collect()
    assert {d.driver_id: d.name for d in drivers} == {7: "Ana Ash", 8: None}
    assert read_raw(spark, root, "pit_stops", ARCHIVE_LAYOUT).count() == 3
    assert read_raw(spark, root, "lap_times", ARCHIVE_LAYOUT).count() == 2
    assert read_raw(spark, root, "qualifying", ARCHIVE_LAYOUT).count() == 2


def test_reload_replaces_only_seasons_in_range(spark, sf_small):
    run = _fresh("reload")
    path = f"{run}/by_season"
    full = pipeline.race_results_from_raw(RawArchive(spark, sf_small))
    seasons.store_by_season(full, path)
    before = {
        name: os.path.getmtime(f"{path}/{name}")
        for name in os.listdir(path) if name.startswith("race_year=")
    }
    # Reload from inputs that lost one in-range season: its partition must go away.
    years = sorted(r[0] for r in full.select("race_year").distinct().collect() if r[0] is not None)
    in_range = [y for y in years if 2020 <= y <= 2026]
    dropped = in_range[0] if in_range else None
    fresh = full.where(F.col("race_year") != dropped) if dropped else full
    seasons.reload_seasons(spark, fresh, path, f"{run}/staging", 2020, 2026)
    after = set(os.listdir(path))
    for name, mtime in before.items():
        year = name.split("=", 1)[1]
        if year.isdigit() and 2020 <= int(year) <= 2026:
            continue
        assert name in after and os.path.getmtime(f"{path}/{name}") == mtime
    if dropped:
        assert f"race_year={dropped}" not in after
    expected = full.where((F.col("race_year") != dropped) | F.col("race_year").isNull()) if dropped else full
    got = seasons.read_by_season(spark, path)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_upsert_updates_inserts_and_is_idempotent(spark):
    root = _fresh("upsert")
    path = f"{root}/table"
    target = spark.createDataFrame([(1, 1.0), (2, 2.0), (4, 4.0)], "id bigint, v double")
    batch = spark.createDataFrame([(2, 20.0), (3, 30.0)], "id bigint, v double")
    create_keyed_table(target, path)
    upsert(batch, path, "id")
    first = sorted(map(tuple, read_keyed_table(spark, path, "id").collect()))
    assert first == [(1, 1.0), (2, 20.0), (3, 30.0), (4, 4.0)]
    upsert(batch, path, "id")
    assert sorted(map(tuple, read_keyed_table(spark, path, "id").collect())) == first
    compact_keyed_table(spark, path, "id", f"{root}/compact")
    assert sorted(map(tuple, read_keyed_table(spark, f"{root}/compact", "id").collect())) == first
    assert not os.path.exists(f"{root}/compact/change=1")


def test_a_batch_stopped_half_way_is_replaced_by_its_retry(spark):
    path = f"{_fresh('retry')}/table"
    create_empty_keyed_table(spark, spark.createDataFrame([], "id bigint, v double").schema, path)
    assert read_keyed_table(spark, path, "id").count() == 0
    upsert(spark.createDataFrame([(1, 1.0), (2, 2.0)], "id bigint, v double"), path, "id", change=1)
    batch = spark.createDataFrame([(2, 20.0), (3, 30.0)], "id bigint, v double")
    batch.limit(1).write.parquet(f"{path}/change=2")  # what a stopped write may leave
    upsert(batch, path, "id", change=2)
    assert sorted(map(tuple, read_keyed_table(spark, path, "id").collect())) == [(1, 1.0), (2, 20.0), (3, 30.0)]


def _split_table(src: str, out_dir: str, parts: int) -> list[str]:
    """Cut a Parquet table into ``parts`` files in stored order (stream arrival order)."""
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for i in range(parts):
        path = f"{out_dir}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("which", ["positions", "fastest", "pits", "dedupe"])
def test_streams_survive_a_restart_and_match_the_batch_answer(spark, sf_small, which):
    run = _fresh(f"stream-{which}")
    table = "pit_stops" if which == "pits" else "lap_times"
    staged = _split_table(f"{sf_small}/{table}.parquet", f"{run}/all", 4)
    feed = f"{run}/feed"
    os.makedirs(feed)
    sink, checkpoint = f"{run}/sink", f"{run}/checkpoint"

    def run_once(first: bool):
        reader = live.pit_stream if which == "pits" else live.lap_stream
        source = reader(spark, feed, files_per_batch=1)
        if which == "dedupe":
            live.append_sink(live.unique_laps(source), sink, checkpoint).awaitTermination()
        elif which == "positions":
            live.upsert_sink(live.latest_positions(source), sink, checkpoint, ["race_id", "driver_id"],
                             new_sink=first).awaitTermination()
        elif which == "fastest":
            live.upsert_sink(live.fastest_laps(source), sink, checkpoint, ["race_id"],
                             one_row_per_key=False, new_sink=first).awaitTermination()
        else:
            live.upsert_sink(live.pit_counts(source), sink, checkpoint, ["race_id", "driver_id"],
                             new_sink=first).awaitTermination()

    for path in staged[:2]:
        os.link(path, f"{feed}/{os.path.basename(path)}")
    run_once(first=True)
    for path in staged[2:]:
        os.link(path, f"{feed}/{os.path.basename(path)}")
    run_once(first=False)

    if which == "dedupe":
        got = spark.read.parquet(sink)
        sql = laps.DEDUPE_LAP_TIMES_SQL
    else:
        got = read_keyed_table(spark, sink, ["race_id"] if which == "fastest" else ["race_id", "driver_id"])
        sql = {"positions": live.LIVE_POSITIONS_SQL, "fastest": laps.FASTEST_LAP_PER_RACE_SQL,
               "pits": live.LIVE_PIT_COUNTS_SQL}[which]
    assert_same(got, duck(sf_small), sql)


def test_fastest_laps_keep_ties_and_pass_over_missing_times(spark):
    run = _fresh("fastest-ties")
    schema = "raceId long, driverId long, lap double, position int, time string, milliseconds int"
    big = 2**40 + 1  # ids may exceed 32 bits

    def best_after(name: str, laps_in: list[tuple]) -> set[tuple]:
        rows = [(race, driver, lap, 1, None, ms) for race, driver, lap, ms in laps_in]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{run}/feed/{name}")
        source = live.lap_stream(spark, f"{run}/feed/*", files_per_batch=1)
        live.upsert_sink(live.fastest_laps(source), f"{run}/sink", f"{run}/checkpoint", ["race_id"],
                         one_row_per_key=False, new_sink=name == "a").awaitTermination()
        return {tuple(r) for r in read_keyed_table(spark, f"{run}/sink", ["race_id"]).collect()}

    first = [(big, big, 1.0, 90), (big, big, 1.0, 90), (big, 8, 2.0, None), (big, 8, 3.0, 91), (2, 7, 1.0, None), (None, 7, 1.0, 95)]
    assert best_after("a", first) == {(big, big, 1.0, 90), (None, 7, 1.0, 95)}
    second = [(big, 8, 4.0, 90), (big, big, 1.0, 90), (big, 8, 5.0, 99), (2, 7, 2.0, 80), (2, 7, 3.0, 80), (None, 7, 2.0, 96)]
    tied = {(big, big, 1.0, 90), (big, 8, 4.0, 90), (2, 7, 2.0, 80), (2, 7, 3.0, 80), (None, 7, 1.0, 95)}
    assert best_after("b", second) == tied
    assert best_after("c", [(big, 9, 6.0, 89)]) == {row for row in tied if row[0] != big} | {(big, 9, 6.0, 89)}


def test_lap_feed_remembers_laps_by_its_table_and_keeps_no_state(spark):
    run = _fresh("lap-feed")
    schema = "raceId long, driverId long, lap double, position int, time string, milliseconds int"

    def deliver(name: str, laps_in: list[tuple]) -> None:
        rows = [(race, driver, float(lap), 1, "1:30.000", 90_000) for race, driver, lap in laps_in]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{run}/feed/{name}")

    def run_once() -> list[tuple]:
        source = live.lap_stream(spark, f"{run}/feed/*", files_per_batch=1)
        live.append_sink(source, f"{run}/sink", f"{run}/checkpoint", new_rows=live.unique_laps).awaitTermination()
        stored = spark.read.parquet(f"{run}/sink")
        return sorted(map(tuple, stored.select("change", "race_id", "driver_id", "lap").collect()), key=str)

    deliver("a", [(1, 7, 1), (1, 7, 1), (2, 7, 1), (None, 7, 1)])
    first = [(0, 1, 7, 1.0), (0, 2, 7, 1.0), (0, None, 7, 1.0)]
    assert run_once() == first
    deliver("b", [(1, 7, 2), (1, 7, 1), (None, 7, 1), (3, 7, 1), (3, 7, 1)])
    both = first + [(1, 1, 7, 2.0), (1, 3, 7, 1.0)]
    assert run_once() == both
    for name in ("1", ".1.crc"):  # as if the second batch had been stored but not yet committed
        os.remove(f"{run}/checkpoint/commits/{name}")
    assert run_once() == both
    assert not os.path.exists(f"{run}/checkpoint/state")


def test_deduplicated_lap_feed_runs_without_state(spark, sf_small, monkeypatch):
    started = []
    start = live.append_sink
    monkeypatch.setattr(live, "append_sink", lambda *args, **more: started.append(start(*args, **more)) or started[-1])
    jobs.stream_lap_dedupe(spark, sf_small)
    assert started[0].lastProgress["numInputRows"] > 13_000
    assert not started[0].lastProgress["stateOperators"]


def test_job_registry_runs_the_stored_reports(spark, sf_small):
    df = jobs.race_results_peek(spark, sf_small)
    assert df.count() == 10
    assert df.columns == list(pipeline.P.RACE_RESULTS_COLUMNS)
