"""Live timing on Structured Streaming: positions, fastest laps, pit counts, stints and a clean lap feed.

Lap and pit-stop rows arrive as files in a folder (or matching a glob), in stored order; late
and repeated rows arrive like any other. Each job keeps its per-key state in Spark's state
store, which the checkpoint makes durable, so a restarted query resumes where it stopped and
no row is lost or counted twice. Nothing is dropped for lateness, so there is no watermark:
state grows with the number of keys (race-driver pairs or races), which a RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) keeps off the heap. Single laps are too many for
that: the clean lap feed compares each batch with the laps it has stored.

Keyed results are upserted into a key-bucketed Parquet table from ``foreachBatch``. The upsert
is idempotent, so a micro-batch replayed after a failure leaves the sink as it was.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paddock.operators.common import race_partitions
from paddock.operators.laps import stints
from paddock.sources.keyed import CHANGE, create_empty_keyed_table, upsert
from paddock.sources.schemas import LAP_TIMES, PIT_STOPS
from paddock.sources.sinks import write_table
from paddock.tuning import partitions_for, read_partitions, shuffle_partitions


def table_files(root: str, name: str) -> str:
    """Stream source for a dataset stored as ``<name>.parquet`` under ``root``.

    A file stream source needs a folder or a glob, not a plain file path, so the last letter
    becomes a one-letter character class that matches the same file (or folder).
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def state_partitions_for(source_table: DataFrame) -> int:
    """State partitions sized to a replayed table's rows (one per million rows)."""
    return partitions_for(source_table.count(), 1_000_000)


def replay(source_table: DataFrame, start: Callable[[int], StreamingQuery]) -> None:
    """Run a stream over a stored table to its end; ``start`` gets the number of state partitions.

    The table is read in about as many tasks, so a longer one gives more tasks, not larger ones. Spark
    reads a stream's files by the settings of the caller's session as it runs, hence until the end.
    """
    count = state_partitions_for(source_table)
    with read_partitions(source_table.sparkSession, count):
        start(count).awaitTermination()


def lap_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw lap rows read as a stream from Parquet files at ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(LAP_TIMES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def pit_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw pit-stop rows read as a stream from Parquet files at ``source``."""
    reader = spark.readStream.schema(PIT_STOPS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def latest_positions(laps: DataFrame) -> DataFrame:
    """Per race and driver: the largest lap seen and the running position on it (update mode)."""
    return laps.groupBy("raceId", "driverId").agg(
        F.max(F.struct("lap", "position")).alias("latest")
    ).select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("latest.lap").alias("last_lap"),
        F.col("latest.position").alias("position"),
    )


def pit_counts(stops: DataFrame) -> DataFrame:
    """Per race and driver: distinct stops, their total time and the lap of the highest stop.

    Repeated stops are dropped by a streaming deduplication on race, driver and stop before
    the aggregation (update mode).
    """
    return (
        stops.dropDuplicates(["raceId", "driverId", "stop"])
        .groupBy("raceId", "driverId")
        .agg(
            F.count(F.lit(1)).alias("stops"),
            F.sum("milliseconds").alias("total_ms"),
            F.max(F.struct("stop", "lap")).alias("last"),
        )
        .select(
            F.col("raceId").alias("race_id"),
            F.col("driverId").alias("driver_id"),
            "stops",
            "total_ms",
            F.col("last.lap").alias("last_stop_lap"),
        )
    )


FASTEST_SCHEMA = "race_id long, driver_id long, lap double, milliseconds int"
FASTEST_STATE = "best_ms int, holders string"


def _fastest_per_race(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """State per race: the best time so far and every (driver, lap) that set it.

    A feed has many races of few laps each, so the cost is in the calls, not in the rows: the laps at
    the best time are picked from plain arrays, without frames in between.
    """
    best, holders = None, set()
    if state.exists:
        best, encoded = state.get
        holders = {tuple(h) for h in json.loads(encoded)}
    for pdf in batches:
        low = pdf["milliseconds"].min()  # passes over NULLs
        if pd.isna(low):
            continue
        at_low = pdf["milliseconds"].to_numpy() == low
        drivers, laps = pdf["driverId"].to_numpy()[at_low], pdf["lap"].to_numpy()[at_low]
        pairs = {(int(d), float(lap)) for d, lap in zip(drivers, laps)}
        if best is None or low < best:
            best, holders = int(low), pairs
        elif low == best:
            holders |= pairs
    if best is None:
        return
    rows = sorted(holders)
    state.update((best, json.dumps(rows)))
    yield pd.DataFrame(
        {
            "race_id": [key[0]] * len(rows),
            "driver_id": [d for d, _ in rows],
            "lap": [lap for _, lap in rows],
            "milliseconds": [best] * len(rows),
        }
    )


def fastest_laps(laps: DataFrame) -> DataFrame:
    """Per race: the fastest lap so far and all its holders, ties kept (update mode).

    Only the race's current best rows are emitted; repeats of a holder add nothing.
    """
    return (
        laps.select("raceId", "driverId", "lap", "milliseconds")
        .groupBy("raceId")
        .applyInPandasWithState(
            _fastest_per_race, FASTEST_SCHEMA, FASTEST_STATE, "update", GroupStateTimeout.NoTimeout
        )
    )


def unique_laps(laps: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The lap feed with each race, driver and lap kept once, whenever a repeat arrives.

    A stream keeps a state for every lap. A batch needs none: it leaves out the laps that are
    ``stored`` already, of which only those in its own range of races are read.
    """
    key = {"race_id": "raceId", "driver_id": "driverId", "lap": "lap"}
    if stored is not None:
        first, last = laps.agg(F.min("raceId"), F.max("raceId")).first()
        near = F.col("race_id").between(first, last) | F.col("race_id").isNull()
        known = stored.where(near).select(*[F.col(k).alias(f"_{k}") for k in key])
        laps = laps.join(known, [F.col(raw).eqNullSafe(F.col(f"_{k}")) for k, raw in key.items()], "left_anti")
    if not laps.isStreaming:
        laps = laps.repartition("raceId")
    return laps.dropDuplicates(list(key.values())).select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "lap",
        "position",
        "time",
        "milliseconds",
    )


def upsert_sink(
    updates: DataFrame,
    sink_path: str,
    checkpoint: str,
    keys: list[str],
    one_row_per_key: bool = True,
    available_now: bool = True,
    new_sink: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query upserting each micro-batch of ``updates`` into a keyed table by ``keys``.

    ``new_sink`` starts an empty sink table first (a first run); a restart from the same
    checkpoint passes ``False`` and keeps the sink. A sink belongs to one checkpoint: each batch
    is stored under its own number, so a batch that is replayed after a stop replaces whatever
    the first try left. ``state_partitions`` fixes the number of state-store partitions of a new
    query (it is kept in the checkpoint); by default the session's shuffle partition count applies.
    """
    if new_sink:
        create_empty_keyed_table(updates.sparkSession, updates.schema, sink_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, sink_path, keys, change=batch_id + 1, one_row_per_key=one_row_per_key)

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start(updates.sparkSession, writer, state_partitions)


STINT_KEY = ["race_id", "driver_id"]


def stints_sink(
    laps: DataFrame, stops: DataFrame, root: str, checkpoint: str, available_now: bool = True,
    new_sink: bool = True, state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that keeps every driver's stints (``laps.stints``) up to date from both feeds.

    One query reads the feeds side by side, so either may run ahead, and one checkpoint holds how far
    both have come. Each batch is first added to ``<root>/feed``. Then the stints of the drivers it
    is about are worked out again from all that is stored of their races, so a lap or stop that comes
    late corrects them, however late. They replace what ``<root>/stints`` had of these drivers. Both
    tables are keyed by batch: one that is replayed after a stop replaces what the first try left.
    Laps are shuffled into partitions sized by their number, so the memory of a task stays the same.
    The other arguments are those of ``upsert_sink``.
    """
    spark = laps.sparkSession
    columns = ["raceId", "driverId", "lap", "milliseconds", "stop"]
    feed = laps.select(*columns[:4]).unionByName(stops.select("raceId", "driverId", "lap", "stop"), allowMissingColumns=True)
    if new_sink:
        none = spark.createDataFrame([], feed.schema)
        create_empty_keyed_table(spark, _stints_of(none).schema, f"{root}/stints")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        by_race = batch.repartition(race_partitions(batch), "raceId")
        write_table(by_race.dropDuplicates(columns), f"{root}/feed/{CHANGE}={batch_id}")
        stored = own.read.schema(f"{batch.schema.toDDL()}, {CHANGE} long").parquet(f"{root}/feed")
        new = stored.where(F.col(CHANGE) == batch_id)
        first, last = new.agg(F.min("raceId"), F.max("raceId")).first()
        known = stored.where((F.col(CHANGE) <= batch_id) & F.col("raceId").between(first, last))
        partitions = race_partitions(known)
        driver = ["raceId", "driverId"]
        drivers = new.select(driver).distinct().repartition(partitions, *driver)
        # Spark would move a semi join before the repartition, into partitions that grow with the feed.
        known = known.repartition(partitions, *driver).join(drivers, driver)
        upsert(_stints_of(known, partitions), f"{root}/stints", STINT_KEY, change=batch_id + 1, one_row_per_key=False)

    writer = feed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(spark, writer.trigger(availableNow=True) if available_now else writer, state_partitions)


def _stints_of(feed: DataFrame, partitions: int | None = None) -> DataFrame:
    return stints(feed.where("stop is null"), feed.where("stop is not null"), partitions)


def _start(spark: SparkSession, writer, state_partitions: int | None) -> StreamingQuery:
    if state_partitions is None:
        return writer.start()
    with shuffle_partitions(spark, state_partitions):
        return writer.start()


def append_sink(
    rows: DataFrame,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
    new_rows: Callable[[DataFrame, DataFrame | None], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query appending ``rows`` to a Parquet table; the file sink commits each batch
    exactly once through its log, so a restart never writes a batch twice.

    With ``new_rows``, the table itself is the memory of what has been written: each batch is passed to
    it with the rows stored by earlier batches (None for the first), and what it returns is appended.
    The table is then partitioned by the number of the batch (``change``), so a batch that is replayed
    after a stop replaces what the first try left, and a sink belongs to one checkpoint.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stored = None
        if batch_id > 0:
            stored = batch.sparkSession.read.parquet(sink_path).where(F.col(CHANGE) < batch_id)
        write_table(new_rows(batch, stored), f"{sink_path}/{CHANGE}={batch_id}")

    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(write_batch) if new_rows else writer.format("parquet").option("path", sink_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start(rows.sparkSession, writer, state_partitions)


# ---------------------------------------------------------------- expected results as SQL (DuckDB)
# Once the whole feed is processed, each live table equals a batch query over the raw table.

LIVE_POSITIONS_SQL = """
WITH m AS (SELECT raceId, driverId, max(lap) AS last_lap FROM lap_times GROUP BY ALL)
SELECT DISTINCT m.raceId AS race_id, m.driverId AS driver_id, m.last_lap, l.position
FROM m JOIN lap_times l ON l.raceId = m.raceId AND l.driverId = m.driverId AND l.lap = m.last_lap
"""

LIVE_PIT_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM pit_stops),
g AS (SELECT raceId, driverId, count(*) AS stops, sum(milliseconds) AS total_ms,
             max(stop) AS top FROM p GROUP BY ALL)
SELECT g.raceId AS race_id, g.driverId AS driver_id, g.stops, g.total_ms, p.lap AS last_stop_lap
FROM g JOIN p ON p.raceId = g.raceId AND p.driverId = g.driverId AND p.stop = g.top
"""
