"""Driver ratings and networks: team-mate components and distances, head-to-head PageRank and Elo.

These are iterative. Each iteration is a DataFrame job over one row per entry (or per driver),
and the evolving state is cut from its lineage with a reliable ``checkpoint()`` into the
shared checkpoint folder, so a lost executor recomputes at most one iteration. The measures
that decide convergence are observed on the checkpointing job itself, so an iteration costs
one job.

No transform here lists the pairs of drivers in a race or team: team-mate links go through the
car (race, team) as a hub, and "finished ahead" weights are summed per race with ordered
window frames.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from paddock.operators.common import entries, unique_results
from paddock.sources.sinks import shared_root
from paddock.tuning import joins_in_place, partitions_for, shuffle_partitions


class _Steps:
    """Checkpoints each iteration's state into the shared checkpoint folder."""

    def __init__(self, spark, label: str) -> None:
        shared_root(spark)
        self.label = label

    def cut(self, df: DataFrame, *measures) -> tuple[DataFrame, tuple]:
        """Checkpoint ``df``; return it and the ``measures`` (aggregates) observed meanwhile."""
        seen = Observation(f"{self.label}_{uuid.uuid4().hex[:8]}")
        named = [m.alias(f"m{i}") for i, m in enumerate(measures)] or [F.count(F.lit(1)).alias("m0")]
        stored = df.observe(seen, *named).checkpoint(eager=True)
        values = seen.get
        return stored, tuple(values[f"m{i}"] for i in range(len(measures)))


# ---------------------------------------------------------------- team-mate components


def teammate_components(results: DataFrame) -> DataFrame:
    """Connected networks of team-mates: drivers linked through every shared car entry.

    Label propagation on the bipartite graph of drivers and cars (a car is one team in one
    race): each car takes the smallest label among its drivers, then each driver the smallest
    label among its cars. Labels start as the driver's own id, so a component ends labelled by
    its smallest id. Each iteration also follows a label to that driver's own label, so their
    number grows with the logarithm of the longest chain; it stops when no label moves.

    Labels are joined by sorting (``merge``). Broadcasting them would send every driver of the archive
    through the driver process several times a step.
    """
    seats = (
        results.where(F.col("driverId").isNotNull())
        .select("driverId", "raceId", "constructorId")
        .distinct()
    )
    spark = results.sparkSession
    steps = _Steps(spark, "components")
    seats, (rows,) = steps.cut(seats, F.count(F.lit(1)))
    with shuffle_partitions(spark, partitions_for(rows)):
        return _propagate_labels(steps, seats)


def _propagate_labels(steps: "_Steps", seats: DataFrame) -> DataFrame:
    labels, _ = steps.cut(seats.select("driverId").distinct().withColumn("label", F.col("driverId")))
    while True:
        car_label = seats.join(labels.hint("merge"), "driverId").groupBy("raceId", "constructorId").agg(
            F.min("label").alias("car_label")
        )
        pulled = seats.join(car_label.hint("merge"), ["raceId", "constructorId"]).groupBy("driverId").agg(
            F.min("car_label").alias("pulled")
        )
        onward = labels.select(F.col("driverId").alias("pulled"), F.col("label").alias("end"))
        moved = labels.join(pulled.hint("merge"), "driverId", "left").withColumn(
            "pulled", F.least("label", F.coalesce("pulled", "label"))
        ).join(onward.hint("merge"), "pulled").select(
            "driverId", "end", (F.col("end") < F.col("label")).alias("changed")
        ).withColumnRenamed("end", "label")
        moved, (changed,) = steps.cut(moved, F.count_if("changed"))
        labels = moved.select("driverId", "label")
        if not changed:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    done, _ = steps.cut(
        labels.join(sizes.hint("merge"), "label").select(
            F.col("driverId").alias("driver_id"),
            F.col("label").alias("component_id"),
            "component_size",
        )
    )
    return done


# ---------------------------------------------------------------- distance over team-mates


def driver_distance(results: DataFrame, champion: int = 1) -> DataFrame:
    """The shortest chain of team-mates from every driver to ``champion``.

    ``distance`` is the number of steps (NULL without a chain) and ``next_driver_id`` the smallest
    driver id among the team-mates that are one step nearer. The search spreads from the champion
    level by level, through cars (one team in one race): a level's cars are those of the drivers
    reached last, and its drivers those of the cars that have no distance yet. So the work of a level
    is that of its cars, and team-mates are never paired. Drivers are known by id; copies of a row
    and rows without a driver change nothing.
    """
    seats = (
        results.where(F.col("driverId").isNotNull()).select("driverId", "raceId", "constructorId").distinct()
    )
    spark = results.sparkSession
    steps = _Steps(spark, "distance")
    seats, (rows,) = steps.cut(seats, F.count(F.lit(1)))
    with shuffle_partitions(spark, partitions_for(rows)):
        return _spread(steps, seats, champion)


def _spread(steps: "_Steps", seats: DataFrame, champion: int) -> DataFrame:
    car = ["raceId", "constructorId"]
    drivers = seats.select("driverId").distinct()
    level = drivers.where(F.col("driverId") == champion)
    reached, (found,) = steps.cut(level.withColumn("distance", F.lit(0)), F.count(F.lit(1)))
    distance = 0
    while found:
        distance += 1
        last = reached.where(F.col("distance") == distance - 1)
        cars = seats.join(last.hint("merge"), "driverId", "left_semi").select(*car).distinct()
        level = (
            seats.join(cars.hint("merge"), car, "left_semi").select("driverId").distinct()
            .join(reached.hint("merge"), "driverId", "left_anti").withColumn("distance", F.lit(distance))
        )
        level, (found,) = steps.cut(level, F.count(F.lit(1)))
        reached = reached.union(level)
    # A car's drivers differ by one step at most, so the nearest of them is next for all others.
    placed, _ = steps.cut(seats.join(reached.hint("merge"), "driverId"))
    nearest = placed.groupBy(*car).agg(F.min(F.struct("distance", "driverId")).alias("nearest"))
    onward = (
        placed.join(nearest.hint("merge"), car).where(F.col("distance") > F.col("nearest.distance"))
        .groupBy("driverId").agg(F.min("nearest.driverId").alias("next_driver_id"))
    )
    done, _ = steps.cut(
        drivers.join(reached.hint("merge"), "driverId", "left").join(onward.hint("merge"), "driverId", "left")
        .select(F.col("driverId").alias("driver_id"), F.col("distance").cast("int"), "next_driver_id")
    )
    return done


DRIVER_DISTANCE_SQL = """
WITH RECURSIVE seats AS (
  SELECT DISTINCT driverId, raceId, constructorId FROM results WHERE driverId IS NOT NULL),
drivers AS (SELECT DISTINCT driverId FROM seats),
mates AS (
  SELECT DISTINCT a.driverId AS a, b.driverId AS b
  FROM seats a JOIN seats b USING (raceId, constructorId) WHERE a.driverId <> b.driverId),
walks AS (
  SELECT driverId, 0 AS steps FROM drivers WHERE driverId = 1
  UNION
  SELECT b, steps + 1 FROM walks JOIN mates ON a = driverId
  WHERE steps < (SELECT count(*) FROM drivers)),
reached AS (SELECT driverId, min(steps) AS distance FROM walks GROUP BY driverId)
SELECT d.driverId AS driver_id, r.distance, min(m.b) AS next_driver_id
FROM drivers d
LEFT JOIN reached r ON r.driverId = d.driverId
LEFT JOIN (mates m JOIN reached n ON n.driverId = m.b) ON m.a = d.driverId AND n.distance = r.distance - 1
GROUP BY ALL
"""


# ---------------------------------------------------------------- head-to-head PageRank


def head_to_head_pagerank(
    results: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 2000,
) -> DataFrame:
    """PageRank on "finished behind" edges: in every race each driver points at each one ahead.

    A driver's order in a race is their smallest ``positionOrder``; equal orders give no edge.
    The edge weight u -> v is the number of races where u finished behind v, and W(u) is u's
    total out-weight, which is, per race, the number of drivers strictly ahead of u.

    One power iteration needs, for each driver v and race, the sum of score(u) / W(u) over the
    drivers u behind v. Per race that is a suffix sum over the distinct orders, computed with a
    window over one race's order levels, so no pair of drivers is ever materialised. The entries
    stay where they are, in blocks of races: a step sends a driver's score once to each block with
    a race of theirs, and one sum back from it. Drivers without out-edges spread their score evenly (the dangling term). Iterates until the L1
    change is below ``tolerance``; the change shrinks at least by ``damping`` a step, so reaching
    ``max_iterations`` means a fault and raises an error instead of returning what there is.
    """
    order = (
        unique_results(results)
        .where(F.col("driverId").isNotNull() & F.col("positionOrder").isNotNull())
        .groupBy("raceId", "driverId")
        .agg(F.min("positionOrder").alias("ord"))
    )
    ahead = F.rank().over(Window.partitionBy("raceId").orderBy("ord")) - 1
    spark = results.sparkSession
    steps = _Steps(spark, "pagerank")
    seats, (rows,) = steps.cut(order.withColumn("n_ahead", ahead), F.count(F.lit(1)))
    with shuffle_partitions(spark, partitions_for(rows)), joins_in_place(spark):
        return _power_iteration(steps, seats, damping, tolerance, max_iterations)


def _power_iteration(
    steps: "_Steps", seats: DataFrame, damping: float, tolerance: float, max_iterations: int
) -> DataFrame:
    # Races with ids near each other form a block, as mostly the same drivers enter them. Blocks are
    # stored, so that they stay the same when a part of them is worked out again.
    blocks = int(seats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seats, _ = steps.cut(seats.repartitionByRange(blocks, "raceId").withColumn("block", F.spark_partition_id()))
    seats = seats.repartition(blocks, "block").sortWithinPartitions("block", "driverId").persist()
    routes = seats.select("driverId", "block").distinct().repartition(blocks, "driverId").persist()
    out_weight = seats.groupBy("driverId").agg(F.sum("n_ahead").alias("w"))
    drivers, (n,) = steps.cut(
        seats.select("driverId").distinct().join(out_weight, "driverId", "left")
        .select("driverId", F.coalesce("w", F.lit(0)).cast("double").alias("w")),
        F.count(F.lit(1)),
    )
    if not n:
        return drivers.select(
            F.col("driverId").alias("driver_id"), F.lit(None).cast("double").alias("score")
        )
    scores, (dangling,) = steps.cut(
        drivers.withColumn("score", F.lit(1.0 / n)),
        F.sum(F.when(F.col("w") == 0, F.lit(1.0 / n)).otherwise(0.0)),
    )
    behind = Window.partitionBy("block", "raceId").orderBy(F.col("ord").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_change, last_ratio, since_jump = None, None, 0
    for _ in range(max_iterations):
        share = scores.select(
            "driverId", F.when(F.col("w") > 0, F.col("score") / F.col("w")).alias("share")
        )
        sent = routes.join(share.hint("merge"), "driverId").repartition(blocks, "block")
        levels = (
            seats.join(sent.hint("merge"), ["block", "driverId"])
            .groupBy("block", "raceId", "ord")
            .agg(F.sum(F.coalesce("share", F.lit(0.0))).alias("level_share"))
            .withColumn("from_behind", F.coalesce(F.sum("level_share").over(behind), F.lit(0.0)))
        )
        incoming = (
            seats.join(levels.drop("level_share").hint("merge"), ["block", "raceId", "ord"])
            .groupBy("driverId")
            .agg(F.sum("from_behind").alias("incoming"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        updated = scores.join(incoming, "driverId", "left").select(
            "driverId",
            "w",
            (F.lit(base) + damping * F.coalesce("incoming", F.lit(0.0))).alias("score"),
            F.col("score").alias("previous"),
        )
        # Each step reads the previous scores twice, so its plan would double every step:
        # the lineage is cut at every step, and the same write yields the convergence measure
        # and the next dangling mass.
        updated, (change, dangling) = steps.cut(
            updated,
            F.sum(F.abs(F.col("score") - F.col("previous"))),
            F.sum(F.when(F.col("w") == 0, F.col("score")).otherwise(0.0)),
        )
        scores = updated.select("driverId", "w", "score")
        if change < tolerance:
            break
        # Once the change shrinks by a steady ratio r, the remaining error lies along one
        # direction and x + r / (1 - r) * (x - previous x) jumps most of the way to the fixed
        # point; the power steps that follow remove whatever that jump leaves.
        ratio = change / last_change if last_change else None
        steady = ratio is not None and last_ratio is not None and abs(ratio - last_ratio) < 1e-3
        since_jump += 1
        if steady and since_jump >= 5 and ratio < 0.99:
            jump = ratio / (1.0 - ratio)
            scores, (dangling,) = steps.cut(
                updated.select(
                    "driverId", "w",
                    (F.col("score") + jump * (F.col("score") - F.col("previous"))).alias("score"),
                ),
                F.sum(F.when(F.col("w") == 0, F.col("score")).otherwise(0.0)),
            )
            since_jump, last_change, last_ratio = 0, None, None
            continue
        last_change, last_ratio = change, ratio
    else:
        raise RuntimeError(f"PageRank has not converged after {max_iterations} steps")
    routes.unpersist()
    seats.unpersist()
    return scores.select(F.col("driverId").alias("driver_id"), "score")


# ---------------------------------------------------------------- Elo


ELO_START, ELO_K = 1500.0, 32.0
RATING_SCHEMA = "driver_id long, rating double, races long"


def _elo_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
    """Apply one chunk of races in calendar order, all drivers of a race updated at once."""
    rating = dict(zip(pdf["driver_id"], pdf["rating_in"]))
    races = dict(zip(pdf["driver_id"], pdf["races_in"]))
    for _, race in pdf.sort_values(["race_date", "race_id"]).groupby(
        ["race_date", "race_id"], sort=False
    ):
        ids = race["driver_id"].to_numpy()
        if len(ids) < 2:
            for d in ids:
                races[d] += 1
            continue
        order = race["ord"].to_numpy()
        r = np.array([rating[d] for d in ids])
        score = (order[:, None] < order[None, :]) + 0.5 * (order[:, None] == order[None, :])
        expect = 1.0 / (1.0 + 10.0 ** ((r[None, :] - r[:, None]) / 400.0))
        np.fill_diagonal(score, 0.0)
        np.fill_diagonal(expect, 0.0)
        delta = ELO_K / (len(ids) - 1) * (score - expect).sum(axis=1)
        for d, new in zip(ids, r + delta):
            rating[d] = new
            races[d] += 1
    return pd.DataFrame(
        {"driver_id": list(rating), "rating": list(rating.values()),
         "races": [races[d] for d in rating]}
    )


# Entries one Elo task applies in sequence; a chunk never splits a race date.
ELO_ROWS_PER_CHUNK = 250_000


def _date_chunks(seats: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Map each race date to a chunk: consecutive dates holding at most ``rows_per_chunk`` rows.

    Only one row per distinct date (a few tens of thousands at most) reaches the driver.
    """
    per_date = seats.groupBy("race_date").agg(F.count(F.lit(1)).alias("n")).orderBy("race_date")
    chunk, filled, mapping = 0, 0, []
    for row in per_date.collect():
        if filled and filled + row.n > rows_per_chunk:
            chunk, filled = chunk + 1, 0
        filled += row.n
        mapping.append((row.race_date, chunk))
    return seats.sparkSession.createDataFrame(mapping, "race_date date, chunk int")


def driver_elo_ratings(
    results: DataFrame, races: DataFrame, rows_per_chunk: int = ELO_ROWS_PER_CHUNK
) -> DataFrame:
    """Elo ratings updated race by race in calendar order (date, then race id) from finishing order.

    Every driver starts at 1500; in a race of n >= 2 drivers, each rating moves by
    32 / (n - 1) times the sum over opponents of (actual - expected) score, computed from the
    ratings before the race. The rating sequence is inherently serial, so races are applied
    in chunks of consecutive dates, in order: each chunk (at most ``rows_per_chunk`` entries,
    never splitting a date) runs as one pandas task over its entries joined with the current
    ratings, and the ratings table is checkpointed between chunks.
    """
    entered = (
        entries(results, races, need_date=True)
        .groupBy("raceId", "race_date", "driverId")
        .agg(F.min("positionOrder").alias("ord"))
        .select(
            F.col("raceId").alias("race_id"),
            "race_date",
            F.col("driverId").alias("driver_id"),
            "ord",
        )
    )
    spark = entered.sparkSession
    steps = _Steps(spark, "elo")
    entered, (rows,) = steps.cut(entered, F.count(F.lit(1)))
    seats, _ = steps.cut(entered.join(_date_chunks(entered, rows_per_chunk), "race_date"))
    with shuffle_partitions(spark, partitions_for(rows)):
        return _apply_elo(steps, seats)


def _apply_elo(steps: "_Steps", seats: DataFrame) -> DataFrame:
    spark = seats.sparkSession
    ratings = spark.createDataFrame([], RATING_SCHEMA)
    chunks = [r.chunk for r in seats.select("chunk").distinct().orderBy("chunk").collect()]
    for chunk in chunks:
        year = seats.where(F.col("chunk") == chunk).join(
            ratings.withColumnRenamed("rating", "rating_in").withColumnRenamed("races", "races_in"),
            "driver_id",
            "left",
        ).select(
            "race_id", "race_date", "driver_id", "ord",
            F.coalesce("rating_in", F.lit(ELO_START)).alias("rating_in"),
            F.coalesce("races_in", F.lit(0).cast("long")).alias("races_in"),
            "chunk",
        )
        updated = year.groupBy("chunk").applyInPandas(_elo_chunk, RATING_SCHEMA)
        ratings, _ = steps.cut(
            ratings.join(updated.select("driver_id"), "driver_id", "left_anti").unionByName(updated)
        )
    return ratings
