"""Near-duplicate documents by MinHash: banded buckets, star-shaped candidates, exact checks.

Each text gets a one-permutation MinHash signature with optimal densification
(``paddock.llm.minhash``), cut into bands. Texts that share a band's key are a bucket, and a
bucket proposes only a star: its hub against every other member, so the number of pairs grows
with the bucket, never with its square. Each proposed pair is confirmed on the full shingle
sets. A text can resemble a member of its bucket without resembling the hub; therefore buckets
whose members are still in different components elect another hub, and this is repeated until a
whole turn confirms no link.

That merges large groups cheaply but proves nothing about the pairs without a hub. So the members
of buckets with several components left are finally compared by their rarest shingles: two sets
that are similar enough share one of the first few in any fixed order, and with the rare ones in
front few other pairs do. Every pair that does is confirmed, whatever the size of its bucket.

Texts with equal shingle sets are linked through the set's fingerprint and enter the buckets as
one, so a huge group of copies costs as much as a single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.minhash import band_keys, shingle_sets, signatures
from paddock.llm.storing import stored
from paddock.llm.wordarrays import mix, text_slices

SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
SLOT_BITS = 22


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    bands: int = 32,
    band_rows: int = 5,
) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Two documents are linked if 100 * |A and B| >= ``min_percent`` * |A or B| for their sets of
    ``shingle_words``-word shingles (words between ASCII white space, A to Z in lower case; a
    shorter text is one shingle). Returns one row per row of ``docs``: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id reachable over links, itself
    included) and ``kept`` (whether that is its own). NULL, empty and blank texts have no
    shingles and are linked with nothing; a NULL doc_id has a NULL component and is kept. Only
    ``doc_id`` and ``text`` are read. With the default bands, a pair at 85 percent shares no
    bucket with a probability of 7e-9, at 80 percent 3e-6.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stored(texts.mapInArrow(_signing(shingle_words, bands, band_rows), SIGNED), "signed")
    sets = signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("doc")
    )
    sets = stored(sets, "sets")
    members = _bucket_members(signed, sets)
    labels = _linked(texts, members, shingle_words, min_percent)
    return (
        signed.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(sets, ["set_a", "set_b"], "left")
        .join(labels, "doc", "left")
        .select(
            "doc_id", "n_shingles",
            F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc")).otherwise(F.col("doc_id"))
            .alias("component_id"),
        )
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _signing(width: int, bands: int, rows: int) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                shingles, first = shingle_sets(part.column("text"), width)
                keys = band_keys(signatures(shingles, first, bands * rows), rows).view(np.int64)
                size = np.diff(first)
                keys = keys[size > 0]
                ends = np.concatenate([[0], np.cumsum(np.where(size > 0, bands, 0))])
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array(size.astype(np.int64)),
                    pa.array(_total(shingles, first)),
                    pa.array(_total(mix(shingles + np.uint64(1)), first)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys.ravel())),
                ], names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return sign


def _total(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)])
    return (sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _bucket_members(signed: DataFrame, sets: DataFrame) -> DataFrame:
    """``key``, ``doc``, ``n``: one text of each distinct set in each bucket that has several."""
    placed = (
        signed.join(sets.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi")
        .select(F.explode("bands").alias("key"), F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"))
    )
    shared = placed.groupBy("key").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
    return stored(placed.join(shared.where("low < high").select("key"), "key"), "members")


def _linked(texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc`` and ``component`` of every bucket member that has a link."""
    wanted = members.select(F.col("doc").alias("doc_id")).distinct()
    texts = stored(texts.join(wanted, "doc_id", "left_semi"), "candidate-texts")
    labels = None
    for turn in count():
        placed = _placed(members, labels)
        order = F.col("doc") if turn == 0 else F.xxhash64("key", "doc", F.lit(turn))
        hubs = placed.groupBy("key").agg(
            F.min(F.struct(order.alias("order"), "doc", "n", "component")).alias("hub"),
            F.min("component").alias("low"), F.max("component").alias("high"),
        ).where("low < high").select("key", "hub")
        smaller, larger = F.least("n", "hub.n"), F.greatest("n", "hub.n")
        pairs = (
            placed.join(hubs, "key")
            .where((F.col("component") != F.col("hub.component")) & (100 * smaller >= percent * larger))
            .select(F.col("hub.doc").alias("a"), F.col("doc").alias("b"),
                    F.col("hub.component").alias("group_a"), F.col("component").alias("group_b"))
            .distinct()
        )
        links = stored(_confirmed(pairs, texts, width, percent), "confirmed")
        if links.isEmpty():
            break
        labels = _relabelled(labels, links)
    pairs = _pairs_by_rare_shingles(_unsettled(_placed(members, labels)), texts, width, percent)
    return _relabelled(labels, stored(_confirmed(pairs, texts, width, percent), "confirmed"))


def _placed(members: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Bucket members with the component that each is in so far."""
    if labels is None:
        return members.withColumn("component", F.col("doc"))
    return members.join(labels, "doc", "left").withColumn("component", F.coalesce("component", "doc"))


def _relabelled(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """``labels`` after joining the components that ``links`` connects."""
    merged = connected_components(links)
    if labels is None:
        return merged.toDF("doc", "component")
    known = labels.union(
        merged.join(labels, F.col("node") == F.col("doc"), "left_anti").select("node", "node")
    )
    return stored(
        known.join(merged.toDF("component", "onto"), "component", "left")
        .select("doc", F.coalesce("onto", "component").alias("component")),
        "labels",
    )


def _unsettled(placed: DataFrame) -> DataFrame:
    """``doc`` and ``component`` of the texts that may have an unchecked link within a bucket.

    The smallest doc of a bucket was its first hub and has been compared with all others.
    """
    others = placed.join(placed.groupBy("key").agg(F.min("doc").alias("hub")), "key").where("doc <> hub")
    several = others.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return stored(
        others.join(several.where("low < high"), "key", "left_semi").select("doc", "component").distinct(), "unsettled"
    )


def _pairs_by_rare_shingles(unsettled: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """All pairs of ``unsettled`` texts in different components that can be similar enough.

    Each set is put in one order, rare shingles first. If the first shingle that two sets share
    has ``rest`` shingles from it on in one of them, they share ``rest`` at most; a shingle from
    which on too few are left for a link is not posted.
    """
    chosen = texts.join(unsettled, texts["doc_id"] == unsettled["doc"]).select("doc", "component", "text")
    found = chosen.select("text").mapInArrow(_tally(width), "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = found.toArrow()
    frequency = np.zeros(1 << SLOT_BITS, dtype=np.int64)
    frequency[found.column("slot").to_numpy()] = found.column("n").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(frequency)
    posts = stored(
        chosen.mapInArrow(_post(shared, width, percent), "shingle long, doc long, component long, n long, rest long"),
        "rare-shingles",
    )
    # At least percent / (100 + percent) of both sizes together must be shared, so of the smaller
    # set even fewer shingles need posting.
    small = posts.where((100 + percent) * F.col("rest") >= 2 * percent * F.col("n")).toDF(
        "shingle", "a", "group_a", "n_a", "rest_a"
    )
    large = posts.toDF("shingle", "b", "group_b", "n_b", "rest_b")
    return small.join(large, "shingle").where(
        (F.col("group_a") != F.col("group_b"))
        & ((F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b"))))
        & (100 * F.col("n_a") >= percent * F.col("n_b"))
        & ((100 + percent) * F.least("rest_a", "rest_b") >= percent * (F.col("n_a") + F.col("n_b")))
    ).select("a", "b", "group_a", "group_b").distinct()


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _tally(width: int) -> Callable:
    """How many texts hold the shingles of each slot. Shingles that share a slot only look more
    frequent than they are, which costs time but no pair."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch):
                np.add.at(total, _slots(shingle_sets(part.column("text"), width)[0]), 1)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(total[slots])], names=["slot", "n"])
    return tally


def _post(shared, width: int, percent: int) -> Callable:
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shared.value
        for batch in batches:
            for part in text_slices(batch):
                shingles, first = shingle_sets(part.column("text"), width)
                size = np.diff(first)
                owner = np.repeat(np.arange(len(part)), size)
                shingles = shingles[np.lexsort((shingles, frequency[_slots(shingles)], owner))]
                n, rest = size[owner], first[1:][owner] - np.arange(len(owner))
                early = 100 * rest >= percent * n
                rows = pa.array(owner[early])
                yield pa.RecordBatch.from_arrays([
                    pa.array(shingles[early].view(np.int64)), part.column("doc").take(rows),
                    part.column("component").take(rows), pa.array(n[early]), pa.array(rest[early]),
                ], names=["shingle", "doc", "component", "n", "rest"])
    return post


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between components, for the pairs whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text_b"):
                left, first_left = shingle_sets(part.column("text_a"), width)
                right, first_right = shingle_sets(part.column("text_b"), width)
                linked = []
                for i in range(len(part)):
                    one = left[first_left[i]:first_left[i + 1]]
                    other = right[first_right[i]:first_right[i + 1]]
                    both = len(np.intersect1d(one, other, assume_unique=True))
                    linked.append(100 * both >= percent * (len(one) + len(other) - both))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (
        pairs.join(texts.toDF("b", "text_b"), "b")
        .join(texts.toDF("a", "text_a"), "a")
        .select(F.col("group_a").alias("a"), F.col("group_b").alias("b"), "text_a", "text_b")
        .mapInArrow(compare, "a long, b long")
    )
