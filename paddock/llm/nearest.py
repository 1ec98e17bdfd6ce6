"""Approximate nearest neighbours by largest inner product: a forest of random-projection trees.

Each tree halves the vectors again and again by their projection on the line between two random
ones. A query walks all trees at once: one priority queue holds the open branches of every tree
by how far the query lies on their side, and the best branches' leaves are searched, however
they are spread over the trees. The vectors in those leaves are ranked by their exact inner
products in double precision.

How many leaves that takes depends on the collection: the more vectors and the less structure, the
more leaves. So a bounded sample of the queries is first compared with every vector, which tells
after how many leaves the search comes upon their true neighbours.

The trees are fitted on a bounded sample, but every vector is in a leaf of every tree. Each leaf
is one task's work, with its queries in blocks. Equal vectors have equal products, so of each
distinct vector only as many copies enter as a result can hold.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storing import stored

QUERY_BLOCK = 256
FOUND = pa.schema([
    ("key", pa.int64()), ("found", pa.list_(pa.struct([("vec_id", pa.int64()), ("score", pa.float64())])))
])


@dataclass
class Forest:
    """Perfect binary trees. Node i of a tree has the children 2i and 2i + 1; from ``leaves`` on
    they are leaves. A vector goes right where its product with the normal exceeds the limit."""

    normals: np.ndarray
    limits: np.ndarray
    longest: float

    @property
    def leaves(self) -> int:
        return self.limits.shape[1]

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more component that gives all the same length, so that a large inner
        product means a small distance."""
        rest = np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1, keepdims=True), 0)
        return np.hstack([vectors, np.sqrt(rest)])

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector its leaf in every tree, numbered over the whole forest."""
        vectors, out = self.lifted(vectors), []
        for tree, (normals, limits) in enumerate(zip(self.normals, self.limits, strict=True)):
            node = np.ones(len(vectors), dtype=np.int64)
            for _ in range(self.leaves.bit_length() - 1):
                node = 2 * node + (np.einsum("ij,ij->i", vectors, normals[node]) > limits[node])
            out.append(node - self.leaves + tree * self.leaves)
        return np.stack(out, axis=1)

    def search(self, query: np.ndarray, visits: int) -> list[int]:
        """The most promising leaves of all trees for a query (its added component is 0)."""
        margins = self.normals[:, :, :-1] @ query - self.limits
        queue = [(-np.inf, tree, 1) for tree in range(len(self.normals))]
        found: list[int] = []
        while queue and len(found) < visits:
            away, tree, node = heapq.heappop(queue)
            if node >= self.leaves:
                found.append(tree * self.leaves + node - self.leaves)
                continue
            margin = margins[tree, node]
            heapq.heappush(queue, (max(away, margin), tree, 2 * node))
            heapq.heappush(queue, (max(away, -margin), tree, 2 * node + 1))
        return found


def fit_forest(sample: np.ndarray, longest: float, trees: int, depth: int, seed: int = 7) -> Forest:
    random = np.random.default_rng(seed)
    leaves = 1 << depth
    forest = Forest(np.zeros((trees, leaves, sample.shape[1] + 1)), np.zeros((trees, leaves)), longest)
    sample = forest.lifted(sample)
    for normals, limits in zip(forest.normals, forest.limits, strict=True):
        members = {1: np.arange(len(sample))}
        for node in range(1, leaves):
            own = members.pop(node)
            if len(own) > 1:
                one, other = sample[random.choice(own, 2, replace=False)]
                normals[node] = one - other
            along = sample[own] @ normals[node]
            limits[node] = np.median(along) if len(own) else 0
            right = along > limits[node]
            members[2 * node], members[2 * node + 1] = own[~right], own[right]
    return forest


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    neighbours: int = 20,
    trees: int = 8,
    visits: int = 110,
    leaf_rows: int = 1000,
    sample_rows: int = 20_000,
    recall: float = 0.92,
    sample_queries: int = 128,
) -> DataFrame:
    """For each row of ``queries``, the rows of ``vectors`` with the largest inner products.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``, best first, ties to the smaller vec_id; a query's own vec_id is no candidate,
    and where fewer candidates are found there are fewer rows. Vectors that are NULL, zero, hold
    NULL or non-finite components or differ in length from most others take no part; of rows
    that share a vec_id the one with the smallest vector counts.

    ``trees`` trees of 64 leaves or more (``leaf_rows`` vectors each, as far as ``sample_rows``
    sampled vectors can place the splits) are searched in at least ``visits`` leaves per query, and
    in as many as it takes to find the share ``recall`` of the true neighbours of
    ``sample_queries`` queries. The default leaves room for the sample's error above 0.9.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    lengths = vectors.groupBy(F.size("embedding").alias("length")).agg(
        F.count(F.lit(1)).alias("n"), F.max(_squared("embedding")).alias("longest")
    ).orderBy(F.desc("n"), "length").limit(1).collect()
    if not lengths:
        return queries.select(
            F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        ).limit(0)
    length, n, longest = lengths[0]
    vectors, queries = (df.where(F.size("embedding") == length) for df in (vectors, queries))
    share = round(1_000_000 * min(1.0, sample_rows / n))
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share).orderBy("vec_id").limit(sample_rows)
    sample = _matrix(sample.select("embedding").toArrow().column("embedding"), length)
    depth = int(np.log2(max(min(max(64, n / leaf_rows), len(sample) / 4), 1)))
    fitted = fit_forest(sample, float(np.sqrt(longest)), trees, depth)
    forest = queries.sparkSession.sparkContext.broadcast(fitted)

    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    members = vectors.withColumn("copy", copy).where(F.col("copy") <= neighbours + 1).drop("copy")
    asked = stored(queries.groupBy("embedding").agg(F.min("vec_id").alias("key")), "asked")
    visits = max(visits, _visits_needed(fitted, vectors, asked, length, neighbours, recall, sample_queries))
    kind = "leaf int, id long, embedding array<float>"
    placed = members.select(F.col("vec_id").alias("id"), "embedding").mapInArrow(
        _route(length, lambda found: forest.value.leaf_of(found)), kind
    )
    routed = asked.select(F.col("key").alias("id"), "embedding").mapInArrow(
        _route(length, lambda found: [forest.value.search(query, visits) for query in found]), kind
    )
    ranked = (
        placed.groupBy("leaf").cogroup(routed.groupBy("leaf"))
        .applyInArrow(_rank(length, neighbours + 1), "key long, found array<struct<vec_id:long,score:double>>")
        .groupBy("key").agg(F.array_sort(F.transform(
            F.flatten(F.collect_list("found")),
            lambda x: F.struct((-x["score"]).alias("order"), x["vec_id"].alias("vec_id"), x["score"].alias("score")),
        )).alias("found"))
    )
    own = queries.join(asked, "embedding").select(F.col("vec_id").alias("query_id"), "key")
    # A vector found in several trees stands beside itself once they are in order.
    others = F.filter("found", lambda x, i: (x["vec_id"] != F.col("query_id")) & (
        (i == 0) | (x["vec_id"] != F.get("found", i - 1)["vec_id"])
    ))
    best = F.slice(others, 1, neighbours)
    return own.join(ranked, "key").select("query_id", F.posexplode(best).alias("place", "near")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", "near.score"
    )


def _visits_needed(
    forest: Forest, vectors: DataFrame, asked: DataFrame, length: int, neighbours: int, recall: float, sample_queries: int
) -> int:
    """After how many leaves the share ``recall`` of the sampled queries' true neighbours is found."""
    sample = asked.orderBy(F.xxhash64("key"), "key").limit(sample_queries).toArrow()
    if not len(sample):
        return 0
    keys, queries = sample.column("key").to_numpy(), _matrix(sample.column("embedding"), length)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    near = (
        vectors.select("vec_id", "embedding")
        .mapInArrow(_nearest_of_all(keys, queries, neighbours), "query int, vec_id long, score double, embedding array<double>")
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= neighbours)
        .select("query", "embedding").toArrow()
    )
    if not len(near):
        return 0
    of_query, leaves = near.column("query").to_numpy(), forest.leaf_of(_matrix(near.column("embedding"), length))
    every = len(forest.limits) * forest.leaves
    needed, turn = [], np.zeros(every, dtype=np.int64)
    for i, query in enumerate(queries):
        turn[forest.search(query, every)] = np.arange(1, every + 1)
        needed.append(turn[leaves[of_query == i]].min(axis=1))
    return int(np.quantile(np.concatenate(needed), recall, method="higher"))


def _nearest_of_all(keys: np.ndarray, queries: np.ndarray, wanted: int) -> Callable:
    """The best ``wanted`` vectors of each partition for every query."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, length = queries.shape
        scores, ids = np.full((n, wanted), -np.inf), np.zeros((n, wanted), dtype=np.int64)
        near = np.zeros((n, wanted, length))
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                vectors, own = _matrix(part.column("embedding"), length), part.column("vec_id").to_numpy()
                products = np.where(keys[:, None] == own, -np.inf, queries @ vectors.T)
                joined = np.hstack([scores, products])
                top = np.argpartition(-joined, wanted - 1, axis=1)[:, :wanted]
                scores = np.take_along_axis(joined, top, axis=1)
                new, old = top >= wanted, np.minimum(top, wanted - 1)
                ids, near = np.take_along_axis(ids, old, axis=1), np.take_along_axis(near, old[:, :, None], axis=1)
                ids[new], near[new] = own[top[new] - wanted], vectors[top[new] - wanted]
        query, place = np.nonzero(scores > -np.inf)
        yield pa.RecordBatch.from_arrays([
            pa.array(query.astype(np.int32)), pa.array(ids[query, place]), pa.array(scores[query, place]),
            pa.array(list(near[query, place]), pa.list_(pa.float64())),
        ], names=["query", "vec_id", "score", "embedding"])
    return search


def _squared(column: str):
    return F.aggregate(column, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))


def _usable(vectors: DataFrame) -> DataFrame:
    """One row per vec_id, with a finite vector other than zero."""
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    ).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _matrix(column: pa.ChunkedArray | pa.Array, length: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)


def _route(length: int, leaves_of: Callable) -> Callable:
    """Each row once for every leaf that it belongs to or asks."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                leaves = leaves_of(_matrix(part.column("embedding"), length))
                rows = np.repeat(np.arange(len(part)), [len(found) for found in leaves])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(leaves).astype(np.int32)), part.column("id").take(pa.array(rows)),
                     part.column("embedding").take(pa.array(rows))],
                    names=["leaf", "id", "embedding"],
                )
    return route


def _rank(length: int, wanted: int) -> Callable:
    def rank(members: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(members) or not len(asked):
            return FOUND.empty_table()
        ids, keys = members.column("id").to_numpy(), asked.column("id").to_numpy()
        vectors, queries = _matrix(members.column("embedding"), length), _matrix(asked.column("embedding"), length)
        found = []
        for at in range(0, len(queries), QUERY_BLOCK):
            products = queries[at:at + QUERY_BLOCK] @ vectors.T
            cut = max(products.shape[1] - wanted, 0)
            limits = np.partition(products, cut, axis=1)[:, cut] - 1e-9
            for query, near, limit in zip(queries[at:at + QUERY_BLOCK], products, limits, strict=True):
                near = np.flatnonzero(near >= limit)
                scores = (vectors[near] * query).sum(axis=1)  # the same sum in whichever leaf
                best = np.lexsort((ids[near], -scores))[:wanted]
                found.append([
                    {"vec_id": i, "score": s} for i, s in zip(ids[near[best]].tolist(), scores[best].tolist(), strict=True)
                ])
        return pa.Table.from_arrays([pa.array(keys), pa.array(found, FOUND.field("found").type)], schema=FOUND)
    return rank
