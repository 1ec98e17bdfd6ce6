"""Nearest neighbours against all inner products."""

from __future__ import annotations

import numpy as np

from paddock.llm.nearest import nearest_neighbours

COLUMNS = "vec_id long, embedding array<float>"


def _exact(vectors, query_id, wanted):
    query = np.array(vectors[query_id], dtype=np.float32).astype(float)
    scores = [(-float(query @ np.array(v, dtype=np.float32).astype(float)), i) for i, v in vectors.items() if i != query_id]
    return sorted(scores)[:wanted]


def _found(df):
    found = {}
    for row in df.orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    return found


def test_recall_and_order(spark):
    rng = np.random.default_rng(15)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1)))}
    vectors |= {2000 + i: vectors[40] for i in range(100)}  # one vector many times
    df = spark.createDataFrame(list(vectors.items()), COLUMNS).repartition(4).selectExpr("*", "1 as leaf", "2 as key")
    found = _found(nearest_neighbours(df, df.where("vec_id % 20 = 0"), neighbours=10))
    hits = 0
    for query_id, near in found.items():
        exact = _exact(vectors, query_id, 10)
        assert [rank for rank, *_ in near] == list(range(1, 11))
        assert near == sorted(near, key=lambda x: (-x[2], x[1])) and query_id not in [i for _, i, _ in near]
        hits += len({i for _, i, _ in near} & {i for _, i in exact})
    assert len(found) == sum(i % 20 == 0 for i in vectors)
    assert hits >= 0.9 * 10 * len(found)
    copies = [i for _, i, _ in found[2000] if i == 40 or i > 2000]
    assert copies == [40, *range(2001, 2000 + len(copies))] and len(copies) > 5


def test_recall_with_many_leaves(spark):
    vectors = dict(enumerate(np.random.default_rng(16).normal(size=(6000, 32)).tolist()))
    df = spark.createDataFrame(list(vectors.items()), COLUMNS).repartition(4)
    found = _found(nearest_neighbours(df, df.where("vec_id % 20 = 0"), neighbours=10, leaf_rows=5))
    hits = sum(len({i for _, i, _ in near} & {i for _, i in _exact(vectors, q, 10)}) for q, near in found.items())
    assert len(found) == 300 and hits / 3000 >= 0.9


def test_few_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [2.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]),
            (6, [nan, 1.0]), (7, [inf, 1.0]), (8, []), (9, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (10, [0.5, -0.5])]
    df = spark.createDataFrame(rows, COLUMNS)
    found = _found(nearest_neighbours(df, df))
    assert set(found) == {0, 1, 2, 10}
    assert found[0] == [(1, 2, 2.0), (2, 1, 0.5), (3, 10, 0.5)]
    empty = df.limit(0)
    assert nearest_neighbours(empty, empty).count() == 0
    assert nearest_neighbours(df, empty).count() == 0
