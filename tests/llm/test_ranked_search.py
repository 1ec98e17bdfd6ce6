"""Blocked search against scoring every document in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from paddock.llm import ranked_search as search
from paddock.llm.jobs import documents_for_items
from tests.llm.corpora import corpus, empty, frame

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string"


def _terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _expected(docs, items, results: int) -> dict:
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    documents = sum(1 for _, counts in counted if counts)
    total = sum(counts.total() for _, counts in counted)
    holding = Counter(term for _, counts in counted for term in counts)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item].update(_terms(text))
    found = {}
    for item, terms in wanted.items():
        scores = []
        for doc_id, counts in counted:
            score = 0
            for term in terms & counts.keys():
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
                length = 50 + 50 * counts.total() * documents // total
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 20 * length))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        if scores:
            found[item] = [(None if none else doc, -score) for score, none, doc in sorted(scores)[:results]]
    return found


def _found(df) -> dict:
    found = defaultdict(list)
    for r in df.orderBy("item_id", "rank").collect():
        found[r.item_id].append((r.doc_id, r.score))
        assert r["rank"] == len(found[r.item_id])
    return found


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rows = corpus(31) + corpus(32)[:30]
    return [*rows, (None, rows[0][1], None, "s", 1), (None, rows[3][1], None, "s", 1)]


@pytest.fixture(scope="module")
def items(docs) -> list[tuple]:
    texts = [(i, (docs[7 * i][1] or "")[:300].upper()) for i in range(15)]
    return [*texts, (2, "Three words"), (40, None), (41, "unknownterm"), (None, docs[0][1])]


@pytest.mark.parametrize("values", [1 << 23, 2000], ids=["one part", "many parts"])
@pytest.mark.parametrize("at_once", [50_000, 100], ids=["one group", "several groups"])
def test_equals_scoring_everything(spark, docs, items, monkeypatch, values, at_once):
    monkeypatch.setattr(search, "PART_VALUES", values)
    monkeypatch.setattr(search, "TERMS_AT_ONCE", at_once)
    found = search.ranked_search(frame(spark, docs), spark.createDataFrame(items, ITEMS), results=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert _found(found) == _expected([row[:2] for row in docs], items, 7)


def test_stored_documents_for_stored_items(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{sf_small}/benchmark.parquet").select("item_id", "text").collect()
    assert _found(documents_for_items(spark, sf_small)) == _expected(docs, items, 50)


def test_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "a b")], ITEMS)
    assert search.ranked_search(empty(spark), items).count() == 0
    assert search.ranked_search(frame(spark, docs), items.limit(0)).count() == 0
