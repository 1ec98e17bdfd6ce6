"""The corpus pipeline on a small corpus: each stage's decisions take effect."""

from __future__ import annotations

import random

import corpus_pipeline
from paddock.llm.storing import stored
from tests.llm.corpora import edited, empty, frame, prose


def test_stages_filter_clean_and_pack(spark):
    rng = random.Random(16)
    clean = [prose(rng, 150) for _ in range(20)]
    passage = prose(rng, 60)
    texts = [*clean, clean[3], edited(rng, clean[4], 1), f"{prose(rng, 80)} {passage}", f"{passage} {prose(rng, 90)}", None, "123 456",
             f"{prose(rng, 100)} password=abcdefgh123"]  # made up for the test
    docs = frame(spark, [(i, text, "aa", None, len(text or "")) for i, text in enumerate(texts)])
    columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = stored(stage(spark, docs, ""), name)
        assert name == "packing" or docs.columns == columns
    ids = {name: {r.doc_id for r in df.select("doc_id").collect()} for name, df in results.items()}
    assert ids["languages"] == set(range(27)) - {24, 25}
    assert ids["near_duplicates"] == ids["languages"] - {20, 21} == ids["repeated_passages"] == ids["secrets"] == ids["packing"]
    final = {r.doc_id: r for r in results["secrets"].collect()}
    assert all(final[i].text == clean[i] for i in range(20))
    assert passage.split()[0:60] == final[22].text.split()[-60:] and len(final[23].text.split()) == 90
    assert final[26].text.endswith(" [SECRET]") and all(r.n_chars == len(r.text) for r in final.values())


def test_empty_corpus(spark):
    docs = empty(spark)
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), name)
        assert docs.count() == 0


def test_rows_without_an_id_and_a_corpus_in_two_languages(spark):
    rng = random.Random(17)
    rows = [(i, prose(rng, 60, "abcd" if i % 2 else "wxyz"), "ab" if i % 2 else "wz", None, 1) for i in range(20)]
    rows += [(None, prose(rng, 60, "abcd"), None, None, 1), (None, rows[0][1], "wz", None, 1)]
    rows += [(20, " ".join(["abca wxyw"] * 3), None, None, 1)]  # made up: no language stands out
    docs = frame(spark, rows)
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stored(stage(spark, docs, ""), name)
    found = docs.collect()
    assert sorted(r.doc_id for r in found if r.doc_id is not None)[:20] == list(range(20))
    assert sorted(r.text for r in found if r.doc_id is None) == sorted(row[1] for row in rows if row[0] is None)
