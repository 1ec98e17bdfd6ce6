"""Removal of repeated passages against looking every window up in a dictionary."""

from __future__ import annotations

from paddock.llm.passages import without_repeated_passages
from tests.llm.corpora import corpus, empty, frame, words_of


def _by_dictionary(rows, window):
    lowest = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        words = words_of(text)
        for i in range(len(words) - window + 1):
            lowest.setdefault(tuple(words[i:i + window]), doc_id)
    found = set()
    for doc_id, text, *_ in rows:
        words = words_of(text)
        cut = set()
        for i in range(len(words) - window + 1):
            if lowest[tuple(words[i:i + window])] < doc_id:
                cut.update(range(i, i + window))
        found.add((doc_id, len(words), len(cut), " ".join(w for i, w in enumerate(words) if i not in cut)))
    return found


def test_removed_words_equal_those_found_by_dictionary(spark):
    rows = corpus(2)
    for window in (2, 13, 50):
        found = without_repeated_passages(frame(spark, rows), window)
        assert {tuple(r) for r in found.collect()} == _by_dictionary(rows, window)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(map(str, range(20)))
    rows = [(5, text, None, None, 1)] * 2 + [(7, text + " end", None, None, 1), (None, text, None, None, 1)]
    found = sorted((r.doc_id or 0, r.n_removed) for r in without_repeated_passages(frame(spark, rows)).collect())
    assert found == [(0, 0), (5, 0), (5, 0), (7, 20)]
    assert without_repeated_passages(empty(spark)).count() == 0
