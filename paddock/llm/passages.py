"""Removal of word passages that an earlier document already holds.

A passage of ``window`` words can only be repeated if the passages of half its length inside it
are. So the search works level by level: passages of half the length are posted first, and only
those found in several documents are extended to twice that length; where none survives, the
document is done. At the first level a document posts just the half-length passage with the
smallest fingerprint of every ``window`` words (neighbours mostly agree on it), which keeps about
a quarter of all positions and still misses no repeated passage.

Documents of one slice of input are compared on the spot, and each slice posts a fingerprint
once. A passage that a third of all documents share therefore reaches its task once per slice,
not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.wordarrays import mix, split_words, text_slices, window_hashes, word_hashes

POSTED = "passage long, doc_id long, at int, more array<int>, lowest long, several boolean"
SLICE_BYTES = 8 << 20


def without_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Each document's text without the words of passages found in an earlier document.

    Words are runs between ASCII white space, unchanged. A word goes if it lies in ``window``
    consecutive words of its document that also stand, in that order, in a document with a
    smaller doc_id; passages are judged on the texts as given, not on what is left of them.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (kept words joined by one
    space) for every row of ``docs``. NULL, empty and short texts lose nothing. A row with a NULL
    doc_id is returned whole and is not compared. Repeated rows are one document: they are not
    held against each other, and what one of them loses, the others lose at the same places.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    half = (window + 1) // 2
    same = Window.partitionBy("passage")
    places = F.concat(F.collect_list("at"), F.flatten(F.collect_list("more"))).alias("found")

    posted = texts.mapInArrow(_post_halves(half, window), POSTED)
    survivors = (
        posted.withColumn("elsewhere", (F.min("doc_id").over(same) < F.max("doc_id").over(same)))
        .where("several or elsewhere")
        .groupBy("doc_id").agg(places)
    )
    extended = texts.join(survivors, "doc_id", "left").mapInArrow(_post_extended(half, window), POSTED)
    repeated = (
        extended.withColumn("lowest", F.min("lowest").over(same))
        .where("lowest < doc_id")
        .groupBy("doc_id").agg(places)
    )
    return texts.join(repeated, "doc_id", "left").mapInArrow(
        _cut(window), "doc_id long, n_words long, n_removed long, kept_text string"
    )


def _smallest_inside(hashes: np.ndarray, text: np.ndarray, inner: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of ``inner`` windows within one text, its smallest fingerprint, and whether
    the run is within one text."""
    n = max(len(hashes) - inner + 1, 0)
    lowest = hashes[:n].copy()
    for i in range(1, inner):
        np.minimum(lowest, hashes[i:i + n], out=lowest)
    return lowest, text[:n] == text[inner - 1:inner - 1 + n]


def _post(hashes: np.ndarray, docs: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Rows for ``POSTED``, in the order given. Of the documents in this slice that share a
    passage, the lowest posts it under its fingerprint, once for all places in its text; the
    others' rows already carry the answer and go out under a value of their document's own."""
    order = np.lexsort((docs, hashes))  # stable: places in one document stay in order
    sorted_hashes, sorted_docs = hashes[order], docs[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    begins = np.flatnonzero(new)
    sizes = np.diff(np.append(begins, len(order)))
    lowest, several = np.empty_like(docs), np.empty(len(docs), dtype=bool)
    lowest[order] = np.repeat(sorted_docs[begins], sizes)
    several[order] = np.repeat(sorted_docs[begins + sizes - 1] > sorted_docs[begins], sizes)
    known = docs > lowest

    new[1:] |= sorted_docs[1:] != sorted_docs[:-1]
    first_place = np.empty(len(order), dtype=np.int64)
    first_place[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    posted = known | (first_place == np.arange(len(order)))
    again = np.flatnonzero(~posted)
    again = again[np.argsort(first_place[again], kind="stable")]
    counts = np.bincount(first_place[again], minlength=len(order))[posted]
    more = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(at[again].astype(np.int32)),
        mask=pa.array(counts == 0),
    )
    passage = np.where(known, mix(docs.view(np.uint64)), hashes)[posted]
    return pa.RecordBatch.from_arrays(
        [pa.array(passage.view(np.int64)), pa.array(docs[posted]), pa.array(at[posted].astype(np.int32)), more,
         pa.array(np.where(known, np.iinfo(np.int64).min, lowest)[posted]), pa.array(several[posted])],
        names=["passage", "doc_id", "at", "more", "lowest", "several"],
    )


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        known = batch.filter(batch.column("doc_id").is_valid())
        for part in text_slices(known, limit=SLICE_BYTES):
            words = split_words(part.column("text"))
            yield part, part.column("doc_id").to_numpy(), words, word_hashes(words)


def _post_halves(half: int, window: int) -> Callable:
    inner = window - half + 1

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, words, hashes in _slices(batches):
            halves, at = window_hashes(words, hashes, half)
            text = words.text_of_word[at]
            lowest, whole = _smallest_inside(halves, text, inner)
            chosen = np.zeros(len(halves), dtype=bool)
            for i in range(inner):
                chosen[i:i + len(lowest)] |= whole & (halves[i:i + len(lowest)] == lowest)
            yield _post(halves[chosen], ids[text[chosen]], (at - words.first[text])[chosen])
    return post


def _post_extended(half: int, window: int) -> Callable:
    inner = window - half + 1

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, words, hashes in _slices(batches):
            halves, at = window_hashes(words, hashes, half)
            text = words.text_of_word[at]
            lowest, whole = _smallest_inside(halves, text, inner)
            survived = np.zeros(len(words.start) + 1, dtype=bool)
            survived[_positions(part, words.first)] = True
            survived = survived[at]
            extend = np.zeros(len(lowest), dtype=bool)
            for i in range(inner):
                extend |= survived[i:i + len(lowest)] & (halves[i:i + len(lowest)] == lowest)
            first = at[:len(lowest)][extend & whole]
            full, starts = window_hashes(words, hashes, window)
            full = full[np.searchsorted(starts, first)]
            text = words.text_of_word[first]
            yield _post(full, ids[text], first - words.first[text])
    return post


def _positions(part: pa.RecordBatch, first: np.ndarray) -> np.ndarray:
    """The word positions listed in ``found``, counted over the whole slice."""
    found = part.column("found")
    counts = found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    at = found.flatten().to_numpy(zero_copy_only=False) + np.repeat(first[:-1], counts)
    return at[at < np.repeat(first[1:], counts)]


def _cut(window: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts, found = part.column("text"), part.column("found")
                n_words, n_removed, kept = [], [], []
                for i in range(len(part)):
                    words = (texts[i].as_py() or "").encode().split()
                    n_words.append(len(words))
                    removed = 0
                    if found[i].is_valid:
                        edges = np.zeros(len(words) + 1, dtype=np.int64)
                        begins = found[i].values.to_numpy(zero_copy_only=False)
                        begins = begins[begins + window <= len(words)]
                        np.add.at(edges, begins, 1)
                        np.add.at(edges, begins + window, -1)
                        stays = np.cumsum(edges)[:-1] == 0
                        removed = len(words) - int(stays.sum())
                        words = compress(words, stays.tolist())
                    n_removed.append(removed)
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                     pa.array(kept, pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept_text"],
                )
    return cut
