"""The best documents for each of a set of queries, by the terms they share.

Documents are searched in parts of bounded size, side by side. In a part, every term has a posting
list of the documents that hold it. The list is cut into blocks of similar documents (their terms
project to the same side of random directions), and each block is summarised by the largest value of
every term in any of its documents. Added up over a query's terms, that is the most a document of the
block can score; the block is skipped only if this is less than the score that the query's last result
already has. All other blocks are scored in full, so the result is exact.

A query goes through its lists from the rarest term on and stops where the terms that are left cannot
make up a better score together. Common terms are therefore hardly ever looked up. What a task has
found in one part carries over to its next.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from paddock.llm.storing import stored
from paddock.llm.wordarrays import split_words, text_bytes, text_slices, word_hashes

BLOCK_DOCUMENTS = 16
DIRECTIONS = 16
PART_VALUES = 1 << 23  # documents times terms in a part
TERMS_AT_ONCE = 50_000
NO_ID = np.iinfo(np.int64).max  # stands for a NULL doc_id, which ranks last among equals

# Terms are made of digits, letters and everything beyond ASCII; other characters separate them.
TERM_BYTES = np.full(256, ord(" "), dtype=np.uint8)
for _first, _last in (b"09", b"az", b"\x80\xff"):
    TERM_BYTES[_first:_last + 1] = np.arange(_first, _last + 1)
TERM_BYTES[ord("A"):ord("Z") + 1] = TERM_BYTES[ord("a"):ord("z") + 1]


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all terms of the texts in order, and where each text's terms begin and end."""
    data, offsets = text_bytes(texts)
    plain = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(TERM_BYTES[data].tobytes())
    )
    words = split_words(plain)
    return word_hashes(words), words.first


def ranked_search(docs: DataFrame, items: DataFrame, results: int = 50) -> DataFrame:
    """The ``results`` highest-scoring documents of each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are the longest runs of digits, letters and non-ASCII characters, with A to Z in lower case.
    A term held by df of the N documents that have any term weighs w = floor(1000 ln((2N+2)/(2df+1))).
    A document with n terms of L in all, holding a term tf times, scores
    w * (10**9 tf div (1000 tf + 20 m)) for it, with m = 50 + 50 n N div L, summed over an item's terms.
    Equal scores rank by doc_id (a NULL one last); documents scoring 0 are left out.

    Rows with equal ``item_id`` are one item. NULL and empty texts have no terms. Every row of ``docs``
    is a document of its own. Reads ``doc_id`` and ``text``, ``item_id`` and ``text``. Items are searched
    in groups with some ``TERMS_AT_ONCE`` terms together; each group reads the documents once.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    terms = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _item_terms, "item_id long, term long"
    )
    terms = stored(terms.distinct(), "item-terms")
    groups = max(1, math.ceil(terms.count() / TERMS_AT_ONCE))
    found = []
    for group in range(groups):
        wanted = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toArrow()
        found.append(_best_of_tasks(texts, _Items(wanted), results))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (
        reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= results).select("item_id", "rank", "doc_id", "score")
    )


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            hashes, first = term_hashes(part.column("text"))
            owner = np.repeat(np.arange(len(part)), np.diff(first))
            yield pa.RecordBatch.from_arrays(
                [part.column("item_id").take(pa.array(owner)), pa.array(hashes.view(np.int64))], ["item_id", "term"]
            )


class _Items:
    """Some items' terms: ``terms`` sorted, and for item i ``own[i]`` with positions in ``terms``."""

    def __init__(self, wanted: pa.Table):
        self.terms, at = np.unique(wanted.column("term").to_numpy(), return_inverse=True)
        ids = wanted.column("item_id").to_pylist()
        self.ids = list(dict.fromkeys(ids))
        number = {item: i for i, item in enumerate(self.ids)}
        owner = np.array([number[item] for item in ids], dtype=np.int64)
        self.own = [at[owner == i] for i in range(len(self.ids))]


def _best_of_tasks(texts: DataFrame, items: _Items, results: int) -> DataFrame:
    """``item_id``, ``doc_id``, ``score`` of the best documents that each task has seen."""
    spark = texts.sparkSession
    vectors = stored(texts.mapInArrow(_counting(items.terms), "doc_id long, n long, terms array<int>, counts array<int>"), "term-counts")
    total = vectors.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    weight = np.zeros(len(items.terms), dtype=np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weight[row["term"]] = math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * row["count"] + 1)))
    shared = spark.sparkContext.broadcast((items, weight))
    return vectors.where("size(terms) > 0").mapInArrow(
        _searching(shared, total, results), "item_id long, doc_id long, score long"
    )


def _counting(terms: np.ndarray) -> Callable:
    """For each text its number of terms, and which of ``terms`` it holds how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                hashes, first = term_hashes(part.column("text"))
                hashes = hashes.view(np.int64)
                at = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
                known = terms[at] == hashes if len(terms) else np.zeros(len(hashes), dtype=bool)
                owner = np.repeat(np.arange(len(part)), np.diff(first))
                pairs, counts = np.unique(owner[known] * len(terms) + at[known], return_counts=True)
                owner, at = np.divmod(pairs, max(len(terms), 1))
                ends = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(first).astype(np.int64)),
                    pa.ListArray.from_arrays(ends, at.astype(np.int32)),
                    pa.ListArray.from_arrays(ends, counts.astype(np.int32)),
                ], ["doc_id", "n", "terms", "counts"])
    return count


def _searching(shared, total: Row, results: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weight = shared.value
        best = _Best(items, weight, results)
        size = max(BLOCK_DOCUMENTS, PART_VALUES // max(len(weight), 1))
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                best.look_through(part.column("doc_id").fill_null(NO_ID).to_numpy(), _values(part, weight, total))
        yield from best.rows()
    return search


def _values(part: pa.RecordBatch, weight: np.ndarray, total: Row) -> np.ndarray:
    """What each term (row) adds to the score of each document (column) of the part."""
    n = part.column("n").to_numpy()
    length = 50 + 50 * n * total["documents"] // total["terms"]
    terms, counts = part.column("terms"), part.column("counts").flatten().to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(part)), terms.value_lengths().to_numpy())
    term = terms.flatten().to_numpy()
    values = np.zeros((len(weight), len(part)))  # whole numbers far below 2**53
    values[term, doc] = weight[term] * (10**9 * counts // (1000 * counts + 20 * length[doc]))
    return values


class _Best:
    """The best documents so far of each item."""

    def __init__(self, items: _Items, weight: np.ndarray, results: int):
        self.ids, self.results = items.ids, results
        self.own = [own[np.argsort(-weight[own], kind="stable")] for own in items.own]  # rarest first
        self.scores = [np.zeros(0, dtype=np.int64) for _ in self.ids]
        self.docs = [np.zeros(0, dtype=np.int64) for _ in self.ids]
        self.least = np.ones(len(self.ids))  # a document must score this to matter
        # Every term's items, with the place that the term has among the item's own.
        self.asking: list[list[tuple[int, int]]] = [[] for _ in weight]
        for item, own in enumerate(self.own):
            for place, term in enumerate(own.tolist()):
                self.asking[term].append((item, place))
        self.order = np.argsort(-weight, kind="stable")
        self.directions = np.random.default_rng(7).choice([-1.0, 1.0], (DIRECTIONS, len(weight)))

    def look_through(self, ids: np.ndarray, values: np.ndarray) -> None:
        """Search one part: the documents' ids and the values of each term in them."""
        sides = self.directions @ values > 0
        order = np.lexsort(sides)  # similar documents side by side, in every posting list
        ids, values = ids[order], np.ascontiguousarray(values[:, order])
        most = values.max(axis=1)
        # The most that an item's terms can add from each of them on.
        rest = [np.cumsum(most[own][::-1])[::-1] for own in self.own]
        seen = np.zeros((len(self.ids), len(ids)), dtype=bool)
        for term in self.order[most[self.order] > 0].tolist():
            asking = [item for item, place in self.asking[term] if rest[item][place] >= self.least[item]]
            if asking:
                self._look_up(term, asking, ids, values, seen)

    def _look_up(self, term: int, asking: list[int], ids: np.ndarray, values: np.ndarray, seen: np.ndarray) -> None:
        """Go through the blocks of one posting list for the items that need it."""
        docs = values[term].nonzero()[0]
        begins = np.arange(0, len(docs), BLOCK_DOCUMENTS)
        terms = self.own[asking[0]] if len(asking) == 1 else np.unique(np.concatenate([self.own[i] for i in asking]))
        summary = np.maximum.reduceat(values[terms[:, None], docs], begins, axis=1)
        for item in asking:
            own, least = self.own[item], self.least[item]
            bound = (summary if terms is own else summary[terms.searchsorted(own)]).sum(axis=0)
            going = bound >= least
            if not going.any():
                continue
            found = docs[going.repeat(BLOCK_DOCUMENTS)[:len(docs)]]
            found = found[~seen[item, found]]
            seen[item, found] = True
            scores = values[own[:, None], found].sum(axis=0)
            good = scores >= least
            if good.any():
                self._keep(item, scores[good].astype(np.int64), ids[found[good]])

    def _keep(self, item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores[item], scores]), np.concatenate([self.docs[item], docs])
        first = np.lexsort((docs, -scores))[:self.results]
        self.scores[item], self.docs[item] = scores[first], docs[first]
        if len(first) == self.results:
            self.least[item] = self.scores[item][-1]

    def rows(self) -> Iterator[pa.RecordBatch]:
        for item, scores, docs in zip(self.ids, self.scores, self.docs, strict=True):
            yield pa.RecordBatch.from_arrays([
                pa.array([item] * len(docs), pa.int64()), pa.array(docs, mask=docs == NO_ID), pa.array(scores)
            ], ["item_id", "doc_id", "score"])
