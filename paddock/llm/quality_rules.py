"""Quality verdicts from how far a text's make-up lies from that of its language.

Two histograms describe a text: which kinds of characters it uses, and how often it uses the
language's most common words. The same histograms over all documents of a language are its
reference. A text is compared with every language's reference by Jensen-Shannon distance (0 for
equal distributions, 1 for disjoint ones) and the nearest counts, so a wrong or missing language
label does no harm. Histograms of short texts are mostly noise, so each test has a minimum
length below which it passes everything.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.wordarrays import (
    LOWER, Words, split_words, text_bytes, text_slices, window_hashes, word_hashes,
)

# Kinds of characters, told apart by a character's first byte.
KINDS = ("lower", "upper", "digit", "space", "punctuation", "symbol", "letter beyond ASCII", "other")
SYMBOLS = "#*$%&|<>"
KIND_OF_BYTE = np.full(256, 5, dtype=np.int64)
for _kind, _characters in enumerate(
    (string.ascii_lowercase, string.ascii_uppercase, string.digits, " \t\n\r\x0b\x0c", ".,;:!?'\"()-")
):
    KIND_OF_BYTE[[ord(c) for c in _characters]] = _kind
KIND_OF_BYTE[0xC2:0xE0] = 6
KIND_OF_BYTE[0xE0:] = 7
IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
BEGINS_CHARACTER = (np.arange(256) & 0xC0) != 0x80

MAX_COUNTED = 300_000


@dataclass
class Reference:
    """One language's shares: of each kind of character, and of its common words, most frequent
    first, with all other words last."""

    kinds: np.ndarray
    common: np.ndarray
    words: np.ndarray


def quality_verdicts(
    docs: DataFrame,
    common_words: int = 100,
    max_kind_distance: float = 0.28,
    max_word_distance: float = 0.5,
    min_characters: int = 200,
    min_words: int = 50,
    min_reference_words: int = 1000,
) -> DataFrame:
    """Length, symbol and repetition counts of each text, and whether to keep it.

    Words are runs between ASCII white space. ``n_dup_lines`` counts lines with a word that
    equal an earlier line, ``n_repeat_words`` the words inside three-word windows found twice or
    more in the text. A text fails outright (``base_failed``) with fewer than 50 words or with
    more than half of them repeated; otherwise it is kept unless the distance of its characters
    (from ``min_characters`` on) or of its common words (from ``min_words`` on) to the nearest
    language exceeds the limit. NULL and empty texts have zero counts and fail. A language needs
    ``min_reference_words`` words in all documents to be a reference; without any reference
    nothing fails by distance. Reads ``doc_id``, ``text`` and ``lang``.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string")
    )
    references = language_references(docs, common_words, min_reference_words)
    judge = _judge(references, max_kind_distance, max_word_distance, min_characters, min_words)
    return docs.select("doc_id", "text").mapInArrow(
        judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, kind_distance double, "
        "word_distance double",
    )


def language_references(docs: DataFrame, common_words: int, min_words: int) -> list[Reference]:
    """Histograms of every language over all documents that carry its label.

    Counts are summed per task before they are shuffled; only the character kinds and the
    ``common_words`` most frequent words of each language reach the driver.
    """
    counts = (
        docs.where("lang is not null")
        .mapInArrow(_count, "lang string, of string, item binary, n long")
        .groupBy("lang", "of", "item").agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang", "of").orderBy(F.desc("n"), "item")
    top = counts.withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= max(common_words, len(KINDS))
    )
    languages: dict[str, dict[str, dict[bytes, int]]] = {}
    for row in top.orderBy("lang", "of", "place").collect():
        languages.setdefault(row.lang, {}).setdefault(row.of, {})[bytes(row.item)] = row.n
    found = []
    for language in languages.values():
        total = language.get("total", {}).get(b"", 0)
        if total < min_words:
            continue
        kinds = np.array([language["kind"].get(b"%d" % k, 0) for k in range(len(KINDS))], dtype=float)
        common = dict(list(language["word"].items())[:common_words])
        counts = np.array([*common.values(), total - sum(common.values())], dtype=float)
        names = pa.array([w.decode() for w in common], pa.string())
        found.append(Reference(kinds / kinds.sum(), word_hashes(split_words(names)), counts / total))
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Character kinds and lower-case words of the batches, counted per language."""
    words: dict[str, Counter] = {}
    kinds: dict[str, np.ndarray] = {}

    def rows() -> pa.RecordBatch:
        out = [(lang, "kind", b"%d" % k, int(n)) for lang, found in kinds.items() for k, n in enumerate(found)]
        out += [(lang, "total", b"", sum(found.values())) for lang, found in words.items()]
        out += [(lang, "word", word, n) for lang, found in words.items() for word, n in found.items()]
        words.clear()
        kinds.clear()
        lang, of, item, n = zip(*out, strict=True) if out else ([], [], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(of, pa.string()), pa.array(item, pa.binary()),
             pa.array(n, pa.int64())],
            names=["lang", "of", "item", "n"],
        )

    for batch in batches:
        for part in text_slices(batch):
            data, offsets = text_bytes(part.column("text"))
            for i, lang in enumerate(part.column("lang").to_pylist()):
                text = data[offsets[i]:offsets[i + 1]]
                words.setdefault(lang, Counter()).update(LOWER[text].tobytes().split())
                kind = np.bincount(KIND_OF_BYTE[text[BEGINS_CHARACTER[text]]], minlength=len(KINDS))
                kinds[lang] = kinds.get(lang, 0) + kind
            if sum(map(len, words.values())) > MAX_COUNTED:
                yield rows()
    yield rows()


def _judge(
    references: list[Reference], max_kind: float, max_word: float, min_characters: int, min_words: int
) -> Callable:
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                _, offsets = text_bytes(part.column("text"))
                kinds = _kinds(words, offsets)
                n_words, characters = words.counts, kinds.sum(1)
                repeated = _repeated_words(words)
                failed = (n_words < 50) | (100 * repeated > 50 * n_words)
                kind_distance = _nearest(kinds, [r.kinds for r in references])
                word_distance = _nearest_words(words, references)
                kept = ~failed & ((characters < min_characters) | (kind_distance <= max_kind))
                kept &= (n_words < min_words) | (word_distance <= max_word)
                symbols = _per_text(IS_SYMBOL[words.data], offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_words), pa.array(characters - kinds[:, 3]),
                     pa.array(symbols), pa.array(_repeated_lines(words.data, offsets)), pa.array(repeated),
                     pa.array(failed), pa.array(kept), pa.array(kind_distance), pa.array(word_distance)],
                    names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "kind_distance", "word_distance"],
                )
    return judge


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _kinds(words: Words, offsets: np.ndarray) -> np.ndarray:
    """Characters of each kind per text."""
    n = len(offsets) - 1
    at = np.flatnonzero(BEGINS_CHARACTER[words.data])
    text = np.repeat(np.arange(n), np.diff(np.searchsorted(at, offsets)))
    cell = text * len(KINDS) + KIND_OF_BYTE[words.data[at]]
    return np.bincount(cell, minlength=n * len(KINDS)).reshape(n, len(KINDS))


def _repeated_words(words: Words) -> np.ndarray:
    """Words per text that lie in a three-word window found twice or more in it."""
    windows, at = window_hashes(words, word_hashes(words), 3)
    text = words.text_of_word[at]
    order = np.lexsort((windows, text))
    windows, text, at = windows[order], text[order], at[order]
    same = (windows[1:] == windows[:-1]) & (text[1:] == text[:-1])
    again = np.zeros(len(at), dtype=bool)
    again[1:] |= same
    again[:-1] |= same
    inside = np.zeros(len(words.start), dtype=bool)
    for i in range(3):
        inside[at[again] + i] = True
    return _per_text(inside, words.first)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = []
    for begin, end in zip(offsets[:-1], offsets[1:], strict=True):
        lines = [line for line in data[begin:end].tobytes().split(b"\n") if line.strip()]
        counts.append(len(lines) - len(set(lines)))
    return np.array(counts, dtype=np.int64)


def _nearest(counts: np.ndarray, references: list[np.ndarray]) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row to the nearest reference; 0 without any."""
    shares = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    return np.min([_distance(shares, r) for r in references], axis=0) if references else np.zeros(len(counts))


def _nearest_words(words: Words, references: list[Reference]) -> np.ndarray:
    lower = word_hashes(Words(LOWER[words.data], words.start, words.end, words.first))
    n = len(words.first) - 1
    text, nearest = words.text_of_word, np.full(n, np.inf if references else 0.0)
    for reference in references:
        order = np.argsort(reference.common)
        common = reference.common[order]
        place = np.minimum(np.searchsorted(common, lower), len(common) - 1)
        column = np.where(common[place] == lower, order[place], len(common))
        width = len(common) + 1
        counts = np.bincount(text * width + column, minlength=n * width).reshape(n, width)
        nearest = np.minimum(nearest, _nearest(counts, [reference.words]))
    return nearest


def _distance(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    middle = (shares + reference) / 2

    def divergence(p: np.ndarray) -> np.ndarray:
        return np.where(p > 0, p * np.log2(np.where(p > 0, p, 1) / np.where(middle > 0, middle, 1)), 0).sum(1)

    return np.sqrt(np.clip((divergence(shares) + divergence(np.broadcast_to(reference, shares.shape))) / 2, 0, 1))
