"""Words of whole Arrow text columns as numpy arrays.

A word is a run of bytes other than space and 0x09 to 0x0D, exactly as it stands in the text.
Texts are handled in slices of a few megabytes, so memory does not depend on how many rows a
batch holds; a single text larger than that is a slice of its own. NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_random = np.random.default_rng(20240229)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)
BYTE_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
WORD_STEP = np.uint64(0xD1342543DE82EF95)


@dataclass
class Words:
    """Words of some texts: byte ranges in ``data`` and, per text, the range of its words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_slices(
    batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with at most ``limit`` bytes of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    at = 0
    while at < len(sizes):
        to = int(np.searchsorted(total, total[at] + limit, side="right")) - 1
        to = min(max(to, at + 1), len(sizes))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and where each begins and ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    if not len(offsets):
        return data[:0], np.zeros(1, dtype=np.int64)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower_case: bool = False) -> Words:
    data, offsets = text_bytes(texts)
    if lower_case:
        data = LOWER[data]
    filled = offsets[1:] > offsets[:-1]
    inside = ~IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    text_begins, text_ends = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[text_begins] = inside[text_begins]
    ends[text_ends] = inside[text_ends]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalising steps of the splitmix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit fingerprint of each word's bytes, the same in every process."""
    out = np.empty(len(words.start), dtype=np.uint64)
    at = 0
    while at < len(out):  # by stretches, so that a very long text needs little extra memory
        base = words.start[at]
        to = max(int(np.searchsorted(words.end, base + SLICE_BYTES, side="right")), at + 1)
        start, end = words.start[at:to] - base, words.end[at:to] - base
        n = int(end[-1])
        steps = np.full(n, BYTE_STEP)
        steps[0] = 1
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[words.data[base:base + n]] * np.cumprod(steps), out=sums[1:])
        steps[1:] = BYTE_STEP_BACK
        out[at:to] = (sums[end] - sums[start]) * np.cumprod(steps)[start]
        at = to
    return mix(out)


def window_hashes(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all windows of ``width`` words within one text, and their first words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = hashes[:n].copy()
    for i in range(1, width):
        total *= WORD_STEP
        total += hashes[i:i + n]
    last = np.repeat(words.first[1:], words.counts)[:n]
    at = np.flatnonzero(np.arange(n) + width <= last)
    return mix(total[at]), at
