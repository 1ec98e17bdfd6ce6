"""One-permutation MinHash signatures with optimal densification.

Every shingle is hashed once; the hash picks one of ``bins`` bins and each bin keeps its
smallest value. An empty bin borrows the value of a filled one, trying bins in a fixed random
order of its own, so short texts get full signatures and two texts still agree in each bin with
a probability equal to their similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from paddock.llm.wordarrays import mix, split_words, window_hashes, word_hashes

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: their hashes, sorted per text, and each text's range.

    A shingle is ``width`` consecutive words with A to Z in lower case. A text with fewer words
    has its whole word sequence as its only shingle; a text without words has none.
    """
    words = split_words(texts, lower_case=True)
    hashes = word_hashes(words)
    found, at = window_hashes(words, hashes, width)
    owner = words.text_of_word[at]
    counts = words.counts
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = []
        for text in short:
            total = np.uint64(counts[text])
            for h in hashes[words.first[text]:words.first[text + 1]]:
                total = mix(np.array([total ^ h], dtype=np.uint64))[0]
            whole.append(total)
        found = np.concatenate([found, np.array(whole, dtype=np.uint64)])
        owner = np.concatenate([owner, short])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[new], owner[new]
    return found, np.searchsorted(owner, np.arange(len(texts) + 1))


def signatures(shingles: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` values per text; texts without shingles have only ``EMPTY``."""
    n = len(first) - 1
    values = np.full(n * bins, EMPTY)
    owner = np.repeat(np.arange(n), np.diff(first))
    np.minimum.at(values, owner * bins + (shingles % np.uint64(bins)).astype(np.int64), mix(shingles))
    values = values.reshape(n, bins)
    filled = values != EMPTY
    row, column = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        donor = (mix((column + attempt * bins).astype(np.uint64)) % np.uint64(bins)).astype(np.int64)
        found = filled[row, donor]
        values[row[found], column[found]] = values[row[found], donor[found]]
        row, column = row[~found], column[~found]
    return values


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` neighbouring bins; bands never share a key space."""
    n, bins = values.shape
    bands = bins // rows
    parts = values[:, :bands * rows].reshape(n, bands, rows)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (n, bands)).copy()
    for i in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys
