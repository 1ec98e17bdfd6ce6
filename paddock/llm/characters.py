"""A character language model over a whole corpus, and decoding of disguised words with it.

Disguised spelling is treated as a noisy channel. Each character of a written word may stand for
several letters (``1`` for i or l, ``$`` for s, a repeated letter for one or two of it), which
makes a lattice of readings; Viterbi's algorithm finds the reading that the language model finds
likeliest.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.wordarrays import text_slices

# Letters that digits and signs are written for. A star hides a vowel.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
    "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
DROPPED = -4.0  # log-probability of a sign that stands for nothing
CHANGED = -2.0  # of a doubled letter meant once, and of a word ending inside spaced-out letters
FINISHED_EVERY = 32  # characters between two looks for finished words

CODES = 32  # 0: no letter, 1 to 26: a to z, 27: any other letter
MEMORY = CODES ** 3 - 1


def folded(text: str) -> str:
    """``text`` in lower case without accents."""
    text = text.lower()
    if text.isascii():
        return text
    return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))


@lru_cache(maxsize=1)
def _code_of_character() -> np.ndarray:
    """Codes of the first 0x250 characters, accents left out; later ones count as other letters."""
    codes = np.zeros(0x251, dtype=np.int64)
    for i in range(0x250):
        letter = folded(chr(i))[:1]
        codes[i] = ord(letter) - 96 if "a" <= letter <= "z" else 27 * letter.isalpha()
    codes[0x250] = 27
    return codes


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of each letter after three others, from every text of ``docs``.

    Element ``((a * 32 + b) * 32 + c) * 32 + d`` belongs to d after a, b, c. Each task sums the
    counts of all its texts, so what is gathered has at most 32 ** 4 rows. Unseen sequences back
    off to shorter ones.
    """
    counted = docs.select(F.col("text").cast("string")).mapInArrow(_count, "letters int, n long")
    totals = counted.groupBy("letters").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CODES ** 4)
    counts[totals.column("letters").to_numpy()] = totals.column("n").to_numpy()
    counts = counts.reshape((CODES,) * 4)
    likely = np.full(CODES, 1 / 28)
    for known in (3, 2, 1, 0):
        n = counts.sum(axis=tuple(range(known)))
        likely = (n + 2 * likely) / (n.sum(axis=-1, keepdims=True) + 2)
    return np.log(likely).astype(np.float32).ravel()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes, counts = _code_of_character(), np.zeros(CODES ** 4, dtype=np.int64)
    for batch in batches:
        for part in text_slices(batch):
            text = "\n".join(t or "" for t in part.column("text").to_pylist())
            points = np.frombuffer(f"\n{text}\n".encode("utf-32-le"), dtype=np.uint32)
            letters = codes[np.minimum(points, 0x250)]
            letters = letters[1:][(letters[1:] > 0) | (letters[:-1] > 0)]  # one gap between words
            for i in range(0, len(letters) - 3, 1 << 20):
                a = letters[i:i + (1 << 20) + 3]
                found = ((a[:-3] * CODES + a[1:-2]) * CODES + a[2:-1]) * CODES + a[3:]
                counts += np.bincount(found, minlength=CODES ** 4)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], names=["letters", "n"])


def likeliest_reading(written: str, model: memoryview, spaced: bool = False) -> str:
    """The likeliest letters behind ``written`` (lower case); in ``spaced`` letters, words may end
    anywhere and are then set apart by a space. Signs that stand for no letter are left out.

    Words that all readings still possible have in common are final and leave the search, so it
    needs no more memory for a long passage than for a short one."""
    readings = {0: (0.0, "")}
    final: list[str] = []
    for n, (character, run) in enumerate(groupby(written), 1):
        if n % FINISHED_EVERY == 0:
            common = commonprefix([text for _, text in readings.values()])
            if end := common.rfind(" ") + 1:
                final.append(common[:end])
                readings = {before: (score, text[end:]) for before, (score, text) in readings.items()}
        repeats = len(list(run))
        letters = character if "a" <= character <= "z" else STANDS_FOR.get(character, "")
        if not letters:
            continue
        choices = [(letter, CHANGED * (repeats == 2)) for letter in letters]
        if repeats > 1:
            choices += [(letter * 2, 0.0) for letter in letters]
        if letters != character:
            choices.append(("", DROPPED))
        if spaced:
            choices += [(choice + " ", cost + CHANGED) for choice, cost in choices if choice]
        following: dict[int, tuple[float, str]] = {}
        for choice, cost in choices:
            for before, (score, text) in readings.items():
                score += cost
                for letter in choice:
                    at = before * CODES + (ord(letter) - 96 if letter != " " else 0)
                    score += model[at]
                    before = at & MEMORY
                if before not in following or score > following[before][0]:
                    following[before] = (score, text + choice)
        readings = following
    return "".join(final) + max((score + model[before * CODES], text) for before, (score, text) in readings.items())[1]
