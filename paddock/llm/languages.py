"""Language identification by word frequencies, backing off to character n-grams.

A word that the model knows scores its log frequency in each language. An unseen word is scored
by its character n-grams: the longest length at which the model knows any of them, first four
characters, then three, two and one. A text's language is the one under which its words are
likeliest together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.wordarrays import text_slices

WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
MAX_COUNTED = 300_000
MAX_REMEMBERED = 400_000


@dataclass
class LanguageModel:
    """Log frequencies in each language (a row of ``scores``) of the known words, at index 0 of
    ``rows``, and of the known n-grams, at the index of their length."""

    languages: list[str]
    rows: list[dict[str, int]]
    scores: np.ndarray


def train_language_model(
    labelled: DataFrame, sample_rows: int = 20_000, model_rows: int = 400_000, model_values: int = 40_000_000
) -> LanguageModel:
    """A model of the languages in ``lang``, from ``text``; rows with a NULL in either are left out.

    It is fitted on about ``sample_rows`` labelled rows, shared evenly between all languages and
    drawn by a hash of the text, so equal rows give an equal model. It keeps the ``model_rows`` most
    frequent words and n-grams, also shared evenly, and fewer if their scores in all languages
    would be more than ``model_values`` numbers. These bounds hold for any input; they cap the
    model's size, not what is scored.
    """
    labelled = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], [{} for _ in range(LONGEST_GRAM + 1)], np.zeros((0, 0)))
    share = sample_rows / len(languages)
    limits = {lang: round(min(1.0, share / size) * 1_000_000) for lang, size in sizes.items()}
    limit = F.create_map(*[F.lit(value) for pair in limits.items() for value in pair])[F.col("lang")]
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < limit
    counts = (
        labelled.where(drawn).mapInArrow(_count, "lang string, length int, gram string, n long")
        .groupBy("lang", "length", "gram").agg(F.sum("n").alias("n"))
    )
    model_rows = min(model_rows, model_values // len(languages))
    per_length = max(1, model_rows // len(languages) // (LONGEST_GRAM + 1))
    order = Window.partitionBy("lang", "length").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_length)
    column = {lang: i for i, lang in enumerate(languages)}
    rows: list[dict[str, int]] = [{} for _ in range(LONGEST_GRAM + 1)]
    cells = [
        (rows[row.length].setdefault(row.gram, sum(map(len, rows))), row.length, column[row.lang], row.n)
        for row in top.collect()
    ]
    row, length, lang, n = np.array(cells, dtype=np.int64).reshape(-1, 4).T
    counts = np.zeros((sum(map(len, rows)), len(languages)))
    counts[row, lang] = n
    totals = np.zeros((LONGEST_GRAM + 1, len(languages)))
    np.add.at(totals, (length, lang), n)
    length_of_row = np.zeros(len(counts), dtype=np.int64)
    length_of_row[row] = length
    scores = np.log((counts + 0.5) / (totals[length_of_row] + 1))
    return LanguageModel(languages, rows, scores.astype(np.float32))


def _grams(word: str, length: int) -> list[str]:
    word = f"<{word}>" if length > 1 else word
    return [word[i:i + length] for i in range(len(word) - length + 1)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and n-grams of each language, summed over as many rows as fit in memory."""
    words: dict[str, Counter] = {}

    def rows() -> pa.RecordBatch:
        lang, length, gram, n = [], [], [], []
        for name, found in words.items():
            for size in range(LONGEST_GRAM + 1):
                counts = found
                if size:
                    counts = Counter()
                    for word, times in found.items():
                        for part in _grams(word, size):
                            counts[part] += times
                lang += [name] * len(counts)
                length += [size] * len(counts)
                gram += counts.keys()
                n += counts.values()
        words.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(length, pa.int32()), pa.array(gram, pa.string()),
             pa.array(n, pa.int64())],
            names=["lang", "length", "gram", "n"],
        )

    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
            words.setdefault(lang, Counter()).update(WORD.findall(text.as_py().lower()))
            if sum(map(len, words.values())) > MAX_COUNTED:
                yield rows()
    yield rows()


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``, from its whole text.

    ``score`` is the language's probability given the text's words, all languages being equally
    likely beforehand; ties go to the first language in alphabetical order. A text that is NULL
    or has no letter is ``und`` with score 0, and so is every text if the model has no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _predict(shared), "doc_id long, lang_pred string, score double"
    )


class _WordScores:
    """Scores of the words met so far, so that each is worked out once."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.row = {word: i for i, word in enumerate(model.rows[0])}
        self.table = model.scores[list(model.rows[0].values())]

    def add(self, words: set[str]) -> None:
        """Score unseen words by the mean over their known n-grams of the longest known length."""
        if len(self.row) > MAX_REMEMBERED:
            self.__init__(self.model)
        new = [word for word in words if word not in self.row]
        found, counts = [], []
        for word in new:
            rows: list[int] = []
            for length in range(LONGEST_GRAM, 0, -1):
                known = self.model.rows[length]
                rows = [known[part] for part in _grams(word, length) if part in known]
                if rows:
                    break
            found += rows
            counts.append(len(rows))
        counts = np.array(counts, dtype=np.int64)
        sums = np.zeros((len(new), self.table.shape[1]), dtype=np.float32)
        if found:
            begins = (np.cumsum(counts) - counts)[counts > 0]
            sums[counts > 0] = np.add.reduceat(self.model.scores[found], begins) / counts[counts > 0, None]
        self.row.update(zip(new, range(len(self.row), len(self.row) + len(new)), strict=True))
        self.table = np.concatenate([self.table, sums])


def _predict(shared) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = _WordScores(model)
        for batch in batches:
            for part in text_slices(batch, limit=8 << 20):
                texts = [WORD.findall((text or "").lower()) for text in part.column("text").to_pylist()]
                if model.languages:
                    known.add(set().union(*texts))
                names, scores = [], []
                for words in texts:
                    # Words may also hold numerals such as one half, which are no letters.
                    if not model.languages or not any(c.isalpha() for word in words for c in word):
                        names.append("und")
                        scores.append(0.0)
                        continue
                    rows = np.fromiter(map(known.row.__getitem__, words), dtype=np.int64, count=len(words))
                    total = known.table[rows].sum(axis=0, dtype=np.float64)
                    best = int(total.argmax())
                    names.append(model.languages[best])
                    scores.append(float(1 / np.exp(total - total[best]).sum()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    names=["doc_id", "lang_pred", "score"],
                )
    return predict
