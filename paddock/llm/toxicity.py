"""Toxicity scores of texts whose insults may be disguised.

Words with digits or signs among their letters, repeated letters, or letters set apart by spaces
or dots are first restored (``paddock.llm.characters``). A logistic regression then scores which
of the words and word beginnings that go with toxic labels a text contains, as written or as
restored. Beginnings catch the inflected and compound forms that no sample has in full.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.characters import character_model, folded, likeliest_reading
from paddock.llm.storing import stored
from paddock.llm.wordarrays import text_slices

LETTERS = re.compile(r"[^\W\d_]+")
DECORATION = re.compile(r"([^\w\s])\1{2,}")  # three equal signs or more stand for no letter
DISGUISED = re.compile(r"[a-z][0-9@$!|+(*]+[a-z]|[0-9@$|+*][a-z]|[a-z][0-9$|+*]|([a-z])\1")
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
DOTTED = re.compile(r"(?:[^\W_][._~-]){2,}[^\W_]")
STRETCHED = re.compile(r"(.)\1{3,}", re.DOTALL)  # reads like the character written three times
LONGEST_WORD = 40
BEGINNINGS = (6, 8)
MAX_REMEMBERED = 400_000


def _with_beginnings(words: list[str]) -> tuple[str, ...]:
    return tuple({*words, *(f"{word[:n]}-" for word in words for n in BEGINNINGS if len(word) > n)})


class Readings(dict):
    """The words that each written word may be read as, with their beginnings, worked out when
    first asked for."""

    def __init__(self, model: np.ndarray):
        super().__init__()
        self.model = memoryview(model)

    def __missing__(self, written: str) -> tuple[str, ...]:
        plain = folded(DECORATION.sub(" ", written))
        words = LETTERS.findall(plain)
        plain = STRETCHED.sub(r"\1\1\1", plain)
        if DOTTED.search(plain) or DISGUISED.search(plain):
            # What is longer than any word is a passage without spaces.
            words += likeliest_reading(plain, self.model, spaced=len(plain) > LONGEST_WORD).split()
        if len(self) > MAX_REMEMBERED:
            self.clear()
        self[written] = found = _with_beginnings(words)
        return found

    def of_text(self, text: str | None) -> set[str]:
        """All words of a text, as written and as restored, and their beginnings."""
        text = (text or "").lower()
        words = set().union(*map(self.__getitem__, set(text.split())))
        for letters in SPACED.findall(text):
            restored = likeliest_reading(folded(letters.replace(" ", "")), self.model, spaced=True)
            words.update(_with_beginnings(restored.split()))
        return words


@dataclass
class ToxicityModel:
    """Weights of telling words, the weight of a text without any, and the character model."""

    weights: dict[str, float]
    base: float
    characters: np.ndarray


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, telling_words: int = 800, min_texts: int = 5
) -> ToxicityModel:
    """A model from ``labels`` (doc_id, toxic 0 or 1) and the texts of ``docs``.

    The character model counts all texts of ``docs``. The regression is fitted on at most
    ``sample_rows`` labelled rows, drawn by a hash of their doc_id, and knows the
    ``telling_words`` words and beginnings most typical of toxic texts. Rows with a
    NULL doc_id or label are left out. Without both kinds of labels every score is their mean,
    or 0 without any.
    """
    characters = character_model(docs)
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropna()
    share = round(1_000_000 * min(1.0, sample_rows / max(labels.count(), 1)))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share
    sample = labels.where(drawn).orderBy("doc_id", "toxic").limit(sample_rows)
    shared = docs.sparkSession.sparkContext.broadcast(characters)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readings = Readings(shared.value)
        for batch in batches:
            for part in text_slices(batch):
                words = [sorted(readings.of_text(text)) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), pa.array(words, pa.list_(pa.string()))], names=["toxic", "words"]
                )

    # The labelled sample is broadcast: it has sample_rows rows of two numbers at most.
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    read_texts = stored(
        texts.join(F.broadcast(sample), "doc_id").select("toxic", "text").mapInArrow(read, "toxic int, words array<string>"),
        "labelled-words",
    )
    size, toxic = read_texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if toxic in (0, size):
        mean = (toxic + 0.01) / (size + 1)
        return ToxicityModel({}, float(np.log(mean / (1 - mean))), characters)
    n, bad = F.col("n"), F.col("bad")
    difference = (bad / toxic - (n - bad) / (size - toxic)) / F.sqrt(n * (size - n + 1))
    telling = [
        row.word for row in
        read_texts.select("toxic", F.explode("words").alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("bad"))
        .where(n >= min_texts).orderBy(F.desc(difference), "word").limit(telling_words).collect()
    ]
    column = {word: i for i, word in enumerate(telling)}
    rows = read_texts.select(
        "toxic", F.array_intersect("words", F.array(*map(F.lit, telling)).cast("array<string>")).alias("words")
    ).collect()
    inputs = np.zeros((len(rows), len(telling) + 1), dtype=np.float32)
    inputs[:, -1] = 1
    for i, row in enumerate(rows):
        inputs[i, [column[word] for word in row.words]] = 1
    *weights, base = _fit(inputs, np.array([row.toxic for row in rows], dtype=np.float32)).tolist()
    return ToxicityModel({w: x for w, x in zip(telling, weights, strict=True) if x}, base, characters)


def _fit(inputs: np.ndarray, toxic: np.ndarray, penalty: float = 0.0005, steps: int = 400) -> np.ndarray:
    """Weights of a logistic regression; the last column of ``inputs`` is constant.

    A penalty on the sum of absolute weights keeps words that merely stand beside telling ones
    at zero (proximal gradient steps with momentum). Both labels weigh the same in total,
    however rare one is.
    """
    share = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum()).astype(np.float32)
    direction = np.ones(inputs.shape[1], dtype=np.float32)
    for _ in range(20):
        direction = (share * (inputs @ direction)) @ inputs
        steepest = float(np.linalg.norm(direction))
        direction /= steepest
    step = 3 / steepest
    weights = ahead = np.zeros(inputs.shape[1], dtype=np.float32)
    momentum = 1.0
    for _ in range(steps):
        error = share * (1 / (1 + np.exp(-np.clip(inputs @ ahead, -30, 30))) - toxic)
        moved = ahead - step * (error @ inputs)
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - step * penalty, 0)
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = moved + np.float32((momentum - 1) / following) * (moved - weights)
        weights, momentum = moved, following
    return weights


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every row, from its whole text.
    NULL and empty texts get the score of a text without telling words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _score(shared), "doc_id long, score double"
    )


def _score(shared) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        readings, telling = Readings(model.characters), model.weights.keys()
        for batch in batches:
            for part in text_slices(batch):
                totals = [
                    model.base + sum(model.weights[w] for w in sorted(readings.of_text(text) & telling))
                    for text in part.column("text").to_pylist()
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.array(totals, dtype=float))))],
                    names=["doc_id", "score"],
                )
    return score
