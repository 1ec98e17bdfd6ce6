"""Small made-up corpora for the tests, with the odd rows that real ones have."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Texts that a corpus may hold besides prose.
ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "Three\x0bshort\x0cwords", "é 日本語 \U0001f600", "x" * 5000,
             "the same line\n" * 40, "  no break \x85 next\x1cline"]


def prose(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    words = ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n)]
    return "".join(w + rng.choice([" ", " ", " ", "\n", "  "]) for w in words).strip()


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def corpus(seed: int = 1) -> list[tuple]:
    """Prose, exact and near copies, shared passages, and ``ODD_TEXTS``, each of them twice."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(5, 200)) for _ in range(40)]
    texts += [texts[0]] * 5 + [edited(rng, texts[i], k) for i in range(10) for k in (1, 2, 5, 20)]
    passage = prose(rng, 30)
    texts += [f"{prose(rng, 20)} {passage} {prose(rng, 20)}" for _ in range(10)] + ODD_TEXTS * 2
    rng.shuffle(texts)
    return [(3 * i + 1, text, None, "s", len(text or "")) for i, text in enumerate(texts)]


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """The rows as documents in several partitions, with further columns that operators use."""
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    return docs.selectExpr("*", "'x' as component", "1 as n", "false as kept", "array(1) as found", "0 as score")


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DOCUMENTS)


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text or "")
