"""Quality counts against plain Python, and verdicts on clean and broken texts."""

from __future__ import annotations

import random
import re

from paddock.llm.quality_rules import quality_verdicts
from tests.llm.corpora import corpus, empty, frame, prose, words_of


def _counts(text):
    text, words = text or "", words_of(text)
    places = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i:i + 3]), []).append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    lines = [line for line in text.split("\n") if words_of(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_counts_equal_plain_python(spark):
    rows = corpus(3) + [(0, "a#b | <c> \n a#b | <c> \n\n", None, None, 1)]
    found = {r.doc_id: tuple(r)[1:7] for r in quality_verdicts(frame(spark, rows)).collect()}
    assert found == {doc_id: _counts(text) for doc_id, text, *_ in rows}


def test_texts_unlike_their_language_fail(spark):
    rng = random.Random(4)
    common = ["and", "the", "of", "in", "to"]

    def clean():
        return " ".join(rng.choice(common) if rng.random() < 0.5 else prose(rng, 1) for _ in range(150))

    rows = [(i, clean(), "en", None, 1) for i in range(60)]
    rows += [(100, re.sub(" ", "#$% ", clean()), None, None, 1), (101, prose(rng, 200, "xyzwvu"), None, None, 1)]
    kept = {r.doc_id: r.kept for r in quality_verdicts(frame(spark, rows)).collect()}
    assert {i for i, keep in kept.items() if not keep} == {100, 101}


def test_without_languages_or_rows(spark):
    rows = [(1, prose(random.Random(5), 80), None, None, 1), (2, None, None, None, None)]
    assert {r.doc_id: r.kept for r in quality_verdicts(frame(spark, rows)).collect()} == {1: True, 2: False}
    assert quality_verdicts(empty(spark)).count() == 0
