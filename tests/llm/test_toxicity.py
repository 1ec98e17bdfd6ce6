"""Restoring disguised words, and toxicity scores of held-out texts. The insults are made up."""

from __future__ import annotations

import random

import pytest

from paddock.llm.characters import character_model, likeliest_reading
from paddock.llm.toxicity import Readings, toxicity_scores, train_toxicity_model
from tests.llm.corpora import ODD_TEXTS, empty, frame, prose

INSULTS = ["zorbling", "quimpod", "snivelkrat"]  # invented
DISGUISES = ["z0rbl1ng", "zoooorbling", "z o r b l i n g", "Z.O.R.B.L.I.N.G", "qu!mp0d", "qu*mpod", "sn1velkr@t", "$nivelkrat"]


def _labelled():
    rng = random.Random(13)
    rows = []
    for i in range(300):
        words = prose(rng, 40).split()
        if i % 5 == 0:
            words.insert(rng.randrange(40), rng.choice(INSULTS))
        rows.append((i, " ".join(words), "aa", None, 1))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = _labelled()
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (999, None)], "doc_id long, toxic int")
    return train_toxicity_model(frame(spark, rows + [(900, None, None, None, None)]), labels)


def test_disguised_words_are_restored(model):
    readings = Readings(model.characters)
    for disguise in DISGUISES:
        assert readings.of_text(f"ab {disguise}  cd!") & set(INSULTS), disguise


@pytest.mark.parametrize("mark", [" ", ".", "_"])
def test_long_disguised_passages_are_read_whole(model, mark):
    rng = random.Random(15)
    readings = Readings(model.characters)
    letters = prose(rng, 60).replace(" ", "").replace("\n", "")[:92]
    for at in [*range(90), 92]:  # one letter left over would be read as the word's last
        passage = letters[:at] + "zorbling" + letters[at:]
        found = readings.of_text(f"ab {mark.join(passage)} cd")
        assert "zorbling" in found, at


def test_stretched_words_are_read_at_any_length(model):
    readings = Readings(model.characters)
    for n in (3, 46, 5000):
        assert "zorbling" in readings.of_text(f"z{'o' * n}rbling") and "quimpod" in readings.of_text(f"qu!mp0{'d' * n}")


def test_held_out_texts(spark, model):
    rng = random.Random(14)
    rows = [(i, f"{prose(rng, 30)} {word} {prose(rng, 30)}", None, None, 1) for i, word in enumerate(INSULTS + DISGUISES)]
    rows += [(100 + i, prose(rng, 60), None, None, 1) for i in range(30)]
    rows += [(200 + i, text, None, None, 1) for i, text in enumerate(ODD_TEXTS)]
    scores = {r.doc_id: r.score for r in toxicity_scores(frame(spark, rows), model).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert all((score >= 0.5) == (i < 100) for i, score in scores.items())


def test_character_model_is_a_distribution(spark):
    rows = [(i, text, None, None, 1) for i, text in enumerate(["abab abab", None, "É 1 日本", ""])]
    chances = character_model(frame(spark, rows)).reshape(-1, 32)
    assert abs((2.718281828 ** chances.astype(float)).sum(axis=1) - 1).max() < 0.2
    assert likeliest_reading("4b4b", memoryview(character_model(frame(spark, rows)))) == "abab"


def test_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = train_toxicity_model(frame(spark, _labelled()[:5]), none)
    assert all(0 <= r.score < 0.5 for r in toxicity_scores(frame(spark, _labelled()[:5]), model).collect())
    assert toxicity_scores(empty(spark), model).count() == 0
