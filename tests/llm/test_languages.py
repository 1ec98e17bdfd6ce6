"""Language identification on held-out texts of made-up languages."""

from __future__ import annotations

import random

from paddock.llm.languages import identify_languages, train_language_model
from tests.llm.corpora import ODD_TEXTS, empty, frame, prose

ALPHABETS = {"aa": "abcde", "bb": "defgh", "cc": "aeioußéü"}


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 40, letters), lang, None, 1)
            for i, (lang, letters) in enumerate(list(ALPHABETS.items()) * 40)]
    model = train_language_model(frame(spark, rows[:90] + [(900, None, "aa", None, 1), (901, "abc", None, None, 1)]))
    found = {r.doc_id: r for r in identify_languages(frame(spark, rows[90:]), model).collect()}
    assert all(found[i].lang_pred == lang and 0.9 < found[i].score <= 1 for i, _, lang, *_ in rows[90:])


def test_every_language_is_learned(spark):
    rng = random.Random(7)
    alphabets = {f"language {i}": rng.sample("abcdefghijklmnopqrstuvwxyz", 6) for i in range(120)}
    rows = [(i, prose(rng, 60, letters), lang, None, 1) for i, (lang, letters) in enumerate(list(alphabets.items()) * 6)]
    rows += [(5000 + i, prose(rng, 20, alphabets["language 0"]), "language 0", None, 1) for i in range(50)]
    model = train_language_model(frame(spark, rows[:600] + rows[720:]))
    found = {r.doc_id: r.lang_pred for r in identify_languages(frame(spark, rows[600:720]), model).collect()}
    assert found == {row[0]: row[2] for row in rows[600:720]}


def test_texts_without_letters_are_undetermined(spark):
    rows = [(i, text, "aa", None, 1) for i, text in enumerate([*ODD_TEXTS, "12 + 3", "_ 4", "½ ²"])]
    model = train_language_model(frame(spark, rows))
    found = {r.doc_id: r.lang_pred for r in identify_languages(frame(spark, rows), model).collect()}
    assert {rows[i][1] for i, lang in found.items() if lang == "und"} == {None, "", " \n\t ", "12 + 3", "_ 4", "½ ²"}
    nothing = train_language_model(empty(spark))
    assert {tuple(r)[1:] for r in identify_languages(frame(spark, rows), nothing).collect()} == {("und", 0.0)}
    assert identify_languages(empty(spark), model).count() == 0
