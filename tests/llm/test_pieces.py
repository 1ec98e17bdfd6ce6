"""Streamed SentencePiece ids against the library's own, and back to the text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from paddock.llm.pieces import SPACE, Pieces, decode_documents, encode_documents
from tests.llm.corpora import ODD_TEXTS, corpus, empty, frame

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
STRANGE = ["The quick brown fox's  international   misunderstandings, don't!", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 9, "<s> <0x41> <unk>",
           "\t\x00 \n\n  x", "日本語のテキスト" * 20, "0123456789abcdef" * 40, "     ", " a ", "ééé ßß İ", "......------====>>>>",
           "Donaudampfschifffahrtsgesellschaft " * 5, "def f(x):\n    return x  # ok\n"]


@pytest.fixture(scope="module")
def pieces():
    return Pieces(FILE)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(17)
    words = "the and ing tion er un re able ment trans inter 12 3. ( ) é".split()
    mixed = ["".join(rng.choice(words) + rng.choice(["", "", " "]) for _ in range(80)) for _ in range(300)]
    return [row[1] for row in corpus(18)] + mixed + STRANGE + ODD_TEXTS


def test_ids_equal_the_library(pieces, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=FILE)
    for text in texts:
        ids = pieces.encode(text)
        assert np.frombuffer(ids, dtype="<u4").tolist() == library.encode(text or ""), text
        assert pieces.decode(ids) == (text or "")


def test_streaming_passes_ids_on_early(pieces, texts):
    whole = "".join(text or "" for text in texts).replace(" ", SPACE)
    longest, given, passed = 0, 0, 0

    def parts():
        nonlocal given
        for i in range(0, len(whole), 7):
            given += len(whole[i:i + 7])
            yield whole[i:i + 7]

    ids = []
    for found in pieces.stream(parts()):
        ids.append(found)
        passed += len(b"".join(pieces.bytes[i] for i in np.frombuffer(found, dtype="<u4")).decode())
        longest = max(longest, given - passed)
    assert b"".join(ids) == b"".join(pieces.stream(iter([whole])))
    assert longest < 200


def test_documents_round_trip(spark):
    rows = corpus(19)
    encoded = encode_documents(frame(spark, rows), FILE)
    assert {r.doc_id: r.text for r in decode_documents(encoded, FILE).collect()} == {r[0]: r[1] or "" for r in rows}
    assert decode_documents(encode_documents(empty(spark), FILE), FILE).count() == 0
