"""Batched merge rounds against the tokenizer library, and back to the text."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from paddock.llm import byte_pairs
from paddock.llm.byte_pairs import BytePairs, decode_documents, encode_documents
from paddock.llm.jobs import byte_pair_documents
from tests.llm.corpora import ODD_TEXTS, corpus, empty, frame

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
STRANGE = ["<|endoftext|>a<|endoftext|><|endoftext|> b", "  a   b\n\n c\t\td  ", "\x1c\x1d a\x85 b\xa0\xa0 c 　 d",
           "'s't're I'll DON'T don't''s", "½²³ ªº ¼x ʰx ɐ Ᲊx ౜1", "=-" * 300 + "-" * 900 + "=" * 333,
           "日本語のテキスト" * 300, "\U0001f600\U0001f600 é", "ÃÂ" * 700, "0" * 999 + " " * 999 + "\n" * 333]


@pytest.fixture(scope="module")
def pairs():
    return BytePairs(FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def _ids(encoded: bytes) -> list[int]:
    return np.frombuffer(encoded, dtype="<u4").tolist()


def test_ids_equal_the_library(pairs, library):
    rng = random.Random(5)
    ranges = [(32, 127), (0x80, 0x250), (9, 33), (0x250, 0x3000), (0x10000, 0x20000)]
    mixed = ["".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(200)) for _ in range(200)]
    texts = [row[1] or "" for row in corpus(21)] + mixed + STRANGE + [text or "" for text in ODD_TEXTS]
    for text, ids in zip(texts, pairs.encode(texts), strict=True):
        assert _ids(ids) == library.encode(text, add_special_tokens=False).ids, text[:80]


@pytest.mark.parametrize("letters", ["a", "ab", "aA", "-=_*", "etaoinshrdlu"])
def test_long_words_are_merged_at_many_places(pairs, library, letters):
    rng = random.Random(6)
    for size in (127, 128, 129, 5000):
        word = "".join(rng.choices(letters, k=size))
        assert _ids(pairs.merge([word.encode()])[0]) == library.encode(word).ids


def test_a_text_larger_than_a_part(pairs, library):
    rng = random.Random(7)
    text = " ".join("".join(rng.choices("abcdehinorst", k=rng.randint(1, 9))) for _ in range(500_000))
    assert len(text) > 2 * byte_pairs.PART_CHARACTERS
    assert _ids(pairs.encode([text])[0]) == library.encode(text).ids


def test_forgetting_words_changes_nothing(pairs, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "MAX_REMEMBERED", 50)
    texts = [row[1] or "" for row in corpus(22)]
    for at in range(0, len(texts), 7):
        some = texts[at:at + 7]
        assert list(map(_ids, pairs.encode(some))) == [library.encode(text).ids for text in some]


def test_decoding_broken_characters(pairs, library):
    lists = [[200, 200], [], None, [50256, 64], library.encode("é日").ids[:-1]]
    found = pairs.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist()
    assert found == [None if ids is None else library.decode(ids, skip_special_tokens=False) for ids in lists]


def test_documents_round_trip(spark):
    rows = corpus(23)
    encoded = encode_documents(frame(spark, rows), FILE)
    assert {r.doc_id: r.text for r in decode_documents(encoded, FILE).collect()} == {r[0]: r[1] or "" for r in rows}
    assert decode_documents(encode_documents(empty(spark), FILE), FILE).count() == 0


def test_report_of_stored_documents(spark, sf_small, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    expected = {}
    for doc_id, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        expected[doc_id] = (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
    assert {r[0]: tuple(r[1:]) for r in byte_pair_documents(spark, sf_small).collect()} == expected
