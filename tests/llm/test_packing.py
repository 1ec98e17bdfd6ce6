"""Packed pieces put together again give every document's tokens."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from paddock.llm.packing import cut_lengths, pack_documents
from paddock.llm.word_tokens import WordTokens
from tests.llm.corpora import ODD_TEXTS, corpus, empty, frame

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
STRANGE = ["don't I'LL 'S", "a<|endoftext|>b", "ΣΑΣ ΟΔΟΣ İstanbul ǅ", "y\x0bq\x85r", "éa ́b", "ª º ² × ÿŸ ẞß", "a_b__c #$%^&*",
           "ﬁn Ⅷ ½ 123٣"]


def _ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_word_tokens_equal_the_tokenizer():
    tokenizer, words = Tokenizer.from_file(FILE), WordTokens(FILE)
    for text in [row[1] for row in corpus(9)] + STRANGE + ODD_TEXTS:
        assert [*np.frombuffer(words.encode(text), dtype="<u4"), 1] == _ids(tokenizer, text)


def test_pieces_rebuild_documents_and_fill_sequences(spark):
    rows = corpus(10) + [(1000 + i, text, None, None, 1) for i, text in enumerate(STRANGE)]
    tokenizer = Tokenizer.from_file(FILE)
    pieces = pack_documents(frame(spark, rows), FILE, capacity=256, keep_ids=True).toPandas()
    assert (pieces["ids"].map(zlib.crc32) == pieces["ids_crc32"]).all()
    assert (pieces["ids"].map(len) == 4 * pieces["length"]).all()
    texts = {row[0]: row[1] for row in rows}
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), dtype="<u4").tolist()
        assert ids == _ids(tokenizer, texts.pop(doc_id))
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert set(own["doc_tokens"]) == {len(ids)}
    assert not texts
    pieces = pieces.sort_values(["sequence_id", "offset"], ignore_index=True)
    lengths = pieces.groupby("sequence_id")["length"]
    assert (pieces["offset"] == lengths.cumsum() - pieces["length"]).all()
    used = lengths.sum()
    assert used.max() <= 256 and used.sum() / (256 * len(used)) > 0.95


def test_cuts_are_whole_and_leave_little_room():
    for tokens in range(1, 5000):
        cuts = list(cut_lengths(tokens, 2048))
        assert sum(length for length, _ in cuts) == tokens
        assert all(length * k <= 2048 and (length <= 64 or length * k > 2000) for length, k in cuts)


def test_empty_table(spark):
    assert pack_documents(empty(spark), FILE).count() == 0
