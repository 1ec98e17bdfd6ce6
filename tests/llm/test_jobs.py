"""The corpus jobs on the smallest stored corpus, column by column against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from paddock.llm import jobs
from tests.llm.corpora import words_of


@pytest.fixture(scope="module")
def texts(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    return {r.doc_id: r.text or "" for r in docs.collect()}


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_repeated_passages_removed(spark, sf_small, texts):
    first = {}
    words = {doc: words_of(text) for doc, text in texts.items()}
    for doc in sorted(words):
        for i in range(len(words[doc]) - 12):
            first.setdefault(tuple(words[doc][i:i + 13]), doc)
    expected = set()
    for doc, own in words.items():
        gone = {j for i in range(len(own) - 12) if first[tuple(own[i:i + 13])] < doc for j in range(i, i + 13)}
        kept = " ".join(word for i, word in enumerate(own) if i not in gone)
        expected.add((doc, len(own), len(gone), _sha(kept)))
    found = jobs.repeated_passages_removed(spark, sf_small)
    assert _rows(found, "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_secrets_in_documents(spark, sf_small, texts):
    assign = re.compile(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
    )
    expected = set()
    for doc, text in texts.items():
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[1]) >= 8]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        n = Counter(kind for _, _, kind, _ in spans)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        expected.add((doc, n["assign"], n["access"], n["hex"], _sha(listed)))
    found = jobs.secrets_in_documents(spark, sf_small)
    assert _rows(found, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == expected


def test_quality_of_documents(spark, sf_small, texts):
    expected = set()
    for doc, text in texts.items():
        words = words_of(text)
        lines = Counter(line for line in text.split("\n") if words_of(line))
        places = defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i:i + 3])].append(i)
        repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected.add((
            doc, len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            sum(lines.values()) - len(lines), len(repeated), failed,
        ))
    found = jobs.quality_of_documents(spark, sf_small)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert _rows(found, "doc_id", *columns) == expected
    assert found.where("base_failed and kept").count() == 0


def test_packed_documents(spark, sf_small, texts):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = {doc: [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for doc, text in texts.items()}
    pieces = jobs.packed_documents(spark, sf_small).collect()
    covered, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        piece = np.array(ids[p.doc_id][p.start:p.start + p.length], dtype="<u4")
        assert (len(piece), zlib.crc32(piece.tobytes()), len(ids[p.doc_id])) == (p.length, p.ids_crc32, p.doc_tokens)
        covered[p.doc_id].append((p.start, p.length))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert covered.keys() == ids.keys()
    for parts in (*covered.values(), *sequences.values()):
        end = 0
        for start, length in sorted(parts):
            assert start == end
            end += length
    assert all(sum(length for _, length in parts) <= 2048 for parts in sequences.values())
    assert all(sum(length for _, length in covered[doc]) == len(ids[doc]) for doc in ids)


def test_held_out_documents(spark, sf_small, texts):
    languages = jobs.languages_of_documents(spark, sf_small)
    assert _rows(languages, "doc_id", "held_out") == {(d, zlib.crc32(str(d).encode()) % 4 == 2) for d in texts}
    toxicity = jobs.toxicity_of_documents(spark, sf_small)
    assert _rows(toxicity, "doc_id", "held_out") == {(d, zlib.crc32(str(d).encode()) % 5 == 0) for d in texts}
    assert toxicity.where("score between 0 and 1 and predicted = int(score >= 0.5)").count() == len(texts)
