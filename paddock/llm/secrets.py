"""Secrets in texts, found through an inverted index of trigrams.

Each rule's regular expression yields a Boolean query over the trigrams that any match must hold
(``paddock.llm.trigrams``). Every slice of texts is indexed: for each trigram that some rule
asks for, the texts it occurs in. Intersecting and joining those postings leaves a rule's few
candidate texts, and only they are searched with the expression. A rule without mandatory
trigrams searches every text. The index of a slice lives in the task that reads the slice, so
nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.trigrams import Query, trigram_query
from paddock.llm.wordarrays import LOWER, text_bytes, text_slices


@dataclass
class Rule:
    """A kind of secret: an expression, and how long a match (or one of its groups) must be."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0
    query: Query = field(init=False)
    expression: re.Pattern = field(init=False)

    def __post_init__(self):
        self.query = trigram_query(self.pattern)
        self.expression = re.compile(self.pattern, re.ASCII)

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Leftmost matches that don't overlap; those that are too short are then dropped."""
        return [
            m.span() for m in self.expression.finditer(text)
            if m.end(self.group) - m.start(self.group) >= self.min_length
        ]


# A run of 32 or more hexadecimal digits is found as one match, as [0-9a-f]+ would find it.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         min_length=8, group=2),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Published formats of keys and tokens.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``doc_id`` and ``secrets`` of every row of ``docs``, from its whole text.

    ``secrets`` lists kind, start and end (code points, end exclusive) by start, then in the
    order of ``rules``; matches of different rules may overlap. NULL and empty texts have none.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for part in text_slices(batch):
                found = _scan_slice(part.column("text"), rules)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found, kind)], names=["doc_id", "secrets"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id long, secrets {SPANS}"
    )


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with ``mark`` in place of each secret in ``text``, and ``n_chars`` to match.

    Overlapping secrets are replaced together. All other columns and all rows stay.
    """
    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = part.column("text").to_pylist()
                for i, found in enumerate(_scan_slice(part.column("text"), BASE_RULES + MORE_RULES)):
                    if found:
                        texts[i] = _without(texts[i], found, mark)
                at = part.schema.get_field_index("text")
                yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))

    clean = docs.mapInArrow(redact, docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def _without(text: str, found: list[dict], mark: str) -> str:
    pieces, at = [], 0
    for secret in found:
        if secret["start"] >= at:
            pieces += [text[at:secret["start"]], mark]
        at = max(at, secret["end"])
    return "".join([*pieces, text[at:]])


def _scan_slice(texts: pa.Array, rules: tuple[Rule, ...]) -> list[list[dict]]:
    postings = _index(texts, {t for rule in rules for some in rule.query for t in some})
    found: list[list[dict]] = [[] for _ in texts]
    for rule in rules:
        candidates = np.zeros(len(texts), dtype=bool)
        for mandatory in rule.query:
            candidates |= np.logical_and.reduce([postings[t] for t in mandatory], initial=True)
        for i in np.flatnonzero(candidates):
            spans = rule.spans(texts[int(i)].as_py() or "")
            found[i] += [{"kind": rule.kind, "start": start, "end": end} for start, end in spans]
    for spans in found:
        spans.sort(key=lambda span: span["start"])  # stable: rules stay in order
    return found


def _index(texts: pa.Array, trigrams: set[str]) -> dict[str, np.ndarray]:
    """For each trigram, which of the texts hold it in either case."""
    data, offsets = text_bytes(texts)
    data = LOWER[data].astype(np.uint32)
    codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    wanted = {int.from_bytes(t.encode(), "big"): t for t in trigrams}
    is_wanted = np.zeros(1 << 24, dtype=bool)
    is_wanted[list(wanted)] = True
    at = np.flatnonzero(is_wanted[codes])
    text = np.searchsorted(offsets, at, side="right") - 1
    inside = at + 2 < offsets[text + 1]
    codes, text = codes[at[inside]], text[inside]
    postings = {t: np.zeros(len(texts), dtype=bool) for t in trigrams}
    order = np.argsort(codes, kind="stable")
    codes, text = codes[order], text[order]
    for code, members in zip(codes[np.flatnonzero(np.diff(codes, prepend=0))],
                             np.split(text, np.flatnonzero(np.diff(codes))+1), strict=False):
        postings[wanted[int(code)]][members] = True
    return postings
