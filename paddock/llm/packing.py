"""Packing of tokenised documents into fixed-length training sequences by harmonic classes.

A piece of length l belongs to class k if k pieces like it, but not k + 1, fit a sequence. A
sequence of class k always takes k pieces, so where a piece goes follows from its number within
its class alone. Numbers are counted per group of documents and shifted by the sizes of the
groups before it; the groups never look at each other's pieces.

Documents may be cut. Whole sequences are cut off first. A tail whose class would leave much
padding gives up a piece of exactly 1/(k + 1) of a sequence, of which k + 1 fill one, and the
short rest is classed again. What is left over, less than one sequence for each class, is
bounded by the sequence length whatever the input, and is packed by decreasing length.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storing import stored
from paddock.llm.word_tokens import word_tokens
from paddock.llm.wordarrays import text_slices
from paddock.tuning import partitions_for

END_ID = 1
ROWS_PER_GROUP = 20_000
MOST_PADDING = 0.02
SHORT_PIECE = 64

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, class int"


def cut_lengths(tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Length and class of the pieces of a document with so many tokens, in order."""
    while tokens >= capacity:
        yield capacity, 1
        tokens -= capacity
    while tokens:
        k = capacity // tokens
        if tokens <= SHORT_PIECE or k * tokens >= (1 - MOST_PADDING) * capacity:
            yield tokens, k
            return
        part = capacity // (k + 1)
        yield part, k + 1
        tokens -= part


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most ``capacity`` tokens.

    A document's tokens are its text's ids and then ``END_ID``; a NULL text counts as empty, so
    every row has at least one token. Returns per piece ``doc_id``, ``start`` (the document's ids
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (the tokens before it in its sequence); with
    ``keep_ids`` also ``ids``, those integers as bytes. Repeated rows are packed once each. Reads
    ``doc_id`` and ``text``; the tokenizer file must be readable where tasks run.
    """
    schema = PIECES + (", ids binary" if keep_ids else "")
    pieces = stored(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(_cut(tokenizer_file, capacity, keep_ids), schema),
        "pieces",
    )
    workers = partitions_for(pieces.count(), ROWS_PER_GROUP)
    placed = pieces.withColumn("worker", F.pmod(F.xxhash64("doc_id", "start"), F.lit(workers)))
    earlier = Window.partitionBy("class").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    shifts = placed.groupBy("class", "worker").agg(F.count(F.lit(1)).alias("n")).select(
        "class", "worker",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift"),
        F.sum("n").over(Window.partitionBy("class")).alias("total"),
    )
    order = Window.partitionBy("class", "worker").orderBy("doc_id", "start", "ids_crc32")
    placed = (
        placed.withColumn("number", F.row_number().over(order) - 1)
        .join(shifts, ["class", "worker"])
        .withColumn("number", F.col("number") + F.col("shift"))
        .withColumn("full", F.col("number") < F.col("total") - F.col("total") % F.col("class"))
        .drop("worker", "shift", "total")
    )
    before = Window.partitionBy("sequence_id").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    columns = [c for c in pieces.columns if c != "class"]
    full = (
        placed.where("full")
        .withColumn("sequence_id", F.expr("shiftleft(cast(class as long), 44) + number div class"))
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
        .select(*columns, "sequence_id", "offset")
    )
    rest = placed.where("not full").select(*columns).groupBy().applyInPandas(
        lambda left: _by_decreasing_length(left, capacity),
        schema.replace(", class int", "") + ", sequence_id long, offset long",
    )
    return full.unionByName(rest)


def _cut(tokenizer_file: str, capacity: int, keep_ids: bool) -> Callable:
    kinds = [pa.int64()] * 5 + [pa.int32(), pa.binary()]
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "class", "ids"]
    width = 7 if keep_ids else 6
    end = END_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer_file)
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text"), strict=True):
                    ids = words.encode(text.as_py()) + end
                    start, tokens = 0, len(ids) // 4
                    for length, k in cut_lengths(tokens, capacity):
                        piece = ids[4 * start:4 * (start + length)]
                        rows.append((doc_id, start, length, zlib.crc32(piece), tokens, k, piece)[:width])
                        start += length
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=False)], names=names[:width]
                )
    return cut


def _by_decreasing_length(left: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Each piece, longest first, goes to the first sequence with room for it."""
    left = left.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
    used: list[int] = []
    sequence, offset = [], []
    for length in left["length"]:
        place = next((i for i, n in enumerate(used) if n + length <= capacity), len(used))
        if place == len(used):
            used.append(0)
        sequence.append(place)
        offset.append(used[place])
        used[place] += length
    return left.assign(sequence_id=sequence, offset=offset)
