"""Byte-level BPE ids of whole texts and back, merged for many words at once.

A text is first cut into words with their leading space, as the tokenizer file asks. The words of
a slice of texts that have not been met before are encoded together: their bytes stand in one flat
array of symbols, and every round finds the rank of each neighbouring pair by binary search over
the sorted pair keys and merges the pairs of lowest rank in all words at the same time. Words are
remembered, so the rounds run on new words only.

In a long word (a line without spaces, or text of a script that has none) a merge can only disturb
pairs that are closer than the longest token. Such words are therefore merged at many places in
one round: wherever a pair has the lowest rank of its surroundings.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm.wordarrays import text_slices

CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
ANY_WORD = regex.compile(rf"{CONTRACTIONS}| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}]+|\s+(?!\S)|\s+")
# The same words in texts of Latin letters, ASCII digits and common signs, found twice as fast.
LATIN = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
LATIN_WORD = re.compile(rf"{CONTRACTIONS}| ?[{LATIN}]+| ?[0-9]+| ?[^\s{LATIN}0-9]+|\s+(?!\S)|\s+")
NOT_LATIN = re.compile("[^\t-\r -~¡-±´-¸º»¿-ɏ]")
SPACE_AFTER_WORD = re.compile(r"(?<=[!-~])(?= [!-~])")
PART_CHARACTERS = 1 << 20
NO_RANK = np.iinfo(np.int32).max
MAX_REMEMBERED = 600_000


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the file: itself if it is printable, else one of
    the characters from U+0100 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class BytePairs:
    """The merges of a tokenizer file, applied to many words at once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        self.special_pattern = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None
        ids, letters = stored["model"]["vocab"], _byte_letters()
        self.byte_ids = np.array([ids[letter] for letter in letters], dtype=np.int64)
        byte_of = {letter: byte for byte, letter in enumerate(letters)}
        tokens = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            tokens[i] = bytes(map(byte_of.__getitem__, token))
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.longest = max(map(len, tokens))
        self.tokens = pa.array(tokens, pa.large_binary())
        self.size = len(tokens)
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in stored["model"]["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        self.words: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, by binary search over the sorted keys."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        sizes = np.array([len(word) for word in words], dtype=np.int64)
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        first = np.concatenate([[0], np.cumsum(sizes)])
        final = np.full(len(data), -1, dtype=np.int32)  # each id where its first byte was
        symbol, place = self.byte_ids[data], np.arange(len(data))
        word = np.repeat(np.arange(len(words)), sizes)
        # Stretches as long as the longest token; a pair belongs to the stretch of its second symbol.
        stretches = np.concatenate([[0], np.cumsum((sizes + self.longest - 1) // self.longest)])
        stretch = stretches[word] + (place - first[word]) // self.longest
        rank = np.full(len(data), NO_RANK, dtype=np.int32)  # of the pair that a symbol ends
        inside = np.flatnonzero(word[1:] == word[:-1]) + 1
        rank[inside] = self._rank(symbol[inside - 1], symbol[inside])
        while len(symbol):
            merging = np.zeros(len(words), dtype=bool)
            merging[word[rank < NO_RANK]] = True
            going = merging[word]
            if not going.all():
                final[place[~going]] = symbol[~going]
                symbol, place, word, stretch, rank = (x[going] for x in (symbol, place, word, stretch, rank))
                if not len(symbol):
                    break
            at = self._lowest(rank, word, stretch)
            symbol[at - 1] = self.merged[rank[at]]
            left = np.ones(len(symbol), dtype=bool)
            left[at] = False
            changed = np.zeros(len(symbol) + 1, dtype=bool)
            changed[at - 1] = changed[at + 1] = True  # the pairs before and after the new symbol
            changed = changed[:-1][left]
            symbol, place, word, stretch, rank = (x[left] for x in (symbol, place, word, stretch, rank))
            renew = np.flatnonzero(changed)
            renew = renew[renew > 0]
            same = word[renew] == word[renew - 1]
            rank[renew] = np.where(same, self._rank(symbol[renew - 1], symbol[renew]), NO_RANK)
        written = final >= 0
        counts = np.concatenate([[0], np.cumsum(written)])[first] * 4
        ids = final[written].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip(counts[:-1].tolist(), counts[1:].tolist(), strict=True)]

    @staticmethod
    def _lowest(rank: np.ndarray, word: np.ndarray, stretch: np.ndarray) -> np.ndarray:
        """The second symbols of all pairs that can be merged now.

        These have the lowest rank of their stretch and the stretches beside it in the same word.
        Of a run of equal symbols every other pair is merged, from its beginning.
        """
        begins = np.flatnonzero(np.concatenate([[True], stretch[1:] != stretch[:-1]]))
        low, owner = np.minimum.reduceat(rank, begins), word[begins]
        around = low.copy()
        same = owner[1:] == owner[:-1]
        around[1:][same] = np.minimum(around[1:][same], low[:-1][same])
        around[:-1][same] = np.minimum(around[:-1][same], low[1:][same])
        free = (rank < NO_RANK) & (rank == np.repeat(around, np.diff(np.append(begins, len(rank)))))
        runs = np.flatnonzero(np.concatenate([[True], rank[1:] != rank[:-1]]))
        length = np.diff(np.append(runs, len(rank)))
        if length.max() == 1:
            return np.flatnonzero(free)
        free = np.repeat(np.logical_and.reduceat(free, runs), length)
        nth = np.arange(len(rank)) - np.repeat(runs, length)
        return np.flatnonzero(free & (nth % 2 == 0))

    def split(self, text: str) -> list[str]:
        """The words of a text, as the tokenizer cuts them."""
        if not NOT_LATIN.search(text):
            return LATIN_WORD.findall(text)
        words = ANY_WORD.findall(text)
        # Whether the newest characters are letters depends on the tokenizer's own tables.
        if any(unicodedata.category(c) == "Cn" for c in set(text)):
            spans = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            words = [text[begin:end] for _, (begin, end) in spans]
        return words

    def _parts(self, text: str) -> Iterator[str]:
        """A long text in parts that no word crosses."""
        begin = 0
        while len(text) - begin > PART_CHARACTERS:
            found = SPACE_AFTER_WORD.search(text, begin + PART_CHARACTERS)
            if not found:
                break
            yield text[begin:found.start()]
            begin = found.start()
        yield text[begin:] if begin else text

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text as little-endian 32-bit integers."""
        out: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, int, list[str]]] = []
        known = self.words
        for i, text in enumerate(texts):
            marks = self.special_pattern.split(text) if self.special_pattern else [text]
            for piece in marks:
                if piece in self.special:
                    out[i].append(self.special[piece].to_bytes(4, "little"))
                    continue
                for part in self._parts(piece):
                    words = self.split(part)
                    try:
                        out[i].append(b"".join(map(known.__getitem__, words)))
                    except KeyError:
                        waiting.append((i, len(out[i]), words))
                        out[i].append(b"")
        new = list({word for _, _, words in waiting for word in words if word not in known})
        if len(known) + len(new) > MAX_REMEMBERED:
            kept = {word: known[word] for _, _, words in waiting for word in words if word in known}
            known.clear()
            known.update(kept)
        known.update(zip(new, self.merge([word.encode() for word in new]), strict=True))
        for i, k, words in waiting:
            out[i][k] = b"".join(map(known.__getitem__, words))
        return [parts[0] if len(parts) == 1 else b"".join(parts) for parts in out]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text behind each list of ids; bytes that are no UTF-8 become replacement signs."""
        ids = ids.cast(pa.large_list(pa.int32()))
        tokens = self.tokens.take(ids.flatten())
        ends = np.frombuffer(tokens.buffers()[1], dtype=np.int64)[:len(tokens) + 1]
        counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = ends[np.concatenate([[0], np.cumsum(counts)])]
        data = tokens.buffers()[2] or pa.py_buffer(b"")
        nulls = pc.is_valid(ids).buffers()[1] if ids.null_count else None
        texts = pa.Array.from_buffers(
            pa.large_binary(), len(ids), [nulls, pa.py_buffer(offsets.astype(np.int64).tobytes()), data]
        )
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array([x.decode(errors="replace") if x is not None else None for x in texts.to_pylist()], pa.large_string())


@lru_cache(maxsize=1)
def load_byte_pairs(path: str) -> BytePairs:
    """One set of merges and remembered words per Python worker, kept from task to task."""
    return BytePairs(path)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (a list of integers) of every row, from its whole text.

    NULL and empty texts have no ids (an empty list). A special token's text counts as that token.
    Repeated rows are encoded each. Reads ``doc_id`` and ``text``.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load_byte_pairs(tokenizer_file)
        for batch in batches:
            for part in text_slices(batch):
                found = pairs.encode(pc.fill_null(part.column("text"), "").to_pylist())
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = np.frombuffer(b"".join(found), dtype="<i4")
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(ends.astype(np.int32), ids)], ["doc_id", "ids"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>"
    )


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` behind them, special tokens included; NULL gives NULL."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load_byte_pairs(tokenizer_file)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                texts = pairs.decode(part.column("ids")).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), texts], ["doc_id", "ids", "text"])

    return encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(
        decode, "doc_id long, ids array<int>, text string"
    )
