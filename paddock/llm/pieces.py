"""SentencePiece encoding and decoding of whole texts in bounded memory.

The model file's pieces come from byte-pair merges. Such an encoding has a property that allows a
left-to-right search: every beginning of a text ends in exactly one last piece, and that is the
piece ending there which can follow the last piece of what comes before it. So the lattice of
pieces is walked once, with one backpointer for each position. A piece is at most
``longest`` characters long, hence only the last ``longest`` positions can still be continued;
as soon as their backpointer paths all run through one boundary, the ids before it are final.
They are passed on and forgotten, however long the text is.

Paths always meet where a new word begins, and between any two characters that no piece holds
side by side. The parts between are therefore searched once each and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.wordarrays import text_slices

SPACE = "▁"  # stands for a space in pieces
WORD = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
LONGEST_REMEMBERED = 64
MAX_REMEMBERED = 500_000


class Pieces:
    """The pieces of a model file, and the search for the encoding of a text."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(len(model))]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(model))]
        self.ids = {piece: i for i, piece in enumerate(pieces) if not special[i]}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.bytes = [piece.replace(SPACE, " ").encode() for piece in pieces]
        for byte, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([byte])
        self.written = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        self.reach: dict[str, int] = {}  # the longest piece with these last two characters
        for piece in sorted(self.ids, key=len):
            self.reach[piece[-2:]] = len(piece)
        self.neighbours = {a + b for piece in self.ids for a, b in zip(piece, piece[1:], strict=False)}
        self.follows: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """A short text's pieces: of all neighbours that form a piece, the best are merged first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def can_follow(self, piece: str, other: str) -> bool:
        """Whether ``other`` may come right after ``piece``: merging leaves their boundary alone."""
        known = self.follows.get((piece, other))
        if known is None:
            if len(self.follows) > 2 * MAX_REMEMBERED:
                self.follows.clear()
            known = self.follows[piece, other] = self.merged(piece + other) == [piece, other]
        return known

    def stream(self, characters: Iterable[str]) -> Iterator[bytes]:
        """Ids (little-endian 32-bit integers) of a text given in parts of any length, passed on
        as soon as they are final. Spaces are already written as ``SPACE``."""
        text, lasts = "", [""]  # lasts[i]: the last piece of the first i characters
        for part in characters:
            text += part
            self._walk(text, lasts)
            if len(lasts) > 4 * self.longest and (final := self._meeting_point(lasts)):
                yield self._ids(lasts[:final + 1])
                text, lasts = text[final:], lasts[final:]
        yield self._ids(lasts)

    def _walk(self, text: str, lasts: list[str]) -> None:
        """Find the last piece of every further beginning of ``text``."""
        ids, follows, reach = self.ids, self.follows, self.reach
        for end in range(len(lasts), len(text) + 1):
            length = reach.get(text[end - 2:end], 1) if end > 1 else 1
            for start in range(end - length if end > length else 0, end):
                last = text[start:end]
                if last in ids or start == end - 1:
                    before = lasts[start]
                    if not before:
                        break
                    fits = follows.get((before, last))
                    if fits or fits is None and self.can_follow(before, last):
                        break
            lasts.append(last)

    def _meeting_point(self, lasts: list[str]) -> int:
        """The last boundary that lies on the paths of all positions which can be continued."""
        open_ends = set(range(max(0, len(lasts) - self.longest), len(lasts)))
        while len(open_ends) > 1:
            latest = max(open_ends)
            open_ends.remove(latest)
            open_ends.add(latest - len(lasts[latest]) if latest else 0)
        return open_ends.pop()

    def _ids(self, lasts: list[str]) -> bytes:
        """Ids along the backpointers from the last position to the first."""
        found, at = [], len(lasts) - 1
        while at > 0:
            piece = lasts[at]
            found.append(self.written[piece] if piece in self.written else self._as_bytes(piece))
            at -= len(piece)
        return b"".join(reversed(found))

    def _as_bytes(self, character: str) -> bytes:
        """Ids of a character without a piece of its own."""
        return np.array([self.byte_ids[byte] for byte in character.encode()], dtype="<u4").tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word, part by part where no piece holds two of its characters side by side."""
        neighbours, begin, found = self.neighbours, 0, []
        for end in range(1, len(word) + 1):
            if end == len(word) or word[end - 1:end + 1] not in neighbours:
                part = word[begin:end]
                found.append(self.words.get(part) or self._search(part))
                begin = end
        ids = found[0] if len(found) == 1 else b"".join(found)
        if len(word) <= LONGEST_REMEMBERED:
            self.words[word] = ids
        return ids

    def _search(self, part: str) -> bytes:
        if len(self.words) > MAX_REMEMBERED:
            self.words.clear()
        ids = b"".join(self.stream(part[i:i + LONGEST_REMEMBERED] for i in range(0, len(part), LONGEST_REMEMBERED)))
        if len(part) <= LONGEST_REMEMBERED:
            self.words[part] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        if not text:
            return b""
        words, known = WORD.findall(SPACE + text.replace(" ", SPACE)), self.words.get
        return b"".join([known(word) or self._word(word) for word in words])

    def decode(self, ids: bytes) -> str:
        """The text behind ``ids``, without the space that encoding puts before it."""
        text = b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
        return text.decode(errors="replace")[1:]


@lru_cache(maxsize=1)
def load_pieces(path: str) -> Pieces:
    """One set of pieces and remembered words per Python worker, kept from task to task."""
    return Pieces(path)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit integers) of every row, from its whole text.

    NULL and empty texts have no ids. Reads ``doc_id`` and ``text``.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model_file)
        for batch in batches:
            for part in text_slices(batch):
                ids = [pieces.encode(text.as_py()) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids binary"
    )


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` behind them; NULL gives NULL. The character U+2581, by
    which pieces write a space, comes back as a space."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model_file)
        for batch in batches:
            for part in text_slices(batch, "ids"):
                texts = [pieces.decode(ids.as_py()) if ids.is_valid else None for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"]
                )

    return encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("binary")).mapInArrow(
        decode, "doc_id long, ids binary, text string"
    )
