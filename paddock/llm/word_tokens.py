"""Token ids of whole texts from a word-level tokenizer file, remembering words already met.

The tokenizer file splits texts at white space and never joins characters across it, so a text's
ids are its words' ids in a row. Words are therefore encoded once and looked up afterwards,
which is many times faster on a large corpus than encoding every text. Words of plain and
accented Latin letters, digits and ASCII punctuation are first cut into the tokenizer's own
pieces, which repeat far more often; all others go through the tokenizer as they are.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

PLAIN_WORD = re.compile(r"(?!.*<\|)[!-~À-ÖØ-öø-ÿ]+")
PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
MAX_REMEMBERED = 300_000


class _Pieces(dict):
    """Ids of each piece, as little-endian 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else self.bytes.pre_tokenize_str(piece)[0][0]
        ids = np.array([token.id for token in self.model.tokenize(letters)], dtype="<u4").tobytes()
        if len(self) > MAX_REMEMBERED:
            self.clear()
        self[piece] = ids
        return ids


class WordTokens(dict):
    """Ids of each word (bytes without ASCII white space), as little-endian 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = _Pieces(self.tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if PLAIN_WORD.fullmatch(text):
            ids = b"".join(map(self.pieces.__getitem__, PIECE.findall(text.lower())))
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(self) > MAX_REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One memory of words per Python worker, kept from task to task."""
    return WordTokens(path)
