"""Token ids of whole texts, with the ids of each distinct word encoded once per task."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Texts of these characters need none of the tokenizer's normalisation but lower case: printable
# ASCII and Latin letters. An apostrophe may start a part of its own, "<" a special token.
PLAIN = re.compile("[ -&(-;=-~À-ÖØ-öø-įı-ɏ]*")
# What the tokenizer splits such texts into before it looks for tokens.
PARTS = re.compile("[a-zß-öø-ɏ]+|[0-9]|[^a-z0-9ß-öø-ɏ]+")
# The vocabulary writes bytes as characters: printable ones as themselves, the others from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_CHARACTERS = {b: chr(b if b in _PRINTABLE else 256 + _OTHERS.index(b)) for b in range(256)}


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class WordEncoder(dict):
    """Encode texts with a tokenizer that never joins characters across white space.

    Such a tokenizer gives a text the ids of its space-separated pieces one after
    the other, so each distinct piece is encoded once and its ids are kept as
    little-endian unsigned 32-bit integers. The memory for kept pieces is
    bounded: when ``limit`` is reached, the encoder starts afresh.
    """

    def __init__(self, path: str, limit: int = 500_000, longest: int = 64):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.limit, self.longest = limit, longest

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode_piece(piece)
        if len(piece) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = ids
        return ids

    def _encode_piece(self, piece: str) -> bytes:
        if not PLAIN.fullmatch(piece):
            return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        parts = PARTS.findall(piece.lower())
        if parts != [piece]:
            return b"".join(map(self.__getitem__, parts))
        written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return np.array([token.id for token in self.model.tokenize(written)], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def kept_encoder(path: str) -> WordEncoder:
    """The encoder of this process, so that a task finds the words that earlier tasks encoded."""
    return WordEncoder(path)
