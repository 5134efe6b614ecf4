"""Token ids of whole texts from a word-based BPE tokenizer, with each word encoded once."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

#: Words and word pieces that are remembered; the memory is emptied when it is full.
REMEMBERED = 300_000

_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_PLAIN = re.compile(r"[!-~¡-ÿ]+")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1
    characters stand for themselves, all others for letters from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class WordTokenizer:
    """Encodes texts whose tokens never cross white space, for a lower-casing BPE.

    Gives the ids that the tokenizer file gives, as little-endian unsigned 32-bit
    integers. Words in plain Latin-1 letters go straight to the vocabulary's
    merges; all others pass through the whole tokenizer.
    """

    def __init__(self, file: str):
        self._tokenizer = Tokenizer.from_file(file)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self._words: dict[bytes, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        ids = self._pieces.get(piece)
        if ids is None:
            if len(self._pieces) >= REMEMBERED:
                self._pieces.clear()
            tokens = self._model.tokenize(piece.encode().decode("latin-1").translate(self._letters))
            ids = self._pieces[piece] = np.array([t.id for t in tokens], "<u4").tobytes()
        return ids

    def _word(self, word: bytes) -> bytes:
        if len(self._words) >= REMEMBERED:
            self._words.clear()
        text = word.decode()
        if _PLAIN.fullmatch(text):
            ids = b"".join(map(self._piece, _PIECES.findall(text.lower())))
        else:
            ids = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= 64:
            self._words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        known, parts = self._words, []
        for word in text.encode("utf-8", "replace").split():
            ids = known.get(word)
            parts.append(self._word(word) if ids is None else ids)
        return b"".join(parts)


@lru_cache(maxsize=2)
def word_tokenizer(file: str) -> WordTokenizer:
    """One tokenizer for each Python process; Spark uses a process for many tasks."""
    return WordTokenizer(file)
