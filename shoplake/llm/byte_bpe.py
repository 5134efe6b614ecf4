"""Encode texts with a byte-level BPE vocabulary, and decode the ids again.

A pattern splits a text into words. A word's bytes are merged pair by pair, always
the pair that ranks first, until no pair is in the vocabulary. Texts repeat their
words, so each task merges every distinct word once and remembers its ids.
Decoding puts the ids' byte pieces together.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplake.llm.texts import map_texts

#: How texts are split into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_WORDS, REMEMBERED_CHARS = 400_000, 64
#: Up to so many bytes, looking through all pairs for each merge is quickest.
SHORT_BYTES = 100


def read_ranks(file: str) -> dict[bytes, int]:
    """The vocabulary's byte pieces and their ranks, which are also their ids."""
    with open(file, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merge_short(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Like :func:`merge`, in steps that grow with the square of the length."""
    rank_of, none = ranks.get, 1 << 62
    parts = [word[i : i + 1] for i in range(len(word))]
    pairs = [rank_of(word[i : i + 2], none) for i in range(len(word) - 1)]
    while pairs and (best := min(pairs)) < none:
        i = pairs.index(best)
        parts[i] += parts.pop(i + 1)
        del pairs[i]
        if i:
            pairs[i - 1] = rank_of(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = rank_of(parts[i] + parts[i + 1], none)
    return [ranks[part] for part in parts]


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word. Of equal ranks the leftmost pair goes first.

    Takes n log n steps for n bytes: merged parts stay in a chain, and pairs that
    a merge made stale are passed over when they come up.
    """
    if word in ranks:
        return [ranks[word]]
    if len(word) <= SHORT_BYTES:
        return merge_short(word, ranks)
    ends = list(range(1, len(word) + 1))  # of the part that starts at each place; 0 once merged into another
    before = list(range(-1, len(word) - 1))

    def pair(start: int) -> tuple[int, int, int] | None:
        middle = ends[start]
        if middle == len(word):
            return None
        rank = ranks.get(word[start : ends[middle]])
        return None if rank is None else (rank, start, ends[middle])

    waiting = [found for start in range(len(word)) if (found := pair(start))]
    heapify(waiting)
    while waiting:
        _, start, end = heappop(waiting)
        middle = ends[start]
        if not middle or middle >= end or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if end < len(word):
            before[end] = start
        for changed in (start, before[start]):
            if changed >= 0 and (found := pair(changed)):
                heappush(waiting, found)
    ids, start = [], 0
    while start < len(word):
        ids.append(ranks[word[start : ends[start]]])
        start = ends[start]
    return ids


class ByteTokenizer:
    """Ids are little-endian unsigned 32-bit integers in one byte string."""

    def __init__(self, file: str):
        self.ranks = read_ranks(file)
        self.pieces = {rank: piece for piece, rank in self.ranks.items()}
        self._split = regex.compile(SPLIT)
        self._known: dict[str, bytes] = {}

    def _encode_word(self, word: str) -> bytes:
        ids = np.array(merge(word.encode("utf-8", "replace"), self.ranks), "<u4").tobytes()
        if len(word) <= REMEMBERED_CHARS:
            if len(self._known) >= REMEMBERED_WORDS:
                self._known.clear()
            self._known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        known = self._known.get
        return b"".join([known(word) or self._encode_word(word) for word in self._split.findall(text)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def byte_tokenizer(file: str) -> ByteTokenizer:
    """One tokenizer for each Python process; Spark uses a process for many tasks."""
    return ByteTokenizer(file)


def encode_texts(table: DataFrame, keep: list[str], file: str, text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``ids`` (little-endian unsigned 32-bit integers) of every row; a null text has none."""
    return map_texts(table, keep, text, T.StructType([T.StructField("ids", T.BinaryType())]), lambda: lambda content: (byte_tokenizer(file).encode(content),))


def round_trip_digests(table: DataFrame, keep: list[str], file: str, text: str = "text") -> DataFrame:
    """The ``keep`` columns, the number of ids, and SHA-256 of the ids and of the bytes decoded from them.

    A null text counts as empty. Repeated rows each keep their row.
    """
    schema = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())])

    def make() -> Callable[[str], tuple]:
        tokenizer = byte_tokenizer(file)

        def digest(content: str) -> tuple:
            ids = tokenizer.encode(content)
            return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(tokenizer.decode(ids)).hexdigest()

        return digest

    return map_texts(table, keep, text, schema, make)
