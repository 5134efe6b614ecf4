"""Bloom filters of words by length, and the edits of words that may be in them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shoplake.llm.shingles import mixed

#: Letters that an edit can put in: what words are made of, all below 256.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)
#: Words longer than this share one filter.
LONGEST_CLASS = 64
_VALUE = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))
_BLOCK = 8  # 64-bit numbers in a block, one cache line
_CHUNK = 1 << 20  # letters looked at together


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE, np.uint64)]), dtype=np.uint64)


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places in ``words``, their letters as a matrix) for words of equal length, in bounded chunks."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        rows = max(1, _CHUNK // max(1, length))
        for part in np.split(places, range(rows, len(places), rows)):
            yield part, np.frombuffer("".join(words[i] for i in part).encode("latin-1"), np.uint8).reshape(-1, length)


def hashes(letters: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row, a polynomial in its letters, so that an edit changes it by one term."""
    return (_VALUE[letters] * _powers(letters.shape[1])[:-1]).sum(1, dtype=np.uint64)


def word_hashes(words: list[str]) -> np.ndarray:
    """What filters are made from: hashes without their lowest bit, so that signed numbers hold them."""
    found = np.zeros(len(words), np.uint64)
    for places, letters in by_length(words):
        found[places] = hashes(letters) >> np.uint64(1)
    return found


def length_class(length: int) -> int:
    return min(length, LONGEST_CLASS)


def _bits(h: np.ndarray, blocks: int, probe: int) -> tuple[np.ndarray, np.ndarray]:
    """Which number of a filter the probe looks at, and the three bits that it wants there."""
    h = mixed(h)
    place = (h >> np.uint64(32)) % np.uint64(blocks) * np.uint64(_BLOCK) + (mixed(h + np.uint64(probe + 1)) & np.uint64(_BLOCK - 1))
    wanted = mixed(h ^ np.uint64(0xABCD * (probe + 1)))
    one, low = np.uint64(1), np.uint64(63)
    return place, one << (wanted & low) | one << (wanted >> np.uint64(6) & low) | one << (wanted >> np.uint64(12) & low)


def make_filter(h: np.ndarray) -> np.ndarray:
    """A blocked Bloom filter with 16 to 32 bits for each hash; about one in a thousand others passes."""
    blocks = 1 << max(0, int(np.ceil(np.log2(max(1, len(h)) / 32))))
    found = np.zeros(blocks * _BLOCK, np.uint64)
    for probe in range(3):
        np.bitwise_or.at(found, *_bits(h, blocks, probe))
    return found


def passing(found: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Places of the hashes that may be in the filter."""
    places = np.arange(len(h))
    for probe in range(3):
        at, wanted = _bits(h[places], len(found) // _BLOCK, probe)
        places = places[found[at] & wanted == wanted]
    return places


def likely_edits(words: list[str], filters: dict[int, np.ndarray], part: int = 0, parts: int = 1) -> Iterator[tuple[int, str]]:
    """(place of a word, an edit of it that may be in the filters), each edit once.

    Edits leave out one letter, or put a larger one in the place of another. Every
    two words that differ by one letter meet so from one side. Where filters hold
    just the words whose hash leaves ``part`` when divided by ``parts``, only such
    edits are looked up.
    """

    def find(h: np.ndarray, length: int) -> np.ndarray:
        h = h >> np.uint64(1)
        mine = np.flatnonzero(h % np.uint64(parts) == np.uint64(part)) if parts > 1 else np.arange(len(h))
        known = filters.get(length_class(length))
        return mine[:0] if known is None else mine[passing(known, h[mine])]

    for places, letters in by_length(words):
        n, length = letters.shape
        power, terms = _powers(length)[:-1], _VALUE[letters]
        terms = terms * power
        before = np.cumsum(terms, 1, dtype=np.uint64)
        whole = before[:, -1:]
        # The letters after the one left out move down by one power. Of equal neighbours, only the last goes.
        last = np.concatenate([letters[:, :-1] != letters[:, 1:], np.ones((n, 1), bool)], 1)
        row, at = np.nonzero(last)
        shorter = (before - terms + (whole - before) * _INVERSE)[row, at]
        for i in find(shorter, length - 1):
            word = words[places[row[i]]]
            yield places[row[i]], word[: at[i]] + word[at[i] + 1 :]
        for letter in LETTERS:
            row, at = np.nonzero(letters < letter)
            changed = whole[row, 0] + (_VALUE[letter] - _VALUE[letters[row, at]]) * power[at]
            for i in find(changed, length):
                word = words[places[row[i]]]
                yield places[row[i]], word[: at[i]] + chr(letter) + word[at[i] + 1 :]
