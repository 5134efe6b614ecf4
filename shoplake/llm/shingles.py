"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

WORDS = 5

_draw = np.random.default_rng(20).integers
_BYTE = _draw(0, 2**64, 256, np.uint64)
_PLACE = _draw(0, 2**63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64), dtype=np.uint64) * np.uint64(pow(base, -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class ShingleSets:
    """Makes the set of a text: its distinct runs of five words, lower-cased in A-Z.

    Words are what the six ASCII white space characters separate. A text with
    fewer than five words has its whole word sequence as one shingle, one without
    words has none.
    """

    def __init__(self) -> None:
        self._up = _powers(_BASE, 1 << 15)
        self._down = _powers(_BASE_INVERSE, 1 << 15)

    def __call__(self, text: str) -> np.ndarray:
        raw = np.frombuffer(b" " + text.encode("utf-8", "replace").lower() + b" ", np.uint8)
        edges = np.flatnonzero(np.diff(_SPACE[raw])) + 1
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.empty(0, np.uint64)
        if len(raw) > len(self._up):
            self._up, self._down = _powers(_BASE, 2 * len(raw)), _powers(_BASE_INVERSE, 2 * len(raw))
        # Each word's hash is a polynomial in its bytes, read off running sums over the text.
        sums = np.cumsum(_BYTE[raw] * self._up[: len(raw)], dtype=np.uint64)
        words = mixed((sums[ends - 1] - sums[starts - 1]) * self._down[starts] + (ends - starts).astype(np.uint64))
        n = min(len(words), WORDS)
        runs = np.full(len(words) - n + 1, n, np.uint64)
        for k in range(n):
            runs += words[k : len(words) - n + 1 + k] * _PLACE[k]
        return np.unique(mixed(runs))
