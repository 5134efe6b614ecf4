"""Similar sets of shingles always share a key, whatever their sizes."""

import numpy as np
import pytest

from shoplake.llm.shingle_join import agreement_keys, least_overlap


def similar_pair(rng: np.random.Generator, size: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A random set and one that is just similar enough, part of the change taken away and part added."""
    first = np.unique(rng.integers(0, 2**64, size, np.uint64))
    removed = rng.integers(0, size - least_overlap(size, percent) + 1)
    kept = size - removed
    added = kept * 100 // percent - size
    second = np.concatenate([rng.permutation(first)[:kept], rng.integers(0, 2**64, added, np.uint64)])
    return first, np.unique(second)


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_similar_sets_share_a_key(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 60)] * 20 + [100, 317, 1000, 5000] * 10:
        first, second = similar_pair(rng, size, percent)
        shared = len(np.intersect1d(first, second))
        assert 100 * shared >= percent * (len(first) + len(second) - shared)
        assert len(np.intersect1d(agreement_keys(first, percent), agreement_keys(second, percent)))


def test_a_quoted_passage_seldom_gives_a_common_key():
    rng = np.random.default_rng(0)
    passage = rng.integers(0, 2**64, 46, np.uint64)
    keys = [agreement_keys(np.unique(np.append(passage, rng.integers(0, 2**64, 3000, np.uint64))), 80) for _ in range(40)]
    meeting = sum(bool(len(np.intersect1d(a, b))) for i, a in enumerate(keys) for b in keys[:i])
    assert meeting < 0.1 * 40 * 39 / 2
