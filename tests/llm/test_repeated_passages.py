"""Removal of repeated passages against brute force."""

from __future__ import annotations

import random

import numpy as np
from shoplake.llm.fm_index import WordIndex


def brute(texts):
    """(n_words, text without repeats) of each text, by a table of all windows."""
    seen, found = set(), []
    for text in texts:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        found.append((len(words), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return found


def made_up_texts(seed, n):
    """Texts made up of random words, passages that many share, and parts that repeat inside a text."""
    draw = random.Random(seed)
    some = lambda k: [draw.choice("abcdefgh") + str(draw.randint(0, 40)) for _ in range(k)]
    passages = [some(draw.choice([15, 19, 20, 21, 40, 90])) for _ in range(8)]
    texts = []
    for _ in range(n):
        words = some(draw.randint(0, 60))
        for _ in range(draw.randint(0, 3)):
            passage = draw.choice(passages)
            cut = draw.randint(0, 5)
            words += passage[cut:] + some(draw.choice([0, 1, 30]))
        texts.append(draw.choice([" ", "\n", " \t "]).join(words))
    return texts + texts[:5]


def test_index_equals_brute_force():
    draw = np.random.default_rng(0)
    for _ in range(20):
        index = WordIndex([draw.integers(1, 4, draw.integers(1, 12)) for _ in range(draw.integers(1, 9))])
        text = "".join(map(str, index.text))
        ends = np.flatnonzero(index.text)
        for end, length, first in zip(ends, *index.repeats(ends, 3)):
            runs = [text[end - k + 1 : end + 1] for k in range(1, 4) if end >= k - 1]
            known = [r for r in runs if "0" not in r and text.find(r, text.find(r) + 1) >= 0]
            assert length == len(known)
            assert first == (text.find(known[-1]) if length == 3 else -1)
