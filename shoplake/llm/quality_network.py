"""Score texts for quality with a small convolutional network over their bytes.

Learned filters slide over all bytes of a text. Their answers are averaged over
overlapping chunks, a hidden layer judges each chunk, the strongest answer of
each hidden unit over all chunks is kept, and these are combined into one
probability. The network is plain numpy: it is trained on a bounded sample of
labelled texts and then scores every text of a table inside Spark's tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.texts import filter_texts, map_texts

WIDTH, FILTERS, HIDDEN = 4, 12, 12
#: A chunk is two neighbouring steps, so that each step lies in two chunks.
STEP = 256
#: Bytes that are filtered at a time when scoring.
BLOCK = 128 * STEP
#: The training sample: at most so many texts of each label, and of those at most so long ones.
SAMPLE_PER_LABEL, SAMPLE_CHARS = 600, 8_000
#: Small samples are gone through more often, until so many texts were learned from.
LEARNED_TEXTS, BATCH, RATE = 4800, 8, 0.02

Network = dict[str, np.ndarray]


def new_network(seed: int = 0) -> Network:
    draw = np.random.default_rng(seed).normal
    return {
        "filters": draw(0, 0.5, (WIDTH, 256, FILTERS)).astype(np.float32),
        "filter_bias": np.zeros(FILTERS, np.float32),
        "hidden": draw(0, 0.7, (FILTERS, HIDDEN)).astype(np.float32),
        "hidden_bias": np.full(HIDDEN, 0.1, np.float32),
        "out": draw(0, 0.3, HIDDEN).astype(np.float32),
        "out_bias": np.zeros(1, np.float32),
    }


def _bytes(text: str) -> np.ndarray:
    """The UTF-8 bytes, then zeros to a whole number of steps, then what the last window needs."""
    raw = text.encode("utf-8", "replace")
    steps = max(2, -(-len(raw) // STEP))
    return np.frombuffer(raw.ljust(steps * STEP + WIDTH - 1, b"\0"), np.uint8)


def _chunks(step_means: np.ndarray) -> np.ndarray:
    return (step_means[1:] + step_means[:-1]) / 2


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def _gradient(network: Network, text: str, label: int, total: Network) -> None:
    """Add the gradient of the log loss of one text to ``total``."""
    x = _bytes(text)
    n = len(x) - WIDTH + 1
    filtered = network["filter_bias"] + sum(network["filters"][o][x[o : o + n]] for o in range(WIDTH))
    active = np.maximum(filtered, 0)
    means = _chunks(active.reshape(-1, STEP, FILTERS).mean(axis=1))
    judged = means @ network["hidden"] + network["hidden_bias"]
    best = judged.argmax(axis=0)
    pooled = np.maximum(judged[best, np.arange(HIDDEN)], 0)
    error = _sigmoid(pooled @ network["out"] + network["out_bias"][0]) - label
    total["out"] += error * pooled
    total["out_bias"] += error
    hidden = error * network["out"] * (pooled > 0)
    total["hidden_bias"] += hidden
    total["hidden"] += means[best].T * hidden
    into_chunks = np.zeros_like(means)
    np.add.at(into_chunks, best, (network["hidden"] * hidden).T / (2 * STEP))
    into_steps = np.zeros((len(means) + 1, FILTERS), np.float32)
    into_steps[1:] += into_chunks
    into_steps[:-1] += into_chunks
    steps = np.flatnonzero(into_steps.any(axis=1))
    into = (active.reshape(-1, STEP, FILTERS)[steps] > 0) * into_steps[steps, None]
    total["filter_bias"] += into.sum(axis=(0, 1))
    rows = steps[:, None] * STEP + np.arange(STEP)
    for o in range(WIDTH):
        cells = x[rows + o].astype(np.int32)[..., None] * FILTERS + np.arange(FILTERS, dtype=np.int32)
        total["filters"][o] += np.bincount(cells.ravel(), into.ravel(), 256 * FILTERS).reshape(256, FILTERS)


def train(texts: list[str], labels: list[int], seed: int = 0) -> Network:
    """Fit a network with Adam; texts of the rarer label are drawn as often as the others."""
    network, rng = new_network(seed), np.random.default_rng(seed)
    by_label = [[i for i, y in enumerate(labels) if y == k] for k in (0, 1)]
    if not all(by_label):
        network["out"][:] = 0
        network["out_bias"][:] = 4.0 if by_label[1] or not texts else -4.0
        return network
    size = max(map(len, by_label))
    mean = {k: np.zeros_like(v) for k, v in network.items()}
    square = {k: np.zeros_like(v) for k, v in network.items()}
    step, epochs = 0, -(-LEARNED_TEXTS // (2 * size))
    for epoch in range(epochs):
        rows = rng.permutation(np.concatenate([np.resize(rng.permutation(k), size) for k in by_label]))
        for start in range(0, len(rows), BATCH):
            total = {k: np.zeros_like(v) for k, v in network.items()}
            for i in rows[start : start + BATCH]:
                _gradient(network, texts[i], labels[i], total)
            step += 1
            rate = RATE * (1 - epoch / epochs)
            for k, weights in network.items():
                mean[k] += 0.1 * (total[k] / BATCH - mean[k])
                square[k] += 0.01 * ((total[k] / BATCH) ** 2 - square[k])
                weights -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return network


def scorer(network: Network) -> Callable[[str], float]:
    """A function that gives a whole text's probability of label 1.

    Filters are applied two bytes at a time from a table of all byte pairs.
    """
    filters = network["filters"]
    pairs = [(filters[o][:, None, :] + filters[o + 1][None, :, :]).reshape(65536, FILTERS) for o in range(0, WIDTH, 2)]
    pairs[0] = pairs[0] + network["filter_bias"]

    def score(text: str) -> float:
        x = _bytes(text)
        n = len(x) - WIDTH + 1
        index = x[:-1].astype(np.uint16) << 8 | x[1:]
        means = []
        for start in range(0, n, BLOCK):
            end = min(n, start + BLOCK)
            active = pairs[0].take(index[start:end], axis=0)
            for k, table in enumerate(pairs[1:], 1):
                active += table.take(index[start + 2 * k : end + 2 * k], axis=0)
            np.maximum(active, 0, out=active)
            means.append(active.reshape(-1, STEP, FILTERS).mean(axis=1))
        judged = _chunks(np.concatenate(means)) @ network["hidden"] + network["hidden_bias"]
        return _sigmoid(np.maximum(judged.max(axis=0), 0) @ network["out"] + network["out_bias"][0])

    return score


def fit_quality(table: DataFrame, labels: DataFrame, key: str, label: str, text: str = "text") -> Network:
    """Train on a bounded sample of the rows that ``labels`` (``key``, ``label``) marks 0 or 1.

    A hash of the key picks ``4 * SAMPLE_PER_LABEL`` rows of each label, which are
    few enough to be sent to all tasks. Of their texts, at most
    ``SAMPLE_PER_LABEL`` of each label with at most ``SAMPLE_CHARS`` characters
    are learned. Null texts are left out. Without texts of both labels every
    text gets the same score.
    """
    sample = []
    for k in (0, 1):
        marked = labels.where(F.col(label) == k).select(F.col(key).alias("__key")).distinct()
        marked = marked.orderBy(F.xxhash64("__key"), "__key").limit(4 * SAMPLE_PER_LABEL)
        texts = table.select(F.col(key).alias("__key"), F.col(text).alias("text")).where(F.length("text") <= SAMPLE_CHARS)
        found = texts.join(F.broadcast(marked), "__key").orderBy(F.xxhash64("__key"), "text").limit(SAMPLE_PER_LABEL)
        sample += [(row.text, k) for row in found.collect()]
    return train([content for content, _ in sample], [k for _, k in sample])


def score_texts(table: DataFrame, keep: list[str], network: Network, text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``score`` (0 to 1) of every row; a null text counts as empty."""

    def make() -> Callable[[str], tuple]:
        score = scorer(network)
        return lambda content: (score(content),)

    return map_texts(table, keep, text, T.StructType([T.StructField("score", T.DoubleType())]), make)


def keep_likely_good(table: DataFrame, network: Network, least: float, text: str = "text") -> DataFrame:
    """The rows whose text scores at least ``least``, with all their columns."""

    def make() -> Callable[[str], bool]:
        score = scorer(network)
        return lambda content: score(content) >= least

    return filter_texts(table, text, make)
