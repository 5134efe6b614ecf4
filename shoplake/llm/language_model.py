"""Score texts with a language model of word triples, and with plain word counts.

Both models rest on counts over the training texts, all of them. The plain one takes
words as independent. The other one predicts each word from the two before it: the
counts of triples are mixed with what pairs say, and those with the word's own count.
The more often a context occurs, the more its own counts weigh. All words, known or
not, share a probability of one in any context.

No task ever holds the whole model, which grows with the corpus. Texts are taken in
blocks. A block asks for the counts of its distinct words, pairs and triples, known by
55-bit hashes, and says how often its own training texts have them. The askings are
dealt out by hash, added up, and the sums go back to the blocks, which score their texts.
A very common word is one entry of each block, however many texts hold it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The end of a text, as a word that no text can hold. It also stands before the first word.
END = b"\n"
#: Characters of text from which on a block is full.
BLOCK_CHARS = 1 << 22
#: Hashes are dealt to at least so many groups, and to one for so many bytes of text.
LEAST_GROUPS, GROUP_BYTES = 1024, 1 << 23
#: How many occurrences of a context weigh as much as what the shorter context says.
PAIR_PRIOR, TRIPLE_PRIOR = 200.0, 20.0


def words_of(text: str) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space, then the end."""
    return [*text.encode("utf-8", "replace").lower().split(), END]


def _joined(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of contexts followed by words."""
    mixed = (context ^ (context >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + word
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


class Block:
    """The words of some texts; ``keys`` are the sorted hashes of their words, pairs and triples."""

    def __init__(self, texts: list[str]):
        words = [words_of(text) for text in texts]
        self.lengths = np.array([len(text) for text in words])
        self.starts = np.cumsum(self.lengths) - self.lengths
        ids: dict[bytes, int] = {}
        flat = np.fromiter((ids.setdefault(word, len(ids)) for text in words for word in text), np.int64, self.lengths.sum())
        hashes = np.frombuffer(b"".join(blake2b(word, digest_size=8).digest() for word in ids), "<u8")
        word = hashes[flat]
        before = np.roll(word, 1)  # the end of the text before, at a text's start
        pair = _joined(before, word)
        # The first word has no triple; its pair stands there again and is not counted twice.
        triple = _joined(np.roll(pair, 1), word)
        triple[self.starts] = pair[self.starts]
        # The lowest bit tells words from pairs and triples.
        keys = np.concatenate([word, pair, triple]) >> np.uint64(9) << np.uint64(1)
        keys[: len(word)] += np.uint64(1)
        self.keys, self.places = np.unique(keys, return_inverse=True)

    def counts(self, learn: np.ndarray) -> np.ndarray:
        """How often the texts marked in ``learn`` have each key."""
        times = np.tile(np.repeat(learn.astype(float), self.lengths), 3)
        times[2 * self.lengths.sum() + self.starts] = 0
        return np.bincount(self.places, times, len(self.keys)).astype(np.int64)

    def score(self, counts: np.ndarray, total: int, distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word: whether it is known, and its log10 probability by word counts and by the model.

        ``counts`` has the training texts' count of each key; these have ``total`` words, ``distinct`` different ones.
        """
        word, pair, triple = counts[self.places].reshape(3, -1)
        alone = (word + 1.0) / (total + distinct + 1.0)
        after_one = (pair + PAIR_PRIOR * alone) / (np.roll(word, 1) + PAIR_PRIOR)
        after_two = (triple + TRIPLE_PRIOR * after_one) / (np.roll(pair, 1) + TRIPLE_PRIOR)
        after_two[self.starts] = after_one[self.starts]
        return word > 0, np.log10(alone), np.log10(after_two)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str], list[bool]]]:
    """Rows, texts and marks of each block; the same for the same rows, however they are batched."""
    rows, texts, marks, size = [], [], [], 0
    for batch in batches:
        for row, text, mark in zip(*(column.to_pylist() for column in batch.columns)):
            rows.append(row)
            texts.append(text or "")
            marks.append(bool(mark))
            size += len(texts[-1]) + 1
            if size >= BLOCK_CHARS:
                yield rows, texts, marks
                rows, texts, marks, size = [], [], [], 0
    if rows:
        yield rows, texts, marks


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The pieces of ``values`` that begin at ``starts``, compressed; all lowest bytes stand first, so that the zeros of small numbers meet."""
    return pa.array([zlib.compress(piece.view(np.uint8).reshape(-1, 8).T.tobytes(), 1) for piece in np.split(values, starts[1:])], pa.binary())


def _unpacked(piece: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(piece), np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _steps(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sorted keys as differences, from zero at each of ``starts``."""
    steps = np.diff(keys, prepend=keys[:1])
    steps[starts] = keys[starts]
    return steps


def _add_up(asked: pa.Table) -> pa.Table:
    """Answers each block's keys with their counts over all blocks.

    The first row also has how many words, and how many different ones, the counts are of.
    """
    keys = [np.cumsum(_unpacked(piece)) for piece in asked.column("keys").to_pylist()]
    counts = np.concatenate([_unpacked(piece) for piece in asked.column("counts").to_pylist()])
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(places, counts).astype(np.int64)
    words = sums[distinct & 1 == 1]
    starts = np.cumsum([0, *map(len, keys)])[:-1]
    first = np.arange(len(keys)) == 0
    answers = {"block": asked.column("block"), "group": asked.column("group"), "counts": _packed(sums[places], starts)}
    return pa.table(answers | {"total": first * words.sum(), "distinct": first * np.count_nonzero(words)})


def score_texts(table: DataFrame, keep: list[str], learn: Column, text: str = "text") -> DataFrame:
    """The ``keep`` columns of every row and its text's scores, learned from the rows that ``learn`` marks.

    ``n_tokens`` and ``n_known`` count the words and the end, all of them and those
    that the training texts have; ``train_tokens`` counts these in all training
    texts. ``base_score`` and ``score`` are log10 probabilities of the whole text
    by word counts alone and by the model. A null text counts as empty. Repeated
    rows each keep their row. The table must give the same rows in the same
    partitions whenever it is read, as files do.
    """
    size = table.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    groups = max(LEAST_GROUPS, size // GROUP_BYTES)
    rows = table.select(F.monotonically_increasing_id().alias("row"), table[text].alias("text"), learn.alias("learn"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, marks in _blocks(batches):
            block = Block(texts)
            group, starts = np.unique((block.keys >> np.uint64(24)) * np.uint64(groups) >> np.uint64(32), return_index=True)
            columns = [pa.array(np.full(len(group), ids[0])), pa.array(group.astype(np.int64)), _packed(_steps(block.keys, starts), starts), _packed(block.counts(np.array(marks)), starts)]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "group", "keys", "counts"])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, _ in _blocks(batches):
            # No word holds a line end: it can part the texts.
            words = END.join(b" ".join(words_of(text)[:-1]) for text in texts)
            yield pa.RecordBatch.from_pydict({"block": pa.array(ids[:1], pa.int64()), "rows": pa.array([ids], pa.list_(pa.int64())), "words": pa.array([zlib.compress(words, 1)], pa.binary())})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(zlib.decompress(texts.column("words")[0].as_py()).decode().split("\n"))
        counts = np.concatenate([_unpacked(piece) for piece in answers.sort_by("group").column("counts").to_pylist()])
        if len(counts) != len(block.keys):
            raise ValueError("the table gave other rows when it was read again")
        total, distinct = texts.column("total")[0].as_py(), texts.column("distinct")[0].as_py()
        known, alone, modelled = (np.add.reduceat(x, block.starts) for x in (z.astype(float) for z in block.score(counts, total, distinct)))
        return pa.table({"row": pa.array(texts.column("rows")[0].as_py(), pa.int64()), "n_tokens": pa.array(block.lengths, pa.int64()), "n_known": pa.array(known.astype(np.int64)), "train_tokens": pa.array(np.full(len(known), total)), "base_score": alone, "score": modelled})

    asked = rows.mapInArrow(ask, "block long, group long, keys binary, counts binary")
    answers = asked.groupBy("group").applyInArrow(_add_up, "block long, group long, counts binary, total long, distinct long")
    # Both uses of the answers read the same shuffled questions.
    known = answers.agg(F.struct(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("total", "distinct")]).alias("known")).scalar()
    labelled = rows.mapInArrow(label, "block long, rows array<long>, words binary").withColumn("known", known).select("block", "rows", "words", "known.*")
    answers = answers.select("block", "group", "counts")
    scored = labelled.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, "row long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    kept = table.select(F.monotonically_increasing_id().alias("row"), *keep)
    return kept.join(scored, "row").select(*keep, "n_tokens", "n_known", "train_tokens", "base_score", "score")
