"""Group the spelling variants of a corpus's words.

Words that differ by one letter are found without comparing all words: every edit
of a word is looked up in Bloom filters of the whole vocabulary, and only the few
that may exist are joined with it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import word_filters
from shoplake.llm.storage import stored

#: Words whose filters are sent to all tasks at once: 32 to 64 MB.
FILTER_WORDS = 1 << 24
#: Words whose edits one task looks up.
PROBED_WORDS = 20_000
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 200_000


def count_words(table: DataFrame, text: str, least_length: int) -> DataFrame:
    """(word, n): how often each word of at least ``least_length`` letters occurs in all texts.

    Words are whole runs of the letters A to Z and those of Latin-1, U+00C0 to
    U+00FF. Only A to Z are lower-cased. Null texts have no words.
    """
    find = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}").findall

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    # Lower-casing bytes leaves letters beyond ASCII alone.
                    counts.update(find(value.as_buffer().to_pybytes().lower().decode("utf-8")))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return table.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n), both ways, for all ``words`` (word, n) that differ by one letter.

    One letter is left out, put in or replaced. ``words`` must be distinct; a word
    has few near ones, so no key of the joins is frequent.
    """
    n = words.count()
    parts = -(-n // FILTER_WORDS)
    hashed = stored(words.select("word").mapInArrow(_hashed, "length int, hash long")) if parts else None
    session, found, spread = words.sparkSession, [], words.repartition(1 + n // PROBED_WORDS)
    for part in range(parts):
        mine = hashed.where(F.pmod("hash", F.lit(parts)) == part) if parts > 1 else hashed
        # One filter for each length, over FILTER_WORDS words in all.
        filters = {r.length: np.frombuffer(r.filter, np.uint64) for r in mine.groupBy("length").applyInArrow(_filter, "length int, filter binary").collect()}
        found.append(spread.mapInArrow(_probe(session.sparkContext.broadcast(filters), part, parts), "word string, n long, near string"))
    if not found:
        return session.createDataFrame([], "word string, n long, near string, near_n long")
    edits = found[0]
    for more in found[1:]:
        edits = edits.unionByName(more)
    pairs = stored(edits.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n"))
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column(0).to_pylist()
        lengths = pa.array([word_filters.length_class(len(w)) for w in words], pa.int32())
        yield pa.RecordBatch.from_arrays([lengths, pa.array(word_filters.word_hashes(words).astype(np.int64))], names=["length", "hash"])


def _filter(group: pa.Table) -> pa.Table:
    found = word_filters.make_filter(group["hash"].to_numpy().astype(np.uint64))
    return pa.table({"length": group["length"][:1], "filter": pa.array([found.tobytes()], pa.binary())})


def _probe(filters, part: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits = list(word_filters.likely_edits(batch.column("word").to_pylist(), filters.value, part, parts))
            rows = batch.take(pa.array([place for place, _ in edits], pa.int64()))
            yield pa.RecordBatch.from_arrays([rows.column("word"), rows.column("n"), pa.array([e for _, e in edits], pa.string())], names=["word", "n", "near"])

    return run


def group_spelling_variants(table: DataFrame, text: str, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of the texts.

    Words are those of :func:`count_words` that occur ``least_count`` times or more.
    A word's form is the most frequent one of its near words (ties: the first in
    code-point order), if that occurs ``ratio`` times as often at least. ``root`` is
    where forms lead in the end: the word itself if it has none. ``n_near`` counts
    near words, ``form_n`` is null without a form. Repeated rows count each; without
    words the result is empty.
    """
    words = stored(count_words(table, text, least_length).where(F.col("n") >= least_count))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    found = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best")
    has_form = -F.col("best.minus_n") >= ratio * F.col("n")
    found = stored(found.select("word", F.when(has_form, F.col("best.near")).alias("form"), "n", "n_near", F.when(has_form, -F.col("best.minus_n")).alias("form_n")))
    roots = _last_forms(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(steps: DataFrame) -> DataFrame:
    """Follow each word's forms to the last one. Every join doubles how far a row has come."""
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.drop("moved")
        steps = steps.drop("moved")
