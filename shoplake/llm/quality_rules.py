"""Judge texts by rules, cheapest rejection first.

A text is kept if it passes every rule, so the order of the rules never changes
a verdict, only its price. The order is planned on a sample: each rule's time and
rejections are measured, and rules run by rejections per second. A text leaves the
cascade at the first rule that it fails.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.texts import filter_texts, map_texts

#: About how many texts costs and rejections are measured on.
SAMPLE_ROWS = 2000
#: Words among which distinct ones are counted.
DISTINCT_WINDOW = 2000


class Measures:
    """Counts over one text, each made when first asked for.

    Words are what spaces, tabs and line ends (the six ASCII ones) separate.
    """

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, " \t\n\v\f\r"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, "#*$%&|<>"))

    @cached_property
    def n_lines(self) -> int:
        return sum(bool(line.strip(" \t\n\v\f\r")) for line in self.text.split("\n"))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = self.text.split("\n")
        if len(set(lines)) == len(lines):
            return 0
        return sum(n - 1 for line, n in Counter(lines).items() if n > 1 and line.strip(" \t\n\v\f\r"))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows of three words that occur twice or more."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        counts, covered, total = Counter(windows), 0, 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                total += i + 3 - max(covered, i)
                covered = i + 3
        return total

    @cached_property
    def lacks_variety(self) -> bool:
        """Whether fewer than one word in 20 is the first of its kind in its window.

        Windows follow each other. What comes after the last full one counts only in
        texts shorter than a window, so that more of the same never makes up for it.
        """
        size = DISTINCT_WINDOW
        counted = self.n_words // size * size or self.n_words
        return 20 * sum(len(set(self.words[i : min(i + size, counted)])) for i in range(0, counted, size)) < counted


#: name: whether a text fails. The first two are the base rules.
RULES: dict[str, Callable[[Measures], bool]] = {
    "few_words": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "word_length": lambda m: not 2 * m.n_words <= m.word_chars <= 20 * m.n_words,
    "repeated_lines": lambda m: m.n_lines >= 6 and 2 * m.n_dup_lines > m.n_lines,
    "few_distinct_words": lambda m: m.lacks_variety,
    "shouting": lambda m: 2 * m.text.count("!!") > m.n_words,
}
BASE_RULES = ("few_words", "repeated_phrases")


def plan_cascade(table: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The names of all rules in the order in which they reject most a second.

    Measured where the texts are, on about ``sample_rows`` of them spread over the
    table; only the rules' totals come back. Without rows the order is the one of ``RULES``.
    """
    names = list(RULES)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = Counter(), Counter()
        for batch in batches:
            for content in batch.column(0).to_pylist():
                for name in names:
                    fresh, start = Measures(content or ""), time.perf_counter()
                    rejected[name] += RULES[name](fresh)
                    seconds[name] += time.perf_counter() - start
        yield pa.RecordBatch.from_pydict({"rule": names, "seconds": [float(seconds[n]) for n in names], "rejected": [rejected[n] for n in names]})

    part = min(1.0, sample_rows / max(1, table.count()))
    rows = table.select(table[text].alias("text"), F.xxhash64(F.monotonically_increasing_id()).alias("draw"))
    sample = rows.where(F.col("draw") <= min(2**63 - 1, int((2 * part - 1) * 2**63))).select("text")
    totals = sample.mapInArrow(measure, "rule string, seconds double, rejected long").groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))
    gains = {row.rule: row.rejected / (row.seconds or 1.0) for row in totals.collect()}
    return sorted(names, key=lambda name: -gains.get(name, 0.0))


def first_failed(measures: Measures, order: list[str]) -> str | None:
    return next((name for name in order if RULES[name](measures)), None)


def judge_texts(table: DataFrame, keep: list[str], text: str = "text", order: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns, the counts and the verdict of every row.

    A null text counts as empty and is rejected, as are all texts under 50 words.
    """
    order = order or plan_cascade(table, text)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = T.StructType(
        [T.StructField(c, T.LongType()) for c in counts] + [T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())]
    )

    def make() -> Callable[[str], tuple]:
        def judge(content: str) -> tuple:
            m = Measures(content)
            kept = first_failed(m, order) is None
            return (*(getattr(m, c) for c in counts), any(RULES[r](m) for r in BASE_RULES), kept)

        return judge

    return map_texts(table, keep, text, schema, make)


def keep_good_texts(table: DataFrame, text: str = "text", order: list[str] | None = None) -> DataFrame:
    """The rows whose text passes all rules, with all their columns."""
    order = order or plan_cascade(table, text)
    return filter_texts(table, text, lambda: lambda content: first_failed(Measures(content), order) is None)
