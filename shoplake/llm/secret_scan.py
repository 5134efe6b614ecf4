"""Find secrets in texts: key patterns, and guess costs of values named as credentials.

Assignments to credential names, cloud access keys and long hexadecimal runs are
found by pattern. Places that speak of a credential ("login is ...",
"passphrase: ...") hold prose as often as secrets. Their values, and whole values
of which a pattern takes a part at most ("password: a#b..."), are judged by how
many guesses an attacker would need: the cheapest way to split the value into
common words, dates, repeats, keyboard walks and single characters to be tried
one by one. Only values that cost many guesses count as secrets.

Which words are common is read off the corpus itself, from its text outside such
values: "login: documentation" is no secret where people write of documentation.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.spans import SPANS
from shoplake.llm.storage import as_parquet
from shoplake.llm.texts import map_texts, rewrite_texts

#: In the order in which spans that start together are reported.
KINDS = ["assign", "access", "hex", "credential"]
#: log10 of the guesses from which on a value in credential context is a secret.
LEAST_COST = 7.0
REDACTED = "[REDACTED]"

# Names are looked for backwards from each separator, which is rarer than letters.
_SEPARATOR = re.compile(r"[:=]|(?<=\x20)is(?=\x20)")
_NAME = re.compile(r"(?:password|passwd|secret|token|api_?key)\Z", re.I | re.A)
_ASSIGNED = re.compile(r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_CONTEXT = re.compile(
    r"\b(?:pwd|passphrase|passcode|pass|pin|login|credentials?|bearer|auth|private[_ -]?key|passwort|kennwort|contraseña|mot de passe)\Z",
    re.I,
)
_VALUE = re.compile(r"""\x20{0,3}["']?([^\s"',;<>|]{6,})""")
#: What follows "is" in prose: letters alone, written as words are.
_WORD = re.compile(r"""[("'“‘]*[^\W\d_]?(?:[^\W\d_A-Z]|['’-])*[)"'”’.:!?…]*""")
_LONGEST_NAME = 16

#: Words that people build passwords from, most common first.
COMMON_WORDS = """password qwerty admin welcome login letmein monkey dragon master hello freedom whatever
football baseball princess sunshine shadow superman batman trustno iloveyou secret summer winter spring autumn
love test guest root user default changeme access pass word computer internet server system network company office
house family mother father flower orange banana cookie chocolate coffee tiger eagle falcon purple yellow silver golden
diamond pepper ginger hunter killer ranger soccer hockey london paris berlin madrid america required optional invalid
forgotten missing reset unknown example sample none null true false the and with from this that your""".split()
KEYBOARD_ROWS = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm"]

#: The corpus's most frequent words that an attacker is taken to try; all texts are counted.
FREQUENT_WORDS = 50_000
#: Different words that a task counts before it passes them on.
_COUNTED_WORDS = 200_000
_LETTERS = re.compile(r"[^\W\d_]{3,24}")


def word_costs(frequent: Iterable[str] = ()) -> dict[str, float]:
    """log10 of the guesses that a word needs: common passwords first, then ``frequent`` words in their order."""
    return {word: log10(rank + 2) for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *frequent]))}


_WORD_COST = word_costs()
_LEET = str.maketrans("013457@$!", "oieastasi")
_NEXT_KEYS = {a + b for row in KEYBOARD_ROWS for x in (row, row[::-1]) for a, b in zip(x, x[1:])}
_DATE = re.compile(r"(?:(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d|(?:19|20)\d\d)")
_DATE_COST, _YEAR_COST, _WALK_COST = log10(365 * 120), log10(120), log10(40)
#: A piece more doubles the ways in which an attacker can put pieces together.
_PIECE_COST = log10(2)


def _char_cost(c: str) -> float:
    return log10(10 if c.isdigit() else 26 if c.isalpha() and c.isascii() else 33 if c.isascii() else 100)


def _run_ends(value: str, goes_on: Callable[[int], bool]) -> list[int]:
    """For each position, where the run that goes on from it ends."""
    ends = [len(value)] * len(value)
    for i in range(len(value) - 2, -1, -1):
        ends[i] = ends[i + 1] if goes_on(i) else i + 1
    return ends


def guess_cost(value: str, words: dict[str, float] = _WORD_COST) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` needs; ``words`` has those of words.

    Time grows in proportion to the length: words and dates are short, and of a
    repeat or a keyboard walk only the whole rest of the run is taken.
    """
    lower = value.lower()
    plain = lower.translate(_LEET) if len(lower) == len(value) else value
    lower = lower if len(lower) == len(value) else value
    repeats = _run_ends(value, lambda i: value[i] == value[i + 1])
    walks = _run_ends(lower, lambda i: lower[i : i + 2] in _NEXT_KEYS)
    cost = [0.0] + [float("inf")] * len(value)

    def reach(end: int, guesses: float) -> None:
        if guesses < cost[end]:
            cost[end] = guesses

    for i in range(len(value)):
        so_far = cost[i]
        reach(i + 1, so_far + _char_cost(value[i]))
        for j in range(i + 3, min(len(value), i + 24) + 1):
            for form, extra in ((lower[i:j], 0.0), (plain[i:j], _PIECE_COST)):
                if form in words:
                    cased = 0.0 if value[i:j].islower() else _PIECE_COST
                    reach(j, so_far + words[form] + extra + cased + _PIECE_COST)
        if date := _DATE.match(value, i):
            reach(date.end(), so_far + (_YEAR_COST if len(date[0]) == 4 else _DATE_COST) + _PIECE_COST)
        if repeats[i] >= i + 3:
            reach(repeats[i], so_far + _char_cost(value[i]) + log10(repeats[i] - i) + _PIECE_COST)
        if walks[i] >= i + 3:
            reach(walks[i], so_far + _WALK_COST + log10(walks[i] - i) + _PIECE_COST)
    return cost[-1]


def judge(least_cost: float = LEAST_COST, words: dict[str, float] = _WORD_COST) -> Callable[[str], bool]:
    """Tells whether a value costs enough guesses to be a secret, and remembers its answers."""
    return lru_cache(maxsize=10_000)(lambda value: guess_cost(value, words) >= least_cost)


_is_secret = judge()


def secret_spans(text: str, is_secret: Callable[[str], bool] = _is_secret) -> list[tuple[str, int, int, float, bool]]:
    """(kind, start, end, score, strict) of all secrets, by start, then kind.

    A credential span covers the value alone, the others their whole match. It
    gives way to a strict span that covers all of it. An empty text has none.
    """
    spans: list[tuple[str, int, int, float, bool]] = []
    others: list[tuple[int, int]] = []
    done = 0
    for separator in _SEPARATOR.finditer(text):
        at = separator.start()
        end = at
        while end > done and text[end - 1] == " ":
            end -= 1
        end -= text[end - 1 : end] in ("'", '"')
        name = _NAME.search(text, max(done, end - _LONGEST_NAME), end)
        in_prose = separator[0] == "is"
        if (name or at >= done and _CONTEXT.search(text, max(0, end - _LONGEST_NAME), end)) and (value := _VALUE.match(text, separator.end())):
            if not (in_prose and _WORD.fullmatch(value[1])):
                others.append(value.span(1))
        if name and not in_prose and (value := _ASSIGNED.match(text, at + 1)):
            done = value.end()
            if len(value[1]) >= 6:
                spans.append(("assign", name.start(), done, 1.0, True))
    spans += [("access", *m.span(), 1.0, True) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span(), 1.0, True) for m in _HEX.finditer(text)]
    strict, done = list(spans), 0
    for start, end in others:
        if start >= done and not any(s <= start and end <= e for _, s, e, _, _ in strict) and is_secret(text[start:end]):
            spans.append(("credential", start, end, 1.0, False))
            done = end
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, is_secret: Callable[[str], bool] = _is_secret, mark: str = REDACTED) -> str:
    """The text with every secret replaced by a fixed mark."""
    parts, done = [], 0
    for _, start, end, _, _ in secret_spans(text, is_secret):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def frequent_words(table: DataFrame, text: str = "text") -> list[str]:
    """The most frequent words of all texts, lower-cased, most frequent first: ``FREQUENT_WORDS`` at most.

    Words of about equal frequency come in together or not at all. Values named as
    credentials don't count, however often their texts are copied.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                counts.update(_LETTERS.findall(redact(value.as_py() or "", lambda _: True, " ").lower()))
                if len(counts) > _COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    counted = table.select(table[text]).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    totals = as_parquet(counted.withColumn("level", F.floor(4 * F.log2("n"))))
    # A few hundred levels tell which words to fetch, so that only these reach the driver.
    words, lowest = 0, None
    for row in sorted(totals.groupBy("level").agg(F.count("*").alias("words")).collect(), reverse=True):
        words += row.words
        if words > FREQUENT_WORDS:
            break
        lowest = row.level
    if lowest is None:
        return []
    return [row.word for row in sorted(totals.where(F.col("level") >= lowest).collect(), key=lambda row: (-row.n, row.word))]


def find_secrets(table: DataFrame, keep: list[str], text: str = "text", least_cost: float = LEAST_COST) -> DataFrame:
    """The ``keep`` columns and ``spans`` of every row; a null text counts as empty.

    Repeated rows each keep their row. Columns that are not kept play no part,
    whatever their names are.
    """
    schema = T.StructType([T.StructField("spans", SPANS)])
    frequent = frequent_words(table, text)

    def make() -> Callable[[str], tuple]:
        is_secret = judge(least_cost, word_costs(frequent))

        def find(content: str) -> tuple:
            return ([dict(zip(("kind", "start", "end", "score", "strict"), s)) for s in secret_spans(content, is_secret)],)

        return find

    return map_texts(table, keep, text, schema, make)


def redact_secrets(table: DataFrame, text: str = "text", length: str | None = "n_chars", least_cost: float = LEAST_COST) -> DataFrame:
    """All rows and columns, with the secrets in ``text`` replaced by a fixed mark.

    Null texts stay null and repeated rows each keep their row.
    """
    frequent = frequent_words(table, text)

    def make() -> Callable[[str], str]:
        is_secret = judge(least_cost, word_costs(frequent))
        return lambda content: redact(content, is_secret)

    return rewrite_texts(table, text, make, length)
