"""Find personal data in texts: patterns propose, checksums confirm, context adjusts.

Each kind has a pattern. Some kinds also have a checksum that a candidate must
pass. A candidate then gets a score: what the pattern alone is worth, more after
a passed checksum, more if a word that goes with the kind stands shortly before.
Candidates below ``THRESHOLD`` are dropped. Mail addresses, IP addresses, payment
cards and international phone numbers in their plain written form always pass.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplake.llm.spans import SPANS
from shoplake.llm.texts import map_texts

#: In the order in which spans are reported.
KINDS = ["email", "ip", "card", "phone", "iban", "short_card", "national_id", "local_phone"]
THRESHOLD = 0.5
CONTEXT_CHARS = 40

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Runs of digits are taken possessively, so that long runs cost linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){15,}")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b")
_SHORT_CARD = re.compile(r"(?<![0-9.-])[3-6][0-9]{3}[\x20-]?[0-9]{6}[\x20-]?[0-9]{4,5}(?![0-9.-])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])\(?0?[0-9]{2,4}\)?[\x20/-][0-9]{3,4}[\x20-]?[0-9]{3,5}(?![0-9.-])")

#: Words that make a kind likelier when they stand shortly before a candidate.
CONTEXT = {
    "short_card": re.compile(r"\b(?:card|credit|amex|visa|karte|carte|tarjeta)\b", re.I),
    "national_id": re.compile(r"\b(?:ssn|social security|national id|tax id|insurance number)\b", re.I),
    "local_phone": re.compile(r"\b(?:phone|tel|telephone|mobile|call|fax|telefon|téléphone|teléfono|handy)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|konto|compte|cuenta)\b", re.I),
}


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the digits carry a right Luhn check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod97(code: str) -> bool:
    """Whether an account number in IBAN form leaves 1 when divided by 97."""
    code = code.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, searched from each @ outwards so that long words cost linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        done = match.end() if match else at + 1
        if match:
            yield start, done
        at = text.find("@", done)


def _matches(pattern: re.Pattern, test: Callable[[str], bool], text: str) -> Iterator[tuple[int, int]]:
    for match in pattern.finditer(text):
        if test(match[0]):
            yield match.span()


#: kind: how it is searched, what a confirmed candidate is worth without context, whether it is strict.
_FINDERS: dict[str, tuple[Callable[[str], Iterator[tuple[int, int]]], float, bool]] = {
    "email": (emails, 0.9, True),
    "ip": (partial(_matches, _IP, lambda x: all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in x.split("."))), 0.7, True),
    "card": (partial(_matches, _CARD, lambda x: 16 <= len(d := digits_of(x)) <= 19 and passes_luhn(d)), 0.8, True),
    "phone": (partial(_matches, _PHONE, lambda x: 8 <= len(digits_of(x)) <= 15), 0.7, True),
    "iban": (partial(_matches, _IBAN, passes_mod97), 0.8, False),
    "short_card": (partial(_matches, _SHORT_CARD, lambda x: 14 <= len(d := digits_of(x)) <= 15 and passes_luhn(d)), 0.3, False),
    "national_id": (partial(_matches, _NATIONAL_ID, lambda x: x[:3] not in ("000", "666") and x[0] != "9"), 0.3, False),
    "local_phone": (partial(_matches, _LOCAL_PHONE, lambda x: 8 <= len(digits_of(x)) <= 12), 0.2, False),
}


def personal_spans(text: str) -> list[tuple[str, int, int, float, bool]]:
    """(kind, start, end, score, strict) of all personal data, by kind, then start.

    Spans of the kinds that need a context word give way to a strict span that
    covers part of them. An empty text has none.
    """
    spans: list[tuple[str, int, int, float, bool]] = []
    has_digit = any(c in text for c in "0123456789")
    for kind in KINDS:
        if kind != "email" and not has_digit:
            break
        find, worth, strict = _FINDERS[kind]
        for start, end in find(text):
            near = CONTEXT.get(kind)
            score = worth + (0.3 if near and near.search(text, max(0, start - CONTEXT_CHARS), start) else 0.0)
            if strict or (score >= THRESHOLD and not any(s < end and start < e for _, s, e, _, _ in spans)):
                spans.append((kind, start, end, round(score, 2), strict))
    return spans


def find_personal_data(table: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``spans`` of every row; a null text counts as empty.

    Repeated rows each keep their row. Columns that are not kept play no part,
    whatever their names are.
    """
    schema = T.StructType([T.StructField("spans", SPANS)])

    def make() -> Callable[[str], tuple]:
        def find(content: str) -> tuple:
            return ([dict(zip(("kind", "start", "end", "score", "strict"), s)) for s in personal_spans(content)],)

        return find

    return map_texts(table, keep, text, schema, make)
