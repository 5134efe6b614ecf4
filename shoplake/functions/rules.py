"""Validation rules for refined events.

A rule is a pair ``(reason, violated)`` where ``violated`` is a boolean column
that is true when the row breaks the rule. Rules are checked in order and a
rejected row is labelled with the first rule it breaks, so callers can extend
validation by appending their own pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.schemas import CART, EVENT_TYPES, PURCHASE, VIEW

VALID = "valid"

Rule = tuple[str, Column]


def default_rules(
    event_type: str = "event_type",
    quantity: str = "quantity",
    page_url: str = "page_url",
    event_ts: str = "event_ts",
) -> list[Rule]:
    """The shop's rules in priority order, over coerced and parsed columns."""
    t, q = F.col(event_type), F.col(quantity)
    return [
        ("invalid_event_type", t.isNotNull() & ~t.isin(*EVENT_TYPES)),
        ("invalid_quantity", ((t == VIEW) & (q != 0)) | (t.isin(CART, PURCHASE) & (q <= 0))),
        ("missing_url", F.col(page_url).isNull()),
        ("missing_timestamp", F.col(event_ts).isNull()),
        ("Others", t.isNull() & (q < 0)),
        ("missing_event_type", t.isNull()),
    ]


def rejection_reason(rules: Sequence[Rule]) -> Column:
    """First broken rule's reason, or ``valid`` when every rule holds.

    A rule whose test is null (unknown) counts as holding, like a filter would.
    """
    chain = None
    for reason, violated in rules:
        test = F.coalesce(violated, F.lit(False))
        chain = F.when(test, F.lit(reason)) if chain is None else chain.when(test, F.lit(reason))
    return F.lit(VALID) if chain is None else chain.otherwise(F.lit(VALID))
