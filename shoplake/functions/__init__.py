"""Column-level building blocks: coercions, parsing, ratios and validation rules.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from shoplake.functions.columns import (
    clock_seconds,
    clock_text,
    coerce_quantity_col,
    conversion_rate,
    event_seconds,
    line_amount,
    money_sum,
    per_user_money,
    per_user_ratio,
    rounded_percent,
    strict_timestamp,
)
from shoplake.functions.rules import default_rules, rejection_reason

__all__ = [
    "clock_seconds",
    "clock_text",
    "coerce_quantity_col",
    "conversion_rate",
    "default_rules",
    "event_seconds",
    "line_amount",
    "money_sum",
    "per_user_money",
    "per_user_ratio",
    "rejection_reason",
    "rounded_percent",
    "strict_timestamp",
]
