"""Validation: label each cleaned event valid or with its first broken rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import line_amount
from shoplake.functions.rules import VALID, Rule, default_rules, rejection_reason


def classify(df: DataFrame, rules: Sequence[Rule] | None = None, column: str = "status") -> DataFrame:
    """Add the status label: ``valid`` or the reason of the first broken rule."""
    rules = default_rules() if rules is None else rules
    return df.withColumn(column, rejection_reason(rules))


def valid_events(df: DataFrame, column: str = "status") -> DataFrame:
    return df.filter(F.col(column) == VALID)


def invalid_events(df: DataFrame, column: str = "status") -> DataFrame:
    return df.filter(F.col(column) != VALID)


def add_revenue(df: DataFrame, valid: Column | None = None) -> DataFrame:
    """``revenue = quantity * price`` on valid rows (cart adds included), else null."""
    valid = F.col("status") == VALID if valid is None else valid
    return df.withColumn("revenue", F.when(valid, line_amount("price", "quantity")))


def conform(df: DataFrame, columns: Sequence[str], renames: dict | None = None) -> DataFrame:
    """Select a table's columns in contract order, renaming where asked."""
    renames = renames or {}
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in columns])
