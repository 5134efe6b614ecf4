"""Refinement: raw events to typed, deduplicated and labelled events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import EVENT_TIME_FORMAT
from shoplake.functions.rules import Rule
from shoplake.operators.clean import (
    coerce_quantity,
    dedup_events,
    fill_defaults,
    lowercase_columns,
    parse_event_timestamp,
    stamp_ingestion_time,
    survivor_order,
)
from shoplake.operators.validate import add_revenue, classify, conform
from shoplake.schemas import QUARANTINE_COLUMNS, RAW_FIELDS, REFINED_COLUMNS, SILVER_COLUMNS


def clean_events(raw: DataFrame, fmt: str = EVENT_TIME_FORMAT) -> DataFrame:
    """Typed raw rows without dedup: coerced quantity, default price, parsed time."""
    df = lowercase_columns(raw)
    df = coerce_quantity(df)
    df = fill_defaults(df)
    return parse_event_timestamp(df, fmt)


def refine_events(
    raw: DataFrame,
    rules: Sequence[Rule] | None = None,
    fmt: str = EVENT_TIME_FORMAT,
    dedup: bool = True,
    held: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate by event id, type and validate raw events.

    Returns one row per event id (null ids are one id) with the silver columns
    except the run stamp, plus ``status``: ``valid`` or the first broken rule.
    Dedup runs before validation on the raw text, so validity plays no part in
    choosing the surviving copy.

    Events whose ids are among ``held`` (event_id) are left out. These ids take part in the
    deduplication and win, so that events are shuffled only once.
    """
    df = lowercase_columns(raw).select(*RAW_FIELDS)
    if held is not None:
        ids = held.select("event_id", F.lit(True).alias("_held"))
        df = df.withColumn("_held", F.lit(False)).unionByName(ids, allowMissingColumns=True)
        df = dedup_events(df, order=survivor_order(first=[F.col("_held").desc()])).where(~F.col("_held"))
    elif dedup:
        df = dedup_events(df)
    df = classify(clean_events(df, fmt), rules)
    return conform(add_revenue(df), REFINED_COLUMNS)


def silver_rows(refined: DataFrame, at: datetime | None = None) -> DataFrame:
    """Valid refined events as silver rows stamped with ``at``."""
    valid = refined.filter(F.col("status") == "valid")
    return conform(stamp_ingestion_time(valid, at), SILVER_COLUMNS)


def quarantine_rows(refined: DataFrame, at: datetime | None = None) -> DataFrame:
    """Rejected refined events with their reason, stamped with ``at``."""
    rejected = refined.filter(F.col("status") != "valid").withColumn("invalid_reasons", F.col("status"))
    return conform(stamp_ingestion_time(rejected, at), QUARANTINE_COLUMNS)
