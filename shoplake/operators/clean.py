"""Cleaning steps that turn raw events into typed, deduplicated rows.

They run in this order inside :func:`shoplake.plans.refine.refine_events`:
lowercase names, deduplicate, coerce quantity, fill defaults, parse time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import EVENT_TIME_FORMAT, clock_text, coerce_quantity_col, strict_timestamp, utc_date

# Order that picks the surviving copy of a repeated event id: earliest raw time
# text, then the remaining raw fields, each ascending with nulls last.
SURVIVOR_ORDER = (
    "event_timestamp",
    "user_id",
    "session_id",
    "event_type",
    "page_url",
    "product_id",
    "price",
    "quantity",
)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def survivor_order(columns: Sequence[str] = SURVIVOR_ORDER, first: Sequence[Column] = ()) -> list[Column]:
    """Sort keys of the survivor rule; text compares by code point, NaN sorts above numbers."""
    return list(first) + [F.col(c).asc_nulls_last() for c in columns]


def dedup_events(
    df: DataFrame,
    keys: Sequence[str] = ("event_id",),
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Keep one row per key; a null key is one key value.

    The survivor is the first row by ``order`` (default: the survivor rule), so
    the result does not depend on partitioning. ``row_number() == 1`` lets Spark
    plan a partial group limit before the shuffle, so a hot key (for instance
    the null id of malformed lines) reaches its reducer as one row per map task.
    """
    order = survivor_order() if order is None else list(order)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_survivor", F.row_number().over(w)).filter(F.col("_survivor") == 1).drop("_survivor")


def coerce_quantity(df: DataFrame, column: str = "quantity") -> DataFrame:
    """Replace float units by whole int units (see :func:`coerce_quantity_col`)."""
    return df.withColumn(column, coerce_quantity_col(column))


def fill_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Fill nulls of the given columns; by default a missing price becomes 0.00."""
    defaults = {"price": 0} if defaults is None else defaults
    for name, value in defaults.items():
        df = df.withColumn(name, F.coalesce(F.col(name), F.lit(value).cast(df.schema[name].dataType)))
    return df


def parse_event_timestamp(df: DataFrame, fmt: str = EVENT_TIME_FORMAT, column: str = "event_timestamp") -> DataFrame:
    """Add ``event_ts``, ``event_date`` and ``event_time`` (``HH:mm:ss``) from strict UTC text.

    Anything that is not exactly ``fmt`` and a real time gives nulls in all three.
    """
    ts = strict_timestamp(column, fmt)
    return (
        df.withColumn("event_ts", ts)
        .withColumn("event_date", utc_date("event_ts"))
        .withColumn("event_time", F.when(F.col("event_ts").isNotNull(), clock_text(F.unix_seconds("event_ts"))))
    )


def stamp_ingestion_time(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add ``ingestion_time``: ``at`` if given, else the time of the action."""
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn("ingestion_time", stamp)
