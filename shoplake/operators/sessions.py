"""Session behaviour over silver events.

A session is the client's ``(user_id, session_id)`` pair; nulls are group
values. Event time is ``event_date`` plus ``event_time`` as epoch seconds.

Per-session work is done in two aggregations: per session and event type
(count, first and last time), then per session over at most one row per type.
A crawler's huge session is thus reduced on the map side, and no session's
rows are ever collected into one list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import clock_text, event_seconds, line_amount, money_sum
from shoplake.operators.sequences import consecutive_pairs, inactivity_sessions
from shoplake.operators.validate import conform
from shoplake.schemas import CART, MONEY_SUM, PURCHASE, SESSION_COLUMNS, VIEW

SESSION_KEYS = ["user_id", "session_id"]


def with_event_seconds(silver: DataFrame, column: str = "ts") -> DataFrame:
    return silver.withColumn(column, event_seconds("event_date", "event_time"))


def session_type_counts(silver: DataFrame) -> DataFrame:
    """Rows per session and event type, the long form of the per-session type map."""
    return silver.groupBy(*SESSION_KEYS, "event_type").agg(F.count(F.lit(1)).alias("events"))


def _session_type_summary(silver: DataFrame) -> DataFrame:
    return (
        with_event_seconds(silver)
        .groupBy(*SESSION_KEYS, "event_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_date").alias("first_date"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def session_metrics(silver: DataFrame) -> DataFrame:
    """Per session: size, first and last event type, distinct types, start, end,
    duration in seconds and a key-sorted map of rows per event type.

    On equal times the first type is the alphabetically lowest and the last the
    highest. A session crossing midnight stays one row, so its end clock can
    read earlier than its start. The map is null when either id is null.
    """
    # Dealt by session before they are put together, since the few rows of a session are smaller than what is made of them.
    per_type = _session_type_summary(silver).repartition(*SESSION_KEYS)
    typed = F.col("event_type").isNotNull()
    g = per_type.groupBy(*SESSION_KEYS).agg(
        F.min("first_date").alias("event_date"),
        F.sum("events").cast("long").alias("total_events"),
        F.min(F.struct("first_ts", "event_type")).alias("_first"),
        F.max(F.struct("last_ts", "event_type")).alias("_last"),
        F.count("event_type").alias("unique_event_types"),
        F.min("first_ts").alias("_start"),
        F.max("last_ts").alias("_end"),
        F.sort_array(F.collect_list(F.when(typed, F.struct("event_type", "events")))).alias("_entries"),
    )
    keyed = F.col("user_id").isNotNull() & F.col("session_id").isNotNull()
    out = g.select(
        *SESSION_KEYS,
        "event_date",
        "total_events",
        F.col("_first.event_type").alias("first_event_type"),
        F.col("_last.event_type").alias("last_event_type"),
        "unique_event_types",
        clock_text("_start").alias("session_start_time"),
        clock_text("_end").alias("session_end_time"),
        (F.col("_end") - F.col("_start")).alias("session_duration_seconds"),
        F.when(keyed, F.map_from_entries("_entries")).alias("event_count_per_type"),
    )
    return conform(out, SESSION_COLUMNS)


def session_flags(silver: DataFrame) -> DataFrame:
    """Per session: start date, dates spanned and which event types occur."""
    return silver.groupBy(*SESSION_KEYS).agg(
        F.min("event_date").alias("date"),
        F.count_distinct("event_date").alias("dates"),
        F.max(F.col("event_type") == VIEW).alias("has_view"),
        F.max(F.col("event_type") == CART).alias("has_cart"),
        F.max(F.col("event_type") == PURCHASE).alias("has_purchase"),
    )


def _flag(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def funnel_by_day(silver: DataFrame) -> DataFrame:
    """Sessions per start date reaching view, view and cart add, and all three types."""
    s = session_flags(silver)
    viewed = _flag("has_view")
    carted = viewed & _flag("has_cart")
    return s.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(viewed).alias("viewed"),
        F.count_if(carted).alias("carted"),
        F.count_if(carted & _flag("has_purchase")).alias("purchased"),
    )


def cart_abandonment_by_day(silver: DataFrame) -> DataFrame:
    """Sessions with a cart add per start date, and the share that never purchased."""
    s = session_flags(silver).filter(_flag("has_cart"))
    g = s.groupBy("date").agg(
        F.count(F.lit(1)).alias("cart_sessions"),
        F.count_if(~_flag("has_purchase")).alias("abandoned"),
    )
    return g.withColumn(
        "abandonment_rate", F.round(F.col("abandoned") / F.col("cart_sessions") * F.lit(100.0), 2)
    )


def sessions_crossing_midnight(silver: DataFrame) -> DataFrame:
    """Sessions per start date, and those whose rows carry more than one date."""
    s = session_flags(silver)
    return s.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("dates") > 1).alias("crossing")
    )


def session_id_conflicts(silver: DataFrame) -> DataFrame:
    """Session ids used by more than one shopper or spread over more than one date."""
    per_user_date = silver.filter(F.col("session_id").isNotNull()).groupBy("session_id", "user_id", "event_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    g = per_user_date.groupBy("session_id").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("event_date").alias("dates"),
        F.sum("n").cast("long").alias("events"),
    )
    return g.filter((F.col("users") > 1) | (F.col("dates") > 1))


def event_type_transitions(silver: DataFrame) -> DataFrame:
    """Counts of one event type following another within a session, with shares.

    Steps are ordered by time, then type; repeated rows are separate steps.
    """
    s = with_event_seconds(silver.filter(F.col("user_id").isNotNull() & F.col("session_id").isNotNull()))
    pairs = consecutive_pairs(s, SESSION_KEYS, "ts", "event_type")
    pairs = pairs.select(F.col("from_value").alias("from_type"), F.col("to_value").alias("to_type"), F.col("n").alias("transitions"))
    leaving = Window.partitionBy("from_type")
    return pairs.withColumn("share", F.col("transitions") / F.sum("transitions").over(leaving))


def sessionize_by_inactivity(silver: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Rebuild sessions from event times: a pause of more than ``gap_minutes``
    between a shopper's consecutive events starts a new session.

    ``given_sessions`` counts the client session ids seen inside each rebuilt session.
    """
    s = with_event_seconds(silver.filter(F.col("user_id").isNotNull()).select("user_id", "session_id", "event_date", "event_time"))
    g = inactivity_sessions(s, "user_id", "ts", gap_minutes * 60, "session_id")
    return g.select(
        "user_id",
        F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds("session_end").alias("session_end"),
        "events",
        F.col("labels").alias("given_sessions"),
    )


def view_attributed_purchases(silver: DataFrame) -> DataFrame:
    """Per date: purchases, those preceded in their session by a view of the same
    product at or before the purchase time, and the revenue of those.

    The earliest view per (session, product) is one aggregation; each purchase
    then joins it on the equi-key, so no pairs of events are formed.
    """
    keyed = with_event_seconds(
        silver.filter(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
    )
    first_view = (
        keyed.filter((F.col("event_type") == VIEW) & F.col("product_id").isNotNull())
        .groupBy(*SESSION_KEYS, "product_id")
        .agg(F.min("ts").alias("view_ts"))
    )
    purchases = keyed.filter(F.col("event_type") == PURCHASE).select(
        *SESSION_KEYS, "product_id", "event_date", "ts", line_amount().alias("amount")
    )
    joined = purchases.join(first_view, [*SESSION_KEYS, "product_id"], "left")
    attributed = F.col("view_ts").isNotNull() & (F.col("view_ts") <= F.col("ts"))
    return joined.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(attributed).alias("attributed"),
        F.coalesce(money_sum(F.when(attributed, F.col("amount"))), F.lit(0).cast(MONEY_SUM)).alias(
            "attributed_revenue"
        ),
    )
