"""Shopper-level reports: daily activity, retention, repeat buyers, RFM scores,
crawler detection and rolling active users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import line_amount
from shoplake.operators.ranking import count_below_many
from shoplake.schemas import CART, MONEY_SUM, PURCHASE, VIEW


def _per_user_day_session(silver: DataFrame) -> DataFrame:
    """Step one of per shopper-day reports: counts per shopper, date and session."""
    t = F.col("event_type")
    return (
        silver.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "event_date", "session_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(t == VIEW).alias("views"),
            F.count_if(t == CART).alias("cart_adds"),
            F.count_if(t == PURCHASE).alias("purchases"),
            F.sum(F.when(t == PURCHASE, line_amount())).alias("revenue"),
        )
    )


def user_daily_activity(silver: DataFrame) -> DataFrame:
    """Per shopper and day: events, distinct sessions, views, cart adds, purchases
    and purchase revenue (0.00 without purchases)."""
    g = _per_user_day_session(silver).groupBy("user_id", "event_date").agg(
        F.sum("events").cast("long").alias("events"),
        F.count("session_id").alias("sessions"),
        F.sum("views").cast("long").alias("views"),
        F.sum("cart_adds").cast("long").alias("cart_adds"),
        F.sum("purchases").cast("long").alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )
    return g


def crawler_users(silver: DataFrame, min_events: int = 500) -> DataFrame:
    """Shopper-days with more than ``min_events`` rows: machine-like volume."""
    g = _per_user_day_session(silver).groupBy("user_id", "event_date").agg(
        F.sum("events").cast("long").alias("events"),
        F.sum("views").cast("long").alias("views"),
        F.count("session_id").alias("sessions"),
        F.sum("purchases").cast("long").alias("purchases"),
    )
    g = g.filter(F.col("events") > min_events)
    return g.withColumn("view_share", F.col("views") / F.col("events"))


def active_days(silver: DataFrame) -> DataFrame:
    """Distinct (shopper, date) pairs with a row, non-null shoppers only."""
    return silver.filter(F.col("user_id").isNotNull()).groupBy("user_id", "event_date").agg(F.lit(1).alias("_one")).drop("_one")


def user_retention_cohorts(silver: DataFrame) -> DataFrame:
    """Per first-seen date and day offset: cohort size and shoppers active again.

    The cohort date is a window minimum over a shopper's active days, which are
    at most one row per calendar day, so no join and no unbounded group.
    """
    days = active_days(silver)
    days = days.withColumn("cohort_date", F.min("event_date").over(Window.partitionBy("user_id")))
    days = days.withColumn("day_offset", F.datediff("event_date", "cohort_date"))
    g = days.groupBy("cohort_date", "day_offset").agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("day_offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return g.select("cohort_date", "day_offset", size.alias("cohort_size"), "active_users")


def _purchases_per_user_day(silver: DataFrame) -> DataFrame:
    return (
        silver.filter((F.col("event_type") == PURCHASE) & F.col("user_id").isNotNull())
        .groupBy("user_id", "event_date")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(line_amount()).alias("revenue"))
    )


def _purchase_summary(silver: DataFrame) -> DataFrame:
    return _purchases_per_user_day(silver).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.sum("orders").cast("long").alias("orders"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.min("event_date").alias("first_purchase_date"),
        F.max("event_date").alias("last_purchase_date"),
    )


def repeat_buyers(silver: DataFrame) -> DataFrame:
    """Shoppers with purchases on two or more dates, with their purchase history."""
    return _purchase_summary(silver).filter(F.col("purchase_days") >= 2)


def rfm_segments(silver: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 for every buyer.

    With n buyers a value scores ``1 + floor(5 * s / n)``, s counting buyers with
    a strictly smaller value (strictly larger recency), so ties share a score.
    The ranks are exact and computed without a global single-task window.
    """
    as_of = silver.agg(F.date_add(F.max("event_date"), 1)).scalar()
    buyers = _purchase_summary(silver).select(
        "user_id",
        F.datediff(as_of, F.col("last_purchase_date")).alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("revenue").alias("monetary"),
    )
    n = buyers.agg(F.count(F.lit(1))).scalar()
    ranked = count_below_many(buyers, [("recency_days", "_r", True), ("frequency", "_f", False), ("monetary", "_m", False)])

    def score(c: str):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(c) / n)).cast("int")

    return ranked.select(
        "user_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_r").alias("r_score"),
        score("_f").alias("f_score"),
        score("_m").alias("m_score"),
    )


def rolling_weekly_active_users(silver: DataFrame, days: int = 7) -> DataFrame:
    """Distinct shoppers on each date and over the ``days`` dates ending on it.

    Each active (shopper, date) pair is spread to the dates whose week it falls
    in, a fixed fan-out of ``days``, then counted per date.
    """
    active = active_days(silver)
    spread = active.select(
        "user_id", F.explode(F.sequence(F.col("event_date"), F.date_add("event_date", days - 1))).alias("date"),
        F.col("event_date"),
    )
    weekly = spread.groupBy("date").agg(
        F.count_distinct("user_id").alias("weekly_users"),
        F.count_if(F.col("event_date") == F.col("date")).alias("daily_users"),
    )
    dates = silver.select(F.col("event_date").alias("date")).distinct()
    out = dates.join(weekly, "date", "left")
    return out.select(
        "date",
        F.coalesce("daily_users", F.lit(0)).cast("long").alias("daily_users"),
        F.coalesce("weekly_users", F.lit(0)).cast("long").alias("weekly_users"),
    )
