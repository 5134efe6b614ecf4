"""Reach of the shop over any days, from one small stored summary per date.

Distinct shoppers can't be added up over days, and neither can quantiles. The
summaries hold sketches, which can: theta sketches of shoppers, which also answer who
came back, and KLL sketches of session durations. Silver is only read for the dates
that new events touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.sessions import SESSION_KEYS, session_metrics
from shoplake.schemas import PURCHASE
from shoplake.sources import lake

#: log2 of a shopper sketch's entries: a standard error of 0.8% at 128 KB at most.
THETA_SIZE = 14
#: Size of a duration sketch: ranks are off by about 0.4%.
KLL_SIZE = 800

PERIODS = ("day", "week", "month")


def daily_summaries(silver: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per ``event_date`` of ``silver``: sketches of its shoppers and buyers, and
    number and duration sketch of the ``sessions`` (session metrics) that start on it."""
    # An id's hash counts an empty id too, which the sketch would skip.
    shopper = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    users = silver.groupBy("event_date").agg(
        F.theta_sketch_agg(shopper, THETA_SIZE).alias("users"),
        F.theta_sketch_agg(F.when(F.col("event_type") == PURCHASE, shopper), THETA_SIZE).alias("buyers"),
    )
    starts = sessions.groupBy("event_date").agg(F.count("*").alias("sessions"), F.kll_sketch_agg_bigint("session_duration_seconds", KLL_SIZE).alias("durations"))
    return users.join(starts, "event_date", "left").withColumn("sessions", F.coalesce("sessions", F.lit(0)))


def refresh_summaries(spark: SparkSession, silver_path: str, summaries_path: str, new_rows: DataFrame | None = None) -> None:
    """Write the summaries of all dates, or only those that ``new_rows`` of silver change.

    New rows change the dates that they are on, and those on which their sessions
    started before or start now. Running it again changes nothing.
    """
    silver = lake.read_silver(spark, silver_path)
    if new_rows is None:
        summaries = daily_summaries(silver, session_metrics(silver))
    else:
        same = lambda a, b: [a[k].eqNullSafe(b[k]) for k in SESSION_KEYS]
        keys = new_rows.select(*SESSION_KEYS).distinct()
        dates = silver.join(keys, same(silver, keys), "left_semi").select("event_date").distinct()
        day_rows = silver.join(dates, "event_date", "left_semi")
        # Sessions may go on after these dates, so they are taken with all their rows.
        near = day_rows.select(*SESSION_KEYS).distinct()
        sessions = session_metrics(silver.join(near, same(silver, near), "left_semi"))
        summaries = daily_summaries(day_rows, sessions)
    lake.replace_partitions(summaries, summaries_path, "event_date")


def audience_by_period(summaries: DataFrame) -> DataFrame:
    """Active, buying and returning shoppers, sessions and their median and 90th percentile duration.

    One row for each day, week from Monday and calendar month with a summary.
    Returning shoppers were also active in the period just before. Distinct counts
    are estimates with a standard error of about 1%, durations are observed ones
    whose rank is about right to 0.5%; they are null without sessions.
    """
    kind = F.explode(F.array(*map(F.lit, PERIODS))).alias("period_type")
    start = F.expr("to_date(date_trunc(period_type, event_date))")
    periods = summaries.select("*", kind).groupBy("period_type", start.alias("period_start")).agg(
        F.theta_union_agg("users", THETA_SIZE).alias("users"),
        F.theta_union_agg("buyers", THETA_SIZE).alias("buyers"),
        F.sum("sessions").alias("sessions"),
        F.kll_merge_agg_bigint("durations").alias("durations"),
    )
    following = F.expr("CASE period_type WHEN 'day' THEN date_add(period_start, 1) WHEN 'week' THEN date_add(period_start, 7) ELSE add_months(period_start, 1) END")
    before = periods.select("period_type", following.alias("period_start"), F.col("users").alias("users_before"))
    found = periods.join(before, ["period_type", "period_start"], "left")
    quantile = lambda q: F.when(F.col("sessions") > 0, F.kll_sketch_get_quantile_bigint("durations", F.lit(q)))
    return found.select(
        "period_type",
        "period_start",
        F.theta_sketch_estimate("users").alias("active_users"),
        F.theta_sketch_estimate("buyers").alias("buyers"),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("users", "users_before")), F.lit(0)).alias("returning_users"),
        "sessions",
        quantile(0.5).alias("p50"),
        quantile(0.9).alias("p90"),
    )
