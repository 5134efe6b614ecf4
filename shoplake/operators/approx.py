"""Approximate aggregates with stated error, and repeatable session sampling.

The sketches are Spark's mergeable aggregates (HyperLogLog and the
Greenwald-Khanna quantile summary), so they combine partial results on the
map side and never gather a group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.sessions import session_metrics
from shoplake.schemas import VIEW

# Relative standard deviation of the distinct-count sketch: 1%, so the stated
# 5% bound is five standard deviations away.
DISTINCT_RSD = 0.01
# log2 of the entries of a sketch that grows with its group: a standard error of 0.7%.
HLL_SIZE = 14
# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_daily_unique_users(silver: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct shoppers per date, with the exact row count."""
    return silver.groupBy("event_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("users_estimate"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_product_viewers(silver: DataFrame, size: int = HLL_SIZE) -> DataFrame:
    """Estimated distinct viewers per date and product, with exact view counts.

    Most products have few viewers a day; their sketches stay small.
    """
    viewer = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    views = silver.filter(F.col("event_type") == VIEW)
    return views.groupBy("event_date", "product_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.hll_sketch_estimate(F.hll_sketch_agg(viewer, size)).alias("viewers_estimate"),
    )


def approx_session_duration_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of session duration per session date.

    Each returned value is an observed duration whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    sessions = session_metrics(silver)
    q = F.percentile_approx("session_duration_seconds", [0.5, 0.9, 0.99], accuracy)
    g = sessions.groupBy(F.col("event_date").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q")
    )
    return g.select(
        "date",
        "sessions",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def sample_sessions(silver: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """All rows of a repeatable random sample of sessions.

    A session is in the sample when a 64-bit hash of its ids and the seed falls
    below ``fraction`` of the hash range, so the choice depends only on the ids
    and the seed, never on partitioning or row order. Null ids hash as their own
    value, so null-keyed groups are sampled as wholes too.
    """
    h = F.xxhash64(F.lit(seed), F.col("user_id").isNull().cast("int"), "user_id",
                   F.col("session_id").isNull().cast("int"), "session_id")
    # Map the signed hash to [0, 1).
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)
    return silver.filter(u < fraction)
