"""Products bought or viewed together in the same session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.schemas import PURCHASE, VIEW

# A session with more distinct products than this has its pair enumeration
# split into buckets of about this many products, one bucket pair per task.
PRODUCTS_PER_BUCKET = 2000
# Largest number of heavy sessions whose bucket counts are shipped to every task.
BROADCAST_SESSIONS = 1_000_000

KEYS = ["user_id", "session_id"]


def _incidence(silver: DataFrame, event_type: str) -> DataFrame:
    return (
        silver.filter(
            (F.col("event_type") == event_type)
            & F.col("user_id").isNotNull()
            & F.col("session_id").isNotNull()
            & F.col("product_id").isNotNull()
        )
        .select(*KEYS, "product_id")
        .distinct()
    )


def co_occurrence(silver: DataFrame, event_type: str, per_bucket: int = PRODUCTS_PER_BUCKET) -> DataFrame:
    """Sessions holding each unordered pair of distinct products of one event type.

    Rows first collapse to distinct (session, product) incidences, so repeats
    and crawler runs cost nothing extra. Pairs come from an equi-join of the
    incidences on the session key. A session with more than ``per_bucket``
    products is split: its products fall into ``b`` buckets by hash, each side
    is replicated over the other side's ``b`` buckets, and the join key adds the
    bucket pair, so its pairs are enumerated by ``b * b`` tasks of bounded size
    while each pair is still produced exactly once. Pair counts are
    pre-aggregated per task before their shuffle.
    """
    inc = _incidence(silver, event_type)
    sizes = inc.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_n"))
    heavy = sizes.filter(F.col("_n") > per_bucket).select(*KEYS, F.ceil(F.col("_n") / per_bucket).cast("int").alias("_b"))
    n_heavy = heavy.count()
    if n_heavy == 0:
        a = inc.select(*KEYS, F.col("product_id").alias("product_a"))
        b = inc.select(*KEYS, F.col("product_id").alias("product_b"))
        pairs = a.join(b, KEYS)
    else:
        heavy_side = F.broadcast(heavy) if n_heavy <= BROADCAST_SESSIONS else heavy
        sized = inc.join(heavy_side, KEYS, "left").withColumn("_b", F.coalesce("_b", F.lit(1)))
        sized = sized.withColumn("_own", F.pmod(F.xxhash64("product_id"), F.col("_b")).cast("int"))
        other = F.explode(F.sequence(F.lit(0), F.col("_b") - 1))
        a = sized.select(*KEYS, F.col("product_id").alias("product_a"), F.col("_own").alias("_ba"), other.alias("_bb"))
        b = sized.select(*KEYS, F.col("product_id").alias("product_b"), other.alias("_ba"), F.col("_own").alias("_bb"))
        pairs = a.join(b, KEYS + ["_ba", "_bb"])
    pairs = pairs.filter(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sessions"))


def co_purchase_pairs(silver: DataFrame, per_bucket: int = PRODUCTS_PER_BUCKET) -> DataFrame:
    """Pairs of products purchased in the same session, with the number of such sessions."""
    return co_occurrence(silver, PURCHASE, per_bucket)


def co_view_pairs(silver: DataFrame, per_bucket: int = PRODUCTS_PER_BUCKET) -> DataFrame:
    """Pairs of products viewed in the same session, with the number of such sessions."""
    return co_occurrence(silver, VIEW, per_bucket)
