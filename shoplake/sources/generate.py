"""Synthetic raw shop events of any size, generated in parallel from a seed.

Every draw comes from ``xxhash64(seed, session, step, tag)``, so the same seed
gives the same rows whatever the partitioning. Per session: 1-3 views; with
probability 0.7, 1-2 cart adds; after those, with probability 0.5, a purchase.
Views advance the clock 10-20 s, cart adds 120-150 s. Each event picks its own
product, so a bought product need not be one viewed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.operators.ranking import count_below
from shoplake.functions.columns import clock_text
from shoplake.schemas import RAW_FIELDS, RAW_SCHEMA

# Largest catalogue, in rows, that is shipped whole to every task.
BROADCAST_ROWS = 1_000_000


def _draw(seed: int, *parts, n: int) -> Column:
    """A uniform integer in [0, n) from the seed and the given parts."""
    return F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(n))


def _uuid_text(seed: int, *parts) -> Column:
    a = F.lpad(F.hex(F.xxhash64(F.lit(seed), *parts, F.lit("a"))), 16, "0")
    b = F.lpad(F.hex(F.xxhash64(F.lit(seed), *parts, F.lit("b"))), 16, "0")
    h = F.lower(F.concat(a, b))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4),
                       F.substring(h, 21, 12))


def generate_events(
    spark: SparkSession,
    products: DataFrame,
    start: date = date(2026, 2, 1),
    days: int = 28,
    users: int = 100,
    sessions_per_user: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Raw events with the nine raw fields for ``days x users x sessions_per_user`` sessions.

    Products and prices come from the ``products`` catalogue (id and list price),
    joined on a dense product number; the catalogue is a bounded dimension.
    """
    n_sessions = days * users * sessions_per_user
    sessions = spark.range(n_sessions).select(
        F.col("id").alias("sid"),
        (F.col("id") / (users * sessions_per_user)).cast("int").alias("day"),
        (F.pmod(F.col("id"), users * sessions_per_user) / sessions_per_user).cast("int").alias("user"),
        F.pmod(F.col("id"), sessions_per_user).alias("slot"),
    )
    sid = F.col("sid")
    sessions = sessions.select(
        "*",
        (_draw(seed, sid, F.lit("views"), n=3) + 1).alias("n_views"),
        F.when(_draw(seed, sid, F.lit("cart?"), n=10) < 7, _draw(seed, sid, F.lit("carts"), n=2) + 1).otherwise(0).alias("n_carts"),
    )
    sessions = sessions.withColumn(
        "n_buy", F.when((F.col("n_carts") > 0) & (_draw(seed, sid, F.lit("buy?"), n=2) == 0), 1).otherwise(0)
    )
    steps = sessions.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("n_views") + F.col("n_carts") + F.col("n_buy") - 1)).alias("step")
    )
    step = F.col("step")
    kind = F.when(step < F.col("n_views"), F.lit("product_view")).when(
        step < F.col("n_views") + F.col("n_carts"), F.lit("add_to_cart")).otherwise(F.lit("purchase"))
    steps = steps.withColumn("event_type", kind)
    gap = F.when(F.col("event_type") == "product_view", _draw(seed, sid, step, F.lit("gap"), n=11) + 10).otherwise(
        _draw(seed, sid, step, F.lit("gap"), n=31) + 120)
    w = Window.partitionBy("sid").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    start_secs = F.unix_date(F.lit(start)).cast("long") * 86400 + F.col("day") * 86400 + F.col("slot") * 3600 + _draw(
        seed, sid, F.lit("minute"), n=60) * 60
    steps = steps.withColumn("ts", start_secs + F.coalesce(F.sum(gap).over(w), F.lit(0)))
    catalogue = products.filter(F.col("list_price").isNotNull()).select("product_id", "list_price")
    numbered = catalogue.withColumn("pno", F.xxhash64("product_id"))
    # Number the catalogue densely so a uniform draw picks a product.
    numbered = count_below(numbered, "pno", "pidx").select("product_id", "list_price", "pidx")
    n_products = catalogue.count()
    steps = steps.withColumn("pidx", _draw(seed, sid, step, F.lit("product"), n=n_products))
    # Broadcast the catalogue only when its counted size is small.
    events = steps.join(F.broadcast(numbered) if n_products <= BROADCAST_ROWS else numbered, "pidx")
    qty = F.when(F.col("event_type") == "product_view", F.lit(float("nan"))).otherwise(
        (_draw(seed, sid, step, F.lit("qty"), n=3) + 1).cast("float"))
    url = F.when(F.col("event_type") == "product_view", F.concat(F.lit("/product/"), F.col("product_id"))).when(
        F.col("event_type") == "add_to_cart", F.lit("/cart")).otherwise(F.lit("/checkout"))
    out = events.select(
        _uuid_text(seed, sid, step).alias("event_id"),
        F.concat(F.lit("user_"), (F.col("user") + 1).cast("string")).alias("user_id"),
        _uuid_text(seed, sid).alias("session_id"),
        "event_type",
        url.alias("page_url"),
        "product_id",
        F.col("list_price").cast("decimal(10,2)").alias("price"),
        qty.cast("float").alias("quantity"),
        F.concat(F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int")).cast("string"), F.lit("T"),
                 clock_text("ts")).alias("event_timestamp"),
    )
    return out.select(*[F.col(f).cast(RAW_SCHEMA[f].dataType) for f in RAW_FIELDS])
