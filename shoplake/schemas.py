"""Schemas and column contracts of the shop event tables.

Every read of raw or stored data uses one of these schemas explicitly, so no
job pays for schema inference and a drifted file cannot change a table's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The three event types a valid shop event may carry (case-sensitive).
EVENT_TYPES = ("product_view", "add_to_cart", "purchase")
VIEW, CART, PURCHASE = EVENT_TYPES

# The nine fields of a raw event, in the order the landing files define them.
RAW_FIELDS = (
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "page_url",
    "product_id",
    "price",
    "quantity",
    "event_timestamp",
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("quantity", T.FloatType()),
        T.StructField("event_timestamp", T.StringType()),
    ]
)

SILVER_COLUMNS = (
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "page_url",
    "product_id",
    "price",
    "quantity",
    "revenue",
    "event_date",
    "event_time",
    "ingestion_time",
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("revenue", T.DecimalType(21, 2)),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("ingestion_time", T.TimestampType()),
    ]
)

QUARANTINE_COLUMNS = tuple(c for c in SILVER_COLUMNS if c != "revenue") + ("invalid_reasons",)

QUARANTINE_SCHEMA = T.StructType(
    [f for f in SILVER_SCHEMA.fields if f.name != "revenue"]
    + [T.StructField("invalid_reasons", T.StringType())]
)

# Refined events: silver columns without the run stamp, plus the status label.
REFINED_COLUMNS = tuple(c for c in SILVER_COLUMNS if c != "ingestion_time") + ("status",)

SESSION_COLUMNS = (
    "user_id",
    "session_id",
    "event_date",
    "total_events",
    "first_event_type",
    "last_event_type",
    "unique_event_types",
    "session_start_time",
    "session_end_time",
    "session_duration_seconds",
    "event_count_per_type",
)

PRODUCT_DAY_COLUMNS = (
    "date",
    "product_id",
    "product_view",
    "add_to_cart",
    "purchase",
    "revenue",
    "unique_viewers",
    "unique_buyers",
    "conversion_rate",
)

DAILY_COLUMNS = (
    "date",
    "total_revenue",
    "total_orders",
    "total_product_views",
    "total_add_to_cart",
    "unique_users",
    "conversion_rate",
    "avg_revenue_per_user",
    "avg_orders_per_user",
)

# Money types of the outputs: a summed line amount and a per-user average.
MONEY_SUM = T.DecimalType(32, 2)
MONEY_AVG = T.DecimalType(33, 2)
LINE_AMOUNT = T.DecimalType(21, 2)
