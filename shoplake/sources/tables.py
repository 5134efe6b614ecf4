"""Reading the shop's stored tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplake.schemas import RAW_SCHEMA, SILVER_SCHEMA

SHOP_EVENTS_SCHEMA = T.StructType(list(RAW_SCHEMA.fields) + [T.StructField("file_name", T.StringType())])

EVENT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

LANDED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", T.DecimalType(10, 2)),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

PAST_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("event_date", T.DateType()),
    ]
)

TABLE_SCHEMAS = {
    "shop_events": SHOP_EVENTS_SCHEMA,
    "event_lines": EVENT_LINES_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "silver_events": SILVER_SCHEMA,
    "past_events": PAST_EVENTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its fixed schema (no inference)."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
