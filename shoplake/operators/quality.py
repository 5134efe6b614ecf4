"""Data-quality reports over raw, refined and silver events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import clock_text, coerce_quantity_col, strict_timestamp, utc_date
from shoplake.functions.rules import VALID
from shoplake.plans.refine import clean_events
from shoplake.operators.validate import classify
from shoplake.schemas import PURCHASE, RAW_FIELDS, SILVER_COLUMNS


def validation_counts(refined: DataFrame) -> DataFrame:
    """Events per status: ``valid`` or a rejection reason."""
    return refined.groupBy("status").agg(F.count(F.lit(1)).alias("events"))


def rejections_by_day_reason(refined: DataFrame) -> DataFrame:
    """Rejected events per event date (null when unparsed) and reason."""
    rejected = refined.filter(F.col("status") != VALID)
    return rejected.groupBy("event_date", F.col("status").alias("reason")).agg(F.count(F.lit(1)).alias("rejected"))


def non_null_profile(df: DataFrame, columns=SILVER_COLUMNS) -> DataFrame:
    """One row: the non-null count of every column, ``<column>_non_null``."""
    return df.agg(*[F.count(F.col(c)).alias(f"{c}_non_null") for c in columns])


def _copies_over_groups(per_group: DataFrame, n: str = "n", out: str = "id_rows") -> DataFrame:
    """Add how many rows share each group's non-null event id, over all groups.

    ``per_group`` holds one row per (group, event_id) with its row count, so the
    window over an id sees one row per group holding it (a file or a run), not
    the id's raw rows: a hugely repeated id is already collapsed map-side.
    """
    total = F.sum(n).over(Window.partitionBy("event_id"))
    return per_group.withColumn(out, F.when(F.col("event_id").isNotNull(), total))


def file_quality_report(raw: DataFrame) -> DataFrame:
    """Per landing file: rows, malformed rows, rows that pass or fail validation
    on their own (no dedup), and rows whose id occurs more than once anywhere."""
    # Judged on the raw fields, before cleaning fills price and quantity.
    malformed = ~F.greatest(*[F.col(c).isNotNull() for c in RAW_FIELDS])
    judged = classify(clean_events(raw.withColumn("_malformed", malformed)))
    per_id = judged.groupBy("file_name", "event_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("_malformed").alias("malformed"),
        F.count_if(F.col("status") == VALID).alias("valid"),
    )
    per_id = _copies_over_groups(per_id)
    g = per_id.groupBy("file_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum("malformed").cast("long").alias("malformed_rows"),
        F.sum("valid").cast("long").alias("valid_rows"),
        F.sum(F.when(F.col("id_rows") > 1, F.col("n")).otherwise(0)).cast("long").alias("repeated_rows"),
    )
    return g.select("file_name", "rows", "malformed_rows", "valid_rows",
                    (F.col("rows") - F.col("valid_rows")).alias("rejected_rows"), "repeated_rows")


def duplicate_event_report(raw: DataFrame) -> DataFrame:
    """Event ids on more than one row: copies, distinct versions of the nine
    raw fields (null equals null, NaN equals NaN) and distinct files."""
    ids = raw.filter(F.col("event_id").isNotNull())
    per_version = ids.groupBy(*RAW_FIELDS).agg(F.count(F.lit(1)).alias("n")).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").cast("long").alias("copies")
    )
    per_file = ids.groupBy("event_id", "file_name").agg(F.lit(1).alias("_one")).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("files")
    )
    dup = per_version.filter(F.col("copies") > 1)
    return dup.join(per_file, "event_id").select("event_id", "copies", "versions", "files")


def silver_rerun_duplicates(silver: DataFrame) -> DataFrame:
    """Per date: rows, distinct runs, and rows whose non-null id occurs on more
    than one silver row of any date."""
    per_id = silver.groupBy("event_date", "ingestion_time", "event_id").agg(F.count(F.lit(1)).alias("n"))
    per_id = _copies_over_groups(per_id)
    return per_id.groupBy("event_date").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count_distinct("ingestion_time").alias("runs"),
        F.sum(F.when(F.col("id_rows") > 1, F.col("n")).otherwise(0)).cast("long").alias("duplicate_rows"),
    )


_FILE_DATE = r"landing/[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/"


def file_date(file_name: str = "file_name"):
    """Date of a landing file from its ``landing/<feed>/YYYY/MM/DD/`` path segments."""
    text = F.concat_ws(
        "-",
        F.regexp_extract(file_name, _FILE_DATE, 1),
        F.regexp_extract(file_name, _FILE_DATE, 2),
        F.regexp_extract(file_name, _FILE_DATE, 3),
    )
    return F.try_to_date(text, "yyyy-MM-dd")


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Rows per landing day and days between event date and landing day."""
    df = raw.select(file_date("file_name").alias("file_date"), utc_date(strict_timestamp("event_timestamp")).alias("event_date"))
    df = df.filter(F.col("event_date").isNotNull())
    return df.groupBy("file_date", F.datediff("file_date", "event_date").alias("days_late")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def unknown_products(refined: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids of valid events that the catalogue lacks, with their activity.

    Events are summed per product before the anti-join, so the join sees one
    row per product id.
    """
    valid = refined.filter((F.col("status") == VALID) & F.col("product_id").isNotNull())
    per_product = valid.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == PURCHASE).alias("purchases"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    return per_product.join(products.select("product_id"), "product_id", "left_anti")


def price_deviation_report(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase prices against catalogue list prices, per listed product.

    Purchases are first counted per product and price, so the join sees at most
    one row per price paid.
    """
    per_price = (
        silver.filter((F.col("event_type") == PURCHASE) & F.col("product_id").isNotNull())
        .groupBy("product_id", "price")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    listed = products.filter(F.col("list_price").isNotNull()).select("product_id", "list_price")
    j = per_price.join(listed, "product_id")
    p, lp = F.col("price"), F.col("list_price")
    return j.groupBy("product_id", "list_price").agg(
        F.sum("n").cast("long").alias("purchases"),
        F.sum(F.when(p < lp, F.col("n")).otherwise(0)).cast("long").alias("below_list"),
        F.sum(F.when(p == lp, F.col("n")).otherwise(0)).cast("long").alias("at_list"),
        F.sum(F.when(p > lp, F.col("n")).otherwise(0)).cast("long").alias("above_list"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def coerce_quantity_report(raw: DataFrame) -> DataFrame:
    """Each distinct raw quantity (null and NaN one value each) with its whole units and rows."""
    g = raw.groupBy("quantity").agg(F.count(F.lit(1)).alias("rows"))
    return g.select("quantity", coerce_quantity_col("quantity").alias("quantity_int"), "rows")


def parse_timestamp_report(raw: DataFrame) -> DataFrame:
    """Each distinct raw time text (null one value) with its strict parse and rows."""
    g = raw.groupBy("event_timestamp").agg(F.count(F.lit(1)).alias("rows"))
    ts = strict_timestamp("event_timestamp")
    g = g.withColumn("event_ts", ts)
    return g.select(
        "event_timestamp",
        "event_ts",
        utc_date("event_ts").alias("event_date"),
        F.when(F.col("event_ts").isNotNull(), clock_text(F.unix_seconds("event_ts"))).alias("event_time"),
        "rows",
    )
