"""Exact global ranks without a single-partition window.

``count_below`` tells, for every row, how many rows hold a strictly smaller
(or larger) value over the whole table. A window without a partition key would
pull every row into one task; here the distinct values are range-partitioned,
each partition counts locally, and a table of one total per partition (as many
rows as partitions) supplies the offsets. Several columns are ranked in one
pass by stacking them as (column number, value).
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Integers and cents fit this type exactly and keep their order, so values of
# different numeric columns can be stacked into one column.
STACKED = T.DecimalType(38, 2)


def count_below_many(
    df: DataFrame, specs: Sequence[tuple[str, str, bool]], partitions: int | None = None
) -> DataFrame:
    """For each ``(value, out, larger)`` add ``out``: rows whose non-null
    ``value`` is strictly smaller (``larger=True``: strictly larger) than this
    row's; null values get null. Values must be integers or decimals of at most
    two places."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = []
    for i, (value, _, larger) in enumerate(specs):
        v = F.col(value).cast(STACKED)
        entries.append(F.struct(F.lit(i).alias("_m"), (-v if larger else v).alias("_v")))
    stacked = df.select(F.explode(F.array(*entries)).alias("_e")).select("_e._m", "_e._v").filter(F.col("_v").isNotNull())
    dist = stacked.groupBy("_m", "_v").agg(F.count(F.lit(1)).alias("_n"))
    ranged = dist.repartitionByRange(n_parts, "_m", "_v").sortWithinPartitions("_m", "_v").withColumn(
        "_pid", F.spark_partition_id())
    schema = T.StructType(
        [
            T.StructField("_m", T.IntegerType()),
            T.StructField("_v", STACKED),
            T.StructField("_n", T.LongType()),
            T.StructField("_pid", T.IntegerType()),
            T.StructField("_local", T.LongType()),
        ]
    )

    def local_below(batches):
        # Batches arrive in the partition's sorted order; carry running counts per column.
        carry: dict[int, int] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            start = pdf["_m"].map(lambda m: carry.get(int(m), 0))
            within = pdf.groupby("_m")["_n"].cumsum() - pdf["_n"]
            for m, total in pdf.groupby("_m")["_n"].sum().items():
                carry[int(m)] = carry.get(int(m), 0) + int(total)
            yield pd.DataFrame({"_m": pdf["_m"], "_v": pdf["_v"], "_n": pdf["_n"], "_pid": pdf["_pid"],
                                "_local": start + within})

    local = ranged.mapInPandas(local_below, schema)
    totals = local.groupBy("_pid", "_m").agg(F.sum("_n").alias("_total"))
    # One row per partition and column: a bounded, tiny window and broadcast.
    before = Window.partitionBy("_m").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", "_m", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    ranks = local.join(F.broadcast(offsets), ["_pid", "_m"]).select(
        "_m", "_v", (F.col("_local") + F.col("_offset")).alias("_below"))
    out = df
    for i, (value, name, larger) in enumerate(specs):
        v = F.col(value).cast(STACKED)
        keyed = out.withColumn("_v", -v if larger else v)
        r = ranks.filter(F.col("_m") == i).select("_v", F.col("_below").alias(name))
        out = keyed.join(r, "_v", "left").drop("_v")
    return out


def count_below(df: DataFrame, value: str, out: str = "below", larger: bool = False, partitions: int | None = None) -> DataFrame:
    """Add ``out``: rows of ``df`` whose non-null ``value`` is strictly smaller
    (``larger=True``: strictly larger) than this row's. Null values get null."""
    if isinstance(df.schema[value].dataType, (T.IntegralType, T.DecimalType)):
        return count_below_many(df, [(value, out, larger)], partitions)
    return _count_below_any(df, value, out, larger, partitions)


def _count_below_any(df: DataFrame, value: str, out: str, larger: bool, partitions: int | None) -> DataFrame:
    """Single-column ranks for any orderable type (text ids included)."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if larger:
        raise ValueError("larger=True needs a numeric column")
    dist = df.filter(F.col(value).isNotNull()).groupBy(F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    ranged = dist.repartitionByRange(n_parts, "_v").sortWithinPartitions("_v").withColumn("_pid", F.spark_partition_id())
    schema = T.StructType(
        [
            T.StructField("_v", dist.schema["_v"].dataType),
            T.StructField("_n", T.LongType()),
            T.StructField("_pid", T.IntegerType()),
            T.StructField("_local", T.LongType()),
        ]
    )

    def local_below(batches):
        carry = 0
        for pdf in batches:
            below = carry + pdf["_n"].cumsum() - pdf["_n"]
            carry += int(pdf["_n"].sum())
            yield pd.DataFrame({"_v": pdf["_v"], "_n": pdf["_n"], "_pid": pdf["_pid"], "_local": below})

    local = ranged.mapInPandas(local_below, schema)
    totals = local.groupBy("_pid").agg(F.sum("_n").alias("_total"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    ranks = local.join(F.broadcast(offsets), "_pid").select("_v", (F.col("_local") + F.col("_offset")).alias(out))
    return df.withColumn("_v", F.col(value)).join(ranks, "_v", "left").drop("_v")
