"""Order-dependent work over long, skewed sequences without one task per key.

Rows of a key that share a second are counted together first. Windows then cover
one key and day at a time, so even a crawler's timeline sorts at most a day's
seconds in one place. A small table with one row per key and day carries what
the next day needs to know.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def _day(ts: str) -> Column:
    return F.floor(F.col(ts) / DAY_SECONDS)


def consecutive_pairs(df: DataFrame, keys: Sequence[str], ts: str, value: str) -> DataFrame:
    """Counts of (value, next value) over consecutive rows of each key.

    Rows are ordered by ``ts`` (seconds), then by ``value``, nulls last. Keys must
    be non-null. Returns ``from_value``, ``to_value``, ``n``.
    """
    steps = df.groupBy(*keys, F.col(ts).alias("_ts"), F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    place = F.struct(F.col("_ts").isNull(), F.col("_ts"), F.col("_value").isNull(), F.col("_value").alias("value"))
    steps = steps.withColumn("_day", _day("_ts")).withColumn("_place", place)
    following = F.lead("_place").over(Window.partitionBy(*keys, "_day").orderBy("_place"))
    same = F.struct(F.col("_value").alias("from_value"), F.col("_value").alias("to_value"), (F.col("_n") - 1).alias("n"))
    onward = F.struct(F.col("_value").alias("from_value"), F.col("_next.value").alias("to_value"), F.col("_next").isNotNull().cast("long").alias("n"))
    within = steps.withColumn("_next", following).select(F.inline(F.array(same, onward)))
    days = steps.groupBy(*keys, "_day").agg(F.min("_place").alias("_first"), F.max("_place").alias("_last"))
    days = days.withColumn("_next", F.lead("_first").over(Window.partitionBy(*keys).orderBy(F.col("_day").asc_nulls_last())))
    across = days.where("_next is not null").select(F.col("_last.value").alias("from_value"), F.col("_next.value").alias("to_value"), F.lit(1).cast("long").alias("n"))
    return within.where("n > 0").unionByName(across).groupBy("from_value", "to_value").agg(F.sum("n").alias("n"))


def inactivity_sessions(df: DataFrame, key: str, ts: str, gap: int, label: str) -> DataFrame:
    """Sessions of each key from times: a pause of more than ``gap`` between
    consecutive rows of a key starts a new one.

    ``ts`` is a count of seconds. Returns ``key``, ``session_start``,
    ``session_end``, ``events`` and ``labels``, the number of distinct non-null
    ``label`` values in the session. Keys and times must be non-null.
    """
    seconds = df.groupBy(key, F.col(ts).alias("_ts"), F.col(label).alias("_label")).agg(F.count("*").alias("_n")).withColumn("_day", _day("_ts"))
    in_day = Window.partitionBy(key, "_day").orderBy("_ts")
    seconds = seconds.withColumn("_start", F.when(F.col("_ts") - F.lag("_ts").over(in_day) > gap, F.col("_ts")))
    # Null until the day's first pause: these rows belong to the run that the day opens with.
    seconds = seconds.withColumn("_start", F.max("_start").over(in_day))
    by_day = Window.partitionBy(key).orderBy("_day")
    days = seconds.groupBy(key, "_day").agg(F.min("_ts").alias("_first"), F.max("_ts").alias("_last"), F.max("_start").alias("_latest"))
    continued = F.coalesce(F.col("_first") - F.lag("_last").over(by_day) <= gap, F.lit(False))
    days = days.withColumn("_own", F.when(~continued, F.col("_first")))
    before = F.last(F.coalesce("_latest", "_own"), ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(key, "_day", F.coalesce("_own", before).alias("_opening"))
    rows = seconds.join(days, [key, "_day"]).withColumn("session_start", F.coalesce("_start", "_opening"))
    return rows.groupBy(key, "session_start").agg(
        F.max("_ts").alias("session_end"), F.sum("_n").alias("events"), F.count_distinct("_label").alias("labels")
    )


def latest_before(df: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Each row with ``latest``: time and ``value`` of the key's last row that has a value, itself included.

    ``df`` has one row per key and second. ``latest`` is a struct (``ts``, ``value``),
    null where the key had no value so far.
    """
    rows = df.withColumn("_day", _day(ts)).withColumn("_seen", F.when(F.col(value).isNotNull(), F.struct(F.col(ts).alias("ts"), F.col(value).alias("value"))))
    days = rows.groupBy(key, "_day").agg(F.max("_seen").alias("_seen"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "_day", F.max("_seen").over(earlier).alias("_before"))
    today = F.max("_seen").over(Window.partitionBy(key, "_day").orderBy(ts))
    return rows.withColumn("_today", today).join(days, [key, "_day"], "left").select(*df.columns, F.coalesce("_today", "_before").alias("latest"))
