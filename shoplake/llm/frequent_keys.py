"""Joins that spread the rows of frequent keys over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a frequent key that are kept together.
KEY_ROWS = 1000
#: So many of the most frequent keys are spread. Any other key has a smaller share of the rows than one in so many.
SPREAD_KEYS = 1000


def with_values(rows: DataFrame, values: DataFrame, key: str, count: str) -> DataFrame:
    """All ``rows``, each with the columns of the one row that ``values`` has for its key.

    ``count`` is a column of ``values`` that says how many rows have the key; it is left
    out of the result. Rows with a null key or one that ``values`` lacks get nulls.
    """
    most = values.where(F.col(count) > KEY_ROWS).orderBy(F.desc(count), key).limit(SPREAD_KEYS)
    most = F.broadcast(most.select(key, F.ceil(F.col(count) / KEY_ROWS).alias("__parts")))
    turn = F.col("__turn")
    part = F.when(F.col(key).isNull(), turn).otherwise(F.coalesce(F.pmod(turn, "__parts"), F.lit(0)))
    dealt = rows.withColumn("__turn", F.monotonically_increasing_id()).join(most, key, "left").withColumn("__part", part)
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("__parts", F.lit(1)) - 1))
    copies = values.drop(count).join(most, key, "left").withColumn("__part", every).drop("__parts")
    return dealt.drop("__turn", "__parts").join(copies, [key, "__part"], "left").drop("__part")
