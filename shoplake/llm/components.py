"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.frequent_keys import with_values
from shoplake.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected ``links`` (a, b), root being the least node it reaches.

    Nodes can be of any type with an order. Alternates two steps until nothing
    changes: link each node's larger neighbours with its least one, then its
    smaller ones. Both keep what is connected, and turn each component into a star
    around its least node within a few steps, long chains too. A null never links.
    """
    links = stored(links.select("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("links")).withColumn("least", F.least("a", "least"))
        # The centre of a large star has as many links as the star has nodes.
        larger = with_values(both.where("b > a"), least, "a", "links").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        others = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(least.withColumnRenamed("least", "b").unionByName(others).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
