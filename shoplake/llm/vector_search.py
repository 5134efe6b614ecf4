"""Exact search for the vectors with the largest inner products, with a KD-tree in each shard.

A tree over a sample cuts space into regions at medians, and every vector goes to
the region it lies in; a region with many vectors has several shards. No vector in a
box can score higher against a query than the box's best corner. So each query is
first taken to a shard of the region with the highest such bound. With the k-th best
score found there, it visits only the shards whose region can still reach that score.
Inside a shard the same rule holds for the boxes of its own tree: a query opens them
from the highest bound down and stops when the next bound is below its k-th best score.

Each vector is held by one shard and is never copied; only queries travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import stored

#: Vectors of a shard, and of a leaf of its tree.
SHARD_ROWS, LEAF_ROWS = 8192, 128
#: Components of all sampled vectors together, and of the corners of all regions' boxes. Both are held by every task.
SAMPLE_NUMBERS, REGION_NUMBERS = 1 << 20, 1 << 16
NO_SCORE = float(-(2**62))


def highest_scores(low: np.ndarray, high: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """For each box and query, the highest inner product that a vector in the box could have."""
    return high @ np.maximum(queries, 0).T + low @ np.minimum(queries, 0).T


class KdTree:
    """A tree over the rows of ``vectors``; node n's children are 2n + 1 and 2n + 2."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int):
        self.low, self.high, self.rows, self.cuts = {}, {}, {}, {}
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            part = vectors[rows]
            self.low[node], self.high[node] = part.min(axis=0), part.max(axis=0)
            widest = (self.high[node] - self.low[node]).argmax()
            if len(rows) <= leaf_rows or self.low[node][widest] == self.high[node][widest]:
                self.rows[node] = rows
                continue
            half = len(rows) // 2
            order = np.argpartition(part[:, widest], half)
            self.cuts[node] = widest, part[order[half], widest]
            waiting += [(2 * node + 1, rows[order[:half]]), (2 * node + 2, rows[order[half:]])]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf on whose side of all cuts each vector lies, whether the tree holds it or not."""
        found, waiting = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if node in self.rows:
                found[rows] = node
                continue
            component, value = self.cuts[node]
            above = vectors[rows, component] >= value
            waiting += [(2 * node + 1, rows[~above]), (2 * node + 2, rows[above])]
        return found

    def bounds(self, queries: np.ndarray) -> dict[int, np.ndarray]:
        """For each node, the highest score that each query could reach in its box."""
        nodes = list(self.low)
        low, high = (np.array([side[n] for n in nodes]) for side in (self.low, self.high))
        return dict(zip(nodes, highest_scores(low, high, queries)))


class Shard:
    """Answers which ``k`` of its vectors score highest with a query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        # Of equal vectors only the k + 1 smallest ids can be among the best.
        seen, kept = {}, []
        for row in np.argsort(ids, kind="stable"):
            copies = seen[key] = seen.get(key := vectors[row].tobytes(), 0) + 1
            if copies <= k + 1:
                kept.append(row)
        self.ids, self.vectors, self.k = ids[kept], vectors[kept], k
        self.tree = KdTree(self.vectors, LEAF_ROWS)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) of each query's best vectors that score ``least`` or more.

        Ties go to smaller ids; vectors with the query's own id are passed over.
        """
        tree, bounds = self.tree, self.tree.bounds(queries)
        for q, query in enumerate(queries):
            worst, best_ids, best = least[q], np.empty(0, np.int64), np.empty(0)
            waiting = [(-bounds[0][q], 0)]
            while waiting and -waiting[0][0] >= worst:
                node = heappop(waiting)[1]
                if node not in tree.rows:
                    for child in (2 * node + 1, 2 * node + 2):
                        if bounds[child][q] >= worst:
                            heappush(waiting, (-bounds[child][q], child))
                    continue
                rows = tree.rows[node]
                scores = self.vectors[rows] @ query
                good = (scores >= worst) & (self.ids[rows] != query_ids[q])
                if good.any():
                    best_ids, best = np.append(best_ids, self.ids[rows][good]), np.append(best, scores[good])
                    first = np.lexsort((best_ids, -best))[: self.k]
                    best_ids, best = best_ids[first], best[first]
                    worst = max(worst, best[-1]) if len(best) == self.k else worst
            yield best_ids, best


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) for each component as a double; null if a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), width)


class Regions:
    """Regions of space with tight boxes around their vectors, each split into shards."""

    def __init__(self, vectors: DataFrame, width: int):
        rows, self.width = vectors.count(), width
        # Distinct rows have evenly spread hashes, so about as many are drawn as asked for.
        share = min(1.0, SAMPLE_NUMBERS / (width * max(rows, 1)))
        drawn = vectors.where(F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 32)) < int(share * (1 << 32)))
        sample = np.concatenate([np.zeros((0, width)), *(_matrix(c, width) for c in drawn.select("vector").toArrow().column(0).chunks)])
        regions = max(1, min(REGION_NUMBERS // width, -(-rows // SHARD_ROWS)))
        self.tree = KdTree(sample if len(sample) else np.zeros((1, width)), -(-len(sample) // regions))
        self.leaves = np.array(sorted(self.tree.rows))
        self.shards = np.ones(len(self.leaves), np.int64)
        self.low, self.high = np.zeros((2, len(self.leaves), width))
        corners = self.dealt(vectors).select("region", F.posexplode("vector").alias("at", "x"))
        corners = corners.groupBy("region", "at").agg(F.count("*").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).toArrow()
        region, at, n, low, high = (np.asarray(column) for column in corners.columns)
        self.low[region, at], self.high[region, at] = low, high
        self.shards[:] = 0
        self.shards[region] = -(-n // SHARD_ROWS)

    def dealt(self, vectors: DataFrame) -> DataFrame:
        """The vectors with the ``region`` and ``shard`` that hold them."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                region = np.searchsorted(self.leaves, self.tree.leaves(_matrix(batch.column("vector"), self.width)))
                yield _visits(batch, region, np.asarray(batch.column("row")) % self.shards[region])

        return vectors.select(*VISITOR).mapInArrow(run, VISITS)

    def _bounds(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each query's bound for each region, and the region and shard that it visits first."""
        bounds = highest_scores(self.low, self.high, _matrix(batch.column("vector"), self.width)).T
        bounds[:, self.shards == 0] = -np.inf
        region = bounds.argmax(axis=1)
        return bounds, region, np.asarray(batch.column("row")) % self.shards[region]

    def first_visits(self, queries: DataFrame) -> DataFrame:
        """Each query with the shard that it visits first."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _visits(batch, *self._bounds(batch)[1:])

        return queries.select(*VISITOR).mapInArrow(run, VISITS)

    def other_visits(self, queries: DataFrame) -> DataFrame:
        """Each query with all other shards in which a vector could reach its ``least`` score."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bounds, first_region, first_shard = self._bounds(batch)
                within = bounds >= np.asarray(batch.column("least"))[:, None]
                for region in np.flatnonzero(within.any(axis=0)):
                    for shard in range(self.shards[region]):
                        visitors = np.flatnonzero(within[:, region] & ((first_region != region) | (first_shard != shard)))
                        yield _visits(batch.take(pa.array(visitors)), np.full(len(visitors), region), np.full(len(visitors), shard))

        return queries.select(*VISITOR).mapInArrow(run, VISITS)


VISITOR = ["row", "id", "vector", "least"]
VISITS = "row long, id long, vector array<double>, least double, region long, shard long"


def _visits(batch: pa.RecordBatch, region: np.ndarray, shard: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(region, pa.int64()), pa.array(shard, pa.int64())], names=[*VISITOR, "region", "shard"])


def _search(vectors: DataFrame, queries: DataFrame, shards: int, width: int, k: int) -> DataFrame:
    """(row, id, vector, ids, scores) for each visit of a query to a shard.

    A task holds one shard at a time; the queries stream past it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, own, index = None, [], None
        for batch in batches:
            place = np.stack([np.asarray(batch.column(name)) for name in ("region", "shard", "asks")])
            starts = np.flatnonzero(np.append(True, (place[:, 1:] != place[:, :-1]).any(axis=0)))
            for start, end in zip(starts, np.append(starts[1:], batch.num_rows)):
                part = batch.slice(start, end - start)
                ids, matrix = np.asarray(part.column("id")), _matrix(part.column("vector"), width)
                if (there := tuple(place[:2, start])) != here:
                    here, own, index = there, [], None
                if not place[2, start]:
                    own.append((ids, matrix))
                    continue
                if own and index is None:
                    index = Shard(*map(np.concatenate, zip(*own)), k)
                best = list(index.best(ids, matrix, np.asarray(part.column("least")))) if index else [((), ())] * len(ids)
                found = [pa.array([b[0] for b in best], pa.list_(pa.int64())), pa.array([np.asarray(b[1], np.int64) for b in best], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*part.select(["row", "id", "vector"]).columns, *found], names=["row", "id", "vector", "ids", "scores"])

    both = vectors.withColumn("asks", F.lit(0)).unionByName(queries.withColumn("asks", F.lit(1)))
    met = both.repartition(shards, "region", "shard").sortWithinPartitions("region", "shard", "asks")
    return met.mapInArrow(run, "row long, id long, vector array<double>, ids array<long>, scores array<long>")


def nearest(table: DataFrame, key: str, vector: str, is_query: Column, k: int, scale: int = 256) -> DataFrame:
    """(query_id, rank, ``key``, score): the ``k`` vectors with the highest inner products
    with each row that ``is_query`` marks, over whole numbers made by :func:`whole_numbers`.

    Rows without a key or a usable vector take no part. Repeated rows count once.
    Of vectors of unequal length, the shorter ones count as filled up with zeros.
    With fewer than ``k`` other vectors all of them are returned. Scores are exact
    as long as all sums of products stay below 2**53.
    """
    usable = table.select(F.col(key).alias("id"), whole_numbers(F.col(vector), scale).alias("vector"), is_query.alias("asks"))
    usable = usable.where("id is not null and vector is not null")
    width = max(usable.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    usable = stored(usable.withColumn("vector", filled).distinct())
    # Stored rows keep their places, so these numbers stay the same.
    usable = usable.withColumn("row", F.monotonically_increasing_id()).withColumn("least", F.lit(NO_SCORE))
    regions = Regions(usable, width)
    vectors, shards = regions.dealt(usable), max(1, int(regions.shards.sum()))
    first = stored(_search(vectors, regions.first_visits(usable.where("asks")), shards, width, k))
    reached = F.when(F.size("scores") == k, F.element_at("scores", -1).cast("double"))
    others = _search(vectors, regions.other_visits(first.withColumn("least", F.coalesce(reached, F.lit(NO_SCORE)))), shards, width, k)
    found = first.unionByName(others).select("row", F.col("id").alias("query_id"), F.explode(F.arrays_zip("ids", "scores")).alias("hit"))
    found = found.select("row", "query_id", F.col("hit.ids").alias("id"), F.col("hit.scores").alias("score"))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
