"""Cluster vectors around centroids exactly, computing few of the distances.

A vector keeps its distances to all centroids from the round that last computed
them. Since then a centroid has moved by some distance in a straight line, however
long its way was, so the old distance is off by that much at most. As long as no
other centroid can have come nearer than the own one, the vector is not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shoplake.llm.storage import stored

#: Whole components up to this size keep squared distances within 64 bits.
LARGEST = 2**26
#: Up to this size, 64-bit floats hold scalar products exactly.
_EXACT_FLOATS = 2**20
#: Covers the rounding of stored distances, which are 32-bit floats.
_SLACK = 1e-6


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid, all whole numbers."""
    size = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    number = np.float64 if size <= _EXACT_FLOATS else np.int64
    if number is np.int64:
        return np.stack([((vectors.astype(number) - c) ** 2).sum(1) for c in centroids], 1)
    x, c = vectors.astype(number), centroids.astype(number)
    return ((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).astype(np.int64)


def _whole_vectors(column: pa.Array, size: int, scale: int) -> np.ndarray:
    x = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).reshape(-1, size)
    if np.abs(x).max(initial=0) > LARGEST:
        raise ValueError(f"vector components can be {LARGEST // scale} at most")
    return x.astype(np.int32)


def assign(vectors: np.ndarray, clusters: np.ndarray, since: np.ndarray, distances: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Bring clusters up to date with the last centroids of ``history``.

    ``history`` has every round's centroids. ``distances`` are those of the rounds
    in ``since`` (-1: never computed). Changes the three arrays in place, and
    returns the places of the vectors whose distances had to be computed.
    """
    now, rows = len(history) - 1, np.arange(len(vectors))
    moved = np.sqrt(((history - history[-1]).astype(np.float64) ** 2).sum(2))
    drift = moved[since] + _SLACK * distances
    lower = distances - drift
    lower[rows, clusters] = np.inf
    upper = distances[rows, clusters] + drift[rows, clusters]
    open_ = np.flatnonzero((since < 0) | (upper >= lower.min(1) * (1 - _SLACK)))
    exact = squared_distances(vectors[open_], history[-1])
    clusters[open_], since[open_], distances[open_] = exact.argmin(1), now, np.sqrt(exact)
    return open_


def cluster_vectors(table: DataFrame, key: str, vector: str, seed_order: Column, size: int = 64, clusters: int = 8, rounds: int = 10, scale: int = 1024) -> DataFrame:
    """(key, cluster, distance, cluster_inertia, inertia, centroid) of every vector.

    Components are multiplied by ``scale`` and rounded down; all later arithmetic is
    on whole numbers, so results don't depend on how rows are spread. The first
    centroids are the vectors that come first by ``seed_order`` (ties: by their
    components). Each round assigns every vector to its nearest centroid (ties: the
    smaller number) and moves each centroid to the mean of its vectors, rounded down;
    one without vectors stays. ``distance`` is squared; inertias are its sums.

    Vectors that are null, of another length, or hold null or non-finite components
    take no part. Repeated rows count each. With fewer vectors than ``clusters``
    there are fewer centroids, and without any the result is empty. Components
    beyond ``LARGEST / scale`` raise an error.
    """
    finite = ~F.exists(F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = table.where((F.size(vector) == size) & finite).select(F.col(key).alias("id"), F.col(vector).alias("v"), seed_order.alias("seed"))
    seeds = [row.v for row in kept.orderBy(F.col("seed").asc_nulls_last(), "v").limit(clusters).select("v").collect()]
    id_type = table.schema[key].dataType
    out = T.StructType([T.StructField(key, id_type), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    if seeds:
        first = _whole_vectors(pa.array(seeds, pa.list_(pa.float64())), size, scale).astype(np.int64)
        blocks, history = _settled(kept.select("id", "v"), first, size, rounds, scale)
        found = stored(blocks.mapInArrow(_assigned_rows(history, out), out))
        blocks.unpersist()
    else:
        history, found = np.zeros((1, 0, size), np.int64), table.sparkSession.createDataFrame([], out)
    # At most one row for each cluster.
    sums = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    about = [(j, int(sums.get(j, 0)), sum(map(int, sums.values())), c.tolist()) for j, c in enumerate(history[-1])]
    about = table.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(about), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _settled(kept: DataFrame, first: np.ndarray, size: int, rounds: int, scale: int) -> tuple[DataFrame, np.ndarray]:
    """Vectors in blocks with their final clusters, and the centroids of all rounds.

    Each round's blocks are made from those of the round before and replace them
    in the cache. Blocks lost with an executor are made again from the table.
    """
    block = T.StructType(
        [T.StructField("ids", T.ArrayType(kept.schema["id"].dataType))]
        + [T.StructField(name, T.BinaryType()) for name in ("vectors", "clusters", "since", "distances")]
        + [T.StructField("sums", T.ArrayType(T.LongType()))]
    )
    names, k = block.names, len(first)
    arrow = to_arrow_schema(block)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if n:
                vectors = _whole_vectors(batch.column(1), size, scale)
                state = [np.zeros(n, np.int32), np.full(n, -1, np.int32), np.zeros((n, k), np.float32)]
                values = [batch.column(0).to_pylist(), vectors.tobytes(), *(a.tobytes() for a in state), [0] * (k * (size + 1))]
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, arrow)], names=names)

    def step(history: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row, vectors, state in _unpacked(batches, k, size):
                old, fresh = state[0].copy(), state[1] < 0
                changed = assign(vectors, *state, history)
                changed = changed[(old != state[0])[changed] | fresh[changed]]
                sums = np.array(row.column(5)[0].values).reshape(k, size + 1).copy()
                ones = np.concatenate([vectors[changed], np.ones((len(changed), 1), np.int32)], 1).astype(np.int64)
                np.add.at(sums, state[0][changed], ones)
                np.subtract.at(sums, old[changed][~fresh[changed]], ones[~fresh[changed]])
                columns = [pa.array([a.tobytes()], pa.binary()) for a in state] + [pa.array([sums.ravel()], arrow.field("sums").type)]
                yield pa.RecordBatch.from_arrays(row.columns[:2] + columns, names=names)

        return run

    history = first[None]
    blocks = kept.mapInArrow(pack, block)
    for _ in range(rounds):
        before, blocks = blocks, blocks.mapInArrow(step(history), block).persist(StorageLevel.MEMORY_AND_DISK)
        # One number for each component of each centroid comes to the driver.
        totals = dict(blocks.select(F.posexplode("sums").alias("place", "x")).groupBy("place").agg(F.sum("x")).collect())
        before.unpersist()
        sums = np.array([totals[i] for i in range(k * (size + 1))], np.int64).reshape(k, size + 1)
        count = sums[:, -1:]
        history = np.concatenate([history, np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), history[-1])[None]])
    return blocks, history


def _unpacked(batches: Iterator[pa.RecordBatch], k: int, size: int) -> Iterator[tuple]:
    """Each block with its vectors and copies of their clusters, rounds and distances."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            vectors, clusters, since, distances = (
                np.frombuffer(row.column(c)[0].as_buffer(), number) for c, number in enumerate((np.int32, np.int32, np.int32, np.float32), 1)
            )
            yield row, vectors.reshape(-1, size), [clusters.copy(), since.copy(), distances.reshape(-1, k).copy()]


def _assigned_rows(history: np.ndarray, out: T.StructType):
    """Assigns the vectors of each block a last time, and unpacks them to one row each."""
    types = [f.type for f in to_arrow_schema(out)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, vectors, state in _unpacked(batches, *history.shape[1:]):
            assign(vectors, *state, history)
            distances = ((vectors - history[-1][state[0]]) ** 2).sum(1)
            columns = [row.column(0)[0].values, pa.array(state[0], types[1]), pa.array(distances, types[2])]
            yield pa.RecordBatch.from_arrays(columns, names=out.names)

    return run
