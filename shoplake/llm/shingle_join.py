"""Link texts whose sets of word shingles overlap, and group what is linked.

Two texts are linked when the Jaccard similarity of their sets reaches a
threshold. Texts with the same set are one node from the start. The search then
has three parts:

* Which texts could be linked at all? Put each set's shingles in one global
  order. Two similar sets must share some shingles among the first few of each, so
  a text that shares fewer there with all others together is linked with nothing.
  The order starts with shingles that few texts have, as far as a fixed-size table
  of counts tells, so passages that many unrelated texts quote bring almost nobody
  together.
* Which of these belong in one group? Cut the range of all shingles into a few more
  parts than two similar sets can differ in. Some part then holds the same shingles
  in both, and sets that agree in a part are grouped. Texts that only quote the same
  passage hardly ever agree in one, so groups don't grow together with the input.
* Within each group, an inverted index answers: which texts hold at least T of this text's shingles?
  The longest lists are set aside, the short ones are merged, and the texts that
  these bring forward are looked up in the long lists by binary search.
  Texts that are already known to be connected aren't searched again, so a group of
  near copies costs about one search instead of one for each pair.

All parts are exact: the table of counts, the filter of possible texts and the
groups only decide how much work is done, never which links are found.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.components import components
from shoplake.llm.frequent_keys import with_values
from shoplake.llm.shingles import ShingleSets, mixed
from shoplake.llm.storage import stored

#: Sets are similar from this percentage of shared shingles on.
SIMILAR_PERCENT = 80
#: One in so many shingles of a set is compared beyond the fewest that find every link.
EXTRA_PART = 16
#: Cells of the table that counts shingles by their hash.
COUNT_CELLS = 1 << 20
#: Bits of the filter that says which texts could be linked.
FILTER_BITS = 1 << 26
#: Both tables are put together from so many blocks, each by its own task.
BLOCKS = 16
#: Shingles of a group that one task holds at a time; larger groups are split into blocks.
BLOCK_SHINGLES = 2_000_000
#: Least set size of each size class; a class is about a quarter wide.
SIZE_CLASSES = [1]
while SIZE_CLASSES[-1] < 1 << 40:
    SIZE_CLASSES.append(SIZE_CLASSES[-1] * 5 // 4 + 1)


def least_overlap(size: int, percent: int) -> int:
    """The shingles of a set of ``size`` that any similar set must share."""
    return -(-percent * size // 100)


def extra_first(size: int) -> int:
    """How many more first shingles of a set of ``size`` are compared than one shared one needs."""
    return -(-size // EXTRA_PART)


def least_shared(size: Column, percent: int) -> Column:
    """First shingles that a set of ``size`` shares with any similar set.

    That set has at least ``percent`` of this one's size, and so many extra ones.
    """
    return F.greatest(F.lit(1), F.floor(size * percent / (100 * EXTRA_PART)))


def _sets(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[bytes | None]]]:
    """Each batch with its texts' sets and the fingerprints of these (none for empty sets)."""
    make = ShingleSets()
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            sets = [make(x or "") for x in part.column(column).to_pylist()]
            yield part, sets, [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]


def _new(sets: list[np.ndarray], nodes: list[bytes | None], seen: set[int]) -> Iterator[tuple[np.ndarray, bytes]]:
    """The sets that this task hasn't met before; ``seen`` holds part of each fingerprint."""
    for s, node in zip(sets, nodes):
        if node is not None and (short := short_of(node)) not in seen:
            seen.add(short)
            yield s, node


def short_of(node: bytes) -> int:
    return int.from_bytes(node[:8], "little", signed=True)


def _fingerprints(rows: DataFrame) -> DataFrame:
    """A row for each text (its other columns, ``n_shingles``, ``node``) and, marked by ``block``, this task's counts."""
    keep = len(rows.columns) - 1
    out = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in rows.schema.fields[:keep]]
        + [T.StructField("n_shingles", T.LongType()), T.StructField("short", T.LongType()), T.StructField("node", T.BinaryType()), T.StructField("block", T.IntegerType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen, kinds = np.zeros(COUNT_CELLS, np.uint32), set(), None
        for part, sets, nodes in _sets(batches, keep):
            fresh = [s for s, _ in _new(sets, nodes, seen)]
            if fresh:
                counts += np.bincount(np.concatenate(fresh) % np.uint64(COUNT_CELLS), minlength=COUNT_CELLS).astype(np.uint32)
            kinds = [c.type for c in part.columns[:keep]]
            sizes = pa.array([len(s) for s in sets], pa.int64())
            shorts = pa.array([None if node is None else short_of(node) for node in nodes], pa.int64())
            yield pa.RecordBatch.from_arrays([*part.columns[:keep], sizes, shorts, pa.array(nodes, pa.binary()), pa.nulls(len(sets), pa.int32())], names=out.names)
        if seen:
            blobs = [zlib.compress(block.tobytes(), 1) for block in counts.reshape(BLOCKS, -1)]
            nothing = [pa.nulls(BLOCKS, kind) for kind in [*kinds, pa.int64(), pa.int64()]]
            yield pa.RecordBatch.from_arrays([*nothing, pa.array(blobs, pa.binary()), pa.array(range(BLOCKS), pa.int32())], names=out.names)

    return rows.mapInArrow(run, out)


def _shingle_counts(found: DataFrame) -> np.ndarray:
    """How many sets have a shingle in each cell: a table of fixed size, summed block by block."""

    def total(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, counts = None, np.zeros(COUNT_CELLS // BLOCKS, np.uint64)
        for batch in blocks:
            for block, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts += np.frombuffer(zlib.decompress(blob), np.uint32)
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "node": pa.array([counts.tobytes()], pa.binary())})

    blocks = found.where("block is not null").select("block", "node")
    rows = blocks.groupBy("block").applyInArrow(total, "block int, node binary").collect()
    counts = np.zeros((BLOCKS, COUNT_CELLS // BLOCKS), np.uint64)
    for row in rows:
        counts[row.block] = np.frombuffer(row.node, np.uint64)
    return counts.ravel()


def _first_shingles(texts: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """(shingle, short) for the rarest shingles of each set, as many as :func:`least_shared` needs."""
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, sets, nodes in _sets(batches, 0):
            firsts, shorts = [], []
            for s, node in _new(sets, nodes, seen):
                n = len(s) - least_overlap(len(s), percent) + extra_first(len(s))
                # Sets are sorted by hash, so a stable sort by count orders all sets alike.
                firsts.append(s[np.argsort(shared.value[s % np.uint64(COUNT_CELLS)], kind="stable")[:n]])
                shorts.append(np.full(n, short_of(node), np.int64))
            if firsts:
                yield pa.RecordBatch.from_pydict({"shingle": np.concatenate(firsts).view(np.int64), "short": np.concatenate(shorts)})

    return texts.mapInArrow(run, "shingle long, short long")


def _possible_sets(texts: DataFrame, shorts: DataFrame) -> DataFrame:
    """(short, node, shingles) of each set that passes a filter of fixed size made from ``shorts``."""

    block_bits = FILTER_BITS // BLOCKS

    def mark(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, marks = None, np.zeros(block_bits, bool)
        for batch in rows:
            bit = np.asarray(batch.column("bit"))
            block = int(bit[0]) // block_bits
            marks[bit % block_bits] = True
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "bits": pa.array([np.packbits(marks, bitorder="little").tobytes()], pa.binary())})

    bit = shorts.select(F.pmod("short", F.lit(FILTER_BITS)).alias("bit"))
    marked = bit.groupBy(F.floor(F.col("bit") / block_bits)).applyInArrow(mark, "block int, bits binary").collect()
    bits = np.zeros((BLOCKS, block_bits // 8), np.uint8)
    for row in marked:
        bits[row.block] = np.frombuffer(row.bits, np.uint8)
    bits = bits.ravel()
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, sets, nodes in _sets(batches, 0):
            rows = []
            for s, node in _new(sets, nodes, seen):
                bit = short_of(node) % FILTER_BITS
                if shared.value[bit >> 3] >> (bit & 7) & 1:
                    rows.append((short_of(node), node, s.tobytes()))
            if rows:
                short, node, shingles = zip(*rows)
                yield pa.RecordBatch.from_pydict({"short": pa.array(short, pa.int64()), "node": pa.array(node, pa.binary()), "shingles": pa.array(shingles, pa.binary())})

    return texts.mapInArrow(run, "short long, node binary, shingles binary")


def agreement_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted set, of which any similar set has at least one too.

    A pair is compared in the size class of its smaller set, which fixes into how many
    parts the range of shingles is cut. With more parts of two shingles or more than
    the pair can have differences, one such part is equal in both, and its content is
    the key. A set without enough of them adds its parts of one shingle. If these
    don't suffice either, it adds its lowest shingles. Two similar sets that both
    lack parts share a key of the next kind.
    """
    size, keys, lowest = len(shingles), [], False
    least = least_overlap(size, percent)
    for k in range(bisect_right(SIZE_CLASSES, least) - 1, bisect_right(SIZE_CLASSES, size)):
        smaller, own = SIZE_CLASSES[k + 1] - 1, SIZE_CLASSES[k] <= size < SIZE_CLASSES[k + 1]
        partner = size * 100 // percent if own else smaller
        differ = (size + partner) * (100 - percent) // (100 + percent)
        parts = 1 + 18 * smaller * (100 - percent) // (5 * (100 + percent))
        part = (shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        content = mixed(mixed(np.add.reduceat(shingles, starts) + part[starts]) + np.uint64(k))
        several = np.diff(np.append(starts, size)) > 1
        keys.append(content[several] if several.sum() > differ else content)
        lowest |= len(starts) <= differ
    if lowest:
        keys.append(shingles[: size - least + 1])
    return np.concatenate(keys)


def _grouped_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(short, root) of each set that shares a key with another; ``root`` names its group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                keys = [agreement_keys(np.frombuffer(s, np.uint64), percent) for s in part.column("shingles").to_pylist()]
                shorts = np.repeat(np.asarray(part.column("short")), [len(k) for k in keys])
                yield pa.RecordBatch.from_pydict({"key": np.concatenate(keys).view(np.int64), "short": shorts})

    same = Window.partitionBy("key")
    keyed = sets.select("short", "shingles").mapInArrow(run, "key long, short long")
    links = keyed.select(F.col("short").alias("a"), F.min("short").over(same).alias("b"))
    return components(links).withColumnRenamed("node", "short")


class OverlapSearch:
    """Finds the sets of a group that share at least T shingles with a given one."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        self.owners = owner[order]  # the inverted lists, one after another, each sorted
        self.shingles, first = np.unique(every[order], return_index=True)
        self.bounds = np.append(first, len(every))

    def similar(self, k: int) -> np.ndarray:
        """The numbers of all sets similar to the ``k``-th, itself included."""
        mine = self.sets[k]
        needed = least_overlap(len(mine), self.percent)
        at = np.searchsorted(self.shingles, mine)
        lengths = self.bounds[at + 1] - self.bounds[at]
        shared = lengths > 1
        if shared.sum() < needed:
            return np.array([k])
        at, lengths = at[shared], lengths[shared]
        at = at[np.argsort(lengths, kind="stable")]
        # Long lists only confirm: a set with ``needed`` shingles has some in the short lists.
        n_long = min(needed - 1, int(needed / (0.0085 * np.log2(lengths.max() + 1) + 1)))
        short, long = at[: len(at) - n_long], at[len(at) - n_long :]
        merged = np.concatenate([self.owners[self.bounds[i] : self.bounds[i + 1]] for i in short])
        found, overlap = np.unique(merged, return_counts=True)
        enough = (overlap >= needed - n_long) & (100 * self.sizes[found] >= self.percent * len(mine)) & (100 * len(mine) >= self.percent * self.sizes[found])
        found, overlap = found[enough], overlap[enough]
        for i in long if len(found) > 1 else ():
            owners = self.owners[self.bounds[i] : self.bounds[i + 1]]
            overlap = overlap + (owners[np.minimum(np.searchsorted(owners, found), len(owners) - 1)] == found)
        if len(found) <= 1:
            return found
        return found[100 * overlap >= self.percent * (self.sizes[found] + len(mine) - overlap)]


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of its component's least member.

    A set found by an earlier search is only searched for itself if it lies outside
    the largest component in the end: of two sets linked across components, one does.
    """
    search, root = OverlapSearch(sets, percent), np.arange(len(sets))
    searched = np.zeros(len(sets), bool)

    def visit(k: int) -> None:
        searched[k] = True
        roots = np.unique(root[search.similar(k)])
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[0]

    alone = np.ones(len(sets), bool)
    for k in range(len(sets)):
        if alone[k]:
            visit(k)
            alone &= root != root[k]
    while True:
        largest = np.bincount(root).argmax()
        rest = np.flatnonzero((root != largest) & ~searched)
        if not len(rest):
            return root
        for k in rest[:64]:
            visit(k)


def group_near_copies(table: DataFrame, keep: list[str], text: str = "text", percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The ``keep`` columns, ``n_shingles`` and ``near_copies`` of every row.

    ``near_copies`` is equal for all rows whose texts are connected by links,
    repeated rows and equal texts included. It is null for null texts and texts
    without words, which are linked with nothing.
    """
    texts = table.select(table[text].alias("text"))
    found = stored(_fingerprints(table.select(*[table[c] for c in keep], table[text].alias("__text"))))
    firsts = _first_shingles(texts, _shingle_counts(found), percent)
    same = Window.partitionBy("shingle")
    meeting = firsts.select("short", F.min("short").over(same).alias("least"), F.max("short").over(same).alias("most")).where("least <> most")
    shared = meeting.groupBy("short").agg(F.count("*").alias("shared"))
    sizes = found.where("short is not null").select("short", "n_shingles").distinct()
    enough = stored(shared.join(sizes, "short").where(F.col("shared") >= least_shared(F.col("n_shingles"), percent)).select("short"))
    possible = stored(_possible_sets(texts, enough))
    sets = stored(possible.join(_grouped_sets(possible, percent), "short").select("root", "node", "shingles"))
    blocks = sets.groupBy("root").agg(F.ceil(F.sum(F.length("shingles")) / (8 * BLOCK_SHINGLES)).cast("int").alias("blocks"))
    # In a group of several blocks, a task takes two of them, so that any two sets meet.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = sets.join(blocks, "root").withColumn("own", own).withColumn("other", other)
    dealt = dealt.select("root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "shingles")

    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = {}
        for batch in rows:
            group.update(zip(batch.column("node").to_pylist(), batch.column("shingles").to_pylist()))
        nodes = sorted(group)
        roots = linked([np.frombuffer(group[n], np.uint64) for n in nodes], percent)
        yield pa.RecordBatch.from_pydict({"a": pa.array(nodes, pa.binary()), "b": pa.array([nodes[r] for r in roots], pa.binary())})

    links = dealt.groupBy("root", "low", "high").applyInArrow(search, "a binary, b binary")
    rows = found.where("block is null").select(*keep, "n_shingles", "node")
    roots = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("__copies")).join(components(links), "node", "left")
    return with_values(rows, roots, "node", "__copies").select(*keep, "n_shingles", F.coalesce("root", "node").alias("near_copies"))


def keep_one_of_each(table: DataFrame, key: str, text: str = "text", percent: int = SIMILAR_PERCENT) -> DataFrame:
    """All columns of one row of each group of near copies: the one with the least key.

    Rows without words stay. The table must give the same rows in the same
    partitions whenever it is read, as files do.
    """
    numbered = table.withColumn("__row", F.monotonically_increasing_id())
    grouped = group_near_copies(numbered, [key, "__row"], text, percent)
    order = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.col("__row").alias("row"))
    first = grouped.groupBy(F.coalesce(F.hex("near_copies"), F.col("__row").cast("string"))).agg(F.min(order).alias("first"))
    return numbered.join(first.select(F.col("first.row").alias("__row")), "__row", "left_semi").select(*table.columns)
