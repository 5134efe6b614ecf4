"""Pack tokenized texts into training sequences of one length, with little room left.

Only texts longer than a sequence are cut. What to put together is planned on the
histogram of piece lengths: best-fit decreasing places all pieces of one length at
a time, so planning takes as long for a billion pieces as for a thousand. Each
piece then takes the slot that is planned for its rank among pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.storage import stored
from shoplake.llm.texts import flat_map_texts
from shoplake.llm.word_tokens import word_tokenizer

SEQUENCE_TOKENS = 2048

PIECE = T.StructType(
    [
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ]
)


def cut_texts(table: DataFrame, keep: list[str], tokenizer_file: str, size: int, end_id: int, text: str = "text") -> DataFrame:
    """The pieces of every text: its ids and ``end_id``, cut where longer than ``size``.

    A null or empty text is a piece of the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def make() -> Callable[[str], list[tuple]]:
        tokenizer = word_tokenizer(tokenizer_file)

        def cut(content: str) -> list[tuple]:
            ids = tokenizer.encode(content) + end
            parts = (ids[i : i + 4 * size] for i in range(0, len(ids), 4 * size))
            return [(k, k * size, len(part) // 4, zlib.crc32(part)) for k, part in enumerate(parts)]

        return cut

    return flat_map_texts(table, keep, text, PIECE, make)


def plan_slots(counts: dict[int, int], size: int) -> np.ndarray:
    """Best-fit decreasing over ``counts`` of pieces by length.

    A row (length, first rank, pieces a sequence, first sequence, offset) says: from
    that rank on, pieces of that length fill so many places in each sequence from
    the first one on, starting at that offset. Rows are sorted by length and rank.
    """
    room: list[tuple[int, int, int]] = []  # (room left, first sequence, sequences), the tightest first
    slots, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(room, (length,))
            if at < len(room):
                free, first, n = room.pop(at)
            else:
                free, first, n = size, sequences, -(-left // (size // length))
                sequences += n
            each = min(free // length, left)
            used = min(n, left // each)
            slots.append((length, rank, each, first, size - free))
            if free - each * length:
                insort(room, (free - each * length, first, used))
            if used < n:
                insort(room, (free, first + used, n - used))
            rank += used * each
            left -= used * each
    return np.array(sorted(slots), np.int64).reshape(-1, 5)


def ranked_by_length(pieces: DataFrame) -> DataFrame:
    """Adds ``rank``, which numbers the pieces of each length from 0 without gaps.

    Pieces are numbered within each partition and length; a running sum of the
    counts by partition shifts them. So no task gets all pieces of a frequent length.
    """
    numbered = pieces.withColumn("__part", F.spark_partition_id())
    counts = numbered.groupBy("length", "__part").count()
    before = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("length", "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__shift"))
    within = Window.partitionBy("length", "__part").orderBy(*[c for c in pieces.columns if c != "length"])
    numbered = numbered.withColumn("__row", F.row_number().over(within) - 1)
    return numbered.join(shifts, ["length", "__part"]).select(*pieces.columns, (F.col("__shift") + F.col("__row")).alias("rank"))


def pack_texts(
    table: DataFrame, key: str, tokenizer_file: str, text: str = "text", size: int = SEQUENCE_TOKENS, end_id: int = 0
) -> DataFrame:
    """``key`` and every piece of each text, with its ``sequence_id`` and ``offset`` there.

    Null and repeated keys are fine: each row is packed by itself. Of the table's
    other columns none plays a part.
    """
    pieces = stored(cut_texts(table, [key], tokenizer_file, size, end_id, text))
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    slots = plan_slots(counts, size)
    ranked = ranked_by_length(pieces)
    at = len(ranked.columns) - 1
    length_at = ranked.columns.index("length")
    out = T.StructType(ranked.schema.fields[:at] + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = slots[:, 0] << 48 | slots[:, 1]
        for batch in batches:
            length, rank = (np.asarray(batch.column(i).to_numpy(zero_copy_only=False), np.int64) for i in (length_at, at))
            _, first_rank, each, sequence, offset = slots[np.searchsorted(firsts, length << 48 | rank, "right") - 1].T
            places = [pa.array(sequence + (rank - first_rank) // each), pa.array(offset + (rank - first_rank) % each * length)]
            yield pa.RecordBatch.from_arrays(batch.columns[:at] + places, names=out.names)

    return ranked.mapInArrow(place, out)
