"""The lake's Parquet tables: silver, quarantine and gold, partitioned by date.

Writers append or replace whole date partitions; readers always use the fixed
schema, so a partition holding only unknown dates reads as a null date rather
than an inferred ``void`` column.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.schemas import QUARANTINE_COLUMNS, QUARANTINE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, columns, may_lack: bool = False) -> DataFrame:
    """Read a date-partitioned table with its schema, columns in contract order.

    A folder that does not exist is an error, so that a misspelled path never
    passes for an empty table. With ``may_lack`` it reads as one.
    """
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if not may_lack or ("PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err)):
            raise
        df = spark.createDataFrame([], schema)
    return df.select(*columns)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver rows with ``event_date`` recovered from the folder names."""
    return read_partitioned(spark, path, SILVER_SCHEMA, SILVER_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, QUARANTINE_SCHEMA, QUARANTINE_COLUMNS)


def _by_date(df: DataFrame, column: str, small: bool = False) -> DataFrame:
    # Making a file takes longer than filling it with few rows, so these are dealt to all tasks.
    if small:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, column)
    # Cluster rows by date so each task writes few partitions, while adaptive
    # execution splits a large date over several tasks of the advisory size;
    # a plain repartition by date would send a whole date to one task.
    return df.hint("rebalance", column)


def write_silver(df: DataFrame, path: str, column: str = "event_date", small: bool = False) -> None:
    """Append rows to silver, one folder per event date (a plain append)."""
    _by_date(df.select(*SILVER_COLUMNS), column, small).write.mode("append").partitionBy(column).parquet(path)


def write_quarantine(df: DataFrame, path: str, column: str = "event_date", small: bool = False) -> None:
    """Append rejected rows; rows without a date go to the default partition."""
    _by_date(df.select(*QUARANTINE_COLUMNS), column, small).write.mode("append").partitionBy(column).parquet(path)


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Overwrite exactly the partitions present in ``df``, leaving the others."""
    (
        _by_date(df, column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def replace_table(df: DataFrame, path: str, partition: str | None = None) -> None:
    """Overwrite a whole table."""
    if partition:
        df = _by_date(df, partition)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


def stored_ids(spark: SparkSession, *paths: str) -> DataFrame:
    """Event ids, possibly repeated, held by any of the given silver or quarantine folders.

    Before the first ingest there are no such folders, and so no ids.
    """
    id_schema = T.StructType([T.StructField("event_id", T.StringType()), T.StructField("event_date", T.DateType())])
    ids = None
    for p in paths:
        part = read_partitioned(spark, p, id_schema, ["event_id"], may_lack=True)
        ids = part if ids is None else ids.unionByName(part)
    return ids


class KeptRows:
    """What ``load`` finds in stored tables, for a writer that adds batch after batch.

    The tables are read once. After that, the rows of each stored batch are kept in the
    executors, so that a batch costs the same however many files there are by then.
    Nothing else may add events to the tables meanwhile.
    """

    #: So many batches are kept apart before they are put together.
    PIECES = 16

    def __init__(self, load: Callable[[SparkSession], DataFrame]) -> None:
        self.load = load
        self.pieces: list[DataFrame] = []

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.pieces:
            self.pieces = [self.load(spark).localCheckpoint()]
        elif len(self.pieces) > self.PIECES:
            self.pieces = [self._all().coalesce(spark.sparkContext.defaultParallelism).localCheckpoint()]
        return self._all()

    def _all(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self.pieces)

    def add(self, rows: DataFrame) -> None:
        """Rows that the tables hold now, too."""
        self.pieces.append(rows.coalesce(1).localCheckpoint())

    def forget(self) -> None:
        """Read the tables again next time, as after a write that failed."""
        self.pieces = []


class StoredIds(KeptRows):
    """Event ids held by silver and quarantine."""

    def __init__(self, *paths: str) -> None:
        super().__init__(lambda spark: stored_ids(spark, *paths).distinct())


# Largest number of distinct batch ids shipped to every task to filter the
# stored ids before the anti-join.
BROADCAST_IDS = 2_000_000


def drop_known_ids(batch: DataFrame, known_ids: DataFrame, key: str = "event_id", broadcast_limit: int | None = None) -> DataFrame:
    """Rows of ``batch`` whose id is not among ``known_ids``; null matches null.

    With ``broadcast_limit``, the batch's distinct ids are counted; if they fit,
    they are broadcast to filter the stored ids where they lie, so the history
    is never shuffled and only its matching ids meet the batch. Beyond the
    limit both sides are shuffled by id.
    """
    k = known_ids.select(F.col(key).alias("_known"))
    if broadcast_limit is not None:
        ids = batch.select(F.col(key).alias("_id")).distinct()
        if ids.count() <= broadcast_limit:
            k = k.join(F.broadcast(ids), k["_known"].eqNullSafe(ids["_id"]), "left_semi")
            return batch.join(F.broadcast(k), batch[key].eqNullSafe(k["_known"]), "left_anti")
    return batch.join(k, batch[key].eqNullSafe(k["_known"]), "left_anti")


def with_ids(rows: DataFrame, ids: DataFrame, key: str = "event_id", broadcast_limit: int = BROADCAST_IDS) -> DataFrame:
    """Stored ``rows`` whose id is among ``ids``; a null id matches nothing.

    Up to ``broadcast_limit`` distinct ids are broadcast, so that stored rows are
    filtered where they lie; beyond it both sides are shuffled by id.
    """
    ids = ids.select(key).distinct()
    return rows.join(F.broadcast(ids) if ids.count() <= broadcast_limit else ids, key, "left_semi")
