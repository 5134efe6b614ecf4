"""Cut the lineage of intermediate tables, so that lost executors cost no long recomputation."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame


def stored(table: DataFrame) -> DataFrame:
    """The table's rows as written to the checkpoint folder that the cluster shares.

    The session names the folder in ``spark.checkpoint.dir`` or was given one by
    ``SparkContext.setCheckpointDir``. Later reads see the same rows in the same
    partitions, which values such as partition numbers can rely on.
    """
    context = table.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = table.sparkSession.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(folder)
    return table.checkpoint()


def as_parquet(table: DataFrame) -> DataFrame:
    """The table written to a new Parquet folder beside the checkpoints, and read again."""
    session = table.sparkSession
    folder = session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()
    if folder is None:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    path = f"{folder.rstrip('/')}/table-{uuid4().hex}"
    table.write.parquet(path)
    return session.read.parquet(path)
