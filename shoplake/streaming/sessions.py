"""Session metrics maintained over a stream of silver rows.

A streaming aggregation keyed by ``(user_id, session_id)`` keeps each
session's running counts, first and last event and time span in the state
store of the checkpoint, so a session spanning batches or dates is updated
whenever new rows of it arrive, and a restart resumes from that state. Every
batch's updated sessions are appended to a change log partitioned by batch;
the current table is the latest row of each session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import clock_text, event_seconds
from shoplake.operators.validate import conform
from shoplake.schemas import EVENT_TYPES, SESSION_COLUMNS, SILVER_SCHEMA
from shoplake.sources import lake
from shoplake.streaming.ingest import run_stream

KEYS = ["user_id", "session_id"]


def session_state(silver: DataFrame) -> DataFrame:
    """Mergeable per-session aggregates; works on a stream and on a table."""
    ts = event_seconds("event_date", "event_time")
    t = F.col("event_type")
    counts = [F.count_if(t == name).alias(f"n_{name}") for name in EVENT_TYPES]
    return silver.groupBy(*KEYS).agg(
        F.min("event_date").alias("event_date"),
        F.count(F.lit(1)).alias("total_events"),
        F.min(F.struct(ts.alias("ts"), t.alias("event_type"))).alias("_first"),
        F.max(F.struct(ts.alias("ts"), t.alias("event_type"))).alias("_last"),
        *counts,
    )


def session_rows(state: DataFrame) -> DataFrame:
    """Session metrics columns from the aggregates of :func:`session_state`."""
    entries = F.array(*[F.struct(F.lit(name).alias("event_type"), F.col(f"n_{name}").alias("events")) for name in EVENT_TYPES])
    present = F.filter(entries, lambda e: e["events"] > 0)
    keyed = F.col("user_id").isNotNull() & F.col("session_id").isNotNull()
    out = state.select(
        *KEYS,
        "event_date",
        F.col("total_events").cast("long").alias("total_events"),
        F.col("_first.event_type").alias("first_event_type"),
        F.col("_last.event_type").alias("last_event_type"),
        F.size(present).cast("long").alias("unique_event_types"),
        clock_text(F.col("_first.ts")).alias("session_start_time"),
        clock_text(F.col("_last.ts")).alias("session_end_time"),
        (F.col("_last.ts") - F.col("_first.ts")).alias("session_duration_seconds"),
        F.when(keyed, F.map_from_entries(F.array_sort(present))).alias("event_count_per_type"),
    )
    return conform(out, SESSION_COLUMNS)


def streaming_session_metrics(
    spark: SparkSession, source: str, changes: str, checkpoint: str, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Stream silver Parquet files from ``source`` (oldest first) and keep the
    session table current; returns the latest state of every session."""
    reader = spark.readStream.schema(SILVER_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    state = session_state(reader.parquet(source))

    def write(batch: DataFrame, batch_id: int) -> None:
        lake.replace_partitions(batch.withColumn("batch_id", F.lit(batch_id)), changes, "batch_id")

    run_stream(spark, state.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    log = spark.read.parquet(changes)
    latest = log.withColumn("_latest", F.max("batch_id").over(Window.partitionBy(*KEYS)))
    return session_rows(latest.filter(F.col("batch_id") == F.col("_latest")))
