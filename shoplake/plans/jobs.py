"""Batch jobs of the lake: ingest, gold tables, merges, backfills and upkeep.

Every job takes the session and its folders as arguments and is idempotent:
running it again over the same input changes nothing. Silver and quarantine
are Parquet folders partitioned by ``event_date``; the gold tables are
``sessions``, ``product_day`` and ``daily`` below one gold folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.columns import event_seconds
from shoplake.functions.rules import VALID, default_rules
from shoplake.operators.clean import lowercase_columns
from shoplake.operators.metrics import business_metrics, product_metrics
from shoplake.operators.sessions import SESSION_KEYS, session_metrics
from shoplake.plans.refine import quarantine_rows, refine_events, silver_rows
from shoplake.schemas import DAILY_COLUMNS, SESSION_COLUMNS
from shoplake.sources import lake
from shoplake.sources.files import land_new_files
from shoplake.sources.raw import parse_json_lines, read_lines, read_raw_events


def lake_paths(lake_root: str) -> dict[str, str]:
    root = lake_root.rstrip("/")
    return {
        "silver": f"{root}/silver",
        "quarantine": f"{root}/quarantine",
        "sessions": f"{root}/gold/sessions",
        "product_day": f"{root}/gold/product_day",
        "daily": f"{root}/gold/daily",
    }


def store_refined(
    spark: SparkSession,
    refined: DataFrame,
    lake_root: str,
    run_at: datetime,
    counts: dict[str, int] | None = None,
    stored_ids: lake.StoredIds | None = None,
    beside: Callable[[DataFrame, list], None] | None = None,
) -> None:
    """Append refined events to silver (valid) and quarantine (rejected),
    skipping ids either table already holds, so a re-run adds nothing.

    The classified batch feeds two sinks, so it is persisted once and released.
    ``beside``, if given, is called while the rows are written, with the new silver rows
    and the event dates of all valid rows of the batch (at most one per day), stored
    earlier or not: a batch that is replayed after a stop reports its dates again.

    ``counts``, if given, gets the number of rows stored as ``valid`` and for each
    reason of rejection. They are counted while the rows are written.

    ``stored_ids`` are those of a writer that stores many batches; they grow by this one.
    """
    paths = lake_paths(lake_root)
    stored_ids = stored_ids or lake.StoredIds(paths["silver"], paths["quarantine"])
    known = stored_ids.read(spark)
    refined = refined.persist(StorageLevel.MEMORY_AND_DISK)
    fresh = refined
    try:
        # Each id is in the batch once. Few ids are broadcast, so that the stored ones are not shuffled.
        dates = F.collect_set(F.when(F.col("status") == VALID, F.col("event_date")))
        rows, touched = refined.agg(F.count("*"), dates).first()
        few = rows <= lake.BROADCAST_IDS
        ids = refined.select(F.col("event_id").alias("_id"))
        held = known.join(F.broadcast(ids) if few else ids, F.col("event_id").eqNullSafe(F.col("_id"))).select(F.col("_id").alias("_held"))
        held = F.broadcast(held) if few else held.localCheckpoint()
        if few or not held.isEmpty():
            fresh = refined.join(held, F.col("event_id").eqNullSafe(F.col("_held")), "left_anti")
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        others = [lambda: stored_ids.add(refined.select("event_id"))]
        if beside is not None:
            others.append(lambda: beside(silver_rows(fresh, run_at), touched))
        _write_refined(fresh, paths, run_at, counts, others, small=few)
    except BaseException:
        stored_ids.forget()
        raise
    finally:
        if fresh is not refined:
            fresh.unpersist()
        refined.unpersist()


def refine_new_events(spark: SparkSession, raw: DataFrame, *tables: str) -> DataFrame:
    """Refined events of ``raw`` whose ids no table at the paths ``tables`` holds yet.

    Only ids are compared with the stored ones. If few are new, the other events are
    dropped before they are shuffled. The result doesn't depend on the tables any more, so
    it stays cached while they are written to.
    """
    known = lake.stored_ids(spark, *tables)
    if known.isEmpty():
        return refine_events(raw)
    raw = lowercase_columns(raw)
    ids = raw.select("event_id", F.lit(False).alias("held")).union(known.select("event_id", F.lit(True)))
    met = ids.groupBy("event_id").agg(F.max("held").alias("held"), F.min("held").alias("only_held")).where("not only_held")
    met = met.select("event_id", "held").localCheckpoint()
    new = met.where("not held").select(F.col("event_id").alias("_new"))
    if new.count() <= lake.BROADCAST_IDS:
        return refine_events(raw.join(F.broadcast(new), F.col("event_id").eqNullSafe(F.col("_new")), "left_semi"))
    return refine_events(raw, held=met.where("held"))


def store_new_events(
    spark: SparkSession, raw: DataFrame, lake_root: str, run_at: datetime, counts: dict[str, int] | None = None
) -> None:
    """Refine raw events over the whole input and append those whose ids are new to silver
    (valid) and quarantine (rejected), so a re-run adds nothing. ``counts`` is as in
    :func:`store_refined`."""
    paths = lake_paths(lake_root)
    fresh = refine_new_events(spark, raw, paths["silver"], paths["quarantine"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_refined(fresh, paths, run_at, counts)
    finally:
        fresh.unpersist()


def at_once(spark: SparkSession, *jobs: Callable[[], None]) -> None:
    """Run small jobs at the same time, since they take longer to plan and commit than to run."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        for job in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]:
            job.result()


def _write_refined(
    fresh: DataFrame,
    paths: dict[str, str],
    run_at: datetime,
    counts: dict[str, int] | None,
    others: Sequence[Callable[[], None]] = (),
    small: bool = False,
) -> None:
    """Store refined events in both tables, and run ``others`` meanwhile."""
    stored, rejected = Observation(), Observation()
    by_reason = [F.count_if(F.col("invalid_reasons") == reason).alias(reason) for reason, _ in default_rules()]
    at_once(
        fresh.sparkSession,
        lambda: lake.write_silver(silver_rows(fresh, run_at).observe(stored, F.count("*").alias(VALID)), paths["silver"], "event_date", small),
        lambda: lake.write_quarantine(quarantine_rows(fresh, run_at).observe(rejected, *by_reason), paths["quarantine"], "event_date", small),
        *others,
    )
    if counts is not None:
        counts.update({**stored.get, **rejected.get})


def ingest_raw_to_silver(
    spark: SparkSession, landing: str, lake_root: str, run_at: datetime, counts: dict[str, int] | None = None
) -> DataFrame:
    """Web feed: read landing JSON files with the raw schema, refine them over
    the whole input and store silver and quarantine. Returns silver as stored;
    ``counts`` is as in :func:`store_refined`."""
    store_new_events(spark, read_raw_events(spark, landing, with_file=False), lake_root, run_at, counts)
    return lake.read_silver(spark, lake_paths(lake_root)["silver"])


def ingest_json_lines_to_silver(
    spark: SparkSession, landing: str, lake_root: str, run_at: datetime, counts: dict[str, int] | None = None
) -> DataFrame:
    """App feed: parse raw JSON Lines text (tolerating drift and bad lines),
    refine and store silver and quarantine. Returns silver as stored; ``counts`` is
    as in :func:`store_refined`."""
    parsed = parse_json_lines(read_lines(spark, landing)).drop("file_name")
    store_new_events(spark, parsed, lake_root, run_at, counts)
    return lake.read_silver(spark, lake_paths(lake_root)["silver"])


def append_silver(spark: SparkSession, raw: DataFrame, silver_path: str, run_at: datetime) -> DataFrame:
    """Plain append of the valid refined rows of ``raw``: no id check, so the
    same rows appended again are doubled with the new run time."""
    lake.write_silver(silver_rows(refine_events(raw), run_at), silver_path)
    return lake.read_silver(spark, silver_path)


def write_quarantine_job(spark: SparkSession, raw: DataFrame, quarantine_path: str, run_at: datetime) -> DataFrame:
    """Append the rejected refined rows of ``raw`` with their reason."""
    lake.write_quarantine(quarantine_rows(refine_events(raw), run_at), quarantine_path)
    return lake.read_quarantine(spark, quarantine_path)


# The partition column of each gold table.
GOLD_PARTITIONS = {"sessions": "event_date", "product_day": "date", "daily": "date"}


def gold_tables(silver: DataFrame) -> dict[str, DataFrame]:
    return {
        "sessions": session_metrics(silver),
        "product_day": product_metrics(silver),
        "daily": business_metrics(silver),
    }


def build_gold_tables(spark: SparkSession, silver_path: str, gold_root: str) -> DataFrame:
    """Write the session, product-day and daily tables from one silver snapshot,
    replacing earlier versions. Returns the row count of each written table.

    All are partitioned by date, sessions by the one they start on: the layout that
    :func:`refresh_gold_for_dates` and the daily stream update in place."""
    silver = lake.read_silver(spark, silver_path)
    root = gold_root.rstrip("/")
    counts = None
    for name, table in gold_tables(silver).items():
        path = f"{root}/{name}"
        lake.replace_table(table, path, GOLD_PARTITIONS[name])
        written = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
        row = written.select(F.lit(name).alias("table_name"), "row_count")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def merge_new_events(spark: SparkSession, raw: DataFrame, silver_path: str, run_at: datetime) -> DataFrame:
    """Insert valid refined events whose ids silver lacks (null matches null);
    existing rows never change and late events go to their own dates.

    Returns the inserted rows, read back from the appended partitions by run time.
    """
    lake.write_silver(silver_rows(refine_new_events(spark, raw, silver_path), run_at), silver_path)
    return lake.read_silver(spark, silver_path).filter(F.col("ingestion_time") == F.lit(run_at).cast("timestamp"))


def backfill_date_range(
    spark: SparkSession, raw: DataFrame, silver_path: str, start: date, end: date, run_at: datetime
) -> DataFrame:
    """Replace the silver partitions of ``start``..``end`` with the valid refined
    rows of ``raw`` dated in the range; other partitions are left untouched.

    Dates of the range that get new rows are replaced by a dynamic partition
    overwrite. A date that held rows but gets none is overwritten with no rows.
    """
    in_range = F.col("event_date").between(F.lit(start), F.lit(end))
    silver = lake.read_silver(spark, silver_path)
    rows = silver_rows(refine_events(raw), run_at).filter(in_range).select(*silver.columns)
    with _staged(spark, rows, silver_path) as staged:
        emptied = silver.filter(in_range).select("event_date").distinct().join(
            staged.select("event_date").distinct(), "event_date", "left_anti"
        )
        dates = [d for (d,) in emptied.collect()]  # at most the days of the range
        lake.replace_partitions(staged, silver_path, "event_date")
    if dates:
        _empty_partitions(spark, silver_path, silver.schema, dates)
    return lake.read_silver(spark, silver_path).filter(in_range)


def _empty_partitions(spark: SparkSession, path: str, schema: T.StructType, dates: list[date]) -> None:
    """Leave no rows of these ``event_date`` partitions."""
    nothing = spark.createDataFrame([], T.StructType([f for f in schema if f.name != "event_date"]))
    for d in dates:
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/event_date={d.isoformat()}")


def dedup_silver_reruns(spark: SparkSession, silver_path: str) -> DataFrame:
    """Keep, of rows equal in every column but the run time, only the copy of
    the earliest run; rewrite only the partitions that held copies.

    Only dates on which an id came with more than one run can hold copies, so only
    those are compared in full. The rewritten partitions are staged first, since
    they overwrite their source.
    """
    silver = lake.read_silver(spark, silver_path)
    runs = silver.groupBy("event_date", "event_id").agg(F.min("ingestion_time").alias("first"), F.max("ingestion_time").alias("last"))
    suspect = [d for (d,) in runs.where("first < last").select("event_date").distinct().collect()]  # at most one for each day
    if not suspect:
        return silver
    content = [c for c in silver.columns if c != "ingestion_time"]
    marked = silver.where(F.col("event_date").isin(suspect))
    marked = marked.withColumn("_first", F.min("ingestion_time").over(Window.partitionBy(*content)))
    marked = marked.withColumn("_later_copy", F.col("ingestion_time") > F.col("_first"))
    affected = marked.filter("_later_copy").select("event_date").distinct()
    rewrite = marked.join(affected, "event_date", "left_semi").filter(~F.col("_later_copy")).select(*silver.columns)
    with _staged(spark, rewrite, silver_path) as staged:
        lake.replace_partitions(staged, silver_path, "event_date")
    return lake.read_silver(spark, silver_path)


@contextmanager
def _staged(spark: SparkSession, df: DataFrame, table_path: str):
    """Write ``df`` to a new staging folder beside the table and yield it read
    back, so a job that overwrites its own source reads a fixed copy. The
    folder is this run's own and is deleted when the block ends well. After a
    failure it stays, since it may hold the only whole copy of the table."""
    stage = f"{table_path.rstrip('/')}_staging/{datetime.now().strftime('%Y%m%dT%H%M%S%f')}"
    df.write.mode("errorifexists").parquet(stage)
    yield spark.read.schema(df.schema).parquet(stage)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(stage)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def compact_partitions(spark: SparkSession, silver_path: str, target_rows_per_file: int = 5_000_000) -> DataFrame:
    """Rewrite date partitions of many small files into few large ones without changing their rows.

    A date needs ``ceil(rows / target_rows_per_file)`` files; dates with no more than
    that are left as they are. Counting rows for each file reads no column. The rows of
    a date are spread over its files by a hash of their content, and each (date, bucket)
    is written by one task.
    """
    silver = lake.read_silver(spark, silver_path)
    files = silver.groupBy("event_date", F.col("_metadata.file_path")).agg(F.count("*").alias("rows"))
    wanted = F.ceil(F.sum("rows") / F.lit(target_rows_per_file)).cast("int")
    dates = files.groupBy("event_date").agg(F.count("*").alias("files"), wanted.alias("_files")).where(F.col("files") > F.col("_files"))
    found = dates.select("event_date", "_files").collect()  # at most one for each day
    if not found:
        return silver
    per_date = F.broadcast(spark.createDataFrame(found, "event_date date, _files int"))
    scattered = F.col("event_date").isin([d for d, _ in found if d is not None])
    if any(d is None for d, _ in found):
        scattered |= F.col("event_date").isNull()
    with _staged(spark, silver.where(scattered), silver_path) as staged:
        content = F.xxhash64(*[staged[c] for c in silver.columns])
        bucketed = staged.withColumn("_content", content).join(per_date, staged["event_date"].eqNullSafe(per_date["event_date"]))
        bucketed = bucketed.drop(per_date["event_date"]).withColumn("_bucket", F.pmod("_content", "_files"))
        out = bucketed.repartition("event_date", "_bucket").select(*silver.columns)
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(
            silver_path)
    return lake.read_silver(spark, silver_path)


def daily_metrics_for_range(spark: SparkSession, silver_path: str, start: date, end: date) -> DataFrame:
    """Daily metrics of ``start``..``end`` only; the date filter prunes silver
    partitions at the scan, and every daily figure depends only on its date."""
    silver = lake.read_silver(spark, silver_path).filter(F.col("event_date").between(F.lit(start), F.lit(end)))
    return business_metrics(silver)


def refresh_gold_for_dates(spark: SparkSession, silver_path: str, gold_root: str, touched: DataFrame) -> DataFrame:
    """Recompute daily and product-day gold rows of the ``touched`` dates and the
    whole sessions that have rows on them; other gold rows are not rewritten.

    Returns the refreshed daily rows.
    """
    paths = {k: f"{gold_root.rstrip('/')}/{k}" for k in GOLD_PARTITIONS}
    silver = lake.read_silver(spark, silver_path)
    # At most one row for each day, so no table is shuffled to be compared with them.
    dates = F.broadcast(touched.select("event_date").distinct().localCheckpoint())
    day_rows = silver.join(dates, "event_date", "left_semi")
    lake.replace_partitions(business_metrics(day_rows), paths["daily"], "date")
    lake.replace_partitions(product_metrics(day_rows), paths["product_day"], "date")
    _refresh_sessions(spark, silver, paths["sessions"], dates)
    return spark.read.parquet(paths["daily"]).join(dates.withColumnRenamed("event_date", "date"), "date", "left_semi")


def _refresh_sessions(spark: SparkSession, silver: DataFrame, path: str, dates: DataFrame) -> None:
    """Recompute the sessions with rows on ``dates`` and replace the start dates that they had or have.

    Silver is read only on those dates and on the ones that the stored sessions span.
    """
    same = lambda a, b: [a[k].eqNullSafe(b[k]) for k in SESSION_KEYS]
    day_rows = silver.join(dates, "event_date", "left_semi")
    old = lake.read_partitioned(spark, path, session_metrics(silver).schema, SESSION_COLUMNS, may_lack=True)
    end = event_seconds("event_date", "session_start_time") + F.col("session_duration_seconds")
    last = F.date_add(F.lit(date(1970, 1, 1)), F.floor(end / 86400).cast("int"))
    known = old.select(*SESSION_KEYS, F.lit(False).alias("touched"), "event_date", last.alias("last"))
    keys = known.unionByName(day_rows.select(*SESSION_KEYS, F.lit(True).alias("touched")), allowMissingColumns=True).groupBy(*SESSION_KEYS)
    keys = keys.agg(*[F.max(c).alias(c) for c in ("touched", "event_date", "last")]).where("touched").persist(StorageLevel.MEMORY_AND_DISK)
    changed = keys.where("event_date IS NOT NULL")
    spanned = changed.select("event_date", "last").distinct().select(F.explode(F.sequence("event_date", "last")).alias("event_date"))
    # All rows on the dates belong to these sessions; only those of other dates are compared with the keys.
    rows, others = day_rows, [d for (d,) in spanned.distinct().join(dates, "event_date", "left_anti").collect()]
    if others:
        others = silver.where(F.col("event_date").isin(others))
        rows = rows.unionByName(others.join(keys, same(others, keys), "left_semi"))
    fresh = session_metrics(rows).persist(StorageLevel.MEMORY_AND_DISK)
    # At most one row for each date.
    starts = {d for (d,) in changed.select("event_date").union(fresh.select("event_date")).distinct().collect()}
    kept = old.where(F.col("event_date").isin(starts)).join(changed, same(old, changed), "left_anti")
    with _staged(spark, kept.unionByName(fresh), path) as whole:
        emptied = starts - {d for (d,) in whole.select("event_date").distinct().collect()}
        lake.replace_partitions(whole, path, "event_date")
    for cached in (fresh, keys):
        cached.unpersist()
    _empty_partitions(spark, path, old.schema, sorted(emptied))


def run_end_to_end(spark: SparkSession, source_root: str, lake_root: str, run_at: datetime) -> DataFrame:
    """Land new source files, ingest the lake's landing files into silver and
    quarantine, rebuild the three gold tables, and return the daily table.

    Every step is idempotent (files by name, events by id, gold by overwrite),
    so a re-run, or a restart after a stop at any point, adds no rows anywhere.
    """
    root = lake_root.rstrip("/")
    land_new_files(spark, source_root, f"{root}/landing", f"{root}/_landed", run_at).count()
    ingest_raw_to_silver(spark, f"{root}/landing", root, run_at)
    paths = lake_paths(root)
    build_gold_tables(spark, paths["silver"], f"{root}/gold").count()
    return spark.read.parquet(paths["daily"]).select(*DAILY_COLUMNS)
