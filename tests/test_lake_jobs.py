from datetime import date, datetime, timezone
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from shoplake.plans import jobs
from shoplake.sources import lake

RUN = datetime(2026, 3, 4, tzinfo=timezone.utc)
LATER = datetime(2026, 3, 5, tzinfo=timezone.utc)


def test_ingest_is_idempotent(spark, edge_landing, tmp_path):
    root = str(tmp_path / "lake")
    first = jobs.ingest_raw_to_silver(spark, edge_landing, root, RUN).count()
    second = jobs.ingest_raw_to_silver(spark, edge_landing, root, LATER).count()
    quarantine = lake.read_quarantine(spark, jobs.lake_paths(root)["quarantine"])
    assert first == second == 7
    assert quarantine.count() == 8
    assert quarantine.filter(F.col("event_date").isNull()).count() == 3
    assert dict(quarantine.dtypes)["event_date"] == "date"


def stored_files(path):
    """The Parquet files of each date with the time of their last change."""
    found = {}
    for file in path.rglob("*.parquet"):
        found.setdefault(file.parent.name, {})[file.name] = file.stat().st_mtime_ns
    return found


@pytest.mark.parametrize("limit", [0, 2_000_000])
def test_only_new_ids_are_refined_again(spark, tmp_path, monkeypatch, limit):
    """Whether many or few ids are new, and with the null id stored or not."""
    monkeypatch.setattr(lake, "BROADCAST_IDS", limit)
    columns = "event_id string, user_id string, session_id string, event_type string, page_url string, product_id string, price decimal(10,2), quantity float, event_timestamp string"
    event = lambda i, product: (i, "u", "s", "product_view", "/p", product, None, None, "2026-02-01T10:00:00")
    raw = lambda *events: spark.createDataFrame([event(*e) for e in events], columns)
    stored = lambda df: sorted((str(r.event_id), r.product_id) for r in df.collect())
    path = str(tmp_path / "silver")
    assert stored(jobs.merge_new_events(spark, raw(("a", "1"), ("a", "2")), path, RUN)) == [("a", "1")]
    second = raw(("a", "0"), ("b", "4"), ("b", "3"), (None, "6"), (None, "5"))
    new = jobs.refine_new_events(spark, second, path)
    assert stored(new) == [("None", "5"), ("b", "3")]
    # It stays cached while the table is written to, as it doesn't read the table.
    assert new.inputFiles() == []
    assert stored(jobs.merge_new_events(spark, second, path, LATER)) == [("None", "5"), ("b", "3")]
    assert stored(jobs.merge_new_events(spark, second, path, LATER.replace(hour=1))) == []


def test_silver_and_quarantine_are_written_at_the_same_time(spark, edge_landing, tmp_path, monkeypatch):
    both = Barrier(2, timeout=60)
    for name in ("write_silver", "write_quarantine"):
        plain = getattr(lake, name)
        monkeypatch.setattr(lake, name, lambda *args, plain=plain: (both.wait(), plain(*args)))
    assert jobs.ingest_raw_to_silver(spark, edge_landing, str(tmp_path), RUN).count() == 7
