from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
# Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(ROOT), os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("shoplake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


# Made-up raw events for the tests: sixteen JSON lines covering the edge cases
# of refinement (duplicates, NaN and fractional quantities, bad times, null
# types, a malformed line), fifteen events after dedup.
EDGE_LINES = [
    '{"event_id":"e01","user_id":"u1","session_id":"s1","event_type":"product_view","page_url":"/p","product_id":"A","price":10.00,"quantity":NaN,"event_timestamp":"2026-03-01T10:00:00"}',
    '{"event_id":"e02","user_id":"u1","session_id":"s1","event_type":"add_to_cart","page_url":"/c","product_id":"A","price":10.00,"quantity":2.0,"event_timestamp":"2026-03-01T10:00:00"}',
    '{"event_id":"e03","user_id":"u1","session_id":"s1","event_type":"purchase","page_url":"/k","product_id":"A","price":10.00,"quantity":2.9,"event_timestamp":"2026-03-01T10:02:30"}',
    '{"event_id":"e03","user_id":"u1","session_id":"s1","event_type":"purchase","page_url":"/k","product_id":"A","price":10.00,"quantity":2.9,"event_timestamp":"2026-03-01T10:02:30"}',
    '{"event_id":"e04","user_id":"u2","session_id":"s2","event_type":"purchase","page_url":"/k","product_id":"A","price":10.01,"quantity":1.0,"event_timestamp":"2026-03-01T23:59:00"}',
    '{"event_id":"e05","user_id":"u2","session_id":"s2","event_type":"purchase","page_url":"/k","product_id":"B","quantity":1.0,"event_timestamp":"2026-03-01T23:59:30"}',
    '{"event_id":"e06","user_id":"u2","session_id":"s2","event_type":"product_view","page_url":"","product_id":"B","price":5.00,"event_timestamp":"2026-03-02T00:01:00"}',
    '{"event_id":"e07","session_id":"s3","event_type":"purchase","page_url":"/k","price":7.00,"quantity":1.0,"event_timestamp":"2026-03-03T08:00:00"}',
    '{"event_id":"e08","event_type":"PURCHASE","quantity":1.0,"event_timestamp":"2026-03-01T11:00:00"}',
    '{"event_id":"e09","event_type":"product_view","page_url":"/p","quantity":1.0,"event_timestamp":"2026-03-01T11:00:00"}',
    '{"event_id":"e10","event_type":"add_to_cart","page_url":"/c","quantity":0.5,"event_timestamp":"2026-03-01T11:00:00"}',
    '{"event_id":"e11","event_type":"product_view","event_timestamp":"yesterday"}',
    '{"event_id":"e12","event_type":"product_view","page_url":"/p","event_timestamp":"yesterday"}',
    '{"event_id":"e13","page_url":"/p","quantity":-1.0,"event_timestamp":"2026-03-01T11:00:00"}',
    '{"event_id":"e14","page_url":"/p","quantity":1.0,"event_timestamp":"2026-03-01T11:00:00"}',
    "this line is not json",
]


@pytest.fixture(scope="session")
def edge_lines() -> list[str]:
    return EDGE_LINES


@pytest.fixture(scope="session")
def edge_landing(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("landing") / "landing" / "web" / "2026" / "03" / "01"
    folder.mkdir(parents=True)
    (folder / "events-000.json").write_text("\n".join(EDGE_LINES) + "\n")
    return str(folder.parents[4])
