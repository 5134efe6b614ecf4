"""Cart reminders: due, withdrawn and never repeated, however the rows are dealt over batches."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from unittest.mock import MagicMock

from pyspark.sql import Row
from pyspark.sql import functions as F

from shoplake.schemas import SILVER_SCHEMA
from shoplake.streaming.reminders import CartReminders, cart_reminders

RUN = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _row(event_id, user, session, kind, product, minute, quantity=1):
    time = f"{10 + minute // 60:02d}:{minute % 60:02d}:00"
    price = Decimal("2.50")
    return (event_id, user, session, kind, "/p", product, price, quantity, price * quantity, date(2026, 3, 1), time)


# Made-up events: each list is one run of the cleaning job.
BATCHES = [
    [
        _row("1", "ann", "s1", "add_to_cart", "B", 0),
        _row("2", "ann", "s1", "add_to_cart", "A", 10, 3),
        _row("3", "bob", "s2", "add_to_cart", None, 0),
        _row("4", "cat", "s3", "add_to_cart", "A", 0),
        _row("5", None, "s4", "add_to_cart", "A", 0),
        _row("6", "cat", None, "add_to_cart", "A", 0),
    ],
    # Only a view of nobody's moves the clock to the due time of ann, to the second.
    [_row("7", None, None, "product_view", "A", 70), _row("1", "ann", "s1", "add_to_cart", "B", 0)],
    # Late rows: cat had bought in another session; bob's cart grows and waits again.
    [_row("8", "cat", "s9", "purchase", "Z", 60), _row("9", "bob", "s2", "add_to_cart", "C", 69), _row("10", "ann", "s1", "purchase", "A", 71)],
    [_row("11", "dan", "s5", "add_to_cart", "A", 71)],
    [_row("12", None, None, "product_view", "A", 129)],
]


def _store(spark, folder, n, rows):
    silver = spark.createDataFrame([(*r, RUN + timedelta(hours=n)) for r in rows], SILVER_SCHEMA)
    silver.coalesce(1).write.parquet(f"{folder}/run={n}")


def test_reminders_follow_the_stream(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    base = int(datetime(2026, 3, 1, 10, tzinfo=timezone.utc).timestamp())
    seen = []
    for n, rows in enumerate(BATCHES):
        _store(spark, source, n, rows)
        got = cart_reminders(spark, source, out, checkpoint).withColumn("minute", (F.unix_seconds("due_at") - base) / 60)
        seen.append({r.user_id: (r.session_id, r.minute, r.cart_adds, r.product_ids, str(r.cart_value)) for r in got.collect()})
    ann = ("s1", 70, 2, ["A", "B"], "10.00")
    assert seen == [
        {},
        {"ann": ann, "bob": ("s2", 60, 1, [], "2.50"), "cat": ("s3", 60, 1, ["A"], "2.50")},
        {"ann": ann},
        {"ann": ann},
        {"ann": ann, "bob": ("s2", 129, 2, ["C"], "5.00")},
    ]
    log = spark.read.parquet(out).groupBy("user_id", "given").count().collect()
    assert {(r.user_id, r.given): r["count"] for r in log} == {
        ("ann", True): 1, ("bob", True): 2, ("bob", False): 1, ("cat", True): 1, ("cat", False): 1,
    }
    # All rows in one batch, newest first, give the same list.
    at_once = str(tmp_path / "at_once")
    _store(spark, at_once, 0, [row for rows in BATCHES[::-1] for row in rows])
    got = cart_reminders(spark, at_once, str(tmp_path / "out2"), str(tmp_path / "checkpoint2"))
    assert {r.user_id for r in got.collect()} == {"ann", "bob"}


def test_state_is_read_and_written_once_for_all_rows():
    """A thousand made-up carts of one shopper, who buys at second 100,000."""
    handle = MagicMock()
    state = handle.getValueState.return_value
    state.get.return_value = None
    followed = CartReminders(3600)
    followed.init(handle)
    adds = [Row(event_type="add_to_cart", session_id=f"s{i}", product_id=p, ts=200 * i, amount=Decimal(1)) for i in range(1000) for p in "BA"]
    clock = MagicMock()
    clock.getCurrentWatermarkInMs.return_value = 150_000_000
    given = list(followed.handleInputRows(("ann",), iter([*adds, Row(event_type="purchase", session_id="x", product_id="A", ts=100_000, amount=None)]), clock))
    due = {f"s{i}" for i in range(1000) if 200 * i + 3600 <= 150_000 and not 200 * i <= 100_000 <= 200 * i + 3600}
    assert {r.session_id for r in given} == due
    assert {(r.cart_adds, tuple(r.product_ids), r.cart_value) for r in given} == {(2, ("A", "B"), 2)}
    assert (state.get.call_count, state.update.call_count, handle.registerTimer.call_count) == (1, 1, 1)
    assert not handle.getMapState.called
