"""Reminders of carts left without buying, given once a waiting time has passed.

Silver rows are taken as a stream. Keyed state in the checkpoint holds what each
shopper put into carts and when they bought, so no batch reads earlier rows. The
clock is the largest event time seen in any row: a timer gives the reminder once the
clock reaches its due time, however late the rows arrive.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from shoplake.functions.columns import event_seconds, line_amount
from shoplake.schemas import CART, PURCHASE, SILVER_COLUMNS, SILVER_SCHEMA
from shoplake.sources import lake
from shoplake.streaming.ingest import rocksdb_state, run_stream

_CHANGE = (
    "user_id string, session_id string, due bigint, cart_adds bigint, product_ids array<string>, "
    "cart_value decimal(32,2), given boolean"
)
_CART = "session_id string, first bigint, last bigint, adds bigint, products array<string>, value decimal(32,2), bought boolean, given boolean"


class CartReminders(StatefulProcessor):
    """Follows one shopper's carts; passes on reminders, and withdrawals as rows with ``given`` false.

    Each access to the state takes longer than the work on a row, so what is known of a
    shopper is one value, read and written once for all rows of a batch.
    """

    def __init__(self, wait: int) -> None:
        self.wait = wait

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.shopper = handle.getValueState("shopper", f"carts array<struct<{_CART}>>, purchases array<bigint>")

    def _row(self, user: str, session: str, cart: tuple) -> Row:
        _, last, adds, products, value, _, given = cart
        return Row(user_id=user, session_id=session, due=last + self.wait, cart_adds=adds, product_ids=products, cart_value=value, given=given)

    def _load(self) -> tuple[dict[str, tuple], list[int]]:
        """Carts by session, and the sorted times of purchases."""
        carts, purchases = self.shopper.get() or ([], [])
        return {session: tuple(cart) for session, *cart in carts}, list(purchases)

    def _save(self, carts: dict[str, tuple], purchases: list[int], clock: int) -> None:
        self.shopper.update(([(session, *cart) for session, cart in carts.items()], purchases))
        waiting = [last + self.wait for _, last, *_, bought, _ in carts.values() if not bought and last + self.wait > clock]
        if waiting:
            # Timers fire once the clock has passed them. The next one is set when this one fires.
            self.handle.registerTimer(min(waiting) * 1000 - 1)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        (user,), clock = key, timerValues.getCurrentWatermarkInMs() // 1000
        carts, purchases = self._load()
        before, changed, new_purchases, products_of = dict(carts), set(), set(), {}
        for row in rows:
            if row.event_type == PURCHASE:
                new_purchases.add(row.ts)
                continue
            session = row.session_id
            changed.add(session)
            first, last, adds, products, value, bought, given = carts.get(session) or (row.ts, row.ts, 0, [], Decimal(0), False, False)
            found = products_of.setdefault(session, set(products))
            if row.product_id is not None:
                found.add(row.product_id)
            carts[session] = (min(first, row.ts), max(last, row.ts), adds + 1, products, value + (row.amount or 0), bought, given)

        if new_purchases:
            purchases = sorted(new_purchases.union(purchases))
            changed.update(session for session, cart in carts.items() if not cart[5])
        for session in changed:
            first, last, adds, products, value, bought, given = carts[session]
            due = last + self.wait
            # More cart adds only widen the span in which a purchase counts, so this never turns back.
            bought = bought or bisect_left(purchases, first) < bisect_right(purchases, due)
            products = sorted(products_of.get(session, products))
            carts[session] = now = (first, last, adds, products, value, bought, not bought and due <= clock)
            if now != before.get(session) and (now[6] or given):
                yield self._row(user, session, now)
        self._save(carts, purchases, clock)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        (user,), clock = key, timerValues.getCurrentWatermarkInMs() // 1000
        carts, purchases = self._load()
        for session, cart in carts.items():
            if not cart[5] and not cart[6] and cart[1] + self.wait <= clock:
                carts[session] = (*cart[:6], True)
                yield self._row(user, session, carts[session])
        self._save(carts, purchases, clock)

    def close(self) -> None:
        pass


def _cart_rows(silver: DataFrame) -> DataFrame:
    """Cart adds and purchases of known shoppers, each once, while all rows set the clock."""
    ts = F.timestamp_seconds(event_seconds("event_date", "event_time"))
    clocked = silver.withColumn("clock", ts).withWatermark("clock", "0 seconds")
    wanted = F.col("user_id").isNotNull() & (
        (F.col("event_type") == PURCHASE) | ((F.col("event_type") == CART) & F.col("session_id").isNotNull())
    )
    content = F.unhex(F.md5(F.to_json(F.struct(*[c for c in SILVER_COLUMNS if c != "ingestion_time"]))))
    # A filter that names the clock isn't moved below the watermark, where it would hide rows from it.
    # The clock column itself goes no further, as late rows count and must not be dropped by it.
    rows = clocked.where(F.when(F.col("clock").isNotNull(), wanted)).select(
        "user_id", "session_id", "event_type", "product_id",
        F.unix_seconds("clock").alias("ts"), line_amount().alias("amount"), content.alias("digest"),
    )
    return rows.dropDuplicates(["digest"]).drop("digest")


def cart_reminders(
    spark: SparkSession,
    source: str,
    reminders: str,
    checkpoint: str,
    wait: timedelta = timedelta(minutes=60),
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Stream silver Parquet files from ``source`` (oldest first) and keep the list of cart reminders current.

    A session is due ``wait`` after its last cart add. Its shopper is reminded then,
    unless they bought anything, in any session, from its first cart add until then.
    ``reminders`` takes one row for each reminder given or withdrawn (``given``
    false), in the partition of its batch: a replayed batch writes its own partition
    again and so repeats nothing. Rows equal in all but the ingestion time count once;
    rows without a shopper or a readable time give no reminder, nor do cart adds without
    a session. Returns the reminders that stand now.
    """
    reader = spark.readStream.schema(SILVER_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    followed = _cart_rows(reader.parquet(source)).groupBy("user_id").transformWithState(
        CartReminders(int(wait.total_seconds())), _CHANGE, "append", "eventTime"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        lake.replace_partitions(batch.withColumn("batch_id", F.lit(batch_id)), reminders, "batch_id")

    with rocksdb_state(spark):
        run_stream(spark, followed.writeStream.foreachBatch(write), checkpoint)
    return standing_reminders(spark, reminders)


def standing_reminders(spark: SparkSession, reminders: str) -> DataFrame:
    """The latest reminder of each session, without those withdrawn."""
    log = spark.read.schema(f"{_CHANGE}, batch_id bigint").parquet(reminders)
    latest = log.groupBy("user_id", "session_id").agg(
        F.max_by(F.struct("due", "cart_adds", "product_ids", "cart_value", "given"), "batch_id").alias("latest")
    )
    return latest.where("latest.given").select(
        "user_id", "session_id", F.timestamp_seconds("latest.due").alias("due_at"),
        "latest.cart_adds", "latest.product_ids", "latest.cart_value",
    )
