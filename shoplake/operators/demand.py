"""Demand forecasts per product and day, for restocking.

A product's level is its share of all units sold, newer days counting more, times
what the shop sold a day of late. The days of the week then scale it: single
products sell too little to show their own week, so all share the shop's.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.schemas import PURCHASE

# After so many days, a sale counts half as much for a product's share.
HALF_LIFE_DAYS = 28
# The shop's level, and the flat forecast to compare with, are means over so many days.
RECENT_DAYS = 28
# By default the table's last days are left out of learning, to judge the forecast by.
JUDGED_DAYS = 14


def _forecast(events: DataFrame, horizon: int, learn_until: date | None) -> DataFrame:
    """The forecast beside ``units_flat``, each product's plain mean of recent days."""
    first, last = events.agg(F.min("event_date"), F.max("event_date")).first()
    if last is None:
        first = last = date(1970, 1, 1)
    learn_until = learn_until or last - timedelta(days=JUDGED_DAYS)
    sold = events.where((F.col("event_type") == PURCHASE) & F.col("product_id").isNotNull())
    sold = sold.groupBy("product_id", "event_date").agg(F.sum("quantity").alias("units"))
    age = F.datediff(F.lit(learn_until), "event_date")
    weighted = F.sum(F.col("units") * F.pow(F.lit(0.5), age / HALF_LIFE_DAYS))
    recent = F.coalesce(F.sum(F.when(age < RECENT_DAYS, F.col("units"))), F.lit(0)) / RECENT_DAYS
    learned = sold.where(age >= 0)
    products = learned.groupBy("product_id").agg(weighted.alias("weighted"), recent.alias("units_flat"))

    # Whole weeks only, so that each day of the week occurs equally often; seven rows at most.
    whole_weeks = ((learn_until - first).days + 1) // 7 * 7
    by_weekday = learned.groupBy(F.weekday("event_date").alias("weekday")).agg(
        weighted.alias("weighted"), recent.alias("recent"), F.sum(F.when(age < whole_weeks, F.col("units"))).alias("units")
    ).collect()
    shop_weighted, shop_recent = sum(r.weighted or 0 for r in by_weekday), sum(r.recent for r in by_weekday)
    week = {r.weekday: r.units or 0 for r in by_weekday}
    in_weeks = sum(week.values())
    days = [learn_until + timedelta(days=i + 1) for i in range(horizon)]
    scale = [7 * week.get(day.weekday(), 0) / in_weeks if in_weeks else 1.0 for day in days]
    per_share = shop_recent / shop_weighted if shop_weighted else 0.0
    ahead = F.array(*[F.struct(F.lit(day).alias("event_date"), F.lit(per_share * s).alias("per_share")) for day, s in zip(days, scale)])

    grid = products.select("product_id", "units_flat", "weighted", F.explode(ahead).alias("day")).select("*", "day.*")
    actual = sold.where(F.col("event_date").between(F.lit(days[0]), F.lit(days[-1])))
    return grid.join(actual, ["product_id", "event_date"], "left").select(
        "product_id",
        "event_date",
        F.when(F.col("event_date") <= F.lit(last), F.coalesce("units", F.lit(0))).cast("long").alias("units_sold"),
        F.greatest(F.col("weighted") * F.col("per_share"), F.lit(0.0)).alias("units_forecast"),
        "units_flat",
    )


def forecast_product_demand(events: DataFrame, horizon: int = 14, learn_until: date | None = None) -> DataFrame:
    """Units each product is expected to sell on each of the ``horizon`` days after ``learn_until``.

    ``learn_until`` defaults to two weeks before the table's last date, which leaves
    days to judge the forecast by; later rows never change it. Products are
    those bought up to then; repeated rows count as separate sales, ids match
    exactly and purchases without a product are left out. ``units_sold`` is null on
    days the table doesn't reach. An empty table gives no rows.
    """
    return _forecast(events, horizon, learn_until).drop("units_flat")


def forecast_errors(events: DataFrame, horizon: int = 14, learn_until: date | None = None) -> DataFrame:
    """Squared errors of :func:`forecast_product_demand` beside those of a flat forecast.

    One row for single products (``product``) and one for the daily totals of all
    products (``shop``), summed over the days that the table reaches: (level, days,
    units_sold, squared_error, flat_squared_error). The flat forecast is a product's
    mean over the last 28 days learned from.
    """
    judged = _forecast(events, horizon, learn_until).where("units_sold IS NOT NULL")
    per_day = judged.groupBy("event_date").agg(*[F.sum(c).alias(c) for c in ("units_sold", "units_forecast", "units_flat")])
    error = lambda c: F.coalesce(F.sum(F.pow(F.col(c) - F.col("units_sold"), 2)), F.lit(0.0))
    levels = [
        rows.agg(
            F.lit(level).alias("level"),
            F.count_distinct("event_date").alias("days"),
            F.coalesce(F.sum("units_sold"), F.lit(0)).alias("units_sold"),
            error("units_forecast").alias("squared_error"),
            error("units_flat").alias("flat_squared_error"),
        )
        for level, rows in (("product", judged), ("shop", per_day))
    ]
    return levels[0].unionByName(levels[1])
