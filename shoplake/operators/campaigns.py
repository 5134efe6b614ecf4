"""Which marketing campaign brought in the purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import line_amount
from shoplake.operators.sequences import latest_before
from shoplake.operators.sessions import with_event_seconds
from shoplake.schemas import MONEY_SUM, PURCHASE

CREDIT_SECONDS = 7 * 86_400


def campaign(url: str) -> Column:
    """The first ``utm_source`` of a URL's query string as written; null if missing or empty."""
    parameters = F.regexp_extract(F.substring_index(url, "#", 1), r"^[^?]*\?([\s\S]*)", 1)
    return F.nullif(F.regexp_extract(F.concat(F.lit("&"), parameters), r"&utm_source(?:=([^&]*))?(?=&|\z)", 1), F.lit(""))


def campaign_attribution(silver: DataFrame, credit_seconds: int = CREDIT_SECONDS) -> DataFrame:
    """Orders, buyers and revenue per purchase date and credited campaign.

    A purchase is credited to the campaign that the shopper last came through, in
    any session, at most ``credit_seconds`` before. Of several in one second the
    last in code point order counts. Purchases without one, or without a shopper,
    have a null ``utm_source``.
    """
    bought = F.col("event_type") == PURCHASE
    seconds = with_event_seconds(silver).groupBy("user_id", "event_date", "ts").agg(
        F.max(campaign("page_url")).alias("campaign"),
        F.count_if(bought).alias("orders"),
        F.sum(F.when(bought, line_amount())).alias("revenue"),
    )
    latest = latest_before(seconds, "user_id", "ts", "campaign").where("orders > 0")
    credited = F.when(F.col("user_id").isNotNull() & (F.col("ts") - F.col("latest.ts") <= credit_seconds), F.col("latest.value"))
    per_buyer = latest.groupBy("event_date", credited.alias("utm_source"), "user_id").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    return per_buyer.groupBy("event_date", "utm_source").agg(
        F.sum("orders").alias("orders"), F.count("user_id").alias("buyers"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")
    )
