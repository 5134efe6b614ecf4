"""Ready-made queries over a folder of the shop's Parquet tables.

Each function takes a Spark session and the folder that holds the tables
(``shop_events``, ``event_lines``, ``landed_files``, ``products``,
``silver_events`` and ``past_events``, one ``<name>.parquet`` each) and returns a lazy DataFrame.
They wire the table reads to the operators; the work is in the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import approx, campaigns, demand, models, pairs, quality, sessions, shoppers
from shoplake.plans.refine import refine_events as _refine
from shoplake.operators.clean import dedup_events as _dedup
from shoplake.schemas import RAW_FIELDS
from shoplake.sources import landing
from shoplake.sources.generate import generate_events
from shoplake.sources.tables import read_table


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "silver_events")


def _shop(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_events")


def _refined(spark: SparkSession, folder: str) -> DataFrame:
    return _refine(_shop(spark, folder))


# Refinement and its steps over the web feed table.


def refine_events(spark: SparkSession, folder: str) -> DataFrame:
    return _refined(spark, folder)


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    return _dedup(_shop(spark, folder).select(*RAW_FIELDS))


def coerce_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.coerce_quantity_report(_shop(spark, folder))


def parse_event_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return quality.parse_timestamp_report(_shop(spark, folder))


def validation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validation_counts(_refined(spark, folder))


def rejections_by_day_reason(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rejections_by_day_reason(_refined(spark, folder))


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.file_quality_report(_shop(spark, folder))


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_event_report(_shop(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrival_report(_shop(spark, folder))


def unknown_products(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_products(_refined(spark, folder), read_table(spark, folder, "products"))


# The app feed's raw lines.


# File listings.


def _source_names(spark: SparkSession, folder: str) -> DataFrame:
    return landing.source_files(_shop(spark, folder), read_table(spark, folder, "event_lines"))


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    return landing.pending_files(_source_names(spark, folder), read_table(spark, folder, "landed_files"))


def orphan_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return landing.orphan_landed_files(_source_names(spark, folder), read_table(spark, folder, "landed_files"))


# Gold tables and their variants over silver.


def session_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_metrics(_silver(spark, folder))


def session_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_type_counts(_silver(spark, folder))


def non_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.non_null_profile(_silver(spark, folder))


# Analytics over silver.


def session_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_id_conflicts(_silver(spark, folder))


def funnel_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.funnel_by_day(_silver(spark, folder))


def cart_abandonment_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.cart_abandonment_by_day(_silver(spark, folder))


def user_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return shoppers.user_daily_activity(_silver(spark, folder))


def user_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return shoppers.user_retention_cohorts(_silver(spark, folder))


def repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return shoppers.repeat_buyers(_silver(spark, folder))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return shoppers.rfm_segments(_silver(spark, folder))


def crawler_users(spark: SparkSession, folder: str) -> DataFrame:
    return shoppers.crawler_users(_silver(spark, folder))


def co_purchase_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.co_purchase_pairs(_silver(spark, folder))


def co_view_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.co_view_pairs(_silver(spark, folder))


def event_type_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.event_type_transitions(_silver(spark, folder))


def sessionize_by_inactivity(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.sessionize_by_inactivity(_silver(spark, folder))


def approx_daily_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_unique_users(_silver(spark, folder))


def approx_product_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_product_viewers(_silver(spark, folder))


def approx_session_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_session_duration_quantiles(_silver(spark, folder))


def sample_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return approx.sample_sessions(_silver(spark, folder))


def view_attributed_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.view_attributed_purchases(_silver(spark, folder))


def campaign_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, buyers and revenue per day and the campaign that brought the shopper in."""
    return campaigns.campaign_attribution(_silver(spark, folder))


def rolling_weekly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return shoppers.rolling_weekly_active_users(_silver(spark, folder))


def sessions_crossing_midnight(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.sessions_crossing_midnight(_silver(spark, folder))


def silver_rerun_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.silver_rerun_duplicates(_silver(spark, folder))


def price_deviation_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.price_deviation_report(_silver(spark, folder), read_table(spark, folder, "products"))




# Learned models and generated data.


def purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return models.purchase_propensity(_silver(spark, folder))


def shopper_segments(spark: SparkSession, folder: str) -> DataFrame:
    return models.shopper_segments(_silver(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return models.product_recommendations(_silver(spark, folder))


def forecast_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Expected units per product for the last two weeks of the archive, beside those sold."""
    return demand.forecast_product_demand(read_table(spark, folder, "past_events"))


def demand_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """How far that forecast was off, beside a flat one."""
    return demand.forecast_errors(read_table(spark, folder, "past_events"))


def generate_shop_events(spark: SparkSession, folder: str) -> DataFrame:
    """A generated raw event table sized like the given silver table: as many
    sessions as silver holds over its dates and shoppers, products from the catalogue."""
    silver = _silver(spark, folder)
    stats = silver.agg(
        F.min("event_date").alias("start"),
        F.count_distinct("event_date").alias("days"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("user_id", "session_id").alias("sessions"),
    ).first()
    per_user = max(1, round(stats["sessions"] / max(1, stats["days"] * stats["users"])))
    return generate_events(spark, read_table(spark, folder, "products"), stats["start"], stats["days"], stats["users"],
                           per_user)

__all__ = sorted(
    name for name, value in list(globals().items())
    if callable(value) and getattr(value, "__module__", None) == __name__ and not name.startswith("_")
)
