"""DuckDB SQL stating what several queries return, used to test the Spark jobs.

Each ``<query>.sql`` file reads the shop tables as views under their names.
A ``-- uses: <other>`` line makes another query's SQL available as a view of
that name, inlined as a common table expression.
"""

from __future__ import annotations

from importlib import resources

# Queries whose SQL output has the same columns and types as the Spark query.
# session_metrics is left out: its SQL renders the per-type map as text.
COMPARABLE = (
    "refine_events",
    "dedup_events",
    "coerce_quantity",
    "parse_event_timestamp",
    "validation_counts",
    "rejections_by_day_reason",
    "duplicate_event_report",
    "file_quality_report",
    "late_arrival_report",
    "unknown_products",
    "pending_files",
    "orphan_landed_files",
    "session_type_counts",
    "non_null_profile",
    "session_id_conflicts",
    "funnel_by_day",
    "cart_abandonment_by_day",
    "user_daily_activity",
    "user_retention_cohorts",
    "repeat_buyers",
    "rfm_segments",
    "crawler_users",
    "co_purchase_pairs",
    "co_view_pairs",
    "event_type_transitions",
    "sessionize_by_inactivity",
    "view_attributed_purchases",
    "campaign_attribution",
    "rolling_weekly_active_users",
    "sessions_crossing_midnight",
    "silver_rerun_duplicates",
    "price_deviation_report",
)


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The self-contained SQL of query ``name``, with the SQL it uses inlined."""
    body = _text(name)
    uses = [line.split(":", 1)[1].strip() for line in body.splitlines() if line.startswith("-- uses:")]
    if not uses:
        return body
    ctes = ", ".join(f"{u} AS ({reference_sql(u)})" for u in uses)
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
