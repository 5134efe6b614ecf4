from decimal import Decimal
from shoplake.operators.sessions import session_metrics


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in rows}


def test_map_values_sum_to_total(spark, data_dir):
    from shoplake import queries

    s = queries.session_metrics(spark, str(data_dir / "sf0.001")).filter("event_count_per_type IS NOT NULL")
    bad = s.selectExpr("total_events", "aggregate(map_values(event_count_per_type), 0L, (a, b) -> a + b) AS total").filter(
        "total <> total_events")
    assert bad.count() == 0
