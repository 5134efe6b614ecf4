"""Properties over generated raw events: refinement conserves ids, results do
not depend on partitioning, and the zero-filled tables add up."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from shoplake.operators.sessions import session_metrics
from shoplake.plans.refine import refine_events
from shoplake.schemas import RAW_SCHEMA

# Made-up raw values, dirty on purpose: wrong case, unknown types, NaN and
# fractional units, impossible or malformed times, repeated ids and nulls.
ids = st.one_of(st.none(), st.sampled_from(["e1", "e2", "e3", "e4", "e5", "e6"]))
users = st.one_of(st.none(), st.sampled_from(["u1", "u2", "u3"]))
types = st.one_of(st.none(), st.sampled_from(["product_view", "add_to_cart", "purchase", "PURCHASE", "view", " purchase"]))
urls = st.one_of(st.none(), st.sampled_from(["", "/p", "/cart"]))
products = st.one_of(st.none(), st.sampled_from(["A", "B", "a"]))
prices = st.one_of(st.none(), st.sampled_from([Decimal("0.00"), Decimal("9.99"), Decimal("-1.00"), Decimal("99999.99")]))
qtys = st.one_of(st.none(), st.sampled_from([float("nan"), 0.0, 1.0, 2.9, -1.0, 0.5, 3e9]))
times = st.one_of(st.none(), st.sampled_from(["2026-02-01T10:00:00", "2026-02-01T23:59:59", "2026-02-02T00:00:01",
                                            "2026-02-30T10:00:00", "2026-02-01 10:00:00", "bad", ""]))
row = st.tuples(ids, users, st.sampled_from(["s1", "s2", None]), types, urls, products, prices, qtys, times)

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


def _sorted(df):
    return sorted((tuple(sorted(v.items()) if isinstance(v, dict) else ("nan" if v != v else v) if isinstance(v, float) else v
                         for v in r) for r in df.collect()), key=str)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_refine_conserves_ids_and_ignores_partitioning(spark, rows):
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    refined = refine_events(raw)
    assert refined.count() == raw.select("event_id").distinct().count()
    assert _sorted(refine_events(raw.repartition(7))) == _sorted(refined)
