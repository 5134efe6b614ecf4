"""Demand forecasts: hand-computed rows, what they may learn from, and how good they are."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from shoplake.operators.demand import forecast_errors, forecast_product_demand
from shoplake.sources.tables import PAST_EVENTS_SCHEMA, read_table

START = date(2025, 9, 1)  # a Monday


def _events(spark, rows):
    """Rows of (product, type, units, days after ``START``)."""
    return spark.createDataFrame([(None, p, t, n, START + timedelta(days=d)) for p, t, n, d in rows], PAST_EVENTS_SCHEMA)


def test_steady_week_is_repeated(spark):
    # Eight weeks: A sells 2 each day and 9 on Sundays, B one on each.
    rows = [("A", "purchase", 9 if d % 7 == 6 else 2, d) for d in range(56)] + [("B", "purchase", 1, d) for d in range(56)]
    rows += [("C", "product_view", 0, 3), (None, "purchase", 5, 3), ("a", "purchase", 1, 50)]
    got = {(r.product_id, (r.event_date - START).days): r for r in forecast_product_demand(_events(spark, rows), 7, START + timedelta(days=48)).collect()}
    assert set(got) == {(p, d) for p in "AB" for d in range(49, 56)}
    assert [got["A", d].units_sold for d in range(49, 56)] == [2] * 6 + [9]
    # The shop sells 28 units a week, 3 on each day but 10 on Sundays; B has a quarter of the units.
    sundays = got["A", 55].units_forecast + got["B", 55].units_forecast
    assert sundays == pytest.approx(10) and got["A", 49].units_forecast + got["B", 49].units_forecast == pytest.approx(3)
    assert got["B", 55].units_forecast == pytest.approx(10 * 0.25, rel=0.05)


def test_later_rows_never_change_the_forecast(spark):
    early = [("A", "purchase", 1 + d % 3, d) for d in range(40)] + [("A", "purchase", 2, 5)] * 2
    until = START + timedelta(days=39)
    read = lambda rows: {(r.product_id, r.event_date): (r.units_sold, r.units_forecast) for r in forecast_product_demand(_events(spark, rows), 3, until).collect()}
    alone, later = read(early), read(early + [("A", "purchase", 99, 41), ("B", "purchase", 4, 41)])
    assert [v[0] for _, v in sorted(alone.items())] == [None] * 3
    assert [v[0] for _, v in sorted(later.items())] == [0, 99, None]
    assert {k: v[1] for k, v in alone.items()} == {k: v[1] for k, v in later.items()}


def test_few_or_no_rows(spark):
    assert forecast_product_demand(_events(spark, [])).collect() == []
    assert {r.squared_error for r in forecast_errors(_events(spark, [])).collect()} == {0.0}
    # One old sale, then only views.
    got = forecast_product_demand(_events(spark, [("A", "purchase", 3, 0), ("A", "product_view", 0, 100)])).collect()
    assert len(got) == 14 and {(r.units_sold, r.units_forecast) for r in got} == {(0, 0.0)}


def test_better_than_flat_on_held_out_days(spark, data_dir):
    errors = {r.level: r for r in forecast_errors(read_table(spark, str(data_dir / "sf0.1"), "past_events")).collect()}
    assert errors["product"].units_sold >= 1000 and errors["product"].days == 14
    assert errors["product"].squared_error <= 1.02 * errors["product"].flat_squared_error
    assert errors["shop"].squared_error < errors["shop"].flat_squared_error
