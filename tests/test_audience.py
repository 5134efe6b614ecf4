"""Reach per period from stored summaries, against exact counts."""

from datetime import timedelta

import pytest

from shoplake.operators.sessions import session_metrics
from shoplake.plans import audience
from shoplake.sources import lake
from shoplake.sources.tables import read_table


def _start(kind, day):
    return {"day": day, "week": day - timedelta(day.weekday()), "month": day.replace(day=1)}[kind]


def _check(spark, silver, summaries):
    rows = silver.select("event_date", "user_id", "event_type").distinct().collect()
    sessions = session_metrics(silver).select("event_date", "session_duration_seconds").collect()
    active, buyers, durations = {}, {}, {}
    for kind in audience.PERIODS:
        for r in rows:
            users = active.setdefault((kind, _start(kind, r.event_date)), set())
            bought = buyers.setdefault((kind, _start(kind, r.event_date)), set())
            if r.user_id is not None:
                users.add(r.user_id)
                bought.update({r.user_id} if r.event_type == "purchase" else ())
        for s in sessions:
            durations.setdefault((kind, _start(kind, s.event_date)), []).append(s.session_duration_seconds)
    got = {(r.period_type, r.period_start): r for r in audience.audience_by_period(summaries).collect()}
    assert got.keys() == active.keys()
    for (kind, start), r in got.items():
        users = active[kind, start]
        before = active.get((kind, _start(kind, start - timedelta(1))), set())
        assert abs(r.active_users - len(users)) <= 0.05 * len(users)
        assert abs(r.buyers - len(buyers[kind, start])) <= 0.05 * len(buyers[kind, start])
        assert abs(r.returning_users - len(users & before)) <= 0.05 * len(users | before)
        lengths = sorted(durations.get((kind, start), []))
        assert r.sessions == len(lengths)
        for value, q in ((r.p50, 0.5), (r.p90, 0.9)):
            if not lengths:
                assert value is None
                continue
            ranks, slack = [i for i, x in enumerate(lengths, 1) if x == value], max(1, 0.02 * len(lengths))
            assert ranks[0] - slack <= q * len(lengths) <= ranks[-1] + slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_lie_near_exact_counts(spark, data_dir, tmp_path, folder):
    silver = read_table(spark, str(data_dir / folder), "silver_events")
    lake.write_silver(silver, str(tmp_path / "silver"))
    audience.refresh_summaries(spark, str(tmp_path / "silver"), str(tmp_path / "audience"))
    _check(spark, silver, spark.read.parquet(str(tmp_path / "audience")))
