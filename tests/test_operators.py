import random

from pyspark.sql import functions as F

from shoplake.operators.approx import approx_daily_unique_users, approx_session_duration_quantiles, sample_sessions
from shoplake.operators.ranking import count_below
from shoplake.operators.sessions import session_metrics


def test_count_below_matches_brute_force(spark):
    rnd = random.Random(7)
    values = [rnd.randint(0, 30) for _ in range(400)] + [None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r["id"]: r["below"] for r in count_below(df, "v", partitions=5).collect()}
    got_desc = {r["id"]: r["above"] for r in count_below(df, "v", "above", larger=True, partitions=3).collect()}
    for i, v in enumerate(values):
        if v is None:
            assert got[i] is None
        else:
            assert got[i] == sum(1 for w in values if w is not None and w < v)
            assert got_desc[i] == sum(1 for w in values if w is not None and w > v)


def test_approx_distinct_within_bound(spark, data_dir):
    from shoplake.sources.tables import read_table

    silver = read_table(spark, str(data_dir / "sf0.01"), "silver_events")
    exact = {r[0]: r[1] for r in silver.groupBy("event_date").agg(F.count_distinct("user_id")).collect()}
    for r in approx_daily_unique_users(silver).collect():
        assert abs(r["users_estimate"] - exact[r["event_date"]]) <= 0.05 * exact[r["event_date"]]


def test_quantiles_are_observed_and_ordered(spark, data_dir):
    from shoplake.sources.tables import read_table

    silver = read_table(spark, str(data_dir / "sf0.01"), "silver_events")
    durations = {}
    for r in session_metrics(silver).collect():
        durations.setdefault(r["event_date"], []).append(r["session_duration_seconds"])
    for r in approx_session_duration_quantiles(silver).collect():
        values = sorted(durations[r["date"]])
        n = len(values)
        assert r["sessions"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_sample_keeps_whole_sessions_and_is_repeatable(spark, data_dir):
    from shoplake.sources.tables import read_table

    silver = read_table(spark, str(data_dir / "sf0.01"), "silver_events")
    a = sample_sessions(silver, 0.1, seed=3)
    b = sample_sessions(silver.repartition(5), 0.1, seed=3)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    keys = ["user_id", "session_id"]
    sampled = a.select(*keys).distinct()
    whole = silver.join(sampled, [silver[k].eqNullSafe(sampled[k]) for k in keys], "left_semi")
    assert whole.count() == a.count()
    n = silver.select(*keys).distinct().count()
    share = sampled.count() / n
    assert abs(share - 0.1) <= 3 * (0.1 * 0.9 / n) ** 0.5


def test_count_below_many_matches_brute_force(spark):
    from decimal import Decimal

    from shoplake.operators.ranking import count_below_many

    rnd = random.Random(11)
    rows = [(i, rnd.randint(0, 9), Decimal(rnd.randint(-500, 500)) / 100, rnd.choice([None, rnd.randint(0, 3)]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "id int, a int, b decimal(32,2), c bigint")
    out = count_below_many(df, [("a", "ra", False), ("b", "rb", True), ("c", "rc", False)], partitions=6)
    got = {r["id"]: (r["ra"], r["rb"], r["rc"]) for r in out.collect()}
    for i, a, b, c in rows:
        want_c = None if c is None else sum(1 for r in rows if r[3] is not None and r[3] < c)
        assert got[i] == (sum(1 for r in rows if r[1] < a), sum(1 for r in rows if r[2] > b), want_c)
