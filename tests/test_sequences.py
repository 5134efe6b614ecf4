"""Order-dependent operators against brute force, with long timelines, ties and days without events."""

import random

import pytest

from shoplake.operators.campaigns import campaign
from shoplake.operators.sequences import consecutive_pairs, inactivity_sessions
from shoplake.sources.tables import read_table


def _crawler(spark, n=3000, seed=1):
    # Made-up timeline: one crawler-like key with thousands of events and a few
    # ordinary keys; ties in time, long pauses and repeated labels included.
    rnd = random.Random(seed)
    rows, t = [], 0
    for i in range(n):
        t += rnd.choice([0, 1, 5, 60, 1800, 1801, 4000]) if i else 0
        rows.append(("crawler", t, f"s{t // 5000}", rnd.choice(["a", "b", "c"])))
    for key in ("u1", "u2"):
        t = 0
        for _ in range(20):
            t += rnd.choice([10, 2000])
            rows.append((key, t, None, rnd.choice(["a", "b"])))
    return rows


def _brute_sessions(rows, gap):
    out = {}
    by_key = {}
    for k, t, label, _ in rows:
        by_key.setdefault(k, []).append((t, label))
    for k, items in by_key.items():
        items.sort(key=lambda x: x[0])
        start = prev = None
        for t, label in items:
            if prev is None or t - prev > gap:
                start = t
                out[(k, start)] = [t, 0, set()]
            s = out[(k, start)]
            s[0] = t
            s[1] += 1
            if label is not None:
                s[2].add(label)
            prev = t
    return {key: (v[0], v[1], len(v[2])) for key, v in out.items()}


def _shoppers(seed):
    # Made-up timelines of many keys with few distinct times, around midnights.
    rnd = random.Random(seed)
    times = [86400 * day + at for day in range(4) for at in (0, 900, 1801, 40000, 84601, 86399)]
    return [(f"u{rnd.randrange(60)}", rnd.choice(times), rnd.choice([None, "s1", "s2"]), rnd.choice("abc")) for _ in range(500)]


@pytest.fixture(params=["true", "false"])
def exchange_reuse(spark, request):
    spark.conf.set("spark.sql.exchange.reuse", request.param)
    yield
    spark.conf.unset("spark.sql.exchange.reuse")


@pytest.fixture(params=["crawler", 1, 2, 3])
def timeline(spark, request):
    return _crawler(spark) if request.param == "crawler" else _shoppers(request.param)


def test_inactivity_sessions_match_brute_force(spark, timeline, exchange_reuse):
    df = spark.createDataFrame(timeline, "k string, t long, label string, v string")
    got = {(r["k"], r["session_start"]): (r["session_end"], r["events"], r["labels"])
           for r in inactivity_sessions(df, "k", "t", 1800, "label").collect()}
    assert got == _brute_sessions(timeline, 1800)


def test_consecutive_pairs_match_brute_force(spark, timeline, exchange_reuse):
    df = spark.createDataFrame(timeline, "k string, t long, label string, v string")
    got = {(r["from_value"], r["to_value"]): r["n"] for r in consecutive_pairs(df, ["k"], "t", "v").collect()}
    want = {}
    by_key = {}
    for k, t, _, v in timeline:
        by_key.setdefault(k, []).append((t, v))
    for items in by_key.values():
        items.sort()
        for (_, a), (_, b) in zip(items, items[1:]):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_campaign_is_the_first_parameter_of_that_name(spark):
    urls = {"/p?utm_source=a&utm_source=b": "a", "/p?x=1&utm_source=&utm_source=b": None, "/p?utm_source&a=1": None, "/p#?utm_source=a": None,
            "/p?a=?utm_source=b": None, "/p?xutm_source=a&utm_source=%20B#x": "%20B", "/p": None, None: None}
    rows = spark.createDataFrame([(u, w) for u, w in urls.items()], "url string, want string")
    assert all(r.want == r.got for r in rows.withColumn("got", campaign("url")).collect())


@pytest.mark.parametrize("per_bucket", [2, 7, 100000])
def test_pairs_with_split_sessions_match_unsplit(spark, data_dir, per_bucket):
    from shoplake.operators.pairs import co_view_pairs

    silver = read_table(spark, str(data_dir / "sf0.001"), "silver_events")
    want = sorted(map(tuple, co_view_pairs(silver, 100000).collect()))
    assert sorted(map(tuple, co_view_pairs(silver, per_bucket).collect())) == want
