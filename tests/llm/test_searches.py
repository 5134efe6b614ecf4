"""Near copies and nearest vectors against brute force."""

from __future__ import annotations

import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from shoplake.llm import frequent_keys, shingle_join, vector_search
from shoplake.llm.components import components


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def near_texts(seed, n):
    """Made-up texts: copies with a few words changed, and passages that many share."""
    draw = random.Random(seed)
    word = lambda: draw.choice("abcdefgh") + draw.choice("xyzuvw") + str(draw.randint(0, 60))
    bases = [[word() for _ in range(draw.choice([3, 6, 30, 120]))] for _ in range(12)]
    passage = [word() for _ in range(25)]
    texts = []
    for _ in range(n):
        words = [w if draw.random() > draw.choice([0, 0.01, 0.05]) else word() for w in draw.choice(bases)]
        texts.append(" ".join(words + passage * (draw.random() < 0.3)))
    return texts


def test_groups_equal_brute_force(documents, odd_texts, monkeypatch):
    texts = [*odd_texts, *near_texts(1, 150)]
    for block in (shingle_join.BLOCK_SHINGLES, 1000):  # the second one splits groups over several tasks
        monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block)
        rows = shingle_join.group_near_copies(documents(texts), ["doc_id"]).collect()
        assert {r.doc_id: r.n_shingles for r in rows} == {i: len(shingles(t)) for i, t in enumerate(texts)}
        first = {}
        for r in sorted(rows, key=lambda r: r.doc_id):
            first.setdefault(r.near_copies or r.doc_id, r.doc_id)
        assert [first[r.near_copies or r.doc_id] for r in sorted(rows, key=lambda r: r.doc_id)] == brute_groups(texts)


def test_one_of_each_group_stays(documents, odd_texts):
    texts = [*odd_texts, *near_texts(2, 60)]
    table = documents(texts)
    kept = shingle_join.keep_one_of_each(table.unionByName(table), "doc_id")
    assert kept.columns == table.columns
    without_words = [i for i, t in enumerate(texts) if not shingles(t)]
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*set(brute_groups(texts)), *without_words])
    assert shingle_join.keep_one_of_each(table.limit(0), "doc_id").count() == 0


def test_components_of_long_chains(spark):
    chain = list(range(200))
    random.Random(3).shuffle(chain)
    links = [*zip(chain, chain[1:]), (500, 501), (501, 501), (None, 3)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}


def test_nearest_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    monkeypatch.setattr(vector_search, "SAMPLE_NUMBERS", 1200)
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(0, 0.2, 6).round(2).tolist(), i) for i in range(500)]
    rows += [(i, [0.5] * 6, 1) for i in range(500, 700)]  # many equal vectors
    odd = [(900, None, 1), (901, [None] + [0.1] * 5, 1), (902, [math.nan] * 6, 1), (903, [math.inf] * 6, 1), (None, [0.9] * 6, 1), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    got = vector_search.nearest(table, "vec_id", "embedding", F.col("vec_id") % 50 == 0, 5).collect()
    whole = np.array([np.floor(256 * np.array(v, np.float32).astype(float)) for _, v, _ in rows])
    expected = []
    for query in range(0, 700, 50):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[query]) if i != query)[:5]
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected
    assert vector_search.nearest(table.limit(0), "vec_id", "embedding", F.lit(True), 5).count() == 0


def test_queries_skip_far_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
    draw = np.random.default_rng(4)
    corners = np.array([[x, y, z] for x in (-1000, 1000) for y in (-1000, 1000) for z in (-1000, 1000)])
    rows = [(i, i, (corners[i % 8] + draw.integers(-20, 20, 3).astype(float)).tolist(), 2_800_000.0) for i in range(1600)]
    table = spark.createDataFrame(rows, "row long, id long, vector array<double>, least double")
    regions = vector_search.Regions(table, 3)
    assert regions.shards.sum() >= 16
    # Only vectors around the same corner reach that score, which is an eighth of all.
    assert regions.other_visits(table).count() <= len(rows) * regions.shards.sum() / 4


def test_frequent_keys_join_once(spark, monkeypatch):
    monkeypatch.setattr(frequent_keys, "KEY_ROWS", 10)
    monkeypatch.setattr(frequent_keys, "SPREAD_KEYS", 2)
    keys = ["a"] * 95 + ["b"] * 40 + ["c"] * 30 + ["d", "e"] + [None] * 20
    rows = spark.createDataFrame(list(enumerate(keys)), "i long, k string")
    values = spark.createDataFrame([("a", 1, 95), ("b", 2, 40), ("c", None, 30), ("d", 4, 1)], "k string, v int, n int")
    got = frequent_keys.with_values(rows, values, "k", "n").select("i", "k", "v").collect()
    assert sorted(map(tuple, got)) == [(i, k, {"a": 1, "b": 2, "d": 4}.get(k)) for i, k in enumerate(keys)]
