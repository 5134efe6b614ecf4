"""Vector clusters and spelling variants against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import centroid_clusters, spelling_variants


def brute_clusters(vectors, k, rounds):
    """Plain assignment rounds over (order, id, vector), all in whole numbers of any size."""
    rows = sorted(vectors)
    centroids = [v for _, _, v in rows[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        own = [nearest(v)[1] for _, _, v in rows]
        for j in range(len(centroids)):
            mine = [v for (_, _, v), at in zip(rows, own) if at == j]
            if mine:
                centroids[j] = [sum(x) // len(mine) for x in zip(*mine)]
    return sorted((i, nearest(v)[1], nearest(v)[0], centroids[nearest(v)[1]]) for _, i, v in rows)


def test_clusters_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    centers = draw.normal(0, 1, (5, 4))
    vectors = [(i, (centers[i % 5] + draw.normal(0, 0.3, 4)).round(2).tolist(), 1) for i in range(300)]
    vectors += [(i, [0.5] * 4, 1) for i in range(300, 400)]  # many equal vectors
    vectors += [(400, [60_000.0] * 4, 1), vectors[7]]
    odd = [(900, None, 1), (901, [None, 0.1, 0.1, 0.1], 1), (902, [math.nan] * 4, 1), (903, [math.inf] * 4, 1), (904, [0.1], 1), (905, [], 1)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, v array<float>, cluster int").repartition(3)
    order = (F.col("vec_id") * 7919) % 1009
    whole = [((i * 7919) % 1009, i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v, _ in vectors]
    for k, rounds in ((6, 8), (1, 2)):
        got = centroid_clusters.cluster_vectors(table, "vec_id", "v", order, size=4, clusters=k, rounds=rounds).collect()
        expected = brute_clusters(whole, k, rounds)
        assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in got) == expected
        for r in got:
            assert r.inertia == sum(d for _, _, d, _ in expected)
            assert r.cluster_inertia == sum(d for _, j, d, _ in expected if j == r.cluster)


def test_few_no_and_huge_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "id long, v array<double>")
    few = centroid_clusters.cluster_vectors(table, "id", "v", F.col("id"), size=2).collect()
    assert [r.distance for r in few] == [0, 0]
    assert centroid_clusters.cluster_vectors(table.limit(0), "id", "v", F.col("id"), size=2).collect() == []
    with pytest.raises(Exception, match="at most"):
        centroid_clusters.cluster_vectors(spark.createDataFrame([(1, [1e17, 0.0])], "id long, v array<double>"), "id", "v", F.col("id"), size=2)


def test_bounds_spare_distances():
    """Once centroids settle, hardly any vector is looked at again."""
    draw = np.random.default_rng(1)
    vectors = np.concatenate([draw.normal(c, 20, (500, 3)) for c in (0, 1000, 5000)]).astype(np.int32)
    history = np.array([[[10] * 3, [900] * 3, [4000] * 3], [[0] * 3, [1000] * 3, [5000] * 3]])
    state = [np.zeros(1500, np.int32), np.full(1500, -1, np.int32), np.zeros((1500, 3), np.float32)]
    assert len(centroid_clusters.assign(vectors, *state, history[:1])) == 1500
    assert len(centroid_clusters.assign(vectors, *state, history)) == 0
    assert (state[0] == np.repeat([0, 1, 2], 500)).all()


def brute_variants(texts):
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", lower(t)) if len(w) >= 7)
    n = {w: c for w, c in n.items() if c >= 2}

    def one_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    near = {w: [v for v in n if one_apart(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    rows = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(rows)


def test_spelling_variants_equal_brute_force(documents, odd_texts, monkeypatch):
    draw = random.Random(4)
    words = ["language", "langage", "langauge", "Größere", "größeren", "grÖßere", "xxxxxxxx", "xxxxxxxxx", "zzzzzzza", "zzzzzzz", "éééééééé", "÷×÷×÷×÷×"]
    texts = [*odd_texts, "y" * 70 + " " + "y" * 71, "y" * 70 + "." + "y" * 71]
    texts += [" ".join(words[int(len(words) * draw.random() ** 3)] for _ in range(40)) for _ in range(30)]
    texts += ["misspelling " * 300, "mispelling " * 25, "mispeling, Mispeling"]  # forms that lead on to others
    texts += ["".join(draw.choice("ab") for _ in range(7)) for _ in range(200)]  # many near words
    expected = brute_variants(texts)
    assert ("mispeling", "mispelling", "misspelling", 2, 1, 25) in expected
    for most in (spelling_variants.FILTER_WORDS, 20):  # the second one takes several rounds of filters
        monkeypatch.setattr(spelling_variants, "FILTER_WORDS", most)
        got = spelling_variants.group_spelling_variants(documents(texts), "text").collect()
        assert sorted(map(tuple, got), key=lambda r: r[0]) == expected
    assert spelling_variants.group_spelling_variants(documents([None, "", "short"]), "text").collect() == []
