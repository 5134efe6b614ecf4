"""Held-out accuracy of what is trained, and exact parts of the scores."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import language_model, page_text, quality_network, queries
from shoplake.llm.page_blocks import parse


def test_network_tells_held_out_junk_from_prose(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scores = queries.quality_scores(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    good, junk = ([r.score for r in scores if r.quality == k] for k in (1, 0))
    assert len(good) > 300 and len(junk) > 50
    assert np.mean([a > b for a in good for b in junk]) > 0.95
    assert np.mean([s >= queries.LEAST_QUALITY for s in good]) > 0.95


def test_network_scores_odd_rows(spark, documents, odd_texts):
    rows = quality_network.score_texts(documents(odd_texts), ["doc_id"], quality_network.train([], [])).collect()
    assert len(rows) == len(odd_texts) and all(0 <= r.score <= 1 for r in rows)
    assert rows[0].score == rows[1].score


def test_main_text_of_made_pages():
    model, right = page_text.page_model(), 0
    for seed in range(5000, 5100):
        page, holds = page_text.made_page(seed)
        keep = page_text.keep_elements(page, model.log_odds(page_text.features(page)))
        assert all(keep[e.parent] for e, kept in zip(page.elements[1:], keep[1:]) if kept)
        right += all(kept == bool(held) for e, kept, held in zip(page.elements, keep, holds) if e.runs)
    assert right >= 90


def test_places_among_many_siblings():
    rows = page_text.features(parse("<article>" + "<p>Some words.</p>" * 120 + "</article>"))
    assert rows[2:, 9].tolist() == list(range(120)) and rows[2:, 10].tolist() == list(range(120, 0, -1))


def test_page_text_form(documents):
    page = "<nav><ul><li><a href=x>Menu</a><li><a href=y>More</a></ul></nav><article><h1>A &amp; B</h1><p>First\n  part, with a few words.<br>Next.<p>Last part.</article><script>var x='<p>no</p>'</script><footer>&copy; 2026</footer>"
    rows = page_text.extract_main_text(documents([page, None, "", "<div " * 9, "<" * 1000]), ["doc_id"], "text").collect()
    assert rows[0].text == "A & B\n\nFirst part, with a few words. Next.\n\nLast part."
    assert rows[1].text == rows[2].text == ""
    assert [text for text, _ in parse("a<!-- b --><b>c</b><div>d").runs] == ["ac", "d"]


def test_language_model_counts_and_gain(spark, data_dir, documents, odd_texts):
    texts = [r.text for r in spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet")).orderBy("doc_id").collect()]
    texts = [*odd_texts, *texts]
    rows = language_model.score_texts(documents(texts), ["doc_id"], F.col("doc_id") % 4 != 1).collect()
    words = [language_model.words_of(text or "") for text in texts]
    counts = Counter(word for i, text in enumerate(words) if i % 4 != 1 for word in text)
    total, distinct = sum(counts.values()), len(counts)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        own = words[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own), rel=1e-9)
    held_out = [r for r in rows if r.doc_id % 4 == 1 and r.doc_id >= len(odd_texts)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_language_model_probabilities_add_up_to_one():
    draw = np.random.default_rng(0)
    texts = [" ".join(f"w{i}" for i in draw.zipf(1.5, 30) % 50) for _ in range(200)]
    vocabulary = {word for text in texts for word in language_model.words_of(text)}
    training = language_model.Block(texts)
    counts = dict(zip(training.keys.tolist(), training.counts(np.ones(len(texts))).tolist()))
    for context in ([], ["w1"], ["w1", "w2"], ["w3", "w1", "w1"], ["new", "w1"], ["w1", "new"]):
        total = 0.0
        for word in [*(vocabulary - {language_model.END}), b"unseen", b""]:
            block = language_model.Block([" ".join([*context, word.decode()])])
            known = np.array([counts.get(key, 0) for key in block.keys.tolist()])
            total += 10 ** block.score(known, sum(training.lengths), len(vocabulary))[2][len(context)]
        assert total == pytest.approx(1, abs=1e-9)


def test_language_model_learns_from_every_position(documents):
    """Scores equal those from plain counts of all words, pairs and triples."""
    draw = np.random.default_rng(1)
    texts = [" ".join(f"w{i}" for i in draw.zipf(1.3, draw.integers(0, 40)) % 300) for _ in range(400)]
    runs = [[language_model.END, *language_model.words_of(text)] for text in texts]
    seen = Counter(tuple(run[i : i + n]) for k, run in enumerate(runs) if k % 4 for n in (1, 2, 3) for i in range(n == 1, len(run) - n + 1))
    words = [count for gram, count in seen.items() if len(gram) == 1]
    for row in language_model.score_texts(documents(texts), ["doc_id"], F.col("doc_id") % 4 != 0).collect():
        run, expected = runs[row.doc_id], 0.0
        for i in range(1, len(run)):
            p = (seen[run[i],] + 1) / (sum(words) + len(words) + 1)
            p = (seen[run[i - 1], run[i]] + language_model.PAIR_PRIOR * p) / (seen[run[i - 1],] + language_model.PAIR_PRIOR)
            if i > 1:
                p = (seen[tuple(run[i - 2 : i + 1])] + language_model.TRIPLE_PRIOR * p) / (seen[run[i - 2], run[i - 1]] + language_model.TRIPLE_PRIOR)
            expected += math.log10(p)
        assert row.score == pytest.approx(expected, rel=1e-9)


def test_language_model_knows_the_context_of_rare_and_long_words(documents):
    pairs = [(f"left{i}", f"{i}right" + "x" * (i % 50)) for i in range(3000)]
    training = [" ".join(f"{a} {b}" for a, b in pairs[i : i + 10]) for i in range(0, 3000, 10)]
    right = [f"{a} {b}" for a, b in pairs]
    wrong = [f"{a} {b}" for (a, _), (_, b) in zip(pairs, pairs[50:] + pairs[:50])]
    n = len(training)
    scores = {r.doc_id: r.score for r in language_model.score_texts(documents([*training, *right, *wrong]), ["doc_id"], F.col("doc_id") < n).collect()}
    assert all(scores[n + i] > scores[n + len(right) + i] for i in range(len(right)))
