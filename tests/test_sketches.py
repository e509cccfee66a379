"""Estimates stay within their stated error against exact answers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.operators import text as tx
from quarry.plans import corpus


def test_distinct_words_within_three_percent(spark, sf001):
    est = corpus.approx_distinct_words(spark, sf001).first()["estimate"]
    exact = tx.word_count(corpus.spanish_abstracts(spark, sf001), "abstract").count()
    assert abs(est - exact) <= 0.03 * exact


def test_distinct_trigrams_within_three_percent(spark, sf001):
    est = corpus.approx_distinct_trigrams(spark, sf001).first()["estimate"]
    seq = corpus.corpus_sequence(spark, sf001)
    exact = tx.sequence_ngrams(seq, 3).select("ngram").distinct().count()
    assert abs(est - exact) <= 0.03 * exact


def _check_heavy_hitters(reported, exact, n, phi, error):
    for item, c in exact.items():
        if c >= phi * n:
            assert item in reported, item
    for item, e in reported.items():
        c = exact.get(item, 0)
        assert c <= e <= c + error * n, (item, c, e)
        assert c >= (phi - error) * n


def test_top_words_bounds(spark, sf001):
    got = {r["word"]: r["estimate"] for r in corpus.approx_top_words(spark, sf001).collect()}
    counts = tx.word_count(corpus.spanish_abstracts(spark, sf001), "abstract")
    exact = {r["word"]: r["count"] for r in counts.collect()}
    _check_heavy_hitters(got, exact, sum(exact.values()), 0.01, 0.001)


def test_frequent_items_merge_tree_on_skewed_input(spark):
    rnd = random.Random(7)
    # One hot item holds a third of the rows; the rest is a long tail.
    items = ["hot"] * 3000 + [f"w{rnd.randint(0, 400)}" for _ in range(5000)] + ["warm"] * 400 + [None] * 50
    rnd.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(24)
    got = {r["item"]: r["estimate"] for r in tx.frequent_items(df, "item", phi=0.03, error=0.01).collect()}
    exact = {}
    for x in items:
        if x is not None:
            exact[x] = exact.get(x, 0) + 1
    _check_heavy_hitters(got, exact, sum(exact.values()), 0.03, 0.01)
    assert "hot" in got and "warm" in got


def test_estimates_are_integers(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",)], "w string")
    res = tx.frequent_items(df, "w", phi=0.5, error=0.1, out="w")
    assert dict(res.select("w", F.col("estimate").cast("long")).collect()) == {"a": 2}
