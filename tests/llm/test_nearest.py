"""Exact search agrees with brute force, ties, copies and unusable vectors included."""

from __future__ import annotations

import numpy as np

from quarry.llm import nearest


def brute(vectors: dict[int, np.ndarray], queries: list[int], k: int) -> list[tuple]:
    out = []
    for q in queries:
        scores = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


def test_equals_brute_force(spark):
    random = np.random.default_rng(5)
    rows = [(i, (random.normal(size=6) * (1 + i % 3)).tolist(), "x") for i in range(300)]
    rows += [(i, rows[7][1], "copy") for i in range(300, 340)]
    odd = [(900, None, ""), (950, [1.0, None] + [0.0] * 4, ""), (1000, [float("nan")] * 6, ""), (1050, [], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cell string")
    vectors = nearest.integer_vectors(table)
    found = nearest.top_matches(vectors.filter("vec_id % 10 = 0"), vectors, 5)
    exact = {i: np.floor(np.float32(v).astype(float) * 256).astype(int) for i, v, _ in rows}
    assert sorted(tuple(r) for r in found.collect()) == brute(exact, [i for i in exact if i % 10 == 0], 5)


def test_clustered_vectors_in_several_blocks_need_few_copies(spark, monkeypatch):
    # Made-up vectors around twelve far centres, so that a query's matches lie in its own cell.
    random = np.random.default_rng(8)
    centres = random.normal(size=(12, 8)) * 20
    rows = [(i, (centres[i % 12] + random.normal(size=8) * 0.1).tolist()) for i in range(600)]
    vectors = nearest.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    copies, met = [], nearest._met
    monkeypatch.setattr(nearest, "_met", lambda asked, sent, *sizes: (copies.append(sent.count()), met(asked, sent, *sizes))[1])
    found = nearest.top_matches(vectors.filter("vec_id % 10 = 0"), vectors, 5, block_rows=100, block_queries=20)
    exact = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows}
    assert sorted(tuple(r) for r in found.collect()) == brute(exact, [i for i in exact if i % 10 == 0], 5)
    assert copies[1] < 2 * len(rows)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = nearest.integer_vectors(spark.createDataFrame([(0, [1.0]), (50, [2.0])], schema))
    assert sorted(tuple(r) for r in nearest.top_matches(few, few, 5).collect()) == [
        (0, 1, 50, 256 * 512), (50, 1, 0, 256 * 512)]
    none = nearest.integer_vectors(spark.createDataFrame([], schema))
    assert nearest.top_matches(none, none, 5).count() == 0
