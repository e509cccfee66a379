"""Co-star jobs move credits instead of pairs, and store each pair once."""

from __future__ import annotations

import os

from conftest import rows

from quarry.operators import movies as mv
from quarry.plans import movies


def _credits(spark, sf001):
    return spark.read.parquet(f"{sf001}/star_credits.parquet")


def test_pairs_are_counted_where_they_are_made(spark, sf001):
    plan = mv.costar_count(_credits(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_x" in plan
    assert "hashpartitioning(star_a" not in plan


def test_directed_counts_store_each_pair_once(spark, sf001, tmp_path):
    got = movies.costar_count_directed(spark, sf001, out=str(tmp_path))
    assert 2 * spark.read.parquet(str(tmp_path / "table")).count() == got.count()
    lines = spark.read.text(str(tmp_path / "counts"))
    assert rows(lines) == rows(got.selectExpr("concat(pair, '\t', count)"))


def test_pair_texts_are_gzipped(spark, sf001, tmp_path):
    got = movies.costar_pairs_directed(spark, sf001, out=str(tmp_path / "directed"))
    assert spark.read.text(str(tmp_path / "directed" / "pairs")).count() == got.count()
    movies.costar_count(spark, sf001, out=str(tmp_path / "counts"))
    for folder in (tmp_path / "directed" / "pairs", tmp_path / "counts" / "sorted"):
        parts = [f for f in os.listdir(folder) if f.startswith("part-")]
        assert parts and all(f.endswith(".gz") for f in parts)


def test_pagerank_links_numbered_stars(spark, sf001, tmp_path):
    movies.costar_pagerank(spark, sf001, out=str(tmp_path))
    assert dict(spark.read.parquet(str(tmp_path / "pairs")).dtypes)["star_a"] == "bigint"
