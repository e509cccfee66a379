"""Properties that hold whatever the input partitioning or scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows
from quarry.operators import movies, ordering
from quarry.operators import text as tx
from quarry.plans import corpus


def test_counts_survive_repartitioning(spark, sf001):
    abstracts = corpus.spanish_abstracts(spark, sf001)
    one = rows(tx.word_count(abstracts.coalesce(1), "abstract"))
    many = rows(tx.word_count(abstracts.repartition(13), "abstract"))
    assert one == many
    credits = spark.read.parquet(f"{sf001}/star_credits.parquet")
    assert rows(movies.costar_count(credits.coalesce(1))) == rows(movies.costar_count(credits.repartition(11)))


def test_word_counts_sum_to_the_token_total(spark, sf001):
    abstracts = corpus.spanish_abstracts(spark, sf001)
    total = tx.tokenize(abstracts, "abstract").count()
    assert tx.word_count(abstracts, "abstract").agg(F.sum("count")).first()[0] == total


def test_runs_on_sorted_input_equal_group_counts(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/raw_tweets.parquet").select("line")
    numbered = ordering.with_position(lines, [F.col("line")], out="pos")
    runs = ordering.count_runs(numbered, "line", "pos", rows_per_bucket=100)
    groups = lines.groupBy("line").agg(F.count(F.lit(1)).alias("count"))
    assert rows(runs.select("line", "count")) == rows(groups)


def test_directed_counts_are_unordered_counts_mirrored(spark, sf001):
    credits = spark.read.parquet(f"{sf001}/star_credits.parquet")
    undirected = {(r[0], r[1]): r[2] for r in movies.costar_count(credits).collect()}
    directed = {(r[0], r[1]): r[2] for r in movies.costar_count(credits, directed=True).collect()}
    assert len(directed) == 2 * len(undirected)
    assert all(directed[(a, b)] == c and directed[(b, a)] == c for (a, b), c in undirected.items())


def test_cutting_movies_into_blocks_changes_nothing(spark, sf001):
    credits = spark.read.parquet(f"{sf001}/star_credits.parquet")
    plain = rows(movies.costar_count(credits))
    assert rows(movies.costar_count(credits, block_rows=5)) == plain
    assert rows(movies.costar_count(credits, directed=True, block_rows=3)) == rows(movies.costar_count(credits, directed=True))
    bag = rows(movies.costar_pairs(credits))
    assert rows(movies.costar_pairs(credits, block_rows=4)) == bag
