"""Physical plans: no Python in the hot path, no pair-producing joins, pruned
scans and no whole-table windows over data rows."""

from __future__ import annotations

import pytest

from quarry.plans import accidents, corpus, links, movies, tweets


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    corpus.top_words, corpus.ngram_count_within_abstracts, corpus.space_word_count, tweets.reject_uneven_rows,
    tweets.earthquake_lines, tweets.count_runs, movies.costar_pairs, movies.credits_ratings_join,
    movies.good_movie_count, movies.top_stars_all_types, movies.series_best_episode, movies.parse_titles,
    accidents.accidents_by_weekday, links.graph_vertices, links.index_stats, links.prepare_documents,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_cartesian_product(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = accidents.accidents_by_severity(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<severity:int>" in plan


def test_counts_combine_before_the_shuffle(spark, sf001):
    plan = plan_text(corpus.top_words(spark, sf001))
    assert plan.count("HashAggregate") >= 2
    assert "TakeOrderedAndProject" in plan


def test_runs_window_is_partitioned_by_range_bucket(spark, sf001):
    plan = plan_text(tweets.count_runs(spark, sf001))
    assert "hashpartitioning(_bucket" in plan
