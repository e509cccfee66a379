"""The files that jobs write beside their result hold what they should."""

from __future__ import annotations

import gzip

from conftest import rows
from quarry.plans import corpus, movies, tweets


def test_cleaning_writes_kept_and_rejected_lines(spark, sf001, tmp_path):
    kept = tweets.clean_tweets(spark, sf001, out=str(tmp_path))
    uneven = tweets.reject_uneven_rows(spark, sf001)
    written = {p.name: spark.read.text(str(p)).count() for p in tmp_path.iterdir() if p.name in ("clean", "rejected")}
    assert written == {"clean": kept.count(), "rejected": uneven.count()}
    assert list((tmp_path / "clean").glob("*.gz"))


def test_ratings_are_written_to_two_outputs(spark, sf001, tmp_path):
    split = movies.quality_split(spark, sf001, out=str(tmp_path))
    lines = sum(spark.read.text(str(tmp_path / part)).count() for part in ("good", "bad"))
    assert lines == split.count()


def test_ngram_chain_writes_each_stage_once(spark, sf001, tmp_path):
    result = corpus.ngram_sorted_run_counts(spark, sf001, out=str(tmp_path))
    assert {p.name for p in tmp_path.iterdir()} == {"sequence", "ngrams", "sorted", "counted", "reverse_sorted"}

    def lines(stage: str) -> list[str]:
        parts = sorted((tmp_path / stage).glob("part-*.gz"))
        return [line for p in parts for line in gzip.decompress(p.read_bytes()).decode().split("\n")[:-1]]

    ngrams = lines("ngrams")
    assert ngrams == [r["ngram"] for r in corpus.tx.sequence_ngrams(corpus.corpus_sequence(spark, sf001), 3).orderBy("pos").collect()]
    assert lines("sorted") == sorted(ngrams)
    assert sorted(lines("counted")) == sorted(r["line"] for r in result.collect())
