"""Jobs that promise one totally ordered output write part files whose
concatenation, in file-name order, is sorted."""

from __future__ import annotations

import os

from quarry.plans import corpus, links, movies


def _lines(folder):
    out = []
    for name in sorted(f for f in os.listdir(folder) if f.startswith("part-")):
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            out += fh.read().split("\n")[:-1]
    return out


def test_sorted_lines_file_is_in_code_point_order(spark, sf001, tmp_path):
    corpus.sort_lines(spark, sf001, out=str(tmp_path))
    lines = _lines(tmp_path / "sorted")
    assert len(lines) == spark.read.parquet(f"{sf001}/abstract_triples.parquet").count()
    assert lines == sorted(lines)


def test_sorted_word_counts_file_is_numbered_in_order(spark, sf001, tmp_path):
    corpus.sorted_word_counts(spark, sf001, out=str(tmp_path))
    fields = [line.split("\t") for line in _lines(tmp_path / "sorted")]
    assert [int(f[0]) for f in fields] == list(range(1, len(fields) + 1))
    keys = [(-int(f[2]), f[1]) for f in fields]
    assert keys == sorted(keys)


def test_reverse_sorted_counts_and_rank_files(spark, sf001, tmp_path):
    corpus.ngram_sorted_run_counts(spark, sf001, out=str(tmp_path / "ngrams"))
    reverse = _lines(tmp_path / "ngrams" / "reverse_sorted")
    assert reverse == sorted(reverse, reverse=True)
    links.sort_by_rank(spark, sf001, out=str(tmp_path / "ranks"))
    positions = [int(line.split("\t")[0]) for line in _lines(tmp_path / "ranks" / "sorted")]
    assert positions == list(range(1, len(positions) + 1))
    movies.costar_count_sorted(spark, sf001, out=str(tmp_path / "pairs"))
    positions = [int(line.split("\t")[0]) for line in _lines(tmp_path / "pairs" / "sorted")]
    assert positions == list(range(1, len(positions) + 1))
