"""Streaming jobs survive a stop and restart: records that arrive after the
first run are processed exactly once by the second, and running aggregates
end equal to the batch answer over all records."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import rows
from quarry.streaming import feed as fd


@pytest.fixture()
def split_log(spark, sf001, tmp_path):
    """The record log split into three files by partition; two are visible at first."""
    log = spark.read.parquet(os.path.join(sf001, "tweet_feed.parquet"))
    src = tmp_path / "log"
    parts = {0: log.filter(F.col("partition") == 0), 1: log.filter(F.col("partition") == 1),
             2: log.filter(F.col("partition") >= 2)}
    for p in (0, 1):
        parts[p].coalesce(1).write.parquet(str(src / f"part{p}"))
    return log, parts, src, tmp_path


def _data_files(folder):
    """The Parquet data files below a folder."""
    return [os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")]


def _stream(spark, src):
    return spark.readStream.schema(fd.RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(str(src))


def test_archive_is_exactly_once_across_restarts(spark, split_log):
    log, parts, src, tmp = split_log
    sink, ckpt = str(tmp / "archive"), str(tmp / "ckpt")
    first = fd.run_append(fd.with_event_date(_stream(spark, src)), sink, ckpt, partition_by="event_date")
    n_first = first.count()
    assert n_first == parts[0].count() + parts[1].count()
    parts[2].coalesce(1).write.parquet(str(src / "part2"))
    fd.run_append(fd.with_event_date(_stream(spark, src)), sink, ckpt, partition_by="event_date")
    again = fd.run_append(fd.with_event_date(_stream(spark, src)), sink, ckpt, partition_by="event_date")
    cols = ["topic", "partition", "offset", "timestamp", "key", "value"]
    assert rows(again.select(*cols)) == rows(log.select(*cols))


def test_running_word_counts_resume_without_loss_or_double_count(spark, split_log):
    log, parts, src, tmp = split_log
    table, ckpt = str(tmp / "counts"), str(tmp / "ckpt")
    fd.run_upsert(fd.record_word_counts(_stream(spark, src)), ["word"], table, ckpt)
    parts[2].coalesce(1).write.parquet(str(src / "part2"))
    final = fd.run_upsert(fd.record_word_counts(_stream(spark, src)), ["word"], table, ckpt)
    assert rows(final) == rows(fd.record_word_counts(log))


def test_window_counts_and_copies_match_batch(spark, split_log):
    log, parts, src, tmp = split_log
    parts[2].coalesce(1).write.parquet(str(src / "part2"))
    windows = fd.run_upsert(fd.keyword_window_counts(_stream(spark, src)), ["window_start"],
                            str(tmp / "w"), str(tmp / "wc"))
    assert rows(windows) == rows(fd.keyword_window_counts(log, lateness=None))
    copies = fd.run_upsert(fd.copies(_stream(spark, src)), ["key", "value", "timestamp"],
                           str(tmp / "d"), str(tmp / "dc"))
    assert rows(copies) == rows(fd.copies(log))
    assert sum(r["copies"] for r in copies.collect()) == log.count()


def test_alerts_keep_redeliveries(spark, split_log):
    log, parts, src, tmp = split_log
    parts[2].coalesce(1).write.parquet(str(src / "part2"))
    alerts = fd.run_append(fd.keyword_alerts(_stream(spark, src)), str(tmp / "a"), str(tmp / "ac"))
    assert rows(alerts) == rows(fd.keyword_alerts(log))
    assert _data_files(str(tmp / "a"))


def test_bounded_copies_match_exact_when_copies_arrive_in_time(spark, split_log):
    log, parts, src, tmp = split_log
    parts[2].coalesce(1).write.parquet(str(src / "part2"))
    bounded = fd.run_upsert(fd.copies(_stream(spark, src), max_delay="3650 days"), ["key", "value", "timestamp"],
                            str(tmp / "b"), str(tmp / "bc"))
    assert rows(bounded) == rows(fd.copies(log))


def test_late_matches_count_across_micro_batches(spark, tmp_path):
    # Made-up records: each file is a micro-batch, and the second lies days behind the first.
    for i, day in enumerate(("2020-01-09", "2020-01-01", "2020-01-05")):
        batch = spark.sql(f"select 't' topic, 0 partition, {i}L offset, timestamp'{day} 10:03:00' timestamp, 'k' key, 'sismo' value")
        batch.coalesce(1).write.mode("append").parquet(str(tmp_path / "src"))
    stream = fd.read_records(spark, str(tmp_path / "src"), max_files_per_trigger=1)
    counts = fd.run_upsert(fd.keyword_window_counts(stream), ["window_start"], str(tmp_path / "w"), str(tmp_path / "wc"))
    assert [r["matches"] for r in counts.collect()] == [1, 1, 1]
