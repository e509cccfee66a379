"""Feed jobs work off a backlog in bounded micro-batches."""

from __future__ import annotations

from conftest import rows

from quarry.plans import feeds
from quarry.streaming import feed as fd


def test_jobs_read_a_named_topic_in_steps(spark, sf001, tmp_path):
    topic = str(tmp_path / "topic")
    log = spark.read.parquet(f"{sf001}/tweet_feed.parquet")
    log.repartition(3).write.parquet(topic)
    found = feeds.stream_word_count(spark, "no such folder", str(tmp_path / "out"), topic=topic, files_per_batch=1)
    assert len(list((tmp_path / "out/table").glob("batch_id=*"))) == 3
    assert rows(found) == rows(fd.record_word_counts(log))
