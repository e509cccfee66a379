"""Streaming jobs over the tweet record log: keyword alerts, an exactly-once
archive, redelivery counting, keyword counts per event-time window and
running word counts.

Each job reads the log as a stream from its earliest records, processes all
that is available in bounded micro-batches and stops; its checkpoint folder lets
a later run continue without losing or repeating records. With ``once=False``
it takes new records until it is stopped. The returned DataFrame is the sink's
current content. All jobs pass further keywords on to :func:`read_feed`, which
say where the records come from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.plans.common import output_dir
from quarry.plans.tweets import USER_LATEST_PROFILES_SQL, user_latest_profiles
from quarry.sources.files import publish_next, read_current
from quarry.streaming import feed as fd

ALERT = T.StructType([*(f for f in fd.RECORD_SCHEMA if f.name in ("partition", "offset", "timestamp", "value")),
                      *(T.StructField(c, T.StringType()) for c in ("user_id", "name", "location", "followers"))])
FEED = "tweet_feed"
#: Bounds of one micro-batch, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000
RECORDS_PER_BATCH = 50_000_000


def feed_source(folder: str) -> str:
    """Location of the record log inside a folder of tables."""
    return os.path.join(folder, f"{FEED}.parquet")


def read_feed(spark: SparkSession, folder: str, topic: str | None = None, fmt: str = "parquet",
              options: dict | None = None, files_per_batch: int = FILES_PER_BATCH,
              records_per_batch: int = RECORDS_PER_BATCH) -> DataFrame:
    """The record log of ``folder`` as a stream, or ``topic`` in the format ``fmt``.

    For Kafka, ``options`` names the brokers, and ``records_per_batch`` bounds a
    micro-batch; for files, ``files_per_batch`` does.
    """
    return fd.read_records(spark, topic or feed_source(folder), fmt=fmt, options=options,
                           max_files_per_trigger=files_per_batch, max_offsets_per_trigger=records_per_batch)


def earthquake_alerts(spark: SparkSession, folder: str, out: str | None = None, once: bool = True, **source) -> DataFrame:
    """Every record mentioning an earthquake keyword, appended to a sink exactly once."""
    out = output_dir(spark, "earthquake_alerts", out)
    alerts = fd.keyword_alerts(read_feed(spark, folder, **source))
    return fd.run_append(alerts, f"{out}/alerts", f"{out}/checkpoint", once=once)


def refresh_profiles(spark: SparkSession, folder: str, profiles: str) -> DataFrame:
    """Store the latest user profiles as the next version of the table ``profiles``."""
    return publish_next(user_latest_profiles(spark, folder), profiles)


def earthquake_alerts_with_author(spark: SparkSession, folder: str, out: str | None = None, once: bool = True,
                                  profiles: str | None = None, **source) -> DataFrame:
    """Every earthquake mention with its author's name, location and followers, appended to a sink exactly once.

    Each micro-batch takes the version of the stored table ``profiles`` that is
    then the newest, so :func:`refresh_profiles` may run beside the stream. A table
    that does not exist yet is made first.
    """
    out = output_dir(spark, "earthquake_alerts_with_author", out)
    profiles = profiles or f"{out}/profiles"
    if read_current(spark, profiles) is None:
        refresh_profiles(spark, folder, profiles)

    def enrich(alerts: DataFrame) -> DataFrame:
        return fd.with_author(alerts, read_current(spark, profiles)).select(ALERT.names)

    return fd.run_enriched(fd.keyword_alerts(read_feed(spark, folder, **source)), enrich, ALERT, f"{out}/alerts",
                           f"{out}/checkpoint", once=once)


def earthquake_bursts(spark: SparkSession, folder: str, out: str | None = None, gap_minutes: int = 10,
                      once: bool = True, **source) -> DataFrame:
    """Bursts of earthquake mentions that follow each other within ``gap_minutes``, with their size and authors."""
    out = output_dir(spark, "earthquake_bursts", out)
    cells = fd.burst_cells(read_feed(spark, folder, **source), gap_minutes)
    return fd.bursts(fd.run_upsert(cells, ["cell", "author"], f"{out}/cells", f"{out}/checkpoint", once=once), gap_minutes)


def feed_archive(spark: SparkSession, folder: str, out: str | None = None, once: bool = True, **source) -> DataFrame:
    """Every record copied once into a table partitioned by event date."""
    out = output_dir(spark, "feed_archive", out)
    records = fd.with_event_date(read_feed(spark, folder, **source))
    table = fd.run_append(records, f"{out}/archive", f"{out}/checkpoint", once=once, partition_by="event_date")
    return table.select("topic", "partition", "offset", "timestamp", "key", "value")


def feed_dedup(spark: SparkSession, folder: str, out: str | None = None, once: bool = True, **source) -> DataFrame:
    """One row per distinct (key, value, timestamp) with the number of records carrying it."""
    out = output_dir(spark, "feed_dedup", out)
    counted = fd.copies(read_feed(spark, folder, **source))
    return fd.run_upsert(counted, ["key", "value", "timestamp"], f"{out}/table", f"{out}/checkpoint", once=once)


def keyword_counts_per_window(spark: SparkSession, folder: str, out: str | None = None,
                              lateness: str | None = None, once: bool = True, **source) -> DataFrame:
    """Earthquake-keyword records per ten-minute event-time window."""
    out = output_dir(spark, "keyword_counts_per_window", out)
    counts = fd.keyword_window_counts(read_feed(spark, folder, **source), lateness=lateness)
    return fd.run_upsert(counts, ["window_start"], f"{out}/table", f"{out}/checkpoint", once=once)


def stream_word_count(spark: SparkSession, folder: str, out: str | None = None, once: bool = True, **source) -> DataFrame:
    """Running word counts over the texts (tab field 3) of the record stream."""
    out = output_dir(spark, "stream_word_count", out)
    counts = fd.record_word_counts(read_feed(spark, folder, **source))
    return fd.run_upsert(counts, ["word"], f"{out}/table", f"{out}/checkpoint", once=once)


# --- reference SQL (DuckDB) -----------------------------------------------------

_MATCH = " OR ".join(f"contains(lower(value), '{k}')" for k in ("terremoto", "temblor", "sismo", "quake"))

EARTHQUAKE_ALERTS_SQL = f"SELECT partition, \"offset\", \"timestamp\", key, value FROM tweet_feed WHERE {_MATCH}"

_AUTHORED = f"""
SELECT *, nullif(nullif(regexp_replace(string_split(value, chr(9))[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                        ''), 'NULL') AS user_id
FROM tweet_feed WHERE {_MATCH}
"""

EARTHQUAKE_ALERTS_WITH_AUTHOR_SQL = f"""
SELECT f.partition, f."offset", f."timestamp", f.value, f.user_id, p.name, p.location, p.followers
FROM ({_AUTHORED}) f
LEFT JOIN ({USER_LATEST_PROFILES_SQL}) p ON p.user_id = f.user_id
"""

EARTHQUAKE_BURSTS_SQL = f"""
SELECT min("timestamp") AS burst_start, max("timestamp") AS burst_end, count(*) AS records, count(DISTINCT user_id) AS authors
FROM (SELECT *, count(*) FILTER (opens) OVER (ORDER BY "timestamp") AS burst FROM (
        SELECT *, coalesce("timestamp" - lag("timestamp") OVER (ORDER BY "timestamp") >= INTERVAL 10 MINUTE, true) AS opens
        FROM ({_AUTHORED}) a) b) c GROUP BY burst
"""

FEED_ARCHIVE_SQL ="SELECT topic, partition, \"offset\", \"timestamp\", key, value FROM tweet_feed"

FEED_DEDUP_SQL = "SELECT key, value, \"timestamp\", count(*) AS copies FROM tweet_feed GROUP BY key, value, \"timestamp\""

KEYWORD_COUNTS_PER_WINDOW_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 10 MINUTE, "timestamp") + INTERVAL 10 MINUTE AS window_end, count(*) AS matches
FROM tweet_feed WHERE {_MATCH} GROUP BY 1, 2
"""

STREAM_WORD_COUNT_SQL = """
SELECT lower(w) AS word, count(*) AS count FROM (
  SELECT unnest(regexp_extract_all(string_split(value, chr(9))[4], '\\p{L}+')) AS w
  FROM tweet_feed WHERE len(string_split(value, chr(9))) >= 4) t
GROUP BY lower(w)
"""
