"""Jobs over the raw tweet and user dumps: quarantine of uneven lines,
cleaning, keyed event records, keyword filters, word counts and runs of
repeated lines.

The expected width of a dump is the field count of its first line, found by
a top-1 scan; everything else is per-line projection and filtering, so
cleaning is a single map-only pass however large the dump.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import ingest, ordering
from quarry.operators import text as tx
from quarry.plans.common import output_dir, table
from quarry.session import path_kind
from quarry.sources.files import publish, read_numbered_lines, write_delimited
from quarry.streaming.feed import RECORD_SCHEMA, read_records, run_append

TOPIC = "tweets"


def reject_uneven_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tweet lines whose field count differs from the first line's."""
    _, rejected = ingest.reject_uneven_rows(table(spark, folder, "raw_tweets"))
    return rejected.select("line_no", "line", F.col("fields").cast("int"), F.col("expected").cast("int"))


def _clean_and_write(kind: str, cleaned: DataFrame, rejected: DataFrame, spark: SparkSession,
                     out: str | None) -> DataFrame:
    out = output_dir(spark, kind, out)
    res = publish(cleaned, f"{out}/table")
    write_delimited(res, f"{out}/clean", gzip=True, null_value="NULL")
    write_delimited(rejected.select("line_no", "fields", "expected", "line"), f"{out}/rejected")
    return res


def tweet_dump(spark: SparkSession, folder: str, dump_path: str | None = None) -> DataFrame:
    """The raw tweet lines: the ``raw_tweets`` table, or a (gzipped) dump numbered in file order."""
    if dump_path is None:
        return table(spark, folder, "raw_tweets")
    return read_numbered_lines(spark, dump_path)


def clean_tweets(spark: SparkSession, folder: str, out: str | None = None, dump_path: str | None = None) -> DataFrame:
    """Even tweet lines with the core fields trimmed; also writes gzipped TSV and a rejects report.

    Reads the dump table, or ``dump_path`` (a plain or gzipped dump file) when given.
    """
    cleaned, rejected = ingest.clean_tweets(tweet_dump(spark, folder, dump_path))
    return _clean_and_write("clean_tweets", cleaned, rejected, spark, out)


def clean_users(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Even user lines with the profile fields trimmed; also writes gzipped TSV and a rejects report."""
    cleaned, rejected = ingest.clean_users(table(spark, folder, "raw_users"))
    return _clean_and_write("clean_users", cleaned, rejected, spark, out)


def clean_geo(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Place fields of even tweet lines, dropped by the exactly-five-NULL rule."""
    kept, rejected = ingest.clean_geo(table(spark, folder, "raw_tweets"))
    return _clean_and_write("clean_geo", kept, rejected, spark, out)


def tweet_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over the texts of cleaned tweets (null texts skipped)."""
    cleaned, _ = ingest.clean_tweets(table(spark, folder, "raw_tweets"))
    return tx.word_count(cleaned.filter(F.col("text").isNotNull()), "text")


def event_records(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tweets as keyed, timestamped records: ``line_no, key, timestamp, value``."""
    cleaned, _ = ingest.clean_tweets(table(spark, folder, "raw_tweets"))
    return ingest.to_event_records(cleaned, ingest.cleaned_line(cleaned))


def publish_records(records: DataFrame, topic_path: str, topic: str = TOPIC) -> DataFrame:
    """Append records to a file-backed topic in line order (one partition, offsets dense in ``line_no`` order).

    Records whose ``line_no`` the topic already holds are left out, and offsets
    go on from its last one, so the job can run again. The topic keeps
    ``line_no`` next to the record columns, as a message header would.
    """
    spark, first = records.sparkSession, 0
    if path_kind(spark, topic_path):
        held = spark.read.parquet(topic_path)
        records = records.join(held.select("line_no"), "line_no", "left_anti")
        first = (held.agg(F.max("offset")).first()[0] or 0) + 1 if held.take(1) else 0
    with_offsets = ordering.with_offsets(records, "line_no", 1, out="offset")
    rows = with_offsets.select(F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
                               (F.col("offset") + first).alias("offset"), "timestamp", "key", "value", "line_no")
    rows.write.mode("append").parquet(topic_path)
    return spark.read.parquet(topic_path)


def tweet_event_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keyed records of the cleaned dump, also appended to a file-backed topic in line order."""
    out = output_dir(spark, "tweet_event_records", out)
    topic = publish_records(event_records(spark, folder), f"{out}/topic")
    return topic.select("line_no", "key", "timestamp", "value")


def earthquake_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tweet lines (even or not) that mention an earthquake keyword."""
    return ingest.filter_keywords(table(spark, folder, "raw_tweets").select("line_no", "line"), "line")


def earthquake_replay_alerts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the dump, publish keyed records to a topic, consume the topic as a stream and keep matches."""
    out = output_dir(spark, "earthquake_replay_alerts", out)
    publish_records(event_records(spark, folder), f"{out}/topic")
    schema = T.StructType(RECORD_SCHEMA.fields + [T.StructField("line_no", T.LongType())])
    stream = read_records(spark, f"{out}/topic", schema=schema)
    matches = ingest.filter_keywords(stream, "value").select("line_no", "key", "timestamp", "value")
    return run_append(matches, f"{out}/alerts", f"{out}/checkpoint")


def count_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of identical consecutive raw tweet lines with their lengths."""
    runs = ordering.count_runs(table(spark, folder, "raw_tweets"), "line", "line_no", out_start="start_line_no")
    return runs.select("start_line_no", "line", "count")


def user_latest_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The newest cleaned profile of every user (users reappear with changed counts)."""
    cleaned, _ = ingest.clean_users(table(spark, folder, "raw_users"))
    latest = cleaned.filter(F.col("user_id").isNotNull())
    others = [c for c in latest.columns if c not in ("user_id", "line_no")] + ["line_no"]
    return (latest.groupBy("user_id").agg(F.max_by(F.struct(*others), "line_no").alias("_p"))
            .select("user_id", *[F.col(f"_p.{c}").alias(c) for c in others]))


def top_tweeters(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with most cleaned tweets and their share of all cleaned tweets."""
    cleaned, _ = ingest.clean_tweets(table(spark, folder, "raw_tweets"))
    counts = cleaned.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("tweets"))
    top = ordering.top_k(counts, k, [F.col("tweets").desc(), F.col("user_id")])
    total = cleaned.agg(F.count(F.lit(1))).scalar()
    return top.select(F.col("rank").cast("int"), "user_id", "tweets", (F.col("tweets") / total).alias("share"))


def tweets_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Kept place rows per country code (upper-cased), with how many of them carry coordinates."""
    geo, _ = ingest.clean_geo(table(spark, folder, "raw_tweets"))
    placed = geo.filter(F.col("country").isNotNull()).withColumn("country", F.upper("country"))
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return placed.groupBy("country").agg(F.count(F.lit(1)).alias("tweets"),
                                         F.count_if(located).alias("with_coordinates"))


# --- reference SQL (DuckDB) -----------------------------------------------------

FIELD_COUNT_SQL = """CASE WHEN line = '' THEN 1 WHEN regexp_replace(line, '\t+$', '') = '' THEN 0
 ELSE len(string_split(regexp_replace(line, '\t+$', ''), chr(9))) END"""

EXPECTED_WIDTH_SQL = "(SELECT {fc} FROM {t} ORDER BY line_no LIMIT 1)"

REJECT_UNEVEN_ROWS_SQL = f"""
SELECT line_no, line, CAST({FIELD_COUNT_SQL} AS INTEGER) AS fields,
       CAST({EXPECTED_WIDTH_SQL.format(fc=FIELD_COUNT_SQL, t='raw_tweets')} AS INTEGER) AS expected
FROM raw_tweets WHERE {FIELD_COUNT_SQL} <> {EXPECTED_WIDTH_SQL.format(fc=FIELD_COUNT_SQL, t='raw_tweets')}
"""


def _trimmed_field(i: int) -> str:
    return (f"nullif(regexp_replace(string_split(line, chr(9))[{i + 1}], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),"
            f" 'NULL')")


def _clean_sql(t: str, fields) -> str:
    cols = ", ".join(f"{_trimmed_field(i)} AS {name}" for i, name in fields)
    width = EXPECTED_WIDTH_SQL.format(fc=FIELD_COUNT_SQL, t=t)
    return f"SELECT line_no, {cols} FROM {t} WHERE {FIELD_COUNT_SQL} = {width}"


CLEAN_TWEETS_SQL = _clean_sql("raw_tweets", ingest.TWEET_FIELDS)
CLEAN_USERS_SQL = _clean_sql("raw_users", ingest.USER_FIELDS)
CLEAN_GEO_SQL = f"""
SELECT * FROM ({_clean_sql("raw_tweets", ingest.GEO_FIELDS)}) g
WHERE (CASE WHEN created_at IS NULL THEN 1 ELSE 0 END + CASE WHEN user_id IS NULL THEN 1 ELSE 0 END
     + CASE WHEN tweet_id IS NULL THEN 1 ELSE 0 END + CASE WHEN place_id IS NULL THEN 1 ELSE 0 END
     + CASE WHEN place_name IS NULL THEN 1 ELSE 0 END + CASE WHEN country IS NULL THEN 1 ELSE 0 END
     + CASE WHEN lat IS NULL THEN 1 ELSE 0 END + CASE WHEN lon IS NULL THEN 1 ELSE 0 END) <> 5
"""

TWEET_WORD_COUNT_SQL = f"""
SELECT lower(w) AS word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(text, '\\p{{L}}+')) AS w FROM ({CLEAN_TWEETS_SQL}) c WHERE text IS NOT NULL) t
GROUP BY lower(w)
"""

EVENT_RECORDS_SQL = f"""
SELECT line_no, tweet_id AS key, CAST(try_strptime(coalesce(created_at, ''), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS timestamp,
       concat_ws(chr(9), coalesce(created_at, 'NULL'), coalesce(user_id, 'NULL'), coalesce(tweet_id, 'NULL'),
                 coalesce(text, 'NULL'), coalesce(lang, 'NULL'), coalesce(retweets, 'NULL'),
                 coalesce(favourites, 'NULL'), coalesce(source, 'NULL')) AS value
FROM ({CLEAN_TWEETS_SQL}) c
WHERE try_strptime(coalesce(created_at, ''), '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

_KEYWORD_SQL = " OR ".join(f"contains(lower({{c}}), '{k}')" for k in ingest.EARTHQUAKE_KEYWORDS)

EARTHQUAKE_LINES_SQL = f"SELECT line_no, line FROM raw_tweets WHERE {_KEYWORD_SQL.format(c='line')}"

EARTHQUAKE_REPLAY_ALERTS_SQL = f"SELECT * FROM ({EVENT_RECORDS_SQL}) r WHERE {_KEYWORD_SQL.format(c='value')}"

COUNT_RUNS_SQL = """
SELECT min(line_no) AS start_line_no, min(line) AS line, count(*) AS count FROM (
  SELECT line_no, line, sum(s) OVER (ORDER BY line_no) AS run FROM (
    SELECT line_no, line, CASE WHEN lag(line) OVER (ORDER BY line_no) IS NOT DISTINCT FROM line
                               AND row_number() OVER (ORDER BY line_no) > 1 THEN 0 ELSE 1 END AS s
    FROM raw_tweets) a) b
GROUP BY run
"""

USER_LATEST_PROFILES_SQL = f"""
SELECT * EXCLUDE (rn, line_no), line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) AS rn FROM ({CLEAN_USERS_SQL}) c
  WHERE user_id IS NOT NULL) t
WHERE rn = 1
"""

TOP_TWEETERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY tweets DESC, user_id) AS INTEGER) AS rank, user_id, tweets,
       tweets / (SELECT count(*) FROM ({CLEAN_TWEETS_SQL}) a) AS share
FROM (SELECT user_id, count(*) AS tweets FROM ({CLEAN_TWEETS_SQL}) c WHERE user_id IS NOT NULL GROUP BY user_id) u
ORDER BY tweets DESC, user_id LIMIT 10
"""

TWEETS_PER_COUNTRY_SQL = f"""
SELECT upper(country) AS country, count(*) AS tweets,
       count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS with_coordinates
FROM ({CLEAN_GEO_SQL}) g WHERE country IS NOT NULL GROUP BY upper(country)
"""
