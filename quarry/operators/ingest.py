"""Ingest and cleaning: abstract extraction from N-Triples, uneven-row
quarantine, tweet / user / place cleaning, keyed event records and keyword
filters. Every operator is a projection or filter of built-in expressions, so
it runs inside whole-stage codegen and needs no shuffle, except the scalar
lookup of the expected row width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import strict_timestamp
from quarry.functions.text import EARTHQUAKE_KEYWORDS, contains_any, field_count, java_trim, null_text

# Zero-based tweet fields kept by cleaning, with their names.
TWEET_FIELDS = ((1, "created_at"), (2, "user_id"), (3, "tweet_id"), (5, "text"), (9, "lang"),
                (10, "retweets"), (11, "favourites"), (13, "source"))
# Zero-based user-profile fields kept by cleaning, with their names.
USER_FIELDS = ((1, "user_id"), (4, "screen_name"), (5, "name"), (6, "location"), (8, "description"),
               (9, "followers"), (10, "friends"), (11, "listed"), (12, "created_at"), (16, "geo_enabled"),
               (17, "verified"), (18, "statuses"), (19, "lang"))
# Zero-based tweet fields kept for place data, with their names.
GEO_FIELDS = ((1, "created_at"), (2, "user_id"), (3, "tweet_id"), (28, "place_id"), (29, "place_name"),
              (31, "country"), (32, "lat"), (33, "lon"))


def extract_abstracts(lines: DataFrame, col: str = "line", lang: str = "es", keep=("line_no",),
                      out: str = "abstract") -> DataFrame:
    """Take the literal of ``<s> <p> "text"@lang .`` lines.

    The text lies between the first space-quote and the next ``"@lang .``;
    ``\\"`` becomes ``"`` and other escapes stay. Lines without both markers
    (other languages, comments, blank lines, IRI objects, unterminated
    literals) give no row.
    """
    line = F.col(col)
    open_at = F.instr(line, ' "')
    rest = F.substring(line, open_at + 2, F.length(line) + 2)
    close_at = F.instr(rest, f'"@{lang} .')
    text = F.replace(F.substring(rest, F.lit(1), close_at - 1), F.lit('\\"'), F.lit('"'))
    return (lines.filter((open_at > 0) & (close_at > 0))
            .select(*keep, text.alias(out)))


def expected_width(lines: DataFrame, col: str = "line", order_col: str = "line_no", sep: str = "\t") -> int:
    """Field count of the first line (smallest ``order_col``); a top-1 scan, one scalar."""
    first = lines.orderBy(order_col).limit(1).select(field_count(col, sep).alias("w")).first()
    return int(first["w"]) if first else 0


def with_field_count(lines: DataFrame, col: str = "line", order_col: str = "line_no", sep: str = "\t",
                     width: int | None = None) -> DataFrame:
    """Add ``fields`` (trailing empty fields not counted) and ``expected``."""
    if width is None:
        width = expected_width(lines, col, order_col, sep)
    return lines.withColumn("fields", field_count(col, sep)).withColumn("expected", F.lit(width))


def reject_uneven_rows(lines: DataFrame, col: str = "line", order_col: str = "line_no", sep: str = "\t",
                       width: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Split lines into (kept, rejected) by field count against the first line's."""
    counted = with_field_count(lines, col, order_col, sep, width)
    even = F.col("fields") == F.col("expected")
    return counted.filter(even).drop("fields", "expected"), counted.filter(~even)


def _project_fields(df: DataFrame, fields, col: str = "line", sep: str = "\t", keep=("line_no",)) -> DataFrame:
    parts = F.split(F.col(col), sep, -1)
    cols = [null_text(java_trim(F.get(parts, i))).alias(name) for i, name in fields]
    return df.select(*keep, *cols)


def clean_tweets(lines: DataFrame, col: str = "line", order_col: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """Reject uneven tweet lines and keep the core fields, trimmed, ``NULL`` made null.

    Returns (cleaned, rejected).
    """
    kept, rejected = reject_uneven_rows(lines, col, order_col)
    return _project_fields(kept, TWEET_FIELDS, col, keep=(order_col,)), rejected


def clean_users(lines: DataFrame, col: str = "line", order_col: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """Reject uneven user lines and keep the profile fields. Returns (cleaned, rejected)."""
    kept, rejected = reject_uneven_rows(lines, col, order_col)
    return _project_fields(kept, USER_FIELDS, col, keep=(order_col,)), rejected


def clean_geo(lines: DataFrame, col: str = "line", order_col: str = "line_no",
              drop_nulls: int = 5) -> tuple[DataFrame, DataFrame]:
    """Keep tweet place fields; drop a row when exactly ``drop_nulls`` of the eight are ``NULL``.

    This is the literal rule (four, six or more nulls keep the row). Returns
    (kept, rejected uneven lines).
    """
    kept, rejected = reject_uneven_rows(lines, col, order_col)
    parts = F.split(F.col(col), "\t", -1)
    trimmed = [java_trim(F.get(parts, i)) for i, _ in GEO_FIELDS]
    nulls = sum(F.coalesce((t == "NULL").cast("int"), F.lit(0)) for t in trimmed)  # a narrow dump lacks some fields
    geo = (kept.filter(nulls != drop_nulls)
           .select(order_col, *[null_text(t).alias(name) for t, (_, name) in zip(trimmed, GEO_FIELDS)]))
    return geo, rejected


def cleaned_line(df: DataFrame, fields=tuple(n for _, n in TWEET_FIELDS), sep: str = "\t") -> Column:
    """Join cleaned fields back into one line, missing values written ``NULL``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(f), F.lit("NULL")) for f in fields])


def to_event_records(df: DataFrame, value: Column | str = "value", key_field: int = 2, time_field: int = 0,
                     keep=("line_no",), sep: str = "\t") -> DataFrame:
    """Keyed, timestamped records from tab-separated lines.

    The event time is field ``time_field`` parsed strictly as
    ``yyyy-MM-dd HH:mm:ss`` (UTC); the key is field ``key_field``; the value is
    the whole line. Lines whose time does not parse give no record.
    """
    v = F.col(value) if isinstance(value, str) else value
    parts = F.split(v, sep, -1)
    key = null_text(F.get(parts, key_field))
    ts = strict_timestamp(F.get(parts, time_field), prefix=None)
    return (df.select(*keep, key.alias("key"), ts.alias("timestamp"), v.alias("value"))
            .filter(F.col("timestamp").isNotNull()))


def filter_keywords(records: DataFrame, col: str = "value", keywords=EARTHQUAKE_KEYWORDS) -> DataFrame:
    """Keep a record once if its lower-cased text contains any keyword as a substring.

    Works on batch and streaming DataFrames alike.
    """
    return records.filter(contains_any(col, keywords))
