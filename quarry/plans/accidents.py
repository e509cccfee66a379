"""Jobs over the road-accident rows: weekday tagging and counts per weekday
and severity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import java_trim
from quarry.operators import temporal
from quarry.plans.common import output_dir, table
from quarry.sources.files import read_delimited, write_delimited

ACCIDENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("severity", T.IntegerType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("state", T.StringType()),
])


def read_accident_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read accident CSV text by position: four fields, no header handling, no quoting."""
    return read_delimited(spark, path, ACCIDENT_SCHEMA, sep=",")


def accidents_weekday(spark: SparkSession, folder: str, out: str | None = None,
                      csv_path: str | None = None) -> DataFrame:
    """Every accident row with the weekday of its start time; also written as TSV.

    Reads the accident table, or ``csv_path`` (CSV read by position) when given.
    """
    out = output_dir(spark, "accidents_weekday", out)
    rows = table(spark, folder, "accidents") if csv_path is None else read_accident_csv(spark, csv_path)
    res = temporal.with_weekday(rows)
    write_delimited(res, f"{out}/rows")
    return res


def accidents_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per weekday (1 Sunday .. 7 Saturday); unparsable times left out."""
    return temporal.accidents_by_weekday(table(spark, folder, "accidents"))


def accidents_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per severity, a null severity being its own group."""
    return temporal.accidents_by_severity(table(spark, folder, "accidents"))


def accidents_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per two-letter state code, after trimming and upper-casing the code."""
    state = F.upper(java_trim(F.col("state")))
    return (table(spark, folder, "accidents").select(state.alias("state"))
            .filter(F.col("state").rlike("^[A-Z]{2}$"))
            .groupBy("state").agg(F.count(F.lit(1)).alias("count")))


# --- reference SQL (DuckDB) -----------------------------------------------------

_WEEKDAY_SQL = ("CAST(dayofweek(try_strptime(substring(start_time, 1, 19), '%Y-%m-%d %H:%M:%S')) + 1 AS INTEGER)")

ACCIDENTS_WEEKDAY_SQL = f"SELECT id, severity, start_time, state, {_WEEKDAY_SQL} AS weekday FROM accidents"

ACCIDENTS_BY_WEEKDAY_SQL = f"""
SELECT weekday, count(*) AS count FROM (SELECT {_WEEKDAY_SQL} AS weekday FROM accidents) a
WHERE weekday IS NOT NULL GROUP BY weekday
"""

ACCIDENTS_BY_SEVERITY_SQL = "SELECT severity, count(*) AS count FROM accidents GROUP BY severity"

ACCIDENTS_BY_STATE_SQL = """
SELECT state, count(*) AS count FROM (
  SELECT upper(regexp_replace(state, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS state FROM accidents) a
WHERE regexp_matches(state, '^[A-Z]{2}$') GROUP BY state
"""
