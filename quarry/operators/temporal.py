"""Date operators over accident rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import weekday


def with_weekday(df: DataFrame, col: str = "start_time", out: str = "weekday") -> DataFrame:
    """Add the weekday (1 Sunday .. 7 Saturday) of a text timestamp; null when it does not parse."""
    return df.withColumn(out, weekday(col).cast("int"))


def count_by(df: DataFrame, key: str, drop_null: bool = False) -> DataFrame:
    """Rows per value of ``key`` (a null key is its own group unless ``drop_null``)."""
    if drop_null:
        df = df.filter(F.col(key).isNotNull())
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def accidents_by_weekday(accidents: DataFrame, col: str = "start_time") -> DataFrame:
    """Accidents per weekday; rows whose time does not parse are left out."""
    return count_by(with_weekday(accidents.select(col), col), "weekday", drop_null=True)


def accidents_by_severity(accidents: DataFrame) -> DataFrame:
    """Accidents per severity; a null severity is its own group."""
    return count_by(accidents.select("severity"), "severity")
