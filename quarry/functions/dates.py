"""Strict timestamp parsing and weekday expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import col_of

# The one accepted timestamp layout.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def strict_timestamp(c, fmt: str = TIMESTAMP_FORMAT, prefix: int | None = 19) -> Column:
    """Parse a text timestamp strictly as UTC wall-clock time; null when it does not parse.

    Only the first ``prefix`` characters are read, so trailing fractional
    seconds are ignored. Impossible calendar dates give null, never a
    rolled-over or current time. An explicit ``+0000`` offset makes the
    instant independent of the session time zone.
    """
    v = col_of(c)
    if prefix is not None:
        v = F.substring(v, 1, prefix)
    return F.try_to_timestamp(F.concat(v, F.lit("+0000")), F.lit(fmt + "Z"))


def weekday(c, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Day of week of a text timestamp, 1 Sunday to 7 Saturday; null when unparsable.

    Taken from the calendar date of a strictly valid timestamp, so it does not
    depend on the session time zone.
    """
    v = col_of(c)
    valid = strict_timestamp(v, fmt).isNotNull()
    return F.when(valid, F.dayofweek(F.to_date(F.substring(v, 1, 10), "yyyy-MM-dd")))
