"""Epoch-millisecond conversions that do not depend on the session time zone.

The application writes instants and dates as epoch milliseconds (UTC).  A date
travels as the milliseconds of UTC midnight of that day; a date read from an
instant is the UTC calendar day holding that instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds (bigint) to a timestamp instant."""
    return F.timestamp_millis(ms)


def millis_to_utc_date(ms: Column) -> Column:
    """Epoch milliseconds to the UTC calendar date of that instant.

    Uses floor division so that instants before 1970 land on the right day;
    22:00 UTC stays on its own day.
    """
    days = (ms - F.pmod(ms, F.lit(MILLIS_PER_DAY))) / F.lit(MILLIS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def timestamp_to_millis(ts: Column) -> Column:
    """Timestamp to epoch milliseconds (sub-millisecond digits dropped)."""
    return F.unix_millis(ts)


def date_to_millis(d: Column) -> Column:
    """Date to the epoch milliseconds of UTC midnight of that day."""
    return F.unix_date(d).cast("bigint") * F.lit(MILLIS_PER_DAY)


def parse_utc_timestamp(text: Column) -> Column:
    """``yyyy-mm-dd hh:mm:ss[.fff]`` text, read as UTC, to a timestamp."""
    return F.concat(text, F.lit("Z")).cast("timestamp")
