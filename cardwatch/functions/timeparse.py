"""Strict reading of day-first transaction time text.

The text must be exactly ``dd-MM-yyyy HH:mm:ss``: two-digit day and month,
four-digit year, 24-hour clock, seconds, nothing before or after, and a date
that exists. It is read as UTC whatever the session time zone is, so
12:30:00 is always half past noon and 31-02-2024 is no time at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a strict day-first time: dd-MM-yyyy HH:mm:ss with hours 00-23 and
# minutes and seconds 00-59. Whether the day exists is checked separately.
DAY_FIRST_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _part(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def parse_day_first(text: Column | str) -> Column:
    """Timestamp of a strict day-first time text read in UTC; null when it does not match."""
    t = F.col(text) if isinstance(text, str) else text
    instant = F.try_make_timestamp(
        _part(t, 7, 4),
        _part(t, 4, 2),
        _part(t, 1, 2),
        _part(t, 12, 2),
        _part(t, 15, 2),
        _part(t, 18, 2),
        F.lit("UTC"),
    )
    return F.when(t.rlike(DAY_FIRST_PATTERN), instant)


def day_first_date(text: Column | str) -> Column:
    """Calendar date of a strict day-first time text (its UTC day); null when invalid."""
    t = F.col(text) if isinstance(text, str) else text
    day = F.try_make_timestamp(_part(t, 7, 4), _part(t, 4, 2), _part(t, 1, 2), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.when(t.rlike(DAY_FIRST_PATTERN) & day.isNotNull(), F.make_date(_part(t, 7, 4), _part(t, 4, 2), _part(t, 1, 2)))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC."""
    return F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since 1970-01-01 00:00:00 UTC."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)
