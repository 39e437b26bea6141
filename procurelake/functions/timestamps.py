"""Parsing of extraction times and whole-day ages, independent of the session
time zone (all values are wall-clock ``timestamp_ntz``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extraction times come in two layouts: yyyy-MM-dd HH:mm:ss and dd/MM/yyyy HH:mm:ss.
# Month, day and time fields accept one or two digits, as strptime does.
# Seconds stop at 59: a leap second 60 is not a valid time.
ISO_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):([0-5]?\d)$"
DAY_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):([0-5]?\d)$"


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).try_cast("int")


def parse_extraction_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``dd/MM/yyyy HH:mm:ss`` as ``timestamp_ntz``;
    NULL if neither layout fits or the date does not exist."""
    col = F.col(text) if isinstance(text, str) else text
    iso = F.try_make_timestamp_ntz(
        _part(col, ISO_PATTERN, 1), _part(col, ISO_PATTERN, 2), _part(col, ISO_PATTERN, 3),
        _part(col, ISO_PATTERN, 4), _part(col, ISO_PATTERN, 5), _part(col, ISO_PATTERN, 6),
    )
    day_first = F.try_make_timestamp_ntz(
        _part(col, DAY_FIRST_PATTERN, 3), _part(col, DAY_FIRST_PATTERN, 2), _part(col, DAY_FIRST_PATTERN, 1),
        _part(col, DAY_FIRST_PATTERN, 4), _part(col, DAY_FIRST_PATTERN, 5), _part(col, DAY_FIRST_PATTERN, 6),
    )
    return (
        F.when(col.rlike(ISO_PATTERN), iso)
        .when(col.rlike(DAY_FIRST_PATTERN), day_first)
    )


def ntz_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or ``yyyy-MM-dd HH:mm:ss`` text."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, rounded down (negative when
    ``start`` is later)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, for arithmetic ordering."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
