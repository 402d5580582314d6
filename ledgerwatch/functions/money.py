"""Money and time formatting helpers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = _dt.datetime(1970, 1, 1)

# Indian rupee sign used in alert notes.
RUPEE = "₹"


def amount_text(c: str | Column) -> Column:
    """Amount with comma thousands separators and two decimals (85,000.00)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.format_number(col, 2)


def time_of_day(c: str | Column) -> Column:
    """HH:mm:ss text of a timestamp."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "HH:mm:ss")


def month_name(c: str | Column) -> Column:
    """English full month name (January)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "MMMM")


def day_name(c: str | Column) -> Column:
    """English full weekday name (Tuesday)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "EEEE")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed minutes from ``start`` to ``end``, truncated."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MINUTE", s, e).cast("bigint")


def as_double(c: Column, places: int | None = None) -> Column:
    """Cast an average (decimal) to double, optionally rounding half-up first."""
    if places is not None:
        c = F.round(c, places)
    return c.cast("double")


def epoch_seconds(c: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-less timestamp.

    Independent of the session time zone, so buckets never shift with DST.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("SECOND", F.lit(_EPOCH), col)
