"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WEEK = 604800
_HALF_DAY = 43200


def nearest_sunday(epoch_seconds: Column) -> Column:
    """Sunday midnight UTC nearest to an epoch-seconds time; Wednesday 12:00 rounds up.

    Sundays fall on 1970-01-04 + 7k days, so k = floor((t + 12h) / 1 week).
    The arithmetic is exact integer arithmetic, independent of the time zone.
    """
    shifted = epoch_seconds + F.lit(_HALF_DAY)
    weeks = (shifted - F.pmod(shifted, F.lit(_WEEK))) / F.lit(_WEEK)
    return F.date_add(F.lit("1970-01-04").cast("date"), (weeks * 7).cast("int"))


def utc_day(ts: Column) -> Column:
    """Calendar day (UTC) of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def days_since_epoch(date: Column) -> Column:
    return F.unix_date(date)
