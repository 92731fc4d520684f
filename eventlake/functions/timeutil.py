"""Time bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_DAY_MICROS)).cast("int"))


def zoned_date(ts: str | Column, zone: str) -> Column:
    """Calendar date of an instant in an IANA zone, by that zone's rules then.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant (daylight saving included), so the UTC-day arithmetic of the
    shifted value is the local calendar date.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return utc_date(F.from_utc_timestamp(c, zone))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)).cast("double") / F.lit(1_000_000.0)
