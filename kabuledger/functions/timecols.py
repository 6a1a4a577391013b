"""Market wall-clock time as column expressions.

Vendor timestamps are instants. Reports date them by the exchange's wall
clock, so ``local_time`` turns an instant into a zone-free
``timestamp_ntz`` holding the clock reading in the market zone. The
conversion goes through epoch microseconds, so it does not depend on the
session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from kabuledger.config import MARKET_ZONE


def local_time(ts: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Wall-clock reading of instant ``ts`` in ``zone``, as ``timestamp_ntz``; a time without zone is one already."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    shifted = F.unix_micros(F.from_utc_timestamp(ts, zone))
    reading = F.timestamp_add("MICROSECOND", shifted, wall("1970-01-01 00:00:00"))
    return F.when(F.typeof(ts) == "timestamp_ntz", ts.cast("timestamp_ntz")).otherwise(reading)


def local_date(ts: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Market date of instant ``ts``."""
    return F.to_date(local_time(ts, zone))


def wall(text: str) -> Column:
    """A wall-clock literal such as ``'2026-06-19 00:00:00'`` as ``timestamp_ntz``."""
    return F.lit(text).cast("timestamp_ntz")


def day(text: str) -> Column:
    """A date literal such as ``'2026-06-19'``."""
    return F.lit(text).cast("date")


def instant(text: str, zone: str = MARKET_ZONE) -> datetime:
    """The instant at which the wall clock of ``zone`` reads ``text``.

    Used for literal bounds on raw timestamp columns, which Spark pushes
    down into the Parquet scan.
    """
    naive = datetime.fromisoformat(text)
    return naive.replace(tzinfo=ZoneInfo(zone))


def instant_range(col: str, start: str, end: str, zone: str = MARKET_ZONE,
                  end_inclusive: bool = False) -> Column:
    """Pushdown-friendly filter ``start <= col < end`` (or ``<= end``) on an instant column."""
    c = F.col(col)
    lo = c >= F.lit(instant(start, zone))
    hi = (c <= F.lit(instant(end, zone))) if end_inclusive else (c < F.lit(instant(end, zone)))
    return lo & hi


def plus_days(text: str, days: int) -> str:
    """Shift a ``YYYY-MM-DD[ HH:MM:SS]`` wall-clock text by whole days."""
    if len(text) <= 10:
        return (date.fromisoformat(text) + timedelta(days=days)).isoformat()
    return (datetime.fromisoformat(text) + timedelta(days=days)).isoformat(sep=" ")


def micros_between(a: Column, b: Column) -> Column:
    """``a - b`` in microseconds for two ``timestamp_ntz`` columns."""
    return F.timestamp_diff("MICROSECOND", b, a)


DAY_MICROS = 86_400_000_000
