"""Epoch-aligned time arithmetic on columns and literals.

Buckets, dates, hours and weekdays are computed from epoch microseconds, so they are
exact UTC values whatever the session time zone is, and never pass through local-time
strings (which are an hour off during a daylight-saving overlap).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

#: Market sessions by UTC hour: [first hour, last hour] and name.
MARKET_SESSIONS = [(0, 7, "Asia"), (8, 15, "Europe"), (16, 23, "Americas")]

#: Weekday names by Spark's numbering, 1 = Sunday ... 7 = Saturday.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Floor a timestamp to an epoch-aligned multiple of ``seconds``."""
    us = F.unix_micros(_col(ts))
    step = F.lit(seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(us - F.pmod(us, step))


def epoch_day(ts: Column | str) -> Column:
    """Whole days since 1970-01-01 of a timestamp, in UTC."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(epoch_day(ts).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(3600 * MICROS_PER_SECOND))
    return F.pmod(hours, F.lit(24)).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """Day of week with 1 = Sunday ... 7 = Saturday (1970-01-01 was a Thursday)."""
    return (F.pmod(epoch_day(ts) + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def weekday_name(weekday: Column | str) -> Column:
    """Name of a weekday numbered 1 = Sunday ... 7 = Saturday."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), _col(weekday))


def market_session(ts: Column | str) -> Column:
    """Asia, Europe or Americas by the UTC hour of the timestamp."""
    hour = utc_hour(ts)
    expr = None
    for first, last, name in MARKET_SESSIONS:
        cond = hour.between(first, last)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def epoch_ms_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(_col(ms))


# ---- literals ------------------------------------------------------------------------

def to_utc_datetime(value: str | datetime) -> datetime:
    """Parse ``YYYY-MM-DD[ HH:MM[:SS]]`` (UTC unless an offset is given)."""
    if isinstance(value, datetime):
        dt = value
    else:
        dt = datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def to_micros(value: str | datetime) -> int:
    dt = to_utc_datetime(value)
    return (dt - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def ts_literal(value: str | datetime | int) -> Column:
    """A timestamp literal for a UTC instant (string, datetime or epoch microseconds)."""
    us = value if isinstance(value, int) else to_micros(value)
    return F.timestamp_micros(F.lit(us))


def date_literal(value: str | date) -> Column:
    d = date.fromisoformat(value) if isinstance(value, str) else value
    return F.date_from_unix_date(F.lit((d - date(1970, 1, 1)).days))


def ceil_to_grain(us: int, seconds: int) -> int:
    """Round epoch microseconds up to the next multiple of ``seconds``."""
    step = seconds * MICROS_PER_SECOND
    return -((-us) // step) * step


def parse_duration(value: str | timedelta | int) -> timedelta:
    """``"5 minutes"``, ``"24 hours"``, ``"14 days"``, a timedelta, or seconds."""
    if isinstance(value, timedelta):
        return value
    if isinstance(value, int):
        return timedelta(seconds=value)
    amount, unit = str(value).split()
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return timedelta(seconds=float(amount) * scale)
