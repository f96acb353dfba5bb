"""Trailing time ranges and window predicates.

A range ``r`` names how far back the *current* window reaches from ``as_of``.  The
current window is ``ts >= as_of - r`` with no upper bound (rows stamped after ``as_of``
because of clock skew still count); the *baseline* window is the range before it,
``as_of - 2r <= ts < as_of - r``.  Bounds are built as timestamp literals so that the
predicates reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named ranges offered to users and their length in seconds.
TIME_RANGES = {"15m": 900, "1h": 3600, "24h": 86400}

_DURATION = re.compile(r"^\s*(\d+)\s*(s|m|h|d)\s*$")
_UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400}


def range_seconds(r: str | int | float | timedelta) -> int:
    """Length of a range in seconds: a named range, a duration text like ``90m``, or a number."""
    if isinstance(r, timedelta):
        return int(r.total_seconds())
    if isinstance(r, (int, float)):
        return int(r)
    if r in TIME_RANGES:
        return TIME_RANGES[r]
    m = _DURATION.match(str(r))
    if not m:
        raise ValueError(f"unknown time range {r!r}")
    return int(m.group(1)) * _UNIT_SECONDS[m.group(2)]


def to_instant(value) -> datetime:
    """An aware UTC ``datetime`` from a datetime, ISO text or epoch seconds."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    if isinstance(value, (int, float)):
        return datetime.fromtimestamp(value, tz=timezone.utc)
    text = str(value).strip().replace("Z", "+00:00")
    if " " in text and "T" not in text:
        text = text.replace(" ", "T", 1)
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def ts_lit(value) -> Column:
    """A timestamp literal for an instant."""
    return F.lit(to_instant(value)).cast("timestamp")


def current_start(as_of, r) -> datetime:
    return to_instant(as_of) - timedelta(seconds=range_seconds(r))


def baseline_start(as_of, r) -> datetime:
    return to_instant(as_of) - timedelta(seconds=2 * range_seconds(r))


def in_current(ts: Column, as_of, r) -> Column:
    """``ts >= as_of - r``; null timestamps are in no window."""
    return ts >= ts_lit(current_start(as_of, r))


def in_baseline(ts: Column, as_of, r) -> Column:
    """``as_of - 2r <= ts < as_of - r``."""
    return (ts >= ts_lit(baseline_start(as_of, r))) & (ts < ts_lit(current_start(as_of, r)))


def truncate(ts: Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (UTC, any session zone)."""
    step = int(seconds) * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def minute(ts: Column) -> Column:
    return truncate(ts, 60)


def hour(ts: Column) -> Column:
    return truncate(ts, 3600)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def epoch_seconds_date(seconds: Column) -> Column:
    """UTC date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86_400)).cast("int"))
