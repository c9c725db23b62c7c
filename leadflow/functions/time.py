"""Elapsed time between wall-clock timestamps, rounded the way the ledger reports it."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _micros(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in minutes, unrounded (double)."""
    return _micros(start, end) / F.lit(MICROS_PER_MINUTE)


def hours_between(start: Column, end: Column) -> Column:
    return _micros(start, end) / F.lit(MICROS_PER_HOUR)


def days_between(start: Column, end: Column) -> Column:
    return _micros(start, end) / F.lit(MICROS_PER_DAY)


def rounded(value: Column, to: str = "int") -> Column:
    """Round half away from zero (``round``, never banker's ``bround``)."""
    return F.round(value, 0).cast(to)


def add_minutes(ts: Column, minutes) -> Column:
    return F.timestamp_add("MINUTE", minutes if isinstance(minutes, Column) else F.lit(minutes), ts)


def instant(ts: Column, from_zone) -> Column:
    """The UTC wall time of NTZ wall time ``ts`` in ``from_zone``.

    A repeated autumn hour is read as its later (standard-time) occurrence;
    ``convert_timezone`` alone would pick the earlier (daylight-time) one.
    """
    src = from_zone if isinstance(from_zone, Column) else F.lit(from_zone)
    utc, one_hour = F.lit("UTC"), F.make_dt_interval(F.lit(0), F.lit(1))
    return F.greatest(F.convert_timezone(src, utc, ts), F.convert_timezone(src, utc, ts + one_hour) - one_hour)


def to_zone(ts: Column, from_zone, to_zone) -> Column:
    """Read NTZ wall time ``ts`` in ``from_zone`` and give the wall time in ``to_zone``."""
    dst = to_zone if isinstance(to_zone, Column) else F.lit(to_zone)
    return F.convert_timezone(F.lit("UTC"), dst, instant(ts, from_zone))
