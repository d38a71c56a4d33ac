"""Arithmetic on ``TIMESTAMP_NTZ`` columns that is independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval(duration: timedelta) -> Column:
    """Convert a duration to an interval that can be added to a timestamp."""
    return F.expr(f"{_MICROSECOND} * {to_micros(duration)}")


def elapsed_micros(start_col: str, end_col: str) -> Column:
    """Return the number of microseconds from ``start_col`` to ``end_col``.

    ``timestamp_diff`` would convert both through the session time zone and miscount across DST transitions.
    """
    return F.expr(f"({end_col} - {start_col}) div {_MICROSECOND}")


def elapsed(start_col: str, end_col: str, unit: timedelta) -> Column:
    """Return the time from ``start_col`` to ``end_col`` as a fractional number of ``unit``."""
    return elapsed_micros(start_col, end_col) / to_micros(unit)


def is_within_duration(start_col: str, end_col: str, max_duration: timedelta) -> Column:
    """Return whether ``end_col`` is at most ``max_duration`` after ``start_col``."""
    return elapsed_micros(start_col, end_col) <= to_micros(max_duration)


def epoch_micros(time_col: str) -> Column:
    """Convert a timestamp to microseconds since the epoch, for range frames and bucketing."""
    return elapsed_micros(_EPOCH, time_col)


def period_start(time_col: str, duration: timedelta) -> Column:
    """Return the start of the tumbling window of ``duration`` containing the timestamp, aligned to midnight."""
    return F.col(time_col) - F.expr(_MICROSECOND) * F.pmod(
        epoch_micros(time_col), F.lit(to_micros(duration))
    )


def to_business_day(time_col: str = "transaction_date") -> Column:
    """Return the business date of a timestamp."""
    return F.col(time_col).cast("date")
