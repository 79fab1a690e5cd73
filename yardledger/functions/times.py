"""Arithmetic on naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_utc(value: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Naive values are returned unchanged."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def timestamp_literal(value: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return expr(f"TIMESTAMP_NTZ '{to_utc(value).isoformat(' ')}'")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the whole seconds elapsed from ``start_col`` to ``end_col``."""
    return expr(f"CAST({end_col} - {start_col} AS bigint)")


def time_bucket(time_col: str, width: timedelta) -> Column:
    """Return a timestamp's bucket index, for fixed buckets of ``width`` (whole seconds)."""
    seconds = f"CAST({time_col} - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS bigint)"
    return expr(f"{seconds} DIV {int(width.total_seconds())}")


def month_of(time_col: str) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return expr(f"date_format(to_date({time_col}), 'yyyy-MM')")
