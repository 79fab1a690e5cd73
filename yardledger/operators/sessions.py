"""Gap-based sessionization."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_session_start(
    intervals: DataFrame, key_col: str, start_col: str, end_col: str, gap: timedelta
) -> DataFrame:
    """Add ``session_start`` to time intervals; inactivity longer than ``gap`` ends a key's session.

    Events in the same time bucket of width ``gap`` always share a session. Pre-aggregate them into
    one interval, so that each key's window size is bounded by the time range, not the event count.
    """
    window = Window.partitionBy(key_col).orderBy(start_col)
    max_prior_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = when(col(start_col) <= max_prior_end + gap, None).otherwise(
        col(start_col)
    )
    with_boundaries = intervals.withColumn("session_start", new_session_start)
    return with_boundaries.withColumn(
        "session_start", F.max("session_start").over(window)
    )
