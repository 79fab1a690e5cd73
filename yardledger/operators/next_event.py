"""A forward as-of join."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, desc, when

from yardledger.operators.running import prior_min, with_prior_aggregates


def join_next_event(
    df: DataFrame,
    events: DataFrame,
    on: str,
    time_col: str,
    event_order: Sequence[str],
    tolerance: timedelta,
) -> DataFrame:
    """Join each row to the first event with the same key in ``[time_col, time_col + tolerance]``.

    ``event_order`` is the event time column followed by any tiebreaker columns. Event columns are
    NULL for unmatched rows. To avoid generating row-event pairs, both sides are unioned into one
    timeline and scanned in reverse order while tracking the earliest event seen.
    """
    event_cols = [name for name in events.columns if name != on]
    event_fields = ", ".join(dict.fromkeys([*event_order, *event_cols]))
    row_fields = [name for name in df.columns if name not in (on, time_col)]
    timeline = df.selectExpr(
        on, time_col, f"struct({', '.join(row_fields)}) AS _row"
    ).unionByName(
        events.filter(f"{on} IS NOT NULL").selectExpr(
            on, f"{event_order[0]} AS {time_col}", f"struct({event_fields}) AS _event"
        ),
        allowMissingColumns=True,
    )
    reverse_order = [desc(time_col), asc_nulls_first("_row"), "_event"]
    with_next = with_prior_aggregates(
        timeline, [on], reverse_order, _next=prior_min("_event")
    )
    within_tolerance = col(f"_next.{event_order[0]}") <= col(time_col) + tolerance
    matched = with_next.filter("_row IS NOT NULL").withColumn(
        "_next", when(within_tolerance, col("_next"))
    )
    return matched.selectExpr(on, time_col, "_row.*", "_next.*").selectExpr(
        *df.columns, *event_cols
    )
