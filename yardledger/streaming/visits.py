"""Streams that match truck arrivals to loadings and flag overdue visits.

Rows can arrive arbitrarily late, so no watermark could safely evict state. These streams keep their
history in tables instead, bucketed into time slots of the maximum visit duration. Each batch reads
only the slots and order names relevant to its own rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from yardledger.events.names import build_order_lookup
from yardledger.events.requests import accepted_arrivals
from yardledger.functions.times import timestamp_literal, time_bucket
from yardledger.operators.joins import grid_join, lookup_join
from yardledger.reports.yard import MAX_VISIT_DURATION
from yardledger.runtime import cached, run_concurrently
from yardledger.schemas import TableSpec
from yardledger.sinks.warehouse import MicroBatch, Table, Warehouse
from yardledger.streaming.lookups import (
    build_slot_filter,
    deduplicate_station_rows,
    lookup_orders_by_name,
    lookup_rows_by_slot,
)
from yardledger.streaming.runner import start_stream

# All arrivals and station rows, tagged with their batch ID. Only station rows have an ``event_id``.
VISIT_EVENTS = TableSpec(
    "visit_events",
    """order_id string, slot bigint, batch_id bigint, arrival_event_id bigint, rfid_tag string,
    arrival_time timestamp_ntz, event_id bigint, station string, logged_at timestamp_ntz""",
)

VISIT_PAIRS = TableSpec(
    "visit_pairs",
    """arrival_event_id bigint, station_event_id bigint, order_source_id bigint, rfid_tag string,
    arrival_time timestamp_ntz, station string, logged_at timestamp_ntz""",
    key=("arrival_event_id", "station_event_id"),
)

# First and last station timestamps per order name and time slot, one row per contributing batch.
LOADING_SPANS = TableSpec(
    "loading_spans",
    "order_id string, slot bigint, first timestamp_ntz, last timestamp_ntz",
)

# The high-water mark of station event time, before and after each batch.
STATION_CLOCK = TableSpec(
    "station_clock", "previous timestamp_ntz, latest timestamp_ntz"
)

# Arrivals with no matching station row; the overdue ones are the open alerts.
UNANSWERED_ARRIVALS = TableSpec(
    "unanswered_arrivals",
    """event_id bigint, order_id string, rfid_tag string, arrival_time timestamp_ntz,
    deadline timestamp_ntz, slot bigint, overdue boolean, _deleted boolean, _version bigint""",
    key=("event_id",),
    newest_by="_version",
)


def start_visit_pairs(
    arrival_requests: DataFrame,
    station_logs: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Join each arrival for a stored order to that order's station rows within the visit window.

    Order names are resolved first, so unknown names add no pairing cost regardless of volume. A
    pair is emitted if its order is stored by the time the second of its two rows is ingested.
    """
    warehouse.ensure(VISIT_EVENTS, VISIT_PAIRS)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        history_table = warehouse.table(VISIT_EVENTS)
        tagged_events = batch_df.withColumn("batch_id", lit(batch.id))
        history_table.append(
            deduplicate_station_rows(tagged_events, history_table), batch
        )
        orders = build_order_lookup(lookup_orders_by_name(batch_df, warehouse))
        lookup_keys = (
            lookup_join(batch_df, orders, "order_id", "inner")
            .selectExpr(
                "order_id",
                "order_source_id",
                "explode(sequence(slot - 1, slot + 1)) slot",
            )
            .distinct()
        )
        with cached(lookup_keys):
            pruned_history = history_table.read().filter(build_slot_filter(lookup_keys))
            candidates = lookup_join(
                pruned_history, lookup_keys, ["order_id", "slot"], "inner"
            )
            with cached(candidates):
                warehouse.table(VISIT_PAIRS).append(
                    _find_new_pairs(candidates, batch.id), batch
                )

    events = _union_visit_events(arrival_requests, station_logs)
    return start_stream(events, warehouse, "visit_pairs", process_batch, interval)


def start_overdue_alerts(
    arrival_requests: DataFrame,
    station_logs: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain :data:`UNANSWERED_ARRIVALS`, from which :func:`get_open_alerts` reads the alerts.

    Deadlines are compared with the latest station event time, so an idle feed raises no alerts. A
    late-arriving station row retracts its alert. Each batch reads only the pending arrivals that
    its station rows could match and those whose deadline has just passed.
    """
    specs = (LOADING_SPANS, STATION_CLOCK, UNANSWERED_ARRIVALS)
    warehouse.ensure(*specs)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        spans_table, clock_table, pending_table = map(warehouse.table, specs)
        loadings = batch_df.filter("logged_at IS NOT NULL").selectExpr(
            "order_id", "slot", "logged_at AS first", "logged_at AS last"
        )
        new_spans, clock = run_concurrently(
            warehouse.spark,
            lambda: spans_table.append(_merge_spans(loadings), batch),
            lambda: _advance_clock(clock_table, batch_df, batch),
        )
        is_overdue = col("deadline") < timestamp_literal(clock.latest)
        became_overdue = is_overdue & (
            col("deadline") >= timestamp_literal(clock.previous)
        )

        arrivals = batch_df.filter("arrival_time IS NOT NULL").select(
            col("arrival_event_id").alias("event_id"),
            *("order_id", "rfid_tag", "arrival_time", "slot"),
            (col("arrival_time") + MAX_VISIT_DURATION).alias("deadline"),
        )
        candidate_spans = _merge_spans(
            lookup_rows_by_slot(spans_table, _explode_adjacent_slot(arrivals, +1))
        )
        new_pending = _with_answered(arrivals, candidate_spans).filter("NOT answered")

        candidate_arrivals = lookup_rows_by_slot(
            pending_table, _explode_adjacent_slot(new_spans, -1)
        )
        expired = pending_table.read(narrow=lambda df: df.filter(became_overdue))
        affected = candidate_arrivals.union(expired).drop("overdue").distinct()
        changed = _with_answered(affected, new_spans).filter(
            col("answered") | became_overdue
        )
        flags = {"overdue": is_overdue, "_deleted": col("answered")}
        pending_table.append(new_pending.unionByName(changed).withColumns(flags), batch)

    events = _union_visit_events(arrival_requests, station_logs)
    return start_stream(events, warehouse, "overdue_alerts", process_batch, interval)


def get_open_alerts(warehouse: Warehouse) -> DataFrame:
    """Return overdue arrivals that no station has reported as loaded."""
    return warehouse.read(UNANSWERED_ARRIVALS).filter("overdue").drop("slot", "overdue")


def _union_visit_events(
    arrival_requests: DataFrame, station_logs: DataFrame
) -> DataFrame:
    """Union accepted arrivals with station rows and add each event's time ``slot``."""
    return (
        accepted_arrivals(arrival_requests)
        .selectExpr(
            "event_id AS arrival_event_id", "order_id", "rfid_tag", "arrival_time"
        )
        .unionByName(station_logs, allowMissingColumns=True)
        .withColumn(
            "slot", time_bucket("coalesce(arrival_time, logged_at)", MAX_VISIT_DURATION)
        )
    )


def _find_new_pairs(events: DataFrame, batch_id: int) -> DataFrame:
    """Join this batch's arrivals to all loadings, and earlier arrivals to this batch's loadings."""
    arrivals = events.filter("arrival_time IS NOT NULL").selectExpr(
        *(
            "order_id",
            "order_source_id",
            "arrival_event_id",
            "rfid_tag",
            "arrival_time",
        ),
        "explode(array(slot, slot + 1)) AS slot",
        f"batch_id = {batch_id} AS new_arrival",
    )
    loadings = events.filter("logged_at IS NOT NULL").selectExpr(
        *("order_id", "slot", "event_id AS station_event_id", "station", "logged_at"),
        f"explode(if(batch_id = {batch_id}, array(true, false), array(true))) AS new_arrival",
    )
    visit_start = col("arrival_time")
    return grid_join(arrivals, loadings, ["order_id", "slot", "new_arrival"]).filter(
        col("logged_at").between(visit_start, visit_start + MAX_VISIT_DURATION)
    )


def _advance_clock(clock_table: Table, events: DataFrame, batch: MicroBatch) -> Row:
    """Advance the clock to the latest station event time. A replay returns the original row."""
    previous = timestamp_literal(clock_table.highest("latest") or datetime.min)
    latest = greatest(previous, F.max("logged_at"))
    clock_update = events.agg(latest.alias("latest"), previous.alias("previous"))
    return clock_table.append(clock_update, batch).first()


def _explode_adjacent_slot(df: DataFrame, offset: int) -> DataFrame:
    return df.selectExpr("order_id", f"explode(array(slot, slot + {offset})) AS slot")


def _merge_spans(spans: DataFrame) -> DataFrame:
    grouped = spans.groupBy("order_id", "slot")
    return grouped.agg(expr("min(first) AS first"), expr("max(last) AS last"))


def _with_answered(arrivals: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the ``answered`` flag. ``spans`` must have one row per order name and slot.

    A visit window covers the end of one slot and the start of the next, so it contains a station
    row if and only if it contains the last row of its own slot or the first row of the next.
    """
    join_keys = ["order_id", "slot"]
    with_last = lookup_join(arrivals, spans.drop("first"), join_keys)
    with_bounds = lookup_join(
        with_last, spans.selectExpr("order_id", "slot - 1 AS slot", "first"), join_keys
    )
    answered_expr = "(last >= arrival_time OR first <= deadline) IS TRUE AS answered"
    return with_bounds.selectExpr(*arrivals.columns, answered_expr)
