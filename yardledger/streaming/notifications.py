"""Streams that turn completion events into outbox messages.

Station rows may be redelivered at any time. These streams deduplicate against their own output
tables, which avoids unbounded streaming state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from yardledger.events import completions, stations
from yardledger.events.requests import valid_notices
from yardledger.events.stations import STATION_OUTBOX, OffPeriod
from yardledger.functions.times import utc_now
from yardledger.runtime import run_concurrently
from yardledger.schemas import STATION_LOGS, WEBHOOK_ERROR_LOG, TableSpec
from yardledger.sinks.outbox import Endpoint
from yardledger.sinks.warehouse import MicroBatch, Warehouse
from yardledger.streaming.lookups import deduplicate_station_rows, lookup_orders_by_name
from yardledger.streaming.runner import start_stream

STATION_OUTCOMES = TableSpec(
    "station_outcomes",
    """event_id bigint, logged_at timestamp_ntz, station string, trigger_name string,
    order_id string, picking_id bigint, outcome string, payload string, error_msg string""",
    key=("event_id",),
)

COMPLETION_SIGNALS = TableSpec(
    "completion_signals",
    "event_id bigint, feed string, event_time timestamp_ntz, order_id string, picking_id bigint",
    key=("event_id", "feed"),
)

FIRST_COMPLETIONS = TableSpec(
    "first_completions",
    """picking_id bigint, completed_at timestamp_ntz, feed string, event_id bigint,
    signal_count bigint, _new_payload string, _version bigint""",
    key=("picking_id",),
    newest_by="_version",
)

COMPLETION_OUTBOX = TableSpec(
    "completion_outbox", "picking_id bigint, payload string", key=("picking_id",)
)


def start_station_inserts(
    station_logs: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain a copy of the station logs, deduplicated the same way as in the station feed."""
    warehouse.ensure(STATION_LOGS)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        logs_table = warehouse.table(STATION_LOGS)
        logs_table.append(deduplicate_station_rows(batch_df, logs_table), batch)

    return start_stream(
        station_logs, warehouse, "station_inserts", process_batch, interval
    )


def start_station_feed(
    station_logs: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    off_periods: Sequence[OffPeriod] = (),
    endpoint: Endpoint | None = None,
) -> StreamingQuery:
    """Route each new station row exactly once to the outbox or the error log.

    Use ``union_feeds`` to combine stations that have separate logs. Each batch reads the current
    order table and stored off periods, and recorded outcomes are never updated. If ``endpoint`` is
    given, each batch also sends its own messages and logs failed deliveries.
    """
    warehouse.ensure(STATION_OUTCOMES, STATION_OUTBOX, WEBHOOK_ERROR_LOG)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        orders = lookup_orders_by_name(batch_df, warehouse)
        all_off_periods = [*off_periods, *stations.load_off_periods(warehouse)]
        outcomes_table = warehouse.table(STATION_OUTCOMES)
        outbox_table = warehouse.table(STATION_OUTBOX)
        new_rows = deduplicate_station_rows(batch_df, outcomes_table)
        routed = outcomes_table.append(
            stations.route_station_rows(new_rows, orders, all_off_periods), batch
        )
        queued, _ = run_concurrently(
            warehouse.spark,
            lambda: outbox_table.append(routed.filter("outcome = 'notify'"), batch),
            lambda: stations.log_errors(warehouse, routed, utc_now(), batch),
        )
        if endpoint:
            stations.drain_and_log(warehouse, endpoint, utc_now(), only=queued)

    return start_stream(
        station_logs, warehouse, "station_feed", process_batch, interval
    )


def start_first_completions(
    notice_requests: DataFrame,
    station_logs: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Track each picking's earliest signal from either feed, and queue one message per picking.

    The message is queued when the picking is first seen. A late-arriving signal with an earlier
    event time updates :data:`FIRST_COMPLETIONS` but does not queue another message.
    """
    warehouse.ensure(COMPLETION_SIGNALS, FIRST_COMPLETIONS, COMPLETION_OUTBOX)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        signals_table = warehouse.table(COMPLETION_SIGNALS)
        completions_table = warehouse.table(FIRST_COMPLETIONS)
        orders = lookup_orders_by_name(batch_df, warehouse)
        resolved = completions.resolve_pickings(batch_df.distinct(), orders)
        new_signals = signals_table.append(
            signals_table.absent(resolved, COMPLETION_SIGNALS.key), batch
        )
        existing = completions_table.read(keys=new_signals.select("picking_id"))
        upserted = completions_table.append(
            _merge_signals(existing, new_signals), batch
        )
        messages = upserted.selectExpr("picking_id", "_new_payload AS payload")
        warehouse.table(COMPLETION_OUTBOX).append(
            messages.filter("payload IS NOT NULL"), batch
        )

    events = completions.completion_events(valid_notices(notice_requests), station_logs)
    return start_stream(events, warehouse, "first_completions", process_batch, interval)


def _merge_signals(existing: DataFrame, new_signals: DataFrame) -> DataFrame:
    """Merge new signals into each picking's row, setting ``_new_payload`` only for new pickings."""
    incoming = new_signals.withColumn(
        "payload", completions.notification_payload()
    ).selectExpr(
        "picking_id",
        "event_time AS completed_at",
        "feed",
        "event_id",
        "1L AS signal_count",
        "payload",
    )
    return (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy("picking_id")
        .agg(
            expr("min(struct(completed_at, feed, event_id, payload)) AS first"),
            expr("sum(signal_count) AS signal_count"),
            expr("every(payload IS NOT NULL) AS is_new"),
        )
        .selectExpr("*", "first.*", "if(is_new, first.payload, NULL) AS _new_payload")
    )
