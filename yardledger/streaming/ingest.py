"""Streaming ingestion of arrivals, completion notices, webhooks and inventory records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from yardledger.events import requests as bodies
from yardledger.events.completions import (
    with_live_notice_responses,
    with_notice_responses,
)
from yardledger.events.names import resolve_orders
from yardledger.functions.times import timestamp_literal, utc_now
from yardledger.models import QUANTS
from yardledger.runtime import cached, run_concurrently
from yardledger.schemas import INVENTORY_STOCK, PICKINGS, TRUCK_ARRIVAL, TableSpec
from yardledger.sinks.pickings import WRITE_BACKS, WritePolicy, mark_done, write_notes
from yardledger.sinks.warehouse import MicroBatch, Warehouse
from yardledger.sources import ExtractSource
from yardledger.streaming.lookups import lookup_orders_by_name
from yardledger.streaming.runner import start_table_stream, start_stream
from yardledger.sync.extracts import Extracts
from yardledger.sync.quarantine import get_all_rejected_rows, get_quarantine_table
from yardledger.sync.records import decode, drop_raw_text_from_valid_records
from yardledger.transport import Transport

ARRIVAL_OUTCOMES = TableSpec(
    "arrival_outcomes",
    "event_id bigint, status_code int, reason string, message string",
    key=("event_id",),
)

NOTICE_OUTCOMES = TableSpec(
    "notice_outcomes",
    """event_id bigint, order_id string, picking_id bigint, status_code int, reason string,
    message string""",
    key=("event_id",),
)

RELAY_OUTBOX = TableSpec(
    "relay_outbox",
    "event_id bigint, received_at timestamp_ntz, payload string",
    key=("event_id",),
)

STREAMED_STOCK_QUARANTINE = get_quarantine_table("streamed_stock")

# Use one call per picking and never abort a writer, so one failed notice cannot affect the others.
NOTICE_WRITE_POLICY = WritePolicy(
    ids_per_call=1, attempts=2, first_pause_seconds=0, patience=None
)


def start_arrivals(
    requests: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Record one outcome per arrival request, and append the accepted ones to the arrival log."""
    warehouse.ensure(TRUCK_ARRIVAL, ARRIVAL_OUTCOMES)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        arrivals = bodies.filter_accepted(batch_df).withColumnRenamed(
            "event_id", "_event_id"
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(TRUCK_ARRIVAL).append_numbered(arrivals, (), batch),
            lambda: warehouse.table(ARRIVAL_OUTCOMES).append(batch_df, batch),
        )

    return start_stream(
        bodies.judge_arrivals(requests), warehouse, "arrivals", process_batch, interval
    )


def start_notices(
    requests: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Record one outcome per completion notice, and mark the resolved pickings done.

    Each batch reads the current snapshot of the order table. Failed notices are not retried.
    """
    warehouse.ensure(NOTICE_OUTCOMES)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        orders = lookup_orders_by_name(batch_df, warehouse)
        with cached(orders):
            pickings = warehouse.table(PICKINGS).read(
                keys=orders.selectExpr("picking_id AS id")
            )
            responses = with_notice_responses(batch_df, orders, pickings)
            outcomes = warehouse.table(NOTICE_OUTCOMES).append(responses, batch)
        mark_done(warehouse, outcomes.filter("reason = 'ok'"), batch)

    return start_stream(
        bodies.check_notices(requests), warehouse, "notices", process_batch, interval
    )


def start_live_notices(
    requests: DataFrame,
    warehouse: Warehouse,
    transport: Transport,
    interval: str | None = None,
    policy: WritePolicy = NOTICE_WRITE_POLICY,
) -> StreamingQuery:
    """Mark each notice's picking done in the live ERP before recording its outcome.

    A notice gets 200 if the ERP has confirmed the write, and 500 with the ERP's error text if the
    login or the call failed; the stream continues either way. Writes are recorded in the
    ``write_back`` ledger so that failed ones can be retried later.
    """
    warehouse.ensure(NOTICE_OUTCOMES)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        resolved = resolve_orders(batch_df, lookup_orders_by_name(batch_df, warehouse))
        with cached(resolved):
            picking_ids = (
                resolved.filter("picking_id != 0").select("picking_id").distinct()
            )
            writes = warehouse.table(WRITE_BACKS).append(
                write_notes(picking_ids, transport, policy), batch
            )
            warehouse.table(NOTICE_OUTCOMES).append(
                with_live_notice_responses(resolved, writes), batch
            )

    return start_stream(
        bodies.check_notices(requests), warehouse, "notices", process_batch, interval
    )


def start_relay(
    messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Queue each webhook message for the completion endpoint, keeping only its ``order_id``."""
    return start_table_stream(
        bodies.relay_payloads(messages), warehouse, RELAY_OUTBOX, interval
    )


def start_inventory(
    quants: DataFrame,
    locations: ExtractSource,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert internal quants from a streamed extract into the stock table shared with batch syncs.

    Each micro-batch writes only its own rows. The streamed record with the highest ``seq`` takes
    precedence, regardless of which batch it arrived in.
    """
    warehouse.ensure(INVENTORY_STOCK, STREAMED_STOCK_QUARANTINE)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        extracts = Extracts(locations).using(QUANTS, batch_df)
        stock_table = warehouse.table(QUANTS.table)
        existing = stock_table.read(keys=batch_df.select("source_id"), bookkeeping=True)
        upserts = (
            extracts.batch(QUANTS)
            .join(existing.select("source_id", "_streamed_seq"), "source_id", "left")
            .filter("_streamed_seq IS NULL OR seq > _streamed_seq")
            .withColumns(
                {"_streamed_seq": col("seq"), "synced_at": timestamp_literal(utc_now())}
            )
        )
        rejected = get_all_rejected_rows(extracts, [QUANTS])
        run_concurrently(
            warehouse.spark,
            lambda: stock_table.append(upserts, batch),
            lambda: warehouse.table(STREAMED_STOCK_QUARANTINE).append(rejected, batch),
        )

    records = drop_raw_text_from_valid_records(decode(quants, QUANTS))
    return start_stream(records, warehouse, "inventory", process_batch, interval)
