"""Route loading completions from the station feed to the notification outbox or the error log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from yardledger.events.completions import lookup_outcome, notification_payload
from yardledger.events.names import resolve_orders
from yardledger.functions.times import to_utc, timestamp_literal
from yardledger.runtime import materialize, create_small_dataframe
from yardledger.schemas import WEBHOOK_ERROR_LOG, TableSpec
from yardledger.sinks.outbox import Endpoint, drain_outbox
from yardledger.sinks.warehouse import MicroBatch, Warehouse

STATION_OUTBOX = TableSpec(
    "station_outbox",
    "event_id bigint, trigger_name string, order_id string, picking_id bigint, payload string",
    key=("event_id",),
)

# Periods for which operators have disabled a feed. Running streams reload this every micro-batch.
OFF_PERIODS = TableSpec(
    "off_periods", "station string, start timestamp_ntz, end timestamp_ntz"
)

# Downstream consumers of the error log match on these exact messages.
_ERROR_MESSAGE = """
    CASE outcome WHEN 'order_not_found' THEN 'picking_id not found in sale_order'
                 WHEN 'no_picking' THEN 'order has no picking'
    END"""


@dataclass(frozen=True)
class OffPeriod:
    """The ``logged_at`` interval ``[start, end)`` for which a station's feed is disabled.

    An omitted bound leaves that side unbounded, so omitting both disables the feed for all rows.
    """

    station: str
    start: datetime | None = None
    end: datetime | None = None

    def covers_row(self) -> Column:
        condition = col("station") == self.station
        if self.start:
            condition &= col("logged_at") >= timestamp_literal(self.start)
        if self.end:
            condition &= col("logged_at") < timestamp_literal(self.end)
        return condition


def disable_feed(warehouse: Warehouse, period: OffPeriod) -> None:
    """Add an off period. Running streams apply it starting with their next micro-batch."""
    existing_periods = [
        p for p in load_off_periods(warehouse) if p.station == period.station
    ]
    _store_off_periods(warehouse, period.station, [*existing_periods, period])


def enable_feed(warehouse: Warehouse, station: str) -> None:
    """Clear a station's stored off periods. Previously skipped rows are not reprocessed."""
    _store_off_periods(warehouse, station, [])


def load_off_periods(warehouse: Warehouse) -> list[OffPeriod]:
    """Load the stored off periods, one for each time an operator disabled a feed."""
    table = warehouse.table(OFF_PERIODS)
    return [OffPeriod(*row) for row in table.read().collect()] if table.exists else []


def _store_off_periods(
    warehouse: Warehouse, station: str, periods: list[OffPeriod]
) -> None:
    rows = [
        {
            "station": station,
            "start": p.start and to_utc(p.start),
            "end": p.end and to_utc(p.end),
        }
        for p in periods
    ]
    table = warehouse.table(OFF_PERIODS)
    table.commit_part(
        table.stage(create_small_dataframe(warehouse.spark, rows, OFF_PERIODS.ddl)),
        station,
    )


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-station logs (batch or streaming), tagging each row with its ``station``."""
    tagged = (
        df.select("event_id", "logged_at", "order_id", lit(station).alias("station"))
        for station, df in feeds.items()
    )
    return reduce(DataFrame.union, tagged)


def with_trigger_name(station_logs: DataFrame) -> DataFrame:
    """Add ``trigger_name``, which identifies the row's feed in the outbox and the error log."""
    return station_logs.withColumn(
        "trigger_name", expr("'trg_' || station || '_AfterInsert'")
    )


def route_station_rows(
    station_logs: DataFrame, orders: DataFrame, off_periods: Sequence[OffPeriod] = ()
) -> DataFrame:
    """Add an ``outcome`` column: notify, order_not_found, no_picking or skipped.

    Rows to notify get a ``payload`` and failed lookups get an ``error_msg``. Rows logged while
    their feed is disabled get neither, regardless of when they are ingested.
    """
    is_enabled = ~reduce(
        or_, (period.covers_row() for period in off_periods), lit(False)
    )
    routed = resolve_orders(with_trigger_name(station_logs), orders).withColumns(
        {
            "outcome": when(is_enabled, lookup_outcome("notify")).otherwise("skipped"),
            "picking_id": when(is_enabled, col("picking_id")),
        }
    )
    return routed.withColumns(
        {
            "payload": when(expr("outcome = 'notify'"), notification_payload()),
            "error_msg": expr(_ERROR_MESSAGE),
        }
    )


def enqueue(warehouse: Warehouse, routed: DataFrame) -> None:
    """Append notifications that are not already in the outbox."""
    outbox = warehouse.table(STATION_OUTBOX)
    outbox.append(outbox.absent(routed.filter("outcome = 'notify'"), ["event_id"]))


def deliver(warehouse: Warehouse, routed: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Enqueue notifications, send those not yet attempted, and return all delivery attempts."""
    enqueue(warehouse, routed)
    return drain_outbox(warehouse, STATION_OUTBOX, endpoint)


def drain_and_log(
    warehouse: Warehouse,
    endpoint: Endpoint,
    now: datetime,
    max_attempts: int = 1,
    only: DataFrame | None = None,
) -> DataFrame:
    """Drain the station outbox, log each failed attempt, and return the attempts."""
    attempts = drain_outbox(warehouse, STATION_OUTBOX, endpoint, max_attempts, only)
    log_errors(warehouse, attempts, now)
    return attempts


def log_errors(
    warehouse: Warehouse,
    df: DataFrame,
    failed_at: datetime,
    batch: MicroBatch | None = None,
) -> None:
    """Append rows with an ``error_msg`` to the error log, once per event and ``attempt``.

    Routing errors are logged as attempt 0. A streaming ``batch`` contains only new events; without
    one, rows are deduplicated against the existing log.
    """
    error_log = warehouse.table(WEBHOOK_ERROR_LOG)
    key = ["_event_id", "_attempt"]
    attempt = "coalesce(attempt, 0)" if "attempt" in df.columns else "0"
    errors = df.filter("error_msg IS NOT NULL").selectExpr(
        "event_id AS _event_id",
        f"{attempt} AS _attempt",
        "trigger_name",
        "picking_id",
        "error_msg",
    )
    new_errors = errors if batch else error_log.absent(errors, key)
    error_log.append_numbered(
        new_errors.withColumn("failed_at", timestamp_literal(failed_at)), key, batch
    )


def notify_and_log(
    warehouse: Warehouse,
    station_logs: DataFrame,
    orders: DataFrame,
    endpoint: Endpoint,
    now: datetime,
) -> None:
    """Process the station feed as a batch job: route, deliver, and log errors from both steps."""
    routed = materialize(route_station_rows(station_logs, orders))
    attempts = deliver(warehouse, routed, endpoint)
    log_errors(warehouse, routed.unionByName(attempts, allowMissingColumns=True), now)
