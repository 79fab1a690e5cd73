"""Queries that validate, resolve and process requests and completion events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardledger.events import completions, names, stations
from yardledger.events.requests import judge_arrivals
from yardledger.plans.inputs import Data, Inputs
from yardledger.schemas import ARRIVAL_REQUESTS, PICKINGS, SALE_ORDER, WEBHOOK_ERROR_LOG
from yardledger.sinks.outbox import get_latest_attempts
from yardledger.sinks.pickings import WritePolicy, mark_done, write_back
from yardledger.sinks.stand_ins import FLAKY_ENDPOINT, FlakyErp, patchy_endpoint


def classify_arrival_outcomes(spark: SparkSession, data: Data) -> DataFrame:
    """Return the status code, reason and response message for each arrival request."""
    outcomes = judge_arrivals(Inputs.of(spark, data).table(ARRIVAL_REQUESTS))
    return outcomes.select("event_id", "status_code", "reason", "message")


def mark_pickings_done(spark: SparkSession, data: Data) -> DataFrame:
    """Apply all notices and station rows to the picking table in one update; return the table."""
    inputs = Inputs.of(spark, data)
    warehouse = inputs.new_warehouse(PICKINGS)
    mark_done(warehouse, inputs.completed_pickings)
    return warehouse.read(PICKINGS)


def live_picking_write_back(spark: SparkSession, data: Data) -> DataFrame:
    """Simulate the write-back against an ERP with flaky logins and calls; return the results."""
    inputs = Inputs.of(spark, data)
    no_backoff_policy = WritePolicy(
        writers=spark.sparkContext.defaultParallelism, first_pause_seconds=0
    )
    return write_back(
        inputs.new_warehouse(), inputs.completed_pickings, FlakyErp(), no_backoff_policy
    )


def deliver_notifications(spark: SparkSession, data: Data) -> DataFrame:
    """Simulate draining the station outbox to a flaky endpoint; return one result per message."""
    inputs = Inputs.of(spark, data)
    routed = stations.route_station_rows(inputs.station_rows, inputs.orders)
    results = stations.deliver(inputs.new_warehouse(), routed, FLAKY_ENDPOINT)
    return results.select(
        "event_id", "order_id", "picking_id", "delivered", "error_msg"
    )


def retry_failed_deliveries(spark: SparkSession, data: Data) -> DataFrame:
    """Simulate four outbox drains to a recovering endpoint, up to three attempts per message."""
    inputs = Inputs.of(spark, data)
    warehouse = inputs.new_warehouse()
    stations.enqueue(
        warehouse, stations.route_station_rows(inputs.station_rows, inputs.orders)
    )
    for endpoint in map(patchy_endpoint, (17, 34, 68, None)):
        attempts = stations.drain_and_log(
            warehouse, endpoint, inputs.run_time, max_attempts=3
        )
    return get_latest_attempts(attempts, stations.STATION_OUTBOX).selectExpr(
        "event_id",
        "order_id",
        "picking_id",
        "attempt AS attempts",
        "delivered",
        "error_msg",
    )


def write_error_log(spark: SparkSession, data: Data) -> DataFrame:
    """Simulate the station feed against a flaky endpoint; return the error log."""
    inputs = Inputs.of(spark, data)
    warehouse = inputs.new_warehouse()
    stations.notify_and_log(
        warehouse, inputs.station_rows, inputs.orders, FLAKY_ENDPOINT, inputs.run_time
    )
    error_log = warehouse.table(WEBHOOK_ERROR_LOG).read(bookkeeping=True)
    return error_log.selectExpr("_event_id AS event_id", *WEBHOOK_ERROR_LOG.columns)


def find_unmatched_events(spark: SparkSession, data: Data) -> DataFrame:
    """List the notices and station rows that do not match a stored order."""
    inputs = Inputs.of(spark, data)
    return names.unmatched_with_counts(inputs.completions, inputs.orders)


def retry_unmatched_notices(spark: SparkSession, data: Data) -> DataFrame:
    """Sync the orders, then retry the notices that had no matching order or picking."""
    inputs = Inputs.of(spark, data)
    sync = inputs.new_sync(SALE_ORDER)
    sync.run("order-headers")
    return completions.retry_failed_notices(
        inputs.notices, inputs.orders, sync.warehouse.read(SALE_ORDER)
    )


def ambiguous_order_names(spark: SparkSession, data: Data) -> DataFrame:
    """List duplicate order names, which could cause a completion to update the wrong picking."""
    inputs = Inputs.of(spark, data)
    return names.ambiguous_names(inputs.orders, inputs.station_rows)


def resolve_names_loosely(spark: SparkSession, data: Data) -> DataFrame:
    """Resolve station rows as a case-insensitive database would, and compare to exact matching."""
    inputs = Inputs.of(spark, data)
    return names.resolve_orders_normalized(inputs.station_rows, inputs.orders)


def suggest_order_names(spark: SparkSession, data: Data) -> DataFrame:
    """Suggest the intended order for station entries at edit distance one from an order name."""
    inputs = Inputs.of(spark, data)
    return names.suggest_names(inputs.station_rows, inputs.orders)
