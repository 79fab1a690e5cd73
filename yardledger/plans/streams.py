"""Queries that run a stream over all available input and return its output table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from yardledger.events.stations import OffPeriod
from yardledger.plans.inputs import Data, Inputs
from yardledger.schemas import (
    ARRIVAL_REQUESTS,
    NOTICE_REQUESTS,
    PICKINGS,
    SALE_ORDER,
    STATION_LOGS,
    TRUCK_ARRIVAL,
)
from yardledger.streaming import ingest, monitors, notifications, truck_sessions, visits

MAINTENANCE_WINDOWS = (
    OffPeriod("S3a", datetime(2024, 3, 1), datetime(2024, 3, 15)),
    OffPeriod("S3b", datetime(2024, 3, 10), datetime(2024, 4, 1)),
)


def stream_truck_arrivals(spark: SparkSession, data: Data) -> DataFrame:
    """Validate the arrival request stream and return the arrival log."""
    inputs = Inputs.of(spark, data)
    warehouse = inputs.new_warehouse()
    ingest.start_arrivals(inputs.stream(ARRIVAL_REQUESTS), warehouse).awaitTermination()
    arrival_log = warehouse.table(TRUCK_ARRIVAL).read(bookkeeping=True)
    return arrival_log.selectExpr("_event_id AS event_id", *TRUCK_ARRIVAL.columns)


def stream_completion_notices(spark: SparkSession, data: Data) -> DataFrame:
    """Resolve streamed notices, mark their pickings done, and return each notice's outcome."""
    inputs = Inputs.of(spark, data)
    warehouse = inputs.new_warehouse(SALE_ORDER, PICKINGS)
    ingest.start_notices(inputs.stream(NOTICE_REQUESTS), warehouse).awaitTermination()
    return warehouse.read(ingest.NOTICE_OUTCOMES).drop("message")


def stream_webhook_relay(spark: SparkSession, data: Data) -> DataFrame:
    """Extract order names from the webhook stream and return the outbox."""
    inputs = Inputs.of(spark, data)
    warehouse = inputs.new_warehouse()
    ingest.start_relay(inputs.stream(NOTICE_REQUESTS), warehouse).awaitTermination()
    return warehouse.read(ingest.RELAY_OUTBOX)


def stream_station_notifications(spark: SparkSession, data: Data) -> DataFrame:
    """Route streamed station events to the outbox or the error log and return their outcomes."""
    inputs = Inputs.of(spark, data)
    warehouse = inputs.new_warehouse(SALE_ORDER)
    notifications.start_station_feed(
        inputs.stream(STATION_LOGS), warehouse
    ).awaitTermination()
    return warehouse.read(notifications.STATION_OUTCOMES).drop("logged_at", "station")


def gate_station_feeds(spark: SparkSession, data: Data) -> DataFrame:
    """Run the station feed with stations disabled during maintenance and return the outcomes."""
    inputs = Inputs.of(spark, data)
    warehouse = inputs.new_warehouse(SALE_ORDER)
    logs = inputs.stream(STATION_LOGS)
    notifications.start_station_feed(
        logs, warehouse, off_periods=MAINTENANCE_WINDOWS
    ).awaitTermination()
    outcomes = warehouse.read(notifications.STATION_OUTCOMES)
    return outcomes.select("event_id", "station", "outcome", "picking_id")


def stream_first_completions(spark: SparkSession, data: Data) -> DataFrame:
    """Merge and deduplicate both completion streams, returning one notification per picking."""
    inputs = Inputs.of(spark, data)
    warehouse = inputs.new_warehouse(SALE_ORDER)
    streams = inputs.stream(NOTICE_REQUESTS), inputs.stream(STATION_LOGS)
    notifications.start_first_completions(*streams, warehouse).awaitTermination()
    return warehouse.read(notifications.FIRST_COMPLETIONS)


def stream_hourly_arrivals(spark: SparkSession, data: Data) -> DataFrame:
    """Count the streamed arrivals per hour and gas type."""
    inputs = Inputs.of(spark, data)
    warehouse = inputs.new_warehouse()
    monitors.start_hourly_arrivals(
        inputs.stream(ARRIVAL_REQUESTS), warehouse
    ).awaitTermination()
    return warehouse.read(monitors.HOURLY_ARRIVALS)


def stream_request_error_rates(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the invalid request body rate at both endpoints over a one-hour sliding window."""
    inputs = Inputs.of(spark, data)
    warehouse = inputs.new_warehouse()
    streams = inputs.stream(ARRIVAL_REQUESTS), inputs.stream(NOTICE_REQUESTS)
    monitors.start_error_rates(*streams, warehouse).awaitTermination()
    return warehouse.read(monitors.REQUEST_ERROR_RATES)


def stream_arrival_completion_pairs(spark: SparkSession, data: Data) -> DataFrame:
    """Join the arrival stream to the station stream within four hours, for stored orders."""
    inputs = Inputs.of(spark, data)
    warehouse = inputs.new_warehouse(SALE_ORDER)
    streams = inputs.stream(ARRIVAL_REQUESTS), inputs.stream(STATION_LOGS)
    visits.start_visit_pairs(*streams, warehouse).awaitTermination()
    return warehouse.read(visits.VISIT_PAIRS)


def stream_overdue_arrivals(spark: SparkSession, data: Data) -> DataFrame:
    """Alert on each truck that no station reports as loaded within four hours."""
    inputs = Inputs.of(spark, data)
    warehouse = inputs.new_warehouse()
    streams = inputs.stream(ARRIVAL_REQUESTS), inputs.stream(STATION_LOGS)
    visits.start_overdue_alerts(*streams, warehouse).awaitTermination()
    return visits.get_open_alerts(warehouse)


def stream_truck_sessions(spark: SparkSession, data: Data) -> DataFrame:
    """Sessionize the arrival stream by truck."""
    inputs = Inputs.of(spark, data)
    warehouse = inputs.new_warehouse()
    requests = inputs.stream(ARRIVAL_REQUESTS)
    truck_sessions.start_truck_sessions(requests, warehouse).awaitTermination()
    return warehouse.read(truck_sessions.TRUCK_SESSIONS)
