"""Windowed streaming metrics. Each micro-batch writes only the windows that it updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from yardledger.events.requests import accepted_arrivals, check_notices, judge_arrivals
from yardledger.schemas import TableSpec
from yardledger.sinks.warehouse import Warehouse
from yardledger.streaming.runner import start_table_stream

HOURLY_ARRIVALS = TableSpec(
    "hourly_arrivals",
    """hour_start timestamp_ntz, gas_type string, arrival_count bigint, first_arrival timestamp_ntz,
    last_arrival timestamp_ntz, _version bigint""",
    key=("hour_start", "gas_type"),
    newest_by="_version",
)

REQUEST_ERROR_RATES = TableSpec(
    "request_error_rates",
    """endpoint string, window_start timestamp_ntz, request_count bigint, rejected_count bigint,
    rejected_share double, _version bigint""",
    key=("endpoint", "window_start"),
    newest_by="_version",
)


def start_hourly_arrivals(
    requests: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Count accepted arrivals per gas type in one-hour tumbling windows."""
    counts = (
        accepted_arrivals(requests)
        .groupBy(window("arrival_time", "1 hour"), "gas_type")
        .agg(
            expr("count(*) AS arrival_count"),
            expr("min(arrival_time) AS first_arrival"),
            expr("max(arrival_time) AS last_arrival"),
        )
        .selectExpr("*", "window.start AS hour_start")
    )
    return start_table_stream(counts, warehouse, HOURLY_ARRIVALS, interval)


def start_error_rates(
    arrival_requests: DataFrame,
    notice_requests: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Track each endpoint's rate of invalid bodies in one-hour windows sliding every 15 minutes."""
    validation_results = (
        judge_arrivals(arrival_requests)
        .selectExpr(
            "'arrival' AS endpoint", "received_at", "reason != 'ok' AS rejected"
        )
        .union(
            check_notices(notice_requests).selectExpr(
                "'notice'", "received_at", "order_id IS NULL"
            )
        )
    )
    rates = (
        validation_results.groupBy(
            "endpoint", window("received_at", "1 hour", "15 minutes")
        )
        .agg(
            expr("count(*) AS request_count"),
            expr("count_if(rejected) AS rejected_count"),
        )
        .selectExpr(
            "*",
            "window.start AS window_start",
            "rejected_count / request_count AS rejected_share",
        )
    )
    return start_table_stream(rates, warehouse, REQUEST_ERROR_RATES, interval)
