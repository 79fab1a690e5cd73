"""Resolve loading completion events (notices and station logs) to pickings and responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from yardledger.events.names import resolve_orders
from yardledger.events.replies import NOTICE_RESPONSES, with_response
from yardledger.operators.joins import lookup_join


def deduplicate_station_logs(station_logs: DataFrame) -> DataFrame:
    """Drop exact duplicates, which occur when a feed redelivers rows."""
    return station_logs.distinct()


def completion_events(notices: DataFrame, station_logs: DataFrame) -> DataFrame:
    """Union notices and station logs as ``feed``, ``event_id``, ``order_id`` and ``event_time``."""
    return notices.selectExpr(
        "'notice' AS feed", "event_id", "order_id", "received_at AS event_time"
    ).union(station_logs.selectExpr("'station'", "event_id", "order_id", "logged_at"))


def resolve_pickings(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return events that resolve to an order with a picking. The ERP uses 0 for no picking."""
    return resolve_orders(events, orders).filter("picking_id != 0")


def completed_pickings(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the ``picking_id`` for each distinct order name in ``events`` that has one."""
    return resolve_pickings(events.select("order_id").distinct(), orders).select(
        "picking_id"
    )


def lookup_outcome(success_label: str) -> Column:
    """Classify a ``picking_id`` lookup as order_not_found, no_picking or ``success_label``."""
    return expr(f"""
        CASE WHEN picking_id IS NULL THEN 'order_not_found'
             WHEN picking_id = 0 THEN 'no_picking'
             ELSE '{success_label}'
        END""")


def notification_payload() -> Column:
    """Build a picking's JSON completion payload. The endpoint also requires the order name."""
    return expr("to_json(struct(picking_id, order_id))")


def with_notice_responses(
    validated_notices: DataFrame, orders: DataFrame, pickings: DataFrame
) -> DataFrame:
    """Add ``picking_id``, ``status_code``, ``reason`` and ``message`` to validated notices."""
    existing_pickings = pickings.selectExpr(
        "id AS picking_id", "true AS picking_exists"
    )
    picking_error = expr(
        "if(picking_id != 0 AND picking_exists IS NULL, 'picking_missing', NULL)"
    )
    classified = lookup_join(
        resolve_orders(validated_notices, orders), existing_pickings, "picking_id"
    ).withColumn("reason", coalesce("rejection", picking_error, lookup_outcome("ok")))
    responses = with_response(classified, NOTICE_RESPONSES)
    return responses.select(
        "event_id", "order_id", "picking_id", "status_code", "reason", "message"
    )


def with_live_notice_responses(
    resolved_notices: DataFrame, write_results: DataFrame
) -> DataFrame:
    """Like :func:`with_notice_responses`, but derive responses from live ERP write results.

    ``resolved_notices`` holds validated notices with their ``picking_id``. For a failed write, the
    response message contains the error returned by the ERP.
    """
    write_error = expr("""
        CASE WHEN failure = 'missing' THEN 'picking_missing' WHEN NOT written THEN 'erp_error' END
    """)
    classified = lookup_join(resolved_notices, write_results, "picking_id").withColumn(
        "reason", coalesce("rejection", write_error, lookup_outcome("ok"))
    )
    message = expr("coalesce('Error: ' || error_msg, message) AS message")
    responses = with_response(classified, NOTICE_RESPONSES)
    return responses.select(
        "event_id", "order_id", "picking_id", "status_code", "reason", message
    )


def retry_failed_notices(
    notices: DataFrame, previous_orders: DataFrame, current_orders: DataFrame
) -> DataFrame:
    """Retry the lookup for notices that matched no picking in an earlier orders snapshot."""
    failed = (
        resolve_orders(notices, previous_orders)
        .select(
            "event_id", "order_id", lookup_outcome("resolved").alias("first_reason")
        )
        .filter("first_reason != 'resolved'")
    )
    retry_reason = lookup_outcome("resolved").alias("retry_reason")
    return resolve_orders(failed, current_orders).select(
        *failed.columns, retry_reason, "picking_id"
    )
