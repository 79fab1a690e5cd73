"""Parse and validate JSON request bodies from the gate and the loading bays.

All transformations are stateless and row-level, so they work on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from yardledger.events.replies import ARRIVAL_RESPONSES, with_response
from yardledger.functions.field_types import FieldType
from yardledger.functions.json_values import JsonValue
from yardledger.operators.documents import Field, with_fields
from yardledger.schemas import TRUCK_ARRIVAL

REQUIRED_ARRIVAL_FIELDS = ("order_id", "rfid_tag", "gas_type")
ARRIVAL_FIELDS = (*REQUIRED_ARRIVAL_FIELDS, "license_plate", "company")
NOTICE_FIELDS = ("order_id",)

_BODY_ERROR_SQL = r"""
    CASE WHEN NOT is_json THEN 'invalid_json'
         WHEN NOT body RLIKE r'\A\s*\{' THEN 'not_an_object'
    END AS body_fault"""


def parse_bodies(requests: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse ``body`` into ``body_fault`` and one string column per field (NULL if unset)."""
    parsed = with_fields(
        requests, "body", [Field.of(name, FieldType.TEXT) for name in fields]
    )
    field_exprs = [f"nullif({name}, '') AS {name}" for name in fields]
    return parsed.selectExpr("event_id", "received_at", _BODY_ERROR_SQL, *field_exprs)


def judge_arrivals(requests: DataFrame) -> DataFrame:
    """Parse and validate arrival requests, adding ``reason``, ``status_code`` and ``message``."""
    parsed = parse_bodies(requests, ARRIVAL_FIELDS)
    missing = " OR ".join(f"{name} IS NULL" for name in REQUIRED_ARRIVAL_FIELDS)
    too_long = " OR ".join(
        f"length({name}) > {n}" for name, n in TRUCK_ARRIVAL.max_lengths.items()
    )
    reason = f"""
        CASE WHEN body_fault IS NOT NULL THEN body_fault
             WHEN {missing} THEN 'missing_field'
             WHEN {too_long} THEN 'too_long'
             ELSE 'ok'
        END"""
    return with_response(parsed.withColumn("reason", expr(reason)), ARRIVAL_RESPONSES)


def filter_accepted(validated_arrivals: DataFrame) -> DataFrame:
    """Select the accepted arrivals for the arrival log, with their ``arrival_time``."""
    return validated_arrivals.filter("reason = 'ok'").selectExpr(
        "event_id", "received_at AS arrival_time", *ARRIVAL_FIELDS
    )


def accepted_arrivals(requests: DataFrame) -> DataFrame:
    """Return valid arrivals from raw requests. Repeated requests are not deduplicated."""
    return filter_accepted(judge_arrivals(requests))


def check_notices(requests: DataFrame) -> DataFrame:
    """Validate completion notices, setting either ``order_id`` or a ``rejection`` reason."""
    return parse_bodies(requests, NOTICE_FIELDS).selectExpr(
        "event_id",
        "received_at",
        "order_id",
        "if(order_id IS NULL, coalesce(body_fault, 'missing_field'), NULL) AS rejection",
    )


def valid_notices(requests: DataFrame) -> DataFrame:
    """Return notices that have an ``order_id``, whether or not the order exists."""
    return check_notices(requests).filter("order_id IS NOT NULL").drop("rejection")


def relay_payloads(messages: DataFrame) -> DataFrame:
    """Reduce each message to ``{"order_id":V}``, V as sent, or to ``{}`` without the key."""
    value = JsonValue.member("body", "document", "order_id")
    payload = (
        f"""coalesce('{{"order_id":' || {value.json} || '}}', '{{}}') AS payload"""
    )
    parsed = messages.selectExpr("*", "try_parse_json(body) AS document")
    return parsed.selectExpr("event_id", "received_at", payload)
