"""HTTP status codes and response messages for each endpoint, keyed by reason code."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Yard devices expect these responses; %s is a placeholder for the order name.
_COMMON_RESPONSES = {
    "ok": (200, "OK"),
    "invalid_json": (400, "Invalid JSON body."),
    "not_an_object": (400, "The body must be a JSON object."),
}
ARRIVAL_RESPONSES = _COMMON_RESPONSES | {
    "missing_field": (400, "Missing required fields: order_id, rfid_tag, gas_type."),
    "too_long": (500, "Error: a field is too long for the arrival log."),
}
NOTICE_RESPONSES = _COMMON_RESPONSES | {
    "missing_field": (400, "Missing required field: order_id."),
    "order_not_found": (404, "order_id '%s' not found in sale_order."),
    "no_picking": (404, "order_id '%s' has no picking."),
    "picking_missing": (500, "Error: the order's picking does not exist."),
    "erp_error": (500, "Error: the ERP did not mark the picking."),
}


def with_response(df: DataFrame, responses: Mapping[str, tuple[int, str]]) -> DataFrame:
    """Add ``status_code`` and ``message`` columns based on each row's ``reason``."""
    status_entries = ", ".join(
        f"{reason!r}, {status}" for reason, (status, _) in responses.items()
    )
    message_entries = ", ".join(
        f"{reason!r}, {_quote_sql_string(message)}"
        for reason, (_, message) in responses.items()
    )
    return df.selectExpr(
        "*",
        f"map({status_entries})[reason] AS status_code",
        f"replace(map({message_entries})[reason], '%s', coalesce(order_id, '')) AS message",
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("'", r"\'") + "'"
