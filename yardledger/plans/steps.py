"""Individual job steps, each run over a full input.

These queries expose intermediate results for debugging, so that incorrect job output can be traced
to a specific step and landed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff

from yardledger.events import completions, names, requests, stations
from yardledger.functions.field_types import FieldType
from yardledger.functions.times import timestamp_literal
from yardledger.models import MODELS, ORDER_LINES, ORDERS, PRODUCTS, QUANTS
from yardledger.operators.merge import match_keys, generate_surrogate_ids
from yardledger.plans.inputs import Data, Inputs, union_over_synced_tables
from yardledger.runtime import materialize
from yardledger.schemas import (
    ARRIVAL_REQUESTS,
    NOTICE_REQUESTS,
    PICKINGS,
    STATION_LOGS,
    TRUCK_ARRIVAL,
    WEBHOOK_ERROR_LOG,
)
from yardledger.sinks.stand_ins import FLAKY_ENDPOINT
from yardledger.streaming.notifications import start_station_inserts
from yardledger.sync import profiling
from yardledger.sync.extracts import add_position_by_id
from yardledger.sync.records import filter_readable_records

_DECODE_STATUS_COLUMNS = ("seq", "source_id", "fault", "bad_field", "long_field")


def scan_sale_orders(spark: SparkSession, data: Data) -> DataFrame:
    """Return the ID and decode status of each landed order row."""
    return (
        Inputs.of(spark, data).extracts.decoded(ORDERS).select(*_DECODE_STATUS_COLUMNS)
    )


def scan_sale_order_lines(spark: SparkSession, data: Data) -> DataFrame:
    """Return the ID and decode status of each landed order line row."""
    return (
        Inputs.of(spark, data)
        .extracts.decoded(ORDER_LINES)
        .select(*_DECODE_STATUS_COLUMNS)
    )


def scan_stock_quants(spark: SparkSession, data: Data) -> DataFrame:
    """Return the ID and decode status of each landed quant row."""
    return (
        Inputs.of(spark, data).extracts.decoded(QUANTS).select(*_DECODE_STATUS_COLUMNS)
    )


def project_fields(spark: SparkSession, data: Data) -> DataFrame:
    """Project order records to the fields that the sync reads, each as JSON text."""
    return profiling.extract_field_json(Inputs.of(spark, data).extracts, ORDERS)


def default_text(spark: SparkSession, data: Data) -> DataFrame:
    """Return each record's decoded text fields; unset values default to ``''``."""
    return _fields_of_type(spark, data, FieldType.TEXT, "text")


def default_number(spark: SparkSession, data: Data) -> DataFrame:
    """Return each record's decoded numeric fields: 0.0 if unset, NULL if invalid."""
    return _fields_of_type(spark, data, FieldType.NUMBER, "number")


def parse_order_dates(spark: SparkSession, data: Data) -> DataFrame:
    """Parse each order date; unset or invalid dates become NULL."""
    return _fields_of_type(spark, data, FieldType.DATE, "moment")


def unpack_reference_pairs(spark: SparkSession, data: Data) -> DataFrame:
    """Unpack each non-product foreign key into its ID and label; invalid values have no ID."""
    return _fields_of_type(spark, data, FieldType.PAIR, "target_id", "label")


def split_product_labels(spark: SparkSession, data: Data) -> DataFrame:
    """Split the product reference of each order line and quant into its ID, name and code."""
    columns = ("product_id", "product_name", "product_code")
    return _fields_of_type(spark, data, FieldType.PRODUCT, *columns)


def first_picking_id(spark: SparkSession, data: Data) -> DataFrame:
    """Return each order record's picking count and the picking ID that the sync retains."""
    orders = filter_readable_records(
        Inputs.of(spark, data).extracts.decoded(ORDERS.only("picking_ids"))
    )
    return orders.selectExpr(
        "seq", "source_id", "picking_id", "array_size(picking_ids) AS picking_count"
    )


def filter_live_orders(spark: SparkSession, data: Data) -> DataFrame:
    """List the order records that pass the default filter, which excludes cancelled orders."""
    flagged = Inputs.of(spark, data).extracts.marked(ORDERS)
    return flagged.filter("fetched").select("seq", "source_id", "state")


def filter_by_predicate(spark: SparkSession, data: Data) -> DataFrame:
    """List the order records modified since the last sync, including cancelled orders."""
    inputs = Inputs.of(spark, data)
    flagged = inputs.extracts.marked(ORDERS, inputs.changed_since_last_sync)
    return flagged.filter("fetched").select(
        "seq", "source_id", "state", "source_write_date"
    )


def lines_of_live_orders(spark: SparkSession, data: Data) -> DataFrame:
    """List the order line records that pass the default filter."""
    flagged = Inputs.of(spark, data).extracts.marked(ORDER_LINES)
    return flagged.filter("fetched").select("seq", "source_id", "order_id")


def quants_at_internal_locations(spark: SparkSession, data: Data) -> DataFrame:
    """List the quant records that pass the default filter."""
    flagged = Inputs.of(spark, data).extracts.marked(QUANTS)
    return flagged.filter("fetched").select("seq", "source_id", "location_id")


def sync_run_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count the records each sync would fetch, reject and upsert, without writing anything."""
    counts = union_over_synced_tables(Inputs.of(spark, data).extracts.counts)
    return counts.selectExpr("*", "fetched - faulty AS upserted")


def distinct_product_ids(spark: SparkSession, data: Data) -> DataFrame:
    """List the distinct products that the order line sync needs a cost for."""
    return Inputs.of(spark, data).extracts.needed_products()


def scan_product_costs(spark: SparkSession, data: Data) -> DataFrame:
    """Read current costs for only the products that the order line sync needs."""
    extracts = Inputs.of(spark, data).extracts
    return extracts.with_only(PRODUCTS, extracts.needed_products()).unit_costs()


def enrich_line_cost(spark: SparkSession, data: Data) -> DataFrame:
    """Return the unit cost assigned to each order line in the batch."""
    batch = Inputs.of(spark, data).extracts.batch(ORDER_LINES)
    return batch.select("source_id", "product_id", "cost")


def last_write_per_key(spark: SparkSession, data: Data) -> DataFrame:
    """Return the landed record that deduplication retains per key in the three synced tables."""
    get_batch = Inputs.of(spark, data).extracts.batch
    return union_over_synced_tables(
        lambda m: get_batch(m).select("source_id", "seq", "source_write_date")
    )


def sort_orders_by_key(spark: SparkSession, data: Data) -> DataFrame:
    """Number the order batch by key, the sequence in which new orders are assigned IDs."""
    batch = Inputs.of(spark, data).extracts.batch(ORDERS)
    return add_position_by_id(batch.select("source_id", "seq", "name"))


def match_merge_keys(spark: SparkSession, data: Data) -> DataFrame:
    """Return each order's merge action: insert, update or keep."""
    inputs = Inputs.of(spark, data)
    source_keys = inputs.extracts.candidates(ORDERS).select("source_id").distinct()
    return match_keys(inputs.orders.select("source_id"), source_keys).select(
        "source_id", "action"
    )


def assign_surrogate_ids(spark: SparkSession, data: Data) -> DataFrame:
    """Return the surrogate ID that each new order would be assigned."""
    inputs = Inputs.of(spark, data)
    return generate_surrogate_ids(inputs.orders, inputs.extracts.candidates(ORDERS))


def upsert_sale_orders(spark: SparkSession, data: Data) -> DataFrame:
    """Preview the order table after the upsert, with each row's merge action."""
    inputs = Inputs.of(spark, data)
    return inputs.extracts.decoded_once(ORDERS).merged(
        ORDERS, inputs.orders, inputs.run_time
    )


def upsert_sale_order_lines(spark: SparkSession, data: Data) -> DataFrame:
    """Preview the order line table after the upsert, with each row's merge action."""
    inputs = Inputs.of(spark, data)
    return inputs.extracts.merged(ORDER_LINES, inputs.lines, inputs.run_time)


def upsert_inventory_stock(spark: SparkSession, data: Data) -> DataFrame:
    """Preview the stock table after the upsert, with each row's merge action."""
    inputs = Inputs.of(spark, data)
    return inputs.extracts.merged(QUANTS, inputs.stock, inputs.run_time)


def stamp_audit_time(spark: SparkSession, data: Data) -> DataFrame:
    """Return each stock row's post-sync audit timestamp and the days since the ERP last sent it."""
    inputs = Inputs.of(spark, data)
    age_days = datediff(timestamp_literal(inputs.run_time), "synced_at").alias(
        "age_days"
    )
    return upsert_inventory_stock(spark, inputs).select(
        "source_id", "synced_at", age_days
    )


def scan_json_events(spark: SparkSession, data: Data) -> DataFrame:
    """Check each request body from both endpoints for malformed or non-object JSON."""
    inputs = Inputs.of(spark, data)
    arrivals = requests.parse_bodies(
        inputs.table(ARRIVAL_REQUESTS), requests.ARRIVAL_FIELDS
    )
    notices = requests.parse_bodies(
        inputs.table(NOTICE_REQUESTS), requests.NOTICE_FIELDS
    )
    return _union_endpoints(arrivals, notices, "event_id", "received_at", "body_fault")


def extract_json_fields(spark: SparkSession, data: Data) -> DataFrame:
    """Extract the fields of every arrival request, accepted or not, as text; NULL if unset."""
    arrivals = Inputs.of(spark, data).table(ARRIVAL_REQUESTS)
    return requests.parse_bodies(arrivals, requests.ARRIVAL_FIELDS).drop(
        "received_at", "body_fault"
    )


def validate_arrivals(spark: SparkSession, data: Data) -> DataFrame:
    """List the arrival requests that pass validation, with their fields."""
    return Inputs.of(spark, data).arrivals


def validate_notices(spark: SparkSession, data: Data) -> DataFrame:
    """Return each notice's order name, or the reason it failed validation."""
    return requests.check_notices(Inputs.of(spark, data).table(NOTICE_REQUESTS))


def relay_order_ids(spark: SparkSession, data: Data) -> DataFrame:
    """Return the payload that the relay forwards for each webhook message."""
    return requests.relay_payloads(Inputs.of(spark, data).table(NOTICE_REQUESTS))


def resolve_picking(spark: SparkSession, data: Data) -> DataFrame:
    """Look up the order and picking of every valid notice."""
    inputs = Inputs.of(spark, data)
    resolved = names.resolve_orders(inputs.notices, inputs.orders)
    return resolved.select("event_id", "order_id", "order_source_id", "picking_id")


def classify_outcomes(spark: SparkSession, data: Data) -> DataFrame:
    """Return the status, reason and response for requests to both endpoints, with no side effects."""
    inputs = Inputs.of(spark, data)
    arrivals = requests.judge_arrivals(inputs.table(ARRIVAL_REQUESTS))
    checked_notices = requests.check_notices(inputs.table(NOTICE_REQUESTS))
    notices = completions.with_notice_responses(
        checked_notices, inputs.orders, inputs.table(PICKINGS)
    )
    return _union_endpoints(
        arrivals, notices, "event_id", "status_code", "reason", "message"
    )


def append_truck_arrivals(spark: SparkSession, data: Data) -> DataFrame:
    """Backfill the arrival log from all landed requests in one batch; return the log."""
    inputs = Inputs.of(spark, data)
    arrival_log = inputs.new_warehouse().table(TRUCK_ARRIVAL)
    arrivals = materialize(inputs.arrivals.withColumnRenamed("event_id", "_event_id"))
    arrival_log.append_numbered(arrivals, ["_event_id"])
    return arrival_log.read()


def scan_station_inserts(spark: SparkSession, data: Data) -> DataFrame:
    """Stream the station logs and return the rows that the feed treats as inserts."""
    inputs = Inputs.of(spark, data)
    warehouse = inputs.new_warehouse()
    start_station_inserts(inputs.stream(STATION_LOGS), warehouse).awaitTermination()
    return warehouse.read(STATION_LOGS)


def join_station_logs(spark: SparkSession, data: Data) -> DataFrame:
    """Look up the order and picking of every station row."""
    inputs = Inputs.of(spark, data)
    return names.resolve_orders(inputs.station_rows, inputs.orders).drop("partner_id")


def build_notify_payloads(spark: SparkSession, data: Data) -> DataFrame:
    """Build the notification payload for each resolved station row."""
    inputs = Inputs.of(spark, data)
    routed = stations.route_station_rows(inputs.station_rows, inputs.orders)
    return routed.filter("outcome = 'notify'").select("event_id", "payload")


def log_unmatched_orders(spark: SparkSession, data: Data) -> DataFrame:
    """Log only the station rows with no matching order or picking; return the error log."""
    inputs = Inputs.of(spark, data)
    warehouse = inputs.new_warehouse()
    routed = stations.route_station_rows(inputs.station_rows, inputs.orders)
    stations.log_errors(warehouse, routed, inputs.run_time)
    return warehouse.read(WEBHOOK_ERROR_LOG)


def log_delivery_failures(spark: SparkSession, data: Data) -> DataFrame:
    """Log only the failed deliveries to a flaky endpoint; return the error log."""
    inputs = Inputs.of(spark, data)
    warehouse = inputs.new_warehouse()
    routed = stations.route_station_rows(inputs.station_rows, inputs.orders)
    stations.enqueue(warehouse, routed)
    stations.drain_and_log(warehouse, FLAKY_ENDPOINT, inputs.run_time)
    return warehouse.read(WEBHOOK_ERROR_LOG)


def _fields_of_type(
    spark: SparkSession, data: Data, field_type: FieldType, *columns: str
) -> DataFrame:
    return profiling.unpivot_decoded_fields(
        Inputs.of(spark, data).extracts, MODELS, field_type, columns
    )


def _union_endpoints(
    arrivals: DataFrame, notices: DataFrame, *columns: str
) -> DataFrame:
    labelled_arrivals = arrivals.selectExpr("'arrival' AS endpoint", *columns)
    return labelled_arrivals.union(notices.selectExpr("'notice'", *columns))
