"""Resolve order names, which are entered manually and are not unique in the ERP.

Names are matched exactly. If several orders match, the one with the lowest ``source_id`` is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from yardledger.operators.joins import lookup_join
from yardledger.operators.typos import find_one_edit_matches
from yardledger.runtime import materialize


def build_order_lookup(orders: DataFrame) -> DataFrame:
    """Map each name (``order_id``) to ``order_source_id``, ``picking_id`` and ``partner_id``."""
    return orders.groupBy(expr("name AS order_id")).agg(
        expr("min(source_id) AS order_source_id"),
        expr("min_by(picking_id, source_id) AS picking_id"),
        expr("min_by(partner_id, source_id) AS partner_id"),
    )


def resolve_orders(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join events to :func:`build_order_lookup`. Unmatched names get NULL lookup columns."""
    return lookup_join(events, build_order_lookup(orders), "order_id")


def unmatched_events(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return events whose order name is NULL or matches no order."""
    names = orders.selectExpr("name AS order_id").distinct()
    return lookup_join(events, names, "order_id", "left_anti")


def unmatched_with_counts(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return unmatched events with ``name_events``, the event count per order name."""
    unmatched = materialize(unmatched_events(events, orders))
    counts = unmatched.groupBy("order_id").agg(expr("count(*) AS name_events"))
    return lookup_join(unmatched, counts, "order_id", "inner", match_nulls=True)


def ambiguous_names(orders: DataFrame, station_logs: DataFrame) -> DataFrame:
    """Return each duplicate order name with its resolved order and affected station row count."""
    duplicate_names = (
        orders.groupBy("name")
        .agg(
            expr("count(*) AS order_count"),
            expr("count(DISTINCT nullif(picking_id, 0)) AS picking_count"),
            expr("min(source_id) AS chosen_source_id"),
            expr("min_by(picking_id, source_id) AS chosen_picking_id"),
        )
        .filter("order_count > 1")
    )
    row_counts = _count_rows_by_name(station_logs).withColumnRenamed("order_id", "name")
    return duplicate_names.join(row_counts, "name", "left").fillna({"station_rows": 0})


def resolve_orders_normalized(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Resolve order names ignoring case and trailing spaces.

    ``differs`` flags rows where an exact match gives a different result.
    """
    normalized_orders = orders.withColumn("name", expr("lower(rtrim(name))"))
    normalized_lookup = build_order_lookup(normalized_orders).selectExpr(
        "order_id AS loose_name", "order_source_id AS source_id", "picking_id"
    )
    exact_results = resolve_orders(events, orders).selectExpr(
        "event_id",
        "order_id",
        "order_source_id",
        "lower(rtrim(order_id)) AS loose_name",
    )
    return lookup_join(exact_results, normalized_lookup, "loose_name").selectExpr(
        "event_id",
        "order_id",
        "source_id",
        "picking_id",
        "source_id IS DISTINCT FROM order_source_id AS differs",
    )


def suggest_names(station_logs: DataFrame, orders: DataFrame) -> DataFrame:
    """Count order names one edit from each unmatched name, and suggest the match if unique."""
    unmatched = materialize(
        unmatched_events(
            _count_rows_by_name(station_logs.filter("order_id != ''")), orders
        )
    )
    known_names = orders.filter("name != ''").select("name").distinct()
    matches = find_one_edit_matches(unmatched.select("order_id"), known_names)
    return unmatched.join(matches, expr("order_id = typo"), "left").selectExpr(
        "order_id",
        "station_rows",
        "coalesce(match_count, 0) AS candidate_count",
        "if(match_count = 1, first_match, NULL) AS suggested_name",
    )


def _count_rows_by_name(station_logs: DataFrame) -> DataFrame:
    return station_logs.groupBy("order_id").agg(expr("count(*) AS station_rows"))
