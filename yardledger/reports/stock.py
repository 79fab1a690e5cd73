"""Reports on stock levels, valuation and demand coverage."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from yardledger.functions.amounts import rounded_sum
from yardledger.operators.components import with_group_id
from yardledger.operators.hierarchy import find_ancestors
from yardledger.operators.joins import lookup_join
from yardledger.operators.merge import match_keys
from yardledger.operators.running import prior_sum, with_prior_aggregates
from yardledger.reports.sales import (
    filter_confirmed_orders,
    get_demand_lines,
    filter_quotations,
)
from yardledger.runtime import materialize


def compute_availability(
    stock: DataFrame, orders: DataFrame, lines: DataFrame, as_of: date
) -> DataFrame:
    """Compute available stock and days of cover per product, using 28-day demand before ``as_of``."""
    recent_orders = filter_confirmed_orders(orders).filter(
        f"date_order >= TIMESTAMP_NTZ '{as_of - timedelta(days=28)}'"
        f" AND date_order < TIMESTAMP_NTZ '{as_of}'"
    )
    demand = (
        get_demand_lines(recent_orders, lines)
        .groupBy("product_id")
        .agg(expr("sum(qty) AS demand"))
    )
    stock_levels = (
        stock.filter("product_id != 0")
        .groupBy("product_id")
        .agg(
            expr("sum(quantity) AS on_hand"),
            expr("sum(reserved_quantity) AS reserved"),
            expr("sum(quantity) - sum(reserved_quantity) AS available"),
            expr("count(DISTINCT location_id) AS location_count"),
        )
    )
    return stock_levels.join(demand, "product_id", "left").selectExpr(
        *stock_levels.columns,
        "coalesce(demand, 0D) AS demand_28d",
        "28 * greatest(available, 0D) / demand AS cover_days",
    )


def compute_valuation(costed_quants: DataFrame) -> DataFrame:
    """Compute total and reserved stock value per location, using each quant's unit ``cost``."""
    return costed_quants.groupBy("location_id").agg(
        expr("count(*) AS quant_count"),
        expr("count_if(cost = 0) AS uncosted_quants"),
        rounded_sum("quantity").alias("quantity"),
        rounded_sum("quantity * cost").alias("stock_value"),
        rounded_sum("reserved_quantity * cost").alias("reserved_value"),
    )


def compute_movements(stock: DataFrame, batch: DataFrame) -> DataFrame:
    """Compare stored and incoming quantities per product and location.

    *Phantom* quants are stored rows missing from the batch. They remain because the merge never deletes.
    """
    columns = ["source_id", "product_id", "location_id", "quantity"]
    quant_versions = match_keys(
        stock.select(*columns), batch.select(*columns)
    ).selectExpr(
        "action = 'keep' AS is_phantom",
        "stack(2, true, old, false, new) AS (is_old, quant)",
    )
    old_qty_expr = "sum(if(is_old, quantity, 0D))"
    new_qty_expr = "sum(if(is_old, 0D, quantity))"
    return (
        quant_versions.filter("quant IS NOT NULL")
        .select("is_phantom", "is_old", "quant.*")
        .groupBy("product_id", "location_id")
        .agg(
            expr(f"{old_qty_expr} AS old_quantity"),
            expr(f"{new_qty_expr} AS new_quantity"),
            expr(f"{new_qty_expr} - {old_qty_expr} AS delta"),
            expr("count_if(is_phantom) AS phantom_quants"),
            expr("sum(if(is_phantom, quantity, 0D)) AS phantom_quantity"),
        )
    )


def allocate_to_quotations(
    stock: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Allocate each product's available stock to its quotation lines, oldest order first (FIFO)."""
    demand = get_demand_lines(filter_quotations(orders), lines).select(
        "source_id", "order_id", "product_id", "qty", "date_order"
    )
    order_by = ["date_order", "source_id"]
    running_demand = with_prior_aggregates(
        demand, ["product_id"], order_by, qty_ahead=prior_sum("qty")
    )
    available_stock = stock.groupBy("product_id").agg(
        expr("sum(quantity - reserved_quantity) AS free")
    )
    return lookup_join(running_demand, available_stock, "product_id").selectExpr(
        "source_id",
        "order_id",
        "product_id",
        "qty",
        "qty_ahead",
        "least(qty, greatest(free - qty_ahead, 0D)) AS allocated",
    )


def location_rollup(locations: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute each location's depth in the hierarchy and its total stock, including descendants."""
    paths = find_ancestors(
        locations.selectExpr("source_id", "if(has_location_id, parent_id, NULL)")
    )
    stock_per_location = stock.groupBy(expr("location_id AS node")).agg(
        expr("count(*) AS quants"), expr("sum(quantity) AS quantity")
    )
    subtree_totals = (
        paths.join(stock_per_location, "node", "left")
        .groupBy(expr("ancestor AS location_id"))
        .agg(
            expr("count(*) AS subtree_locations"),
            expr("coalesce(sum(quants), 0) AS quant_count"),
            expr("coalesce(sum(quantity), 0D) AS quantity"),
        )
    )
    depths = paths.groupBy(expr("node AS location_id")).agg(
        expr("max(distance) AS depth")
    )
    return depths.join(subtree_totals, "location_id")


def identity_groups(product_codes: DataFrame) -> DataFrame:
    """Find connected components of two or more products linked by shared codes.

    Accepts any DataFrame with ``product_id`` and ``product_code`` columns.
    """
    valid_codes = product_codes.filter("product_id != 0 AND product_code != ''")
    edges = materialize(valid_codes.select("product_id", "product_code").distinct())
    products = (
        with_group_id(edges, "product_id", "product_code")
        .groupBy("product_id", "group_id")
        .agg(expr("count(*) AS code_count"))
    )
    group_sizes = products.groupBy("group_id").agg(expr("count(*) AS group_size"))
    linked_products = lookup_join(
        products, group_sizes.filter("group_size > 1"), "group_id", "inner"
    )
    return linked_products.select("product_id", "group_id", "group_size", "code_count")
