"""Read-only data quality checks and merge previews for ERP extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, substring_index, when

from yardledger.functions.amounts import rounded_sum
from yardledger.models import LOCATIONS, ORDER_LINES, ORDERS, PRODUCTS, QUANTS, Model
from yardledger.operators.constraints import count_violations
from yardledger.operators.joins import lookup_join
from yardledger.operators.merge import changed_columns, match_keys
from yardledger.sync.extracts import NON_CANCELLED_ORDER_FILTER, Extracts
from yardledger.sync.records import filter_readable_records


def constraint_report(extracts: Extracts, model: Model) -> DataFrame:
    """Count the fetched records that violate each of the table's constraints, before cleaning."""
    fetched = extracts.marked(model).filter("fetched")
    return count_violations(
        fetched, model.table.key, "bad_field IS NOT NULL", "long_field IS NOT NULL"
    )


def find_dangling_ids(extracts: Extracts, pickings: DataFrame) -> DataFrame:
    """Find foreign keys in current records that are missing from their target, per relation."""

    def select_foreign_keys(model: Model, foreign_key_expr: str) -> DataFrame:
        return extracts.current(model).selectExpr("source_id", foreign_key_expr)

    def select_target_ids(target: str, model: Model) -> DataFrame:
        records = filter_readable_records(extracts.decoded(model.only()))
        return records.selectExpr(f"'{target}'", "source_id")

    order_refs = select_foreign_keys(
        ORDERS, "explode(array_distinct(picking_ids)) AS missing_id"
    )
    line_refs = select_foreign_keys(
        ORDER_LINES, "stack(2, 'line_order', order_id, 'line_product', product_id)"
    )
    quant_refs = select_foreign_keys(
        QUANTS, "stack(2, 'quant_product', product_id, 'quant_location', location_id)"
    )
    referenced_ids = (
        order_refs.selectExpr("source_id", "'order_picking' AS relation", "missing_id")
        .union(line_refs)
        .union(quant_refs)
        .filter("missing_id != 0")
        .groupBy("relation", "missing_id")
        .agg(
            expr("count(*) AS referrer_count"), expr("min(source_id) AS first_referrer")
        )
        .withColumn("target", substring_index("relation", "_", -1))
    )
    target_ids = (
        pickings.selectExpr("'picking' AS target", "id AS missing_id")
        .union(select_target_ids("order", ORDERS))
        .union(select_target_ids("product", PRODUCTS))
        .union(select_target_ids("location", LOCATIONS))
        .distinct()
    )
    return lookup_join(
        referenced_ids, target_ids, ["target", "missing_id"], "left_anti"
    ).drop("target")


def find_stale_overwrites(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Find keys where the merge keeps the last-ingested record although a newer version exists."""
    columns = ["source_id", "source_write_date"]
    versions = candidates.selectExpr(*columns, "seq")
    return (
        versions.union(existing.selectExpr(*columns, "NULL"))
        .groupBy("source_id")
        .agg(
            expr("max(seq) AS winner_seq"),
            expr("max_by(source_write_date, seq) AS winner_write_date"),
            expr("max(source_write_date) AS newest_write_date"),
        )
        .filter("winner_write_date != '' AND winner_write_date < newest_write_date")
    )


def find_stale_orders(
    extracts: Extracts, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Find stored orders that are ``cancelled`` in the ERP or missing from it (``vanished``)."""
    erp_orders = (
        filter_readable_records(extracts.decoded(ORDERS.only("state")))
        .groupBy("source_id")
        .agg(expr(f"max_by({NON_CANCELLED_ORDER_FILTER}, seq) AS is_live"))
    )
    line_counts = lines.groupBy(expr("order_id AS source_id")).count()
    return (
        orders.join(erp_orders, "source_id", "left")
        .filter(f"is_live IS NULL OR (NOT is_live AND {NON_CANCELLED_ORDER_FILTER})")
        .join(line_counts, "source_id", "left")
        .selectExpr(
            "source_id",
            "if(is_live IS NULL, 'vanished', 'cancelled') AS reason",
            "name",
            "state AS stored_state",
            "amount_total",
            "synced_at",
            "coalesce(count, 0) AS line_count",
        )
    )


def preview_merge(existing: DataFrame, batch_df: DataFrame, model: Model) -> DataFrame:
    """Return the merge ``action`` for each key and, for updates, the columns that would change."""
    columns = model.synced_columns
    matched = match_keys(existing.selectExpr(*columns), batch_df.selectExpr(*columns))
    changes = when(col("action") == "update", changed_columns(columns))
    return matched.select("source_id", "action", changes.alias("changed_columns"))


def cost_restatement(stored_lines: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the old and new value, per product, of stored lines whose cost the batch changes.

    Both values use the stored quantities to isolate the effect of the cost change.
    """
    incoming = batch_df.selectExpr(
        "source_id", "product_id AS new_product_id", "cost AS new_cost"
    )
    return (
        stored_lines.join(incoming, "source_id")
        .filter("product_id = new_product_id AND cost != new_cost")
        .groupBy("product_id")
        .agg(
            expr("count(*) AS line_count"),
            expr("max(new_cost) AS new_cost"),
            rounded_sum("qty * cost").alias("old_value"),
            rounded_sum("qty * new_cost").alias("new_value"),
        )
    )


def cost_coverage(lines: DataFrame, unit_costs: DataFrame) -> DataFrame:
    """Return the unit cost and status (priced, unpriced or missing) per product in ``lines``."""
    line_counts = (
        lines.filter("product_id != 0")
        .groupBy("product_id")
        .agg(expr("count(DISTINCT source_id) AS line_count"))
    )
    return line_counts.join(unit_costs, "product_id", "left").selectExpr(
        "product_id",
        "coalesce(cost, 0D) AS cost",
        """CASE WHEN cost IS NULL THEN 'missing' WHEN cost = 0 THEN 'unpriced' ELSE 'priced' END
           AS cost_status""",
        "line_count",
    )
