"""Queries that audit extracts and stored tables for data quality issues that affect a sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardledger.models import MODELS, ORDER_LINES, ORDERS
from yardledger.plans.inputs import Data, Inputs, union_over_synced_tables
from yardledger.reports import sales
from yardledger.runtime import materialize
from yardledger.schemas import PICKINGS
from yardledger.sync import audits, profiling
from yardledger.sync.extracts import add_position_by_id
from yardledger.sync.quarantine import get_all_rejected_rows, get_quarantine_table
from yardledger.sync.records import filter_valid_records


def limit_scan(spark: SparkSession, data: Data) -> DataFrame:
    """Fetch active orders in key order, once with a limit of 100 and once with 0 (unlimited)."""
    fetched = Inputs.of(spark, data).extracts.candidates(ORDERS)
    orders = materialize(fetched.select("seq", "source_id", "name", "state"))
    limited, unlimited = (
        add_position_by_id(orders, limit).selectExpr(
            f"{limit} AS row_limit", "seq", "position", "source_id", "name", "state"
        )
        for limit in (100, 0)
    )
    return limited.unionByName(unlimited)


def sample_per_model(spark: SparkSession, data: Data) -> DataFrame:
    """Sample two complete records from each ERP model."""
    return profiling.sample_records(Inputs.of(spark, data).extracts, MODELS)


def profile_model_fields(spark: SparkSession, data: Data) -> DataFrame:
    """Profile the fields in each ERP model's records by JSON type."""
    return profiling.profile_fields(Inputs.of(spark, data).extracts, MODELS)


def quarantine_faulty_records(spark: SparkSession, data: Data) -> DataFrame:
    """Write all rejected extract rows to one quarantine table, with their rejection reasons."""
    inputs = Inputs.of(spark, data)
    rejected = get_all_rejected_rows(inputs.extracts, MODELS)
    return (
        inputs.new_warehouse().table(get_quarantine_table("extracts")).replace(rejected)
    )


def check_constraints(spark: SparkSession, data: Data) -> DataFrame:
    """Count the fetched records that violate each table's null, length and key constraints."""
    extracts = Inputs.of(spark, data).extracts
    return union_over_synced_tables(
        lambda model: audits.constraint_report(extracts, model)
    )


def audit_references(spark: SparkSession, data: Data) -> DataFrame:
    """Find dangling foreign keys between ERP models."""
    inputs = Inputs.of(spark, data)
    return audits.find_dangling_ids(inputs.extracts, inputs.table(PICKINGS))


def product_cost_lookup(spark: SparkSession, data: Data) -> DataFrame:
    """Return the unit cost of each product on active lines, with the reason for any zero cost."""
    inputs = Inputs.of(spark, data)
    lines = inputs.extracts.candidates(ORDER_LINES)
    return audits.cost_coverage(lines, inputs.extracts.unit_costs())


def preview_line_merge(spark: SparkSession, data: Data) -> DataFrame:
    """Preview each order line's merge action (insert, update or keep) without running a sync."""
    inputs = Inputs.of(spark, data)
    return audits.preview_merge(
        inputs.lines, inputs.extracts.batch(ORDER_LINES), ORDER_LINES
    )


def cost_restatement(spark: SparkSession, data: Data) -> DataFrame:
    """Report by product how much a sync would restate the cost of stored order lines."""
    inputs = Inputs.of(spark, data)
    return audits.cost_restatement(inputs.lines, inputs.extracts.batch(ORDER_LINES))


def stale_overwrites(spark: SparkSession, data: Data) -> DataFrame:
    """Find keys in all synced tables where the merge would keep a stale version of the record."""
    inputs = Inputs.of(spark, data)
    get_candidates = inputs.extracts.candidates
    return union_over_synced_tables(
        lambda m: audits.find_stale_overwrites(get_candidates(m), inputs.table(m.table))
    )


def stale_stored_orders(spark: SparkSession, data: Data) -> DataFrame:
    """Find stored orders that have since been cancelled or deleted in the ERP."""
    inputs = Inputs.of(spark, data)
    return audits.find_stale_orders(inputs.extracts, inputs.orders, inputs.lines)


def reconcile_order_totals(spark: SparkSession, data: Data) -> DataFrame:
    """Find stored orders whose header does not reconcile with their lines."""
    inputs = Inputs.of(spark, data)
    return sales.reconcile_totals(inputs.orders, inputs.lines)


def order_state_history(spark: SparkSession, data: Data) -> DataFrame:
    """Reconstruct each order's state history, which the sync overwrites, as validity intervals."""
    inputs = Inputs.of(spark, data)
    return sales.state_history(
        inputs.orders, filter_valid_records(inputs.extracts.decoded(ORDERS))
    )
