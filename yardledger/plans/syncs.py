"""Queries that run a sync or a related job and return its output."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from yardledger.functions.times import timestamp_literal
from yardledger.models import ORDER_LINES, ORDERS, QUANTS
from yardledger.plans.inputs import Data, Inputs
from yardledger.reports.sales import with_line_count
from yardledger.runtime import create_small_dataframe
from yardledger.schemas import (
    CORE_TABLES,
    INVENTORY_STOCK,
    SALE_ORDER,
    SALE_ORDER_LINE,
    TableSpec,
)
from yardledger.sinks.database import Database
from yardledger.sync import exports, staging
from yardledger.sync.extracts import MATCH_ALL_FILTER
from yardledger.sync.jobs import FULL_RUN_JOBS, JobResult, Sync

_SYNCED_TABLES = (SALE_ORDER, SALE_ORDER_LINE, INVENTORY_STOCK)

_SYNC_REPORT = TableSpec(
    "sync_report",
    """table_name string, unreadable bigint, fetched bigint, faulty bigint, upserted bigint,
    inserted bigint, updated bigint, kept bigint, total_rows bigint""",
)


def sync_orders(spark: SparkSession, data: Data) -> DataFrame:
    """Sync active orders and their lines, and return the order table with line counts."""
    sync = Inputs.of(spark, data).new_sync(SALE_ORDER, SALE_ORDER_LINE)
    sync.run("orders")
    return with_line_count(
        sync.warehouse.read(SALE_ORDER), sync.warehouse.read(SALE_ORDER_LINE)
    )


def sync_order_lines(spark: SparkSession, data: Data) -> DataFrame:
    """Sync the lines of active orders with product codes and current costs, and return the table."""
    sync = Inputs.of(spark, data).new_sync(SALE_ORDER_LINE)
    sync.run("order-lines")
    return sync.warehouse.read(SALE_ORDER_LINE)


def sync_inventory(spark: SparkSession, data: Data) -> DataFrame:
    """Sync the stock at internal locations; return the table."""
    sync = Inputs.of(spark, data).new_sync(INVENTORY_STOCK)
    sync.run("inventory")
    return sync.warehouse.read(INVENTORY_STOCK)


def sync_orders_with_cancellations(spark: SparkSession, data: Data) -> DataFrame:
    """Sync order headers in every state so that cancellations propagate to the table."""
    sync = Inputs.of(spark, data).new_sync(SALE_ORDER)
    replace(sync, filters={ORDERS: MATCH_ALL_FILTER}).run("order-headers")
    return sync.warehouse.read(SALE_ORDER)


def sync_lines_changed_since(spark: SparkSession, data: Data) -> DataFrame:
    """Incrementally sync the lines modified since the last sync, regardless of order state."""
    inputs = Inputs.of(spark, data)
    sync = inputs.new_sync(SALE_ORDER_LINE)
    replace(sync, filters={ORDER_LINES: inputs.changed_since_last_sync}).run(
        "order-lines"
    )
    return sync.warehouse.read(SALE_ORDER_LINE)


def run_syncs(spark: SparkSession, data: Data) -> DataFrame:
    """Run both sync jobs and return the load metrics for each of the three tables."""
    results = _run_sync_jobs(Inputs.of(spark, data).new_sync(*_SYNCED_TABLES))
    reports = [report for result in results for report in result.reports]
    rows = [
        {name: getattr(report, name) for name in _SYNC_REPORT.columns}
        for report in reports
    ]
    return create_small_dataframe(spark, rows, _SYNC_REPORT.ddl)


def run_syncs_strict(spark: SparkSession, data: Data) -> DataFrame:
    """Run both jobs in strict mode, rerun quarantining bad rows, and return table stats per attempt."""
    inputs = Inputs.of(spark, data)
    sync = inputs.new_sync(*_SYNCED_TABLES)
    specs = {spec.name: spec for spec in _SYNCED_TABLES}
    attempts = {
        1: replace(sync, strict=True),
        2: replace(sync, run_time=inputs.rerun_time),
    }
    table_stats = [
        sync.warehouse.read(specs[table_name]).select(
            expr(f"{attempt} AS attempt"),
            expr(f"'{table_name}' AS table_name"),
            expr(f"{result.status_code} AS status_code"),
            expr(f"{bad_row_count}L AS bad_rows"),
            expr("count(*) AS total_rows"),
            count_if(col("synced_at") == timestamp_literal(run.run_time)).alias(
                "stamped_rows"
            ),
        )
        for attempt, run in attempts.items()
        for result in _run_sync_jobs(run)
        for table_name, bad_row_count in result.bad_rows.items()
    ]
    return reduce(DataFrame.unionByName, table_stats)


def resume_first_order_sync(spark: SparkSession, data: Data) -> DataFrame:
    """Interrupt an initial order sync between its two commits, rerun it, and union both tables."""
    inputs = Inputs.of(spark, data)
    sync = inputs.new_sync()
    pending_orders, _uncommitted_lines = sync.prepare("orders")
    pending_orders.commit()
    replace(sync, run_time=inputs.rerun_time).run("orders")
    orders, lines = (
        sync.warehouse.read(spec).withColumn("table_name", lit(spec.name))
        for spec in (SALE_ORDER, SALE_ORDER_LINE)
    )
    combined = orders.unionByName(lines, allowMissingColumns=True)
    return combined.select(
        "table_name", "source_id", "id", "source_write_date", "synced_at"
    )


def ensure_tables(spark: SparkSession, data: Data) -> DataFrame:
    """Create the missing core tables in a warehouse with orders and stock, and summarize all five."""
    warehouse = Inputs.of(spark, data).new_warehouse(SALE_ORDER, INVENTORY_STOCK)
    created = warehouse.ensure(*CORE_TABLES) + warehouse.ensure(*CORE_TABLES)
    tables = {spec.name: warehouse.read(spec) for spec in CORE_TABLES}
    summaries = (
        df.selectExpr(
            f"'{name}' AS table_name",
            f"{name in created} AS created",
            "count(*) AS row_count",
            f"'{','.join(df.columns)}' AS column_names",
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def publish_to_database(
    spark: SparkSession, data: Data, url: str | None = None
) -> DataFrame:
    """Publish the stored stock and then the fetched batch to a database, and read the table back.

    Without a JDBC ``url`` this uses an in-memory database, which is only accessible in local mode.
    """
    inputs = Inputs.of(spark, data)
    database = Database(spark, url) if url else Database.in_memory(spark)
    batch = inputs.extracts.batch(QUANTS).withColumn(
        "synced_at", timestamp_literal(inputs.run_time)
    )
    database.publish(INVENTORY_STOCK, inputs.stock)
    database.publish(INVENTORY_STOCK, batch)
    return database.read(INVENTORY_STOCK)


def normalize_sale_orders(spark: SparkSession, data: Data) -> DataFrame:
    """Flatten all valid order records, regardless of version or state."""
    inputs = Inputs.of(spark, data)
    return staging.normalize(inputs.extracts, inputs.new_warehouse(), ORDERS)


def normalize_sale_order_lines(spark: SparkSession, data: Data) -> DataFrame:
    """Flatten all valid line records and enrich them with product code, name and unit cost."""
    inputs = Inputs.of(spark, data)
    return staging.normalize(inputs.extracts, inputs.new_warehouse(), ORDER_LINES)


def normalize_stock_quants(spark: SparkSession, data: Data) -> DataFrame:
    """Flatten all valid quant records, regardless of location."""
    inputs = Inputs.of(spark, data)
    return staging.normalize(inputs.extracts, inputs.new_warehouse(), QUANTS)


def compact_line_extract(spark: SparkSession, data: Data) -> DataFrame:
    """Compact the line extract, keeping only the latest record for each ID."""
    inputs = Inputs.of(spark, data)
    return staging.compact(inputs.extracts, inputs.new_warehouse(), ORDER_LINES)


def order_change_feed(spark: SparkSession, data: Data) -> DataFrame:
    """Publish the next sync's order inserts and updates with old and new values, excluding no-ops."""
    inputs = Inputs.of(spark, data)
    warehouse = inputs.new_warehouse(SALE_ORDER)
    batch = inputs.extracts.batch(ORDERS)
    return exports.export_order_changes(warehouse, batch, inputs.run_time).drop(
        "run_time"
    )


def export_order_line_facts(spark: SparkSession, data: Data) -> DataFrame:
    """Sync orders and lines, then publish a denormalized fact table partitioned by order month."""
    sync = Inputs.of(spark, data).new_sync(SALE_ORDER, SALE_ORDER_LINE)
    sync.run("orders")
    return exports.publish_line_facts(sync.warehouse)


def _run_sync_jobs(sync: Sync) -> list[JobResult]:
    """Run both jobs, returning bad-row rejections as results and raising on any other failure."""
    results = sync.attempt(*FULL_RUN_JOBS)
    if failures := [result.message for result in results if not result.bad_rows]:
        raise RuntimeError(" ".join(failures))
    return results
