"""Tables published for downstream consumers before or after a sync."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from yardledger.functions.times import to_utc, timestamp_literal, month_of
from yardledger.models import ORDERS
from yardledger.operators.joins import lookup_join
from yardledger.operators.merge import changed_columns, match_keys
from yardledger.schemas import SALE_ORDER, SALE_ORDER_LINE, TableSpec
from yardledger.sinks.warehouse import Warehouse

ORDER_CHANGES = TableSpec(
    "order_changes",
    """source_id bigint, change_type string, old_state string, new_state string,
    old_picking_id bigint, new_picking_id bigint, old_amount_total double,
    new_amount_total double, run_time timestamp_ntz""",
    key=("source_id", "run_time"),
)

ORDER_LINE_FACTS = TableSpec(
    "order_line_facts",
    """source_id bigint, order_id bigint, order_month string, date_order timestamp_ntz,
    state string, partner_id bigint, partner_name string, product_id bigint, product_code string,
    qty double, price_subtotal double, line_cost double""",
    key=("source_id",),
)


def export_order_changes(
    warehouse: Warehouse, batch_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Write the order inserts and updates in ``batch_df`` to the change feed before it is merged.

    A sync updates the timestamp of every fetched order, so a new modification time alone does not
    count as a change. Returns this run's changes; those from other runs remain in the table.
    """
    compare_cols = [
        name for name in ORDERS.synced_columns if name != "source_write_date"
    ]
    matched = match_keys(
        warehouse.read(SALE_ORDER).select(*compare_cols), batch_df.select(*compare_cols)
    )
    changes = matched.filter("new IS NOT NULL").filter(
        changed_columns(compare_cols) != ""
    )
    old_new_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for name in ("state", "picking_id", "amount_total")
        for side in ("old", "new")
    ]
    change_records = changes.selectExpr(
        "source_id", "action AS change_type", *old_new_exprs
    )
    changes_table = warehouse.table(ORDER_CHANGES)
    staged = changes_table.stage(
        change_records.withColumn("run_time", timestamp_literal(run_time))
    )
    changes_table.commit_part(staged, to_utc(run_time).isoformat())
    return staged.rows


def publish_line_facts(warehouse: Warehouse) -> DataFrame:
    """Overwrite the fact table of lines joined to order headers, partitioned by order month."""
    headers = warehouse.read(SALE_ORDER).selectExpr(
        "source_id AS order_id", "date_order", "state", "partner_id", "partner_name"
    )
    facts = lookup_join(
        warehouse.read(SALE_ORDER_LINE), headers, "order_id"
    ).withColumns(
        {
            "order_month": coalesce(month_of("date_order"), lit("unknown")),
            "line_cost": expr("qty * cost"),
        }
    )
    # Rebalance to avoid small files while still splitting large months across tasks.
    rebalanced = facts.hint("rebalance", "order_month")
    return warehouse.table(ORDER_LINE_FACTS).replace(
        rebalanced, partition_by=["order_month"]
    )
