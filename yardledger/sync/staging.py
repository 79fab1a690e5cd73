"""Jobs that prepare an extract for downstream consumers without merging it into a target table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from yardledger.models import ORDER_LINES, Model
from yardledger.runtime import run_concurrently, materialize
from yardledger.schemas import TableSpec
from yardledger.sinks.warehouse import Warehouse
from yardledger.sync.extracts import Extracts
from yardledger.sync.quarantine import get_quarantine_table, get_rejected_rows
from yardledger.sync.records import (
    filter_readable_records,
    filter_valid_records,
    drop_raw_text_from_valid_records,
)


def normalize(extracts: Extracts, warehouse: Warehouse, model: Model) -> DataFrame:
    """Return valid records, flattened and typed, with their ``seq``; quarantine the other rows."""
    decoded_df = materialize(drop_raw_text_from_valid_records(extracts.decoded(model)))
    rejected_df = get_rejected_rows(decoded_df, lit(model.extract))
    warehouse.table(get_quarantine_table(model.extract)).replace(rejected_df)
    valid_df = filter_valid_records(decoded_df)
    if model is ORDER_LINES:
        valid_df = extracts.with_unit_cost(valid_df)
    return valid_df.selectExpr("seq", *model.synced_columns)


def get_compacted_table(model: Model) -> TableSpec:
    """Return the spec of the table that :func:`compact` writes, which is itself a valid extract."""
    ddl = "source_id bigint, seq bigint, raw string, record_count bigint, text_count bigint"
    return TableSpec(f"{model.extract}_compacted", ddl, key=("source_id",))


def compact(extracts: Extracts, warehouse: Warehouse, model: Model) -> DataFrame:
    """Write each id's last ingested raw text, valid or not, with record and distinct text counts.

    Unreadable rows are quarantined, and the source extract is left unchanged.
    """
    spec = get_compacted_table(model)
    decoded_df = materialize(extracts.decoded(model.only()))
    versions_df = (
        filter_readable_records(decoded_df)
        .groupBy("source_id", "raw")
        .agg(expr("max(seq) AS last_seq"), expr("count(*) AS copies"))
    )
    latest_df = versions_df.groupBy("source_id").agg(
        expr("max(last_seq) AS seq"),
        expr("max_by(raw, last_seq) AS raw"),
        expr("sum(copies) AS record_count"),
        expr("count(*) AS text_count"),
    )
    unreadable_df = get_rejected_rows(decoded_df, lit(model.extract))
    compacted_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(spec).replace(latest_df),
        lambda: warehouse.table(get_quarantine_table(spec.name)).replace(unreadable_df),
    )
    return compacted_df
