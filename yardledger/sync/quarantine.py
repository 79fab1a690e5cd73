"""Quarantine tables that keep rejected rows with their raw text so they can be repaired."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from yardledger.models import Model
from yardledger.schemas import TableSpec
from yardledger.sync.extracts import Extracts


def get_quarantine_table(base_name: str) -> TableSpec:
    """Return the quarantine table spec for a table or job."""
    return TableSpec(
        f"{base_name}_quarantine",
        """source_table string, seq bigint, source_id bigint, reason string, field string,
        raw string""",
        key=("source_table", "seq"),
    )


def get_sync_quarantine_table(model: Model) -> TableSpec:
    """Return the spec of a model's sync quarantine table, which retains rows from every run."""
    spec = get_quarantine_table(model.table.name)
    return replace(
        spec, ddl=f"{spec.ddl}, run_time timestamp_ntz", key=(*spec.key, "run_time")
    )


def get_rejected_rows(decoded_df: DataFrame, source_table: Column) -> DataFrame:
    """Return unreadable and invalid rows with their rejection reason and offending JSON key."""
    rejected_df = decoded_df.filter("fault IS NOT NULL").withColumn(
        "source_table", source_table
    )
    return rejected_df.selectExpr(
        "source_table",
        "seq",
        "source_id",
        "fault AS reason",
        "coalesce(bad_field, long_field) AS field",
        "raw",
    )


def get_all_rejected_rows(extracts: Extracts, models: Sequence[Model]) -> DataFrame:
    """Union the rejected rows of several extracts, labelling each row with its extract name."""
    dfs = (
        get_rejected_rows(extracts.decoded(model), lit(model.extract))
        for model in models
    )
    return reduce(DataFrame.unionByName, dfs)
