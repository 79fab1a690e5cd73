"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from yardledger.operators.joins import lookup_join
from yardledger.operators.running import prior_sum, with_prior_aggregates


def exact_medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return ``row_count`` and ``median`` per group, averaging the middle two for even counts.

    Spark's built-in median holds a group's distinct values in one task's memory. This computes
    cumulative value counts across tasks instead, and keeps the one or two middle values.
    """
    value_counts = df.groupBy(group_col, value_col).agg(expr("count(*) AS _rows"))
    ranked = with_prior_aggregates(
        value_counts, [group_col], [value_col], _below=prior_sum("_rows")
    )
    group_sizes = df.groupBy(group_col).agg(expr("count(*) AS row_count"))
    return (
        lookup_join(ranked, group_sizes, group_col, "inner")
        .filter("row_count BETWEEN 2 * _below AND 2 * (_below + _rows)")
        .groupBy(group_col, "row_count")
        .agg(expr(f"avg({value_col}) AS median"))
    )
