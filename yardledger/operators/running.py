"""Running aggregates over ordered groups of any size.

A standard window processes each group in a single task. This module range-partitions the rows into
evenly sized slices instead, so a skewed group is distributed across multiple tasks. Each slice
evaluates the window locally and merges in one row of aggregates from the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from yardledger.runtime import materialize


@dataclass(frozen=True)
class PriorAggregate:
    """An associative aggregate of a SQL expression over the preceding rows of a group."""

    expression: str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[str, str], Column]


def prior_sum(expression: str) -> PriorAggregate:
    """Build a sum over the preceding rows; 0 for a group's first row."""
    return PriorAggregate(
        expression, F.sum, lambda a, b: expr(f"coalesce({a}, 0) + coalesce({b}, 0)")
    )


def prior_max(expression: str) -> PriorAggregate:
    """Build a maximum over the preceding rows; acts as a lag on a struct led by the sort key."""
    return PriorAggregate(expression, F.max, greatest)


def prior_min(expression: str) -> PriorAggregate:
    """Build a minimum over the preceding rows; NULL for a group's first row."""
    return PriorAggregate(expression, F.min, least)


def with_slice_id(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition and add ``_slice``, for reuse across :func:`with_prior_aggregates` calls."""
    return df.repartitionByRange(*group_by, *order_by).withColumn(
        "_slice", spark_partition_id()
    )


def with_prior_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    **aggs: PriorAggregate,
) -> DataFrame:
    """Add one column per keyword argument, aggregating the preceding rows of the same group.

    An empty ``group_by`` treats the whole table as one group. Rows that tie on ``order_by`` share a
    slice, so the sort key should be unique within a group. Range partitioning scans ``df`` twice,
    so materialize an input that is expensive to compute.
    """
    partitioned = (
        df if "_slice" in df.columns else with_slice_id(df, group_by, order_by)
    )
    sliced = materialize(partitioned.withColumn("_whole", lit(0)))
    group_cols = list(group_by) or ["_whole"]

    if (num_slices := sliced.rdd.getNumPartitions()) > 1:
        # At most one group carries over into each slice, which bounds the broadcast size.
        carryover = broadcast(_aggregate_prior_slices(sliced, group_cols, aggs))
        join_condition = expr(
            f"_slice = _into AND struct({', '.join(group_cols)}) = _group"
        )
        sliced = sliced.repartitionById(num_slices, "_slice").join(
            carryover, join_condition, "left"
        )
    else:
        sliced = sliced.selectExpr("*", *[f"NULL AS _earlier_{name}" for name in aggs])

    slice_window = _preceding_rows_window(["_slice", *group_cols], order_by)
    local_aggs = {
        name: agg.aggregate(expr(agg.expression)).over(slice_window)
        for name, agg in aggs.items()
    }
    merged_aggs = [
        agg.merge(name, f"_earlier_{name}").alias(name) for name, agg in aggs.items()
    ]
    return sliced.withColumns(local_aggs).select(*df.columns, *merged_aggs)


def _aggregate_prior_slices(
    sliced: DataFrame, group_cols: list[str], aggs: dict[str, PriorAggregate]
) -> DataFrame:
    """For each slice that starts mid-group, aggregate that group over the preceding slices."""
    keyed = sliced.withColumn("_group", struct(*group_cols))
    first_groups = (
        keyed.groupBy("_slice").agg(F.min("_group").alias("_group")).drop("_slice")
    )
    partial_aggs = (
        keyed.join(broadcast(first_groups), "_group", "left_semi")
        .groupBy("_group", col("_slice").alias("_into"))
        .agg(
            *[
                agg.aggregate(expr(agg.expression)).alias(name)
                for name, agg in aggs.items()
            ]
        )
    )
    window = _preceding_rows_window(["_group"], ["_into"])
    return (
        partial_aggs.select(
            "_group",
            "_into",
            count("*").over(window).alias("_earlier_slices"),
            *[
                agg.aggregate(name).over(window).alias(f"_earlier_{name}")
                for name, agg in aggs.items()
            ],
        )
        .filter("_earlier_slices > 0")
        .drop("_earlier_slices")
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
