"""Top-N rows per group and consecutive row numbering across a whole table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, monotonically_increasing_id, row_number

from yardledger.runtime import materialize

# Number of low bits in which monotonically_increasing_id stores the row offset within a partition.
_ROW_OFFSET_BITS = 33


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Keep the first ``n`` rows of each group and add their 1-based ``position``.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles at most
    ``n`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {n}")


def latest_per_key(
    df: DataFrame, key: Sequence[str] = ("source_id",), sequence_col: str = "seq"
) -> DataFrame:
    """Keep the row with the highest ``sequence_col`` for each key. NULL counts as the oldest."""
    return top_n_per_group(df, key, [desc(sequence_col)], 1).drop("position")


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, starting at ``after + 1`` in the given order.

    Each task numbers one sorted range partition, offset by the sizes of the preceding partitions.
    The partitions are materialized first so that task retries cannot change the numbering. Sampling
    range bounds reads ``df`` twice. If ``order_by`` is empty, the existing partitioning is used.
    """
    partitioned = (
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        if order_by
        else df
    )
    indexed = materialize(
        partitioned.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = f"shiftright({output_col}, {_ROW_OFFSET_BITS})"
    preceding_partitions = range(indexed.rdd.getNumPartitions() - 1)
    sizes = (
        dict(indexed.groupBy(expr(partition_id)).count().collect())
        if preceding_partitions
        else {}
    )
    offsets = accumulate(
        (sizes.get(index, 0) for index in preceding_partitions), initial=after + 1
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[CAST({partition_id} AS int)]"
    return indexed.withColumn(
        output_col, expr(f"{offset_expr} + {output_col} % {1 << _ROW_OFFSET_BITS}")
    )
