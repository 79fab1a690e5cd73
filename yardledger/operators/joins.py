"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` that has few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise
    splits the skewed partitions of ``df``. Splitting requires that both sides come directly from a
    shuffle and that nothing downstream relies on the join's partitioning, so aggregating by the
    same key before or after the join would prevent it. Joining on ``greatest(key, key)`` forces
    dedicated shuffles for the join.

    The result has the columns of ``df``, followed by the lookup's non-key columns.
    """
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    equality_op = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"greatest({key}, {key}) {equality_op} greatest({alias}, {alias})"
        for key, alias in aliases.items()
    )
    joined = df.join(lookup.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def grid_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], block_rows: int = 500
) -> DataFrame:
    """Inner join two DataFrames, salting keys that are skewed on both sides across many tasks.

    Such a key can produce many matches from few input bytes, so AQE does not detect the skew.
    Its rows on each side are split into blocks, and each pair of blocks gets its own join key.
    Both inputs are read twice.
    """
    tagged_keys = left.selectExpr(*on, "true AS _is_left").union(
        right.selectExpr(*on, "false")
    )
    grid_sizes = tagged_keys.groupBy(*on).agg(
        expr(f"ceil(count_if(_is_left) / {block_rows}) AS _rows"),
        expr(f"ceil(count_if(NOT _is_left) / {block_rows}) AS _columns"),
    )
    skewed_keys = grid_sizes.filter("_rows * _columns > 1")
    join_cols = [*on, "_row", "_column"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = lookup_join(df, skewed_keys, on).selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), coalesce({salt_col}s, 1)) AS {salt_col}",
            f"explode(sequence(0, coalesce({replica_col}s, 1) - 1)) AS {replica_col}",
        )
        return salted.repartition(num_partitions, *join_cols)

    joined = add_salt(left, "_row", "_column").join(
        add_salt(right, "_column", "_row"), join_cols
    )
    return joined.drop("_row", "_column")
