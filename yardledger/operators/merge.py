"""Keyed upserts implemented as a single full outer join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from yardledger.operators.ranking import with_row_number


def match_keys(
    target: DataFrame, source: DataFrame, key: str = "source_id"
) -> DataFrame:
    """Full outer join two tables on a key that is unique in each.

    The result has the key, the full rows as the structs ``old`` and ``new``, and ``action``:
    ``insert`` (source only), ``update`` (both) or ``keep`` (target only).
    """
    old = target.selectExpr(key, "struct(*) AS old")
    new = source.selectExpr(key, "struct(*) AS new")
    action = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'keep' ELSE 'update' END"
    return old.join(new, key, "full").withColumn("action", expr(action))


def changed_columns(columns: Sequence[str]) -> Column:
    """List the ``columns`` that differ in a :func:`match_keys` row, comma-separated, in order."""
    diff_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in columns
    )
    return expr(f"concat_ws(',', {diff_exprs})")


def upsert(target: DataFrame, source: DataFrame, key: str = "source_id") -> DataFrame:
    """Return ``target`` with ``source`` merged in, along with each row's ``action``.

    Matched rows are overwritten even by equal or older values, and nothing is deleted. A NULL in
    the source leaves the target value unchanged.
    """
    merged_cols = [
        f"coalesce(new.{name}, old.{name}) AS {name}" for name in target.columns
    ]
    return match_keys(target, source, key).selectExpr(*merged_cols, "action")


def generate_surrogate_ids(
    target: DataFrame, source: DataFrame, key: str = "source_id"
) -> DataFrame:
    """Assign the next sequential ``id`` to each key not in ``target``, in ascending key order."""
    max_id = target.selectExpr("coalesce(max(id), 0)").first()[0]
    new_keys = source.select(key).distinct().join(target, key, "left_anti")
    return with_row_number(new_keys, [key], "id", after=max_id)
