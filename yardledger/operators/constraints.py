"""Checks for not-null, maximum length and unique key constraints, which Parquet doesn't enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from yardledger.schemas import TableSpec


class ConstraintError(ValueError):
    """Raised when rows violate the target table's constraints."""


def count_violations(
    df: DataFrame, key: Sequence[str], null_condition: str, too_long_condition: str
) -> DataFrame:
    """Count violations per constraint in one pass. Both conditions are row-level SQL predicates."""
    counts = df.selectExpr(
        "count(*) AS checked_rows",
        f"count_if({null_condition}) AS not_null",
        f"count_if({too_long_condition}) AS max_length",
        f"count(*) - count(DISTINCT {', '.join(key)}) AS unique_key",
    )
    by_rule = counts.unpivot("checked_rows", None, "rule", "violations")
    return by_rule.selectExpr(
        "rule", "checked_rows", "violations", "violations = 0 AS passed"
    )


def enforce_constraints(df: DataFrame, spec: TableSpec) -> int:
    """Return the row count, or raise :class:`ConstraintError` if ``df`` violates ``spec``."""
    null_checks = [
        f"{name} IS NULL" for name in spec.columns if name not in spec.nullable
    ]
    length_checks = [
        f"length({name}) > {limit}" for name, limit in spec.max_lengths.items()
    ]
    results = count_violations(
        df,
        spec.key,
        " OR ".join(null_checks) or "false",
        " OR ".join(length_checks) or "false",
    ).collect()
    failures = [
        f"{row.rule} ({row.violations} rows)" for row in results if not row.passed
    ]
    if failures:
        raise ConstraintError(f"Rows for {spec.name} break {', '.join(failures)}.")
    return results[0].checked_rows
