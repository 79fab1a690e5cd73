"""Rounding rules for monetary amounts, which are stored as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_cents(amount: str) -> Column:
    """Convert to integer cents, rounding half away from zero, so sums and ranks are exact."""
    return expr(f"CAST(round({amount} * 100) AS bigint)")


def rounded_sum(expression: str) -> Column:
    """Sum and round to six decimals to mask floating-point error from summation order."""
    return expr(f"round(sum({expression}), 6)")
