"""An additive model of categorical effects, fitted with medians for robustness to outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from yardledger.operators.joins import lookup_join


def fit_median_effects(
    df: DataFrame, target_col: str, factor_cols: Sequence[str], prior_rows: int
) -> DataFrame:
    """Fit on the rows where ``target_col`` is not NULL and add a ``fitted`` column to all rows.

    The baseline is the global median. Each factor in turn adds the median residual of its level,
    shrunk towards zero by a pseudo-count of ``prior_rows``; unseen levels have no effect.
    ``fitted`` is NULL only if there are no training rows. ``df`` is scanned several times.
    """
    global_median = df.selectExpr(f"percentile_approx({target_col}, 0.5)").first()[0]
    fitted = df.withColumn("fitted", lit(global_median).cast("double"))
    shrinkage = f"count({target_col}) / (count({target_col}) + {prior_rows})"
    for factor in factor_cols:
        effects = fitted.groupBy(factor).agg(
            expr(
                f"percentile_approx({target_col} - fitted, 0.5) * {shrinkage} AS effect"
            )
        )
        adjusted = expr("fitted + coalesce(effect, 0)")
        fitted = (
            lookup_join(fitted, effects, factor)
            .withColumn("fitted", adjusted)
            .drop("effect")
        )
    return fitted
