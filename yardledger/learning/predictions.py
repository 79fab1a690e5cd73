"""Predictions for individual orders, visits and products."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit

from yardledger.learning.effects import fit_median_effects
from yardledger.operators.joins import lookup_join
from yardledger.reports.yard import MAX_VISIT_DURATION
from yardledger.runtime import materialize

# Customer cancellation rates are computed out of fold to prevent target leakage.
_FOLDS = 10
# Pseudo-count of orders used to smooth each customer's rate towards the base rate.
_PRIOR_ORDERS = 6


def predict_cancellation_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict the cancellation probability of orders dated on or after ``cutoff``.

    Uses logistic regression on the order amount and the customer's historical cancellation rate.
    """
    examples = materialize(
        orders.selectExpr(
            "source_id",
            "partner_id",
            "state = 'cancel' AS cancelled",
            f"if(date_order < TIMESTAMP_NTZ '{cutoff}', int(cancelled), NULL) AS label",
            f"if(label IS NULL, -1, pmod(hash(source_id), {_FOLDS})) AS fold",
            "log1p(least(abs(amount_total), 1e15)) AS size",
        )
    )
    train_count, cancelled_count = examples.selectExpr(
        "count(label)", "count_if(label = 1)"
    ).first()
    base_rate = (cancelled_count + 1) / (train_count + 2)
    if cancelled_count in (0, train_count):
        unlabelled = examples.filter("label IS NULL")
        return unlabelled.select(
            "source_id", "cancelled", lit(base_rate).alias("probability")
        )

    encoded = materialize(_with_customer_risk(examples, base_rate))
    features = array_to_vector(array("size", "customer_risk")).alias("features")
    training = encoded.filter("label IS NOT NULL").select("label", features)
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training)
    size_coef, risk_coef = model.coefficients.tolist()
    log_odds = (
        col("size") * size_coef + col("customer_risk") * risk_coef + model.intercept
    )
    probability = (1 / (1 + exp(-log_odds))).alias("probability")
    return encoded.filter("label IS NULL").select("source_id", "cancelled", probability)


def predict_turnaround_times(visits: DataFrame, cutoff: date) -> DataFrame:
    """Predict turnaround by gas type and hour for completed visits arriving from ``cutoff`` on."""
    max_seconds = MAX_VISIT_DURATION.total_seconds()
    examples = materialize(
        visits.filter("completed_at IS NOT NULL").selectExpr(
            "event_id",
            "gas_type",
            "turnaround_seconds AS actual_seconds",
            "upper(trim(gas_type)) AS gas",
            "hour(arrival_time) AS hour",
            f"if(arrival_time < TIMESTAMP_NTZ '{cutoff}', log1p(actual_seconds), NULL) AS target",
        )
    )
    fitted = fit_median_effects(examples, "target", ["gas", "hour"], prior_rows=2)
    # Without training data, fall back to a quarter of the maximum visit duration.
    prediction = (
        f"least(greatest(coalesce(expm1(fitted), {max_seconds / 4}), 0), {max_seconds})"
    )
    return fitted.filter("target IS NULL").selectExpr(
        "event_id", "gas_type", "actual_seconds", f"{prediction} AS predicted_seconds"
    )


def estimate_product_costs(lines: DataFrame, unit_costs: DataFrame) -> DataFrame:
    """Estimate each sold product's unit cost from its median selling price.

    The cost-to-price ratio is fitted on products with a known cost, by code family and price band.
    """
    products = (
        lines.filter("product_id != 0 AND price_unit > 0")
        .groupBy("product_id")
        .agg(
            expr("percentile_approx(price_unit, 0.5, 1000) AS price"),
            expr(r"regexp_extract(max(product_code), r'^\p{L}*', 0) AS family"),
        )
    )
    examples = materialize(
        products.join(unit_costs.filter("cost > 0"), "product_id", "left").selectExpr(
            "*", "floor(log10(price)) AS price_band", "ln(cost) - ln(price) AS target"
        )
    )
    fitted = fit_median_effects(
        examples, "target", ["family", "price_band"], prior_rows=20
    )
    return fitted.selectExpr(
        "product_id", "cost AS known_cost", "price * exp(fitted) AS estimated_cost"
    )


def _with_customer_risk(examples: DataFrame, base_rate: float) -> DataFrame:
    """Add ``customer_risk``, the customer's smoothed out-of-fold log odds of cancellation."""
    fold_counts = examples.groupBy("partner_id", "fold").agg(
        expr("count(label) AS orders"), expr("count_if(label = 1) AS lost")
    )
    oof_orders, oof_cancelled = (
        f"(sum({c}) OVER (PARTITION BY partner_id) - {c})" for c in ("orders", "lost")
    )
    rate = f"({oof_cancelled} + {_PRIOR_ORDERS * base_rate}D) / ({oof_orders} + {_PRIOR_ORDERS})"
    risks = fold_counts.selectExpr(
        "partner_id", "fold", f"-ln(1 / ({rate}) - 1) AS customer_risk"
    )
    return lookup_join(examples, risks, ["partner_id", "fold"], "inner")
