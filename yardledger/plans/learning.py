"""Queries that fit a model and return its backtest results or scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardledger.learning import (
    anomalies,
    forecasts,
    predictions,
    recommendations,
    segments,
)
from yardledger.models import ORDERS
from yardledger.plans.inputs import Data, Inputs
from yardledger.plans.reports import truck_turnaround
from yardledger.reports.sales import get_demand_lines


def forecast_product_demand(spark: SparkSession, data: Data) -> DataFrame:
    """Forecast each product's weekly demand four weeks ahead."""
    inputs = Inputs.of(spark, data)
    return forecasts.forecast_weekly_demand(
        inputs.orders, inputs.lines, inputs.training_cutoff
    )


def forecast_daily_arrivals(spark: SparkSession, data: Data) -> DataFrame:
    """Forecast daily truck arrivals per gas type four weeks ahead."""
    inputs = Inputs.of(spark, data)
    return forecasts.daily_arrivals(inputs.arrivals, inputs.traffic_cutoff)


def predict_order_cancellation(spark: SparkSession, data: Data) -> DataFrame:
    """Score the cancellation risk of each recent order."""
    inputs = Inputs.of(spark, data)
    return predictions.predict_cancellation_risk(
        inputs.extracts.current(ORDERS), inputs.training_cutoff
    )


def predict_turnaround(spark: SparkSession, data: Data) -> DataFrame:
    """Predict each recent truck's turnaround time from the features known on arrival."""
    inputs = Inputs.of(spark, data)
    return predictions.predict_turnaround_times(
        truck_turnaround(spark, inputs), inputs.training_cutoff
    )


def estimate_missing_costs(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate a unit cost for every sold product, including those synced with a zero cost."""
    inputs = Inputs.of(spark, data)
    known_costs = inputs.extracts.unit_costs()
    return predictions.estimate_product_costs(inputs.lines, known_costs)


def recommend_products(spark: SparkSession, data: Data) -> DataFrame:
    """Recommend five products per customer based on similar customers' purchases."""
    inputs = Inputs.of(spark, data)
    training_orders = inputs.orders.filter(
        f"date_order < TIMESTAMP_NTZ '{inputs.training_cutoff}'"
    )
    return recommendations.recommend(get_demand_lines(training_orders, inputs.lines))


def segment_customers(spark: SparkSession, data: Data) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(Inputs.of(spark, data).orders)


def flag_unusual_arrivals(spark: SparkSession, data: Data) -> DataFrame:
    """Score arrivals for anomalies against each truck's usual hour, gas type, plate and customer."""
    inputs = Inputs.of(spark, data)
    return anomalies.score_arrival_anomalies(inputs.arrivals, inputs.orders)
