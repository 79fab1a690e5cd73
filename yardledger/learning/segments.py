"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, datediff, expr, lit

from yardledger.functions.amounts import rounded_sum
from yardledger.reports.sales import filter_confirmed_orders
from yardledger.runtime import materialize

# Log-transform the features because all three are long-tailed.
_FEATURES = ("log1p(recency_days)", "ln(order_count)", "log1p(greatest(spend, 0))")


def customer_segments(
    orders: DataFrame, segment_count: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster customers with confirmed orders using k-means on standardised RFM features."""
    confirmed_orders = filter_confirmed_orders(orders).filter("partner_id != 0")
    as_of_date = confirmed_orders.selectExpr("max(date_order)").scalar()
    customers = materialize(
        confirmed_orders.groupBy("partner_id")
        .agg(
            expr("max(date_order) AS last_order"),
            expr("count(*) AS order_count"),
            rounded_sum("amount_total").alias("spend"),
        )
        .withColumn("recency_days", datediff(as_of_date, "last_order"))
        .select("partner_id", "recency_days", "order_count", "spend")
    )
    feature_stats = customers.selectExpr(
        *[f"array(avg({f}), stddev_pop({f}))" for f in _FEATURES]
    )
    standardised = [
        (expr(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(
            _FEATURES, feature_stats.first(), strict=True
        )
        if stddev
    ]
    if not standardised:
        return customers.withColumn("segment", lit(0))
    dataset = customers.withColumn("features", array_to_vector(array(*standardised)))
    model = KMeans(
        k=segment_count, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(dataset)
    return model.transform(dataset).drop("features")
