"""Approximate aggregations using mergeable sketches with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
)

from yardledger.functions.times import month_of
from yardledger.reports.sales import get_order_lines
from yardledger.schemas import TableSpec

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

DAILY_TRUCK_SKETCHES = TableSpec(
    "daily_truck_sketches",
    "day date, arrival_count bigint, trucks binary",
    key=("day",),
)


def daily_truck_sketches(arrivals: DataFrame) -> DataFrame:
    """Compute the arrival count and a HyperLogLog sketch of RFID tags per day."""
    return arrivals.groupBy(expr("to_date(arrival_time) AS day")).agg(
        expr("count(*) AS arrival_count"),
        expr(f"hll_sketch_agg(rfid_tag, {_HLL_LG_CONFIG_K}) AS trucks"),
    )


def estimate_distinct_trucks(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct trucks per day, per month and in total by merging the daily sketches."""
    return (
        daily_sketches.withColumn("month", month_of("day"))
        .rollup("month", "day")
        .agg(
            expr("decode(grouping_id(), 0, 'day', 1, 'month', 'total') AS level"),
            expr("coalesce(string(day), month, '') AS period"),
            expr("sum(arrival_count) AS arrival_count"),
            expr("hll_sketch_estimate(hll_union_agg(trucks)) AS truck_estimate"),
        )
        .drop("month", "day")
    )


def estimate_customers_per_product(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the line count and approximate distinct customer count per product."""
    return (
        get_order_lines(orders, lines)
        .filter("product_id != 0 AND partner_id != 0")
        .groupBy("product_id")
        .agg(
            expr("count(*) AS line_count"),
            hll_sketch_estimate(hll_sketch_agg("partner_id", _HLL_LG_CONFIG_K)).alias(
                "customer_estimate"
            ),
        )
    )


def turnaround_quantiles(visits: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 turnaround times of completed visits per station and gas type."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "turnaround_seconds", [p / 100 for p in percentiles], 2000
    )
    return (
        visits.filter("completed_at IS NOT NULL")
        .groupBy("station", "gas_type")
        .agg(
            expr("count(*) AS visit_count"),
            *[
                quantiles[index].alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ],
        )
    )


def frequent_products(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all products on at least ``min_share`` of the lines, and none below ``0.8 * min_share``.

    A frequent-items sketch with ``m`` counters has a maximum error of ``3.5 / m`` of the total line
    count. The sketch is sized to keep this error below a tenth of ``min_share``.
    """
    threshold = 0.9 * min_share
    top_k_expr = (
        f"approx_top_k(product_id, {int(2 / min_share)}, {int(50 / min_share)})"
    )
    return (
        lines.filter("product_id != 0")
        .selectExpr(f"{top_k_expr} AS top", "count(*) AS total_records")
        .selectExpr("inline(top) AS (product_id, record_estimate)", "total_records")
        .filter(f"record_estimate >= {threshold} * total_records")
    )
