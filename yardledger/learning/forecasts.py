"""Demand and yard traffic forecasts.

Both use all history before the cutoff, exponentially weighted with a half-life of
``half_life_weeks``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from yardledger.reports.sales import get_demand_lines
from yardledger.runtime import materialize


def forecast_weekly_demand(
    orders: DataFrame,
    lines: DataFrame,
    cutoff: date,
    weeks: int = 4,
    half_life_weeks: int = 12,
) -> DataFrame:
    """Forecast demand per previously sold product for ``weeks`` weeks starting on ``cutoff``.

    Demand is intermittent for most products. The forecast averages the weighted mean of past weeks,
    which minimises squared error, and their weighted median, which minimises absolute error. Weeks
    without sales count as zero, back to the product's first sale or one half-life, whichever is
    longer.
    """
    decay = f"{0.5 ** (1 / half_life_weeks)}D"
    demand_by_product = (
        get_demand_lines(orders, lines)
        .groupBy(
            "product_id", expr(f"floor(datediff(date_order, '{cutoff}') / 7) AS week")
        )
        .agg(expr("sum(qty) AS qty"))
        .filter(f"week < {weeks}")
        .groupBy("product_id")
        .agg(
            expr("map_from_entries(collect_list(struct(week, qty))) AS demand"),
            expr("-min(week) AS age"),
        )
        .filter("age > 0")
    )
    total_weight = (
        f"(1 - pow({decay}, greatest(age, {half_life_weeks}))) / (1 - {decay})"
    )
    sorted_history = f"""sort_array(transform(
        filter(map_entries(demand), sold -> sold.key < 0),
        sold -> struct(sold.value AS qty, pow({decay}, -sold.key - 1) / ({total_weight}) AS share)
    ), false)"""
    weighted_mean = (
        "aggregate(past, 0D, (total, sold) -> total + sold.qty * sold.share)"
    )
    weighted_median = """aggregate(past, struct(0D AS qty, 0D AS share),
        (seen, sold) -> if(
            seen.share >= 0.5, seen, struct(sold.qty AS qty, seen.share + sold.share AS share)),
        seen -> if(seen.share >= 0.5, seen.qty, 0D))"""
    return (
        demand_by_product.withColumn("past", expr(sorted_history))
        .withColumn(
            "forecast_qty", expr(f"round(({weighted_mean} + {weighted_median}) / 2, 9)")
        )
        .withColumn("week", expr(f"explode(sequence(0, {weeks - 1}))"))
        .selectExpr(
            "product_id",
            f"date_add('{cutoff}', 7 * week) AS week_start",
            "coalesce(demand[week], 0D) AS actual_qty",
            "forecast_qty",
        )
    )


def daily_arrivals(
    arrivals: DataFrame, cutoff: date, days: int = 28, half_life_weeks: int = 6
) -> DataFrame:
    """Forecast arrivals per previously seen gas type for ``days`` days starting on ``cutoff``.

    Each type's weighted mean weekly count is distributed using a day-of-week profile. The profile
    is pooled across all types because rare types have too few arrivals to estimate their own.
    """
    decay = 0.5 ** (1 / half_life_weeks)
    daily_counts = materialize(
        arrivals.groupBy(
            "gas_type", expr("to_date(arrival_time) AS arrival_day")
        ).count()
    )
    age_weeks = expr(f"ceil(datediff('{cutoff}', arrival_day) / 7)")
    history = daily_counts.withColumn("age", age_weeks).filter("age > 0")
    weighted_count = expr(f"sum(count * pow({decay}D, age - 1)) AS weighted")
    by_weekday = (
        history.groupBy(F.weekday("arrival_day"))
        .agg(weighted_count, F.max("age"))
        .collect()
    )
    weekday_counts = {weekday: count for weekday, count, _ in by_weekday}
    profile = [
        (weekday_counts.get(weekday, 0) + 1) / (sum(weekday_counts.values()) + 7)
        for weekday in range(7)
    ]
    total_weight = (
        1 - decay ** max((max_age for *_, max_age in by_weekday), default=1)
    ) / (1 - decay)
    horizon = f"explode(sequence(DATE '{cutoff}', date_add('{cutoff}', {days - 1})))"
    forecast = col("weighted") / total_weight * lit(profile)[F.weekday("arrival_day")]
    return (
        history.groupBy("gas_type")
        .agg(weighted_count)
        .withColumn("arrival_day", expr(horizon))
        .join(daily_counts, ["gas_type", "arrival_day"], "left")
        .select(
            "gas_type",
            "arrival_day",
            expr("coalesce(count, 0) AS actual_count"),
            forecast.alias("forecast_count"),
        )
    )
