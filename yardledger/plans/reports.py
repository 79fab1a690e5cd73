"""Queries that report on sales, stock and the yard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from yardledger.models import LOCATIONS, ORDER_LINES, QUANTS
from yardledger.plans.inputs import Data, Inputs
from yardledger.reports import estimates, sales, stock, yard
from yardledger.schemas import STATION_LOGS
from yardledger.sync.records import filter_readable_records, filter_valid_records


def order_margins(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each order's revenue, cost and margin, and count its lines without a cost."""
    inputs = Inputs.of(spark, data)
    return sales.order_margins(inputs.orders, inputs.lines)


def product_margin_rollup(spark: SparkSession, data: Data) -> DataFrame:
    """Report confirmed revenue and cost by month and product, with subtotals and a grand total."""
    inputs = Inputs.of(spark, data)
    return sales.margin_rollup(inputs.orders, inputs.lines)


def top_products_per_customer(spark: SparkSession, data: Data) -> DataFrame:
    """List each customer's top three products by confirmed revenue."""
    inputs = Inputs.of(spark, data)
    return sales.top_products(inputs.orders, inputs.lines)


def product_abc_classes(spark: SparkSession, data: Data) -> DataFrame:
    """Assign each product an ABC class by its share of confirmed revenue."""
    inputs = Inputs.of(spark, data)
    return sales.abc_classes(inputs.orders, inputs.lines)


def customer_reorder_gaps(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each customer's typical reorder interval and flag overdue customers."""
    return sales.reorder_gaps(Inputs.of(spark, data).orders)


def products_bought_together(spark: SparkSession, data: Data) -> DataFrame:
    """Find product pairs that co-occur in at least three orders."""
    return sales.find_copurchased_products(Inputs.of(spark, data).lines)


def price_outliers(spark: SparkSession, data: Data) -> DataFrame:
    """Flag order lines whose unit price is an outlier relative to the product's median."""
    return sales.price_outliers(Inputs.of(spark, data).lines)


def rolling_product_demand(spark: SparkSession, data: Data) -> DataFrame:
    """Compute daily confirmed demand per product, with rolling 7-day and 28-day totals."""
    inputs = Inputs.of(spark, data)
    return sales.rolling_demand(inputs.orders, inputs.lines)


def stock_availability(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each product's available stock and days of cover as of the last sync."""
    inputs = Inputs.of(spark, data)
    return stock.compute_availability(
        inputs.stock, inputs.orders, inputs.lines, inputs.last_sync.date()
    )


def stock_valuation(spark: SparkSession, data: Data) -> DataFrame:
    """Value the newly fetched internal stock per location, at current cost."""
    inputs = Inputs.of(spark, data)
    quants = inputs.extracts.batch(QUANTS)
    return stock.compute_valuation(inputs.extracts.with_unit_cost(quants))


def stock_movements(spark: SparkSession, data: Data) -> DataFrame:
    """Report stock movements since the last sync, and stale stock that the merge would retain."""
    inputs = Inputs.of(spark, data)
    return stock.compute_movements(inputs.stock, inputs.extracts.batch(QUANTS))


def allocate_stock_to_quotations(spark: SparkSession, data: Data) -> DataFrame:
    """Allocate available stock to open quotation lines in FIFO order."""
    inputs = Inputs.of(spark, data)
    return stock.allocate_to_quotations(inputs.stock, inputs.orders, inputs.lines)


def location_stock_rollup(spark: SparkSession, data: Data) -> DataFrame:
    """Roll up stored stock through the location hierarchy."""
    inputs = Inputs.of(spark, data)
    return stock.location_rollup(inputs.extracts.current(LOCATIONS), inputs.stock)


def product_identity_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Find groups of products connected by shared or reassigned codes."""
    inputs = Inputs.of(spark, data)
    valid_extracts = [
        filter_valid_records(inputs.extracts.decoded(model))
        for model in (ORDER_LINES, QUANTS)
    ]
    product_codes = [
        df.select("product_id", "product_code")
        for df in (inputs.lines, inputs.stock, *valid_extracts)
    ]
    return stock.identity_groups(reduce(DataFrame.unionByName, product_codes))


def order_fulfilment_timeline(spark: SparkSession, data: Data) -> DataFrame:
    """Report each order's fulfilment stage: arrived, loaded or notified."""
    inputs = Inputs.of(spark, data)
    return yard.fulfilment_timeline(
        inputs.orders, inputs.arrivals, inputs.station_rows, inputs.notices
    )


def truck_turnaround(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each truck's turnaround time, from arrival to the next station row for its order."""
    inputs = Inputs.of(spark, data)
    return yard.compute_turnaround(inputs.arrivals, inputs.table(STATION_LOGS))


def yard_occupancy(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the daily peak number of concurrent truck visits."""
    return yard.compute_occupancy(truck_turnaround(spark, data))


def repeated_arrivals(spark: SparkSession, data: Data) -> DataFrame:
    """Find arrivals that duplicate one posted within the previous five minutes."""
    return yard.find_repeated_arrivals(Inputs.of(spark, data).arrivals)


def station_silences(spark: SparkSession, data: Data) -> DataFrame:
    """Find station inactivity gaps over 30 minutes, and whether other stations stayed active."""
    return yard.find_inactivity_gaps(Inputs.of(spark, data).station_rows)


def late_station_rows(spark: SparkSession, data: Data) -> DataFrame:
    """List late-arriving station rows that are more than ten minutes out of order."""
    return yard.find_late_rows(Inputs.of(spark, data).station_rows)


def fleet_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Group truck tags into fleets based on shared customers."""
    inputs = Inputs.of(spark, data)
    return yard.group_fleets(inputs.arrivals, inputs.orders)


def approx_distinct_trucks(spark: SparkSession, data: Data) -> DataFrame:
    """Store daily tag sketches and use them to estimate distinct trucks by day, month and overall."""
    inputs = Inputs.of(spark, data)
    table = inputs.new_warehouse().table(estimates.DAILY_TRUCK_SKETCHES)
    return estimates.estimate_distinct_trucks(
        table.replace(estimates.daily_truck_sketches(inputs.arrivals))
    )


def approx_customers_per_product(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the number of distinct customers per product."""
    inputs = Inputs.of(spark, data)
    return estimates.estimate_customers_per_product(inputs.orders, inputs.lines)


def approx_turnaround_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate turnaround time quantiles per station and gas type."""
    return estimates.turnaround_quantiles(truck_turnaround(spark, data))


def approx_frequent_products(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate which products appear in at least 0.5% of the landed order line records."""
    lines = Inputs.of(spark, data).extracts.decoded(ORDER_LINES.only("product_id"))
    return estimates.frequent_products(filter_readable_records(lines))
