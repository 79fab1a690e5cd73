"""Revenue, margin and buying pattern reports on the stored orders and their lines.

In the stored tables, ID 0 is a sentinel for a line with no product or an order with no customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, desc, expr, lag, unix_date

from yardledger.functions.amounts import to_cents, rounded_sum
from yardledger.functions.times import month_of
from yardledger.operators.frequent_pairs import frequent_pairs
from yardledger.operators.joins import lookup_join
from yardledger.operators.medians import exact_medians
from yardledger.operators.ranking import top_n_per_group
from yardledger.operators.running import (
    with_slice_id,
    prior_max,
    prior_sum,
    with_prior_aggregates,
)
from yardledger.runtime import materialize


def filter_confirmed_orders(orders: DataFrame) -> DataFrame:
    """Return confirmed orders (state ``sale`` or ``done``)."""
    return orders.filter("state IN ('sale', 'done')")


def filter_quotations(orders: DataFrame) -> DataFrame:
    """Return quotations (state ``draft`` or ``sent``)."""
    return orders.filter("state IN ('draft', 'sent')")


def get_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines of the given orders, enriched with ``partner_id`` and ``date_order``."""
    headers = orders.selectExpr("source_id AS order_id", "partner_id", "date_order")
    return lookup_join(lines, headers, "order_id", "inner")


def get_demand_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Like :func:`get_order_lines`, but only for lines with a product and a positive quantity."""
    return get_order_lines(orders, lines.filter("qty > 0 AND product_id != 0"))


def with_line_count(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each order's ``line_count``."""
    counts = lines.groupBy(expr("order_id AS source_id")).agg(
        expr("count(*) AS line_count")
    )
    joined = orders.join(counts, "source_id", "left")
    return joined.selectExpr(*orders.columns, "coalesce(line_count, 0) AS line_count")


def order_margins(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute revenue, cost and margin per order. Any ``uncosted_lines`` overstate the margin."""
    line_totals = lines.groupBy(expr("order_id AS source_id")).agg(
        expr("count(*) AS line_count"),
        rounded_sum("price_subtotal").alias("revenue"),
        rounded_sum("qty * cost").alias("cost_value"),
        expr("round(sum(price_subtotal) - sum(qty * cost), 6) AS margin"),
        expr("count_if(product_id != 0 AND cost = 0) AS uncosted_lines"),
    )
    return (
        orders.select("source_id", "name", "state")
        .join(line_totals, "source_id", "left")
        .fillna(0)
    )


def reconcile_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find orders with no header, no lines, or header and line totals that differ by over a cent."""
    headers = orders.select(
        expr("source_id AS order_id"), to_cents("amount_untaxed").alias("header_cents")
    )
    line_totals = lines.groupBy("order_id").agg(
        F.sum(to_cents("price_subtotal")).alias("line_cents"),
        expr("count(*) AS line_count"),
    )
    problem_expr = """
        CASE WHEN header_cents IS NULL THEN 'no_header'
             WHEN line_count IS NULL THEN 'no_lines'
             WHEN abs(header_cents - line_cents) > 1 THEN 'mismatch'
        END AS problem"""
    return (
        headers.join(line_totals, "order_id", "full")
        .selectExpr(
            "order_id", problem_expr, "header_cents", "line_cents", "line_count"
        )
        .filter("problem IS NOT NULL")
        .fillna(0, ["line_cents", "line_count"])
    )


def margin_rollup(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Roll up confirmed revenue and cost per month and product, per month, and in total."""
    sales = get_order_lines(filter_confirmed_orders(orders), lines).withColumn(
        "order_month", month_of("date_order")
    )
    totals = sales.rollup("order_month", "product_id").agg(
        expr("decode(grouping_id(), 0, 'product', 1, 'month', 'total') AS level"),
        expr("count(DISTINCT order_id) AS order_count"),
        rounded_sum("qty").alias("qty"),
        rounded_sum("price_subtotal").alias("revenue"),
        rounded_sum("qty * cost").alias("cost_value"),
    )
    return totals.selectExpr("level", "* EXCEPT (level)").fillna(
        {"order_month": "", "product_id": 0}
    )


def top_products(orders: DataFrame, lines: DataFrame, n: int = 3) -> DataFrame:
    """Return each customer's top ``n`` products by confirmed revenue."""
    revenues = (
        get_order_lines(filter_confirmed_orders(orders), lines)
        .filter("partner_id != 0 AND product_id != 0")
        .groupBy("partner_id", "product_id")
        .agg(
            F.sum(to_cents("price_subtotal")).alias("revenue_cents"),
            expr("count(DISTINCT order_id) AS order_count"),
        )
    )
    ranked = top_n_per_group(
        revenues, ["partner_id"], [desc("revenue_cents"), "product_id"], n
    )
    return ranked.select(
        "partner_id", "position", "product_id", "revenue_cents", "order_count"
    )


def abc_classes(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Classify products by cumulative share of confirmed revenue: A up to 80%, B up to 95%, then C."""
    revenues = (
        get_order_lines(
            filter_confirmed_orders(orders), lines.filter("product_id != 0")
        )
        .groupBy("product_id")
        .agg(F.sum(to_cents("price_subtotal")).alias("revenue_cents"))
        .filter("revenue_cents > 0")
    )
    ranked = with_prior_aggregates(
        revenues,
        [],
        [desc("revenue_cents"), "product_id"],
        products_before=prior_sum("1"),
        cents_before=prior_sum("revenue_cents"),
    )
    total_cents = ranked.selectExpr("sum(revenue_cents)").scalar()
    return ranked.withColumn("all_cents", total_cents).selectExpr(
        "product_id",
        "revenue_cents",
        "products_before + 1 AS position",
        "cents_before + revenue_cents AS cumulative_cents",
        """CASE WHEN cents_before < 0.80 * all_cents THEN 'A'
                WHEN cents_before < 0.95 * all_cents THEN 'B' ELSE 'C' END AS abc_class""",
    )


def reorder_gaps(orders: DataFrame) -> DataFrame:
    """Compute each customer's median number of days between confirmed orders.

    Customers inactive for more than twice their median are flagged as overdue. Orders are first
    deduplicated by customer and day, so the date range bounds the size of each window partition.
    """
    confirmed_orders = filter_confirmed_orders(orders).filter("partner_id != 0")
    order_days = confirmed_orders.selectExpr(
        "partner_id", "to_date(date_order) AS day"
    ).distinct()
    gap_days = datediff(
        "day", lag("day").over(Window.partitionBy("partner_id").orderBy("day"))
    )
    latest_order_date = confirmed_orders.selectExpr("to_date(max(date_order))").scalar()
    return (
        order_days.withColumn("gap", gap_days)
        .groupBy("partner_id")
        .agg(
            expr("count(*) AS order_days"),
            expr("max(day) AS last_day"),
            expr("median(gap) AS median_gap_days"),
        )
        .filter("order_days >= 2")
        .withColumn("idle_days", datediff(latest_order_date, "last_day"))
        .withColumn("overdue", expr("idle_days > 2 * median_gap_days"))
    )


def find_copurchased_products(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders and compute their lift."""
    basket_items = materialize(
        lines.filter("order_id != 0 AND product_id != 0")
        .selectExpr("order_id AS basket", "product_id AS item")
        .distinct()
    )
    pairs = frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    orders_per_product = basket_items.groupBy("item").count()
    for side in "ab":
        counts = orders_per_product.toDF(f"product_{side}", f"orders_{side}")
        pairs = lookup_join(pairs, counts, f"product_{side}")
    basket_count = basket_items.selectExpr("count(DISTINCT basket)").scalar()
    lift = (
        expr("double(pair_orders)") * basket_count / expr("double(orders_a) * orders_b")
    )
    return pairs.withColumn("lift", lift)


def price_outliers(lines: DataFrame, min_lines: int = 5) -> DataFrame:
    """Find lines priced below half or above twice their product's median price."""
    prices = lines.filter("product_id != 0").select(
        "source_id", "product_id", "price_unit"
    )
    median_prices = (
        exact_medians(prices, "product_id", "price_unit")
        .filter(f"row_count >= {min_lines} AND median > 0")
        .selectExpr("product_id", "median AS median_price")
    )
    direction = """CASE WHEN price_unit < median_price / 2 THEN 'low'
                        WHEN price_unit > median_price * 2 THEN 'high' END"""
    joined = lookup_join(prices, median_prices, "product_id", "inner")
    return joined.withColumn("direction", expr(direction)).filter(
        "direction IS NOT NULL"
    )


def rolling_demand(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute confirmed demand per product and day, with trailing 7-day and 28-day totals."""
    daily_demand = (
        get_demand_lines(filter_confirmed_orders(orders), lines)
        .groupBy("product_id", expr("to_date(date_order) AS order_day"))
        .agg(expr("sum(qty) AS qty"))
    )
    window = Window.partitionBy("product_id").orderBy(unix_date("order_day"))
    return daily_demand.withColumns(
        {
            f"qty_{days}d": F.sum("qty").over(window.rangeBetween(1 - days, 0))
            for days in (7, 28)
        }
    )


def state_history(stored_orders: DataFrame, order_records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of order states from the stored rows and all extract records.

    Versions are sorted lexicographically by modification time. Ties go to the last ingested
    record; the stored row is used only if no record has the same timestamp.
    """
    columns = ["source_id", "source_write_date AS valid_from", "state"]
    versions = (
        order_records.selectExpr(*columns, "seq")
        .union(stored_orders.selectExpr(*columns, "NULL"))
        .filter("valid_from != ''")
        .groupBy("source_id", "valid_from")
        .agg(expr("max(struct(seq, state)).state AS state"))
    )
    window_keys = (["source_id"], ["valid_from"])
    sliced = with_slice_id(versions, *window_keys)
    lagged = with_prior_aggregates(
        sliced, *window_keys, previous=prior_max("struct(valid_from, state)")
    )
    changes = lagged.filter("state IS DISTINCT FROM previous.state").drop("previous")
    periods = with_prior_aggregates(changes, *window_keys, earlier=prior_sum("1"))
    period_ends = periods.selectExpr(
        "source_id", "earlier - 1 AS earlier", "valid_from AS valid_to"
    )
    return periods.join(period_ends, ["source_id", "earlier"], "left").selectExpr(
        "source_id", "int(earlier + 1) AS version_no", "state", "valid_from", "valid_to"
    )
