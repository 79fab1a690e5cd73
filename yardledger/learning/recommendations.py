"""Product recommendations using cluster-based collaborative filtering.

Customers are grouped by label propagation over the customer-product purchase graph. A product's
score for a customer is its purchase rate in the customer's group, smoothed towards its global
purchase rate. Every step is linear in the number of purchases, with no all-pairs comparison of
customers or products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from yardledger.operators.joins import lookup_join
from yardledger.operators.ranking import top_n_per_group
from yardledger.operators.running import prior_sum, with_prior_aggregates
from yardledger.runtime import materialize

_PROPAGATION_STEPS = 2
# Pseudo-count of customers used to smooth a group's purchase rates towards the global rates.
_PRIOR_CUSTOMERS = 10
# Group IDs are product IDs, and no product uses this sentinel value.
_GLOBAL_GROUP_ID = 0
# Ranked lists are joined in pages of this many products.
_PAGE_SIZE = 8


def recommend(purchases: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` highest-scoring products that each customer has not yet bought."""
    purchase_counts = (
        purchases.filter("partner_id != 0 AND product_id != 0")
        .groupBy("partner_id", "product_id")
        .agg(expr("count(*) AS times"))
    )
    popularity = purchase_counts.groupBy("product_id").agg(expr("count(*) AS buyers"))
    interactions = materialize(
        lookup_join(purchase_counts, popularity, "product_id", "inner")
    )
    customer_count = interactions.selectExpr(
        "greatest(count(DISTINCT partner_id), 1)"
    ).first()[0]
    assignments = _cluster_customers(interactions, customer_count)
    ranked = with_prior_aggregates(
        _score_products_by_group(interactions, assignments, customer_count),
        ["group_id"],
        [desc("votes"), "product_id"],
        place=prior_sum("1"),
    ).selectExpr("group_id", f"place DIV {_PAGE_SIZE} AS page", "product_id", "votes")

    # A customer's best unpurchased products are within the first owned + top_n entries of the
    # group or global ranking, so later pages can be skipped without changing the result.
    pages = assignments.selectExpr(
        "partner_id",
        f"explode(array(group_id, {_GLOBAL_GROUP_ID})) AS group_id",
        f"explode(sequence(0, (owned + {top_n - 1}) DIV {_PAGE_SIZE})) AS page",
    )
    candidates = (
        lookup_join(pages, ranked, ["group_id", "page"], "inner")
        .groupBy("partner_id", "product_id")
        .agg(expr("max(votes) AS votes"))
        .join(interactions, ["partner_id", "product_id"], "left_anti")
    )
    top_products = top_n_per_group(
        candidates, ["partner_id"], [desc("votes"), "product_id"], top_n
    )
    group_sizes = assignments.groupBy("group_id").agg(expr("count(*) AS size"))
    return lookup_join(
        top_products.join(assignments, "partner_id"), group_sizes, "group_id"
    ).selectExpr(
        "partner_id",
        "position",
        "product_id",
        f"votes / (size + {_PRIOR_CUSTOMERS}) AS score",
    )


def _cluster_customers(interactions: DataFrame, customer_count: int) -> DataFrame:
    """Return each customer's ``group_id`` and number of distinct products bought (``owned``).

    A customer's initial label is their product with the highest TF-IDF-style weight. Each iteration
    gives every product the most common label among its buyers, then relabels every customer by a
    purity-weighted vote of their products.
    """
    seed_weight = f"times * ln({customer_count} / buyers) * ln(buyers)"
    assignments = interactions.groupBy("partner_id").agg(
        expr(f"max_by(product_id, struct({seed_weight}, product_id)) AS group_id")
    )
    for _ in range(_PROPAGATION_STEPS):
        product_labels = (
            _count_buyers_by_group(interactions, assignments)
            .groupBy("product_id")
            .agg(
                expr("max_by(group_id, struct(in_group, group_id)) AS group_id"),
                # Use integer thousandths so that sums, and hence ties, do not depend on row order.
                expr("1000 * max(in_group) DIV (sum(in_group) + 2) AS purity"),
            )
        )
        assignments = materialize(
            lookup_join(interactions, product_labels, "product_id", "inner")
            .groupBy("partner_id", "group_id")
            .agg(expr("sum(purity) AS pull"), expr("count(*) AS products"))
            .groupBy("partner_id")
            .agg(
                expr("max_by(group_id, struct(pull, group_id)) AS group_id"),
                expr("sum(products) AS owned"),
            )
        )
    return assignments


def _count_buyers_by_group(
    interactions: DataFrame, assignments: DataFrame
) -> DataFrame:
    joined = lookup_join(interactions, assignments, "partner_id", "inner")
    return joined.groupBy("group_id", "product_id", "buyers").agg(
        expr("count(*) AS in_group")
    )


def _score_products_by_group(
    interactions: DataFrame, assignments: DataFrame, customer_count: int
) -> DataFrame:
    """Score products as in-group buyer count plus a prior; the global group uses only the prior."""
    global_group = interactions.selectExpr(
        f"{_GLOBAL_GROUP_ID}L", "product_id", "buyers", "0L"
    ).distinct()
    buyer_counts = _count_buyers_by_group(interactions, assignments).union(global_group)
    votes_expr = f"in_group + {_PRIOR_CUSTOMERS} * buyers / {customer_count} AS votes"
    return buyer_counts.selectExpr("group_id", "product_id", votes_expr)
