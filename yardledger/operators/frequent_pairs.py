"""Exact support counts for frequent item pairs, without self-joining the largest baskets.

Uses the prefix filter from set-similarity joins: with baskets ordered by size, two items that share
``k`` baskets must share one that is not among the ``k - 1`` largest of either item. Candidate
generation therefore skips each item's ``k - 1`` largest baskets, which are probed afterwards. A
basket containing most of the catalogue is the largest for all its items and yields no candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from yardledger.operators.joins import lookup_join
from yardledger.operators.ranking import top_n_per_group
from yardledger.runtime import materialize

# A basket's items are split into blocks of about this size, and each pair of blocks is a join key.
ITEMS_PER_BLOCK = 1000


def frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return all pairs ``item_a < item_b`` with a ``shared`` basket count >= ``min_support``.

    ``basket_items`` must contain distinct ``(basket, item)`` rows and is read several times.
    """
    sizes = basket_items.groupBy("basket").agg(expr("count(*) AS size"))
    ranked = lookup_join(basket_items, sizes, "basket", "inner").selectExpr(
        "item", "basket", "size", "struct(size, basket) AS rank"
    )
    # Items below the minimum support get a NULL cutoff (``cut``) and are filtered out here.
    largest_baskets = top_n_per_group(
        ranked, ["item"], [desc("size"), desc("basket")], min_support
    )
    cutoffs = largest_baskets.groupBy("item").agg(
        expr(f"max(rank) FILTER (WHERE position = {min_support}) AS cut"),
        expr(
            f"sort_array(collect_list(if(position < {min_support}, basket, NULL))) AS skipped"
        ),
    )
    prefixes = materialize(
        lookup_join(ranked, cutoffs, "item", "inner").filter("rank <= cut")
    )

    # Candidate generation counts baskets up to the lower of the two cutoffs. Any other shared
    # basket must be one that was skipped for the item with the lower cutoff.
    probe_cols = [f"probe_{index}" for index in range(min_support - 1)]
    pairs = (
        _candidates(prefixes)
        .selectExpr(
            "a.item AS item_a",
            "b.item AS item_b",
            "if(a.cut <= b.cut, b.item, a.item) AS probed",
            "if(a.cut <= b.cut, a.skipped, b.skipped) AS skipped",
        )
        .selectExpr(
            "*",
            *[
                f"skipped[{index}] AS {probe_col}"
                for index, probe_col in enumerate(probe_cols)
            ],
        )
        .groupBy("item_a", "item_b", "probed", *probe_cols)
        .agg(expr("count(*) AS shared"))
    )
    for num_probed, probe_col in enumerate(probe_cols, start=1):
        membership = basket_items.selectExpr(
            "item AS probed", f"basket AS {probe_col}", "1 AS hit"
        )
        pairs = (
            lookup_join(pairs, membership, ["probed", probe_col])
            .withColumn("shared", expr("shared + coalesce(hit, 0)"))
            .filter(f"shared > {num_probed}")
            .drop("hit")
        )
    return pairs.select("item_a", "item_b", "shared")


def _candidates(prefixes: DataFrame) -> DataFrame:
    """Self-join each basket's remaining items as ``a`` and ``b``, keyed by block pair."""
    num_blocks = f"ceil(size / {ITEMS_PER_BLOCK})"
    replicated = prefixes.selectExpr(
        "item",
        "basket",
        "cut",
        "skipped",
        f"pmod(xxhash64(item), {num_blocks}) AS own_block",
        f"explode(sequence(0, {num_blocks} - 1)) AS other_block",
    )
    join_condition = """a.basket = b.basket AND a.own_block = b.other_block
        AND a.other_block = b.own_block AND a.item < b.item"""
    return replicated.alias("a").join(
        replicated.alias("b").hint("merge"), expr(join_condition)
    )
