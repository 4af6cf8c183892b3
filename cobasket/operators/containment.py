"""Set-containment join between itemsets and baskets, and exact itemset support.

A subset test alone would plan a nested-loop join of every basket against
every itemset. Here each itemset is keyed on its rarest item: an equi-join
finds the baskets holding that item, and the remaining items are checked by a
semi join on ``(basket_id, item)``. The work per itemset is bounded by the
support of its rarest item, so a hot item costs nothing extra, and no basket
is ever gathered into an array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.operators.baskets import BASKET, ITEM, item_support


def containing_baskets(edges: DataFrame, itemsets: DataFrame, support: DataFrame | None = None) -> DataFrame:
    """``(itemset, basket_id)``: one row per distinct itemset and basket holding all its items.

    ``edges`` holds distinct ``(basket_id, item)`` rows; ``itemsets`` has an
    ``itemset`` column of canonical arrays. Itemsets naming an item that no
    basket holds give no rows. ``support`` may give ``(item, support)``
    counts already at hand; they only pick each itemset's key item, so any
    counts that include every item of ``edges`` give the same rows.
    """
    sets = itemsets.select("itemset").where(F.size("itemset") > 0).distinct()
    support = item_support(edges) if support is None else support.select(ITEM, "support")
    members = sets.select("itemset", F.explode("itemset").alias(ITEM)).join(support, ITEM)
    keyed = (
        members.groupBy("itemset")
        .agg(
            F.count(F.lit(1)).alias("n_known"),
            F.min_by(ITEM, F.struct("support", ITEM)).alias("key_item"),
        )
        .where(F.col("n_known") == F.size("itemset"))
        .drop("n_known")
    )
    hits = keyed.join(edges.withColumnRenamed(ITEM, "key_item"), "key_item").select("itemset", "key_item", BASKET)
    singles = hits.where(F.size("itemset") == 1).select("itemset", BASKET)
    rest = hits.where(F.size("itemset") > 1).select(
        "itemset", BASKET, F.explode(F.array_remove("itemset", F.col("key_item"))).alias(ITEM)
    )
    verified = (
        rest.join(edges, [BASKET, ITEM], "left_semi")
        .groupBy("itemset", BASKET)
        .agg(F.count(F.lit(1)).alias("n_found"))
        .where(F.col("n_found") == F.size("itemset") - 1)
        .select("itemset", BASKET)
    )
    return singles.unionByName(verified)


def itemset_support(edges: DataFrame, itemsets: DataFrame, support: DataFrame | None = None) -> DataFrame:
    """``(itemset, size, support)``: exact support of each distinct itemset found in some basket."""
    return (
        containing_baskets(edges, itemsets, support)
        .groupBy("itemset")
        .agg(F.count(F.lit(1)).alias("support"))
        .select("itemset", F.size("itemset").cast("int").alias("size"), "support")
    )
