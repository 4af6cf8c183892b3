"""Recommends items that often share a basket with the items a basket already holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobasket.operators.baskets import BASKET, ITEM, basket_sizes
from cobasket.operators.mining import frequent_itemsets
from cobasket.runtime import cut_lineage


def item_links(edges: DataFrame, min_support: int) -> DataFrame:
    """``(item, other, score)``: the share of an item's baskets that also hold the other one.

    Only pairs that at least ``min_support`` baskets hold are linked, each in both directions.
    """
    counted = cut_lineage(frequent_itemsets(edges, min_support, max_size=2))
    single = counted.where("size = 1").select(F.col("itemset")[0].alias(ITEM), F.col("support").alias("n"))
    pairs = counted.where("size = 2").select(F.col("itemset")[0].alias("x"), F.col("itemset")[1].alias("y"), "support")
    both = pairs.union(pairs.select("y", "x", "support")).toDF(ITEM, "other", "support")
    return both.join(single, ITEM).select(ITEM, "other", (F.col("support") / F.col("n")).alias("score"))


def _depth(place: Column, top: int) -> Column:
    """The section of a ranking that holds ``place``: sections hold top, 2 top, 4 top ... places."""
    return F.length(F.bin(F.floor((place - 1) / top) + 1))


def recommend(edges: DataFrame, min_support: int, top: int) -> DataFrame:
    """``(basket_id, rank, item, score)``: for each basket the ``top`` best items that it doesn't hold.

    An item's score is that of its best link from an item of the basket; equal scores go by item.
    A basket of n items can hold at most n of the items that one of its own items is linked to, so it only looks at the
    first n + ``top`` links of each, however many there are.
    """
    by_score = Window.partitionBy(ITEM).orderBy(F.desc("score"), "other")
    links = item_links(edges, min_support).withColumn("depth", _depth(F.row_number().over(by_score), top))
    links = cut_lineage(links)
    depths = basket_sizes(edges).select(BASKET, _depth(F.col("n_items") + top, top).alias("depth"))
    looking = edges.join(depths, BASKET).withColumn("depth", F.explode(F.sequence(F.lit(1), "depth")))
    found = looking.join(links, [ITEM, "depth"]).groupBy(BASKET, "other").agg(F.max("score").alias("score"))
    new = found.withColumnRenamed("other", ITEM).join(edges, [BASKET, ITEM], "left_anti")
    best = Window.partitionBy(BASKET).orderBy(F.desc("score"), ITEM)
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(BASKET, "rank", ITEM, "score")
