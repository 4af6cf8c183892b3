"""Baskets: interactions grouped into sets, in either direction.

Mining works on the normalized edge list ``(basket_id, item)``, never on the
basket arrays: a very popular business is one huge basket in the inverted
direction, and an edge list spreads it over many tasks. Arrays are built only
where a query returns them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASKET = "basket_id"
ITEM = "item"


def basket_edges(pairs: DataFrame, key: str, item: str, extra: list[str] | None = None) -> DataFrame:
    """Distinct ``(basket_id, item)`` edges from two id columns, nulls dropped.

    A repeated pair counts once, so re-deliveries and repeat reviews add
    nothing. ``extra`` columns (a state, a year, a chunk) are kept and become
    part of the edge.
    """
    extra = list(extra or [])
    return (
        pairs.where(F.col(key).isNotNull() & F.col(item).isNotNull())
        .select(*extra, F.col(key).alias(BASKET), F.col(item).alias(ITEM))
        .distinct()
    )


def user_edges(reviews: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Case 1 edges: each user's basket holds the businesses it reviewed."""
    return basket_edges(reviews, "user_id", "business_id", extra)


def business_edges(reviews: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Case 2 edges: each business's basket holds the users who reviewed it."""
    return basket_edges(reviews, "business_id", "user_id", extra)


def basket_sizes(edges: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """``(group..., basket_id, n_items)``: distinct items per basket."""
    g = list(group_cols or [])
    return edges.groupBy(*g, BASKET).agg(F.count(F.lit(1)).cast("int").alias("n_items"))


def keep_large_baskets(edges: DataFrame, k: int, group_cols: list[str] | None = None) -> DataFrame:
    """Edges of the baskets with strictly more than ``k`` distinct items.

    The size is counted by an aggregate and joined back on the basket id,
    so no basket is ever gathered into one row.
    """
    g = list(group_cols or [])
    large = basket_sizes(edges, g).where(F.col("n_items") > k).select(*g, BASKET)
    return edges.join(large, [*g, BASKET], "left_semi")


def baskets(edges: DataFrame) -> DataFrame:
    """``(basket_id, items, n_items)`` with items sorted ascending by code point.

    This gathers each basket into one array, as a query that returns baskets
    must; the mining operators use the edge list instead.
    """
    return (
        edges.groupBy(BASKET)
        .agg(F.array_sort(F.collect_list(ITEM)).alias("items"))
        .select(BASKET, "items", F.size("items").cast("int").alias("n_items"))
    )


def count_baskets(edges: DataFrame) -> int:
    """The number of distinct baskets, N."""
    return edges.select(BASKET).distinct().count()


def basket_size_histogram(edges: DataFrame) -> DataFrame:
    """``(n_items, n_baskets)``: how many baskets have each size."""
    return (
        basket_sizes(edges)
        .groupBy("n_items")
        .agg(F.count(F.lit(1)).alias("n_baskets"))
    )


def item_support(edges: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """``(group..., item, support)``: the number of baskets holding each item."""
    g = list(group_cols or [])
    return edges.groupBy(*g, ITEM).agg(F.count(F.lit(1)).alias("support"))
