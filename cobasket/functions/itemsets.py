"""Itemset expressions: canonical arrays, subsets and the report's text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical(items: Column) -> Column:
    """Distinct, non-null items sorted ascending by code point.

    Spark compares strings by their UTF-8 bytes, which is code-point order,
    so array equality becomes set equality.
    """
    return F.array_sort(F.array_distinct(F.filter(items, lambda x: x.isNotNull())))


def drop_one(itemset: Column) -> Column:
    """All subsets with one item fewer, as an array of arrays (order kept)."""
    n = F.size(itemset)
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.filter(itemset, lambda _x, j: j != i),
    )


def render_itemset(itemset: Column) -> Column:
    """``('a')`` for one item, ``('a', 'b')`` for more: the report's tuple form."""
    return F.concat(F.lit("('"), F.array_join(itemset, "', '"), F.lit("')"))


def render_level(itemsets: Column) -> Column:
    """One report line: the itemsets of a level in canonical order, joined by commas."""
    return F.array_join(F.transform(F.array_sort(itemsets), render_itemset), ",")
