"""Summaries of a complete table of frequent itemsets: maximal and closed sets, rules.

Each takes the ``counted`` table ``(itemset, size, support)`` holding every
frequent itemset (closed under subsets). Because of that closure only
immediate supersets, one item larger, need to be looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.functions.itemsets import drop_one


def _bit(mask: Column, i: Column) -> Column:
    return F.call_function("shiftright", mask, i).bitwiseAND(F.lit(1))


def _immediate_subsets(counted: DataFrame) -> DataFrame:
    """``(itemset, support, sub)``: each frequent set with every subset one item smaller."""
    return counted.where(F.col("size") >= 2).select(
        "itemset", "support", F.explode(drop_one(F.col("itemset"))).alias("sub")
    )


def maximal_itemsets(counted: DataFrame) -> DataFrame:
    """Frequent sets that no other frequent set contains."""
    covered = _immediate_subsets(counted).select(F.col("sub").alias("itemset")).distinct()
    return counted.join(covered, "itemset", "left_anti").select("itemset", "size", "support")


def closed_itemsets(counted: DataFrame) -> DataFrame:
    """Frequent sets with no superset of the same support."""
    equal = (
        _immediate_subsets(counted)
        .select(F.col("sub").alias("itemset"), "support")
        .distinct()
    )
    return counted.join(equal, ["itemset", "support"], "left_anti").select("itemset", "size", "support")


def association_rules(counted: DataFrame, n_baskets: int, min_confidence: float) -> DataFrame:
    """``(antecedent, consequent, support, confidence, lift)`` for rules X -> F \\ X.

    Every non-empty proper subset X of each frequent set F of two or more
    items is an antecedent; confidence = support(F) / support(X) and
    lift = confidence * N / support(F \\ X). Subsets are enumerated by bit
    masks, 2^|F| - 2 per set, which frequent sets keep small.
    """
    sets = counted.where(F.col("size") >= 2).select("itemset", "support", "size")
    masks = sets.select(
        "itemset",
        F.col("support").alias("support"),
        F.explode(F.sequence(F.lit(1), F.call_function("shiftleft", F.lit(1), F.col("size")) - 2)).alias("mask"),
    )
    split = masks.select(
        "support",
        F.filter("itemset", lambda _x, i: _bit(F.col("mask"), i) == 1).alias("antecedent"),
        F.filter("itemset", lambda _x, i: _bit(F.col("mask"), i) == 0).alias("consequent"),
    )
    lookup = counted.select("itemset", "support")
    ante = lookup.select(F.col("itemset").alias("antecedent"), F.col("support").alias("support_x"))
    cons = lookup.select(F.col("itemset").alias("consequent"), F.col("support").alias("support_y"))
    rules = split.join(ante, "antecedent").join(cons, "consequent")
    confidence = F.col("support").cast("double") / F.col("support_x")
    return (
        rules.select(
            "antecedent",
            "consequent",
            F.col("support").cast("long").alias("support"),
            confidence.alias("confidence"),
            (confidence * F.lit(float(n_baskets)) / F.col("support_y")).alias("lift"),
        ).where(F.col("confidence") >= min_confidence)
    )
