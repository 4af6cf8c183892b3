"""Candidate generation and the subset rule over tables of itemsets.

Itemsets are canonical arrays. ``keys`` name the columns that separate
independent collections (a report, a state); the rule applies within each.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.functions.itemsets import drop_one


def extend_candidates(frequent: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(keys..., itemset, size)``: the k-sets, k >= 2, all of whose (k-1)-subsets are in ``frequent``.

    Two (k-1)-sets that share their first k-2 items and differ in the last
    make one k-set (a join on the prefix, never a cross join); the k-2 other
    subsets are then looked up with a semi join.
    """
    k = list(keys or [])
    base = frequent.select(*k, "itemset").distinct()
    parts = base.select(
        *k,
        "itemset",
        F.slice("itemset", 1, F.size("itemset") - 1).alias("prefix"),
        F.element_at("itemset", -1).alias("last"),
        F.size("itemset").alias("n"),
    )
    a, b = parts.alias("a"), parts.alias("b")
    cond = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in [*k, "n", "prefix"]]
    joined = a.join(b, functools.reduce(lambda x, y: x & y, cond) & (F.col("a.last") < F.col("b.last")))
    cands = joined.select(
        *[F.col(f"a.{c}").alias(c) for c in k],
        F.concat(F.col("a.itemset"), F.array(F.col("b.last"))).alias("itemset"),
    )
    # Subsets dropping one of the first k-2 items; the last two give a and b.
    others = cands.select(
        *k,
        "itemset",
        F.explode(F.slice(drop_one(F.col("itemset")), 1, F.size("itemset") - 2)).alias("subset"),
    )
    found = (
        others.join(base.withColumnRenamed("itemset", "subset"), [*k, "subset"], "left_semi")
        .groupBy(*k, "itemset")
        .agg(F.count(F.lit(1)).alias("n_found"))
        .where(F.col("n_found") == F.size("itemset") - 2)
        .select(*k, "itemset")
    )
    pairs = cands.where(F.size("itemset") == 2)
    return pairs.unionByName(found).select(*k, "itemset", F.size("itemset").cast("int").alias("size"))


def closure_violations(itemsets: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(keys..., itemset, missing_subset)``: subsets with one item fewer that the table lacks."""
    k = list(keys or [])
    base = itemsets.select(*k, "itemset").distinct()
    subsets = base.where(F.size("itemset") >= 2).select(
        *k, "itemset", F.explode(drop_one(F.col("itemset"))).alias("missing_subset")
    )
    return subsets.join(base.withColumnRenamed("itemset", "missing_subset"), [*k, "missing_subset"], "left_anti")
