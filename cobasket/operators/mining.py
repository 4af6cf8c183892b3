"""Exact frequent-itemset mining on distributed tables.

The main miner is level-wise (Apriori) and purely relational. It keeps, for
every frequent itemset of the current size, the baskets that hold it (its
*occurrences*), and counts the next size by joining occurrences that share a
basket and all but their last item, those of a large basket in several parts.
Only for sets found frequent are the occurrences then looked up. Counting is
a ``groupBy`` with partial aggregation, and nothing is ever gathered per
basket. Each level is checkpointed to the shared folder, which bounds lineage
and lets a lost executor cost one level.

Every operator takes an optional list of group columns (a state, a year, a
chunk): each group is mined on its own, with its own threshold, in the same
jobs.

``method="fpgrowth"`` runs Spark's built-in parallel FP-growth instead; it
needs basket arrays and serves as a cross-check.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobasket.operators.baskets import BASKET, ITEM, baskets
from cobasket.runtime import cut_lineage

Support = int | DataFrame
# Occurrences of one basket and prefix that a task pairs with all others of these.
PART_ITEMS = 1000


def counted_schema(group_fields: list[T.StructField] | None = None) -> T.StructType:
    """``(group..., itemset, size, support)``: the table every miner returns."""
    return T.StructType(
        list(group_fields or [])
        + [
            T.StructField("itemset", T.ArrayType(T.StringType(), False), False),
            T.StructField("size", T.IntegerType(), False),
            T.StructField("support", T.LongType(), False),
        ]
    )


def _empty_counted(edges: DataFrame, group_cols: list[str]) -> DataFrame:
    fields = [edges.schema[c] for c in group_cols]
    return edges.sparkSession.createDataFrame([], counted_schema(fields))


def _keep_frequent(counts: DataFrame, min_support: Support, group_cols: list[str]) -> DataFrame:
    """Rows of ``counts`` whose ``support`` reaches the threshold of their group."""
    if isinstance(min_support, int):
        return counts.where(F.col("support") >= F.lit(min_support))
    thresholds = min_support.select(*group_cols, "min_support")
    return (
        counts.join(thresholds, group_cols, "inner")
        .where(F.col("support") >= F.col("min_support"))
        .drop("min_support")
    )


@dataclass
class Level:
    """One level of a run: the frequent itemsets of one size, with support."""

    size: int
    frequent: DataFrame  # group..., prefix, last, support


def _as_counted(level: Level, group_cols: list[str]) -> DataFrame:
    return level.frequent.select(
        *group_cols,
        F.concat(F.col("prefix"), F.array(F.col("last"))).alias("itemset"),
        F.lit(level.size).cast("int").alias("size"),
        F.col("support").cast("long").alias("support"),
    )


def _grown_counts(occurrences: DataFrame, group_cols: list[str], part_items: int) -> DataFrame:
    """``(group..., prefix, last, support)`` of all sets one item larger than those of ``occurrences``.

    Where more than ``part_items`` sets of a basket share a prefix, they are cut into parts by a hash of
    the last item; each part meets all of them in a task of its own.
    """
    keys = [*group_cols, BASKET, "prefix"]
    first, second = occurrences.withColumnRenamed("last", "first"), occurrences
    large = occurrences.groupBy(*keys).count().where(F.col("count") > part_items)
    if not large.isEmpty():
        large = large.select(*keys, F.ceil(F.col("count") / part_items).alias("parts"))
        parts = F.coalesce("parts", F.lit(1).cast("long"))
        first = first.join(large, keys, "left").withColumn("part", F.pmod(F.xxhash64("first"), parts))
        second = second.join(large, keys, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        keys = [*keys, "part"]
    return (
        first.select(*keys, "first")
        .join(second.select(*keys, "last"), keys)
        .where(F.col("first") < F.col("last"))
        .groupBy(*group_cols, F.concat("prefix", F.array("first")).alias("prefix"), "last")
        .agg(F.count(F.lit(1)).alias("support"))
    )


def _grown_occurrences(sets: DataFrame, smaller: DataFrame, group_cols: list[str]) -> DataFrame:
    """``(group..., basket_id, prefix, last)`` of ``sets``, from the occurrences of sets one item smaller.

    A set lies in the baskets that hold it both without its last item and without its last but one.
    """
    stem = F.slice("prefix", 1, F.size("prefix") - 1).alias("stem")
    wanted = sets.select(*group_cols, stem, F.element_at("prefix", -1).alias("first"), "last")
    held = smaller.withColumnRenamed("prefix", "stem")
    return (
        held.withColumnRenamed("last", "first")
        .join(wanted, [*group_cols, "stem", "first"])
        .join(held, [*group_cols, BASKET, "stem", "last"], "left_semi")
        .select(*group_cols, BASKET, F.concat("stem", F.array("first")).alias("prefix"), "last")
    )


def mine_levels(
    edges: DataFrame,
    min_support: Support,
    group_cols: list[str] | None = None,
    max_size: int | None = None,
    part_items: int = PART_ITEMS,
):
    """Yield each :class:`Level` of frequent itemsets, size 1 upwards.

    ``edges`` holds distinct ``(group..., basket_id, item)`` rows.
    ``min_support`` is an absolute basket count, or a DataFrame of
    ``(group..., min_support)`` giving each group its own threshold; groups
    missing from it are not mined. Stops at the first empty level.
    """
    g = list(group_cols or [])
    if isinstance(min_support, DataFrame):
        min_support = cut_lineage(min_support.select(*g, F.col("min_support").cast("long")))

    counts = edges.groupBy(*g, ITEM).agg(F.count(F.lit(1)).alias("support"))
    frequent = cut_lineage(
        _keep_frequent(counts, min_support, g).select(
            *g,
            F.array().cast("array<string>").alias("prefix"),
            F.col(ITEM).alias("last"),
            "support",
        )
    )
    if frequent.isEmpty():
        return
    yield Level(1, frequent)

    # Occurrences of the frequent singletons: the edges on frequent items.
    occurrences = cut_lineage(
        edges.join(frequent.select(*g, F.col("last").alias(ITEM)), [*g, ITEM], "left_semi").select(
            *g, BASKET, F.array().cast("array<string>").alias("prefix"), F.col(ITEM).alias("last")
        )
    )
    size = 1
    while size != max_size:
        size += 1
        frequent = cut_lineage(_keep_frequent(_grown_counts(occurrences, g, part_items), min_support, g))
        if frequent.isEmpty():
            return
        yield Level(size, frequent)
        # A larger set needs two of this size that differ in the last item only.
        if size == max_size or frequent.groupBy(*g, "prefix").count().where("count > 1").isEmpty():
            return
        occurrences = cut_lineage(_grown_occurrences(frequent, occurrences, g))


def frequent_itemsets(
    edges: DataFrame,
    min_support: Support,
    group_cols: list[str] | None = None,
    max_size: int | None = None,
    method: str = "levelwise",
) -> DataFrame:
    """Every itemset contained in at least ``min_support`` baskets, of every size.

    Returns ``(group..., itemset, size, support)`` with each itemset sorted
    ascending by code point. ``method`` is ``"levelwise"`` (default) or
    ``"fpgrowth"`` (no groups, no size cap).
    """
    g = list(group_cols or [])
    if isinstance(min_support, int) and min_support < 1:
        raise ValueError("min_support must be at least 1")
    if method == "fpgrowth":
        if g or max_size is not None or not isinstance(min_support, int):
            raise ValueError("fpgrowth mines one group with a fixed threshold")
        return frequent_itemsets_fpgrowth(edges, min_support)
    if method != "levelwise":
        raise ValueError(f"unknown mining method {method!r}")
    parts = [_as_counted(level, g) for level in mine_levels(edges, min_support, g, max_size)]
    if not parts:
        return _empty_counted(edges, g)
    return functools.reduce(DataFrame.unionByName, parts)


def frequent_itemsets_fpgrowth(edges: DataFrame, min_support: int) -> DataFrame:
    """The same table from Spark's parallel FP-growth.

    FP-growth takes a fraction and rounds ``fraction * N`` up, so the
    threshold is passed as ``(s - 0.5) / N`` to keep sets at exactly ``s``.
    """
    b = baskets(edges).select("items")
    n = b.count()
    if n == 0 or min_support > n:
        return _empty_counted(edges, [])
    model = FPGrowth(itemsCol="items", minSupport=(min_support - 0.5) / n, minConfidence=1.0).fit(b)
    return model.freqItemsets.select(
        F.array_sort("items").alias("itemset"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("support"),
    ).where(F.col("support") >= min_support)
