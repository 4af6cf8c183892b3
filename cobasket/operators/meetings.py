"""Pairs of baskets that took up the same items at nearly the same time.

Pairing everybody who comes to a popular item is quadratic in its visits. But whoever meets at ``k``
items also meets at one that is, for both, not among their ``k - 1`` most popular ones. So each basket
sets its most popular items aside: ``k - 2`` of them, and one more if that one costs more than it tells.
Pairs are found at the other items only. Those that could still reach ``k`` are looked up at the items set aside.

Time is cut into spans as long as two visits may lie apart. Of all visits of a basket to an item within a span,
only the first and the last matter, so frequent visitors don't multiply the work. Ids are long next to that,
so numbers stand for them until the pairs are known.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobasket.operators.baskets import BASKET, ITEM
from cobasket.operators.pairing import PART_ROWS, paired
from cobasket.runtime import stage

# Looking up one pair at the items set aside costs about as much as finding so many meetings.
LOOKUP_COST = 5


def _visit_spans(visits: DataFrame, length: int) -> DataFrame:
    """``(basket_id, item, span, first, last)`` in microseconds; ``span`` is the start of a span of ``length``."""
    since_1970 = F.col("at") - F.lit("1970-01-01").cast("timestamp_ntz")
    time = (since_1970.cast("interval second").cast("decimal(18, 6)") * 1_000_000).cast("long")
    timed = visits.select(BASKET, ITEM, time.alias("time")).dropna()
    span = F.col("time") - F.pmod("time", F.lit(length))
    return timed.groupBy(BASKET, ITEM, span.alias("span")).agg(F.min("time").alias("first"), F.max("time").alias("last"))


def _numbered_visits(spans: DataFrame, k: int) -> DataFrame:
    """``spans`` of the baskets with ``k`` items or more, with numbers for items and, as ``basket``, for baskets.

    ``aside`` tells whether the basket sets the item aside and ``n_aside`` how many items it sets aside.
    One row of each basket is marked as ``lead``.
    """
    spans = stage(spans, "visit_spans")
    items = spans.groupBy(ITEM).agg(F.count("*").alias("n")).withColumn("number", F.monotonically_increasing_id())
    own = Window.partitionBy(BASKET)
    by_popularity = own.orderBy(F.desc("n"), "number")
    costly = (F.col("place") == k - 1) & (F.col("n") > LOOKUP_COST * F.col("n_after"))
    ranked = (
        spans.join(stage(items, "visited_items"), ITEM)
        .withColumn("place", F.dense_rank().over(by_popularity))
        .withColumn("n_after", F.sum("n").over(own) - F.sum("n").over(by_popularity))
        .withColumn("n_aside", F.greatest(F.max(costly.cast("int")).over(own) + (k - 2), F.lit(0)))
        .withColumn("n_items", F.max("place").over(own))
        .where(F.col("n_items") >= k)
    )
    # Each basket is whole within one task here, and what is written is never numbered again.
    numbered = ranked.withColumn("row", F.monotonically_increasing_id()).withColumn("basket", F.min("row").over(own))
    return stage(
        numbered.select(
            BASKET,
            "basket",
            (F.col("row") == F.col("basket")).alias("lead"),
            F.col("number").alias(ITEM),
            "span",
            "first",
            "last",
            (F.col("place") <= F.col("n_aside")).alias("aside"),
            "n_aside",
        ),
        "numbered_visits",
    )


def _side(visits: DataFrame, side: str, *more: str) -> DataFrame:
    """``visits`` as one side of a join: what belongs to the basket is named after ``side``."""
    own = [F.col(c).alias(f"{side}_{c}") for c in ("first", "last", *more)]
    return visits.select(F.col("basket").alias(side), ITEM, "span", *own)


def _near(limit: int) -> Column:
    """Whether some visits of ``a`` and ``b`` in the same or in neighbouring spans are at most ``limit`` apart."""
    return F.greatest(F.col("a_first") - F.col("b_last"), F.col("b_first") - F.col("a_last")) <= limit


def _candidates(visits: DataFrame, k: int, length: int, limit: int, part_rows: int) -> DataFrame:
    """``(a, b, n)``: at how many items two baskets meet that neither sets aside, if they could meet at ``k`` in all."""
    others = visits.where("not aside")
    later = F.explode(F.array(F.lit(0), F.lit(length))).alias("later")
    first = _side(others, "a", "n_aside").select("*", later).withColumn("span", F.col("span") + F.col("later"))
    # Within one span each two baskets meet twice; one of these is enough.
    other = F.when(F.col("later") == 0, F.col("a") < F.col("b")).otherwise(F.col("a") != F.col("b"))
    met = paired(first, _side(others, "b", "n_aside"), [ITEM, "span"], part_rows).where(other & _near(limit))
    n_aside = F.greatest("a_n_aside", "b_n_aside").alias("n_aside")
    return (
        met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), ITEM, n_aside)
        .repartition("a", "b")
        .distinct()
        .groupBy("a", "b", "n_aside")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") + F.col("n_aside") >= k)
        .drop("n_aside")
    )


def _met_aside(pairs: DataFrame, visits: DataFrame, length: int, limit: int) -> DataFrame:
    """``(a, b, more)``: at how many items the ``pairs`` meet that at least one of the two sets aside."""
    held = visits.groupBy("basket", ITEM, "aside").agg(F.count("*").alias("n_spans"))
    # The basket with fewer spans at an item is looked up first.
    x, y = (F.struct(F.col(f"{side}_spans").alias("n"), F.col(side).alias("basket")) for side in "xy")
    asked = (
        pairs.select(F.col("a").alias("x"), F.col("b").alias("y"))
        .union(pairs.select("b", "a"))
        .join(held.where("aside").select(F.col("basket").alias("x"), ITEM, F.col("n_spans").alias("x_spans")), "x")
        .join(held.select(F.col("basket").alias("y"), ITEM, F.col("n_spans").alias("y_spans")), ["y", ITEM])
        .select(F.least(x, y)["basket"].alias("a"), F.greatest(x, y)["basket"].alias("b"), ITEM)
        .distinct()
    )
    around = F.explode(F.array(*(F.col("span") + d for d in (-length, 0, length))))
    return (
        asked.join(_side(visits, "a"), ["a", ITEM])
        .withColumn("span", around)
        .join(_side(visits, "b"), ["b", ITEM, "span"])
        .where(_near(limit))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), ITEM)
        .distinct()
        .groupBy("a", "b")
        .agg(F.count("*").alias("more"))
    )


def repeated_meetings(
    visits: DataFrame, within: datetime.timedelta, min_items: int, part_rows: int = PART_ROWS
) -> DataFrame:
    """``(a, b, n_items)`` of all two baskets ``a < b`` that meet at ``min_items`` items or more.

    ``visits`` has basket_id, item and the time ``at`` (without zone), possibly several for a basket and item. Two baskets meet at an
    item if some two of their times there are at most ``within`` apart.
    """
    limit = within // datetime.timedelta(microseconds=1)
    length = max(limit, 1)
    numbered = _numbered_visits(_visit_spans(visits, length), min_items)
    pairs = stage(_candidates(numbered, min_items, length, limit, part_rows), "meeting_pairs")
    n_items = F.col("n") + F.coalesce("more", F.lit(0))
    found = pairs.join(_met_aside(pairs, numbered, length, limit), ["a", "b"], "left").withColumn("n_items", n_items)
    found = found.where(F.col("n_items") >= min_items)
    for side in ("a", "b"):
        names = numbered.where("lead").select(F.col("basket").alias(side), F.col(BASKET).alias(f"{side}_id"))
        found = found.join(names, side)
    return found.select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b"), "n_items")
