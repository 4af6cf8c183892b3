"""Choosing items that together lie in the most baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.operators.baskets import BASKET, ITEM, baskets, item_support
from cobasket.runtime import stage

# Baskets that hold the same candidates are counted together, so a long list costs little; a short one is used up sooner.
CANDIDATES_PER_CHOICE = 8


def widest_cover(edges: DataFrame, k: int) -> DataFrame:
    """``(rank, item, n_baskets, n_new, n_reached)`` of up to ``k`` items, chosen one after another.

    Each choice is the item in the most baskets that no earlier one lies in, ties by smallest item; it ends early when
    no basket is left. ``edges`` holds distinct ``(basket_id, item)`` rows.

    An item's count of baskets not yet reached never grows. So the items with the highest counts are compared among
    themselves for as long as the best of them comes before the first item left out, as that one was counted. Only then
    are the edges of reached baskets dropped and all items counted again.
    """
    spark = edges.sparkSession
    left = stage(edges.select(BASKET, ITEM), "edges")
    sizes = stage(item_support(left), "sizes")
    counts, chosen, reached = sizes, [], 0
    while len(chosen) < k:
        n = CANDIDATES_PER_CHOICE * k
        ranked = [(-r["support"], r[ITEM]) for r in counts.orderBy(F.desc("support"), ITEM).limit(n + 1).collect()]
        if not ranked:
            break
        left_out = ranked[n] if len(ranked) > n else None
        candidates = spark.createDataFrame([(item,) for _, item in ranked[:n]], f"{ITEM} string")
        held = baskets(left.join(F.broadcast(candidates), ITEM, "left_semi"))
        held = stage(held.groupBy("items").agg(F.count("*").alias("n")), "held")
        picked = []
        while len(chosen) < k:
            new = held.where(~F.arrays_overlap("items", F.lit(picked).cast("array<string>")))
            new = new.select(F.explode("items").alias(ITEM), "n").groupBy(ITEM).agg(F.sum("n").alias("support"))
            best = new.orderBy(F.desc("support"), ITEM).first()
            if best is None or left_out and (-best["support"], best[ITEM]) > left_out:
                break
            reached += best["support"]
            picked.append(best[ITEM])
            chosen.append((len(chosen) + 1, best[ITEM], best["support"], reached))
        if len(chosen) == k or not left_out:
            break
        covered = left.where(F.col(ITEM).isin(picked)).select(BASKET)
        left = stage(left.join(covered, BASKET, "left_anti"), "edges")
        counts = item_support(left)
    picks = spark.createDataFrame(chosen, f"rank int, {ITEM} string, n_new long, n_reached long")
    return sizes.join(F.broadcast(picks), ITEM).select("rank", ITEM, F.col("support").alias("n_baskets"), "n_new", "n_reached")
