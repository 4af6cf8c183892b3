"""Frequent sequences: items that many baskets took up in the same order.

Every item has one time per basket, so a basket holds a sequence at most once, and holds one of
three or more items exactly if it holds both the part without the last and the part without the first.
Sequences of the next length therefore come from joining such parts that a basket
holds and that agree in the middle. Only the numbers of sequences travel with the
baskets, and no basket is ever gathered into one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.operators.baskets import BASKET, ITEM
from cobasket.operators.pairing import PART_ROWS, paired
from cobasket.runtime import cut_lineage


def _numbered(sequences: DataFrame) -> DataFrame:
    return cut_lineage(sequences.withColumn("id", F.monotonically_increasing_id()))


def frequent_sequences(visits: DataFrame, min_support: int, part_rows: int = PART_ROWS) -> DataFrame:
    """``(sequence, length, support)`` of all sequences that at least ``min_support`` baskets hold.

    ``visits`` has basket_id, item and the time ``at``, once for each basket and item. A basket holds a sequence
    if its times strictly increase along it; other items may lie between, and equal times are in no order.
    """
    enough = F.col("support") >= min_support
    singles = visits.groupBy(ITEM).agg(F.count("*").alias("support")).where(enough)
    found = _numbered(singles.select(F.array(ITEM).alias("sequence"), "support"))
    levels = [found]
    held = cut_lineage(visits.join(found.select(F.col("sequence")[0].alias(ITEM), "id"), ITEM).select(BASKET, "id", "at"))
    before = held.select(BASKET, F.col("id").alias("head"), F.col("at").alias("head_at"))
    after = held.select(BASKET, F.col("id").alias("tail"), F.col("at").alias("tail_at"))
    grown = paired(before, after, [BASKET], part_rows).where("head_at < tail_at").select(BASKET, "head", "tail")
    while True:
        # A sequence is its beginning, all but the last item, and its end, all but the first.
        frequent = _numbered(grown.groupBy("head", "tail").agg(F.count("*").alias("support")).where(enough))
        if frequent.isEmpty():
            break
        held = cut_lineage(grown.join(frequent.drop("support"), ["head", "tail"]))
        heads = found.select(F.col("id").alias("head"), F.col("sequence").alias("first"))
        tails = found.select(F.col("id").alias("tail"), F.element_at("sequence", -1).alias("last"))
        named = frequent.join(heads, "head").join(tails, "tail")
        found = cut_lineage(named.select(F.concat("first", F.array("last")).alias("sequence"), "support", "id"))
        levels.append(found)
        before = held.select(BASKET, F.col("tail").alias("middle"), F.col("id").alias("head"))
        after = held.select(BASKET, F.col("head").alias("middle"), F.col("id").alias("tail"))
        grown = paired(before, after, [BASKET, "middle"], part_rows).select(BASKET, "head", "tail")
    return reduce(DataFrame.union, levels).select("sequence", F.size("sequence").alias("length"), "support")
