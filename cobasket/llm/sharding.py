"""Cuts a corpus into shards of nearly equal bytes that keep similar metadata together.

A k-d tree: the documents are split at the weighted median of the metadata dimension along
which they spread the widest, and each half again, until a part holds one shard's bytes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobasket.llm.common import text_hash
from cobasket.llm.cuts import KEY_BITS, per_group, weighted_cuts
from cobasket.runtime import stage

DIMENSIONS = ("source", "lang", "doc_id")
PLACE_BITS = 20


def _size(text: str = "text") -> Column:
    return (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + 1).cast("long")


def _place(docs: DataFrame, column: str, low, high) -> Column:
    """Where a row lies along a dimension, 0 to 2^20 - 1: numbers by value, anything else by hash; null is 0."""
    if isinstance(docs.schema[column].dataType, T.NumericType):
        spread = float(high - low) if high is not None and high > low else 1.0
        at = (F.col(column) - F.lit(low)) / spread * (2**PLACE_BITS - 1)
    else:
        at = F.shiftrightunsigned(F.xxhash64(F.lit(column), F.col(column)), 64 - PLACE_BITS)
        at = F.when(F.col(column).isNotNull(), at)
    return F.coalesce(F.floor(at), F.lit(0)).cast("long")


def shard_documents(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int | None = None,
    dimensions: tuple[str, ...] = DIMENSIONS,
) -> DataFrame:
    """``docs`` with size (bytes of text plus 1), shard and slot, the row's gapless place in its shard from 0.

    Give the number of ``shards`` or the ``target_bytes`` of one. Every row goes to one shard, null and empty
    texts with size 1. Rows that agree in a dimension are told apart by a hash of id and text, so even a
    source that holds most rows is split evenly; only rows equal in both stay together. A document
    larger than a shard makes that shard larger. Columns of the result's names are replaced.
    """
    numeric = [d for d in dimensions if isinstance(docs.schema[d].dataType, T.NumericType)]
    limits = docs.agg(
        F.sum(_size()).alias("bytes"), *(f(d).alias(f"{n}_{d}") for d in numeric for n, f in (("low", F.min), ("high", F.max)))
    ).first()
    leaves = shards or max(1, math.ceil((limits["bytes"] or 0) / target_bytes))
    places = [_place(docs, d, *((limits[f"low_{d}"], limits[f"high_{d}"]) if d in numeric else (0, 0))) for d in dimensions]
    tie_bits = KEY_BITS - PLACE_BITS
    tie = F.shiftrightunsigned(F.xxhash64(F.lit(3), "doc_id", text_hash()), 64 - tie_bits)
    placed = docs.withColumns(
        {
            "size": _size(),
            "__tie": tie,
            "__keys": F.array(*(F.shiftleft(p, tie_bits).bitwiseOR(tie) for p in places)),
        }
    )
    rows = stage(placed.select(F.col("size").alias("weight"), "__keys"), "shards")

    # A node is (first shard, number of shards); __node is its place in the list.
    nodes, node = [(0, leaves)], F.lit(0)
    while any(n > 1 for _, n in nodes):
        at = rows.withColumn("grp", node)
        spans = [f(F.shiftright(F.get("__keys", F.lit(i)), tie_bits)) for i in range(len(dimensions)) for f in (F.min, F.max)]
        spans = {r[0]: r[1:] for r in at.groupBy("grp").agg(*spans, F.sum("weight")).collect()}
        spans = [spans.get(i, (0,) * (2 * len(dimensions) + 1)) for i in range(len(nodes))]
        widest = [max(range(len(dimensions)), key=lambda d: s[2 * d + 1] - s[2 * d]) for s in spans]
        halves = [s[-1] * (n // 2) / n for s, (_, n) in zip(spans, nodes)]
        key = F.get("__keys", per_group(widest, F.col("grp")).cast("int"))
        cuts = weighted_cuts(at.select("grp", key.alias("key"), "weight"), halves)
        split, below, above = [], [], []
        for first, n in nodes:
            below.append(len(split))
            split.append((first, max(1, n // 2)))
            if n > 1:
                above.append(len(split))
                split.append((first + n // 2, n - n // 2))
            else:
                above.append(below[-1])
        key = F.get("__keys", per_group(widest, node).cast("int"))
        side = F.when(key < per_group(cuts, node), per_group(below, node)).otherwise(per_group(above, node))
        nodes, rows = split, rows.withColumn("__node", side.cast("int"))
        placed = placed.withColumn("__node", side.cast("int"))
        node = F.col("__node")
    placed = placed.withColumn("shard", per_group([first for first, _ in nodes], node).cast("int"))
    return _with_slots(placed, rows.count(), leaves).drop("__tie", "__keys", "__node")


def _with_slots(placed: DataFrame, rows: int, shards: int) -> DataFrame:
    """Number the rows of each shard in two steps, so that no task sorts more than about the root of a shard's rows."""
    parts = max(1, math.isqrt(rows // shards))
    placed = placed.withColumn("__part", (F.col("__tie") % parts).cast("int"))
    sizes = placed.groupBy("shard", "__part").agg(F.count("*").alias("__n"))
    before = "coalesce(sum(__n) over (partition by shard order by __part rows between unbounded preceding and 1 preceding), 0)"
    starts = sizes.select("shard", "__part", F.expr(before).alias("__start"))
    numbered = placed.withColumn("__row", F.expr("row_number() over (partition by shard, __part order by __tie, doc_id)"))
    return (
        numbered.join(starts, ["shard", "__part"])
        .withColumn("slot", (F.col("__start") + F.col("__row") - 1).cast("long"))
        .drop("__part", "__row", "__start")
    )
