"""Two-pass mining (SON): mine each chunk of baskets at its share of the threshold,
then count every locally frequent set exactly over all baskets.

Any itemset frequent overall is frequent in at least one chunk, so the union
of the chunks' results holds the answer; the second pass removes the rest.
A chunk is any column that splits the baskets: a hash of the basket id, a
segment of users. Chunks are mined together, as groups of one level-wise run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.functions.thresholds import scaled_threshold_col
from cobasket.operators.baskets import BASKET, ITEM
from cobasket.operators.containment import itemset_support
from cobasket.operators.mining import frequent_itemsets
from cobasket.runtime import cut_lineage


def first_char_chunk(n_chunks: int) -> Column:
    """Chunk of a basket: the code point of its id's first character, modulo ``n_chunks``."""
    return F.pmod(F.ascii(F.col(BASKET)), F.lit(n_chunks)).cast("int")


def hashed_chunk(n_chunks: int) -> Column:
    """Chunk of a basket from a 64-bit hash of its id: even chunks for any id shape."""
    return F.pmod(F.xxhash64(F.col(BASKET)), F.lit(n_chunks)).cast("int")


def with_chunks(edges: DataFrame, chunk: Column) -> DataFrame:
    return edges.withColumn("chunk_id", chunk)


def chunk_thresholds(chunked_edges: DataFrame, min_support: int) -> DataFrame:
    """``(chunk_id, n_baskets, local_support)`` with local_support = ceil(n_baskets * s / N)."""
    per_chunk = chunked_edges.groupBy("chunk_id").agg(F.count_distinct(BASKET).alias("n_baskets"))
    total = per_chunk.agg(F.sum("n_baskets")).scalar()
    return per_chunk.select(
        "chunk_id",
        F.col("n_baskets").cast("long").alias("n_baskets"),
        scaled_threshold_col(F.col("n_baskets"), total, F.lit(min_support)).alias("local_support"),
    )


def local_frequent_itemsets(chunked_edges: DataFrame, min_support: int) -> DataFrame:
    """``(chunk_id, itemset, size, support)``: each chunk mined at its own threshold (pass 1)."""
    thresholds = chunk_thresholds(chunked_edges, min_support).select(
        "chunk_id", F.col("local_support").alias("min_support")
    )
    return frequent_itemsets(chunked_edges, thresholds, ["chunk_id"])


def candidate_itemsets(local: DataFrame) -> DataFrame:
    """``(itemset, size, n_chunks)``: the distinct union of the chunks' frequent sets."""
    return local.groupBy("itemset").agg(
        F.first("size").alias("size"), F.count_distinct("chunk_id").cast("int").alias("n_chunks")
    )


def son(edges: DataFrame, min_support: int, chunk: Column) -> tuple[DataFrame, DataFrame]:
    """The candidates of all chunks, and those frequent over all baskets, which don't depend on the chunking."""
    candidates = cut_lineage(candidate_itemsets(local_frequent_itemsets(with_chunks(edges, chunk), min_support)))
    counted = itemset_support(edges.select(BASKET, ITEM), candidates)
    return candidates, counted.where(F.col("support") >= min_support)
