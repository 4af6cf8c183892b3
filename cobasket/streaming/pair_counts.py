"""Running counts of item pairs over the review stream: an incremental join of arrivals with all baskets so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobasket.functions.thresholds import support_threshold
from cobasket.operators.baskets import BASKET, ITEM, count_baskets, item_support, user_edges
from cobasket.operators.pairing import paired
from cobasket.plans.common import output_folder
from cobasket.runtime import cut_lineage
from cobasket.streaming.feed import committed_paths, per_batch_folders, review_stream, run_until_caught_up
from cobasket.streaming.keyed_table import KeyedTable

EDGES = T.StructType().add(BASKET, "string").add(ITEM, "string")
PAIRS = T.StructType().add("business_a", "string").add("business_b", "string").add("support", "long")


def new_pairs(held: DataFrame, arrived: DataFrame) -> DataFrame:
    """``(business_a, business_b, n)``: in how many baskets the pair is complete only with the ``arrived`` edges.

    ``held`` are the edges so far, with none of those that arrived. Only baskets that grow are read.
    """
    older = held.join(arrived.select(BASKET).distinct(), BASKET, "left_semi").select(BASKET, F.col(ITEM).alias("y"), F.lit(False).alias("new"))
    every = older.union(arrived.select(BASKET, ITEM, F.lit(True)))
    met = paired(arrived.select(BASKET, F.col(ITEM).alias("x")), every, [BASKET]).where(~F.col("new") | (F.col("x") < F.col("y")))
    return met.groupBy(F.least("x", "y").alias("business_a"), F.greatest("x", "y").alias("business_b")).agg(F.count("*").alias("n"))


def _greatest(pairs: DataFrame) -> DataFrame:
    """Counts only grow, so a pair's latest one is its greatest."""
    return pairs.groupBy("business_a", "business_b").agg(F.max("support").alias("support"))


def reported_pairs(spark: SparkSession, base: str) -> DataFrame:
    """The pairs at the threshold as of the latest micro-batch, also while the stream runs."""
    batches = committed_paths(spark, f"{base}/reports")
    return spark.read.schema(PAIRS).parquet(batches[max(batches)]) if batches else spark.createDataFrame([], PAIRS)


def stream_frequent_business_pairs(
    spark: SparkSession, folder: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Pairs of businesses reviewed by at least ``max(3, ceil(N / 1000))`` common users among the N read so far.

    A pair reaches the threshold only if both its businesses do. So edges (user, business) wait until their
    business is at the threshold. Each micro-batch pairs the edges that need wait no longer with these users'
    other paired edges, writes the new counts of the pairs concerned, and reports all pairs at the threshold.
    """
    base = output_folder(spark, "stream_frequent_pairs", out_dir)
    edges = KeyedTable(f"{base}/edges", EDGES, DataFrame.distinct)
    paired_edges = KeyedTable(f"{base}/paired_edges", EDGES, DataFrame.distinct)
    counts = KeyedTable(f"{base}/pairs", PAIRS, _greatest)
    report = per_batch_folders(f"{base}/reports")

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        edges.upsert(user_edges(batch).join(edges.read(session), [BASKET, ITEM], "left_anti"), batch_id)
        known = edges.read(session)
        s = support_threshold(count_baskets(known), 1000, 3)
        frequent = item_support(known).where(F.col("support") >= s)
        held = paired_edges.read(session)
        ready = known.join(frequent, ITEM, "left_semi").join(held, [BASKET, ITEM], "left_anti")
        ready = cut_lineage(ready.select(BASKET, ITEM))
        changed = new_pairs(held, ready).join(counts.read(session), ["business_a", "business_b"], "left")
        support = (F.col("n") + F.coalesce("support", F.lit(0))).alias("support")
        # The paired edges come last: until they are recorded, a repeated batch finds the same ones ready.
        counts.upsert(changed.select("business_a", "business_b", support), batch_id)
        paired_edges.upsert(ready, batch_id)
        report(counts.read(session).where(F.col("support") >= s), batch_id)

    rows = review_stream(spark, folder, max_files_per_trigger=max_files_per_trigger).select("user_id", "business_id")
    run_until_caught_up(rows.writeStream.foreachBatch(sink), f"{base}/checkpoint")
    return reported_pairs(spark, base)
