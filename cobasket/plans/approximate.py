"""Fast or bounded-memory views of the review baskets: similarity, heavy hitters, estimates, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.functions.thresholds import ceil_div, support_threshold
from cobasket.operators.approx import approx_distinct, hash_sample, heavy_hitters
from cobasket.operators.baskets import BASKET, ITEM, count_baskets, user_edges
from cobasket.operators.mining import frequent_itemsets
from cobasket.operators.similarity import jaccard_pairs
from cobasket.runtime import cut_lineage
from cobasket.sources import tables


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return tables.reviews(spark, folder, ["user_id", "business_id"])


def similar_businesses(spark: SparkSession, folder: str, min_jaccard: float = 0.1, min_common: int = 3) -> DataFrame:
    """Business pairs whose reviewer sets overlap: at least 3 common users and Jaccard >= 0.1."""
    pairs = _pairs(spark, folder).dropna()
    edges = pairs.select(F.col("business_id").alias(BASKET), F.col("user_id").alias(ITEM))
    return jaccard_pairs(edges, min_jaccard, min_common).select(
        F.col("a").alias("business_a"),
        F.col("b").alias("business_b"),
        F.col("common").cast("long").alias("common_users"),
        F.col("jaccard").cast("double").alias("jaccard"),
    )


def approx_reviewers_per_business(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reviewers of every business (HyperLogLog, 1% standard error)."""
    rows = _pairs(spark, folder).where(F.col("business_id").isNotNull())
    return approx_distinct(rows, "business_id", "user_id", rsd).select(
        "business_id", F.col("estimate").cast("long").alias("n_users_estimate")
    )


def approx_frequent_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses reviewed by many distinct users, counted with Misra-Gries summaries.

    With N users, s = max(10, ceil(N / 100)) and error e = ceil(N / 2000):
    every business with at least s users is reported, none with fewer than
    s - e, and each estimate undercounts by at most e.
    """
    edges = cut_lineage(user_edges(_pairs(spark, folder)))
    n = count_baskets(edges)
    s, e = support_threshold(n), ceil_div(n, 2000)
    found = heavy_hitters(edges.select(F.col(ITEM).alias("business_id")), ["business_id"], e)
    return found.where(F.col("estimate") >= s - e).select(
        "business_id", F.col("estimate").cast("long").alias("support_estimate")
    )


def approx_frequent_business_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Business pairs co-reviewed by many users, counted with Misra-Gries summaries.

    With N user baskets, s = max(3, ceil(N / 1000)) and e = ceil(N / 5000).
    A pair reaching s needs both businesses to reach s, so baskets are first
    cut to those businesses (an exact count); the pairs of each basket go
    straight into each task's summary and are never written. Every pair with support >= s is reported, none
    below s - e, and estimates undercount by at most e.
    """
    edges = cut_lineage(user_edges(_pairs(spark, folder)))
    n = count_baskets(edges)
    s, e = support_threshold(n, 1000, 3), ceil_div(n, 5000)
    frequent = edges.groupBy(ITEM).agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= s)
    kept = cut_lineage(edges.join(frequent.select(ITEM), ITEM, "left_semi"))
    sizes = kept.groupBy(BASKET).count()
    total = sizes.agg(F.sum(F.expr("count * (count - 1) div 2"))).first()[0] or 0
    a, b = kept.alias("a"), kept.alias("b")
    pairs = a.join(b, (F.col(f"a.{BASKET}") == F.col(f"b.{BASKET}")) & (F.col(f"a.{ITEM}") < F.col(f"b.{ITEM}"))).select(
        F.col(f"a.{ITEM}").alias("business_a"), F.col(f"b.{ITEM}").alias("business_b")
    )
    found = heavy_hitters(pairs, ["business_a", "business_b"], e, total)
    return found.where(F.col("estimate") >= s - e).select(
        "business_a", "business_b", F.col("estimate").cast("long").alias("support_estimate")
    )


def sampled_business_sets(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Frequent business sets estimated from a hash sample of users.

    Whole baskets of a ``fraction`` of users are picked while reading and mined at the usual threshold for
    their number; ``support_estimate`` scales the sample support back up. A first look at very large data, not
    an exact answer: sets near the threshold can be missed or added.
    """
    sample = cut_lineage(user_edges(hash_sample(_pairs(spark, folder), "user_id", fraction, seed)))
    mined = frequent_itemsets(sample, support_threshold(count_baskets(sample)))
    return mined.select(
        "itemset",
        "size",
        F.col("support").alias("sample_support"),
        (F.col("support") / F.lit(fraction)).alias("support_estimate"),
    )


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the exact job returns; the tests compare the job with it.

SIMILAR_BUSINESSES_SQL = """
WITH e AS (
  SELECT DISTINCT business_id AS b, user_id AS u FROM reviews
  WHERE business_id IS NOT NULL AND user_id IS NOT NULL
), n AS (SELECT b, count(*) AS n FROM e GROUP BY b),
c AS (SELECT x.b AS a, y.b AS b, count(*) AS common FROM e x JOIN e y ON x.u = y.u AND x.b < y.b GROUP BY x.b, y.b)
SELECT c.a AS business_a, c.b AS business_b, c.common::BIGINT AS common_users,
       c.common::DOUBLE / (na.n + nb.n - c.common) AS jaccard
FROM c JOIN n na ON na.b = c.a JOIN n nb ON nb.b = c.b
WHERE c.common >= 3 AND c.common::DOUBLE / (na.n + nb.n - c.common) >= 0.1"""
