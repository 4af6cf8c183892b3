"""Baskets and frequent itemsets straight from the review table.

Case 1 baskets are the businesses each user reviewed; case 2 baskets are the
users who reviewed each business. Rows with a null id are left out and a
repeated pair counts once. The threshold is ``max(10, ceil(N / 100))`` for
``N`` baskets unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.functions.thresholds import support_threshold, support_threshold_col
from cobasket.operators.baskets import (
    BASKET,
    ITEM,
    basket_sizes,
    baskets,
    business_edges,
    count_baskets,
    keep_large_baskets,
    user_edges,
)
from cobasket.operators.mining import frequent_itemsets
from cobasket.plans.common import output_folder, save_table
from cobasket.runtime import cut_lineage
from cobasket.sources import tables

ACTIVE_K = 10


def review_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """(user_id, business_id) of every review row; only the two id columns are scanned."""
    return tables.reviews(spark, folder, ["user_id", "business_id"])


def user_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the distinct businesses it reviewed, sorted by code point."""
    return baskets(user_edges(review_pairs(spark, folder)))


def business_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Per business, the distinct users who reviewed it, sorted by code point."""
    return baskets(business_edges(review_pairs(spark, folder)))


def active_user_baskets(spark: SparkSession, folder: str, k: int = ACTIVE_K) -> DataFrame:
    """User baskets with more than ``k`` distinct businesses."""
    return baskets(keep_large_baskets(user_edges(review_pairs(spark, folder)), k))


def basket_counts(spark: SparkSession, folder: str, k: int = ACTIVE_K) -> DataFrame:
    """The basket totals N and their thresholds for users, businesses and active users."""
    pairs = review_pairs(spark, folder)
    users = basket_sizes(user_edges(pairs)).agg(
        F.count(F.lit(1)).alias("user"),
        F.count(F.when(F.col("n_items") > k, 1)).alias("active_user"),
    )
    user_rows = users.select(
        F.explode(
            F.array(
                F.struct(F.lit("user").alias("kind"), F.col("user").alias("n_baskets")),
                F.struct(F.lit("active_user").alias("kind"), F.col("active_user").alias("n_baskets")),
            )
        ).alias("t")
    ).select("t.kind", "t.n_baskets")
    business_rows = business_edges(pairs).agg(
        F.lit("business").alias("kind"), F.count_distinct(BASKET).alias("n_baskets")
    )
    return user_rows.unionByName(business_rows).select(
        "kind",
        F.col("n_baskets").cast("long").alias("n_baskets"),
        support_threshold_col(F.col("n_baskets")).alias("threshold"),
    )


def basket_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many baskets have each distinct-item count, in both directions."""
    pairs = review_pairs(spark, folder)
    parts = []
    for kind, edges in (("user", user_edges(pairs)), ("business", business_edges(pairs))):
        parts.append(
            basket_sizes(edges)
            .groupBy("n_items")
            .agg(F.count(F.lit(1)).alias("n_baskets"))
            .select(F.lit(kind).alias("kind"), "n_items", "n_baskets")
        )
    return parts[0].unionByName(parts[1])


def _frequent_singletons(edges: DataFrame, id_name: str) -> DataFrame:
    n = count_baskets(edges)
    s = support_threshold(n)
    return (
        edges.groupBy(ITEM)
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") >= s)
        .select(F.col(ITEM).alias(id_name), "support")
    )


def frequent_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses reviewed by at least s distinct users: level 1 of case 1."""
    return _frequent_singletons(user_edges(review_pairs(spark, folder)), "business_id")


def frequent_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users who reviewed at least s distinct businesses: level 1 of case 2."""
    return _frequent_singletons(business_edges(review_pairs(spark, folder)), "user_id")


def mine_edges(edges: DataFrame, divisor: int = 100, floor: int = 10, method: str = "levelwise") -> DataFrame:
    """All frequent itemsets of an edge list at ``max(floor, ceil(N / divisor))``."""
    edges = cut_lineage(edges)
    s = support_threshold(count_baskets(edges), divisor, floor)
    return frequent_itemsets(edges, s, method=method)


def mine_review_business_sets(
    spark: SparkSession, folder: str, out_dir: str | None = None, method: str = "levelwise"
) -> DataFrame:
    """Frequent business sets of user baskets, written as a table of itemset, size, support."""
    result = mine_edges(user_edges(review_pairs(spark, folder)), method=method)
    return save_table(result, output_folder(spark, "business_sets", out_dir) + "/itemsets")


def mine_review_user_sets(
    spark: SparkSession, folder: str, out_dir: str | None = None, method: str = "levelwise"
) -> DataFrame:
    """Frequent user sets of business baskets, the most popular business included in full."""
    result = mine_edges(business_edges(review_pairs(spark, folder)), method=method)
    return save_table(result, output_folder(spark, "user_sets", out_dir) + "/itemsets")


def mine_review_active_user_sets(
    spark: SparkSession, folder: str, k: int = ACTIVE_K, method: str = "levelwise"
) -> DataFrame:
    """Frequent business sets among users with more than ``k`` distinct businesses."""
    return mine_edges(keep_large_baskets(user_edges(review_pairs(spark, folder)), k), method=method)


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what each job returns; the tests compare the jobs with it.

_USER_EDGES_SQL = """
SELECT DISTINCT user_id AS basket_id, business_id AS item FROM reviews
WHERE user_id IS NOT NULL AND business_id IS NOT NULL"""

_BUSINESS_EDGES_SQL = """
SELECT DISTINCT business_id AS basket_id, user_id AS item FROM reviews
WHERE user_id IS NOT NULL AND business_id IS NOT NULL"""

_ACTIVE_EDGES_SQL = f"""
SELECT * FROM ({_USER_EDGES_SQL}) WHERE basket_id IN (
  SELECT basket_id FROM ({_USER_EDGES_SQL}) GROUP BY basket_id HAVING count(*) > 10)"""

_BASKETS_SQL_TEMPLATE = """
SELECT basket_id, list_sort(list(item)) AS items, count(*)::INT AS n_items
FROM ({edges}) GROUP BY basket_id"""

USER_BASKETS_SQL = _BASKETS_SQL_TEMPLATE.format(edges=_USER_EDGES_SQL)
BUSINESS_BASKETS_SQL = _BASKETS_SQL_TEMPLATE.format(edges=_BUSINESS_EDGES_SQL)
ACTIVE_USER_BASKETS_SQL = _BASKETS_SQL_TEMPLATE.format(edges=_ACTIVE_EDGES_SQL)

BASKET_COUNTS_SQL = f"""
WITH c AS (
  SELECT 'user' AS kind, count(DISTINCT basket_id) AS n FROM ({_USER_EDGES_SQL})
  UNION ALL SELECT 'business', count(DISTINCT basket_id) FROM ({_BUSINESS_EDGES_SQL})
  UNION ALL SELECT 'active_user', count(DISTINCT basket_id) FROM ({_ACTIVE_EDGES_SQL})
)
SELECT kind, n::BIGINT AS n_baskets, greatest(10, (n + 99) // 100)::BIGINT AS threshold FROM c"""

BASKET_SIZE_HISTOGRAM_SQL = f"""
SELECT kind, n_items::INT AS n_items, count(*)::BIGINT AS n_baskets FROM (
  SELECT 'user' AS kind, basket_id, count(*) AS n_items FROM ({_USER_EDGES_SQL}) GROUP BY basket_id
  UNION ALL
  SELECT 'business', basket_id, count(*) FROM ({_BUSINESS_EDGES_SQL}) GROUP BY basket_id
) GROUP BY kind, n_items"""

_FREQUENT_SINGLES_SQL_TEMPLATE = """
WITH e AS ({edges}), t AS (SELECT greatest(10, (count(DISTINCT basket_id) + 99) // 100) AS s FROM e)
SELECT item AS {name}, count(*)::BIGINT AS support FROM e GROUP BY item
HAVING count(*) >= (SELECT s FROM t)"""

FREQUENT_BUSINESSES_SQL = _FREQUENT_SINGLES_SQL_TEMPLATE.format(edges=_USER_EDGES_SQL, name="business_id")
FREQUENT_USERS_SQL = _FREQUENT_SINGLES_SQL_TEMPLATE.format(edges=_BUSINESS_EDGES_SQL, name="user_id")

# Every itemset in at least s baskets, grown one item at a time over the
# baskets that hold its smaller part (a recursive CTE).
FREQUENT_SETS_SQL_TEMPLATE = """
WITH RECURSIVE edges AS ({edges}),
t AS (SELECT {threshold} AS s FROM edges),
grown(basket_id, itemset, last_item, support) AS (
  SELECT basket_id, [item], item, count(*) OVER (PARTITION BY item)
  FROM edges
  QUALIFY count(*) OVER (PARTITION BY item) >= (SELECT s FROM t)
  UNION ALL
  SELECT g.basket_id, list_append(g.itemset, e.item), e.item,
         count(*) OVER (PARTITION BY g.itemset, e.item)
  FROM grown g JOIN edges e ON e.basket_id = g.basket_id AND e.item > g.last_item
  QUALIFY count(*) OVER (PARTITION BY g.itemset, e.item) >= (SELECT s FROM t)
)
SELECT DISTINCT itemset, len(itemset)::INT AS size, support::BIGINT AS support FROM grown"""

DEFAULT_THRESHOLD_SQL = "greatest(10, (count(DISTINCT basket_id) + 99) // 100)"

BUSINESS_SETS_SQL = FREQUENT_SETS_SQL_TEMPLATE.format(edges=_USER_EDGES_SQL, threshold=DEFAULT_THRESHOLD_SQL)
USER_SETS_SQL = FREQUENT_SETS_SQL_TEMPLATE.format(edges=_BUSINESS_EDGES_SQL, threshold=DEFAULT_THRESHOLD_SQL)
ACTIVE_USER_SETS_SQL = FREQUENT_SETS_SQL_TEMPLATE.format(edges=_ACTIVE_EDGES_SQL, threshold=DEFAULT_THRESHOLD_SQL)
