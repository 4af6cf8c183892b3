"""How businesses stand with reviewers: reach, shared audiences, centrality, votes and ratings.

Repeated review rows change nothing. Reviews with a null id are left out, except where a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobasket.functions.text import category_tokens
from cobasket.functions.thresholds import ceil_div, support_threshold
from cobasket.operators.as_of import totals_before
from cobasket.operators.baskets import BASKET, ITEM, basket_edges, business_edges, count_baskets, user_edges
from cobasket.operators.containment import containing_baskets
from cobasket.operators.coverage import widest_cover
from cobasket.operators.extract import latest_versions
from cobasket.operators.graph import centrality, connected_components
from cobasket.operators.mining import frequent_itemsets
from cobasket.operators.similarity import jaccard_pairs
from cobasket.plans.mining_variants import frequent_business_pairs
from cobasket.runtime import stage
from cobasket.sources import tables

FEATURES = ["price_range", "takes_reservations", "wifi"]


def widest_reach_businesses(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    """The ``k`` businesses that together reach the most users, chosen one by one."""
    edges = user_edges(tables.reviews(spark, folder, ["user_id", "business_id"]))
    return widest_cover(edges, k).select(
        "rank",
        F.col(ITEM).alias("business_id"),
        F.col("n_baskets").alias("n_users"),
        F.col("n_new").alias("n_new_users"),
        "n_reached",
    )


def audience_groups(spark: SparkSession, folder: str, min_jaccard: float = 0.1, min_common: int = 3) -> DataFrame:
    """Groups of businesses connected by overlapping sets of reviewers, directly or through others."""
    edges = stage(business_edges(tables.reviews(spark, folder, ["user_id", "business_id"])), "audiences")
    found = connected_components(jaccard_pairs(edges, min_jaccard, min_common).select("a", "b"))
    groups = stage(found.select(F.col("node").alias(BASKET), F.col("root").alias("group_id")), "groups")
    users = edges.join(groups, BASKET).select("group_id", ITEM).distinct().groupBy("group_id")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("n_businesses"))
    sizes = sizes.join(users.agg(F.count("*").alias("n_users")), "group_id")
    return groups.join(sizes, "group_id").select(F.col(BASKET).alias("business_id"), "group_id", "n_businesses", "n_users")


def business_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of businesses in the graph of frequent pairs, higher where central businesses share their reviewers."""
    pairs = frequent_business_pairs(spark, folder)
    edges = pairs.select(F.col("business_a").alias("a"), F.col("business_b").alias("b"), F.col("support").alias("weight"))
    return centrality(edges).withColumnRenamed("node", "business_id")


def mine_useful_business_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of businesses whose shared reviewers earned at least a 200th of all useful votes with their reviews of them.

    Votes can grow with a set, so they can't prune the search: sets are mined by their number of reviewers, and
    votes are then summed over the baskets that hold each set.
    """
    columns = ["review_id", "user_id", "business_id", "useful", "ingested_at"]
    current = latest_versions(tables.reviews(spark, folder, columns)).where("user_id is not null and business_id is not null")
    votes = current.groupBy(F.col("user_id").alias(BASKET), F.col("business_id").alias(ITEM))
    votes = stage(votes.agg(F.sum("useful").alias("votes")), "votes")
    edges = votes.select(BASKET, ITEM)
    sets = frequent_itemsets(edges, support_threshold(count_baskets(edges), 1000, 10))
    least = max(1, ceil_div(votes.agg(F.sum("votes")).first()[0] or 0, 200))
    held = containing_baskets(edges, sets).withColumn(ITEM, F.explode("itemset")).join(votes, [BASKET, ITEM])
    earned = held.groupBy("itemset").agg(F.sum("votes").alias("votes")).where(F.col("votes") >= least)
    return sets.join(earned, "itemset")


def _traits() -> Column:
    """``name=value`` for each category and feature of a business."""
    categories = F.coalesce(F.filter(category_tokens(F.col("categories")), lambda c: c != ""), F.array().cast("array<string>"))
    features = (F.concat(F.lit(f"{name}="), F.col(f"attributes.{name}").cast("string")) for name in FEATURES)
    return F.concat(F.transform(categories, lambda c: F.concat(F.lit("category="), c)), F.array(*features))


def rated_business_traits(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent combinations of categories and features, with the mean rating in current reviews of such businesses."""
    businesses = tables.businesses(spark, folder, ["business_id", "categories", "attributes"])
    traits = businesses.select("business_id", F.explode(_traits()).alias("trait"))
    edges = stage(basket_edges(traits, "business_id", "trait"), "traits")
    sets = frequent_itemsets(edges, support_threshold(count_baskets(edges)))
    reviews = latest_versions(tables.reviews(spark, folder, ["review_id", "business_id", "stars", "ingested_at"]))
    ratings = reviews.groupBy(F.col("business_id").alias(BASKET)).agg(F.count("stars").alias("n"), F.sum("stars").alias("stars"))
    held = containing_baskets(edges, sets).join(ratings, BASKET, "left").groupBy("itemset")
    held = held.agg(
        F.count("*").alias("n_businesses"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_reviews"), F.sum("stars").alias("stars")
    )
    mean = F.when(F.col("n_reviews") > 0, F.col("stars") / F.col("n_reviews")).alias("mean_stars")
    return held.select(F.col("itemset").alias("traits"), "n_businesses", "n_reviews", mean)


def rating_when_reviewed(spark: SparkSession, folder: str) -> DataFrame:
    """For each review as first delivered, the mean rating that its business showed when it was written.

    A version of a review shows from just after its arrival until the next one arrives. Reviews without a user count too.
    """
    columns = ["review_id", "business_id", "review_date", "stars", "ingested_at"]
    versions = tables.reviews(spark, folder, columns).dropDuplicates(["review_id", "ingested_at"])
    in_order = Window.partitionBy("review_id").orderBy("ingested_at")
    versions = versions.withColumns(
        {
            "was": F.lag(F.struct("business_id", "stars")).over(in_order),
            "version": F.row_number().over(in_order),
        }
    )
    versions = stage(versions, "versions")

    def change(business: str, stars: str, sign: int) -> Column:
        amount = F.col(stars).cast("long") * sign
        return F.struct(F.col(business).alias("business_id"), F.lit(sign).cast("long").alias("n_shown"), amount.alias("stars"))

    both = F.array(change("business_id", "stars", 1), change("was.business_id", "was.stars", -1))
    changes = versions.select(F.col("ingested_at").alias("review_date"), F.inline(both))
    changes = changes.where("business_id is not null and stars is not null").withColumnRenamed("stars", "shown_stars")
    first = versions.where("version = 1 and business_id is not null").select("review_id", "business_id", "review_date", "stars")
    rating = F.when(F.col("n_shown") > 0, F.col("shown_stars") / F.col("n_shown")).alias("shown_rating")
    shown = totals_before(first, changes, "business_id", "review_date", ["n_shown", "shown_stars"])
    return shown.select("review_id", "business_id", "review_date", "stars", "n_shown", rating)


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what each job returns; the tests compare the jobs with it.

AUDIENCE_GROUPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT business_id AS b, user_id AS u FROM reviews
                     WHERE business_id IS NOT NULL AND user_id IS NOT NULL),
n AS (SELECT b, count(*) AS n FROM e GROUP BY b),
c AS (SELECT x.b AS a, y.b AS b, count(*) AS common FROM e x JOIN e y ON x.u = y.u AND x.b <> y.b GROUP BY ALL),
links AS (SELECT c.a, c.b FROM c JOIN n na ON na.b = c.a JOIN n nb ON nb.b = c.b
          WHERE common >= 3 AND 10 * common >= na.n + nb.n - common),
reach(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
g AS (SELECT a AS business_id, min(b) AS group_id FROM reach GROUP BY a)
SELECT business_id, group_id, n_businesses, n_users FROM g JOIN (
  SELECT group_id, count(DISTINCT b)::BIGINT AS n_businesses, count(DISTINCT u)::BIGINT AS n_users
  FROM g JOIN e ON e.b = g.business_id GROUP BY group_id) USING (group_id)"""

RATING_WHEN_REVIEWED_SQL = """
WITH v AS (SELECT *, lead(ingested_at) OVER w AS until, row_number() OVER w AS version
           FROM (SELECT DISTINCT review_id, business_id, review_date, stars, ingested_at FROM reviews)
           WINDOW w AS (PARTITION BY review_id ORDER BY ingested_at))
SELECT f.review_id, f.business_id, f.review_date, any_value(f.stars) AS stars,
       count(s.stars)::BIGINT AS n_shown, avg(s.stars) AS shown_rating
FROM v f LEFT JOIN v s ON s.business_id = f.business_id AND s.ingested_at < f.review_date
                      AND (s.until IS NULL OR s.until >= f.review_date)
WHERE f.version = 1 AND f.business_id IS NOT NULL GROUP BY ALL"""
