"""What reviewers do one after the other, together, and next.

Rows with a null id are left out. Repeated reviews, re-deliveries and later versions of a review change nothing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.functions.thresholds import support_threshold
from cobasket.functions.time import utc_wall_clock
from cobasket.operators.baskets import BASKET, ITEM, count_baskets, user_edges
from cobasket.operators.meetings import repeated_meetings
from cobasket.operators.recommend import recommend
from cobasket.operators.sequences import frequent_sequences
from cobasket.runtime import cut_lineage
from cobasket.sources import tables

TOP = 10
BACKTEST_FROM = datetime.datetime(2024, 1, 1)


def _dated_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """``(user_id, business_id, at)`` of reviews with both ids, ``at`` in UTC."""
    reviews = tables.reviews(spark, folder, ["user_id", "business_id", "review_date"])
    rows = reviews.where("user_id is not null and business_id is not null")
    return rows.select("user_id", "business_id", utc_wall_clock(reviews, "review_date").alias("at"))


def mine_business_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Orders in which at least ``max(10, ceil(N / 1000))`` of N users first reviewed the same businesses."""
    dated = _dated_reviews(spark, folder).select(F.col("user_id").alias(BASKET), F.col("business_id").alias(ITEM), "at")
    visits = cut_lineage(dated.groupBy(BASKET, ITEM).agg(F.min("at").alias("at")))
    return frequent_sequences(visits, support_threshold(count_baskets(visits), 1000, 10))


def coordinated_reviewer_pairs(
    spark: SparkSession, folder: str, within: datetime.timedelta = datetime.timedelta(days=30), min_businesses: int = 3
) -> DataFrame:
    """Pairs of users who reviewed the same businesses at nearly the same time, again and again."""
    visits = _dated_reviews(spark, folder).withColumnsRenamed({"user_id": BASKET, "business_id": ITEM})
    return repeated_meetings(visits, within, min_businesses).select(
        F.col("a").alias("user_a"), F.col("b").alias("user_b"), F.col("n_items").alias("n_businesses")
    )


def _recommendations(reviews: DataFrame, top: int) -> DataFrame:
    edges = cut_lineage(user_edges(reviews))
    found = recommend(edges, support_threshold(count_baskets(edges), 1000, 3), top)
    return found.select(F.col(BASKET).alias("user_id"), "rank", F.col(ITEM).alias("business_id"), "score")


def recommend_businesses(spark: SparkSession, folder: str, top: int = TOP) -> DataFrame:
    """For each user, the businesses that those they reviewed share most of their reviewers with."""
    return _recommendations(tables.reviews(spark, folder, ["user_id", "business_id"]), top)


def backtest_recommendations(
    spark: SparkSession, folder: str, top: int = TOP, since: datetime.datetime = BACKTEST_FROM
) -> DataFrame:
    """Per rank, how many recommendations made from the reviews before ``since`` (UTC) came true afterwards."""
    dated = _dated_reviews(spark, folder)
    start = F.lit(since.isoformat(" ")).cast("timestamp_ntz")
    later = dated.where(F.col("at") >= start).select("user_id", "business_id", F.lit(1).alias("hit")).distinct()
    judged = _recommendations(dated.where(F.col("at") < start), top).join(later, ["user_id", "business_id"], "left")
    counted = judged.groupBy("rank").agg(F.count("*").alias("n_recommended"), F.count("hit").alias("n_hits"))
    return counted.withColumn("hit_rate", F.col("n_hits") / F.col("n_recommended"))


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what each job returns; the tests compare the jobs with it.

_FIRST_VISITS_SQL = """
SELECT user_id AS u, business_id AS b, min(review_date) AS seen FROM reviews
WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY ALL"""

BUSINESS_SEQUENCES_SQL = f"""
WITH RECURSIVE v AS ({_FIRST_VISITS_SQL}),
t AS (SELECT greatest(10, (count(DISTINCT u) + 999) // 1000) AS s FROM v),
grown(u, sequence, seen, support) AS (
  SELECT u, [b], seen, count(*) OVER (PARTITION BY b) FROM v
  QUALIFY count(*) OVER (PARTITION BY b) >= (SELECT s FROM t)
  UNION ALL
  SELECT g.u, list_append(g.sequence, v.b), v.seen, count(*) OVER (PARTITION BY g.sequence, v.b)
  FROM grown g JOIN v ON v.u = g.u AND v.seen > g.seen
  QUALIFY count(*) OVER (PARTITION BY g.sequence, v.b) >= (SELECT s FROM t)
)
SELECT DISTINCT sequence, len(sequence)::INT AS length, support::BIGINT AS support FROM grown"""

COORDINATED_REVIEWER_PAIRS_SQL = """
WITH v AS (SELECT DISTINCT user_id AS u, business_id AS b, review_date AS at FROM reviews
           WHERE user_id IS NOT NULL AND business_id IS NOT NULL)
SELECT x.u AS user_a, y.u AS user_b, count(DISTINCT x.b)::BIGINT AS n_businesses
FROM v x JOIN v y ON x.b = y.b AND x.u < y.u AND y.at BETWEEN x.at - INTERVAL 30 DAY AND x.at + INTERVAL 30 DAY
GROUP BY ALL HAVING count(DISTINCT x.b) >= 3"""

_RECOMMENDED_SQL_TEMPLATE = """
e AS (SELECT DISTINCT user_id AS u, business_id AS b FROM reviews
      WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND {when}),
t AS (SELECT greatest(3, (count(DISTINCT u) + 999) // 1000) AS s FROM e),
n AS (SELECT b, count(*) AS n FROM e GROUP BY b),
links AS (SELECT x.b AS a, y.b AS c, count(*) / any_value(n.n) AS score
          FROM e x JOIN e y ON x.u = y.u AND x.b <> y.b JOIN n ON n.b = x.b
          GROUP BY ALL HAVING count(*) >= (SELECT s FROM t)),
scored AS (SELECT e.u, l.c, max(l.score) AS score FROM e JOIN links l ON l.a = e.b
           WHERE (e.u, l.c) NOT IN (SELECT (u, b) FROM e) GROUP BY ALL),
recommended AS (SELECT u AS user_id, row_number() OVER (PARTITION BY u ORDER BY score DESC, c)::INT AS rank,
                       c AS business_id, score FROM scored QUALIFY rank <= 10)"""

RECOMMEND_BUSINESSES_SQL = f"WITH {_RECOMMENDED_SQL_TEMPLATE.format(when='TRUE')} SELECT * FROM recommended"

BACKTEST_RECOMMENDATIONS_SQL = f"""
WITH {_RECOMMENDED_SQL_TEMPLATE.format(when="review_date < TIMESTAMP '2024-01-01'")},
later AS (SELECT DISTINCT user_id, business_id FROM reviews WHERE review_date >= TIMESTAMP '2024-01-01')
SELECT rank, count(*)::BIGINT AS n_recommended, count(l.user_id)::BIGINT AS n_hits,
       count(l.user_id) / count(*) AS hit_rate
FROM recommended r LEFT JOIN later l USING (user_id, business_id) GROUP BY rank"""
