"""Reviewers of businesses over any months, from small summaries that merge.

Each run summarises the reviews that arrived since the one before: one sketch of distinct users for each business and
month. A sketch that meets a user twice doesn't change, so re-deliveries and a repeated run do no harm.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.functions.time import utc_wall_clock
from cobasket.plans.common import output_folder
from cobasket.sources import tables
from cobasket.streaming.feed import committed_paths, committed_write

# Sketches of 2^12 registers have a standard error of 1.6%.
SKETCH_BITS = 12
SUMMARY = "business_id string, month date, users binary"
RANGES = [
    (datetime.date(2015, 1, 1), datetime.date(2024, 12, 1)),
    (datetime.date(2024, 1, 1), datetime.date(2024, 12, 1)),
    (datetime.date(2024, 10, 1), datetime.date(2024, 12, 1)),
    (datetime.date(2019, 7, 1), datetime.date(2022, 2, 1)),
]


def summarise_arrived(reviews: DataFrame, root: str) -> bool:
    """Add a summary of the reviews that arrived since the last one in ``root``; False when there are none.

    Rows of the last instant seen are read again, as more of them may have come.
    """
    spark, done = reviews.sparkSession, committed_paths(reviews.sparkSession, root)
    rows = reviews.withColumn("__arrived", utc_wall_clock(reviews, "ingested_at"))
    last = spark.read.parquet(f"{done[max(done)]}/upto").first()["upto"] if done else None
    newest = rows.agg(F.max("__arrived").cast("string")).first()[0]
    if newest is None or newest == last:
        return False
    if last is not None:
        rows = rows.where(F.col("__arrived") >= F.lit(last).cast("timestamp_ntz"))
    month = F.trunc(F.to_date(utc_wall_clock(reviews, "review_date")), "month").alias("month")
    rows = rows.where(F.col("__arrived") <= F.lit(newest).cast("timestamp_ntz"))
    rows = rows.where("user_id is not null and business_id is not null").groupBy("business_id", month)

    def write(path: str) -> None:
        rows.agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users")).write.parquet(f"{path}/summary")
        spark.createDataFrame([(newest,)], "upto string").write.parquet(f"{path}/upto")

    committed_write(spark, write, root, max(done, default=0) + 1)
    return True


def reviewers_in(spark: SparkSession, root: str, ranges: list[tuple[datetime.date, datetime.date]]) -> DataFrame:
    """Estimated distinct reviewers of every business in each range of months, from the summaries in ``root`` alone."""
    paths = [f"{path}/summary" for path in committed_paths(spark, root).values()]
    stored = spark.read.schema(SUMMARY).parquet(*paths) if paths else spark.createDataFrame([], SUMMARY)
    asked = F.array(*(F.struct(F.lit(a).alias("first_month"), F.lit(b).alias("last_month")) for a, b in ranges))
    holding = F.filter(asked, lambda r: F.col("month").between(r["first_month"], r["last_month"]))
    met = stored.select("business_id", "users", F.inline(holding)).groupBy("first_month", "last_month", "business_id")
    return met.agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users_estimate"))


def reviewers_over_any_months(
    spark: SparkSession,
    folder: str,
    ranges: list[tuple[datetime.date, datetime.date]] = RANGES,
    out_dir: str | None = None,
) -> DataFrame:
    """Bring the stored summaries up to date and answer ``ranges``, each from a first to a last month, both included."""
    root = output_folder(spark, "monthly_reach", out_dir) + "/summaries"
    summarise_arrived(tables.reviews(spark, folder, ["user_id", "business_id", "review_date", "ingested_at"]), root)
    return reviewers_in(spark, root, ranges)
