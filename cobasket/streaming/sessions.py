"""Bursts of activity per user from the review stream.

Rows that arrive too late are dropped, so a session is finished once no row that is still allowed could join it. Each
batch delivers the sessions that it finds finished and hands the rows of all others to the next one.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.operators.activity import with_sessions
from cobasket.plans.common import output_folder
from cobasket.streaming.feed import committed_paths
from cobasket.streaming.jobs import LATENESS, stream_on_time_rows

GAP = datetime.timedelta(days=7)


def _sessions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "session_start", "session_end").agg(
        F.count_distinct("review_id").alias("n_reviews"), F.count_distinct("business_id").alias("n_businesses")
    )


def finished_sessions(spark: SparkSession, base: str) -> DataFrame | None:
    """The sessions in run folder ``base`` that can't change any more; None before the first batch."""
    paths = [f"{path}/finished" for path in committed_paths(spark, f"{base}/batches").values()]
    return spark.read.parquet(*paths) if paths else None


def stream_review_sessions(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    gap: datetime.timedelta = GAP,
    lateness: datetime.timedelta = LATENESS,
) -> DataFrame:
    """Sessions of users whose reviews lie less than ``gap`` apart, those still open at the end of the stream included.

    Reviews without a user are ignored; those without a business count as reviews. ``late_row_count`` tells how many rows were too late.
    """
    base = output_folder(spark, "stream_sessions", out_dir)
    pause = F.expr(f"INTERVAL {int((gap + lateness).total_seconds())} SECONDS")

    def deliver(rows: DataFrame, path: str, before: str | None) -> None:
        if before:
            rows = rows.unionByName(spark.read.parquet(f"{before}/open"))
        # Later rows are measured against at least this review date.
        seen = spark.read.parquet(f"{path}/progress").first()["max_before"]
        finished = F.coalesce(F.col("session_end") + pause <= F.lit(seen).cast(rows.schema["review_date"].dataType), F.lit(False))
        marked = with_sessions(rows, "user_id", "review_date", gap).withColumn("finished", finished).persist()
        _sessions(marked.where("finished")).write.parquet(f"{path}/finished")
        marked.where("not finished").select(*rows.columns).distinct().write.parquet(f"{path}/open")
        marked.unpersist()

    kept = stream_on_time_rows(
        spark, folder, base, lateness, max_files_per_trigger, ("user_id",), ("review_id", "business_id"), deliver
    )
    done = committed_paths(spark, f"{base}/batches")
    if not done:
        return _sessions(with_sessions(kept, "user_id", "review_date", gap))
    still_open = with_sessions(spark.read.parquet(f"{done[max(done)]}/open"), "user_id", "review_date", gap)
    found = finished_sessions(spark, base).unionByName(_sessions(still_open))
    return found.select("user_id", "session_start", "session_end", "n_reviews", "n_businesses")


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the job returns; the tests compare the job with it.
REVIEW_SESSIONS_SQL = """
WITH r AS (SELECT *, max(review_date) OVER (ORDER BY ingested_at
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS newest
           FROM reviews WHERE user_id IS NOT NULL),
k AS (SELECT *, lag(review_date) OVER (PARTITION BY user_id ORDER BY review_date) AS previous
      FROM r WHERE newest IS NULL OR review_date >= newest - INTERVAL 30 DAY),
s AS (SELECT *, count(*) FILTER (previous IS NULL OR review_date - previous >= INTERVAL 7 DAY)
        OVER (PARTITION BY user_id ORDER BY review_date) AS session FROM k)
SELECT user_id, min(review_date) AS session_start, max(review_date) AS session_end,
       count(DISTINCT review_id)::BIGINT AS n_reviews, count(DISTINCT business_id)::BIGINT AS n_businesses
FROM s GROUP BY user_id, session"""
