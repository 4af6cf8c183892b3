"""Streaming jobs over the review feed.

Each job runs its query until it has caught up with the feed (an
``availableNow`` trigger, as a scheduled run would) and then returns the
table it maintains. Run it again with the same ``out_dir`` and it resumes
from its checkpoint, reading only what arrived since.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobasket.functions.thresholds import support_threshold
from cobasket.functions.time import utc_wall_clock
from cobasket.operators.baskets import BASKET, ITEM, basket_edges, baskets
from cobasket.operators.extract import filter_entities, latest_versions
from cobasket.operators.mining import frequent_itemsets
from cobasket.plans.common import output_folder
from cobasket.sources import tables
from cobasket.sources.pair_lines import checked_id, read_pairs_csv
from cobasket.streaming.feed import committed_paths, committed_write, per_batch_folders, read_batches, review_stream, run_until_caught_up
from cobasket.streaming.keyed_table import KeyedTable
from cobasket.streaming.lateness import mark_late

LATENESS = datetime.timedelta(days=30)
BASKETS = "basket_id string, items array<string>, n_items int"


def _stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    return review_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)


def stream_latest_reviews(
    spark: SparkSession, folder: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming upsert of the current version of every review.

    Each micro-batch is merged into a table keyed by review_id, where the row
    with the greatest ingested_at wins. The stream itself keeps no state.
    """
    base = output_folder(spark, "stream_latest_reviews", out_dir)
    stream = _stream(spark, folder, max_files_per_trigger)
    table = KeyedTable(f"{base}/reviews", stream.schema, latest_versions)
    run_until_caught_up(stream.writeStream.foreachBatch(table.upsert), f"{base}/checkpoint")
    return table.read(spark)


def _joined_baskets(rows: DataFrame) -> DataFrame:
    """One basket per user out of several, with the items of all."""
    return baskets(rows.select(BASKET, F.explode("items").alias(ITEM)).distinct())


def stream_user_baskets(
    spark: SparkSession, folder: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each user's basket of reviewed businesses, maintained from the stream.

    Each micro-batch is grouped into baskets, which are merged into a table
    keyed by user. The stream itself keeps no state.
    """
    base = output_folder(spark, "stream_user_baskets", out_dir)
    pairs = _stream(spark, folder, max_files_per_trigger).select("user_id", "business_id")
    table = KeyedTable(f"{base}/baskets", T.StructType.fromDDL(BASKETS), _joined_baskets)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(baskets(basket_edges(batch, "user_id", "business_id")), batch_id)

    run_until_caught_up(pairs.writeStream.foreachBatch(upsert), f"{base}/checkpoint")
    return table.read(spark)


def stream_frequent_businesses(
    spark: SparkSession, folder: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count of distinct reviewers per business; those reaching s = max(10, ceil(N / 100)).

    One query keeps the distinct (user, business) pairs and a count per business in its state. Each user also
    comes once without a business, so the count of no business is the number of users, always as of
    the same reviews as the others. Changed counts are written each micro-batch.
    """
    base = output_folder(spark, "stream_frequent_businesses", out_dir)
    rows = _stream(spark, folder, max_files_per_trigger).where(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
    )
    counts = (
        rows.select("user_id", F.explode(F.array("business_id", F.lit(None))).alias("business_id"))
        .dropDuplicates(["user_id", "business_id"])
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("support"))
    )
    sink = per_batch_folders(f"{base}/counts")
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(sink), f"{base}/checkpoint")
    latest = read_batches(spark, f"{base}/counts", counts.schema).groupBy("business_id").agg(F.max("support").alias("support"))
    users = latest.where(F.col("business_id").isNull()).first()
    s = support_threshold(users["support"] if users else 0)
    return latest.where(F.col("business_id").isNotNull() & (F.col("support") >= s))


def stream_state_pairs(
    spark: SparkSession, folder: str, state: str = "NV", out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming extraction: each arriving review of a business in ``state`` appended to a pair CSV folder.

    A stream-static join against the business table feeds Spark's file
    sink, whose commit log makes the appends exactly-once across restarts.
    """
    base = output_folder(spark, "stream_state_pairs", out_dir)
    in_state = filter_entities(tables.businesses(spark, folder, ["business_id", "state"]), "state", state).select(
        "business_id"
    )
    matched = (
        _stream(spark, folder, max_files_per_trigger)
        .where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
        .select("user_id", "business_id")
        .join(in_state, "business_id")
        .select(checked_id("user_id").alias("user_id"), checked_id("business_id").alias("business_id"))
    )
    writer = (
        matched.writeStream.format("csv")
        .option("path", f"{base}/pairs")
        .option("header", True)
        .option("quote", "")
        .option("escapeQuotes", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .outputMode("append")
    )
    run_until_caught_up(writer, f"{base}/checkpoint")
    return read_pairs_csv(spark, f"{base}/pairs")


def stream_on_time_rows(
    spark: SparkSession,
    folder: str,
    base: str,
    lateness: datetime.timedelta = LATENESS,
    max_files_per_trigger: int | None = None,
    ids: tuple[str, ...] = ("user_id", "business_id"),
    others: tuple[str, ...] = (),
    follow_up: Callable[[DataFrame, str, str | None], None] | None = None,
) -> DataFrame:
    """Run the lateness filter over the feed; return the rows kept so far.

    Rows with a null in one of ``ids`` are ignored; ``others`` are kept along. ``follow_up(on_time, path, before)`` may
    add tables to the folder of each batch, given its rows on time and the folder of the batch before. Each micro-batch marks its rows late
    against the running maximum of review_date over rows that arrived strictly
    earlier, in this batch or before, appends the rows on time, and records how
    far it came and how many rows it dropped.
    """
    rows = (
        _stream(spark, folder, max_files_per_trigger)
        .dropna(subset=list(ids))
        .select(*ids, *others, "review_date", "ingested_at")
    )
    on_time_schema = T.StructType([rows.schema[c] for c in (*ids, *others, "review_date")])
    progress_schema = _progress_schema(rows.schema["ingested_at"].dataType, rows.schema["review_date"].dataType)

    def sink(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, f"{base}/batches", progress_schema, with_batch_id=True, part="progress")
        seen = earlier.where(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id")).first()
        last, before, at = (seen["last_arrival"], seen["max_before"], seen["max_at"]) if seen else (None,) * 3
        kinds = [progress_schema[c].dataType for c in ("last_arrival", "max_before", "max_at")]
        last, before, at = (F.lit(v).cast(k) for v, k in zip((last, before, at), kinds))
        # Rows that arrive at the last instant of the batch before don't see each other either.
        prior = F.when(F.col("ingested_at") > last, F.greatest(before, at)).otherwise(before)
        marked = mark_late(batch, "review_date", "ingested_at", lateness, prior).persist()
        newest = F.greatest(last, marked.agg(F.max("ingested_at")).scalar())
        seen_before = F.when(newest > last, F.greatest(before, at)).otherwise(before)
        seen_at = F.when(newest == last, at)

        on_time = marked.where(~F.col("late")).select(*on_time_schema.names)

        def write(path: str) -> None:
            on_time.write.parquet(f"{path}/on_time")
            marked.agg(
                F.first(newest).alias("last_arrival"),
                F.greatest(
                    F.first(seen_before), F.max(F.when(F.col("ingested_at") < newest, F.col("review_date")))
                ).alias("max_before"),
                F.greatest(F.first(seen_at), F.max(F.when(F.col("ingested_at") == newest, F.col("review_date")))).alias("max_at"),
                F.count(F.lit(1)).alias("n_rows"),
                F.count(F.when(F.col("late"), 1)).alias("n_late"),
            ).write.parquet(f"{path}/progress")
            if follow_up:
                done = {k: p for k, p in committed_paths(spark, f"{base}/batches").items() if k < batch_id}
                follow_up(on_time, path, done[max(done)] if done else None)

        committed_write(spark, write, f"{base}/batches", batch_id)
        marked.unpersist()

    run_until_caught_up(rows.writeStream.foreachBatch(sink), f"{base}/checkpoint")
    return read_batches(spark, f"{base}/batches", on_time_schema, part="on_time")


def _progress_schema(arrival_type: T.DataType, event_type: T.DataType) -> T.StructType:
    """The last arrival instant so far, and the greatest review dates before it and at it."""
    return T.StructType(
        [
            T.StructField("last_arrival", arrival_type),
            T.StructField("max_before", event_type),
            T.StructField("max_at", event_type),
            T.StructField("n_rows", T.LongType()),
            T.StructField("n_late", T.LongType()),
        ]
    )


def late_row_count(spark: SparkSession, base: str) -> int:
    """How many rows the lateness filter of a run folder has dropped."""
    schema = T.StructType([T.StructField("n_late", T.LongType())])
    progress = read_batches(spark, f"{base}/batches", schema, part="progress")
    return int(progress.agg(F.sum("n_late")).first()[0] or 0)




def stream_monthly_business_pairs(
    spark: SparkSession, folder: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, min_support: int = 3
) -> DataFrame:
    """Per calendar month of review, business pairs co-reviewed by at least three users, late rows dropped."""
    base = output_folder(spark, "stream_monthly_pairs", out_dir)
    kept = stream_on_time_rows(spark, folder, base, max_files_per_trigger=max_files_per_trigger)
    dated = kept.withColumn("month", F.trunc(F.to_date(utc_wall_clock(kept, "review_date")), "month"))
    edges = basket_edges(dated, "user_id", "business_id", ["month"])
    pairs = frequent_itemsets(edges, min_support, ["month"], max_size=2).where(F.col("size") == 2)
    return pairs.select(
        "month", F.col("itemset")[0].alias("business_a"), F.col("itemset")[1].alias("business_b"), "support"
    )


def stream_rolling_business_reach(
    spark: SparkSession, folder: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, min_users: int = 5
) -> DataFrame:
    """Distinct reviewers per business over 90-day windows sliding by 30 days, late rows dropped."""
    base = output_folder(spark, "stream_rolling_reach", out_dir)
    kept = stream_on_time_rows(spark, folder, base, max_files_per_trigger=max_files_per_trigger)
    windowed = kept.select(F.window("review_date", "90 days", "30 days").start.alias("window_start"), "business_id", "user_id")
    return (
        windowed.groupBy("window_start", "business_id")
        .agg(F.count_distinct("user_id").alias("n_users"))
        .where(F.col("n_users") >= min_users)
    )



# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the lateness jobs return; the tests compare the jobs with it.

_ON_TIME_ROWS_SQL = """
SELECT * FROM (
  SELECT user_id, business_id, review_date,
         max(review_date) OVER (ORDER BY ingested_at
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS max_before
  FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL
) WHERE max_before IS NULL OR review_date >= max_before - INTERVAL 30 DAY"""

STREAM_MONTHLY_BUSINESS_PAIRS_SQL = f"""
WITH e AS (SELECT DISTINCT date_trunc('month', review_date)::DATE AS month, user_id, business_id FROM ({_ON_TIME_ROWS_SQL}))
SELECT a.month, a.business_id AS business_a, b.business_id AS business_b, count(*)::BIGINT AS support
FROM e a JOIN e b ON a.month = b.month AND a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY a.month, a.business_id, b.business_id HAVING count(*) >= 3"""

STREAM_ROLLING_BUSINESS_REACH_SQL = f"""
WITH w AS (
  SELECT make_timestamp(((epoch_us(review_date) // 2592000000000) - j) * 2592000000000) AS window_start,
         business_id, user_id
  FROM ({_ON_TIME_ROWS_SQL}), range(0, 3) t(j)
)
SELECT window_start, business_id, count(DISTINCT user_id)::BIGINT AS n_users
FROM w GROUP BY window_start, business_id HAVING count(DISTINCT user_id) >= 5"""
