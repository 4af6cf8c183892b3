"""Incremental batch jobs: state kept in the shared folder, resumable after a stop.

Every step writes its output to a fresh attempt folder and only then records
it in an append-only commit log. The next run starts after the last
committed step; a step interrupted before its commit is simply done again
into a new attempt. Nothing recorded is overwritten or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import reduce
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobasket.functions.thresholds import support_threshold
from cobasket.functions.time import utc_wall_clock
from cobasket.operators.baskets import BASKET, ITEM, item_support, user_edges
from cobasket.operators.containment import containing_baskets, itemset_support
from cobasket.operators.extract import filter_entities, latest_versions
from cobasket.operators.mining import counted_schema
from cobasket.operators.pairing import paired
from cobasket.plans.common import output_folder
from cobasket.sources import tables
from cobasket.sources.pair_lines import checked_id
from cobasket.runtime import cut_lineage, split_by
from cobasket.streaming.feed import committed_paths, committed_write, path_exists
from cobasket.streaming.keyed_table import KeyedTable


def _last_step(spark: SparkSession, root: str) -> tuple[int, str | None]:
    paths = committed_paths(spark, root)
    if not paths:
        return 0, None
    key = max(paths)
    return key, paths[key]


def _meta(spark: SparkSession, path: str):
    return spark.read.parquet(f"{path}/meta").first()


# ---------------------------------------------------------------------------
# Upserting reviews one arrival day at a time.


DAYS_PER_RUN = 365


def _day(df: DataFrame) -> Column:
    return F.unix_date(F.to_date(utc_wall_clock(df, "ingested_at")))


def _pending_runs(reviews: DataFrame, table: KeyedTable, max_days: int | None) -> list[tuple[int, int]]:
    """First and last day of each run still to come, in order, found in one pass over the times of arrival."""
    last_day = table.last_step(reviews.sparkSession)
    days = reviews.select(_day(reviews).alias("day")).where("day is not null").distinct()
    if last_day is not None:
        days = days.where(F.col("day") > last_day)
    days = sorted(day for (day,) in days.collect())
    return [(run[0], run[-1]) for run in batched(days, max_days or len(days) or 1)]


def merge_review_batches_run(reviews: DataFrame, table: KeyedTable, first: int, last: int) -> None:
    """Apply the arrival days from ``first`` to ``last`` to ``table``, recorded under the last one.

    Upserting by greatest ingested_at is associative, so several days
    are merged in one pass with the same result as one at a time.
    """
    table.upsert(reviews.where(_day(reviews).between(first, last)), last)


def merge_review_batches(
    spark: SparkSession, folder: str, out_dir: str | None = None, max_days_per_run: int | None = DAYS_PER_RUN
) -> DataFrame:
    """Upsert reviews into a table keyed by review_id, in order of their days of arrival, until caught up.

    Each run takes up to ``max_days_per_run`` days and is recorded when it is complete, so that a stop in a long backlog
    costs one run. The reviews of more than two runs are first split by run, so that each run reads only its own
    instead of the whole source.
    """
    reviews = tables.reviews(spark, folder)
    root = output_folder(spark, "merged_reviews", out_dir) + "/reviews"
    table = KeyedTable(root, reviews.schema, latest_versions)
    runs = _pending_runs(reviews, table, max_days_per_run)
    if len(runs) <= 2:
        for first, last in runs:
            merge_review_batches_run(reviews, table, first, last)
    else:
        day = _day(reviews)
        pending = reviews.where(day >= runs[0][0]).withColumn("run", F.least(*(F.when(day <= last, last) for _, last in runs)))
        with split_by(pending, "run", "merge_runs") as split:
            for first, last in runs:
                merge_review_batches_run(split.where(F.col("run") == last).drop("run"), table, first, last)
    return table.read(spark)


# ---------------------------------------------------------------------------
# Appending a state's new review pairs on every run.

_PAIRS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
_NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def incremental_state_pairs_run(
    spark: SparkSession, reviews: DataFrame, businesses: DataFrame, state: str, base: str, upper=None
) -> bool:
    """Append the pairs of reviews arrived since the last run, up to ``upper`` (default: all).

    The pairs go to a header CSV folder of their own, with the arrival time as
    a third field that the pair parser ignores, and the run's upper bound is
    committed with them.
    """
    root = f"{base}/runs"
    run, path = _last_step(spark, root)
    lower = _meta(spark, path)["upper"] if path else None
    arrived = F.col("ingested_at").cast("timestamp_ntz")
    rows = reviews
    if lower is not None:
        rows = rows.where(arrived > F.lit(lower).cast("timestamp_ntz"))
    if upper is not None:
        rows = rows.where(arrived <= F.lit(upper).cast("timestamp_ntz"))
    new_upper = rows.agg(F.max(arrived).cast("string")).first()[0]
    if new_upper is None:
        return False
    in_state = filter_entities(businesses.select("business_id", "state"), "state", state).select("business_id")
    pairs = rows.where(F.col("user_id").isNotNull()).join(in_state, "business_id").select(
        checked_id("user_id").alias("user_id"), checked_id("business_id").alias("business_id"), arrived.alias("ingested_at")
    )

    def write(attempt: str) -> None:
        (
            pairs.write.option("header", True)
            .option("quote", "")
            .option("escapeQuotes", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", _NTZ_FORMAT)
            .csv(f"{attempt}/pairs")
        )
        spark.createDataFrame([(new_upper,)], "upper string").select(
            F.col("upper").cast("timestamp_ntz").alias("upper")
        ).write.parquet(f"{attempt}/meta")

    committed_write(spark, write, root, run + 1)
    return True


def appended_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every pair appended by the completed runs, with its arrival time."""
    paths = committed_paths(spark, f"{base}/runs")
    if not paths:
        return spark.createDataFrame([], _PAIRS)
    return (
        spark.read.schema(_PAIRS)
        .option("header", True)
        .option("quote", "")
        .option("timestampNTZFormat", _NTZ_FORMAT)
        .csv([f"{paths[k]}/pairs" for k in sorted(paths)])
    )


def incremental_state_pairs(
    spark: SparkSession, folder: str, state: str = "NV", out_dir: str | None = None, uppers: Iterable | None = None
) -> DataFrame:
    """Run the append job once per upper bound (default: one run per arrival year) and return all appended pairs."""
    base = output_folder(spark, "incremental_state_pairs", out_dir)
    reviews = tables.reviews(spark, folder, ["user_id", "business_id", "ingested_at"])
    businesses = tables.businesses(spark, folder, ["business_id", "state"])
    if uppers is None:
        arrived = F.col("ingested_at").cast("timestamp_ntz")
        year = F.year(arrived)
        uppers = [r[1] for r in reviews.groupBy(year).agg(F.max(arrived).cast("string")).orderBy(year.alias("y")).collect()]
    for upper in uppers:
        incremental_state_pairs_run(spark, reviews, businesses, state, base, upper)
    incremental_state_pairs_run(spark, reviews, businesses, state, base)
    return appended_pairs(spark, base)


# ---------------------------------------------------------------------------
# Keeping the frequent business sets current as monthly batches arrive.

_EDGES = T.StructType([T.StructField(BASKET, T.StringType()), T.StructField(ITEM, T.StringType())])


def _grow(occurrences: DataFrame) -> DataFrame:
    """Itemsets one item larger inside the same basket, from ``(basket_id, itemset)`` rows.

    With a ``month`` for each set in a basket, a larger set gets the later one.
    """
    dated = ["month"] if "month" in occurrences.columns else []
    prefix = F.slice("itemset", 1, F.size("itemset") - 1).alias("prefix")
    last = F.element_at("itemset", -1)
    first = occurrences.select(BASKET, prefix, last.alias("first"), *(F.col(c).alias("first_month") for c in dated))
    second = occurrences.select(BASKET, prefix, last.alias("last"), *dated)
    joined = paired(first, second, [BASKET, "prefix"]).where(F.col("first") < F.col("last"))
    return joined.select(
        BASKET,
        F.concat("prefix", F.array("first", "last")).alias("itemset"),
        *(F.greatest("first_month", c).alias(c) for c in dated),
    )


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("itemset").agg(F.count(F.lit(1)).alias(name))


def _write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` to ``path`` and return its row count, observed during the write (no second job)."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return int(seen.get["rows"])


_ITEM_COUNTS = T.StructType([T.StructField(ITEM, T.StringType()), T.StructField("support", T.LongType())])


def _fold(
    store: DataFrame,
    new_edges: DataFrame,
    old_sets: DataFrame,
    old_counts: DataFrame,
    s: int,
    attempt: str,
) -> None:
    """Write the item counts and frequent sets after adding ``new_edges`` to ``store``.

    Baskets only grow. Item counts grow by the new edges. A set frequent
    before gets its new support from the changed baskets alone: those holding
    it now minus those that held it before. A set that becomes frequent must
    lie in a changed basket, so only sets grown inside changed baskets are new
    candidates, and only those are counted against all baskets. The
    threshold never falls, so no other set can cross it. Each level is one
    write; the first empty level ends the loop, since a frequent set's
    subsets are all frequent.
    """
    spark = store.sparkSession
    changed = new_edges.select(BASKET).distinct()
    before = store.join(changed, BASKET, "left_semi")
    after = before.unionByName(new_edges)
    all_edges = store.unionByName(new_edges)

    counts = (
        old_counts.unionByName(item_support(new_edges).select(ITEM, F.col("support").cast("long")))
        .groupBy(ITEM)
        .agg(F.sum("support").alias("support"))
    )
    counts.write.parquet(f"{attempt}/item_counts")
    counts = spark.read.schema(_ITEM_COUNTS).parquet(f"{attempt}/item_counts")
    singles = counts.where(F.col("support") >= s).select(F.array(ITEM).alias("itemset"), F.lit(1).alias("size"), "support")
    if _write_counted(singles, f"{attempt}/itemsets/level=1") == 0:
        return
    frequent = _read_sets(spark, f"{attempt}/itemsets/level=1")

    tracked = old_sets.where(F.col("size") >= 2)
    gain = _count(containing_baskets(after, tracked, counts), "now").join(
        _count(containing_baskets(before, tracked, counts), "was"), "itemset", "left"
    )
    tracked.join(gain, "itemset", "left").select(
        "itemset",
        "size",
        (F.col("support") + F.coalesce("now", F.lit(0)) - F.coalesce("was", F.lit(0))).alias("support"),
    ).where(F.col("support") >= s).write.parquet(f"{attempt}/still_frequent")
    updated = _read_sets(spark, f"{attempt}/still_frequent")

    items = frequent.select(F.col("itemset")[0].alias(ITEM))
    occurrences = after.join(items, ITEM, "left_semi").select(BASKET, F.array(ITEM).alias("itemset"))
    size = 1
    while True:
        size += 1
        grown = cut_lineage(_grow(occurrences))
        fresh = grown.select("itemset").distinct().join(
            tracked.where(F.col("size") == size).select("itemset"), "itemset", "left_anti"
        )
        counted = itemset_support(all_edges, fresh, counts).select("itemset", "size", "support")
        level = (
            updated.where(F.col("size") == size)
            .unionByName(counted)
            .where(F.col("support") >= s)
            .select("itemset", F.col("size").cast("int"), F.col("support").cast("long"))
        )
        if _write_counted(level, f"{attempt}/itemsets/level={size}") == 0:
            return
        frequent = _read_sets(spark, f"{attempt}/itemsets/level={size}")
        occurrences = grown.join(frequent.select("itemset"), "itemset", "left_semi")


MAX_STORE_DELTAS = 8
_STEP = (
    "month date, n_baskets long, min_support long, itemsets_path string, item_counts_path string,"
    " store_paths array<string>"
)


def update_frequent_sets_step(spark: SparkSession, batch_edges: DataFrame, month, base: str, last=None):
    """Fold one batch of ``(basket_id, item)`` edges into the frequent-set state in ``base``.

    The edge store is a compacted folder plus the per-batch folders written
    since; once more than ``MAX_STORE_DELTAS`` have piled up, the step writes
    a new compacted folder, so a step never scans many small folders.
    Returns ``(version, meta)`` of the committed step; a caller folding
    several batches in a row passes it back as ``last`` to skip re-reading
    the commit log.
    """
    root = f"{base}/batches"
    if last is None:
        earlier = committed_paths(spark, root)
        version = max(earlier, default=0)
        meta = _meta(spark, earlier[version]) if earlier else None
    else:
        version, meta = last
    n_old = meta["n_baskets"] if meta else 0
    store_paths = list(meta["store_paths"]) if meta else []
    if meta:
        store = spark.read.schema(_EDGES).parquet(*store_paths)
        old_sets = _read_sets(spark, meta["itemsets_path"])
        old_counts = spark.read.schema(_ITEM_COUNTS).parquet(meta["item_counts_path"])
    else:
        store = spark.createDataFrame([], _EDGES)
        old_sets = spark.createDataFrame([], counted_schema())
        old_counts = spark.createDataFrame([], _ITEM_COUNTS)

    def write(attempt: str) -> None:
        n_edges = _write_counted(batch_edges.join(store, [BASKET, ITEM], "left_anti"), f"{attempt}/edges")
        new_edges = spark.read.schema(_EDGES).parquet(f"{attempt}/edges")
        new_users = new_edges.select(BASKET).distinct().join(store.select(BASKET).distinct(), BASKET, "left_anti")
        n_new = n_old + new_users.count()
        s = support_threshold(n_new)
        if meta is not None and s == meta["min_support"] and n_edges == 0:
            itemsets_path, counts_path, paths = meta["itemsets_path"], meta["item_counts_path"], store_paths
        else:
            _fold(store, new_edges, old_sets, old_counts, s, attempt)
            itemsets_path, counts_path = f"{attempt}/itemsets", f"{attempt}/item_counts"
            paths = store_paths + [f"{attempt}/edges"]
            if len(paths) > MAX_STORE_DELTAS + 1:
                spark.read.schema(_EDGES).parquet(*paths).write.parquet(f"{attempt}/store")
                paths = [f"{attempt}/store"]
        row = spark.createDataFrame([(month, n_new, s, itemsets_path, counts_path, paths)], _STEP)
        row.write.parquet(f"{attempt}/meta")
        written.append(row.first())

    written = []
    committed_write(spark, write, root, version + 1)
    return version + 1, written[0]


def fold_backlog(spark: SparkSession, edges: DataFrame, base: str) -> None:
    """Start the state from a backlog of months, with the frequent sets after each of them, in one level-wise run.

    ``edges`` has basket_id, item and the month the pair first arrived. A basket holds a set from the latest of its
    items' months on, so the supports after a month are running sums of such completions. A set
    is kept if it reaches the threshold after any month; its subsets then do too. The threshold
    only grows, so a set that reaches it at all does so in a month in which it is completed.
    ``itemsets`` is partitioned by month. The edges and each level are recorded once they are complete; a run after a
    stop goes on from there, with the months that the first one found.
    """

    def recorded(step: int, write: Callable[[str], None]) -> str:
        return committed_paths(spark, f"{base}/backlog").get(step) or committed_write(spark, write, f"{base}/backlog", step)

    def begin(attempt: str) -> None:
        edges.write.parquet(f"{attempt}/edges")
        counts = item_support(spark.read.parquet(f"{attempt}/edges"))
        counts.select(ITEM, F.col("support").cast("long")).write.parquet(f"{attempt}/item_counts")

    start = recorded(0, begin)
    store = spark.read.parquet(f"{start}/edges")
    arrived = store.groupBy(BASKET).agg(F.min("month").alias("month")).groupBy("month").count()
    arrived = {r["month"]: r["count"] for r in arrived.collect()}
    months = sorted(r["month"] for r in store.select("month").distinct().collect())
    totals = list(accumulate(arrived.get(m, 0) for m in months))
    thresholds = [support_threshold(n) for n in totals]
    steps = spark.createDataFrame(list(zip(months, thresholds)), "month date, min_support long")
    steps = cut_lineage(steps.withColumn("until", F.lead("month").over(Window.orderBy("month"))))
    in_set = Window.partitionBy("itemset").orderBy("month")

    held, size, parts = store.select(BASKET, F.array(ITEM).alias("itemset"), "month"), 1, []
    while True:

        def level(attempt: str, held: DataFrame = held) -> None:
            held = cut_lineage(held)
            enough = held.groupBy("itemset").count().where(F.col("count") >= thresholds[0]).select("itemset")
            done = held.join(enough, "itemset", "left_semi").groupBy("itemset", "month").agg(F.count("*").alias("n"))
            running = cut_lineage(done.select("itemset", "month", F.sum("n").over(in_set).alias("support")))
            frequent = running.join(steps, "month").where("support >= min_support").select("itemset").distinct()
            frequent = cut_lineage(frequent)
            running.join(frequent, "itemset", "left_semi").write.parquet(f"{attempt}/supports")
            held.join(frequent, "itemset", "left_semi").write.parquet(f"{attempt}/held")

        path = recorded(size, level)
        kept = spark.read.parquet(f"{path}/supports")
        if kept.isEmpty():
            break
        parts.append(kept.select("itemset", F.lit(size).alias("size"), "support", "month"))
        held, size = _grow(spark.read.parquet(f"{path}/held")), size + 1

    def finish(attempt: str) -> None:
        empty = spark.createDataFrame([], counted_schema()).withColumn("month", F.lit(None).cast("date"))
        found = reduce(DataFrame.unionByName, parts, empty).withColumn("next", F.lead("month").over(in_set))
        states = found.withColumnRenamed("month", "since").join(
            steps, (F.col("month") >= F.col("since")) & (F.col("next").isNull() | (F.col("month") < F.col("next")))
        )
        states = states.where("support >= min_support").select("itemset", "size", "support", "month")
        states.repartition("month").write.partitionBy("month").parquet(f"{attempt}/itemsets")
        last = f"{attempt}/itemsets/month={months[-1]}"
        if not path_exists(spark, last):
            empty.drop("month").write.parquet(last)
        row = (months[-1], totals[-1], thresholds[-1], last, f"{start}/item_counts", [f"{start}/edges"])
        spark.createDataFrame([row], _STEP).write.parquet(f"{attempt}/meta")

    committed_write(spark, finish, f"{base}/batches", 1)


def frequent_sets_state(spark: SparkSession, base: str) -> DataFrame:
    """The frequent business sets as of the last completed batch."""
    _, path = _last_step(spark, f"{base}/batches")
    if path is None:
        return spark.createDataFrame([], counted_schema())
    return _read_sets(spark, _meta(spark, path)["itemsets_path"])


def _read_sets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(counted_schema()).parquet(path).select("itemset", "size", "support")


def update_frequent_sets_incrementally(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fold the reviews in month by month of arrival, resuming after the last completed month.

    Without any state yet, all months are folded in one run. Later ones follow one by one: the pending
    months are staged once, as edges partitioned by month in a folder of this run, so each step
    reads only its own month instead of scanning the whole source again.
    """
    base = output_folder(spark, "incremental_sets", out_dir)
    reviews = tables.reviews(spark, folder, ["user_id", "business_id", "ingested_at"])
    dated = reviews.withColumn("month", F.trunc(F.to_date(utc_wall_clock(reviews, "ingested_at")), "month"))
    if not committed_paths(spark, f"{base}/batches"):
        first = user_edges(dated, ["month"]).groupBy(BASKET, ITEM).agg(F.min("month").alias("month"))
        if first.isEmpty():
            return frequent_sets_state(spark, base)
        fold_backlog(spark, first, base)
    _, path = _last_step(spark, f"{base}/batches")
    dated = dated.where(F.col("month") > F.lit(_meta(spark, path)["month"]))
    staged = f"{base}/staging/run={uuid.uuid4().hex}"
    user_edges(dated, ["month"]).write.partitionBy("month").parquet(staged)
    batches = spark.read.schema(f"{BASKET} string, {ITEM} string, month date").parquet(staged)
    last = None
    for (m,) in batches.select("month").distinct().orderBy("month").collect():
        last = update_frequent_sets_step(spark, batches.where(F.col("month") == F.lit(m)).select(BASKET, ITEM), m, base, last)
    return frequent_sets_state(spark, base)


# Reference SQL (DuckDB, tables registered as views under their names) for the
# append job: every appended pair is one review of a Nevada business.
INCREMENTAL_STATE_PAIRS_SQL = """
SELECT r.user_id, r.business_id, r.ingested_at
FROM reviews r JOIN businesses b USING (business_id)
WHERE r.user_id IS NOT NULL AND b.state = 'NV'"""
