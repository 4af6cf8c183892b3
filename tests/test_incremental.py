"""Incremental batch jobs: equal to their one-pass counterparts, and resumable after a stop."""

from __future__ import annotations

import datetime
import os
import shutil
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cobasket.plans import extraction as ex
from cobasket.plans import review_mining as rm
from cobasket.streaming import incremental as inc
from cobasket.streaming.feed import committed_paths
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck_for

STATE_PAIRS_SQL = inc.INCREMENTAL_STATE_PAIRS_SQL


def arrived_before(source: str, cut: str) -> str:
    """A copy of the tables holding only the reviews that arrived before ``cut``."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(os.path.join(source, "businesses.parquet"), folder)
    duckdb.execute(
        f"COPY (SELECT * FROM read_parquet('{source}/reviews.parquet') WHERE ingested_at < TIMESTAMP '{cut}') "
        f"TO '{folder}/reviews.parquet' (FORMAT parquet)"
    )
    return folder


def test_merge_equals_latest_versions(spark, sf_dir, out_dir):
    got = inc.merge_review_batches(spark, sf_dir, out_dir=out_dir)
    assert_same_rows(got, duck_for(sf_dir), ex.LATEST_REVIEW_VERSIONS_SQL)
    again = inc.merge_review_batches(spark, sf_dir, out_dir=out_dir)
    assert spark_rows(again, again.columns) == spark_rows(got, got.columns)


def test_merge_resumes_after_a_stop(spark, sf_dir, out_dir):
    early = arrived_before(sf_dir, "2020-01-01")
    inc.merge_review_batches(spark, early, out_dir=out_dir, max_days_per_run=50)
    got = inc.merge_review_batches(spark, sf_dir, out_dir=out_dir, max_days_per_run=400)
    assert_same_rows(got, duck_for(sf_dir), ex.LATEST_REVIEW_VERSIONS_SQL)


def test_merge_on_odd_rows(spark, odd_dir, out_dir):
    got = inc.merge_review_batches(spark, odd_dir, out_dir=out_dir)
    assert_same_rows(got, duck_for(odd_dir), ex.LATEST_REVIEW_VERSIONS_SQL)


def test_state_pairs_equal_one_pass_extraction(spark, sf_dir, out_dir):
    got = inc.incremental_state_pairs(spark, sf_dir, out_dir=out_dir)
    assert_same_rows(got, duck_for(sf_dir), STATE_PAIRS_SQL)


def test_state_pairs_resume_without_gaps_or_repeats(spark, sf_dir, out_dir):
    early = arrived_before(sf_dir, "2019-06-01")
    inc.incremental_state_pairs(spark, early, out_dir=out_dir, uppers=[])
    got = inc.incremental_state_pairs(spark, sf_dir, out_dir=out_dir, uppers=[])
    assert_same_rows(got, duck_for(sf_dir), STATE_PAIRS_SQL)


def test_state_pairs_on_odd_rows(spark, odd_dir, out_dir):
    got = inc.incremental_state_pairs(spark, odd_dir, out_dir=out_dir)
    assert_same_rows(got, duck_for(odd_dir), STATE_PAIRS_SQL)


def small_feed(months: int) -> str:
    """Reviews made up for the test: 30 users over ``months`` months.

    Users keep reviewing a few shared businesses, so sets of two and three
    businesses cross the threshold only after several months; repeats and a
    null user are included.
    """
    rows = []
    start = datetime.datetime(2021, 1, 15, 12)
    for m in range(months):
        when = start + datetime.timedelta(days=31 * m)
        for u in range(30):
            picks = [f"b{(u + m) % 4}", f"b{(u * 7 + m) % 5}", "b9" if u % 3 == m % 3 else f"c{u}"]
            if m >= 2 and u < 14:
                picks += ["b0", "b1", "b2"]
            for i, b in enumerate(picks):
                rows.append((f"r{m}-{u}-{i}", f"u{u:02d}", b, when + datetime.timedelta(minutes=u)))
        rows.append((f"r{m}-null", None, "b0", when))
        rows.append((f"r{m}-dup", "u00", "b0", when))
    df = pd.DataFrame(rows, columns=["review_id", "user_id", "business_id", "ingested_at"])
    df["ingested_at"] = df["ingested_at"].astype("datetime64[us]")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.to_parquet(os.path.join(folder, "reviews.parquet"), index=False)
    return folder


def test_frequent_sets_equal_full_mining(spark, out_dir):
    feed = small_feed(4)
    got = inc.update_frequent_sets_incrementally(spark, feed, out_dir=out_dir)
    want = rm.mine_review_business_sets(spark, feed)
    assert got.where("size >= 2").count() > 0
    assert spark_rows(got, got.columns) == spark_rows(want, got.columns)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW reviews AS SELECT * FROM read_parquet('{feed}/reviews.parquet')")
    assert_same_rows(got, con, rm.BUSINESS_SETS_SQL)


def test_frequent_sets_resume_from_last_batch(spark, out_dir):
    inc.update_frequent_sets_incrementally(spark, small_feed(2), out_dir=out_dir)
    feed = small_feed(4)
    got = inc.update_frequent_sets_incrementally(spark, feed, out_dir=out_dir)
    want = rm.mine_review_business_sets(spark, feed)
    assert spark_rows(got, got.columns) == spark_rows(want, got.columns)
    again = inc.update_frequent_sets_incrementally(spark, feed, out_dir=out_dir)
    assert spark_rows(again, again.columns) == spark_rows(want, again.columns)


def test_every_month_of_a_backlog_equals_full_mining(spark, out_dir):
    feed = small_feed(4)
    inc.update_frequent_sets_incrementally(spark, feed, out_dir=out_dir)
    (attempt,) = committed_paths(spark, f"{out_dir}/batches").values()
    states = spark.read.parquet(f"{attempt}/itemsets")
    reviews = pd.read_parquet(os.path.join(feed, "reviews.parquet"))
    months = reviews["ingested_at"].dt.to_period("M")
    for month in sorted(months.unique()):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        reviews[months <= month].to_parquet(os.path.join(folder, "reviews.parquet"), index=False)
        want = rm.mine_review_business_sets(spark, folder)
        got = states.where(states["month"] == month.start_time.date()).select(want.columns)
        assert spark_rows(got, got.columns) == spark_rows(want, got.columns)


def test_a_stopped_backlog_keeps_its_complete_levels(spark, out_dir, monkeypatch):
    """Pairs can't be grown at first; the run after that starts from the recorded single businesses."""

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(inc, "_grow", stop)
        with pytest.raises(InterruptedError):
            inc.update_frequent_sets_incrementally(spark, small_feed(2), out_dir=out_dir)
    before = committed_paths(spark, f"{out_dir}/backlog")
    assert sorted(before) == [0, 1]
    feed = small_feed(4)
    got = inc.update_frequent_sets_incrementally(spark, feed, out_dir=out_dir)
    want = rm.mine_review_business_sets(spark, feed)
    assert spark_rows(got, got.columns) == spark_rows(want, got.columns)
    assert before.items() <= committed_paths(spark, f"{out_dir}/backlog").items()


def test_a_stopped_merge_keeps_its_complete_runs(spark, sf_dir, out_dir, monkeypatch):
    upserts, upsert = [], inc.KeyedTable.upsert

    def stop_third(table, rows, step):
        if len(upserts) == 2:
            raise InterruptedError
        upserts.append(step)
        upsert(table, rows, step)

    with monkeypatch.context() as patch:
        patch.setattr(inc.KeyedTable, "upsert", stop_third)
        with pytest.raises(InterruptedError):
            inc.merge_review_batches(spark, sf_dir, out_dir=out_dir)
    assert sorted(committed_paths(spark, f"{out_dir}/reviews")) == upserts
    got = inc.merge_review_batches(spark, sf_dir, out_dir=out_dir)
    assert_same_rows(got, duck_for(sf_dir), ex.LATEST_REVIEW_VERSIONS_SQL)


def test_each_run_of_a_long_merge_reads_only_its_own_reviews(spark, sf_dir, out_dir, monkeypatch):
    read, upsert = [], inc.KeyedTable.upsert

    def noting_files(table, rows, step):
        read.extend(name for (name,) in rows.select(F.input_file_name()).distinct().collect())
        upsert(table, rows, step)

    monkeypatch.setattr(inc.KeyedTable, "upsert", noting_files)
    got = inc.merge_review_batches(spark, sf_dir, out_dir=out_dir)
    assert len(committed_paths(spark, f"{out_dir}/reviews")) > 2
    assert len(read) == len(set(read))
    assert_same_rows(got, duck_for(sf_dir), ex.LATEST_REVIEW_VERSIONS_SQL)


@pytest.mark.parametrize("max_days", [1, 2, None])
def test_merge_of_repeated_edited_and_undated_reviews(spark, out_dir, max_days):
    """Made-up rows: a repeat and a later edit of one review, null ids, and a review without a time of arrival."""
    day = lambda n: datetime.datetime(2024, 1, n, 23, 59)
    rows = [("r1", "u1", day(1)), ("r1", "u1", day(1)), ("r2", None, day(1)), ("r1", None, day(3)), (None, "u2", day(4)), ("r3", "u3", day(5))]
    schema = "review_id string, user_id string, ingested_at timestamp_ntz"
    spark.createDataFrame([*rows, ("r4", "u4", None)], schema).write.parquet(f"{out_dir}/in/reviews.parquet")
    got = inc.merge_review_batches(spark, f"{out_dir}/in", f"{out_dir}/out", max_days)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows[2:], key=str)
