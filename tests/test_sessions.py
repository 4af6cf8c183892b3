"""Sessions of the review stream against SQL, over whole and cut feeds and across a stop."""

from __future__ import annotations

import datetime
import os
import shutil
import tempfile

import pytest

from cobasket.streaming import sessions
from cobasket.streaming.feed import committed_paths
from cobasket.streaming.jobs import late_row_count
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck_for
from tests.test_streaming import split_feed


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sessions_match_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same_rows(sessions.stream_review_sessions(spark, folder), duck_for(folder), sessions.REVIEW_SESSIONS_SQL)


def test_finished_sessions_are_delivered_early_and_a_stop_changes_nothing(spark, sf_dir, out_dir):
    feed, later = split_feed(sf_dir, 4), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = sorted(os.listdir(f"{feed}/reviews.parquet"))[2:]
    for name in parts:
        shutil.move(f"{feed}/reviews.parquet/{name}", f"{later}/{name}")
    sessions.stream_review_sessions(spark, feed, out_dir, 1)
    early = sessions.finished_sessions(spark, out_dir)
    early = spark_rows(early, early.columns)
    for name in parts:
        shutil.move(f"{later}/{name}", f"{feed}/reviews.parquet/{name}")
    found = sessions.stream_review_sessions(spark, feed, out_dir, 1)
    assert_same_rows(found, duck_for(sf_dir), sessions.REVIEW_SESSIONS_SQL)
    assert early and not early - spark_rows(found, found.columns)
    assert late_row_count(spark, out_dir) > 0


def test_rows_on_time_are_not_read_back_and_repeats_change_nothing(spark, out_dir, monkeypatch):
    """Made-up rows: every one comes twice in each of two batches, one lacks a business and one a user."""
    day = lambda n: datetime.datetime(2024, 1, 1) + datetime.timedelta(days=n)
    rows = [("r1", "u1", "b1", day(0)), ("r2", "u1", None, day(3)), ("r3", "u1", "b1", day(20)), ("r4", None, "b1", day(21)), ("r5", "u2", "b1", day(70))]
    schema = "review_id string, user_id string, business_id string, review_date timestamp_ntz, ingested_at timestamp_ntz"
    feed = spark.createDataFrame([(*r, day(80)) for r in rows] * 2, schema).coalesce(1)
    read, with_sessions = [], sessions.with_sessions

    def noting_files(events, *rest):
        read.extend(events.inputFiles())
        return with_sessions(events, *rest)

    monkeypatch.setattr(sessions, "with_sessions", noting_files)
    for _ in range(2):
        feed.write.mode("append").parquet(f"{out_dir}/in/reviews.parquet")
        found = sessions.stream_review_sessions(spark, f"{out_dir}/in", f"{out_dir}/out")
        want = [("u1", day(0), day(3), 2, 1), ("u1", day(20), day(20), 1, 1), ("u2", day(70), day(70), 1, 1)]
        assert sorted(map(tuple, found.collect())) == want
    assert not [name for name in read if "/on_time/" in name]
    last = committed_paths(spark, f"{out_dir}/out/batches")[1]
    still_open = spark.read.parquet(f"{last}/open")
    assert still_open.count() == still_open.distinct().count() > 0
