"""Keyed tables: upserts keep one row per key, whatever the number and order of segments."""

from __future__ import annotations

from cobasket.operators.extract import latest_versions
from cobasket.plans import extraction as ex
from cobasket.streaming.feed import committed_paths
from cobasket.streaming.keyed_table import KeyedTable, _segments
from tests.compare import assert_same_rows
from tests.conftest import duck_for


def versions(spark, rows):
    return spark.createDataFrame(rows, "review_id string, ingested_at long, text string")


def test_segments_cover_every_upsert_once():
    paths = [str(i) for i in range(1, 149)]
    assert _segments(paths) == ["148", "147", "146", "145", "144", "136", "128", "64"]
    assert _segments(paths[:7], after=3) == ["7", "6", "5", "4"]


def test_upserts_keep_the_latest_version(spark, out_dir):
    table = KeyedTable(f"{out_dir}/t", versions(spark, []).schema, latest_versions)
    assert table.read(spark).count() == 0 and table.last_step(spark) is None
    expected = {}
    for step in range(10):
        # Key "b" comes with ever older versions, "a" with newer ones.
        rows = [("a", step, f"a{step}"), ("b", 100 - step, f"b{step}"), (f"k{step}", 1, None)]
        table.upsert(versions(spark, rows), step)
        expected[f"k{step}"] = None
    expected |= {"a": "a9", "b": "b0"}
    assert {r["review_id"]: r["text"] for r in table.read(spark).collect()} == expected
    assert table.read(spark).count() == len(expected)


def test_a_repeated_step_changes_nothing(spark, out_dir):
    table = KeyedTable(f"{out_dir}/t", versions(spark, []).schema, latest_versions)
    table.upsert(versions(spark, [("a", 1, "first")]), 5)
    table.upsert(versions(spark, [("a", 2, "again")]), 5)
    assert [r["text"] for r in table.read(spark).collect()] == ["first"]


def test_latest_reviews_can_run_again_and_write_only_what_changed(spark, odd_dir, out_dir):
    ex.latest_review_versions(spark, odd_dir, out_dir=out_dir)
    again = ex.latest_review_versions(spark, odd_dir, out_dir=out_dir)
    assert_same_rows(again, duck_for(odd_dir), ex.LATEST_REVIEW_VERSIONS_SQL)
    segments = committed_paths(spark, f"{out_dir}/reviews")
    assert spark.read.parquet(segments[1]).count() == 0
