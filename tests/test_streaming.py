"""Streaming jobs: equal to their batch counterparts whatever the micro-batches, and resumable."""

from __future__ import annotations

import os
import shutil
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cobasket.plans import extraction as ex
from cobasket.plans import mining_variants as mv
from cobasket.plans import review_mining as rm
from cobasket.streaming import jobs as sj
from cobasket.streaming import pair_counts as pc
from cobasket.streaming.feed import committed_paths
from cobasket.streaming.lateness import running_max_before
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck_for

N_PARTS = 4


def split_feed(source: str, parts: int) -> str:
    """A copy of the tables whose reviews are ``parts`` files cut along ingested_at."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(os.path.join(source, "businesses.parquet"), folder)
    os.mkdir(os.path.join(folder, "reviews.parquet"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW r AS SELECT * FROM read_parquet('{source}/reviews.parquet')")
    cuts = con.execute(
        f"SELECT quantile_disc(ingested_at, [{', '.join(str(i / parts) for i in range(1, parts))}]) FROM r"
    ).fetchall()[0][0]
    bounds = [None, *cuts, None]
    for i in range(parts):
        lo, hi = bounds[i], bounds[i + 1]
        cond = " AND ".join(
            c for c in [lo and f"ingested_at > TIMESTAMP '{lo}'", hi and f"ingested_at <= TIMESTAMP '{hi}'"] if c
        ) or "TRUE"
        con.execute(
            f"COPY (SELECT * FROM r WHERE {cond} ORDER BY ingested_at) "
            f"TO '{folder}/reviews.parquet/part-{i:04d}.parquet' (FORMAT parquet)"
        )
    return folder


@pytest.fixture(scope="module")
def split_dir(sf_dir):
    return split_feed(sf_dir, N_PARTS)


LAWS = [
    (sj.stream_latest_reviews, ex.latest_review_versions),
    (sj.stream_user_baskets, rm.user_baskets),
    (sj.stream_frequent_businesses, rm.frequent_businesses),
    (sj.stream_state_pairs, ex.extract_state_pairs),
    (pc.stream_frequent_business_pairs, mv.frequent_business_pairs),
]


@pytest.mark.parametrize("stream_job,batch_job", LAWS, ids=[s.__name__ for s, _ in LAWS])
def test_stream_equals_batch_in_one_batch(spark, sf_dir, stream_job, batch_job):
    got = stream_job(spark, sf_dir)
    want = batch_job(spark, sf_dir)
    assert spark_rows(got, got.columns) == spark_rows(want, got.columns)


@pytest.mark.parametrize("stream_job,batch_job", LAWS, ids=[s.__name__ for s, _ in LAWS])
def test_stream_equals_batch_over_many_batches(spark, sf_dir, split_dir, stream_job, batch_job):
    got = stream_job(spark, split_dir, max_files_per_trigger=1)
    want = batch_job(spark, sf_dir)
    assert spark_rows(got, got.columns) == spark_rows(want, got.columns)


@pytest.mark.parametrize(
    "job,sql",
    [
        (sj.stream_monthly_business_pairs, sj.STREAM_MONTHLY_BUSINESS_PAIRS_SQL),
        (sj.stream_rolling_business_reach, sj.STREAM_ROLLING_BUSINESS_REACH_SQL),
    ],
)
def test_lateness_jobs_match_sql_over_many_batches(spark, sf_dir, split_dir, job, sql):
    assert_same_rows(job(spark, split_dir, max_files_per_trigger=1), duck_for(sf_dir), sql)


def test_monthly_pairs_match_sql_on_larger_feed(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = sj.stream_monthly_business_pairs(spark, folder)
    assert got.count() > 0
    assert_same_rows(got, duck_for(folder), sj.STREAM_MONTHLY_BUSINESS_PAIRS_SQL)


def test_late_rows_are_counted(spark, sf_dir, out_dir):
    base = out_dir + "/late"
    kept = sj.stream_on_time_rows(spark, sf_dir, base)
    con = duck_for(sf_dir)
    total = con.sql("SELECT count(*) FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL").fetchall()[0][0]
    assert kept.count() + sj.late_row_count(spark, base) == total


def test_restart_resumes_without_gaps_or_repeats(spark, sf_dir, out_dir):
    feed = split_feed(sf_dir, N_PARTS)
    later = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = sorted(os.listdir(os.path.join(feed, "reviews.parquet")))
    for name in parts[2:]:
        shutil.move(os.path.join(feed, "reviews.parquet", name), os.path.join(later, name))
    first = sj.stream_state_pairs(spark, feed, out_dir=out_dir)
    assert first.count() > 0
    again = sj.stream_state_pairs(spark, feed, out_dir=out_dir)
    assert spark_rows(again, again.columns) == spark_rows(first, first.columns)
    for name in parts[2:]:
        shutil.move(os.path.join(later, name), os.path.join(feed, "reviews.parquet", name))
    final = sj.stream_state_pairs(spark, feed, out_dir=out_dir)
    want = ex.extract_state_pairs(spark, sf_dir)
    assert spark_rows(final, final.columns) == spark_rows(want, final.columns)


@pytest.mark.parametrize("stream_job,batch_job", LAWS, ids=[s.__name__ for s, _ in LAWS])
def test_stream_equals_batch_on_odd_rows(spark, odd_dir, stream_job, batch_job):
    got = stream_job(spark, odd_dir)
    want = batch_job(spark, odd_dir)
    assert spark_rows(got, got.columns) == spark_rows(want, got.columns)


@pytest.mark.parametrize(
    "job,sql",
    [
        (sj.stream_monthly_business_pairs, sj.STREAM_MONTHLY_BUSINESS_PAIRS_SQL),
        (sj.stream_rolling_business_reach, sj.STREAM_ROLLING_BUSINESS_REACH_SQL),
    ],
)
def test_lateness_jobs_match_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_lateness_does_not_depend_on_where_an_arrival_instant_is_cut(spark, out_dir):
    """Made-up rows: the second and third arrive together, so neither makes the other late."""
    day = lambda n: pd.Timestamp(2024, 1, 1) + pd.Timedelta(days=n)
    rows = pd.DataFrame(
        {
            "user_id": ["u1", "u2", "u3", "u4"],
            "business_id": ["b"] * 4,
            "review_date": [day(0), day(100), day(1), day(2)],
            "ingested_at": [day(101), day(102), day(102), day(103)],
        }
    ).astype({"review_date": "datetime64[us]", "ingested_at": "datetime64[us]"})
    kept = []
    for cuts in ([0, 4], [0, 2, 4], [0, 1, 2, 3, 4]):
        folder, base = tempfile.mkdtemp(prefix="run-", dir="/tmp"), f"{out_dir}/{len(cuts)}"
        os.mkdir(f"{folder}/reviews.parquet")
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            path = f"{folder}/reviews.parquet/part-{i}.parquet"
            rows[a:b].to_parquet(path, index=False)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        found = sj.stream_on_time_rows(spark, folder, base, max_files_per_trigger=1)
        kept.append(sorted(r["user_id"] for r in found.collect()))
    assert kept == [["u1", "u2", "u3"]] * 3


def test_running_maximum_finds_its_instants_once(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/reviews.parquet").select("review_date", "ingested_at")
    found = running_max_before(rows, "review_date", "ingested_at", F.date_trunc("hour", "ingested_at"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan


def test_pairs_of_rare_businesses_are_not_counted(spark, out_dir):
    rows = [("u0", f"rare{i}") for i in range(20)] + [(f"u{i}", b) for i in range(3) for b in ("c", "d")]
    spark.createDataFrame(rows, "user_id string, business_id string").write.parquet(f"{out_dir}/in/reviews.parquet")
    got = pc.stream_frequent_business_pairs(spark, f"{out_dir}/in", out_dir=f"{out_dir}/out")
    assert [tuple(r) for r in got.collect()] == [("c", "d", 3)]
    assert pc.KeyedTable(f"{out_dir}/out/pairs", pc.PAIRS, pc._greatest).read(spark).count() == 1


@pytest.mark.parametrize("table", ["pairs", "edges", "paired_edges", "reports"])
def test_pair_counts_survive_a_stop_within_a_batch(spark, sf_dir, split_dir, out_dir, monkeypatch, table):
    """The second batch stops just before it records one of its tables, and is then repeated."""
    record = pc.KeyedTable.upsert

    def stop(root: str, key: int) -> None:
        if root.endswith(table) and key == 1:
            raise InterruptedError

    def upsert(self, rows, step):
        stop(self.root, step)
        record(self, rows, step)

    def per_batch(root, folders=pc.per_batch_folders):
        return lambda batch, key: (stop(root, key), folders(root)(batch, key))

    with monkeypatch.context() as patch:
        patch.setattr(pc.KeyedTable, "upsert", upsert)
        patch.setattr(pc, "per_batch_folders", per_batch)
        with pytest.raises(Exception, match="InterruptedError"):
            pc.stream_frequent_business_pairs(spark, split_dir, out_dir=out_dir, max_files_per_trigger=1)
    # The first batch has reported already.
    assert sorted(committed_paths(spark, f"{out_dir}/reports")) == [0]
    assert pc.reported_pairs(spark, out_dir).count() > 0
    got = pc.stream_frequent_business_pairs(spark, split_dir, out_dir=out_dir, max_files_per_trigger=1)
    assert_same_rows(got, duck_for(sf_dir), mv.FREQUENT_BUSINESS_PAIRS_SQL)
