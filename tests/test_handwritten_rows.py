"""Jobs on rows written by hand, with the results worked out by hand."""

from __future__ import annotations

import datetime
import glob
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cobasket.operators.mining import mine_levels
from cobasket.plans import mining_variants as mv
from cobasket.plans import report_jobs as rj
from cobasket.plans import review_mining as rm
from cobasket.sources.json_lines import is_json_object
from cobasket.sources.reports import read_report_itemsets
from tests.compare import spark_rows

# Deliberately damaged lines, made up for the test, beside sound ones.
LINES = {
    '{"a": 1}': True,
    "{}": True,
    ' {"a": {"b": [1, "x, y"]}} ': True,
    '{"a": 1}{"b": 2}': False,
    '{"a": 1},{"b": 2}': False,
    '{"a": 1} junk': False,
    "{'a': 'x'}": False,
    '{"a": ': False,
    "[1]": False,
    "null": False,
    "": False,
    "  ": False,
    None: False,
}


def test_only_one_whole_json_object_is_accepted(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "line string")
    assert {r[0]: r[1] for r in df.select("line", is_json_object(F.col("line"))).collect()} == LINES


def test_every_report_gets_a_canonical_file(spark, out_dir):
    bodies = [
        "Candidates: \n\n('b'),('a')\n\n('a', 'b')\n\nFrequent Itemsets: \n\n('b'),('a')\n\n",
        "",
    ]
    folder = f"{out_dir}/tables"
    rows = [(i, f"f{i}", datetime.datetime(2024, 1, 1), body) for i, body in enumerate(bodies)]
    reports = spark.createDataFrame(rows, "report_id long, file_name string, written_at timestamp, body string")
    reports.write.parquet(f"{folder}/saved_reports.parquet")
    rj.rewrite_reports_canonical(spark, folder, out_dir=f"{out_dir}/out")
    texts = []
    for i in range(len(bodies)):
        (path,) = glob.glob(f"{out_dir}/out/reports/report_id={i}/part-*")
        with open(path, newline="") as file:
            texts.append(file.read())
    assert texts == [
        "Candidates: \n\n('a'),('b')\n\n('a', 'b')\n\nFrequent Itemsets: \n\n('a'),('b')\n\n",
        "Candidates: \n\nFrequent Itemsets: \n\n",
    ]
    again = spark.createDataFrame(list(enumerate(texts)), "report_id long, body string")
    columns = ["report_id", "section", "itemset"]
    assert spark_rows(read_report_itemsets(again), columns) == spark_rows(read_report_itemsets(reports), columns)


@pytest.mark.parametrize("chunks", [1, 2, 4])
def test_two_pass_mining_does_not_depend_on_chunks(spark, sf_dir, chunks):
    want = rm.mine_review_business_sets(spark, sf_dir)
    got = mv.son_business_sets(spark, sf_dir, n_chunks=chunks)
    assert spark_rows(got, want.columns) == spark_rows(want, want.columns)


def test_both_miners_agree(spark, sf_dir):
    rows = mv.report_itemsets_fpgrowth_agreement(spark, sf_dir).collect()
    assert rows and all(r["n_fpgrowth"] == r["n_levelwise"] and r["n_differing"] == 0 for r in rows)


def test_large_baskets_are_mined_in_parts(spark):
    """Made-up baskets: two hold 40 items, a third every other one of them."""
    items = [f"i{n:02d}" for n in range(40)]
    rows = [(b, i) for b, own in (("x", items), ("y", items), ("z", items[::2])) for i in own]
    edges = spark.createDataFrame(rows, "basket_id string, item string")
    got = {}
    for part_items in (7, 1000):
        levels = mine_levels(edges, 3, part_items=part_items, max_size=3)
        got[part_items] = [{(*r["prefix"], r["last"]): r["support"] for r in level.frequent.collect()} for level in levels]
    assert got[7] == got[1000]
    assert got[7] == [dict.fromkeys(combinations(items[::2], k), 3) for k in (1, 2, 3)]
