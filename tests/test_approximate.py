"""Approximate jobs against exact counts: every stated error bound must hold."""

from __future__ import annotations

import itertools
import math
import random
from fractions import Fraction

from cobasket.operators.approx import approx_distinct
from cobasket.operators.similarity import candidate_pairs, jaccard_pairs
from cobasket.plans import approximate as ap
from tests.compare import assert_same_rows
from tests.conftest import duck_for

EDGES = """SELECT DISTINCT user_id AS u, business_id AS b FROM reviews
           WHERE user_id IS NOT NULL AND business_id IS NOT NULL"""


def test_similar_businesses_matches_all_pairs(spark, sf_dir):
    assert_same_rows(ap.similar_businesses(spark, sf_dir), duck_for(sf_dir), ap.SIMILAR_BUSINESSES_SQL)


def test_similar_businesses_on_odd_rows(spark, odd_dir):
    assert_same_rows(ap.similar_businesses(spark, odd_dir), duck_for(odd_dir), ap.SIMILAR_BUSINESSES_SQL)


def test_sets_sharing_one_member_are_not_compared(spark):
    # 40 businesses with 10 users each, of whom every two businesses share one at most; and two with 4 in common.
    rows = [(f"b{x}_{y}", f"u{i}_{(x * i + y) % 41}") for x in range(8) for y in range(5) for i in range(10)]
    rows += [(b, f"v{i}") for b, users in (("c", range(8)), ("d", range(4, 12))) for i in users]
    edges = spark.createDataFrame(rows, "basket_id string, item string")
    assert ("c", "d") in {(r.a, r.b) for r in candidate_pairs(edges, 0.1, 3).collect()}
    assert candidate_pairs(edges, 0.1, 3).count() < 40
    assert [tuple(r) for r in jaccard_pairs(edges, 0.1, 3).collect()] == [("c", "d", 4, 4 / 12)]


def test_set_pairs_equal_brute_force_with_repeated_rows(spark):
    rng = random.Random(4)
    # Some sets are ten times as large as others, and some members are in nearly all sets.
    sets = {f"b{i}": {f"u{int(rng.random() ** 3 * 120)}" for _ in range(rng.choice([3, 6, 60]))} for i in range(60)}
    edges = spark.createDataFrame([(b, u) for b, users in sets.items() for u in users] * 2, "basket_id string, item string")
    for min_jaccard, min_common in ((0.1, 3), (0.3, 1), (0.4, 4)):
        want = {}
        for a, b in itertools.combinations(sorted(sets), 2):
            common, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if common >= min_common and common >= Fraction(str(min_jaccard)) * union:
                want[a, b] = (common, common / union)
        found = jaccard_pairs(edges, min_jaccard, min_common).collect()
        assert len(found) == len(want) > 0 and {(r.a, r.b): (r.common, r.jaccard) for r in found} == want


def test_reviewer_estimates_within_bounds(spark, odd_dir):
    exact = dict(
        duck_for(odd_dir)
        .sql("SELECT business_id, count(DISTINCT user_id) FROM reviews WHERE business_id IS NOT NULL GROUP BY 1")
        .fetchall()
    )
    got = {r.business_id: r.n_users_estimate for r in ap.approx_reviewers_per_business(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for b, n in exact.items():
        tolerance = 2 if n < 20 else 0.1 * n
        assert abs(got[b] - n) <= tolerance, (b, n, got[b])


def test_distinct_estimates_keep_no_full_sketch_per_key(spark):
    rows = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", ""), ("a", None), ("b", None)], "k string, v string")
    found = approx_distinct(rows, "k", "v")
    assert {(r.k, r.estimate) for r in found.collect()} == {("a", 2), ("b", 0)}
    # A plain hash aggregate reserves the largest sketch for every key that a task meets.
    assert " HashAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_heavy_hitters_bounds(spark, sf_dir):
    con = duck_for(sf_dir)
    n = con.sql(f"SELECT count(DISTINCT u) FROM ({EDGES})").fetchall()[0][0]
    s, e = max(10, math.ceil(n / 100)), math.ceil(n / 2000)
    exact = dict(con.sql(f"SELECT b, count(*) FROM ({EDGES}) GROUP BY b").fetchall())
    got = {r.business_id: r.support_estimate for r in ap.approx_frequent_businesses(spark, sf_dir).collect()}
    assert {b for b, c in exact.items() if c >= s} <= set(got)
    for b, est in got.items():
        assert exact[b] >= s - e
        assert exact[b] - e <= est <= exact[b] + e


def test_frequent_pair_estimates_bounds(spark, sf_dir):
    con = duck_for(sf_dir)
    n = con.sql(f"SELECT count(DISTINCT u) FROM ({EDGES})").fetchall()[0][0]
    s, e = max(3, math.ceil(n / 1000)), math.ceil(n / 5000)
    exact = {
        (a, b): c
        for a, b, c in con.sql(
            f"SELECT x.b, y.b, count(*) FROM ({EDGES}) x JOIN ({EDGES}) y ON x.u = y.u AND x.b < y.b GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(r.business_a, r.business_b): r.support_estimate for r in ap.approx_frequent_business_pairs(spark, sf_dir).collect()}
    assert {p for p, c in exact.items() if c >= s} <= set(got)
    for p, est in got.items():
        assert exact[p] >= s - e
        assert exact[p] - e <= est <= exact[p]


def test_sample_estimates_are_sample_supports_scaled(spark, sf_dir):
    rows = ap.sampled_business_sets(spark, sf_dir, fraction=0.5).collect()
    assert rows
    for r in rows:
        assert r.support_estimate == r.sample_support / 0.5
        assert r.size == len(r.itemset)
