"""Reach, audiences, centrality, votes and ratings of businesses against SQL or brute force over the tables."""

from __future__ import annotations

import datetime
from collections import defaultdict

import numpy as np
import pytest

from cobasket.operators import coverage
from cobasket.operators.graph import centrality
from cobasket.plans import business_standing as bs
from cobasket.plans import mining_variants as mv
from cobasket.runtime import stage
from cobasket.streaming import monthly_reach as mr
from cobasket.streaming.feed import committed_paths
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck_for

BOTH = "user_id IS NOT NULL AND business_id IS NOT NULL"
both_folders = pytest.mark.parametrize("tables", ["sf0.01", "odd"])


@both_folders
@pytest.mark.parametrize(
    "job, sql",
    [(bs.audience_groups, bs.AUDIENCE_GROUPS_SQL), (bs.rating_when_reviewed, bs.RATING_WHEN_REVIEWED_SQL)],
    ids=["audiences", "ratings"],
)
def test_job_matches_sql(spark, data_root, job, sql, tables):
    folder = f"{data_root}/{tables}"
    assert_same_rows(job(spark, folder), duck_for(folder), sql)


def widest(users: dict[str, set], k: int) -> list[tuple]:
    """The choices by brute force, from the users of each business."""
    chosen, reached = [], set()
    for rank in range(1, k + 1):
        best = min(users, key=lambda b: (-len(users[b] - reached), b))
        new = len(users[best] - reached)
        if not new:
            break
        reached |= users[best]
        chosen.append((rank, best, len(users[best]), new, len(reached)))
    return chosen


@both_folders
def test_widest_reach_equals_brute_force(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    users = defaultdict(set)
    for business, user in duck_for(folder).sql(f"SELECT business_id, user_id FROM reviews WHERE {BOTH}").fetchall():
        users[business].add(user)
    got = bs.widest_reach_businesses(spark, folder)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == widest(users, 25)


@pytest.mark.parametrize("k, most_writes", [(1, 1), (6, 3), (60, 1)])
def test_widest_cover_counts_all_items_again_only_when_it_must(spark, monkeypatch, k, most_writes):
    """Made-up baskets: two groups of items with much in common, many ties, and all baskets reached before 60 choices."""
    users = {f"a{i:02}": set(range(i, 40)) for i in range(20)} | {f"b{i:02}": {100 + i, 101 + i, 102 + i} for i in range(30)}
    written = []

    def noting(df, name):
        written.append(name)
        return stage(df, name)

    monkeypatch.setattr(coverage, "stage", noting)
    monkeypatch.setattr(coverage, "CANDIDATES_PER_CHOICE", 3, raising=False)
    edges = spark.createDataFrame([(f"u{u}", b) for b in users for u in users[b]], "basket_id string, item string")
    got = coverage.widest_cover(edges, k).select("rank", "item", "n_baskets", "n_new", "n_reached").orderBy("rank")
    assert [tuple(r) for r in got.collect()] == widest(users, k)
    assert written.count("edges") <= most_writes
    assert coverage.widest_cover(edges.limit(0), k).count() == 0


def exact_scores(edges: list[tuple[str, str, int]]) -> dict[str, float]:
    nodes = sorted({n for a, b, _ in edges for n in (a, b)})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, w in edges:
        weights[nodes.index(a), nodes.index(b)] = weights[nodes.index(b), nodes.index(a)] = w
    passed = weights / weights.sum(axis=0)
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * passed, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, scores))


def test_centrality_is_near_the_exact_solution(spark, sf_dir):
    edges = [tuple(r) for r in mv.frequent_business_pairs(spark, sf_dir).collect()]
    got = {r["business_id"]: r["score"] for r in bs.business_centrality(spark, sf_dir).collect()}
    assert edges and got == pytest.approx(exact_scores(edges), rel=1e-3)


def test_centrality_of_odd_graphs(spark):
    chain = [(f"n{i:02}", f"n{i + 1:02}", 1 + 50 * (i % 7 == 0)) for i in range(30)] + [("x", "y", 3)]
    star = [("hub", f"s{i:02}", 1) for i in range(40)]
    for edges in (chain, star, [("a", "b", 1)]):
        found = centrality(spark.createDataFrame(edges, "a string, b string, weight long")).collect()
        assert {r["node"]: r["score"] for r in found} == pytest.approx(exact_scores(edges), rel=1e-3)
    assert centrality(spark.createDataFrame([], "a string, b string, weight long")).count() == 0


def frequent(holders: dict[str, set], least: int) -> dict[tuple, set]:
    """All sets of items held together by at least ``least`` baskets, with those baskets."""
    found, work = {}, [((), None)]
    while work:
        items, held = work.pop()
        for item in holders:
            if not items or item > items[-1]:
                both = holders[item] if held is None else held & holders[item]
                if len(both) >= least:
                    found[(*items, item)] = both
                    work.append(((*items, item), both))
    return found


CURRENT = "SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1"


@both_folders
def test_useful_sets_equal_brute_force(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    votes, holders = defaultdict(int), defaultdict(set)
    for user, business, useful in duck_for(folder).sql(
        f"SELECT user_id, business_id, useful FROM ({CURRENT}) WHERE {BOTH}"
    ).fetchall():
        votes[user, business] += useful
        holders[business].add(user)
    n = len({u for u, _ in votes})
    least = max(1, -(-sum(votes.values()) // 200))
    holders = {b: u for b, u in holders.items() if len(u) >= 10}
    want = set()
    for items, users in frequent(holders, max(10, -(-n // 1000))).items():
        earned = sum(votes[u, b] for u in users for b in items)
        if earned >= least:
            want.add((items, len(items), len(users), earned))
    got = bs.mine_useful_business_sets(spark, folder)
    assert set(spark_rows(got, ["itemset", "size", "support", "votes"])) == want


@both_folders
def test_traits_equal_brute_force(spark, data_root, tables):
    folder, holders, stars = f"{data_root}/{tables}", defaultdict(set), defaultdict(list)
    con = duck_for(folder)
    for business, categories, attributes in con.sql("SELECT business_id, categories, attributes FROM businesses").fetchall():
        for token in (categories or "").split(","):
            if token.strip():
                holders["category=" + token.strip()].add(business)
        for name, value in (attributes or {}).items():
            if value is not None:
                holders[f"{name}={str(value).lower() if isinstance(value, bool) else value}"].add(business)
    for business, rating in con.sql(f"SELECT business_id, stars FROM ({CURRENT}) WHERE stars IS NOT NULL").fetchall():
        stars[business].append(rating)
    n = len(set().union(*holders.values()))
    want = {}
    for traits, found in frequent(holders, max(10, -(-n // 100))).items():
        ratings = [r for b in found for r in stars[b]]
        want[traits] = (len(found), len(ratings), round(sum(ratings) / len(ratings), 9) if ratings else None)
    got = spark_rows(bs.rated_business_traits(spark, folder), ["traits", "n_businesses", "n_reviews", "mean_stars"])
    assert {row[0]: row[1:] for row in got} == want and sum(got.values()) == len(want)


@both_folders
def test_reviewers_over_months_are_near_exact_and_summaries_only_grow(spark, data_root, tables, out_dir):
    folder = f"{data_root}/{tables}"
    reviews = spark.read.parquet(f"{folder}/reviews.parquet")
    root = f"{out_dir}/summaries"
    half = reviews.where("ingested_at < timestamp_ntz'2021-05-01 00:00:00'")
    assert mr.summarise_arrived(half, root)
    first = committed_paths(spark, root)
    got = mr.reviewers_over_any_months(spark, folder, out_dir=out_dir)
    assert first.items() < committed_paths(spark, root).items()
    assert not mr.summarise_arrived(reviews, root)
    found = {tuple(r)[:3]: r["n_users_estimate"] for r in got.collect()}
    want = {}
    for a, b in mr.RANGES:
        after = (b + datetime.timedelta(days=32)).replace(day=1)
        for business, n in duck_for(folder).execute(
            f"SELECT business_id, count(DISTINCT user_id) FROM reviews WHERE {BOTH} AND review_date >= ? AND review_date < ? GROUP BY 1",
            [a, after],
        ).fetchall():
            want[a, b, business] = n
    assert found.keys() == want.keys()
    for key, n in want.items():
        assert abs(found[key] - n) <= (2 if n < 20 else n / 10)
