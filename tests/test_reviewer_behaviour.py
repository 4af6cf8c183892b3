"""Sequences, meetings and recommendations against SQL over the tables and against brute force on invented rows."""

from __future__ import annotations

import datetime
import itertools
import random
from collections import Counter

import pytest

from cobasket.operators import meetings
from cobasket.operators.meetings import repeated_meetings
from cobasket.operators.recommend import recommend
from cobasket.operators.sequences import frequent_sequences
from cobasket.plans import reviewer_behaviour as rb
from cobasket.runtime import stage
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = {
    "sequences": (rb.mine_business_sequences, rb.BUSINESS_SEQUENCES_SQL),
    "coordinated": (rb.coordinated_reviewer_pairs, rb.COORDINATED_REVIEWER_PAIRS_SQL),
    "recommended": (rb.recommend_businesses, rb.RECOMMEND_BUSINESSES_SQL),
    "backtest": (rb.backtest_recommendations, rb.BACKTEST_RECOMMENDATIONS_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name, tables):
    job, sql = CASES[name]
    folder = f"{data_root}/{tables}"
    assert_same_rows(job(spark, folder), duck_for(folder), sql)


DAY = datetime.timedelta(days=1)
START = datetime.datetime(2020, 1, 1)


def invented_visits(seed: int, repeats: bool) -> list[tuple[str, str, datetime.datetime]]:
    """Some 40 baskets over 8 items, most of them with item a; many times are equal."""
    rng = random.Random(seed)
    rows = {}
    for basket in range(40):
        items = rng.sample("bcdefgh", rng.randint(0, 6)) + ["a"] * (rng.random() < 0.8)
        for item in items * (2 if repeats else 1):
            at = START + rng.randint(0, 12) * DAY + datetime.timedelta(microseconds=rng.randint(0, 1))
            rows[(f"u{basket:02}", item, at if repeats else None)] = at
    return [(u, i, at) for (u, i, _), at in rows.items()]


VISITS = "basket_id string, item string, at timestamp_ntz"


@pytest.mark.parametrize("part_rows", [1000, 3])
def test_sequences_equal_brute_force(spark, part_rows):
    visits = invented_visits(1, repeats=False)
    at = {(u, i): t for u, i, t in visits}
    want = Counter()
    for basket in {u for u, _, _ in visits}:
        own = [i for u, i, _ in visits if u == basket]
        for length in range(1, len(own) + 1):
            for order in itertools.permutations(own, length):
                if all(at[basket, x] < at[basket, y] for x, y in zip(order, order[1:])):
                    want[order, length] += 1
    got = frequent_sequences(spark.createDataFrame(visits, VISITS), 4, part_rows).collect()
    assert Counter({(tuple(r["sequence"]), r["length"]): r["support"] for r in got}) == {k: n for k, n in want.items() if n >= 4}
    assert len(got) == len({tuple(r["sequence"]) for r in got}) and max(r["length"] for r in got) >= 3


@pytest.mark.parametrize("part_rows", [1000, 2])
@pytest.mark.parametrize("min_items", [1, 3])
def test_meetings_equal_brute_force(spark, part_rows, min_items):
    visits = invented_visits(2, repeats=True)
    met = {(u, v, i) for u, i, s in visits for v, j, t in visits if i == j and u < v and abs(s - t) <= 2 * DAY}
    want = Counter((u, v) for u, v, _ in met)
    got = repeated_meetings(spark.createDataFrame(visits, VISITS), 2 * DAY, min_items, part_rows)
    assert {(r["a"], r["b"]): r["n_items"] for r in got.collect()} == {p: n for p, n in want.items() if n >= min_items}


@pytest.mark.parametrize("lookup_cost", [0, 5])
@pytest.mark.parametrize(("within", "min_items"), [(datetime.timedelta(0), 2), (datetime.timedelta(hours=36), 4)])
def test_meetings_equal_brute_force_however_much_is_set_aside(spark, monkeypatch, lookup_cost, within, min_items):
    monkeypatch.setattr(meetings, "LOOKUP_COST", lookup_cost)
    visits = invented_visits(3, repeats=True)
    met = {(u, v, i) for u, i, s in visits for v, j, t in visits if i == j and u < v and abs(s - t) <= within}
    want = {p: n for p, n in Counter((u, v) for u, v, _ in met).items() if n >= min_items}
    got = repeated_meetings(spark.createDataFrame(visits, VISITS), within, min_items).collect()
    assert want and {(r["a"], r["b"]): r["n_items"] for r in got} == want


def test_only_promising_pairs_are_looked_up_and_frequent_visits_are_folded(spark, monkeypatch):
    """Neighbours meet at the hub and at one more item, which is too little; two regulars meet at three items all the time."""
    written = {}

    def counted(df, name):
        stored = stage(df, name)
        written[name] = stored.count()
        return stored

    monkeypatch.setattr(meetings, "stage", counted)
    rows = [(f"u{n:02}", i, START) for n in range(20) for i in ("hub", f"large{n % 2}", f"shared{n // 2}", f"own{n}")]
    rows += [(u, i, START + n * DAY / 100) for u in ("x", "y") for i in ("r1", "r2", "r3") for n in range(300)]
    got = repeated_meetings(spark.createDataFrame(rows, VISITS), 30 * DAY, 3).collect()
    assert [tuple(r) for r in got] == [("x", "y", 3)]
    assert written["meeting_pairs"] == 1
    assert written["visit_spans"] <= 20 * 4 + 2 * 3 * 2


@pytest.mark.parametrize("top", [1, 2])
def test_large_baskets_look_far_enough_for_new_items(spark, top):
    """One basket holds all but the last items that its own ones are linked to."""
    items = [f"i{n:02}" for n in range(30)]
    edges = [(f"u{u}", i) for u in range(3) for i in items] + [("large", i) for i in items[:-3]] + [("small", items[0])]
    got = recommend(spark.createDataFrame(edges, "basket_id string, item string"), 3, top).collect()
    want = {("large", r + 1, items[-3 + r]) for r in range(top)} | {("small", r + 1, items[1 + r]) for r in range(top)}
    assert {(r["basket_id"], r["rank"], r["item"]) for r in got} == want


def test_empty_tables_have_no_results(spark):
    visits = spark.createDataFrame([], VISITS)
    assert frequent_sequences(visits, 1).count() == 0
    assert repeated_meetings(visits, DAY, 2).count() == 0
    assert recommend(visits.drop("at"), 1, 5).count() == 0
