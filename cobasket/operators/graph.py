"""Graphs given as tables of links: connected components and centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.runtime import stage

MAX_ROUNDS = 200


def _mark(df: DataFrame) -> tuple:
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(a, b)`` links between ids of any ordered type to ``(node, root)``: root is the smallest id that node reaches.

    Only ids with a link to another id get a row. Alternates the large-star and
    small-star steps: each replaces links by links to smaller neighbours, keeps
    components whole, never adds links beyond a constant factor, and ends, after
    about log(n) rounds, with every node linked to its root. Each round is joins
    and minima over the link table, staged in the shared folder.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    pairs = stage(pairs, "links")
    mark = _mark(pairs)
    while mark[0]:
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (
            both.join(low, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("low", "a").alias("b"))
            .distinct()
        )
        large = stage(large, "links")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stage(small.union(low).distinct(), "links")
        before, mark = mark, _mark(pairs)
        if mark == before:
            break
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        pairs.select("b", "b").distinct()
    )


def centrality(edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """``(node, n_edges, score)`` of an undirected graph ``(a, b, weight)`` that holds each edge once.

    A node's score is ``(1 - damping) / n`` plus ``damping`` times what its neighbours pass on: each divides its own
    score among its edges by weight. Scores sum to 1, and each is within ``tolerance`` of its exact value, relatively.

    Solved for score per weight, where a round takes weighted means over neighbours. Such means have real
    eigenvalues, so Chebyshev steps apply, which need about a third of the rounds of plain iteration. Means also never exceed
    the largest value, so the largest change that a plain round would still make bounds the error of all nodes.
    """
    both = stage(edges.select("a", "b", "weight").union(edges.select("b", "a", "weight")), "edges")
    nodes = both.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("n_edges"), F.sum("weight").alias("strength"))
    n, total = nodes.agg(F.count("*"), F.sum("strength")).first()
    if not n:
        return nodes.select("node", "n_edges", F.lit(0.0).alias("score"))
    base = F.lit((1 - damping) / n) / F.col("strength")
    state = stage(nodes.withColumns({"now": F.lit(1 / total), "before": F.lit(0.0)}), "scores")
    step = 1.0
    for round_no in range(MAX_ROUNDS):
        passed = both.join(state.select(F.col("node").alias("a"), "now"), "a")
        passed = passed.groupBy(F.col("b").alias("node")).agg(F.sum(F.col("weight") * F.col("now")).alias("passed"))
        plain = base + damping * F.col("passed") / F.col("strength")
        found = state.join(passed, "node").select("node", "n_edges", "strength", "now", "before", plain.alias("plain"))
        found = stage(found, "scores")
        change, least = found.agg(F.max(F.abs(F.col("plain") - F.col("now"))), F.min("plain")).first()
        if change * damping / (1 - damping) <= tolerance * least / (1 + tolerance):
            return found.select("node", "n_edges", (F.col("plain") * F.col("strength")).alias("score"))
        if round_no:
            step = 1 / (1 - damping**2 * step / (2 if round_no == 1 else 4))
        ahead = step * (F.col("plain") - F.col("before")) + F.col("before")
        state = found.select("node", "n_edges", "strength", ahead.alias("now"), F.col("now").alias("before"))
    raise RuntimeError(f"scores did not settle in {MAX_ROUNDS} rounds")
