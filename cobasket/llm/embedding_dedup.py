"""Links between embeddings of one label whose cosine reaches a threshold, by cover trees.

Unit vectors whose cosine is at least ``t`` are at most sqrt(2 - 2t) apart. Vectors are dealt to the
nearest of some sampled centres, level by level, and also go, as queries, to each centre beyond whose
border a partner could lie. Each block of queries and data is then searched by descending two trees at
once: nested levels of nodes with halving radii, where a pair of nodes is dropped if their centres
are further apart than their radii and the threshold allow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobasket.operators.graph import connected_components
from cobasket.runtime import stage

THRESHOLD = 0.98
# Cells of more than SPLIT_FROM times CELL_ROWS vectors are split, by half of SAMPLE vectors, unless each vector would go to
# more than MAX_COPIES cells on average.
CELL_ROWS = 4000
SPLIT_FROM = 2
SAMPLE = 128
MAX_COPIES = 4
RADII = (0.125, 0.25, 0.5)
PAIRS_AT_ONCE = 200_000
SLACK = 1e-9


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length 1; each is scaled by its largest part first, so that no square is lost or overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass
class Level:
    """Nodes of one level: centres, covering radii, and the nodes below in ``children[start[i]:start[i + 1]]``."""

    centres: np.ndarray
    radii: np.ndarray
    children: np.ndarray
    start: np.ndarray


def _net(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point the place of a point within ``radius`` that stands for it; those stand for themselves."""
    cosine, home, chosen = 1 - radius**2 / 2, np.arange(len(points)), np.empty(0, np.int64)
    for at in range(0, len(points), 512):
        part = np.arange(at, min(at + 512, len(points)))
        free = np.ones(len(part), dtype=bool)
        if len(chosen):
            near = points[part] @ points[chosen].T
            best = near.argmax(axis=1)
            free = near[np.arange(len(part)), best] < cosine
            home[part[~free]] = chosen[best[~free]]
        within, new = points[part] @ points[part].T >= cosine, []
        for i in np.flatnonzero(free):
            if free[i]:
                covered = within[i] & free
                home[part[covered]], home[part[i]] = part[i], part[i]
                free &= ~covered
                free[i] = False
                new.append(part[i])
        chosen = np.r_[chosen, np.array(new, dtype=np.int64)]
    return home


def cover_tree(points: np.ndarray) -> list[Level]:
    """Levels from the widest radius down to the points themselves."""
    none = np.empty(0, np.int64)
    levels = [Level(points, np.zeros(len(points)), none, none)]
    for radius in RADII:
        below = levels[-1]
        tops, home = np.unique(_net(below.centres, radius), return_inverse=True)
        reach = np.linalg.norm(below.centres - below.centres[tops][home], axis=1) + below.radii
        radii = np.zeros(len(tops))
        np.maximum.at(radii, home, reach)
        order = np.argsort(home, kind="stable")
        levels.append(Level(below.centres[tops], radii, order, np.searchsorted(home[order], np.arange(len(tops) + 1))))
    return levels[::-1]


def linked_pairs(queries: np.ndarray, data: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All places (query, data) of unit vectors with cosine ``threshold`` or more, in portions."""
    link = np.sqrt(max(0.0, 2 - 2 * threshold)) + SLACK
    left, right = cover_tree(queries), cover_tree(data)
    work: list[tuple[int, np.ndarray, np.ndarray]] = []
    for at in range(0, len(left[0].centres), 512):
        apart = np.sqrt(np.maximum(0, 2 - 2 * left[0].centres[at : at + 512] @ right[0].centres.T))
        a, b = np.nonzero(apart <= left[0].radii[at : at + 512, None] + right[0].radii + link + 1e-6)
        work.append((0, a + at, b))
    while work:
        depth, a, b = work.pop()
        if depth == len(left) - 1:
            near = np.einsum("ij,ij->i", queries[a], data[b]) >= threshold
            yield a[near], b[near]
            continue
        na, nb = np.diff(left[depth].start)[a], np.diff(right[depth].start)[b]
        ends = np.cumsum(na * nb)
        for low in range(0, int(ends[-1]) if len(ends) else 0, PAIRS_AT_ONCE):
            number = np.arange(low, min(low + PAIRS_AT_ONCE, ends[-1]))
            pair = np.searchsorted(ends, number, side="right")
            i, j = np.divmod(number - (ends - na * nb)[pair], nb[pair])
            x = left[depth].children[left[depth].start[a[pair]] + i]
            y = right[depth].children[right[depth].start[b[pair]] + j]
            own, other = left[depth + 1], right[depth + 1]
            if depth + 1 < len(left) - 1:
                apart = np.linalg.norm(own.centres[x] - other.centres[y], axis=1)
                near = apart <= own.radii[x] + other.radii[y] + link
                x, y = x[near], y[near]
            work.append((depth + 1, x, y))


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bring linked places under one root, the smallest."""
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
    return root


def _search(threshold: float):
    def block(rows: pd.DataFrame) -> pd.DataFrame:
        """Per query the number of its links in the block, and one link that holds its component together."""
        ids, place = np.unique(rows["vec_id"].to_numpy(), return_inverse=True)
        asks = rows["query"].to_numpy()
        points = unit(np.stack(rows["vector"].to_numpy()))
        queries, data = place[asks], place[~asks]
        links, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        if len(queries) and len(data):
            for a, b in linked_pairs(points[asks], points[~asks], threshold):
                a, b = queries[a], data[b]
                a, b = a[a != b], b[a != b]
                links += np.bincount(a, minlength=len(ids))
                root = _join(root, a, b)
        return pd.DataFrame({"vec_id": ids, "links": links, "root": ids[root]})

    return block


def _near_cells(points: np.ndarray, centres: np.ndarray, link: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centre of each point, and all pairs of a point and a centre that may be nearest to one of its links."""
    near = points @ centres.T
    home = near.argmax(axis=1)
    # The addend outweighs rounding, so that centres never seem closer together than they are.
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T) + 1e-12)
    row, cell = np.nonzero(near.max(axis=1)[:, None] - near <= apart[home] * link + SLACK)
    return home, row, cell


def _split(threshold: float):
    link = np.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6

    def split(rows: pd.DataFrame, sample: pd.DataFrame) -> pd.DataFrame:
        """Deal a portion of a cell to smaller cells, one for each centre.

        Half of the cell's sample are centres, and the other half shows how many cells a vector would go to. All portions of
        the cell have the same sample and so decide alike. A cell whose vectors would go to too many stays whole.
        """
        rows = rows.drop(columns="portion")
        if rows.empty:
            return rows
        sample = unit(np.stack(sample.sort_values("vec_id")["vector"].to_numpy()))
        centres, probes = sample[::2], sample[1::2]
        if len(centres) < 2 or len(_near_cells(probes, centres, link)[1]) > MAX_COPIES * len(probes):
            return rows.assign(whole=True)
        home, row, cell = _near_cells(unit(np.stack(rows["vector"].to_numpy())), centres, link)
        dealt = rows.iloc[row]
        names = [f"{name}/{number}" for name, number in zip(dealt["cell"], cell)]
        return dealt.assign(cell=names, home=dealt["home"].to_numpy() & (cell == home[row]))

    return split


def _cells(rows: DataFrame, threshold: float) -> DataFrame:
    """``rows`` dealt to cells: each vector is at home in one, and also asks in those where it may have links.

    All vectors of one label and length start in one cell. Cells that are too large are split by centres of their own, level by level.
    """
    cell = ["label", "size", "cell"]
    dealt = stage(rows.withColumns({"cell": F.lit(""), "home": F.lit(True), "whole": F.lit(False)}), "vectors")
    while True:
        counts = dealt.where("not whole").groupBy(*cell).agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("portions"))
        large = stage(counts.where(F.col("portions") > SPLIT_FROM), "cells")
        if large.isEmpty():
            return dealt
        unsplit = dealt.where("not whole")
        portion = F.pmod(F.xxhash64("vec_id"), "portions").cast("int").alias("portion")
        order = Window.partitionBy(*cell).orderBy(F.xxhash64(F.lit(1), "vec_id"), "vec_id")
        sample = unsplit.where("home").join(large, cell).withColumn("place", F.row_number().over(order))
        sample = sample.where(F.col("place") <= SAMPLE).select(
            *cell, F.explode(F.sequence(F.lit(0), F.col("portions") - 1)).alias("portion"), "vec_id", "vector"
        )
        split = unsplit.join(large, cell).select(*dealt.columns, portion).groupBy(*cell, "portion")
        split = split.cogroup(stage(sample, "sample").groupBy(*cell, "portion")).applyInPandas(_split(threshold), dealt.schema)
        kept = dealt.where("whole").unionByName(unsplit.join(large, cell, "left_anti"))
        dealt = stage(kept.unionByName(split), "vectors")


def link_embeddings(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors`` (vec_id, embedding, label).

    Vectors link if their labels are equal and their cosine, in double precision, is ``threshold`` or more.
    n_links counts other vectors linked directly; component_id is the smallest vec_id reached by links, itself included;
    kept marks the vector that names its component. Vectors that are null, zero or hold null or non-finite
    parts, and those without label or id, link with nothing, nor do vectors of different lengths. Repeated
    rows are one vector with one result each. In vectors without any clusters few cells can be skipped,
    and the work approaches a comparison of all.
    """
    sound = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    rows = (
        vectors.select(
            "vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector")
        )
        .where("vec_id is not null and label is not null and vector is not null")
        .where(sound)
        .distinct()
        .withColumn("size", F.size("vector"))
    )
    dealt = _cells(rows, threshold)

    # Cells that stayed large are cut into parts, and every part of the queries meets every part of the data.
    cell = ["label", "size", "cell"]
    parts = dealt.groupBy(*cell).agg(F.ceil(F.count("*") / (2 * CELL_ROWS)).cast("int").alias("parts"))
    dealt = dealt.join(parts, cell).withColumn("own", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    asking = dealt.select(*cell, F.col("own").alias("a"), F.col("other").alias("b"), "vec_id", "vector", F.lit(True).alias("query"))
    asked = dealt.where("home").select(
        *cell, F.col("other").alias("a"), F.col("own").alias("b"), "vec_id", "vector", F.lit(False).alias("query")
    )
    blocks = asking.union(asked).groupBy(*cell, "a", "b")
    links = stage(blocks.applyInPandas(_search(threshold), "vec_id long, links long, root long").where("links > 0 or root <> vec_id"), "links")
    roots = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    return (
        vectors.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("root", "vec_id").alias("component_id"),
            F.coalesce(F.col("root") == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )
