"""Ranks all documents for each item of a query set by the words that they share.

Only words that occur in the items matter. Seen through them many documents are the same: copies,
and short or foreign texts that hold few of these words. Documents with equal counts of all
item words and an equal length factor form a class, which is scored once; its
members then follow in the order of their ids. Grouping hashes the counts and
compares them in full, so no two different documents share a class.

All arithmetic after a word's weight is in 64-bit integers, so that scores are the same everywhere.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cobasket.llm.common import utf8
from cobasket.runtime import stage

TOP = 10
# Terms are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
# Items are taken in blocks of so many bytes of text, and long texts are split in portions of this size.
BLOCK_BYTES = 1 << 19
PORTION_BYTES = 1 << 22
# Scores and products held at once while classes are scored.
CELLS_AT_ONCE = 1 << 21
# The length factor is a quarter for all documents and grows with a document's share of the mean length.
FLAT, STEEP = 25, 75
MATCHES = "item long, doc_id long, missing boolean, score long"


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text."""
    plain, counts, start = text.translate(TERM_BYTES), Counter(), 0
    while start < len(plain):
        stop = plain.find(b" ", start + PORTION_BYTES)
        stop = stop if stop >= 0 else len(plain)
        counts.update(plain[start:stop].split())
        start = stop
    return counts


def _blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The distinct items in blocks of bounded size; one larger than that has a block to itself."""
    block, size = [], 0
    for item in items.select("item_id", utf8().alias("text")).distinct().toLocalIterator():
        if block and size + len(item["text"]) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item["text"])
    if block:
        yield block


def _vectors(vocabulary):
    """For each document its number of terms and the counts of those in the vocabulary, packed by place."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = vocabulary.value
        for batch in batches:
            sizes, packed = [], []
            for text in batch["text"]:
                counts = term_counts(text.as_py())
                known = sorted((places[term], counts[term]) for term in counts.keys() & places.keys())
                sizes.append(counts.total())
                packed.append(np.array(known, dtype="<u4").tobytes())
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "counts"])

    return vectors


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each term."""
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        found = np.bincount(np.frombuffer(b"".join(batch["counts"].to_pylist()), dtype="<u4")[::2])
        small, large = sorted((total, found), key=len)
        total = large.copy()
        total[: len(small)] += small
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held].astype(np.int64))], ["term", "documents"])


class _Best:
    """The best matches of each item among the classes seen so far."""

    def __init__(self, n_items: int, top: int) -> None:
        self.top, self.least = top, np.ones(n_items, dtype=np.int64)
        self.found = np.empty((0, 4), dtype=np.int64)

    def add(self, scores: np.ndarray, members: list[np.ndarray]) -> None:
        """Take in classes, given as rows of scores by item and their members' (missing, doc_id) in order."""
        if len(scores) > self.top:
            self.least = np.maximum(self.least, np.partition(scores, -self.top, axis=0)[-self.top])
        rows, items = np.nonzero(scores >= self.least)
        own = [members[row] for row in rows.tolist()]
        sizes = [len(m) for m in own]
        new = np.column_stack([np.repeat(items, sizes), np.repeat(-scores[rows, items], sizes), *np.concatenate(own).T]) if own else self.found[:0]
        found = np.concatenate([self.found, new])
        found = found[np.lexsort(found.T[::-1])]
        first = np.searchsorted(found[:, 0], found[:, 0])
        place = np.arange(len(found)) - first
        self.found = found[place < self.top]
        last = found[place == self.top - 1]
        self.least[last[:, 0]] = np.maximum(self.least[last[:, 0]], -last[:, 1])


def _scored(postings, top: int):
    """The best documents of each item among the classes of a partition."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, items, weights, n_items = postings.value
        best = _Best(n_items, top)
        for batch in batches:
            packed = batch["counts"].to_pylist()
            sizes = np.array([len(p) // 8 for p in packed])
            terms, times = np.frombuffer(b"".join(packed), dtype="<u4").astype(np.int64).reshape(-1, 2).T
            factor = np.repeat(batch["factor"].to_numpy(), sizes)
            gain = 10**9 * times // (1000 * times + 8 * factor)
            row = np.repeat(np.arange(len(packed)), sizes)
            ids = batch["members"].flatten()
            ids = np.column_stack([ids.field(0).cast(pa.int64()).to_numpy(), ids.field(1).fill_null(0).to_numpy()])
            members = np.split(ids, batch["members"].value_lengths().to_numpy().cumsum()[:-1])
            reach = starts[terms + 1] - starts[terms]
            work = np.bincount(row, weights=reach, minlength=len(packed)).astype(np.int64) + n_items
            portion = np.cumsum(work) // CELLS_AT_ONCE
            for first, last in _runs(portion):
                a, b = np.searchsorted(row, [first, last])
                # Every count meets the items that hold its term.
                entry = np.repeat(np.arange(a, b), reach[a:b])
                at = np.arange(len(entry)) - np.repeat(np.cumsum(reach[a:b]) - reach[a:b], reach[a:b])
                at += starts[terms[entry]]
                scores = np.zeros((last - first) * n_items, dtype=np.int64)
                np.add.at(scores, (row[entry] - first) * n_items + items[at], gain[entry] * weights[at])
                best.add(scores.reshape(-1, n_items), members[first:last])
        item, score, missing, doc_id = best.found.T
        columns = [item, doc_id, missing.astype(bool), -score]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "missing", "score"])

    return score


def _runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
    return ((a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def _search(docs: DataFrame, block: list[Row], top: int) -> DataFrame:
    spark = docs.sparkSession
    counts = [term_counts(item["text"]) for item in block]
    places = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
    texts = docs.select("doc_id", utf8().alias("text"))
    found = texts.mapInArrow(
        _vectors(spark.sparkContext.broadcast(places)), "doc_id long, n_terms long, counts binary"
    )
    found = stage(found, "term_counts")
    n_docs, n_terms = found.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()

    held = found.select("counts").mapInArrow(_holders, "term long, documents long")
    held = {r["term"]: r["documents"] for r in held.groupBy("term").agg(F.sum("documents").alias("documents")).collect()}
    postings = sorted((places[term], i, n) for i, own in enumerate(counts) for term, n in own.items())
    term, item, times = np.array(postings, dtype=np.int64).reshape(-1, 3).T
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(places))]
    starts = np.searchsorted(term, np.arange(len(places) + 1))
    weights = times * np.array(weight, dtype=np.int64)[term]
    shared = spark.sparkContext.broadcast((starts, item, weights, len(block)))

    factor = F.expr(f"{FLAT} + ({STEEP} * n_terms * {n_docs}L) div {max(n_terms, 1)}L").alias("factor")
    # The first members of a class are all that a ranking can show.
    order = Window.partitionBy("counts", "factor").orderBy(F.col("doc_id").asc_nulls_last())
    classes = (
        found.where(F.octet_length("counts") > 0)
        .select("counts", factor, "doc_id")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= top)
        .groupBy("counts", "factor")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id"))).alias("members"))
    )
    matches = classes.mapInArrow(_scored(shared, top), MATCHES)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "missing", "doc_id")
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], "item long, item_id long")
    return (
        matches.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .join(names, "item")
        .select("item_id", "rank", F.when(~F.col("missing"), F.col("doc_id")).alias("doc_id"), "score")
    )


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring rows of ``docs`` for each item, as item_id, rank (from 1), doc_id and score.

    A term counts the more the fewer documents hold it, and gains less with each repetition and
    in longer documents. Equal scores go by ascending doc_id, rows without an id last. Documents with score 0
    aren't ranked, so null and empty texts never are, and an item without terms has no rows. Repeated documents
    are ranked each. Equal rows of ``items`` count once; different texts under one item_id are ranked each. Other columns are ignored.
    """
    found = [_search(docs, block, top) for block in _blocks(items)]
    empty = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found, empty)
