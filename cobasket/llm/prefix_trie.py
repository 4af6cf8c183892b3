"""Describes the trie of all conversation beginnings: what encoding shared beginnings once would save.

Conversations are sorted by their turns and cut into ranges, so that those with a common beginning lie side by
side. Each range is a shard with a double-array trie of its own: turns get dense ids, a node
is a slot, its child by turn id ``t`` lies in slot ``BASE[node] + t``, and ``CHECK`` of that slot
names the node, which tells it from other nodes' slots. Only nodes on the way to a shard's first or last
conversation can also occur in another shard. These few are merged by a digest of
their turns; all others are final within their shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobasket.runtime import stage

# A turn in a packed conversation: the digest of its role and text, and the bytes of its text.
DIGEST, RECORD = 16, 24
# Turns that a shard holds in memory, unless it consists of one conversation.
TURNS_PER_SHARD = 100_000
# Ids of equal conversations are joined in parts by value, since there can be any number of them.
IDS_PER_PART = 4096
# A node with several children goes to one of the first free slots in a window, if they fit there.
TRIED, WINDOW = 64, 4096
NO_IDS = hashlib.sha256().hexdigest()

NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
    " ends_sha256 string, size long, node binary, parent binary, path long"
)
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class DoubleArray:
    """A trie of sequences of dense ids in two arrays. Node 0 is the root."""

    def __init__(self) -> None:
        self.base = np.zeros(1, dtype=np.int64)
        self.check = np.zeros(1, dtype=np.int64)
        # Every slot from ``end`` on is free; free slots below ``start`` are left to nodes with one child.
        self.start, self.end = 0, 1

    def _reach(self, size: int) -> None:
        """Make room for ``size`` slots."""
        if size > len(self.check):
            more = size + len(self.check) // 4 - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, dtype=np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, dtype=np.int64)])

    def _fitting(self, steps: np.ndarray) -> int:
        """A slot such that it and those ``steps`` after it are free."""
        self._reach(self.start + WINDOW + int(steps[-1]) + 1)
        tried = self.start + np.flatnonzero(self.check[self.start : self.start + WINDOW] < 0)[:TRIED]
        fits = (self.check[tried[:, None] + steps] < 0).all(axis=1)
        if fits.any():
            return int(tried[fits.argmax()])
        self.start = int(tried[-1]) + 1 if len(tried) else self.start + WINDOW
        return self.end

    def add_children(self, nodes: np.ndarray, ids: np.ndarray) -> None:
        """Give each of ``nodes`` the child of the id beside it; a node's children come together, ids ascending."""
        cuts = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]])
        sizes = np.diff(np.r_[cuts, len(nodes)])
        for first, size in zip(cuts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            steps = ids[first : first + size] - ids[first]
            slot = self._fitting(steps)
            self.end = max(self.end, slot + int(steps[-1]) + 1)
            self._reach(self.end)
            self.base[nodes[first]] = slot - ids[first]
            self.check[slot + steps] = nodes[first]
        single = cuts[sizes == 1]
        if len(single):
            self._reach(self.end + len(single))
            slots = np.flatnonzero(self.check < 0)[: len(single)]
            self.end = max(self.end, int(slots[-1]) + 1)
            self.base[nodes[single]] = slots - ids[single]
            self.check[slots] = nodes[single]

    def step(self, nodes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``ids``, or -1 where there is none."""
        slots = self.base[nodes] + ids
        inside = (slots > 0) & (slots < len(self.check))
        return np.where(inside & (self.check[np.where(inside, slots, 0)] == nodes), slots, -1)


def _distinct(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[bytes, int, int, str]]:
    """Distinct conversations of a sorted shard as (turns, number of ids, smallest id, digest of all ids)."""
    turns, n, first, digest = None, 0, 0, None
    for batch in batches:
        for own, more, smallest, ids in zip(batch["turns"], batch["n"], batch["first"], batch["ids"]):
            if own != turns:
                if turns is not None:
                    yield turns, n, first, digest.hexdigest()
                turns, n, first, digest = own, 0, smallest, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
            n, first = n + more, min(first, smallest)
    if turns is not None:
        yield turns, n, first, digest.hexdigest()


def _prefix_digests(turns: bytes) -> list[bytes]:
    """What names each beginning of a conversation in all shards, the empty one first."""
    running = hashlib.blake2b(digest_size=DIGEST)
    found = [running.digest()]
    for at in range(0, len(turns), RECORD):
        running.update(turns[at : at + RECORD])
        found.append(running.copy().digest())
    return found


def _shard_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All nodes of a shard. Those that other shards may share have ``node`` and are summed without each other.

    Such a node has a row for both ways it lies on, told apart by ``path``; the second has no counts.
    """
    classes = list(_distinct(batches))
    if not classes:
        return
    turns, n, first, digests = zip(*classes)
    n, first, digests = np.array(n), np.array(first), np.array(digests, dtype=object)
    lengths = np.array([len(t) // RECORD for t in turns])
    starts = np.cumsum(lengths) - lengths
    records = np.frombuffer(b"".join(turns), dtype=[("turn", f"S{DIGEST}"), ("size", ">i8")])
    ids = np.unique(records["turn"], return_inverse=True)[1]

    trie, at = DoubleArray(), np.zeros(len(turns), dtype=np.int64)
    levels = [(np.arange(len(turns)), at.copy())]
    for depth in range(lengths.max()):
        rows = np.flatnonzero(lengths > depth)
        nodes, own = at[rows], ids[starts[rows] + depth]
        # Sorted conversations reach a node one after the other.
        new = np.r_[True, (nodes[1:] != nodes[:-1]) | (own[1:] != own[:-1])]
        trie.add_children(nodes[new], own[new])
        at[rows] = trie.step(nodes, own)
        levels.append((rows, at[rows]))

    size = len(trie.check)
    members, leaves, saved, bytes_, children = (np.zeros(size, dtype=np.int64) for _ in range(5))
    smallest = np.full(size, np.iinfo(np.int64).max)
    ends = np.full(size, NO_IDS, dtype=object)
    ends[at] = digests
    shared = np.zeros(size, dtype=bool)
    for depth, (rows, nodes) in enumerate(levels):
        np.add.at(members, nodes, n[rows])
        np.minimum.at(smallest, nodes, first[rows])
        shared[nodes[(rows == 0) | (rows == len(turns) - 1)]] = True
        if depth:
            bytes_[nodes] = records["size"][starts[rows] + depth - 1]
    for depth in range(len(levels) - 1, -1, -1):
        nodes = np.unique(levels[depth][1])
        own = nodes[~shared[nodes]]
        leaves[own] += children[own] == 0
        saved[own] += (members[own] - 1) * bytes_[own]
        if depth:
            parents = trie.check[own]
            for total, add in ((leaves, leaves[own]), (saved, saved[own]), (children, 1)):
                np.add.at(total, parents, add)

    def rows_of(nodes: np.ndarray, depth) -> dict:
        return {
            "conv_id": smallest[nodes],
            "depth": depth,
            "n_convs": members[nodes],
            "n_children": children[nodes],
            "n_leaves": leaves[nodes],
            "saved_tokens": saved[nodes],
            "ends_sha256": ends[nodes],
            "size": bytes_[nodes],
        }

    names, way = {}, TaskContext.get().partitionId() * 2
    for path, row in ((way, 0), (way + 1, len(turns) - 1)):
        nodes = np.array([found[np.searchsorted(rows, row)] for rows, found in levels[: lengths[row] + 1]])
        own = _prefix_digests(turns[row])
        table = pd.DataFrame(rows_of(nodes, np.arange(len(nodes))))
        seen = [node in names for node in nodes.tolist()]
        table.loc[seen, ["n_convs", "n_children", "n_leaves", "saved_tokens"]] = 0
        names |= dict(zip(nodes.tolist(), own))
        yield table.assign(parent_conv_id=None, node=own, parent=[None, *own[:-1]], path=path)
    for depth, (_, nodes) in enumerate(levels):
        nodes = np.unique(nodes)
        nodes = nodes[~shared[nodes]]
        parents = trie.check[nodes]
        known = pd.Series(smallest[parents], dtype="Int64").mask(shared[parents])
        above = [names.get(p) for p in parents.tolist()]
        yield pd.DataFrame(rows_of(nodes, depth)).assign(parent_conv_id=known, node=None, parent=above, path=None)


def _packed_turn() -> Column:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return F.concat(digest, F.lpad(F.lower(F.hex(F.octet_length(text).cast("long"))), 2 * (RECORD - DIGEST), "0"))


def _merged(shared: DataFrame) -> DataFrame:
    """The nodes that several shards may hold, summed over all shards and with what lies below them."""
    once = shared.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("parent").alias("parent"),
        F.first("size").alias("size"),
        F.min("path").alias("path"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_IDS, F.col("ends_sha256"))), F.lit(NO_IDS)).alias("ends_sha256"),
    )
    below = once.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    once = once.join(below, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    once = stage(
        once.withColumns(
            {
                "n_leaves": F.col("n_leaves") + (F.col("n_children") == 0).cast("long"),
                "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size"),
            }
        ).drop("more", "size"),
        "merged_nodes",
    )
    # Each node counts on one of the ways through it, at itself and all nodes above.
    upwards = Window.partitionBy("path").orderBy(F.desc("depth"))
    on_ways = shared.select("node", "path", "depth").join(
        once.select("node", F.col("path").alias("own_path"), "n_leaves", "saved_tokens"), "node"
    )
    sums = on_ways.select(
        "node",
        *(
            F.sum(F.when(F.col("path") == F.col("own_path"), F.col(c)).otherwise(0)).over(upwards).alias(c)
            for c in ("n_leaves", "saved_tokens")
        ),
    )
    sums = sums.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    merged = once.drop("n_leaves", "saved_tokens").join(sums, "node")
    above = once.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return merged.join(above, "parent", "left")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns go by ``turn``, nulls first, equal ones by role and then in a fixed order. Null roles and texts count as
    empty; repeated rows are turns of their own; turns without conv_id are left out. ``conversations`` may
    name further conv_ids, of conversations without any turn. Other columns are ignored.

    A beginning is named by the smallest conv_id that has it and its ``depth`` in turns; the root has depth 0 and no
    parent. ``n_convs`` conversations begin so and those of ``ends_sha256`` end there: the SHA-256 of their
    ids, ascending and joined by commas. ``n_leaves`` counts nodes without children from this one down, and ``saved_tokens`` the bytes of
    text that needn't be encoded again, summed likewise. No conversation gives no rows.

    A conversation's turns are gathered in one row as 24 bytes each, its texts never are.
    """
    packed = turns.where("conv_id is not null").select("conv_id", "turn", "role", _packed_turn().alias("packed"))
    # array_sort puts a null field first.
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "packed")))
    whole = packed.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(ordered, lambda t: t["packed"]), "")).alias("turns"))
    if conversations is not None:
        whole = conversations.select("conv_id").where("conv_id is not null").distinct().join(whole, "conv_id", "left")
        whole = whole.withColumn("turns", F.coalesce("turns", F.lit(b"")))
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")), ",")
    classes = stage(
        whole.groupBy("turns", F.floor(F.col("conv_id") / IDS_PER_PART).alias("part")).agg(
            F.count("*").alias("n"), F.min("conv_id").alias("first"), ids.alias("ids")
        ),
        "conversations",
    )
    total = classes.agg(F.sum(F.octet_length("turns") / RECORD)).first()[0] or 0
    nodes = stage(
        classes.repartitionByRange(int(total // turns_per_shard) + 1, "turns")
        .sortWithinPartitions("turns", "part")
        .mapInPandas(_shard_nodes, NODES),
        "trie_nodes",
    )
    merged = stage(_merged(nodes.where("node is not null")), "shared_nodes")
    inner = nodes.where("node is null")
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    upper = inner.where("parent is not null").drop("parent_conv_id").join(above, "parent")
    upper = upper.withColumnRenamed("above", "parent_conv_id")
    return (
        inner.where("parent is null").select(*RESULT).union(upper.select(*RESULT)).union(merged.select(*RESULT))
    )
