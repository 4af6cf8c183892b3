"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints that differ in an even number ``2h`` of bits meet halfway: some value is
within ``h`` flips of both. So every fingerprint is written out with all its variants of up to
``h`` flips, and fingerprints that share a variant are candidates. For an odd limit the bits are
cut into three blocks and each block is blanked in turn: in one of the three copies a
differing bit is gone and an even number is left. With the usual limit of 3 that makes
132 variants of 64-bit fingerprints, against 2,081 if all two-bit variants were written.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobasket.llm.common import text_hash, utf8
from cobasket.operators.graph import connected_components
from cobasket.runtime import stage

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the XXH64 hashes of all runs of ``shingle_words`` lower-cased words.

    A bit is set if it is set in over half of the hashes. A shorter text is one
    run; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-shingle_words].tolist()]
    stops = (ends[shingle_words - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: str, shingle_words: int) -> Column:
    @F.pandas_udf(T.LongType())
    def prints(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return prints(utf8(text))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def ball(max_distance: int) -> list[tuple[int, int]]:
    """The variants of a fingerprint as (bits kept, bits flipped); both are 64-bit masks."""
    blocks = 3 if max_distance % 2 else 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    variants = []
    for low, high in zip(edges, edges[1:]):
        blank = range(low, high) if blocks > 1 else range(0)
        kept = [i for i in range(BITS) if i not in blank]
        # A bit in the blanked block tells the three copies apart.
        mark = 1 << low if low else 0
        for flips in range(max_distance // 2 + 1):
            for chosen in combinations(kept, flips):
                variants.append((sum(1 << i for i in kept), sum(1 << i for i in chosen) | mark))
    return variants


def _spanning_links(prints: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links within the limit that join whatever is joined among ``prints``: a tree per component."""
    rest = prints
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= max_distance
            reached, rest = rest[near], rest[~near]
            yield from ((int(at), int(other)) for other in reached)
            front.extend(reached)


def _links_of_runs(max_distance: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by variant; a run of equal variants may go on in the next batch."""
        last, held = None, np.empty(0, np.int64)
        for batch in batches:
            variants, prints = batch["variant"].to_numpy(), batch["fp"].to_numpy()
            if not len(variants):
                continue
            cuts = np.flatnonzero(variants[1:] != variants[:-1]) + 1
            starts, stops = np.r_[0, cuts], np.r_[cuts, len(variants)]
            found: list[tuple[int, int]] = []
            if variants[0] == last:
                held = np.r_[held, prints[: stops[0]]]
                starts, stops = starts[1:], stops[1:]
            if len(starts):
                found.extend(_spanning_links(held, max_distance))
                for i in np.flatnonzero(stops[:-1] - starts[:-1] > 1):
                    found.extend(_spanning_links(prints[starts[i] : stops[i]], max_distance))
                last, held = variants[starts[-1]], prints[starts[-1] : stops[-1]]
            yield pd.DataFrame(list(set(found)), columns=["a", "b"], dtype="int64")
        yield pd.DataFrame(list(set(_spanning_links(held, max_distance))), columns=["a", "b"], dtype="int64")

    return links


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``fp`` that hold together all within ``max_distance`` bits.

    Not every pair gets a link, but any two within the limit are joined by a chain of links,
    each checked against the limit. A crowd of close fingerprints gets about one link each.
    """
    kept, flipped = (F.array(*(F.lit(_signed(m)).cast("long") for m in masks)) for masks in zip(*ball(max_distance)))
    place = F.explode(F.sequence(F.lit(0), F.size(kept) - 1))
    variant = F.get(kept, F.col("i")).bitwiseAND(F.col("fp")).bitwiseXOR(F.get(flipped, F.col("i")))
    met = prints.select("fp", place.alias("i")).select("fp", variant.alias("variant"))
    return (
        met.repartition("variant")
        .sortWithinPartitions("variant")
        .mapInPandas(_links_of_runs(max_distance), "a long, b long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Every row of ``docs`` as doc_id, text_hash, fp and the smallest doc_id of its group, component_id.

    Documents are in one group if a chain of fingerprints leads from one to the other, each
    within ``max_distance`` bits of the next. Null and empty texts have fingerprint 0 and link
    like any other. A repeated row appears as often as it came. A null doc_id never names a group
    that has another id; a group without any id has component_id null.
    """
    prints = stage(
        docs.select("doc_id", text_hash().alias("text_hash"), fingerprint_column("text", shingle_words).alias("fp")),
        "fingerprints",
    )
    roots = connected_components(near_links(prints.select("fp").distinct(), max_distance))
    # Each fingerprint's group is written before documents join it, so that Spark can split those of a large group.
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first")).join(roots.withColumnRenamed("node", "fp"), "fp", "left")
    first = first.withColumn("root", F.coalesce("root", "fp"))
    smallest = first.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stage(first.join(smallest, "root").select("fp", "component_id", "root"), "groups")
    return prints.join(named, "fp").select("doc_id", "text_hash", "fp", "component_id", "root")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest doc_id, with all its columns.

    Among rows of that id (repeated rows, or null ids throughout) the one with the smallest
    text hash stays, and of equal rows one.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = groups.groupBy("root").agg(F.min(order).alias("k")).select("k.doc_id", "k.text_hash")
    kept = kept.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
    rows = docs.withColumn("__text_hash", text_hash())
    same = rows["__text_hash"].eqNullSafe(kept["__hash"]) & rows["doc_id"].eqNullSafe(kept["__id"])
    return (
        rows.join(kept, same, "left_semi")
        .withColumn("__copy", F.expr("row_number() over (partition by __text_hash, doc_id order by __text_hash)"))
        .where("__copy = 1")
        .drop("__copy", "__text_hash")
    )
