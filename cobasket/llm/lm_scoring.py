"""Scores documents by how much better a target language model predicts them than a background model.

Both models count words and pairs of neighbouring words over one vocabulary, all words of the corpus: the target
model in reference documents, the background model in all documents. A token's loss is the mean of its loss by
itself, which weighs twice, and its loss after the token before. A text is read as a ring closed by an end token, so
every token is as often a context as it is predicted, and this mean comes to a third of the summed losses of
all words and pairs, each looked up on its own.

A document is scored as if it were in neither model: its own counts are taken out of both. Otherwise the documents
that the target model learned from would stand out from others of their kind.

Words and pairs that a sample finds frequent are counted first and looked up in memory. All others meet their
counts in one shuffle, which the frequent ones would make uneven. They travel packed, by ranges of their hashes, and
each range is counted in memory. The losses found travel back as they came, one row for each portion of documents that
the range met, and are summed there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.llm.common import utf8
from cobasket.runtime import stage

# The share of the background model in the target model, which so gives every word and pair a chance.
SMOOTHING = 0.5
# How many documents are sampled for frequent words and pairs, and how many of these are looked up in memory.
SAMPLE_DOCUMENTS = 4000
FREQUENT = 1 << 17
BYTES_AT_ONCE = 1 << 22
# How many other words and pairs of documents are counted at once.
RANGE_SIZE = 3 << 18
# Up to so many ids of target documents are sent to all executors.
IDS_SENT = 1 << 20
# A packed word or pair: the upper bits of its hash, the place of its document in a portion of up to 32,768, and in
# the lowest bit whether that document is in the target.
PLACE_BITS = np.uint64(16)
# Losses are summed in whole millionths, so that sums don't depend on the order of rows.
UNIT = 1e6


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens of the texts and of each with the token before, as two rows, and the number of tokens by text.

    Tokens are words and the end of each text. Texts without words have none.
    """
    words, sizes = [], []
    for text in texts:
        own = text.split()
        if own:
            own.append(b"")
        words += own
        sizes.append(len(own))
    keys = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    # Before a text's first word comes the end of another text, which is the same token as its own end.
    pairs = (np.roll(keys, 1) * np.uint64(0x9E3779B97F4A7C15) + keys) * np.uint64(0xBF58476D1CE4E5B9)
    return np.stack([keys, pairs ^ (pairs >> np.uint64(31))]).view(np.int64), np.array(sizes, dtype=np.int64)


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows in portions of some BYTES_AT_ONCE of text."""
    for batch in batches:
        # 128 bytes more for each row keep a portion's rows within 32,768.
        portion = (batch["text"].map(len) + 128).cumsum() // BYTES_AT_ONCE
        yield from (rows for _, rows in batch.groupby(portion.to_numpy()))


def _sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in _portions(batches):
        key, n = np.unique(grams(list(rows["text"]))[0], return_counts=True)
        yield pd.DataFrame({"key": key, "n": n})


def _frequent(docs: DataFrame) -> np.ndarray:
    """Sorted keys of the words and pairs most frequent in a sample. It decides only where a word or pair is counted."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(docs.count(), 1))
    found = docs.sample(share, seed=1).select(utf8().alias("text")).mapInPandas(_sampled, "key long, n long")
    top = found.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "key").limit(FREQUENT)
    return np.sort(top.toPandas()["key"].to_numpy(dtype=np.int64))


def _places(keys: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The place of each key in ``frequent``, or its length for keys that aren't there."""
    at = np.searchsorted(frequent, keys)
    return np.where(np.append(frequent, 0)[at] == keys, at, len(frequent))


def _identity() -> Column:
    """A row's number, with a bit to spare."""
    return F.shiftright(F.xxhash64("doc_id", "text"), 1)


def _marked(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Texts with ``doc``: the row's identity, and in the lowest bit whether it is in the target."""
    ids = stage(target.select(F.col("doc_id").alias("__id")).distinct(), "target")
    if ids.count() <= IDS_SENT:
        # Sending the ids around spares a shuffle of all texts.
        ids = F.broadcast(ids)
    in_target = F.col("__id").isNotNull().cast("long")
    return docs.join(ids, docs["doc_id"] == ids["__id"], "left").select(
        utf8().alias("text"), (F.shiftleft(_identity(), 1) + in_target).alias("doc")
    )


def _losses(background: np.ndarray, target: np.ndarray, tokens: list[int]) -> list[np.ndarray]:
    """Losses of words or pairs in both models, from their counts elsewhere and the number of all tokens."""
    chance = (background + 1) / (tokens[0] + 1)
    mixed = SMOOTHING * chance + (1 - SMOOTHING) * target / tokens[1] if tokens[1] else chance
    return [np.round(-UNIT * np.log(c)) for c in (chance, mixed)]


def _summed(
    size: int, rows: np.ndarray, chosen: np.ndarray, own: np.ndarray, counts: list[np.ndarray], tokens: list[int]
) -> list[np.ndarray]:
    """Summed losses of ``size`` documents whose ``rows`` hold words or pairs ``own`` times, given all counts.

    ``chosen`` is 1 for the rows of documents in the target, otherwise 0.
    """
    losses = _losses(counts[0] - own, counts[1] - own * chosen, tokens)
    return [np.bincount(rows, weights=loss * own, minlength=size).astype(np.int64) for loss in losses]


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """``values`` as byte strings, cut before the places ``cuts`` and at the end."""
    offsets = (np.r_[cuts, len(values)] * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _ranges(doc: np.ndarray, rows: np.ndarray, keys: np.ndarray, n_ranges: int) -> pa.RecordBatch:
    """Words or pairs of a portion with how often a document holds them, by ranges of their hashes."""
    place = rows << 1 | (doc & 1)[rows]
    packed = keys >> PLACE_BITS << PLACE_BITS | place.astype(np.uint64)
    packed, first, own = np.unique(packed, return_index=True, return_counts=True)
    part = (keys[first] % np.uint64(n_ranges)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part, packed, own = part[order], packed[order], own[order].astype(np.uint32)
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: len(part)])
    # The sum of its documents tells a portion from others. The documents themselves travel with one of its rows.
    portion = np.full(len(cuts), doc.sum())
    docs = pa.array([doc.tobytes(), *[None] * (len(cuts) - 1)][: len(cuts)], pa.binary())
    columns = [pa.array(part[cuts]), pa.array(portion), docs, _packed(packed, cuts), _packed(own, cuts)]
    return pa.RecordBatch.from_arrays(columns, ["part", "portion", "docs", "grams", "own"])


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    """The values of all byte strings in a column."""
    return np.frombuffer(b"".join(table[column].to_pylist()), dtype=kind)


def _range_losses(tokens: list[int]):
    def losses(table: pa.Table) -> pa.Table:
        """Summed losses for one range of words and pairs: for each portion the places of its documents and their sums."""
        sizes = np.array([len(g) // 8 for g in table["grams"].to_pylist()])
        packed, own = _joined(table, "grams", np.uint64), _joined(table, "own", np.uint32).astype(np.int64)
        low = (packed & np.uint64(0xFFFF)).astype(np.int64)
        held, rows = np.unique(np.repeat(np.arange(len(sizes)) << 15, sizes) | low >> 1, return_inverse=True)
        keys, chosen = packed >> PLACE_BITS, low & 1
        order = np.argsort(keys)
        keys, rows, chosen, own = keys[order], rows[order], chosen[order], own[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        same = np.diff(np.r_[starts, len(keys)])
        counts = [np.repeat(np.add.reduceat(c, starts), same) for c in (own, own * chosen)]
        sums = np.stack(_summed(len(held), rows, chosen, own, counts, tokens), axis=1).view(np.uint32)
        cuts = np.searchsorted(held, np.arange(len(sizes)) << 15)
        # The upper halves are nearly all 0 and take no room by themselves.
        halves = [_packed(np.ascontiguousarray(sums[:, half::2]).view(np.int64).reshape(-1), cuts) for half in (0, 1)]
        columns = [table["portion"], table["docs"], _packed((held & 0x7FFF).astype(np.uint16), cuts), *halves]
        return pa.table(columns, ["portion", "docs", "places", "lower", "upper"])

    return losses


def _portion_losses(table: pa.Table) -> pa.Table:
    """Summed losses of a portion's documents over all ranges."""
    doc = np.frombuffer(next(docs for docs in table["docs"].to_pylist() if docs is not None), dtype=np.int64)
    places = _joined(table, "places", np.uint16)
    lower, upper = (_joined(table, half, np.uint32).reshape(-1, 2).astype(np.int64) for half in ("lower", "upper"))
    sums = lower | upper << 32
    background, target = (np.bincount(places, weights=s, minlength=len(doc)).astype(np.int64) for s in sums.T)
    return pa.table({"doc": doc, "background": background, "target": target, "n": np.zeros(len(doc), dtype=np.int64)})


def score_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``docs`` with n_tokens, background_loss, target_loss and difference (target less background), means per token.

    The lower the difference, the more a document resembles the other documents whose doc_id is in ``target``.
    Texts without words have losses and difference 0. Repeated rows count and are scored each. Without any target
    document both models are the same. Columns of the result's names are replaced.
    """
    spark, texts, frequent = docs.sparkSession, _marked(docs, target), _frequent(docs)
    keys = spark.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Counts of frequent words and pairs by place, and of all tokens in the place after them."""
        end = len(keys.value)
        counts = np.zeros((2, end + 1), dtype=np.int64)
        for rows in _portions(batches):
            found, sizes = grams(list(rows["text"]))
            places, chosen = _places(found, keys.value), np.repeat(rows["doc"].to_numpy() & 1, sizes) == 1
            for kind, own in enumerate((places, places[:, chosen])):
                counts[kind] += np.bincount(own.reshape(-1), minlength=end + 1)
                counts[kind, end] += own.shape[1] - (own == end).sum()
        used = np.flatnonzero(counts[0])
        yield pd.DataFrame({"place": used, "background": counts[0, used], "target": counts[1, used]})

    counted = (
        texts.mapInPandas(count, "place long, background long, target long")
        .groupBy("place")
        .agg(F.sum("background").alias("background"), F.sum("target").alias("target"))
        .toPandas()
    )
    counts = np.zeros((2, len(frequent) + 1), dtype=np.int64)
    counts[:, counted["place"].to_numpy(dtype=np.int64)] = counted[["background", "target"]].to_numpy(dtype=np.int64).T
    tokens = counts[:, -1].tolist()
    n_ranges = int(2 * tokens[0] - counts[0, :-1].sum()) // RANGE_SIZE + 1
    known = spark.sparkContext.broadcast(counts)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        """For each portion its documents and their sizes, and the row, hash and place of all its words and pairs."""
        for rows in _portions(batches):
            rows = rows[[bool(text.strip()) for text in rows["text"]]]
            found, sizes = grams(list(rows["text"]))
            row = np.tile(np.repeat(np.arange(len(sizes)), sizes), 2)
            yield rows["doc"].to_numpy(), sizes, row, found.reshape(-1), _places(found, keys.value).reshape(-1)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each text its tokens and the summed losses of its frequent words and pairs."""
        end = len(keys.value)
        for doc, sizes, row, _, place in placed(batches):
            held, own = np.unique((row * (end + 1) + place)[place < end], return_counts=True)
            row, place = np.divmod(held, end + 1)
            sums = _summed(len(doc), row, (doc & 1)[row], own, list(known.value[:, place]), tokens)
            yield pd.DataFrame({"doc": doc, "background": sums[0], "target": sums[1], "n": sizes})

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, _, row, key, place in placed(batch.to_pandas() for batch in batches):
            rare = place == len(keys.value)
            yield _ranges(doc, row[rare], key[rare].view(np.uint64), n_ranges)

    result = "doc long, background long, target long, n long"
    # In this order a task that runs again makes the same portions.
    met = texts.sortWithinPartitions("doc").mapInArrow(
        others, "part long, portion long, docs binary, grams binary, own binary"
    )
    met = met.groupBy("part").applyInArrow(
        _range_losses(tokens), "portion long, docs binary, places binary, lower binary, upper binary"
    )
    met = met.groupBy("portion").applyInArrow(_portion_losses, result).union(texts.mapInPandas(look_up, result))
    sums = met.groupBy(F.shiftright("doc", 1).alias("__doc")).agg(
        F.max("n").alias("__n"), *(F.sum(c).alias(c) for c in ("n", "background", "target"))
    )
    # Equal rows were summed together, so their tokens were as well.
    sums = sums.select(
        "__doc", "__n", *((F.col(c) / (3 * UNIT * F.col("n"))).alias(f"__{c}") for c in ("background", "target"))
    )

    def part(name: str) -> Column:
        return F.coalesce(F.col(f"__{name}"), F.lit(0))

    return (
        docs.withColumn("__doc", _identity())
        .join(sums, "__doc", "left")
        .withColumns(
            {
                "n_tokens": part("n"),
                "background_loss": part("background").cast("double"),
                "target_loss": part("target").cast("double"),
                "difference": (part("target") - part("background")).cast("double"),
            }
        )
        .drop("__doc", "__n", "__background", "__target")
    )
