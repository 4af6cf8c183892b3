"""Mixes the sources of a corpus to target weights, counted in words.

A source whose target is above its size is taken whole as often as it fits; what is left of the
target is sampled without replacement by exponential keys: each document draws a key that tends
to be smaller the higher its quality weight, and documents are taken in key order until their
words fill the budget.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobasket.llm.common import text_hash, utf8
from cobasket.llm.cuts import KEY_BITS, weighted_cuts
from cobasket.runtime import stage

MAX_EPOCHS = 3
SEED = 7
LOWEST_WEIGHT = 0.1


def by_turns(sources: list[str | None]) -> list[float]:
    """Weights 1, 2, 3, 1, 2, 3, ... for the sources in their order."""
    return [1.0 + i % 3 for i in range(len(sources))]


def targets(sizes: list[int], weights: list[float], max_epochs: int = MAX_EPOCHS) -> list[float]:
    """Words to take from each source: all words, shared by weight.

    No target exceeds ``max_epochs`` times its source; the excess is shared by weight among the
    others until none is above.
    """
    result, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if total and left * weights[i] / total > max_epochs * sizes[i]}
        for i in full or open_:
            result[i] = float(max_epochs * sizes[i]) if full else left * weights[i] / total if total else 0.0
        if not full:
            break
        left -= sum(result[i] for i in full)
        open_ -= full
    return result


@F.pandas_udf(T.StructType().add("size", T.LongType()).add("weight", T.DoubleType()))
def _measures(texts: pd.Series) -> pd.DataFrame:
    """Words of a text, and its quality weight: the log of its distinct words against that of all."""
    rows = []
    for text in texts:
        words = text.split()
        richness = math.log(len(set(words))) / math.log(len(words)) if len(words) > 1 else 1.0
        rows.append((len(words), max(LOWEST_WEIGHT, richness)))
    return pd.DataFrame(rows, columns=["size", "weight"])


def _key(weight: Column, seed: int) -> Column:
    """The exponential key -ln(u) / weight, brought to the range of ``weighted_cuts`` in the same order."""
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text_hash()), 12) + 0.5) / 2.0**52
    return F.least(F.floor((1 - F.pow(drawn, 1 / weight)) * 2.0**KEY_BITS), F.lit(2**KEY_BITS - 1)).cast("long")


def mix_sources(
    docs: DataFrame,
    weigh: Callable[[list[str | None]], list[float]] = by_turns,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """``docs`` with size (words), source_size, target and copies: how often the mix takes the document.

    ``weigh`` gets the sources, sorted by code point with null last, and returns their weights.
    The plan of the mix, one line for each source, is made on the driver. The last document of a source is
    taken if that brings the source nearer to its target. The draw depends on ``seed``, doc_id and
    text only, so reruns agree, and repeated rows are taken or left together. Texts without words have
    size 0; a source with no words at all gets target 0 and no copies. Columns of the result's names are replaced.
    """
    measured = docs.withColumn("__m", _measures(utf8())).withColumn("__key", _key(F.col("__m.weight"), seed))
    small = stage(measured.select("source", F.col("__m.size").alias("weight"), F.col("__key").alias("key")), "mix")
    sizes = {r["source"]: int(r["size"]) for r in small.groupBy("source").agg(F.sum("weight").alias("size")).collect()}
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    wanted = targets([sizes[s] for s in sources], weigh(sources), max_epochs)
    epochs = [min(max_epochs, int(t // sizes[s])) if sizes[s] else 0 for s, t in zip(sources, wanted)]
    lines = [(i, s, sizes[s], t, e) for i, (s, t, e) in enumerate(zip(sources, wanted, epochs))]
    plan = docs.sparkSession.createDataFrame(lines, "grp int, __source string, source_size long, target double, epochs int")
    plan = stage(plan.coalesce(1), "mix")
    same = F.col("source").eqNullSafe(F.col("__source"))
    cuts = weighted_cuts(
        small.join(plan, same).select("grp", "key", "weight"),
        [t - e * sizes[s] for s, t, e in zip(sources, wanted, epochs)],
    )
    cut = stage(docs.sparkSession.createDataFrame(list(enumerate(cuts)), "grp int, cut long").coalesce(1), "mix")
    plan = plan.join(cut, "grp").select(
        "__source",
        F.col("source_size").alias("__source_size"),
        F.col("target").alias("__target"),
        F.col("epochs").alias("__epochs"),
        F.col("cut").alias("__cut"),
    )
    return (
        measured.join(plan, same)
        .withColumns(
            {
                "size": F.col("__m.size"),
                "source_size": F.col("__source_size"),
                "target": F.col("__target"),
                "copies": F.when(F.col("__source_size") == 0, 0).otherwise(
                    F.least(F.col("__epochs") + (F.col("__key") < F.col("__cut")).cast("int"), F.lit(max_epochs))
                ),
            }
        )
        .drop("__m", "__key", "__source", "__source_size", "__target", "__epochs", "__cut")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, each document as often as ``mix_sources`` takes it."""
    mixed = mix_sources(docs.select(F.struct(*docs.columns).alias("__row"), "doc_id", "text", "source"), **options)
    return mixed.where("copies > 0").select("__row", F.explode(F.sequence(F.lit(1), "copies"))).select("__row.*")
