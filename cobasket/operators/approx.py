"""Approximate counting in bounded memory: heavy hitters, distinct counts and samples.

Heavy hitters use Misra-Gries summaries. Each partition keeps at most ``k``
counters while it reads its rows; whenever more are live, the (k+1)-th
largest count is subtracted from all of them and the non-positive ones are
dropped. Per-partition summaries are then added up by key in an ordinary
aggregate. An estimate never exceeds the true count and falls short by at
most ``W / (k + 1)`` for ``W`` rows in total, so ``k = ceil(W / e)`` bounds
the undercount by ``e`` (Agarwal et al., "Mergeable Summaries", 2012).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Task functions of this module travel with the job by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _misra_gries(batches: Iterator[pd.DataFrame], keys: list[str], k: int) -> Iterator[pd.DataFrame]:
    counters = pd.Series(dtype="int64")
    for batch in batches:
        if batch.empty:
            continue
        counts = batch.groupby(keys, sort=False).size()
        counters = counters.add(counts, fill_value=0) if len(counters) else counts.astype("int64")
        if len(counters) > k:
            cut = counters.nlargest(k + 1).iloc[-1]
            counters = counters - cut
            counters = counters[counters > 0]
    if len(counters):
        out = counters.astype("int64").rename("count").reset_index()
        out.columns = [*keys, "count"]
        yield out


def heavy_hitters(rows: DataFrame, keys: list[str], max_error: int, total: int | None = None) -> DataFrame:
    """``(keys..., estimate)`` with ``true - max_error <= estimate <= true`` for every key.

    Keys missing from the result have a true count of at most ``max_error``.
    Each task holds at most ``ceil(W / max_error) + 1`` counters. ``total`` is the number of
    rows, W, where it is known without counting them.
    """
    total = rows.count() if total is None else total
    k = max(1, -(-total // max(1, max_error)))
    schema = T.StructType([*[rows.schema[c] for c in keys], T.StructField("count", T.LongType())])
    summaries = rows.select(*keys).mapInPandas(lambda it: _misra_gries(it, keys, k), schema)
    return summaries.groupBy(*keys).agg(F.sum("count").alias("estimate"))


def approx_distinct(rows: DataFrame, key: str, value: str, rsd: float = 0.01) -> DataFrame:
    """``(key, estimate)``: HyperLogLog distinct counts of ``value`` per ``key``, with standard error ``rsd``.

    A sketch takes as much memory as its values need, so many keys with few values take little.
    """
    bits = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    # Sketches leave out empty strings, but no numbers.
    digest = F.when(F.col(value).isNotNull(), F.xxhash64(value))
    return rows.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(digest, bits)).alias("estimate"))


def hash_sample(rows: DataFrame, column: str, fraction: float, seed: int = 17) -> DataFrame:
    """Rows whose ``column`` value falls in a ``fraction`` of hash space.

    Every row of a sampled value is kept, so sampling users keeps whole
    baskets, and the sample is the same on every run and partitioning.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(column)), F.lit(buckets))
    return rows.where(h < F.lit(int(round(fraction * buckets))))
