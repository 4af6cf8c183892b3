"""Totals as they stood at a given time, from changes dated by when they took effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_before(asked: DataFrame, changes: DataFrame, key: str, at: str, values: list[str]) -> DataFrame:
    """``asked`` with the sums of ``values`` over all ``changes`` of its ``key`` before its time ``at``.

    Changes at that very time don't count; without earlier ones the sums are 0. Sums run in two levels, over the days of a key and
    within each day, so that no task needs all changes of a common key.
    """
    day = F.to_date(at).alias("__day")
    times = changes.select(key, at, *values).unionByName(
        asked.select(key, at, *(F.lit(0).cast(changes.schema[v].dataType).alias(v) for v in values))
    )
    times = times.groupBy(key, day, at).agg(*(F.sum(v).alias(v) for v in values))
    days = times.groupBy(key, "__day").agg(*(F.sum(v).alias(v) for v in values))

    def running(rows: DataFrame, keys: list[str], order: str, prefix: str) -> DataFrame:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        sums = (F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(prefix + v) for v in values)
        return rows.select(*dict.fromkeys([*keys, order]), *sums)

    known = running(times, [key, "__day"], at, "__in_").join(running(days, [key], "__day", "__to_"), [key, "__day"])
    known = known.select(key, at, *((F.col("__in_" + v) + F.col("__to_" + v)).alias(v) for v in values))
    return asked.join(known, [key, at])
