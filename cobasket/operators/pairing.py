"""Joins in which a common key meets many rows on both sides, spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_ROWS = 1000


def paired(left: DataFrame, right: DataFrame, keys: list[str], part_rows: int = PART_ROWS) -> DataFrame:
    """Inner join on ``keys``, with the rows that share a key on the left in parts of some ``part_rows``.

    The pairs of a key grow with the product of its rows, long before its bytes would make Spark
    split it. Each part meets all rows of the key on the right in a task of its own.
    Apart from ``keys``, both sides need different column names. ``left`` is read twice.
    """
    large = left.groupBy(*keys).agg(F.ceil(F.count("*") / part_rows).alias("__parts")).where("__parts > 1")
    if large.isEmpty():
        return left.join(right, keys)
    parts = F.coalesce("__parts", F.lit(1).cast("long"))
    split = left.join(large, keys, "left").withColumn("__part", F.pmod(F.xxhash64(*left.columns), parts)).drop("__parts")
    every = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    return split.join(right.join(large, keys, "left").withColumn("__part", every).drop("__parts"), [*keys, "__part"]).drop("__part")
