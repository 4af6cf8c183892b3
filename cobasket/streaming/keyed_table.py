"""Tables that hold one row per key and take upserts without being rewritten.

Every upsert appends a segment holding only its own rows, and readers combine the
segments by key. So that they stay few, every eighth segment also takes in the seven
before it, every 64th the 63 before it, and so on: a row is rewritten about once each
time the number of upserts grows eightfold, and a table of n upserts has some
7 * log8(n) segments at most. Nothing is overwritten or removed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cobasket.streaming.feed import committed_paths, committed_write

FAN_IN = 8


def _span(n: int) -> int:
    """How many upserts the ``n``-th segment holds: the greatest power of FAN_IN that divides ``n``."""
    span = 1
    while n % (span * FAN_IN) == 0:
        span *= FAN_IN
    return span


def _segments(paths: list[str], after: int = 0) -> list[str]:
    """The fewest of ``paths``, one for each upsert, that hold all upserts but the first ``after``."""
    found, n = [], len(paths)
    while n > after:
        found.append(paths[n - 1])
        n -= _span(n)
    return found


class KeyedTable:
    """The table kept below ``root``, for one writer at a time.

    ``combine`` brings rows to one per key. It must give the same rows however the input
    is cut into upserts, and whether a row comes once or twice.
    """

    def __init__(self, root: str, schema: T.StructType, combine: Callable[[DataFrame], DataFrame]) -> None:
        self.root, self.schema, self.combine = root, schema, combine

    def _committed(self, spark: SparkSession) -> list[tuple[int, str]]:
        return sorted(committed_paths(spark, self.root).items())

    def last_step(self, spark: SparkSession) -> int | None:
        """The number under which the latest upsert was recorded."""
        steps = self._committed(spark)
        return steps[-1][0] if steps else None

    def upsert(self, rows: DataFrame, step: int) -> None:
        """Merge ``rows`` in and record ``step``, a number that grows; a step already recorded changes nothing."""
        spark = rows.sparkSession
        steps = self._committed(spark)
        if steps and step <= steps[-1][0]:
            return
        n = len(steps) + 1
        older = _segments([path for _, path in steps], n - _span(n))
        parts = [rows, *([spark.read.schema(self.schema).parquet(*older)] if older else [])]
        merged = self.combine(reduce(DataFrame.unionByName, parts))
        committed_write(spark, lambda path: merged.write.parquet(path), self.root, step)

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per key, as of the latest upsert."""
        segments = _segments([path for _, path in self._committed(spark)])
        if not segments:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*segments)
        return rows if len(segments) == 1 else self.combine(rows)
