"""Profiles of entities: category tokens, places and top-k rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobasket.functions.text import category_tokens


def explode_categories(entities: DataFrame, column: str = "categories", keys: list[str] | None = None) -> DataFrame:
    """``(keys..., position, category)``: one row per token of the comma-separated column.

    Tokens are stripped of leading and trailing Unicode whitespace; empty and
    repeated tokens stay, and null gives no rows. ``position`` is 1-based.
    """
    k = ["business_id"] if keys is None else list(keys)
    return entities.select(*k, F.posexplode(category_tokens(F.col(column))).alias("pos", "category")).select(
        *k, (F.col("pos") + 1).cast("int").alias("position"), "category"
    )


def category_counts(entities: DataFrame, column: str = "categories", keys: list[str] | None = None) -> DataFrame:
    """``(keys..., category, n)``: token occurrences, a repeated token counted each time."""
    k = list(keys or [])
    tokens = entities.select(*k, F.explode(category_tokens(F.col(column))).alias("category"))
    return tokens.groupBy(*k, "category").agg(F.count(F.lit(1)).alias("n"))


def place_counts(entities: DataFrame, columns: tuple[str, ...] = ("state", "city"), keys: list[str] | None = None) -> DataFrame:
    """``(keys..., state, city, n)``: entities per place, values as stored, null its own value."""
    k = list(keys or [])
    return entities.groupBy(*k, *columns).agg(F.count(F.lit(1)).alias("n"))


def top_k(counts: DataFrame, order: list[Column], k: int = 10, keys: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows by ``order``, with ``rank`` 1..k, within each key group.

    Without keys this is a distributed take-ordered (each partition keeps its
    own top k) and the ranks are numbered on those k rows only. With keys a
    ranking window is used; Spark limits each group before the shuffle.
    """
    keys = list(keys or [])
    if not keys:
        best = counts.orderBy(*order).limit(k)
        return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*keys).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def category_ranking() -> list[Column]:
    """Most common first, ties by category in code-point order."""
    return [F.col("n").desc(), F.col("category").asc_nulls_last()]


def place_ranking() -> list[Column]:
    """Most common first, ties by state then city in code-point order, nulls last."""
    return [F.col("n").desc(), F.col("state").asc_nulls_last(), F.col("city").asc_nulls_last()]
