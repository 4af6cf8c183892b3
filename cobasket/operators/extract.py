"""Extraction and validation over reviews and businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_entities(entities: DataFrame, column: str, value: str) -> DataFrame:
    """Entities whose ``column`` equals ``value`` exactly: case and spaces count, null never matches."""
    return entities.where(F.col(column) == F.lit(value))


def join_interactions(interactions: DataFrame, entities: DataFrame, on: str = "business_id") -> DataFrame:
    """Inner equi-join that keeps repeated interaction rows; Spark picks the join strategy."""
    return interactions.where(F.col(on).isNotNull()).join(entities, on, "inner")


def state_pairs(reviews: DataFrame, businesses: DataFrame, state: str) -> DataFrame:
    """``(user_id, business_id)`` of every review row of a business in ``state``, repeats kept.

    Rows with a null user are left out; reviews of unknown businesses give
    nothing. Only the id and state columns are read, and the state filter
    reaches the business scan.
    """
    in_state = filter_entities(businesses.select("business_id", "state"), "state", state).select("business_id")
    return join_interactions(reviews.select("user_id", "business_id"), in_state).where(
        F.col("user_id").isNotNull()
    ).select("user_id", "business_id")


def orphan_ids(interactions: DataFrame, entities: DataFrame, on: str = "business_id", user: str = "user_id") -> DataFrame:
    """``(on, n_rows, n_users)`` for ids named by interactions but absent from entities."""
    missing = interactions.where(F.col(on).isNotNull()).join(entities.select(on), on, "left_anti")
    return missing.groupBy(on).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(user).alias("n_users"),
    )


def latest_versions(rows: DataFrame, key: str = "review_id", version: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, all columns unchanged.

    ``max_by`` is a partial aggregate, so a key with many copies is combined
    map-side instead of being gathered into one task.
    """
    cols = rows.columns
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in cols])
