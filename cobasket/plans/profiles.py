"""Profiles of the business table: category tokens and places, counted and ranked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobasket.operators.profiling import (
    category_counts as count_categories,
    category_ranking,
    explode_categories,
    place_counts as count_places,
    place_ranking,
    top_k,
)
from cobasket.sources import tables


def explode_business_categories(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned category token per business and position."""
    return explode_categories(tables.businesses(spark, folder, ["business_id", "categories"]))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every category token over all businesses."""
    return count_categories(tables.businesses(spark, folder, ["categories"]))


def place_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses per (state, city), values as stored."""
    return count_places(tables.businesses(spark, folder, ["state", "city"]))


def top_categories(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten most common category tokens."""
    return top_k(category_counts(spark, folder), category_ranking(), k).select("rank", "category", "n")


def top_places(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten places with the most businesses."""
    return top_k(place_counts(spark, folder), place_ranking(), k).select("rank", "state", "city", "n")


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what each job returns; the tests compare the jobs with it.

# Leading and trailing Unicode whitespace, the characters str.strip() removes.
STRIP_TEMPLATE = r"regexp_replace({x}, '^[\s\v\x{{1c}}-\x{{1f}}\x{{85}}\p{{Z}}]+|[\s\v\x{{1c}}-\x{{1f}}\x{{85}}\p{{Z}}]+$', '', 'g')"

EXPLODE_BUSINESS_CATEGORIES_SQL = f"""
SELECT business_id, i::INT AS position, {STRIP_TEMPLATE.format(x="l[i]")} AS category
FROM (SELECT business_id, string_split(categories, ',') AS l FROM businesses WHERE categories IS NOT NULL),
     range(1, len(l) + 1) r(i)"""

CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*)::BIGINT AS n FROM ({EXPLODE_BUSINESS_CATEGORIES_SQL}) GROUP BY category"""

PLACE_COUNTS_SQL = """
SELECT state, city, count(*)::BIGINT AS n FROM businesses GROUP BY state, city"""

TOP_CATEGORIES_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, category)::INT AS rank, category, n
FROM ({CATEGORY_COUNTS_SQL}) ORDER BY n DESC, category LIMIT 10"""

TOP_PLACES_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, state NULLS LAST, city NULLS LAST)::INT AS rank, state, city, n
FROM ({PLACE_COUNTS_SQL}) ORDER BY n DESC, state NULLS LAST, city NULLS LAST LIMIT 10"""
