"""Extraction jobs: the mining input of a state, from tables or landed JSON, and validation.

The extraction joins reviews to the businesses of one state and writes the
``(user_id, business_id)`` pairs as a header CSV, the input of the mining
jobs. The state must match exactly: ``'nv'`` and ``' NV'`` are other values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cobasket.operators.extract import filter_entities, latest_versions, orphan_ids
from cobasket.plans.common import output_folder, save_table
from cobasket.sources import tables
from cobasket.sources.json_lines import (
    quarantine_json_lines as quarantined_json,
    read_business_json as parse_business_json,
    read_review_json as parse_review_json,
)
from cobasket.sources.pair_lines import read_pairs_csv, write_pairs_csv
from cobasket.streaming.keyed_table import KeyedTable

STATE = "NV"


def filter_businesses_by_state(spark: SparkSession, folder: str, state: str = STATE) -> DataFrame:
    """Businesses whose state equals ``state`` exactly."""
    b = tables.businesses(spark, folder, ["business_id", "state", "city", "categories"])
    return filter_entities(b, "state", state)


def join_reviews_to_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Each review of a known business with that business's state and city; repeats kept."""
    r = tables.reviews(spark, folder, ["review_id", "user_id", "business_id", "ingested_at"])
    b = tables.businesses(spark, folder, ["business_id", "state", "city"])
    return r.where(F.col("business_id").isNotNull()).join(b, "business_id").select(
        "review_id", "user_id", "business_id", "ingested_at", "state", "city"
    )


def orphan_reviews(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Business ids named by reviews but absent from businesses, written as a validation table."""
    r = tables.reviews(spark, folder, ["user_id", "business_id"])
    b = tables.businesses(spark, folder, ["business_id"])
    return save_table(orphan_ids(r, b), output_folder(spark, "orphan_reviews", out_dir) + "/orphans")


@dataclass
class Extraction:
    """A finished extraction: the pairs read back from the CSV folder and what was left out."""

    pairs: DataFrame
    path: str
    null_user_rows: int


def extract_pairs(reviews: DataFrame, businesses: DataFrame, state: str, path: str) -> Extraction:
    """Write the pairs of ``state`` to a header CSV folder and read them back.

    Matching reviews without a user are counted while the CSV is written, in
    the same pass.
    """
    in_state = filter_entities(businesses.select("business_id", "state"), "state", state).select("business_id")
    matched = reviews.select("user_id", "business_id").where(F.col("business_id").isNotNull()).join(
        in_state, "business_id"
    )
    seen = Observation("extract")
    matched = matched.observe(seen, F.count(F.when(F.col("user_id").isNull(), 1)).alias("null_user"))
    write_pairs_csv(matched.where(F.col("user_id").isNotNull()).select("user_id", "business_id"), path)
    spark = reviews.sparkSession
    return Extraction(read_pairs_csv(spark, path), path, int(seen.get["null_user"]))


def extract_state_pairs(spark: SparkSession, folder: str, state: str = STATE, out_dir: str | None = None) -> DataFrame:
    """The (user, business) pair of every review of a business in ``state``, via the written CSV."""
    path = output_folder(spark, "state_pairs", out_dir) + "/pairs"
    return extract_pairs(tables.reviews(spark, folder), tables.businesses(spark, folder), state, path).pairs


def extract_pairs_per_state(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Pairs of every state at once, written as one header-CSV folder per state; large states get several files."""
    r = tables.reviews(spark, folder, ["user_id", "business_id"]).where(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
    )
    b = tables.businesses(spark, folder, ["business_id", "state"]).where(F.col("state").isNotNull())
    pairs = r.join(b, "business_id").select("state", "user_id", "business_id")
    path = output_folder(spark, "pairs_per_state", out_dir) + "/pairs"
    (
        pairs.hint("rebalance", F.col("state"))
        .write.partitionBy("state")
        .option("header", True)
        .option("quote", "")
        .option("escapeQuotes", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return pairs


def landed_objects(spark: SparkSession, folder: str) -> DataFrame:
    return tables.landed_json(spark, folder)


def read_review_json(spark: SparkSession, folder: str) -> DataFrame:
    """Review objects of the landed JSON lines, malformed lines skipped."""
    return parse_review_json(landed_objects(spark, folder))


def read_business_json(spark: SparkSession, folder: str) -> DataFrame:
    """Business objects of the landed JSON lines, malformed lines skipped."""
    return parse_business_json(landed_objects(spark, folder))


def quarantine_json_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Landed lines that are not one complete JSON object, written to their own table."""
    bad = quarantined_json(landed_objects(spark, folder))
    return save_table(bad, output_folder(spark, "json_quarantine", out_dir) + "/quarantine")


def extract_state_pairs_from_json(
    spark: SparkSession, folder: str, state: str = STATE, out_dir: str | None = None
) -> DataFrame:
    """The same extraction from landed JSON: quarantine, parse, join and write the CSV."""
    base = output_folder(spark, "json_state_pairs", out_dir)
    lines = landed_objects(spark, folder)
    quarantined_json(lines).write.parquet(base + "/quarantine")
    reviews = parse_review_json(lines).select("user_id", "business_id")
    businesses = parse_business_json(lines).select("business_id", "state")
    return extract_pairs(reviews, businesses, state, base + "/pairs").pairs


def latest_review_versions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The current version of every review, upserted into a table keyed by review_id.

    A later run with the same ``out_dir`` writes only the reviews that are new or have a newer version.
    """
    reviews = tables.reviews(spark, folder)
    root = output_folder(spark, "latest_reviews", out_dir) + "/reviews"
    table = KeyedTable(root, reviews.schema, latest_versions)
    last = table.last_step(spark)
    if last is not None:
        known = table.read(spark).select("review_id", F.col("ingested_at").alias("known_at"))
        newer = reviews.join(known, "review_id", "left").where("known_at is null or ingested_at > known_at")
        reviews = newer.select(*reviews.columns)
    table.upsert(reviews, 0 if last is None else last + 1)
    return table.read(spark)


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what each job returns; the tests compare the jobs with it.

FILTER_BUSINESSES_BY_STATE_SQL = """
SELECT business_id, state, city, categories FROM businesses WHERE state = 'NV'"""

JOIN_REVIEWS_TO_BUSINESSES_SQL = """
SELECT r.review_id, r.user_id, r.business_id, r.ingested_at, b.state, b.city
FROM reviews r JOIN businesses b ON r.business_id = b.business_id"""

ORPHAN_REVIEWS_SQL = """
SELECT business_id, count(*)::BIGINT AS n_rows, count(DISTINCT user_id)::BIGINT AS n_users
FROM reviews WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM businesses)
GROUP BY business_id"""

EXTRACT_STATE_PAIRS_SQL = """
SELECT r.user_id, r.business_id FROM reviews r JOIN businesses b ON r.business_id = b.business_id
WHERE b.state = 'NV' AND r.user_id IS NOT NULL"""

EXTRACT_PAIRS_PER_STATE_SQL = """
SELECT b.state, r.user_id, r.business_id FROM reviews r JOIN businesses b ON r.business_id = b.business_id
WHERE b.state IS NOT NULL AND r.user_id IS NOT NULL"""

LATEST_REVIEW_VERSIONS_SQL = """
SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1"""

_OBJECT_LINES_SQL = """
SELECT file_name, line_no, line FROM landed_json
WHERE starts_with(file_name, '{prefix}')
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END"""

_NUMBER_SQL = "CASE WHEN json_type(line, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(line, '$.{key}')::{type} END"

READ_REVIEW_JSON_SQL = f"""
SELECT file_name, line_no,
       json_extract_string(line, '$.review_id') AS review_id,
       json_extract_string(line, '$.user_id') AS user_id,
       json_extract_string(line, '$.business_id') AS business_id,
       {_NUMBER_SQL.format(key="stars", type="DOUBLE")} AS stars,
       {_NUMBER_SQL.format(key="useful", type="BIGINT")} AS useful,
       json_extract_string(line, '$.text') AS text,
       try_strptime(json_extract_string(line, '$.date'), '%Y-%m-%d %H:%M:%S') AS review_date
FROM ({_OBJECT_LINES_SQL.format(prefix="landing/review/")})"""

READ_BUSINESS_JSON_SQL = f"""
SELECT file_name, line_no,
       json_extract_string(line, '$.business_id') AS business_id,
       json_extract_string(line, '$.name') AS name,
       json_extract_string(line, '$.city') AS city,
       json_extract_string(line, '$.state') AS state,
       json_extract_string(line, '$.categories') AS categories,
       {_NUMBER_SQL.format(key="stars", type="DOUBLE")} AS stars,
       {_NUMBER_SQL.format(key="is_open", type="INT")} AS is_open
FROM ({_OBJECT_LINES_SQL.format(prefix="landing/business/")})"""

QUARANTINE_JSON_LINES_SQL = """
SELECT file_name, line_no, line,
       CASE WHEN starts_with(file_name, 'landing/review/') THEN 'review' ELSE 'business' END AS kind
FROM landed_json
WHERE (starts_with(file_name, 'landing/review/') OR starts_with(file_name, 'landing/business/'))
  AND NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END"""

EXTRACT_STATE_PAIRS_FROM_JSON_SQL = f"""
SELECT r.user_id, r.business_id FROM ({READ_REVIEW_JSON_SQL}) r JOIN ({READ_BUSINESS_JSON_SQL}) b
  ON r.business_id = b.business_id
WHERE b.state = 'NV' AND r.user_id IS NOT NULL"""
