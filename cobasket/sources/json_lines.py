"""Landed JSON-lines files: review and business objects with fixed schemas.

A line is well formed when it is exactly one JSON object; empty, blank,
truncated or otherwise unparsable lines go to quarantine. Keys are matched
by exact name in any order, a missing key or JSON null reads as null, and
other keys are ignored. Nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEW_PREFIX = "landing/review/"
BUSINESS_PREFIX = "landing/business/"

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("useful", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

BUSINESS_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("is_open", T.IntegerType()),
    ]
)

_PARSE = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}


def is_json_object(line: Column) -> Column:
    """True when the line is one complete JSON object and nothing else.

    Spark's JSON functions stop at the end of the first value. So the line is also read inside
    an array, which must then have one element, and inside an object, which must have one key;
    both fail if anything follows the object. The last check refuses single quotes.
    """
    array = F.json_array_length(F.concat(F.lit("["), line, F.lit("]")))
    keys = F.size(F.json_object_keys(F.concat(F.lit('{"x":'), line, F.lit("}"))))
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_damaged"}
    damaged = F.from_json(line, "_other string, _damaged string", strict)["_damaged"]
    sound = F.json_object_keys(line).isNotNull() & (array == 1) & (keys == 1) & damaged.isNull()
    return F.coalesce(sound, F.lit(False))


def kind_of(file_name: Column) -> Column:
    return (
        F.when(file_name.startswith(REVIEW_PREFIX), F.lit("review"))
        .when(file_name.startswith(BUSINESS_PREFIX), F.lit("business"))
    )


def _objects(lines: DataFrame, prefix: str, schema: T.StructType) -> DataFrame:
    return (
        lines.where(F.col("file_name").startswith(prefix) & is_json_object(F.col("line")))
        .select("file_name", "line_no", F.from_json("line", schema, _PARSE).alias("o"))
    )


def read_review_json(lines: DataFrame) -> DataFrame:
    """Review objects: one row per well-formed line of a review file, repeats kept.

    ``date`` (``YYYY-MM-DD HH:MM:SS``) is read as a UTC timestamp.
    """
    o = _objects(lines, REVIEW_PREFIX, REVIEW_SCHEMA)
    return o.select(
        "file_name",
        "line_no",
        "o.review_id",
        "o.user_id",
        "o.business_id",
        "o.stars",
        "o.useful",
        "o.text",
        # The trailing Z pins the wall-clock time to UTC whatever the session zone.
        F.try_to_timestamp(F.concat("o.date", F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")).alias("review_date"),
    )


def read_business_json(lines: DataFrame) -> DataFrame:
    """Business objects: one row per well-formed line of a business file, repeats kept."""
    o = _objects(lines, BUSINESS_PREFIX, BUSINESS_SCHEMA)
    return o.select(
        "file_name",
        "line_no",
        "o.business_id",
        "o.name",
        "o.city",
        "o.state",
        "o.categories",
        "o.stars",
        "o.is_open",
    )


def quarantine_json_lines(lines: DataFrame) -> DataFrame:
    """Lines of review and business files that are not one complete JSON object."""
    kind = kind_of(F.col("file_name"))
    return lines.where(kind.isNotNull() & ~is_json_object(F.col("line"))).select(
        "file_name", "line_no", "line", kind.alias("kind")
    )
