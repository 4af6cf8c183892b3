"""Removes lines that many documents share, keeping each in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.llm.common import BLANKS, ascii_lower, text_hash
from cobasket.runtime import stage

MIN_LENGTH = 20
MIN_DOCUMENTS = 3


def line_key(line: Column) -> Column:
    """What must agree for two lines to be the same: all but outer blanks and the case of A-Z."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the places in the sorted array ``dropped``: the stretches between them, in one pass."""

    def up_to_next(at: Column, i: Column) -> Column:
        return F.slice(lines, at + 2, F.coalesce(F.get(dropped, i), F.size(lines)) - at - 1)

    return F.flatten(F.transform(F.concat(F.array(F.lit(-1)), dropped), up_to_next))


def drop_shared_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, and the columns n_lines and n_dropped.

    A line whose key has at least ``min_length`` characters and occurs in at least
    ``min_documents`` documents stays only in the one with the largest doc_id. n_lines counts
    lines before dropping. Null and empty texts are one empty line and come out empty.
    Columns n_lines and n_dropped that ``docs`` has already are replaced.
    Rows without a doc_id don't count as documents; they lose lines that others share. Repeated rows
    count once and all keep what their document keeps.
    """
    lines = docs.select("doc_id", text_hash().alias("text_hash"), F.posexplode(F.split("text", "\n", -1)))
    lines = lines.withColumn("line", line_key(F.col("col"))).where(F.length("line") >= min_length)
    # Two 64-bit hashes of different seeds stand for the line.
    lines = stage(
        lines.select("doc_id", "text_hash", "pos", *(F.xxhash64(F.lit(s), "line").alias(f"h{s}") for s in (1, 2))),
        "lines",
    )
    # Written before the join, so that Spark can split the lines of a very common one.
    shared = stage(
        lines.groupBy("h1", "h2", "doc_id")
        .agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2")
        .agg(F.count("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents),
        "shared_lines",
    )
    dropped = (
        lines.join(shared, ["h1", "h2"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
        .agg(F.sort_array(F.collect_set("pos")).alias("__dropped"))
    )
    rows = docs.withColumn("__text_hash", text_hash())
    same = rows["__text_hash"].eqNullSafe(dropped["__hash"]) & rows["doc_id"].eqNullSafe(dropped["__id"])
    text = F.coalesce("text", F.lit(""))
    found = rows.join(dropped, same, "left").withColumn("__lines", F.split(text, "\n", -1))
    kept = F.when(F.col("__dropped").isNull(), text).otherwise(
        F.array_join(_without(F.col("__lines"), F.col("__dropped")), "\n")
    )
    return found.withColumns(
        {
            "text": kept,
            "n_lines": F.size("__lines").cast("long"),
            "n_dropped": F.when(F.col("__dropped").isNull(), 0).otherwise(F.size("__dropped")).cast("long"),
        }
    ).drop("__text_hash", "__id", "__hash", "__dropped", "__lines")
