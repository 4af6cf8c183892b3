"""Delivered ``user,business`` CSV lines: parsing, quarantine, header removal and writing.

The parsing rule is deliberately plain, the one the delivered files were made
for: drop one trailing carriage return, delete every apostrophe, split on every
comma, take field 1 as ``user_id`` and field 2 as ``business_id`` and ignore
the rest. There is no quoting and no trimming, so ``u, b`` keeps the space
in ``' b'``. A line without a comma is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEADER = "user_id"
HEADER_LINE = "user_id,business_id"


def _without_cr(line: Column) -> Column:
    # \z is the very end; $ would also match before a final line terminator.
    return F.regexp_replace(line, r"\r\z", "")


def _fields(line: Column) -> Column:
    return F.split(F.translate(_without_cr(line), "'", ""), ",", -1)


def parse_pair_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One ``(…keep, user_id, business_id)`` row per well-formed line, headers included.

    ``keep`` defaults to the ``file_name`` and ``line_no`` columns.
    """
    keep = ["file_name", "line_no"] if keep is None else list(keep)
    fields = _fields(F.col(line_col))
    return (
        lines.select(*keep, fields.alias("_f"))
        .where(F.size("_f") >= 2)
        .select(*keep, F.get("_f", 0).alias("user_id"), F.get("_f", 1).alias("business_id"))
    )


def quarantine_pair_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that give no pair: no comma once a trailing CR is dropped.

    ``reason`` is ``'blank'`` for an empty line and ``'one_field'`` otherwise.
    Together with :func:`parse_pair_lines` this covers every line once.
    """
    clean = _without_cr(F.col(line_col))
    return lines.where(~clean.contains(",")).select(
        "file_name",
        "line_no",
        F.col(line_col).alias("line"),
        F.when(clean == "", F.lit("blank")).otherwise(F.lit("one_field")).alias("reason"),
    )


def drop_header_rows(pairs: DataFrame, header: str = HEADER) -> DataFrame:
    """Remove every row whose ``user_id`` is the header, wherever it stands.

    Concatenated files repeat the header inside, so all such rows go, not
    only the first; a file without a header loses nothing.
    """
    return pairs.where(F.col("user_id") != F.lit(header))


def read_pairs(spark: SparkSession, lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parsed pairs without header rows: the input of the mining jobs."""
    return drop_header_rows(parse_pair_lines(lines, line_col))


def checked_id(c: str) -> Column:
    """Column ``c``, failing the job on a null or empty id or one holding a comma, apostrophe or line break."""
    bad = F.col(c).isNull() | (F.col(c) == "") | F.col(c).rlike("[,'\\r\\n]")
    return F.when(bad, F.raise_error(F.concat(F.lit(f"cannot write {c} "), F.coalesce(F.col(c), F.lit("null"))))).otherwise(F.col(c))


def write_pairs_csv(pairs: DataFrame, path: str) -> None:
    """Write ``(user_id, business_id)`` as a folder of CSV files, each with a header line.

    Fields are written as they are: no quoting, escaping or trimming, so the
    files read back to the same pairs under the parsing rule above. The job
    fails on a null or empty id or one holding a comma, apostrophe or line
    break, since such an id could not be read back.
    """
    (
        pairs.select(checked_id("user_id").alias("user_id"), checked_id("business_id").alias("business_id"))
        .write.mode("errorifexists")
        .option("header", True)
        .option("quote", "")
        .option("escapeQuotes", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .csv(path)
    )


def read_pairs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`write_pairs_csv` (or any header CSV of pairs).

    Every file's lines go through the plain parsing rule and header rows are
    dropped, so the result is the written multiset of pairs.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return drop_header_rows(parse_pair_lines(lines, keep=[]))
