"""What the corpus operators share: row identity and word splitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters that separate words: space and the five ASCII controls from tab to carriage return.
# bytes.split() without arguments splits at exactly these.
BLANKS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"

FOLDS = 5


def text_hash(text: str = "text") -> Column:
    """Part of a row's identity beside its id, which may be null or repeated."""
    return F.xxhash64(F.lit(1), F.col(text))


def ascii_lower(col: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does just that, and faster, where all characters are ASCII."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(col) == F.length(col), F.lower(col)).otherwise(F.translate(col, upper, upper.lower()))


def utf8(text: str = "text") -> Column:
    """The text as bytes for Python functions; null counts as empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is set aside for evaluation: a fifth of all, fixed by the id alone."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))

