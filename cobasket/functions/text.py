"""Category tokens: comma-separated strings split into cleaned tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace, tabs and no-break spaces included,
# the same characters Python's str.strip() removes. Plain trim() only removes
# the ASCII space.
_EDGE_SPACE = r"^[\s\p{Z}\x{1C}-\x{1F}]+|[\s\p{Z}\x{1C}-\x{1F}]+$"


def strip_unicode_space(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, leaving the inside alone."""
    return F.regexp_replace(c, r"(?U)" + _EDGE_SPACE, "")


def category_tokens(categories: Column) -> Column:
    """The cleaned tokens of a comma-separated string, empty and repeated ones kept.

    ``'A, B,'`` gives ``['A', 'B', '']``, an empty string one empty token and
    null gives null.
    """
    return F.transform(F.split(categories, ",", -1), strip_unicode_space)
