"""Support thresholds, computed exactly in integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ceil_div(a: int, b: int) -> int:
    """ceil(a / b) for non-negative a and positive b, without floating point."""
    return -(-a // b)


def support_threshold(n_baskets: int, divisor: int = 100, floor: int = 10) -> int:
    """max(floor, ceil(n_baskets / divisor)): the absolute support used by the mining jobs."""
    return max(floor, ceil_div(n_baskets, divisor))


def int_div(a: Column, b: Column) -> Column:
    """Integer division of two long columns (SQL ``div``), exact at any size."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def ceil_div_col(a: Column, b: Column) -> Column:
    """ceil(a / b) for non-negative a and positive b, in integers."""
    return int_div(a.cast("long") + b.cast("long") - F.lit(1), b)


def support_threshold_col(n_baskets: Column, divisor: int = 100, floor: int = 10) -> Column:
    """Column form of :func:`support_threshold`, for per-group thresholds."""
    return F.greatest(F.lit(floor).cast("long"), ceil_div_col(n_baskets, F.lit(divisor)))


def scaled_threshold_col(n_part: Column, n_total: Column, support: Column) -> Column:
    """ceil(n_part * support / n_total): a chunk's share of the threshold, in integers."""
    return ceil_div_col(n_part.cast("long") * support.cast("long"), n_total)
