"""Exact lateness: rows whose event time trails the feed's running maximum by too much.

A row is late when its event time is more than ``lateness`` before the
greatest event time among rows that arrived strictly earlier. That running
maximum is a prefix scan over arrival order, computed in two levels so that
no step needs all rows in one task: the maximum of each arrival-time bucket,
scanned over the (few) buckets, then a running maximum inside each bucket
over its distinct arrival instants. Rows arriving at the same instant do not
see each other. The answer is the same however the feed is cut into
micro-batches, given the maximum of the batches before.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(rows: DataFrame, value: str, order: str, bucket: Column) -> DataFrame:
    """Add ``max_before``: the greatest ``value`` over rows with a strictly smaller ``order``."""
    # Rows without an arrival time match nothing below. Left out here, they are so on both ways, which then share the instants.
    keyed = rows.withColumn("_bucket", bucket).where(F.col("_bucket").isNotNull() & F.col(order).isNotNull())
    instants = keyed.groupBy("_bucket", order).agg(F.max(value).alias("_m"))
    inside = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    instants = instants.withColumn("_inside", F.max("_m").over(inside))
    scan = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = instants.groupBy("_bucket").agg(F.max("_m").alias("_bucket_max")).select(
        "_bucket", F.max("_bucket_max").over(scan).alias("_earlier")
    )
    return (
        keyed.join(instants.select("_bucket", order, "_inside"), ["_bucket", order])
        .join(earlier, "_bucket")
        .withColumn("max_before", F.greatest("_earlier", "_inside"))
        .drop("_bucket", "_inside", "_earlier")
    )


def mark_late(
    rows: DataFrame,
    event: str,
    arrival: str,
    lateness: datetime.timedelta,
    prior_max: Column | None = None,
) -> DataFrame:
    """Add a boolean ``late`` column; ``prior_max`` is the maximum of earlier batches (may be null)."""
    scanned = running_max_before(rows, event, arrival, F.date_trunc("hour", F.col(arrival)))
    before = F.col("max_before")
    if prior_max is not None:
        before = F.greatest(before, prior_max)
    limit = before - F.expr(f"INTERVAL {int(lateness.total_seconds())} SECONDS")
    late = F.coalesce(F.col(event) < limit, F.lit(False))
    return scanned.withColumn("late", late).drop("max_before")
