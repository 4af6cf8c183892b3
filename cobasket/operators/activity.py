"""Sessions: runs of events of one owner with short gaps between them."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_sessions(events: DataFrame, owner: str, at: str, gap: datetime.timedelta) -> DataFrame:
    """``events`` with ``session_start`` and ``session_end``, the first and last time of the session each lies in.

    An event ``gap`` or longer after the one before starts a new session. ``gap`` must exceed a day, and a little more for daylight
    saving: events of one day then belong together, and only the days of an owner need to be put in order, however
    many events there are.
    """
    if gap < datetime.timedelta(days=2):
        raise ValueError("gap must be two days or more")
    days = events.groupBy(owner, F.to_date(at).alias("__day")).agg(F.min(at).alias("__first"), F.max(at).alias("__last"))
    in_order = Window.partitionBy(owner).orderBy("__day")
    pause = F.expr(f"INTERVAL {int(gap.total_seconds())} SECONDS")
    starts = F.coalesce(F.col("__first") >= F.lag("__last").over(in_order) + pause, F.lit(True))
    days = days.withColumn("__starts", starts.cast("int")).withColumn("__number", F.sum("__starts").over(in_order))
    session = Window.partitionBy(owner, "__number")
    days = days.select(
        owner, "__day", F.min("__first").over(session).alias("session_start"), F.max("__last").over(session).alias("session_end")
    )
    return events.withColumn("__day", F.to_date(at)).join(days, [owner, "__day"]).drop("__day")
