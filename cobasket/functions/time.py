"""Calendar fields in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def utc_wall_clock(df: DataFrame, column: str) -> Column:
    """The UTC wall-clock time of ``column`` as a zone-less timestamp.

    Zone-less columns already hold UTC wall-clock time. For a timestamp with
    zone, shifting by the session zone's offset and dropping the zone gives
    the UTC reading.
    """
    if isinstance(df.schema[column].dataType, T.TimestampNTZType):
        return F.col(column)
    zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
    return F.to_utc_timestamp(F.col(column), zone).cast("timestamp_ntz")


def utc_year(df: DataFrame, column: str) -> Column:
    return F.year(utc_wall_clock(df, column))
