"""The Parquet tables of the review platform, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``; selecting ``columns`` prunes the scan."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def reviews(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "reviews", columns)


def businesses(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "businesses", columns)


def pair_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pair_files", ["file_name", "line_no", "line"])


def landed_json(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_json", ["file_name", "line_no", "line"])


def saved_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_reports", ["report_id", "file_name", "written_at", "body"])
