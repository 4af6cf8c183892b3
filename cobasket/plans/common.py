"""Helpers shared by the jobs: output folders and written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobasket.runtime import run_folder


def output_folder(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else run_folder(spark, name)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
