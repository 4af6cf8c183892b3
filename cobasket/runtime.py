"""Session-level helpers: the shared folder and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints and every table a job writes for itself go below it, so that
    they live on storage that all executors share and outlive a lost executor.
    A local session without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at storage shared by the cluster")
        root = tempfile.mkdtemp(prefix="cobasket-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of job ``name``."""
    return f"{shared_folder(spark)}/cobasket/{name}/{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it from there.

    Later steps then start from files that outlive a lost executor, and Spark
    knows their size when it picks joins.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def split_by(df: DataFrame, column: str, name: str) -> Iterator[DataFrame]:
    """``df``, written once with a folder for each value of ``column``, its last one; filters on it then skip all other folders.

    The files exist only within the ``with`` block: what is read from them must be written elsewhere before it ends.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    try:
        df.write.partitionBy(column).parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint in the shared folder.

    Used between the levels of iterative jobs: a lost executor then costs one
    level, not the whole chain, and plans stay short.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
