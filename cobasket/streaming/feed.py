"""The review feed as a stream, and the sinks the streaming jobs share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEW_COLUMNS = [
    "review_id",
    "user_id",
    "business_id",
    "stars",
    "useful",
    "funny",
    "cool",
    "text",
    "review_date",
    "ingested_at",
]


def review_stream(
    spark: SparkSession, folder: str, pattern: str = "reviews.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the reviews table of ``folder``, oldest file first.

    The table is either one file named ``pattern`` or a folder of that name
    holding part files that keep arriving. The schema is taken from the
    files once, never inferred per batch.
    """
    table = f"{folder.rstrip('/')}/{pattern}"
    if is_folder(spark, table):
        source, reader = table, spark.readStream
    else:
        source, reader = folder, spark.readStream.option("pathGlobFilter", pattern)
    schema = spark.read.parquet(table).schema
    reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def committed_write(spark: SparkSession, write: Callable[[str], None], root: str, key: int) -> str:
    """Write one step's output to a fresh attempt folder, then record it in ``root``'s commit log.

    Nothing is overwritten or removed: a step redone after a stop writes a
    new attempt, and readers take one committed attempt per key.
    """
    path = f"{root}/key={key}/attempt={uuid.uuid4().hex}"
    write(path)
    spark.createDataFrame([(int(key), path)], _COMMITS).write.mode("append").parquet(f"{root}/_commits")
    return path


_COMMITS = T.StructType([T.StructField("key", T.LongType()), T.StructField("path", T.StringType())])


def committed_paths(spark: SparkSession, root: str) -> dict[int, str]:
    """Key to attempt folder, one per committed key (metadata, one row per step)."""
    if not path_exists(spark, f"{root}/_commits"):
        return {}
    rows = spark.read.schema(_COMMITS).parquet(f"{root}/_commits").groupBy("key").agg(F.min("path")).collect()
    return {int(k): p for k, p in rows}


def per_batch_folders(root: str, write: Callable[[DataFrame, str], None] | None = None):
    """A ``foreachBatch`` function committing each micro-batch under ``root``.

    A replayed batch commits a second, identical attempt; readers use one.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        writer = (lambda path: batch.write.parquet(path)) if write is None else (lambda path: write(batch, path))
        committed_write(batch.sparkSession, writer, root, batch_id)

    return sink


def run_until_caught_up(stream_writer, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder (a metadata call on the driver)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (a metadata call on the driver)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def read_batches(
    spark: SparkSession, root: str, schema, with_batch_id: bool = False, part: str | None = None
) -> DataFrame:
    """The committed batches of a ``per_batch_folders`` sink; empty before the first one.

    ``part`` names a subfolder when each attempt holds several tables.
    """
    paths = committed_paths(spark, root)
    if part:
        paths = {k: f"{p}/{part}" for k, p in paths.items()}
    if not paths:
        df = spark.createDataFrame([], schema)
        return df.withColumn("batch_id", F.lit(None).cast("long")) if with_batch_id else df
    df = spark.read.schema(schema).parquet(*[paths[k] for k in sorted(paths)])
    cols = [F.col(f.name) for f in schema.fields]
    if with_batch_id:
        key = F.regexp_extract(F.col("_metadata.file_path"), r"/key=(\d+)/", 1).cast("long")
        cols.append(key.alias("batch_id"))
    return df.select(*cols)
