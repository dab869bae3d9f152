"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postlens.plans.io import read_batches

BATCH_COLUMN = "batch_id"


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table folder (or a single file), with the table's schema."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if path.rstrip("/").endswith(".parquet"):
        # A single-file table. A file stream needs a folder as its base, which
        # Spark infers from a glob; "{name}" is a glob matching just that file.
        folder, name = path.rstrip("/").rsplit("/", 1)
        path = f"{folder}/{{{name}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def run_available(writer, checkpoint_dir: str, name: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop; progress stays in ``checkpoint_dir``."""
    w = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def first_per_key(stream: DataFrame, key: str, order: Column, columns: Sequence[str]) -> DataFrame:
    """(key, *columns) of each key's first row by ``order``, once, in the micro-batch in which the key first appears.

    The state store keeps these columns per key and the times of the first and
    the latest micro-batch with the key; they are equal in the first one only.
    Write the result in update mode. No Python runs per row.
    """
    now = F.current_timestamp()
    seen = stream.withColumn("_now", now).groupBy(key).agg(
        F.min_by(F.struct(*columns), order).alias("_row"), F.min("_now").alias("_since"), F.max("_now").alias("_now"))
    return seen.where(F.col("_since") == F.col("_now")).select(key, *[F.col("_row").getField(c).alias(c) for c in columns])


def append_tagged(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch's rows under its batch id."""
    df.withColumn(BATCH_COLUMN, F.lit(int(batch_id))).write.mode("append").partitionBy(BATCH_COLUMN).parquet(path)


def tagged(spark: SparkSession, path: str, key: Sequence[str], schema: T.StructType | str) -> DataFrame:
    """Rows written by ``append_tagged``, one per (batch, key): retried batches collapse."""
    return read_batches(spark, path, schema).dropDuplicates([BATCH_COLUMN, *key])


def for_each_batch(fn: Callable[[DataFrame, int], None]):
    """Wrap a batch function so it sees a batch id as a plain int."""
    def run(df: DataFrame, batch_id: int) -> None:
        fn(df, int(batch_id))

    return run
