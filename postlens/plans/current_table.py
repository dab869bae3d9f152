"""A keyed "current version" table kept as append-only change sets.

Upserting a batch appends its rows (already reduced to the newest row per key)
under ``<table>/batch_id=<n>``; reading takes the newest row per key over all
change sets. An upsert never rewrites stored data, a delivery older than the
stored version never wins on read, and writing the same batch again (a retry
after a failure) only adds identical rows, which the read collapses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.plans.io import read_batches
from postlens.sources.posts import latest_per_key


def append_changes(rows: DataFrame, table_dir: str, batch_id: int, key: str, order: Sequence[Column]) -> None:
    newest = latest_per_key(rows, key, list(order))
    newest.withColumn("batch_id", F.lit(int(batch_id))).write.mode("append").partitionBy("batch_id").parquet(
        table_dir
    )


def read_current(spark: SparkSession, table_dir: str, key: str, order: Sequence[Column],
                 columns: Sequence[str], schema: T.StructType) -> DataFrame:
    changes = read_batches(spark, table_dir, schema)
    return latest_per_key(changes, key, list(order)).select(*columns)
