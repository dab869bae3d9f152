"""Parquet tables of a data folder: ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_records")


def metric_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_snapshots")


def post_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_csv_exports")


def planned_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "planned_posts")
