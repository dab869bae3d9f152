"""Streaming jobs as ``(spark, data_dir)`` functions: replay a table as a stream, return the result.

Each call uses a fresh run folder for its sinks and checkpoints, reads the
table file of ``data_dir`` as its source and processes everything available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.plans import forecasting
from postlens.plans.io import write_table
from postlens.session import new_run_dir
from postlens.sources import posts as post_source
from postlens.sources import tables
from postlens.streaming import alerts, deliveries, exports, scoring, snapshots


def _source(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def stream_post_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_post_upsert")
    return deliveries.stream_post_upsert(spark, _source(data_dir, "post_records"), f"{run}/current_posts",
                                         f"{run}/checkpoint")


def stream_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_hashtag_counts")
    return deliveries.stream_hashtag_counts(spark, _source(data_dir, "post_records"), f"{run}/hashtag_counts",
                                            f"{run}/checkpoint")


def stream_platform_hourly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_platform_hourly_engagement")
    return deliveries.stream_platform_hourly_engagement(spark, _source(data_dir, "post_records"), f"{run}/hourly",
                                                        f"{run}/checkpoint")


def stream_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_trending_hashtags")
    return deliveries.stream_trending_hashtags(spark, _source(data_dir, "post_records"), f"{run}/trending",
                                               f"{run}/checkpoint")


def snapshot_latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "snapshot_latest_metrics")
    return snapshots.stream_latest_metrics(spark, _source(data_dir, "metric_snapshots"), f"{run}/latest",
                                           f"{run}/checkpoint")


def snapshot_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "snapshot_growth")
    return snapshots.stream_snapshot_growth(spark, _source(data_dir, "metric_snapshots"), f"{run}/growth",
                                            f"{run}/checkpoint")


def snapshot_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "snapshot_enrichment")
    latest = post_source.latest_deliveries(tables.post_records(spark, data_dir))
    current = write_table(latest.select("post_id", "platform", "campaign_name"), f"{run}/current_posts")
    return snapshots.stream_snapshot_enrichment(spark, _source(data_dir, "metric_snapshots"), current,
                                                f"{run}/out", f"{run}/checkpoint")


def csv_export_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "csv_export_stream_ingest")
    return exports.stream_csv_exports(spark, _source(data_dir, "post_csv_exports"), f"{run}/out",
                                      f"{run}/checkpoint")


def stream_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_forecast_scoring")
    models = forecasting.trained_models(spark, data_dir)
    training = forecasting.fitted_rows(spark, models)
    return scoring.stream_scoring(spark, _source(data_dir, "planned_posts"), models, training, f"{run}/out",
                                  f"{run}/checkpoint")


def stream_viral_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_viral_alerts")
    current = write_table(post_source.load_posts(tables.post_records(spark, data_dir)).select(
        "post_id", "platform", "day_of_week", "engagement_rate", "toxicity_score", "shares_count", "comments_count", "impressions"), f"{run}/posts")
    limits = write_table(alerts.viral_limits(current), f"{run}/limits")
    return alerts.stream_viral_alerts(spark, _source(data_dir, "metric_snapshots"), limits, f"{run}/alerts", f"{run}/checkpoint")
