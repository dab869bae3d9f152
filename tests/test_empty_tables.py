"""Upserts and streams over tables without rows give results without rows."""

import pytest

from postlens.plans import jobs
from postlens.schema import CSV_EXPORT_SCHEMA, METRIC_SNAPSHOT_SCHEMA, POST_RECORD_SCHEMA
from postlens.streaming import jobs as streams


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in (("post_records", POST_RECORD_SCHEMA), ("metric_snapshots", METRIC_SNAPSHOT_SCHEMA),
                         ("post_csv_exports", CSV_EXPORT_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    jobs.post_delivery_merge, jobs.csv_posts_upsert, jobs.csv_export_ingest, streams.stream_post_upsert,
    streams.stream_hashtag_counts, streams.stream_platform_hourly_engagement, streams.stream_trending_hashtags,
    streams.snapshot_latest_metrics, streams.snapshot_growth, streams.snapshot_enrichment, streams.csv_export_stream_ingest,
])
def test_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_weeks_are_taken_in_utc(spark):
    from pyspark.sql import functions as F

    from postlens.functions.dates import utc_week

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.range(1).select(utc_week(F.timestamp_seconds(F.lit(1735516800))).alias("monday"),
                                    utc_week(F.timestamp_seconds(F.lit(1735516799))).alias("sunday")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (str(row.monday), str(row.sunday)) == ("2024-12-30", "2024-12-23")
