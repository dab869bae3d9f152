"""Streaming jobs: replayed in several micro-batches, stopped and resumed, they equal the batch results."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postlens.operators import prepare, snapshots
from postlens.sources import csv_exports
from postlens.sources import posts as post_source
from postlens.streaming import alerts, deliveries, exports, streams_sql
from postlens.streaming import snapshots as snapshot_streams
from tests.compare import _close, _norm, _sort_key, assert_same_rows

CHUNKS = 4


def _same(df_a, df_b):
    a = sorted((tuple(_norm(v) for v in r) for r in df_a.collect()), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in df_b.select(*df_a.columns).collect()), key=_sort_key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)


def _write_chunks(df, order_col, folder, chunks):
    """Write ``df`` as ``chunks`` appends in ``order_col`` order (one or more files per append)."""
    tagged = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(order_col)))
    for i in range(1, chunks + 1):
        tagged.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def records(spark, data_root):
    return spark.read.parquet(str(data_root / "sf0.001" / "post_records.parquet"))


def _two_runs(run, stage, feed_first, feed_rest):
    """Feed half the files, run, feed the rest, run again on the same checkpoint."""
    feed_first()
    run()
    feed_rest()
    return run()


def test_post_upsert_resumes_to_batch_result(spark, records):
    base = tempfile.mkdtemp(prefix="stream-upsert-", dir="/tmp")
    src = f"{base}/source"
    tagged = records.withColumn("_chunk", F.ntile(CHUNKS).over(Window.orderBy("loaded_at")))

    def feed(chunks):
        for i in chunks:
            tagged.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(src)

    feed([1, 2])
    deliveries.stream_post_upsert(spark, src, f"{base}/table", f"{base}/cp", max_files_per_trigger=1)
    feed([3, 4])
    # Replaying an already seen file again must not change the result either.
    tagged.where(F.col("_chunk") == 1).drop("_chunk").coalesce(1).write.mode("append").parquet(src)
    result = deliveries.stream_post_upsert(spark, src, f"{base}/table", f"{base}/cp", max_files_per_trigger=1)
    _same(result, post_source.latest_deliveries(records))


def _batch_firsts(records):
    return post_source.latest_per_key(records, "post_id", [F.col("loaded_at").asc()])


def test_first_delivery_streams(spark, records):
    base = tempfile.mkdtemp(prefix="stream-firsts-", dir="/tmp")
    src = f"{base}/source"
    _write_chunks(records, "loaded_at", src, CHUNKS)
    firsts = f"{base}/firsts"
    deliveries.run_first_deliveries(spark, src, f"{base}/cp", lambda df, _: df.write.mode("append").parquet(firsts), 1)
    _same(spark.read.parquet(firsts), _batch_firsts(records))

    counts = deliveries.stream_hashtag_counts(spark, src, f"{base}/counts", f"{base}/cp_counts", 1)
    expected = prepare.explode_hashtags(_batch_firsts(records)).where(F.col("hashtag").isNotNull()) \
        .groupBy("hashtag").agg(F.count(F.lit(1)).alias("occurrences"))
    _same(counts, expected)


def test_windows_close_once_and_match_batch(spark, records):
    base = tempfile.mkdtemp(prefix="stream-windows-", dir="/tmp")
    src = f"{base}/source"
    _write_chunks(records, "loaded_at", src, 6)
    hourly = deliveries.stream_platform_hourly_engagement(spark, src, f"{base}/hourly", f"{base}/cp_h", 1)
    firsts = _batch_firsts(records)
    batch_hourly = deliveries._hourly_finish(deliveries._hourly_partials(firsts))
    _same(hourly, batch_hourly)
    closed = spark.read.parquet(f"{base}/hourly/closed")
    assert closed.count() > 0
    assert closed.groupBy("platform", "window_start").count().where("count > 1").count() == 0

    trending = deliveries.stream_trending_hashtags(spark, src, f"{base}/trending", f"{base}/cp_t", 1)
    _same(trending, deliveries._top3(deliveries._trending_partials(firsts)))


def test_snapshot_streams(spark, data_root, records):
    snaps = spark.read.parquet(str(data_root / "sf0.001" / "metric_snapshots.parquet"))
    base = tempfile.mkdtemp(prefix="stream-snaps-", dir="/tmp")
    src = f"{base}/source"
    _write_chunks(snaps, "sent_at", src, CHUNKS)
    # A replay of the first messages arrives again at the end.
    snaps.orderBy("sent_at").limit(20).coalesce(1).write.mode("append").parquet(src)

    latest = snapshot_streams.stream_latest_metrics(spark, src, f"{base}/latest", f"{base}/cp1", 1)
    _same(latest, snapshots.latest_metrics(snaps))
    growth = snapshot_streams.stream_snapshot_growth(spark, src, f"{base}/growth", f"{base}/cp2", 1)
    _same(growth, snapshots.snapshot_growth(snaps))
    current = post_source.latest_deliveries(records)
    enriched = snapshot_streams.stream_snapshot_enrichment(spark, src, current, f"{base}/enriched", f"{base}/cp3", 1)
    _same(enriched, snapshots.enrich_snapshots(snaps, current)[0])


def test_csv_stream_matches_batch(spark, data_root):
    files = spark.read.parquet(str(data_root / "sf0.01" / "post_csv_exports.parquet"))
    base = tempfile.mkdtemp(prefix="stream-csv-", dir="/tmp")
    src = f"{base}/source"
    _write_chunks(files, "exported_at", src, 3)
    exports.stream_csv_exports(spark, src, f"{base}/out", f"{base}/cp", 1)
    # The same file delivered again is not ingested twice.
    files.orderBy("exported_at").limit(1).write.mode("append").parquet(src)
    result = exports.stream_csv_exports(spark, src, f"{base}/out", f"{base}/cp", 1)
    accepted, quarantined = csv_exports.parse_exports(files)
    _same(result, accepted.drop("exported_at"))
    q = spark.read.parquet(f"{base}/out/quarantine").dropDuplicates(["export_id", "row_number"])
    _same(q.select("export_id", "row_number", "reason"), quarantined)


def test_scoring_stream_matches_batch_scoring(spark, data_root):
    from postlens.operators import forecast
    from postlens.plans import forecasting
    from postlens.streaming import scoring

    small = str(data_root / "sf0.001")
    models = forecasting.trained_models(spark, small)
    training = forecasting.training_rows(spark, small)
    planned = spark.read.parquet(f"{small}/planned_posts.parquet")
    base = tempfile.mkdtemp(prefix="stream-score-", dir="/tmp")
    src = f"{base}/source"
    _write_chunks(planned, "submitted_at", src, 3)
    result = scoring.stream_scoring(spark, src, models, training, f"{base}/out", f"{base}/cp", 1)
    valid = forecast.validate_candidates(planned, training).where("is_valid")
    _same(result, forecast.score_candidates(models, valid))
    invalid = spark.read.parquet(f"{base}/out/invalid_candidates").select("candidate_id").distinct().count()
    assert invalid == forecast.validate_candidates(planned, training).where("NOT is_valid").count()


def test_viral_alerts_resume_without_loss_or_repeats(spark, data_root, records):
    snaps = spark.read.parquet(str(data_root / "sf0.01" / "metric_snapshots.parquet"))
    posts = post_source.load_posts(spark.read.parquet(str(data_root / "sf0.01" / "post_records.parquet")))
    base = tempfile.mkdtemp(prefix="stream-alerts-", dir="/tmp")
    src = f"{base}/source"
    alerts.viral_limits(posts).write.parquet(f"{base}/limits")
    limits = spark.read.parquet(f"{base}/limits")
    run = lambda: alerts.stream_viral_alerts(spark, src, limits, f"{base}/alerts", f"{base}/cp", 1)
    tagged = snaps.withColumn("_chunk", F.ntile(CHUNKS).over(Window.orderBy("sent_at", "snapshot_id")))
    feed = lambda i: tagged.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(src)
    feed(1), feed(2)
    run()
    feed(3), feed(4)
    snaps.orderBy("sent_at").limit(500).coalesce(1).write.mode("append").parquet(src)
    assert_same_rows(run(), data_root / "sf0.01", streams_sql.STREAM_VIRAL_ALERTS_SQL)
    written = spark.read.parquet(f"{base}/alerts")
    assert written.count() == written.select("post_id").distinct().count() > 10
    assert written.select("batch_id").distinct().count() > 2
