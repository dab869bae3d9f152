"""Streaming jobs over metric snapshots (read in sent_at order, replays possible)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.snapshots import COUNT_COLUMNS
from postlens.plans import current_table
from postlens.streaming.common import append_tagged, for_each_batch, run_available, table_stream, tagged


def latest_order() -> list:
    return [F.col("captured_at").desc(), F.col("snapshot_id").desc()]


LATEST_COLUMNS = ["post_id", "snapshot_id", "captured_at", *COUNT_COLUMNS]


def stream_latest_metrics(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert the newest capture per post; a late message with an older capture never wins."""
    snapshots = table_stream(spark, source, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        current_table.append_changes(batch, table_dir, batch_id, "post_id", latest_order())

    run_available(snapshots.writeStream.foreachBatch(for_each_batch(upsert)), checkpoint_dir)
    return current_table.read_current(spark, table_dir, "post_id", latest_order(), LATEST_COLUMNS, snapshots.schema)


def _growth_parts(df: DataFrame) -> DataFrame:
    order = F.struct("captured_at", "snapshot_id")
    row = F.struct("captured_at", "snapshot_id", "impressions", "likes_count")
    return df.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("snapshots"), F.min_by(row, order).alias("first"), F.max_by(row, order).alias("last")
    )


def stream_snapshot_growth(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per post: distinct snapshots, first and last capture, impressions and likes gain.

    Replays are dropped by snapshot_id in the streaming state, so each batch
    adds only new snapshots; each batch appends per-post partial aggregates
    (count, first, last), which merge by sum, min and max.
    """
    distinct = table_stream(spark, source, max_files_per_trigger).dropDuplicates(["snapshot_id"])

    def save(batch: DataFrame, batch_id: int) -> None:
        append_tagged(_growth_parts(batch), table_dir, batch_id)

    run_available(distinct.writeStream.foreachBatch(for_each_batch(save)), checkpoint_dir)
    parts = tagged(spark, table_dir, ["post_id"], _growth_parts(distinct).schema)
    order = F.struct(F.col("first.captured_at"), F.col("first.snapshot_id"))
    last_order = F.struct(F.col("last.captured_at"), F.col("last.snapshot_id"))
    merged = parts.groupBy("post_id").agg(
        F.sum("snapshots").alias("snapshots"),
        F.min_by("first", order).alias("first"),
        F.max_by("last", last_order).alias("last"),
    )
    return merged.select(
        "post_id",
        F.col("snapshots").cast("long").alias("snapshots"),
        F.col("first.captured_at").alias("first_captured_at"),
        F.col("last.captured_at").alias("last_captured_at"),
        (F.col("last.impressions") - F.col("first.impressions")).alias("impressions_gain"),
        (F.col("last.likes_count") - F.col("first.likes_count")).alias("likes_gain"),
    )


def stream_snapshot_enrichment(spark: SparkSession, source: str, current_posts: DataFrame, out_dir: str,
                               checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Attach platform and campaign to each distinct snapshot; unknown posts go to a quarantine."""
    distinct = table_stream(spark, source, max_files_per_trigger).dropDuplicates(["snapshot_id"])
    context = current_posts.select("post_id", "platform", "campaign_name", F.lit(True).alias("_known"))

    def save(batch: DataFrame, batch_id: int) -> None:
        joined = batch.join(context, "post_id", "left").persist()
        append_tagged(
            joined.where(F.col("_known").isNotNull()).select(
                "snapshot_id", "post_id", "captured_at", "platform", "campaign_name", "impressions"
            ),
            f"{out_dir}/enriched", batch_id,
        )
        append_tagged(joined.where(F.col("_known").isNull()).drop("_known", "platform", "campaign_name"),
                      f"{out_dir}/unknown_posts", batch_id)
        joined.unpersist()

    run_available(distinct.writeStream.foreachBatch(for_each_batch(save)), checkpoint_dir)
    schema = "snapshot_id long, post_id long, captured_at timestamp, platform string, campaign_name string, impressions long"
    return tagged(spark, f"{out_dir}/enriched", ["snapshot_id"], schema).drop("batch_id").dropDuplicates(["snapshot_id"])
