"""Metric snapshots: latest counts, growth and enrichment with post context.

Snapshots arrive as messages; a replayed message repeats a whole row under the
same snapshot_id, so every step first keeps one row per snapshot_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.sources.posts import latest_per_key

COUNT_COLUMNS = ("likes_count", "shares_count", "comments_count", "impressions")


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.dropDuplicates(["snapshot_id"])


def latest_metrics(snapshots: DataFrame) -> DataFrame:
    """Per post, the snapshot with the greatest captured_at (ties: greater snapshot_id)."""
    latest = latest_per_key(
        distinct_snapshots(snapshots), "post_id", [F.col("captured_at").desc(), F.col("snapshot_id").desc()]
    )
    return latest.select("post_id", "snapshot_id", "captured_at", *COUNT_COLUMNS)


def snapshot_growth(snapshots: DataFrame) -> DataFrame:
    """Snapshot count, first and last capture and impressions/likes gain per post."""
    order = F.struct("captured_at", "snapshot_id")
    row = F.struct("captured_at", "impressions", "likes_count")
    per_post = distinct_snapshots(snapshots).groupBy("post_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min_by(row, order).alias("_first"),
        F.max_by(row, order).alias("_last"),
    )
    return per_post.select(
        "post_id",
        "snapshots",
        F.col("_first.captured_at").alias("first_captured_at"),
        F.col("_last.captured_at").alias("last_captured_at"),
        (F.col("_last.impressions") - F.col("_first.impressions")).alias("impressions_gain"),
        (F.col("_last.likes_count") - F.col("_first.likes_count")).alias("likes_gain"),
    )


def enrich_snapshots(snapshots: DataFrame, current_posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(enriched, unknown): snapshots with their post's platform and campaign, and those without a post."""
    snaps = distinct_snapshots(snapshots)
    context = current_posts.select("post_id", "platform", "campaign_name")
    enriched = snaps.join(context, "post_id", "inner").select(
        "snapshot_id", "post_id", "captured_at", "platform", "campaign_name", "impressions"
    )
    unknown = snaps.join(context, "post_id", "left_anti")
    return enriched, unknown
