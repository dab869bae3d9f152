"""Projected impressions of posts that still grow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.snapshots import distinct_snapshots
from postlens.sources.posts import latest_per_key

HOUR = 3_600_000_000


def project_reach(snapshots: DataFrame, posts: DataFrame, final_hours: int = 168) -> DataFrame:
    """The impressions that each unfinished post will have ``final_hours`` after posting.

    A post is finished once a snapshot of that age or more was taken. An
    unfinished one grows as the finished posts of its platform did from the same
    age on, or those of all platforms if its own has none. Their growth is
    summed up per platform and hour before posts look it up. Without such posts,
    or if they had no impressions at that age, the projection is null.
    """
    age = F.floor((F.unix_micros("captured_at") - F.unix_micros("posted_at")) / HOUR)
    measured = distinct_snapshots(snapshots.where(F.col("impressions").isNotNull())).join(
        posts.select("post_id", "posted_at", "platform"), "post_id").where(F.col("captured_at") >= F.col("posted_at"))
    hourly = latest_per_key(
        measured.select("post_id", "platform", age.alias("age_hours"), "captured_at", "snapshot_id", "impressions"),
        ["post_id", "age_hours"], [F.col("captured_at").desc(), F.col("snapshot_id").desc()])

    final = F.when(F.col("age_hours") >= final_hours, F.col("age_hours"))
    per_post = hourly.groupBy("post_id", "platform").agg(
        F.min_by("impressions", final).alias("final"), F.max(F.struct("age_hours", "impressions")).alias("last"))
    grown = hourly.where(F.col("age_hours") < final_hours).join(
        per_post.where(F.col("final").isNotNull()).select("post_id", "final"), "post_id")
    sums = [F.count(F.lit(1)).alias("n"), F.sum("impressions").alias("then"), F.sum("final").alias("finally")]
    on_platform = grown.groupBy("platform", "age_hours").agg(*sums)
    anywhere = on_platform.groupBy("age_hours").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "then", "finally")])

    of_platform = on_platform.select(F.col("platform").alias("on"), F.col("age_hours").alias("at"), "n", "then", "finally")

    growing = per_post.where(F.col("final").isNull()).select("post_id", "platform", "last.*")
    same = F.col("platform").eqNullSafe(F.col("on")) & (F.col("age_hours") == F.col("at"))
    found = growing.join(of_platform, same, "left").join(anywhere, "age_hours", "left")
    usual = lambda c: F.when(F.col("n").isNotNull(), F.col(c)).otherwise(F.col(f"all_{c}"))
    return found.select(
        "post_id", "platform", "age_hours", "impressions", F.coalesce(usual("n"), F.lit(0)).alias("reference_posts"),
        F.try_divide(F.col("impressions").cast("double") * usual("finally"), usual("then")).alias("projected_impressions"))
