"""Engagement analytics over the posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.dates import utc_week
from postlens.functions.rates import nan_to_null
from postlens.operators.ordering import exact_quantiles, positions, top_k_per_group
from postlens.operators.profile import QUARTILES

GROUPING_COLUMNS = ("platform", "day_of_week", "language")


def engagement_grouping_sets(posts: DataFrame) -> DataFrame:
    """Counts and mean engagement for all eight subsets of (platform, day, language).

    One CUBE (a single scan; Expand feeds a partial aggregation, so the 8x row
    fan-out never reaches the shuffle). In a subset, posts with a null in one of
    its columns are left out; grouping_mask has 1, 2, 4 set for platform, day and
    language when the column is rolled up.
    """
    agg = posts.cube(*GROUPING_COLUMNS).agg(
        F.grouping("platform").alias("_gp"),
        F.grouping("day_of_week").alias("_gd"),
        F.grouping("language").alias("_gl"),
        F.count(F.lit(1)).alias("post_count"),
        F.avg("engagement_rate").alias("avg_engagement"),
    )
    keep = None
    for col, flag in zip(GROUPING_COLUMNS, ("_gp", "_gd", "_gl")):
        cond = (F.col(flag) == 1) | F.col(col).isNotNull()
        keep = cond if keep is None else keep & cond
    mask = (F.col("_gp") + F.col("_gd") * 2 + F.col("_gl") * 4).cast("int")
    return agg.where(keep).select(*GROUPING_COLUMNS, mask.alias("grouping_mask"), "post_count", "avg_engagement")


def campaign_performance(posts: DataFrame) -> DataFrame:
    return (
        posts.where(F.col("campaign_name").isNotNull())
        .groupBy("campaign_name")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum("likes_count").alias("total_likes"),
            F.sum("shares_count").alias("total_shares"),
            F.sum("comments_count").alias("total_comments"),
            F.sum("impressions").alias("total_impressions"),
            F.avg("engagement_rate").alias("avg_engagement"),
            F.avg("toxicity_score").alias("avg_toxicity"),
        )
    )


def brand_product_rollup(posts: DataFrame) -> DataFrame:
    """ROLLUP(brand, product): product rows, brand subtotals and one grand total."""
    agg = posts.rollup("brand_name", "product_name").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("post_count"),
        F.sum("impressions").alias("total_impressions"),
        F.avg("engagement_rate").alias("avg_engagement"),
    )
    level = F.when(F.col("_gid") == 0, "product").when(F.col("_gid") == 1, "brand").otherwise("all")
    return agg.select(level.alias("level"), "brand_name", "product_name", "post_count",
                      "total_impressions", "avg_engagement")


def top_posts_per_platform(posts: DataFrame, k: int = 3) -> DataFrame:
    rated = posts.where(F.col("platform").isNotNull() & F.col("engagement_rate").isNotNull()).select(
        "platform", "post_id", "engagement_rate"
    )
    best = top_k_per_group(rated, ["platform"], [F.col("engagement_rate").desc(), F.col("post_id").asc()], k)
    return best.select("platform", "rank", "post_id", "engagement_rate")


def platform_engagement_quartiles(posts: DataFrame) -> DataFrame:
    """Exact linear quartiles of engagement per platform (distributed, see ordering)."""
    named = posts.where(F.col("platform").isNotNull()).select("platform", "engagement_rate")
    platforms = named.select("platform").distinct()
    q = exact_quantiles(named, "engagement_rate", QUARTILES, group=["platform"], count_col="non_null")
    out = platforms.join(q, "platform", "left")
    return out.select("platform", F.coalesce(F.col("non_null"), F.lit(0)).cast("long").alias("non_null"),
                      "p25", "p50", "p75")


def sentiment_emotion_matrix(posts: DataFrame) -> DataFrame:
    """Pairs of sentiment label and emotion; null is a value of its own."""
    return posts.groupBy("sentiment_label", "emotion_type").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.avg(nan_to_null("sentiment_score")).alias("avg_sentiment"),
    )


def engagement_rate_audit(posts: DataFrame, abs_tol: float = 1e-6, rel_tol: float = 1e-3) -> DataFrame:
    """Stored (normalised) rate against (likes + shares + comments) / impressions."""
    parts = ["likes_count", "shares_count", "comments_count", "impressions"]
    computable = F.lit(True)
    for c in parts:
        computable = computable & F.col(c).isNotNull()
    computable = computable & (F.col("impressions") > 0)
    recomputed = F.when(
        computable,
        (F.col("likes_count") + F.col("shares_count") + F.col("comments_count")) / F.col("impressions"),
    )
    out = posts.select("post_id", F.col("engagement_rate").alias("stored_rate"), recomputed.alias("recomputed_rate"))
    s, r = F.col("stored_rate"), F.col("recomputed_rate")
    status = (
        F.when(s.isNull() | r.isNull(), "not_computable")
        .when(F.abs(s - r) <= F.lit(abs_tol) + F.lit(rel_tol) * F.abs(r), "match")
        .otherwise("mismatch")
    )
    return out.withColumn("status", status)


def emotion_share_by_platform(posts: DataFrame) -> DataFrame:
    pairs = (
        posts.where(F.col("platform").isNotNull() & F.col("emotion_type").isNotNull())
        .groupBy("platform", "emotion_type")
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("toxicity_score").alias("avg_toxicity"))
    )
    # The window runs over the aggregated pairs, one small group per platform.
    total = F.sum("posts").over(Window.partitionBy("platform"))
    return pairs.select("platform", "emotion_type", "posts", (F.col("posts") / total).alias("share"), "avg_toxicity")


def account_leaderboard(posts: DataFrame) -> DataFrame:
    """Accounts ranked by posts (desc) then user_id; the rank is computed without a single-task window."""
    per_user = posts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("impressions").alias("total_impressions"),
        F.avg("engagement_rate").alias("avg_engagement"),
        F.mode("platform", True).alias("top_platform"),
    )
    ranked = positions(per_user, [F.col("posts").desc(), F.col("user_id").asc()], pos_col="rank")
    return ranked.select("user_id", "posts", "total_impressions", "avg_engagement", "top_platform",
                         F.col("rank").cast("long").alias("rank"))


def topic_sentiment_summary(posts: DataFrame) -> DataFrame:
    return (
        posts.where(F.col("topic_category").isNotNull())
        .groupBy("topic_category")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.avg(nan_to_null("sentiment_score")).alias("avg_sentiment"),
            (F.sum(F.when(F.col("sentiment_label") == "Positive", 1).otherwise(0)) / F.count(F.lit(1)))
            .alias("positive_share"),
            F.avg("toxicity_score").alias("avg_toxicity"),
        )
    )


def campaign_weekly_reach(posts: DataFrame) -> DataFrame:
    """Posts, impressions and mean engagement per campaign and ISO week of posting (UTC).

    Shows how a campaign paces over time; posts without a campaign or a
    posting time are left out.
    """
    dated = posts.where(F.col("campaign_name").isNotNull() & F.col("posted_at").isNotNull())
    return dated.groupBy(
        "campaign_name", utc_week("posted_at").alias("week_start")
    ).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("impressions").alias("total_impressions"),
        F.avg("engagement_rate").alias("avg_engagement"),
    )
