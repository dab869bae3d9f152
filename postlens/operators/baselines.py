"""Historical baselines a forecast is judged against.

All use every post (not only training rows). Null keys are left out per
aggregate; means skip nulls and are plain means of per-post rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.prepare import explode_keywords


def global_baselines(posts: DataFrame) -> DataFrame:
    return posts.agg(
        F.avg("engagement_rate").alias("avg_engagement"),
        F.avg("toxicity_score").alias("avg_toxicity"),
        F.avg("shares_count").alias("avg_shares"),
        F.avg("comments_count").alias("avg_comments"),
        F.avg("impressions").alias("avg_impressions"),
        F.mode("day_of_week", True).alias("top_day"),
    )


def platform_baselines(posts: DataFrame) -> DataFrame:
    """Mean engagement, mean toxicity and the busiest (most frequent) day per platform."""
    return (
        posts.where(F.col("platform").isNotNull())
        .groupBy("platform")
        .agg(
            F.avg("engagement_rate").alias("avg_engagement"),
            F.avg("toxicity_score").alias("avg_toxicity"),
            F.mode("day_of_week", True).alias("top_day"),
        )
    )


def _pair_engagement(posts: DataFrame, a: str, b: str) -> DataFrame:
    return (
        posts.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .groupBy(a, b)
        .agg(F.avg("engagement_rate").alias("avg_engagement"), F.count(F.lit(1)).alias("post_count"))
    )


def platform_day_engagement(posts: DataFrame) -> DataFrame:
    return _pair_engagement(posts, "platform", "day_of_week")


def platform_language_engagement(posts: DataFrame) -> DataFrame:
    return _pair_engagement(posts, "platform", "language")


def keyword_engagement(posts: DataFrame) -> DataFrame:
    """Mean engagement per keyword over every occurrence (a repeated keyword weighs twice)."""
    tokens = explode_keywords(posts, keep=("engagement_rate",))
    return (
        tokens.where(F.col("keyword").isNotNull())
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.avg("engagement_rate").alias("avg_engagement"))
    )
