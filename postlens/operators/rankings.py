"""Rankings: top posts, top tags, the golden combination and highlight facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.labels import language_label
from postlens.functions.text import snippet
from postlens.operators.ordering import top_k
from postlens.operators.prepare import explode_hashtags, explode_keywords


def _top_posts(posts: DataFrame, metric: str, k: int) -> DataFrame:
    chosen = posts.where(F.col(metric).isNotNull()).select(
        "post_id", "text_content", metric, "platform"
    )
    best = top_k(chosen, [F.col(metric).desc(), F.col("post_id").asc()], k)
    return best.select("rank", "post_id", "text_content", metric, "platform",
                       snippet("text_content", 60).alias("snippet"))


def top_posts_by_engagement(posts: DataFrame, k: int = 10) -> DataFrame:
    return _top_posts(posts, "engagement_rate", k)


def top_posts_by_likes(posts: DataFrame, k: int = 10) -> DataFrame:
    return _top_posts(posts, "likes_count", k)


def token_counts(tokens: DataFrame, token_col: str) -> DataFrame:
    """Occurrences of each non-null cleaned token (partial aggregation absorbs hot tokens)."""
    return tokens.where(F.col(token_col).isNotNull()).groupBy(token_col).agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def _top_tokens(tokens: DataFrame, token_col: str, k: int) -> DataFrame:
    counts = token_counts(tokens, token_col)
    best = top_k(counts, [F.col("occurrences").desc(), F.col(token_col).asc()], k)
    return best.select("rank", token_col, "occurrences")


def top_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    return _top_tokens(explode_hashtags(posts), "hashtag", k)


def top_keywords(posts: DataFrame, k: int = 10) -> DataFrame:
    return _top_tokens(explode_keywords(posts), "keyword", k)


def golden_combo(posts: DataFrame) -> DataFrame:
    """The (platform, day, language) group with the highest mean engagement; no row if none."""
    keys = ["platform", "day_of_week", "language"]
    groups = (
        posts.where(F.col("platform").isNotNull() & F.col("day_of_week").isNotNull()
                    & F.col("language").isNotNull())
        .groupBy(*keys)
        .agg(F.avg("engagement_rate").alias("avg_engagement"))
        .where(F.col("avg_engagement").isNotNull())
    )
    best = groups.orderBy(F.col("avg_engagement").desc(), *[F.col(k).asc() for k in keys]).limit(1)
    return best.select(*keys, language_label("language").alias("language_label"), "avg_engagement")


def ranking_highlights(day_counts: DataFrame, top_by_rate: DataFrame, top_by_likes: DataFrame,
                       language_counts: DataFrame, top_tags: DataFrame, top_words: DataFrame) -> DataFrame:
    """One row per highlight fact, picked from the small ranked tables.

    A highlight whose source rank is missing (a single language, say) is left out.
    """
    def pick(df: DataFrame, rank_filter, name: str, subject, value, snip=None) -> DataFrame:
        return df.where(rank_filter).select(
            F.lit(name).alias("highlight"),
            subject.cast("string").alias("subject"),
            value.cast("double").alias("value"),
            (snip if snip is not None else F.lit(None).cast("string")).alias("snippet"),
        )

    quietest = day_counts.where(F.col("rank") == day_counts.agg(F.max("rank")).scalar())
    parts = [
        pick(day_counts, F.col("rank") == 1, "busiest_day", F.col("day_of_week"), F.col("post_count")),
        pick(quietest, F.lit(True), "quietest_day", F.col("day_of_week"), F.col("post_count")),
        pick(top_by_rate, F.col("rank") == 1, "best_post_by_rate", F.col("platform"),
             F.col("engagement_rate"), snippet("text_content", 40)),
        pick(top_by_likes, F.col("rank") == 1, "best_post_by_likes", F.col("platform"),
             F.col("likes_count"), snippet("text_content", 40)),
        pick(language_counts, F.col("rank") == 1, "top_language", F.col("language_label"), F.col("post_count")),
        pick(language_counts, F.col("rank") == 2, "second_language", F.col("language_label"), F.col("post_count")),
        pick(top_tags, F.col("rank") == 1, "top_hashtag", F.col("hashtag"), F.col("occurrences")),
        pick(top_tags, F.col("rank") == 2, "second_hashtag", F.col("hashtag"), F.col("occurrences")),
        pick(top_words, F.col("rank") == 1, "top_keyword", F.col("keyword"), F.col("occurrences")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
