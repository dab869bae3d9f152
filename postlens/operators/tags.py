"""Hashtag and keyword analytics built on the token tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import utc_week
from postlens.functions.text import clean_token, split_list
from postlens.operators.graph import connected_components
from postlens.operators.ordering import top_k_per_group
from postlens.operators.prepare import explode_hashtags, explode_keywords


def hashtag_engagement(posts: DataFrame) -> DataFrame:
    tokens = explode_hashtags(posts, keep=("engagement_rate",)).where(F.col("hashtag").isNotNull())
    return tokens.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("post_id").alias("posts"),
        F.avg("engagement_rate").alias("avg_engagement"),
    )


def keyword_platform_engagement(posts: DataFrame) -> DataFrame:
    tokens = explode_keywords(posts, keep=("platform", "engagement_rate"))
    return (
        tokens.where(F.col("keyword").isNotNull() & F.col("platform").isNotNull())
        .groupBy("keyword", "platform")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.avg("engagement_rate").alias("avg_engagement"))
    )


def weekly_keyword_trend(posts: DataFrame) -> DataFrame:
    """Keyword occurrences per ISO week (Monday start, UTC) of posting."""
    tokens = explode_keywords(posts, keep=("posted_at",))
    dated = tokens.where(F.col("keyword").isNotNull() & F.col("posted_at").isNotNull()).withColumn(
        "week_start", utc_week("posted_at")
    )
    return dated.groupBy("week_start", "keyword").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("post_id").alias("posts")
    )


def top_hashtags_per_platform(posts: DataFrame, k: int = 5) -> DataFrame:
    tokens = explode_hashtags(posts, keep=("platform",))
    counts = (
        tokens.where(F.col("hashtag").isNotNull() & F.col("platform").isNotNull())
        .groupBy("platform", "hashtag")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    best = top_k_per_group(counts, ["platform"], [F.col("occurrences").desc(), F.col("hashtag").asc()], k)
    return best.select("platform", "rank", "hashtag", "occurrences")


def post_tag_sets(posts: DataFrame, keep: tuple[str, ...] = (), list_col: str = "hashtags") -> DataFrame:
    """Each post's distinct, non-empty cleaned hashtags (or keywords) as a sorted array (row-local, no shuffle)."""
    cleaned = F.transform(split_list(list_col), clean_token)
    tags = F.array_sort(F.array_distinct(F.filter(cleaned, lambda t: t != F.lit(""))))
    return posts.select("post_id", *keep, tags.alias("tags"))


def hashtag_pairs(posts: DataFrame, min_posts: int = 2, list_col: str = "hashtags") -> DataFrame:
    """Unordered pairs of distinct tags sharing a post, counted once per post.

    Pairs are generated inside each post's own tag array (no join); the counts
    then go through a partial aggregation, so hot pairs collapse map-side.
    """
    sets = post_tag_sets(posts, list_col=list_col).where(F.size("tags") >= 2)
    indexed = sets.select("post_id", "tags", F.posexplode("tags").alias("_i", "tag_a"))
    pairs = indexed.select(
        "post_id", "tag_a",
        F.explode(F.slice(F.col("tags"), F.col("_i") + 2, F.size("tags"))).alias("tag_b"),
    )
    return (
        pairs.groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("post_count"))
        .where(F.col("post_count") >= min_posts)
    )


def hashtag_clusters(pairs: DataFrame, min_posts: int = 3) -> DataFrame:
    """Tags linked by pairs used in at least ``min_posts`` posts, grouped into components.

    cluster_id is the smallest tag of the component, cluster_size its tag count.
    """
    edges = pairs.where((F.col("post_count") >= min_posts) & (F.col("tag_a") != "") & (F.col("tag_b") != ""))
    comp = connected_components(edges, "tag_a", "tag_b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("hashtag"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def keyword_clusters(posts: DataFrame, min_posts: int = 3) -> DataFrame:
    """Keywords linked by joint use in at least ``min_posts`` posts, grouped like hashtags in ``hashtag_clusters``."""
    return hashtag_clusters(hashtag_pairs(posts, min_posts, "keywords"), min_posts).withColumnRenamed("hashtag", "keyword")


def companion_hashtags(posts: DataFrame, candidates: DataFrame, k: int = 5, min_posts: int = 3) -> DataFrame:
    """The ``k`` hashtags with the highest engagement beside each candidate's ``primary_hashtag``.

    Only pairs that at least ``min_posts`` posts with a known engagement rate use
    count. Rates that agree to nine decimals are ties; these go to the pair with
    more posts, then to the smaller hashtag. Pairs are formed inside each post and
    summed up before any join, so a tag that most posts use makes no large key.
    """
    sets = post_tag_sets(posts.where(F.col("engagement_rate").isNotNull()), keep=("engagement_rate",)).where(F.size("tags") >= 2)
    pairs = sets.select("tags", "engagement_rate", F.explode("tags").alias("primary_hashtag")).select(
        "primary_hashtag", "engagement_rate", F.explode("tags").alias("hashtag")).where(F.col("hashtag") != F.col("primary_hashtag"))
    used = pairs.groupBy("primary_hashtag", "hashtag").agg(
        F.count(F.lit(1)).alias("shared_posts"), F.avg("engagement_rate").alias("avg_engagement")).where(F.col("shared_posts") >= min_posts)
    wanted = used.join(candidates.select("primary_hashtag").distinct(), "primary_hashtag", "left_semi")
    best = top_k_per_group(wanted, ["primary_hashtag"], [
        F.round("avg_engagement", 9).desc(), F.col("shared_posts").desc(), F.col("hashtag").asc()], k)
    return candidates.select("candidate_id", "primary_hashtag").join(best, "primary_hashtag").select(
        "candidate_id", "rank", "hashtag", "shared_posts", "avg_engagement")


def hashtag_clusters_by_platform(posts: DataFrame, min_posts: int = 3) -> DataFrame:
    """Hashtag clusters computed separately on each platform.

    Pairs are counted per platform (a post links its tags on its own platform
    only); each platform's graph links tags co-used in at least ``min_posts``
    posts. Nodes are (platform, tag) pairs, so components never cross
    platforms, and one distributed component search covers every platform.
    """
    named = posts.where(F.col("platform").isNotNull())
    sets = post_tag_sets(named, keep=("platform",)).where(F.size("tags") >= 2)
    indexed = sets.select("platform", "tags", F.posexplode("tags").alias("_i", "tag_a"))
    pairs = indexed.select(
        "platform", "tag_a", F.explode(F.slice(F.col("tags"), F.col("_i") + 2, F.size("tags"))).alias("tag_b")
    ).groupBy("platform", "tag_a", "tag_b").agg(F.count(F.lit(1)).alias("post_count"))
    strong = pairs.where(F.col("post_count") >= min_posts)
    def node(tag: str):
        return F.struct(F.col("platform").alias("platform"), F.col(tag).alias("tag"))

    comp = connected_components(strong.select(node("tag_a").alias("a"), node("tag_b").alias("b")), "a", "b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node.platform").alias("platform"), F.col("node.tag").alias("hashtag"),
        F.col("component.tag").alias("cluster_id"), "cluster_size",
    )


def hashtag_cluster_engagement(posts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per hashtag cluster: tags, posts using any of its tags, their impressions and mean engagement.

    A post counts once per cluster however many of the cluster's tags it uses.
    Tags are matched to clusters with a join on the tag (one row per clustered
    tag on the cluster side), then (cluster, post) pairs are made distinct
    before the per-cluster aggregation, so a post never counts twice.
    """
    tokens = explode_hashtags(posts).where(F.col("hashtag").isNotNull()).select("post_id", "hashtag")
    members = clusters.select("hashtag", "cluster_id")
    used = tokens.join(members, "hashtag").select("cluster_id", "post_id").distinct()
    measured = used.join(posts.select("post_id", "impressions", "engagement_rate"), "post_id")
    per_cluster = measured.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("impressions").alias("total_impressions"),
        F.avg("engagement_rate").alias("avg_engagement"),
    )
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("tags"))
    return sizes.join(per_cluster, "cluster_id").select(
        "cluster_id", "tags", "posts", "total_impressions", "avg_engagement"
    )
