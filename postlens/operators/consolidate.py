"""One table of posts from all sources, with the latest measured counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.rates import normalize_rate
from postlens.operators.snapshots import COUNT_COLUMNS
from postlens.schema import POST_COLUMNS
from postlens.sources.posts import latest_per_key


def consolidate_posts(deliveries: DataFrame, exports: DataFrame, measured: DataFrame) -> DataFrame:
    """Merge current deliveries (loaded_at), current export rows (exported_at) and each post's latest snapshot.

    The later version of a post wins, a delivery in a tie. Counts captured after
    that version replace its counts where they are known, and then also decide
    the engagement rate. All inputs hold a post once at most; snapshots of
    unknown posts add nothing.
    """
    versions = deliveries.select(F.lit("delivery").alias("source"), F.col("loaded_at").alias("version_at"), *POST_COLUMNS).unionByName(
        exports.select(F.lit("export").alias("source"), F.col("exported_at").alias("version_at"), *POST_COLUMNS))
    current = latest_per_key(versions, "post_id", [F.col("version_at").desc(), F.col("source").asc()])
    newer = measured.select("post_id", "captured_at", *[F.col(c).alias(f"_{c}") for c in COUNT_COLUMNS])
    refreshed = F.coalesce(F.col("captured_at") > F.col("version_at"), F.lit(False))
    merged = current.join(newer, "post_id", "left").withColumn("refreshed", refreshed).withColumns(
        {c: F.when(F.col("refreshed"), F.coalesce(f"_{c}", c)).otherwise(F.col(c)) for c in COUNT_COLUMNS})
    likes, shares, comments, impressions = map(F.col, COUNT_COLUMNS)
    responses = likes + shares + comments
    rate = F.when(F.col("refreshed") & responses.isNotNull() & (impressions > 0), F.try_divide(responses, impressions)).otherwise(
        normalize_rate("engagement_rate"))
    return merged.withColumns({"engagement_rate": rate, "toxicity_score": normalize_rate("toxicity_score")}).select(
        "post_id", "source", "version_at", "refreshed", *POST_COLUMNS[1:])
