"""Profile of the posts table: headline figures, summaries, shares, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.labels import language_label
from postlens.functions.rates import nan_to_null
from postlens.operators.ordering import exact_quantiles, positions
from postlens.schema import NUMERIC_COLUMNS

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def dataset_kpis(posts: DataFrame) -> DataFrame:
    """One row: post count, modal platform, distinct languages, modal day (ties to the smallest)."""
    return posts.agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.mode("platform", True).alias("top_platform"),
        F.count_distinct("language").alias("language_count"),
        F.mode("day_of_week", True).alias("top_day"),
    )


def _numeric_long(posts: DataFrame) -> DataFrame:
    """(column_name, value) for every numeric column; NaN counts as missing."""
    pairs = [F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("value"))
             for c in NUMERIC_COLUMNS]
    return posts.select(F.inline(F.array(*pairs)))


def numeric_summary(posts: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact linear quartiles and max per numeric column."""
    moments = {"mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
    found = exact_quantiles(_numeric_long(posts), "value", QUARTILES, group=["column_name"], also=moments)
    names = posts.sparkSession.createDataFrame([(c,) for c in NUMERIC_COLUMNS], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("non_null"), F.lit(0)).cast("long").alias("non_null"),
        "mean", "stddev", "min", "p25", "p50", "p75", "max",
    )


def platform_share(posts: DataFrame) -> DataFrame:
    """Posts per non-null platform and its share of all posts naming a platform."""
    named = posts.where(F.col("platform").isNotNull())
    counts = named.groupBy("platform").agg(F.count(F.lit(1)).alias("post_count"))
    total = named.agg(F.count(F.lit(1))).scalar()  # one value, run once as a subquery
    return counts.select("platform", "post_count", (F.col("post_count") / total).alias("share"))


def ranked_counts(df: DataFrame, key: str, count_col: str = "post_count") -> DataFrame:
    """Rows per non-null ``key``, ranked by count descending then key ascending."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    ranked = positions(counts, [F.col(count_col).desc(), F.col(key).asc()], pos_col="rank")
    return ranked.withColumn("rank", F.col("rank").cast("long"))


def day_counts(posts: DataFrame) -> DataFrame:
    return ranked_counts(posts, "day_of_week").select("day_of_week", "post_count", "rank")


def language_counts(posts: DataFrame) -> DataFrame:
    ranked = ranked_counts(posts, "language")
    return ranked.select("language", language_label("language").alias("language_label"), "post_count", "rank")


def preview_posts(posts: DataFrame, n: int = 5) -> DataFrame:
    """The n posts with the smallest post_id, all columns."""
    return posts.orderBy("post_id").limit(n)
