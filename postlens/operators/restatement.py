"""How figures of a month changed after the month had closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.dates import utc_month
from postlens.sources.posts import normalize_rates


def monthly_restatement(records: DataFrame) -> DataFrame:
    """One row per UTC month of posting: its figures as reported at its end, and as known today.

    A version of a post was reported for its month if it was loaded before the
    month ended and no newer one was; the newest version of all is the current
    one. Both are told by when the next version of the same post was loaded, so
    each delivery is read once for all months. ``late_posts`` are current posts
    that the report of their month did not have.
    """
    versions = normalize_rates(records.dropDuplicates(["post_id", "loaded_at"])).withColumn("month", utc_month("posted_at"))
    closed = lambda t: utc_month(t) > F.col("month")
    # A post has few versions, so no partition of these windows is large.
    of_post = Window.partitionBy("post_id")
    following = versions.select("post_id", "month", "loaded_at", "impressions", "engagement_rate").withColumn(
        "next_at", F.lead("loaded_at").over(of_post.orderBy("loaded_at")))
    told = following.where(F.col("month").isNotNull()).select(
        "*", F.col("next_at").isNull().alias("current"),
        (~closed("loaded_at") & (F.col("next_at").isNull() | closed("next_at"))).alias("reported"))
    known = told.withColumn("known", F.max("reported").over(Window.partitionBy("post_id", "month")))
    states = ("reported", "current")
    return known.where("reported or current").groupBy("month").agg(
        *[F.count_if(s).alias(f"{s}_posts") for s in states],
        F.count_if(F.col("current") & ~F.col("known")).alias("late_posts"),
        *[F.sum(F.when(F.col(s), F.col("impressions"))).alias(f"{s}_impressions") for s in states],
        *[F.avg(F.when(F.col(s), F.col("engagement_rate"))).alias(f"{s}_engagement") for s in states],
    )
