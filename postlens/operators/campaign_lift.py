"""Engagement of campaigns against comparable posts of other campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMPARED = ("platform", "day_of_week", "language")


def campaign_lift(posts: DataFrame) -> DataFrame:
    """Mean engagement of each campaign beside what its peers lead one to expect.

    A post's peers are the posts of all other campaigns on the same platform,
    day and in the same language; its expected rate is their mean. Both means
    cover the posts that have peers, and are null if there are none. Posts that
    lack one of these values or a rate take no part.

    Posts are first summed per campaign and combination. The sums of the other
    campaigns are those before and those after a campaign in the order of names,
    so a campaign's own rates never enter its expected engagement.
    """
    complete = posts.select("campaign_name", *COMPARED, "engagement_rate").dropna()
    summed = complete.groupBy(*COMPARED, "campaign_name").agg(F.count(F.lit(1)).alias("n"), F.sum("engagement_rate").alias("total"))

    # A combination has one row per campaign here, however many posts there are.
    names = Window.partitionBy(*COMPARED).rowsBetween(Window.unboundedPreceding, -1)
    before, after = names.orderBy("campaign_name"), names.orderBy(F.col("campaign_name").desc())
    others = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0)) + F.coalesce(F.sum(c).over(after), F.lit(0))
    matched = summed.withColumns({"peers": others("n"), "peer_total": others("total")}).withColumn("has_peers", F.col("peers") > 0)
    of_matched = lambda c: F.sum(F.when(F.col("has_peers"), c))
    per_campaign = matched.groupBy("campaign_name").agg(
        F.sum("n").alias("posts"),
        F.coalesce(of_matched(F.col("n")), F.lit(0)).alias("matched_posts"),
        of_matched(F.col("total")).alias("_total"),
        of_matched(F.col("n") * F.try_divide("peer_total", "peers")).alias("_expected"),
    )
    mean = lambda c: F.try_divide(c, F.col("matched_posts"))
    return per_campaign.select(
        "campaign_name", "posts", "matched_posts", mean(F.col("_total")).alias("avg_engagement"), mean(F.col("_expected")).alias("expected_engagement"),
        F.try_divide("_total", "_expected").alias("lift"))
