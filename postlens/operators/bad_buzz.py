"""Days on which a brand drew unusually many negative posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.dates import utc_day


def bad_buzz_days(posts: DataFrame, days_before: int = 28, deviations: int = 3) -> DataFrame:
    """Negative posts per brand and UTC day, against the ``days_before`` days just before.

    Every brand has a row for every day between the first and the last post of
    all brands, except the first ``days_before``; days without posts count as 0.
    ``is_alert`` marks days above the mean by more than ``deviations`` population
    standard deviations. Both sides are compared as squares of whole numbers, so
    a day that just reaches the limit is no alert.
    """
    named = posts.where(F.col("brand_name").isNotNull() & F.col("posted_at").isNotNull())
    daily = named.groupBy("brand_name", utc_day("posted_at").alias("day")).agg(
        F.count_if(F.col("sentiment_label") == "Negative").alias("negative_posts"))
    span = daily.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    calendar = daily.select("brand_name").distinct().select(
        "brand_name", F.explode(F.sequence(span.getField("first"), span.getField("last"))).alias("day"))
    counted = calendar.join(daily, ["brand_name", "day"], "left").withColumn("negative_posts", F.coalesce("negative_posts", F.lit(0)))

    # A brand's group holds one row per day, however many posts it has.
    before = Window.partitionBy("brand_name").orderBy("day").rowsBetween(-days_before, -1)
    n = F.col("negative_posts").cast("decimal(18,0)")
    summed = counted.withColumns({"_days": F.count("day").over(before), "_sum": F.sum(n).over(before), "_squares": F.sum(n * n).over(before)})
    wide = lambda c: c.cast("decimal(38,0)")
    # Both times days_before: the excess over the mean, and the deviation squared.
    excess = days_before * wide(n) - wide(F.col("_sum"))
    spread = days_before * wide(F.col("_squares")) - wide(F.col("_sum")) * wide(F.col("_sum"))
    return summed.where(F.col("_days") == days_before).select(
        "brand_name", "day", "negative_posts",
        (F.col("_sum").cast("double") / days_before).alias("usual"),
        (F.sqrt(spread.cast("double")) / days_before).alias("spread"),
        ((excess > 0) & (wide(excess) * wide(excess) > deviations**2 * wide(spread))).alias("is_alert"),
    )
