"""Alert once per post, as soon as a metric snapshot shows that it goes viral."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import baselines
from postlens.operators.advice import VIRAL_FACTOR
from postlens.streaming.common import append_tagged, first_per_key, for_each_batch, run_available, table_stream, tagged

ALERT_SCHEMA = "post_id long, snapshot_id long, sent_at timestamp, platform string, shares_count long, measured_rate double"
ALERT_COLUMNS = [c.split()[0] for c in ALERT_SCHEMA.split(", ")]


def viral_limits(posts: DataFrame) -> DataFrame:
    """(post_id, platform, least_rate, least_shares): what a snapshot of each post must exceed.

    The rate is the mean of the post's platform; without a platform, that of all posts.
    """
    overall = baselines.global_baselines(posts).select(F.struct("avg_engagement", "avg_shares")).scalar()
    means = baselines.platform_baselines(posts).select("platform", F.col("avg_engagement").alias("least_rate"))
    return posts.select("post_id", "platform").join(means, "platform", "left").select(
        "post_id", "platform", F.when(F.col("platform").isNull(), overall.getField("avg_engagement")).otherwise(F.col("least_rate")).alias("least_rate"),
        (overall.getField("avg_shares") * VIRAL_FACTOR).alias("least_shares"))


def stream_viral_alerts(spark: SparkSession, source: str, limits: DataFrame, out_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append an alert for the first viral snapshot of each post; return the alerts table.

    ``limits`` is a stored table like that of ``viral_limits``, fixed while the
    stream runs. Snapshots arrive in sent_at order. The streaming state
    remembers which posts have had their alert, so neither replayed nor later
    snapshots repeat it, also after a stop.
    """
    rate = F.try_divide(F.col("likes_count") + F.col("shares_count") + F.col("comments_count"), F.col("impressions"))
    measured = table_stream(spark, source, max_files_per_trigger).where("impressions > 0").withColumn("measured_rate", rate)
    viral = measured.join(limits, "post_id").where("measured_rate > least_rate and shares_count > least_shares")
    alerts = first_per_key(viral, "post_id", F.struct("sent_at", "snapshot_id"), ALERT_COLUMNS[1:])

    def save(batch: DataFrame, batch_id: int) -> None:
        append_tagged(batch, out_dir, batch_id)

    run_available(alerts.writeStream.outputMode("update").foreachBatch(for_each_batch(save)), checkpoint_dir)
    return tagged(spark, out_dir, ["post_id"], ALERT_SCHEMA).select(*ALERT_COLUMNS)
