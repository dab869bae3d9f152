"""Streaming jobs over post deliveries (post_records read in loaded_at order)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.rates import normalize_rate
from postlens.functions.text import clean_token, split_list
from postlens.operators.ordering import top_k_per_group
from postlens.plans import current_table
from postlens.plans.io import path_exists, read_batches
from postlens.schema import POST_RECORD_SCHEMA
from postlens.streaming.common import append_tagged, first_per_key, for_each_batch, run_available, table_stream, tagged

LATE_AFTER_HOURS = 48  # a post first loaded later than this after posting is late
LATE_AFTER = f"{LATE_AFTER_HOURS} hours"
HOUR_MICROS = 3_600_000_000


def delivery_order() -> list:
    return [F.col("loaded_at").desc()]


# --- current posts ----------------------------------------------------------------

def stream_post_upsert(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert each micro-batch of deliveries into the current-posts table; return the table.

    Each batch is reduced to the newest delivery per post and appended as a
    change set; reading takes the newest version per post over all change sets
    (see plans.current_table), so an older delivery never replaces a newer one
    and a replayed batch changes nothing.
    """
    deliveries = table_stream(spark, source, max_files_per_trigger)
    columns = deliveries.columns

    def upsert(batch: DataFrame, batch_id: int) -> None:
        current_table.append_changes(batch, table_dir, batch_id, "post_id", delivery_order())

    run_available(deliveries.writeStream.foreachBatch(for_each_batch(upsert)), checkpoint_dir)
    return current_table.read_current(spark, table_dir, "post_id", delivery_order(), columns, POST_RECORD_SCHEMA)


# --- first deliveries -------------------------------------------------------------

FIRST_COLUMNS = ("posted_at", "loaded_at", "platform", "hashtags", "engagement_rate")


def run_first_deliveries(spark: SparkSession, source: str, checkpoint_dir: str, handle_batch,
                         max_files_per_trigger: int | None = None) -> None:
    """Stream each post once, from its earliest delivery, and hand each micro-batch to ``handle_batch(df, batch_id)``.

    Of the deliveries only the columns that the jobs below need are read and kept.
    """
    deliveries = table_stream(spark, source, max_files_per_trigger)
    firsts = first_per_key(deliveries, "post_id", F.col("loaded_at"), FIRST_COLUMNS)
    run_available(firsts.writeStream.outputMode("update").foreachBatch(for_each_batch(handle_batch)), checkpoint_dir)


def _hashtags(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*keep, F.explode(split_list("hashtags")).alias("_tok")).select(
        *keep, clean_token("_tok").alias("hashtag")
    )


# --- running hashtag counts ---------------------------------------------------------

def stream_hashtag_counts(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running occurrences per hashtag over the first delivery of each post.

    Each micro-batch appends its count per hashtag; the running count of a tag
    is the sum over batches (a retried batch repeats identical rows, which the
    read collapses).
    """
    def count(batch: DataFrame, batch_id: int) -> None:
        counts = _hashtags(batch).where(F.col("hashtag").isNotNull()).groupBy("hashtag").agg(
            F.count(F.lit(1)).alias("occurrences"))
        append_tagged(counts, table_dir, batch_id)

    run_first_deliveries(spark, source, checkpoint_dir, count, max_files_per_trigger)
    return hashtag_totals(spark, table_dir)


def hashtag_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The running count of every hashtag."""
    rows = tagged(spark, table_dir, ["hashtag"], "hashtag string, occurrences long")
    return rows.groupBy("hashtag").agg(F.sum("occurrences").cast("long").alias("occurrences"))


# --- windows ------------------------------------------------------------------------

def on_time(df: DataFrame) -> DataFrame:
    """First deliveries loaded at most 48 hours after posting."""
    return df.where(
        F.col("posted_at").isNotNull()
        & (F.col("loaded_at") <= F.col("posted_at") + F.expr(f"INTERVAL {LATE_AFTER}"))
    )


class WindowCloser:
    """Emit event-time windows once no later delivery can change them.

    Deliveries arrive in loaded_at order and a post counts only if loaded
    within 48 hours of posting, so once the highest loaded_at processed (the
    mark) passes a window's end by 48 hours, the window is final. Each batch
    appends partial aggregates per window, records its mark, and writes the
    windows that closed since the previous mark (a range of window starts);
    the partials merge by sum. Boundaries are microseconds since 1970 in UTC, so
    no time zone or clock change shifts them.
    """

    def __init__(self, spark: SparkSession, out_dir: str, keys: list[str], window_hours: int,
                 partials: str):
        self.spark, self.out, self.keys, self.hours, self.schema = spark, out_dir, keys, window_hours, partials

    def partials(self) -> DataFrame:
        return read_batches(self.spark, f"{self.out}/partials", self.schema)

    def _boundary(self, mark):
        # Windows starting before this instant have ended at least 48 hours before the mark.
        return mark - (self.hours + LATE_AFTER_HOURS) * HOUR_MICROS

    def marks(self) -> DataFrame | None:
        path = f"{self.out}/marks"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def handle(self, partials: DataFrame, batch: DataFrame, batch_id: int, finish) -> None:
        append_tagged(partials, f"{self.out}/partials", batch_id)
        previous = self.marks()
        prev_boundary = None
        if previous is not None:
            prev_boundary = previous.where(F.col("batch_id") < batch_id).agg(F.max("boundary")).first()[0]
        mark = batch.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
        if mark is None:
            return
        boundary = self._boundary(mark)
        if prev_boundary is not None and boundary < prev_boundary:
            boundary = prev_boundary
        merged = self.merged(self.partials().where(F.col("batch_id") <= batch_id))
        closing = merged.where(F.unix_micros("window_start") < boundary)
        if prev_boundary is not None:
            closing = closing.where(F.unix_micros("window_start") >= prev_boundary)
        append_tagged(finish(closing), f"{self.out}/closed", batch_id)
        append_tagged(self.spark.createDataFrame([(boundary,)], "boundary long"), f"{self.out}/marks", batch_id)

    def merged(self, partials: DataFrame) -> DataFrame:
        rows = partials.dropDuplicates(["batch_id", *self.keys, "window_start"])
        return rows.groupBy(*self.keys, "window_start").agg(
            *[F.sum(c).alias(c) for c in partials.columns if c not in (*self.keys, "window_start", "batch_id")]
        )

    def result(self, finish, unique: list[str]) -> DataFrame:
        """Closed windows, plus the windows still open when the replay ended."""
        closed = tagged(self.spark, f"{self.out}/closed", unique, finish(self.merged(self.partials())).schema).drop("batch_id").dropDuplicates(unique)
        marks = self.marks()
        last = marks.agg(F.max("boundary")).first()[0] if marks is not None else None
        merged = self.merged(self.partials())
        still_open = merged if last is None else merged.where(F.unix_micros("window_start") >= last)
        return closed.unionByName(finish(still_open))


def _hourly_partials(batch: DataFrame) -> DataFrame:
    counted = on_time(batch).where(F.col("platform").isNotNull())
    rate = normalize_rate("engagement_rate")
    return counted.groupBy("platform", F.window("posted_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum(rate).alias("rate_sum"), F.count(rate).alias("rate_n")
    )


def _hourly_finish(merged: DataFrame) -> DataFrame:
    return merged.select(
        "platform", "window_start", F.col("posts").cast("long").alias("posts"),
        (F.col("rate_sum") / F.col("rate_n")).alias("avg_engagement"),
    )


def stream_platform_hourly_engagement(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly posts and mean engagement per platform, each window written once it is final."""
    closer = WindowCloser(spark, out_dir, ["platform"], 1,
                          "platform string, window_start timestamp, posts long, rate_sum double, rate_n long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        closer.handle(_hourly_partials(batch), batch, batch_id, _hourly_finish)

    run_first_deliveries(spark, source, checkpoint_dir, handle, max_files_per_trigger)
    return closer.result(_hourly_finish, ["platform", "window_start"])


def _trending_partials(batch: DataFrame) -> DataFrame:
    tags = _hashtags(on_time(batch), keep=("posted_at",)).where(
        F.col("hashtag").isNotNull() & (F.col("hashtag") != "")
    )
    return tags.groupBy("hashtag", F.window("posted_at", "24 hours", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def _top3(merged: DataFrame) -> DataFrame:
    best = top_k_per_group(merged, ["window_start"], [F.col("occurrences").desc(), F.col("hashtag").asc()], 3)
    return best.select("window_start", "rank", "hashtag", F.col("occurrences").cast("long").alias("occurrences"))


def stream_trending_hashtags(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Top three hashtags per sliding 24-hour window (hourly starts), written once final."""
    closer = WindowCloser(spark, out_dir, ["hashtag"], 24, "hashtag string, window_start timestamp, occurrences long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        closer.handle(_trending_partials(batch), batch, batch_id, _top3)

    run_first_deliveries(spark, source, checkpoint_dir, handle, max_files_per_trigger)
    return closer.result(_top3, ["window_start", "rank"])
