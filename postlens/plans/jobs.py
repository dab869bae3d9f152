"""Batch jobs over a data folder holding the post tables.

Every function takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir``
holds ``post_records.parquet``, ``metric_snapshots.parquet``,
``post_csv_exports.parquet`` and ``planned_posts.parquet``. Jobs that must
keep side tables write them under a fresh run folder (session.new_run_dir).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import analytics, bad_buzz, baselines, campaign_lift as lift, consolidate, harmonize, prepare, profile, rankings
from postlens.operators import reach, restatement, sketches, snapshots, tags
from postlens.plans import current_table
from postlens.plans.io import path_exists, write_table
from postlens.schema import POST_COLUMNS, POST_RECORD_SCHEMA
from postlens.session import new_run_dir
from postlens.sources import csv_exports, tables
from postlens.sources import posts as post_source


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts table: newest delivery per post, rates normalised once."""
    return post_source.load_posts(tables.post_records(spark, data_dir))


# --- load and prepare ------------------------------------------------------

def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the posts table and its hashtag and keyword token tables; return the posts."""
    run = new_run_dir(spark, "load_posts")
    current = write_table(posts(spark, data_dir), f"{run}/posts")
    write_table(prepare.explode_hashtags(current), f"{run}/hashtag_tokens")
    write_table(prepare.explode_keywords(current), f"{run}/keyword_tokens")
    return current


def normalize_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.rate_view(tables.post_records(spark, data_dir))


def explode_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.explode_hashtags(posts(spark, data_dir))


def explode_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.explode_keywords(posts(spark, data_dir))


def primary_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.primary_tags(posts(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.training_set(posts(spark, data_dir))


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.language_labels(posts(spark, data_dir))


def language_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.language_codes(tables.planned_posts(spark, data_dir))


def text_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.text_snippets(posts(spark, data_dir))


def preview_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview_posts(posts(spark, data_dir))


# --- profile ----------------------------------------------------------------

def dataset_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.dataset_kpis(posts(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_summary(posts(spark, data_dir))


def platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.platform_share(posts(spark, data_dir))


def day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.day_counts(posts(spark, data_dir))


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.language_counts(posts(spark, data_dir))


# --- rankings ---------------------------------------------------------------

def top_posts_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_posts_by_engagement(posts(spark, data_dir))


def top_posts_by_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_posts_by_likes(posts(spark, data_dir))


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_hashtags(posts(spark, data_dir))


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_keywords(posts(spark, data_dir))


def golden_combo(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.golden_combo(posts(spark, data_dir))


def _ranked_tables(current: DataFrame) -> dict[str, DataFrame]:
    return {
        "day_counts": profile.day_counts(current),
        "top_posts_by_engagement": rankings.top_posts_by_engagement(current),
        "top_posts_by_likes": rankings.top_posts_by_likes(current),
        "language_counts": profile.language_counts(current),
        "top_hashtags": rankings.top_hashtags(current),
        "top_keywords": rankings.top_keywords(current),
    }


def ranking_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    current = write_table(posts(spark, data_dir), f"{new_run_dir(spark, 'ranking_highlights')}/posts")
    t = _ranked_tables(current)
    return rankings.ranking_highlights(
        t["day_counts"], t["top_posts_by_engagement"], t["top_posts_by_likes"],
        t["language_counts"], t["top_hashtags"], t["top_keywords"],
    )


# --- baselines --------------------------------------------------------------

def global_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.global_baselines(posts(spark, data_dir))


def platform_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.platform_baselines(posts(spark, data_dir))


def platform_day_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.platform_day_engagement(posts(spark, data_dir))


def platform_language_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.platform_language_engagement(posts(spark, data_dir))


def keyword_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.keyword_engagement(posts(spark, data_dir))


# --- analytics --------------------------------------------------------------

def engagement_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.engagement_grouping_sets(posts(spark, data_dir))


def campaign_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.campaign_weekly_reach(posts(spark, data_dir))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.campaign_performance(posts(spark, data_dir))


def brand_product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.brand_product_rollup(posts(spark, data_dir))


def top_posts_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_posts_per_platform(posts(spark, data_dir))


def platform_engagement_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.platform_engagement_quartiles(posts(spark, data_dir))


def sentiment_emotion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sentiment_emotion_matrix(posts(spark, data_dir))


def engagement_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.engagement_rate_audit(posts(spark, data_dir))


def emotion_share_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.emotion_share_by_platform(posts(spark, data_dir))


def account_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.account_leaderboard(posts(spark, data_dir))


def topic_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.topic_sentiment_summary(posts(spark, data_dir))


def brand_bad_buzz_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return bad_buzz.bad_buzz_days(posts(spark, data_dir))


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement of each campaign against comparable posts of other campaigns."""
    return lift.campaign_lift(posts(spark, data_dir))


def monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's figures as reported at its end and as known today."""
    return restatement.monthly_restatement(tables.post_records(spark, data_dir))


def harmonized_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with one spelling per value; writes the table of variants and their replacements."""
    run = new_run_dir(spark, "harmonized_posts")
    current = write_table(posts(spark, data_dir).select("post_id", *harmonize.HARMONIZED), f"{run}/posts")
    return harmonize.harmonize(current, write_table(harmonize.spelling_variants(current), f"{run}/variants"))


def hashtag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.hashtag_engagement(posts(spark, data_dir))


def keyword_platform_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.keyword_platform_engagement(posts(spark, data_dir))


def weekly_keyword_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.weekly_keyword_trend(posts(spark, data_dir))


def top_hashtags_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.top_hashtags_per_platform(posts(spark, data_dir))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.hashtag_pairs(posts(spark, data_dir))


def hashtag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.hashtag_clusters(tags.hashtag_pairs(posts(spark, data_dir)))


def hashtag_cluster_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    current = posts(spark, data_dir)
    return tags.hashtag_cluster_engagement(current, tags.hashtag_clusters(tags.hashtag_pairs(current)))


def keyword_cooccurrence_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of keywords that posts use together."""
    return tags.keyword_clusters(posts(spark, data_dir))


def hashtag_clusters_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.hashtag_clusters_by_platform(posts(spark, data_dir))


def approx_distinct_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_per_platform(posts(spark, data_dir))


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_engagement_quantiles(posts(spark, data_dir))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_hashtags(posts(spark, data_dir))


# --- current tables and snapshots -------------------------------------------

def delivery_order() -> list:
    """Newest delivery first."""
    return [F.col("loaded_at").desc()]


CURRENT_POST_COLUMNS = [*POST_COLUMNS, "loaded_at"]


def post_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into a fresh current-posts table and read it back."""
    table = f"{new_run_dir(spark, 'post_delivery_merge')}/current_posts"
    current_table.append_changes(tables.post_records(spark, data_dir), table, 0, "post_id", delivery_order())
    return current_table.read_current(spark, table, "post_id", delivery_order(), CURRENT_POST_COLUMNS,
                                      POST_RECORD_SCHEMA)


def snapshot_latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.latest_metrics(tables.metric_snapshots(spark, data_dir))


def snapshot_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.snapshot_growth(tables.metric_snapshots(spark, data_dir))


def reach_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions that growing posts will have a week after posting."""
    return reach.project_reach(tables.metric_snapshots(spark, data_dir), posts(spark, data_dir))


def snapshot_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots with post context; snapshots of unknown posts go to a quarantine table."""
    current = post_source.latest_deliveries(tables.post_records(spark, data_dir))
    enriched, unknown = snapshots.enrich_snapshots(tables.metric_snapshots(spark, data_dir), current)
    write_table(unknown, f"{new_run_dir(spark, 'snapshot_enrichment')}/unknown_post_snapshots")
    return enriched


# --- CSV exports --------------------------------------------------------------

def csv_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every export file; write the typed rows and the quarantined records."""
    run = new_run_dir(spark, "csv_export_ingest")
    files = tables.post_csv_exports(spark, data_dir)
    # Parse once; both tables are written from the cached verdicts.
    judged = csv_exports.judge_exports(files).persist()
    accepted, quarantined = csv_exports.split_judged(judged)
    write_table(quarantined, f"{run}/quarantine")
    parsed = write_table(accepted.drop("exported_at"), f"{run}/parsed_posts")
    judged.unpersist()
    return parsed


def csv_upsert_order() -> list:
    """Newest export first; ties to the greater export_id, then the later record."""
    return [F.col("exported_at").desc(), F.col("export_id").desc(), F.col("row_number").desc()]


CSV_CURRENT_COLUMNS = ["post_id", "export_id", "exported_at", *POST_COLUMNS[1:]]


def apply_csv_exports(spark: SparkSession, exports: DataFrame, table_dir: str, batch_id: int) -> None:
    """Upsert the files of ``exports`` not applied before into the current CSV posts table.

    Applied export ids are logged under ``<table_dir>/applied_files`` after
    their rows are written, so a restart skips them; a file re-applied after a
    crash between the two writes only adds identical rows.
    """
    applied_dir = f"{table_dir}/applied_files"
    fresh = exports
    if path_exists(spark, applied_dir):
        fresh = exports.join(spark.read.parquet(applied_dir), "export_id", "left_anti")
    fresh = fresh.dropDuplicates(["export_id"])
    accepted, _ = csv_exports.parse_exports(fresh)
    keyed = accepted.where(F.col("post_id").isNotNull())
    current_table.append_changes(keyed, f"{table_dir}/changes", batch_id, "post_id", csv_upsert_order())
    fresh.select("export_id").write.mode("append").parquet(applied_dir)


def csv_posts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post over all export files, the newest export winning."""
    table = f"{new_run_dir(spark, 'csv_posts_upsert')}/csv_posts"
    apply_csv_exports(spark, tables.post_csv_exports(spark, data_dir), table, 0)
    return current_table.read_current(spark, f"{table}/changes", "post_id", csv_upsert_order(), CSV_CURRENT_COLUMNS,
                                      csv_exports.ACCEPTED_WITH_TIME_SCHEMA)


def consolidated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one table of posts from deliveries, CSV exports and metric snapshots."""
    merged = consolidate.consolidate_posts(
        post_delivery_merge(spark, data_dir), csv_posts_upsert(spark, data_dir), snapshot_latest_metrics(spark, data_dir))
    return write_table(merged, f"{new_run_dir(spark, 'consolidated_posts')}/posts")
