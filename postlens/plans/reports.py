"""Report jobs: write the tables behind a dashboard page and return its headline table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import baselines, profile, rankings
from postlens.plans.io import write_table
from postlens.session import new_run_dir
from postlens.sources import posts as post_source
from postlens.sources import tables


def _current(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """The posts table, written once per report so every side table reads the same files."""
    return write_table(post_source.load_posts(tables.post_records(spark, data_dir)), f"{run}/posts")


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "overview_report")
    current = _current(spark, data_dir, run)
    write_table(profile.numeric_summary(current), f"{run}/numeric_summary")
    write_table(profile.platform_share(current), f"{run}/platform_share")
    write_table(profile.preview_posts(current), f"{run}/preview_posts")
    return write_table(profile.dataset_kpis(current), f"{run}/dataset_kpis")


def rankings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "rankings_report")
    current = _current(spark, data_dir, run)
    ranked = {
        "day_counts": profile.day_counts(current),
        "top_posts_by_engagement": rankings.top_posts_by_engagement(current),
        "top_posts_by_likes": rankings.top_posts_by_likes(current),
        "language_counts": profile.language_counts(current),
        "top_hashtags": rankings.top_hashtags(current),
        "top_keywords": rankings.top_keywords(current),
    }
    written = {name: write_table(df, f"{run}/{name}") for name, df in ranked.items()}
    highlights = rankings.ranking_highlights(
        written["day_counts"], written["top_posts_by_engagement"], written["top_posts_by_likes"],
        written["language_counts"], written["top_hashtags"], written["top_keywords"],
    )
    return write_table(highlights, f"{run}/ranking_highlights")


def baseline_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "baseline_refresh")
    current = _current(spark, data_dir, run)
    write_table(baselines.global_baselines(current), f"{run}/global_baselines")
    write_table(baselines.platform_day_engagement(current), f"{run}/platform_day_engagement")
    write_table(baselines.platform_language_engagement(current), f"{run}/platform_language_engagement")
    write_table(baselines.keyword_engagement(current), f"{run}/keyword_engagement")
    write_table(rankings.golden_combo(current), f"{run}/golden_combo")
    return write_table(baselines.platform_baselines(current), f"{run}/platform_baselines")
