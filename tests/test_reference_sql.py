"""Each batch query agrees with an independent DuckDB formulation of it."""

import pytest

from postlens.operators import (
    analytics_sql,
    baselines_sql,
    prepare_sql,
    profile_sql,
    rankings_sql,
    snapshots_sql,
    tags_sql,
)
from postlens.operators import forecast_sql
from postlens.plans import forecasting, jobs
from postlens.streaming import jobs as streams
from postlens.streaming import streams_sql
from tests.compare import assert_same_rows

CASES = {
    "load_posts": (jobs.posts, prepare_sql.LOAD_POSTS_SQL),
    "normalize_rates": (jobs.normalize_rates, prepare_sql.NORMALIZE_RATES_SQL),
    "explode_hashtags": (jobs.explode_hashtags, prepare_sql.EXPLODE_HASHTAGS_SQL),
    "explode_keywords": (jobs.explode_keywords, prepare_sql.EXPLODE_KEYWORDS_SQL),
    "primary_tags": (jobs.primary_tags, prepare_sql.PRIMARY_TAGS_SQL),
    "training_set": (jobs.training_set, prepare_sql.TRAINING_SET_SQL),
    "language_labels": (jobs.language_labels, prepare_sql.LANGUAGE_LABELS_SQL),
    "language_codes": (jobs.language_codes, prepare_sql.LANGUAGE_CODES_SQL),
    "text_snippets": (jobs.text_snippets, prepare_sql.TEXT_SNIPPETS_SQL),
    "preview_posts": (jobs.preview_posts, prepare_sql.PREVIEW_POSTS_SQL),
    "dataset_kpis": (jobs.dataset_kpis, profile_sql.DATASET_KPIS_SQL),
    "numeric_summary": (jobs.numeric_summary, profile_sql.NUMERIC_SUMMARY_SQL),
    "platform_share": (jobs.platform_share, profile_sql.PLATFORM_SHARE_SQL),
    "day_counts": (jobs.day_counts, profile_sql.DAY_COUNTS_SQL),
    "language_counts": (jobs.language_counts, profile_sql.LANGUAGE_COUNTS_SQL),
    "top_posts_by_engagement": (jobs.top_posts_by_engagement, rankings_sql.TOP_POSTS_BY_ENGAGEMENT_SQL),
    "top_posts_by_likes": (jobs.top_posts_by_likes, rankings_sql.TOP_POSTS_BY_LIKES_SQL),
    "top_hashtags": (jobs.top_hashtags, rankings_sql.TOP_HASHTAGS_SQL),
    "top_keywords": (jobs.top_keywords, rankings_sql.TOP_KEYWORDS_SQL),
    "golden_combo": (jobs.golden_combo, rankings_sql.GOLDEN_COMBO_SQL),
    "global_baselines": (jobs.global_baselines, baselines_sql.GLOBAL_BASELINES_SQL),
    "platform_baselines": (jobs.platform_baselines, baselines_sql.PLATFORM_BASELINES_SQL),
    "platform_day_engagement": (jobs.platform_day_engagement, baselines_sql.PLATFORM_DAY_ENGAGEMENT_SQL),
    "platform_language_engagement": (jobs.platform_language_engagement,
                                     baselines_sql.PLATFORM_LANGUAGE_ENGAGEMENT_SQL),
    "keyword_engagement": (jobs.keyword_engagement, baselines_sql.KEYWORD_ENGAGEMENT_SQL),
    "engagement_grouping_sets": (jobs.engagement_grouping_sets, analytics_sql.ENGAGEMENT_GROUPING_SETS_SQL),
    "campaign_performance": (jobs.campaign_performance, analytics_sql.CAMPAIGN_PERFORMANCE_SQL),
    "campaign_weekly_reach": (jobs.campaign_weekly_reach, analytics_sql.CAMPAIGN_WEEKLY_REACH_SQL),
    "brand_product_rollup": (jobs.brand_product_rollup, analytics_sql.BRAND_PRODUCT_ROLLUP_SQL),
    "top_posts_per_platform": (jobs.top_posts_per_platform, analytics_sql.TOP_POSTS_PER_PLATFORM_SQL),
    "platform_engagement_quartiles": (jobs.platform_engagement_quartiles,
                                      analytics_sql.PLATFORM_ENGAGEMENT_QUARTILES_SQL),
    "sentiment_emotion_matrix": (jobs.sentiment_emotion_matrix, analytics_sql.SENTIMENT_EMOTION_MATRIX_SQL),
    "engagement_rate_audit": (jobs.engagement_rate_audit, analytics_sql.ENGAGEMENT_RATE_AUDIT_SQL),
    "emotion_share_by_platform": (jobs.emotion_share_by_platform, analytics_sql.EMOTION_SHARE_BY_PLATFORM_SQL),
    "account_leaderboard": (jobs.account_leaderboard, analytics_sql.ACCOUNT_LEADERBOARD_SQL),
    "topic_sentiment_summary": (jobs.topic_sentiment_summary, analytics_sql.TOPIC_SENTIMENT_SUMMARY_SQL),
    "brand_bad_buzz_days": (jobs.brand_bad_buzz_days, analytics_sql.BRAND_BAD_BUZZ_DAYS_SQL),
    "campaign_lift": (jobs.campaign_lift, analytics_sql.CAMPAIGN_LIFT_SQL),
    "monthly_restatement": (jobs.monthly_restatement, analytics_sql.MONTHLY_RESTATEMENT_SQL),
    "harmonized_posts": (jobs.harmonized_posts, analytics_sql.HARMONIZED_POSTS_SQL),
    "keyword_cooccurrence_clusters": (jobs.keyword_cooccurrence_clusters, tags_sql.KEYWORD_CLUSTERS_SQL),
    "reach_projection": (jobs.reach_projection, snapshots_sql.REACH_PROJECTION_SQL),
    "companion_hashtags": (forecasting.companion_hashtags, forecast_sql.COMPANION_HASHTAGS_SQL),
    "hashtag_engagement": (jobs.hashtag_engagement, tags_sql.HASHTAG_ENGAGEMENT_SQL),
    "keyword_platform_engagement": (jobs.keyword_platform_engagement, tags_sql.KEYWORD_PLATFORM_ENGAGEMENT_SQL),
    "weekly_keyword_trend": (jobs.weekly_keyword_trend, tags_sql.WEEKLY_KEYWORD_TREND_SQL),
    "top_hashtags_per_platform": (jobs.top_hashtags_per_platform, tags_sql.TOP_HASHTAGS_PER_PLATFORM_SQL),
    "hashtag_pairs": (jobs.hashtag_pairs, tags_sql.HASHTAG_PAIRS_SQL),
    "hashtag_clusters": (jobs.hashtag_clusters, tags_sql.HASHTAG_CLUSTERS_SQL),
    "hashtag_clusters_by_platform": (jobs.hashtag_clusters_by_platform, tags_sql.HASHTAG_CLUSTERS_BY_PLATFORM_SQL),
    "hashtag_cluster_engagement": (jobs.hashtag_cluster_engagement, tags_sql.HASHTAG_CLUSTER_ENGAGEMENT_SQL),
    "snapshot_latest_metrics": (jobs.snapshot_latest_metrics, snapshots_sql.SNAPSHOT_LATEST_METRICS_SQL),
    "snapshot_growth": (jobs.snapshot_growth, snapshots_sql.SNAPSHOT_GROWTH_SQL),
    "snapshot_enrichment": (jobs.snapshot_enrichment, snapshots_sql.SNAPSHOT_ENRICHMENT_SQL),
    "post_delivery_merge": (jobs.post_delivery_merge, snapshots_sql.POST_DELIVERY_MERGE_SQL),
    "ranking_highlights": (jobs.ranking_highlights, rankings_sql.RANKING_HIGHLIGHTS_SQL),
    "validate_candidates": (forecasting.validate_candidates, forecast_sql.VALIDATE_CANDIDATES_SQL),
    "feature_domains": (forecasting.feature_domains, forecast_sql.FEATURE_DOMAINS_SQL),
    "encode_features": (forecasting.encode_features, forecast_sql.ENCODE_FEATURES_SQL),
    "similar_past_posts": (forecasting.similar_past_posts, forecast_sql.SIMILAR_PAST_POSTS_SQL),
    "stream_viral_alerts": (streams.stream_viral_alerts, streams_sql.STREAM_VIRAL_ALERTS_SQL),
    "stream_post_upsert": (streams.stream_post_upsert, snapshots_sql.POST_DELIVERY_MERGE_SQL),
    "stream_hashtag_counts": (streams.stream_hashtag_counts, streams_sql.STREAM_HASHTAG_COUNTS_SQL),
    "stream_platform_hourly_engagement": (streams.stream_platform_hourly_engagement,
                                          streams_sql.STREAM_PLATFORM_HOURLY_ENGAGEMENT_SQL),
    "stream_trending_hashtags": (streams.stream_trending_hashtags, streams_sql.STREAM_TRENDING_HASHTAGS_SQL),
    "snapshot_latest_metrics_stream": (streams.snapshot_latest_metrics, snapshots_sql.SNAPSHOT_LATEST_METRICS_SQL),
    "snapshot_growth_stream": (streams.snapshot_growth, snapshots_sql.SNAPSHOT_GROWTH_SQL),
    "snapshot_enrichment_stream": (streams.snapshot_enrichment, snapshots_sql.SNAPSHOT_ENRICHMENT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = data_root / folder
    assert_same_rows(job(spark, str(data_dir)), data_dir, sql)
