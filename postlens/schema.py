"""Column names and schemas of the post tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The six model features, in encoding order.
FEATURES = (
    "day_of_week",
    "language",
    "platform",
    "primary_keyword",
    "primary_hashtag",
    "campaign_name",
)

# The six regression targets, in model order, and the classification label.
TARGETS = (
    "likes_count",
    "shares_count",
    "comments_count",
    "toxicity_score",
    "impressions",
    "engagement_rate",
)
LABEL = "emotion_type"

# Prediction column for each regression target.
PREDICTION_COLUMNS = {
    "likes_count": "pred_likes",
    "shares_count": "pred_shares",
    "comments_count": "pred_comments",
    "toxicity_score": "pred_toxicity",
    "impressions": "pred_impressions",
    "engagement_rate": "pred_engagement",
}
EMOTION_PREDICTION = "pred_emotion"

NUMERIC_COLUMNS = (
    "sentiment_score",
    "toxicity_score",
    "likes_count",
    "shares_count",
    "comments_count",
    "impressions",
    "engagement_rate",
)

_S, _D, _L, _TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType()

# Post columns as exports deliver them (post_records adds loaded_at).
POST_FIELDS = (
    ("post_id", _L),
    ("posted_at", _TS),
    ("user_id", _L),
    ("day_of_week", _S),
    ("platform", _S),
    ("location", _S),
    ("language", _S),
    ("text_content", _S),
    ("hashtags", _S),
    ("keywords", _S),
    ("topic_category", _S),
    ("sentiment_score", _D),
    ("sentiment_label", _S),
    ("emotion_type", _S),
    ("toxicity_score", _D),
    ("likes_count", _L),
    ("shares_count", _L),
    ("comments_count", _L),
    ("impressions", _L),
    ("engagement_rate", _D),
    ("brand_name", _S),
    ("product_name", _S),
    ("campaign_name", _S),
)
POST_COLUMNS = tuple(name for name, _ in POST_FIELDS)

POST_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in POST_FIELDS])
POST_RECORD_SCHEMA = T.StructType(
    [*POST_SCHEMA.fields, T.StructField("loaded_at", _TS, False)]
)

METRIC_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", _L, False),
        T.StructField("post_id", _L, False),
        T.StructField("captured_at", _TS, False),
        T.StructField("sent_at", _TS, False),
        T.StructField("likes_count", _L, True),
        T.StructField("shares_count", _L, True),
        T.StructField("comments_count", _L, True),
        T.StructField("impressions", _L, True),
    ]
)

CSV_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("export_id", _L, False),
        T.StructField("file_name", _S, False),
        T.StructField("exported_at", _TS, False),
        T.StructField("content", _S, False),
    ]
)

PLANNED_POST_SCHEMA = T.StructType(
    [
        T.StructField("candidate_id", _L, False),
        T.StructField("submitted_at", _TS, False),
        *[T.StructField(f, _S, True) for f in FEATURES],
    ]
)
