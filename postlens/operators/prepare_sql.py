"""DuckDB reference SQL for the per-post preparation queries."""

from postlens.functions.labels import LANGUAGE_LABELS
from postlens.sources.posts_sql import POSTS, POSTS_WITH_TOKENS, TRAINING, language_label_sql, primary_sql, rate_sql

LOAD_POSTS_SQL = POSTS + "\nSELECT * FROM posts"

NORMALIZE_RATES_SQL = f"""
SELECT post_id, loaded_at, {rate_sql('engagement_rate')} AS engagement_rate,
       {rate_sql('toxicity_score')} AS toxicity_score
FROM post_records"""

EXPLODE_HASHTAGS_SQL = POSTS_WITH_TOKENS + "\nSELECT post_id, position, hashtag FROM hashtag_tokens"

EXPLODE_KEYWORDS_SQL = POSTS_WITH_TOKENS + "\nSELECT post_id, position, keyword FROM keyword_tokens"

PRIMARY_TAGS_SQL = POSTS + f"""
SELECT post_id, {primary_sql('keywords')} AS primary_keyword, {primary_sql('hashtags')} AS primary_hashtag
FROM posts"""

TRAINING_SET_SQL = TRAINING + "\nSELECT * FROM training"

LANGUAGE_LABELS_SQL = POSTS + f"""
SELECT post_id, language, {language_label_sql('language')} AS language_label FROM posts"""


def _language_code_sql(col: str) -> str:
    cases = " ".join(f"WHEN '{v}' THEN '{k}'" for k, v in LANGUAGE_LABELS.items())
    return f"CASE {col} {cases} ELSE {col} END"


LANGUAGE_CODES_SQL = f"""
SELECT candidate_id, language, {_language_code_sql('language')} AS language_code FROM planned_posts"""

TEXT_SNIPPETS_SQL = POSTS + """
SELECT post_id, substring(text_content, 1, 60) || '...' AS snippet_60,
       substring(text_content, 1, 40) || '...' AS snippet_40
FROM posts"""

PREVIEW_POSTS_SQL = POSTS + "\nSELECT * FROM posts ORDER BY post_id LIMIT 5"
