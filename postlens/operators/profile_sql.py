"""DuckDB reference SQL for the profile queries."""

from postlens.schema import NUMERIC_COLUMNS
from postlens.sources.posts_sql import POSTS, language_label_sql, mode_sql

DATASET_KPIS_SQL = POSTS + f"""
SELECT (SELECT count(*) FROM posts) AS total_posts,
       (SELECT top_platform FROM {mode_sql('posts', [], 'platform', 'top_platform')}) AS top_platform,
       (SELECT count(DISTINCT language) FROM posts) AS language_count,
       (SELECT top_day FROM {mode_sql('posts', [], 'day_of_week', 'top_day')}) AS top_day"""

_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL "
    f"ELSE CAST({c} AS DOUBLE) END AS value FROM posts"
    for c in NUMERIC_COLUMNS
)
_ORDER = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(NUMERIC_COLUMNS))

NUMERIC_SUMMARY_SQL = POSTS + f""", long AS ({_LONG})
SELECT column_name, count(value) AS non_null, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY column_name ORDER BY CASE column_name {_ORDER} END"""

PLATFORM_SHARE_SQL = POSTS + """
SELECT platform, count(*) AS post_count,
       count(*) / (SELECT count(*) FROM posts WHERE platform IS NOT NULL) AS share
FROM posts WHERE platform IS NOT NULL GROUP BY platform"""

DAY_COUNTS_SQL = POSTS + """
SELECT day_of_week, count(*) AS post_count,
       row_number() OVER (ORDER BY count(*) DESC, day_of_week) AS rank
FROM posts WHERE day_of_week IS NOT NULL GROUP BY day_of_week"""

LANGUAGE_COUNTS_SQL = POSTS + f"""
SELECT language, {language_label_sql('language')} AS language_label, count(*) AS post_count,
       row_number() OVER (ORDER BY count(*) DESC, language) AS rank
FROM posts WHERE language IS NOT NULL GROUP BY language"""
