"""DuckDB reference SQL for the baseline queries."""

from postlens.sources.posts_sql import POSTS, POSTS_WITH_TOKENS, mode_sql

GLOBAL_BASELINES_SQL = POSTS + f"""
SELECT avg(engagement_rate) AS avg_engagement, avg(toxicity_score) AS avg_toxicity,
       avg(shares_count) AS avg_shares, avg(comments_count) AS avg_comments,
       avg(impressions) AS avg_impressions,
       (SELECT top_day FROM {mode_sql('posts', [], 'day_of_week', 'top_day')}) AS top_day
FROM posts"""

PLATFORM_BASELINES_SQL = POSTS + f"""
SELECT a.platform, a.avg_engagement, a.avg_toxicity, m.top_day
FROM (SELECT platform, avg(engagement_rate) AS avg_engagement, avg(toxicity_score) AS avg_toxicity
      FROM posts WHERE platform IS NOT NULL GROUP BY platform) a
LEFT JOIN {mode_sql('posts', ['platform'], 'day_of_week', 'top_day')} m ON a.platform = m.platform"""

PLATFORM_DAY_ENGAGEMENT_SQL = POSTS + """
SELECT platform, day_of_week, avg(engagement_rate) AS avg_engagement, count(*) AS post_count
FROM posts WHERE platform IS NOT NULL AND day_of_week IS NOT NULL GROUP BY platform, day_of_week"""

PLATFORM_LANGUAGE_ENGAGEMENT_SQL = POSTS + """
SELECT platform, language, avg(engagement_rate) AS avg_engagement, count(*) AS post_count
FROM posts WHERE platform IS NOT NULL AND language IS NOT NULL GROUP BY platform, language"""

KEYWORD_ENGAGEMENT_SQL = POSTS_WITH_TOKENS + """
SELECT keyword, count(*) AS occurrences, avg(engagement_rate) AS avg_engagement
FROM keyword_tokens WHERE keyword IS NOT NULL GROUP BY keyword"""
