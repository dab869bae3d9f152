"""DuckDB reference SQL for the engagement analytics."""

from postlens.sources.posts_sql import POSTS, clean_sql, mode_sql, rate_sql

ENGAGEMENT_GROUPING_SETS_SQL = POSTS + """
SELECT platform, day_of_week, language,
       CAST(grouping(platform) + 2 * grouping(day_of_week) + 4 * grouping(language) AS INTEGER) AS grouping_mask,
       count(*) AS post_count, avg(engagement_rate) AS avg_engagement
FROM posts
GROUP BY CUBE (platform, day_of_week, language)
HAVING (grouping(platform) = 1 OR platform IS NOT NULL)
   AND (grouping(day_of_week) = 1 OR day_of_week IS NOT NULL)
   AND (grouping(language) = 1 OR language IS NOT NULL)"""

CAMPAIGN_PERFORMANCE_SQL = POSTS + """
SELECT campaign_name, count(*) AS posts, sum(likes_count)::BIGINT AS total_likes,
       sum(shares_count)::BIGINT AS total_shares, sum(comments_count)::BIGINT AS total_comments,
       sum(impressions)::BIGINT AS total_impressions, avg(engagement_rate) AS avg_engagement,
       avg(toxicity_score) AS avg_toxicity
FROM posts WHERE campaign_name IS NOT NULL GROUP BY campaign_name"""

BRAND_PRODUCT_ROLLUP_SQL = POSTS + """
SELECT CASE grouping(brand_name, product_name) WHEN 0 THEN 'product' WHEN 1 THEN 'brand' ELSE 'all' END AS level,
       brand_name, product_name, count(*) AS post_count, sum(impressions)::BIGINT AS total_impressions,
       avg(engagement_rate) AS avg_engagement
FROM posts GROUP BY ROLLUP (brand_name, product_name)"""

TOP_POSTS_PER_PLATFORM_SQL = POSTS + """
SELECT platform, rank, post_id, engagement_rate FROM (
  SELECT platform, row_number() OVER (PARTITION BY platform ORDER BY engagement_rate DESC, post_id) AS rank,
         post_id, engagement_rate
  FROM posts WHERE platform IS NOT NULL AND engagement_rate IS NOT NULL)
WHERE rank <= 3"""

PLATFORM_ENGAGEMENT_QUARTILES_SQL = POSTS + """
SELECT platform, count(engagement_rate) AS non_null,
       quantile_cont(engagement_rate, 0.25) AS p25, quantile_cont(engagement_rate, 0.5) AS p50,
       quantile_cont(engagement_rate, 0.75) AS p75
FROM posts WHERE platform IS NOT NULL GROUP BY platform"""

SENTIMENT_EMOTION_MATRIX_SQL = POSTS + """
SELECT sentiment_label, emotion_type, count(*) AS post_count,
       avg(CASE WHEN isnan(sentiment_score) THEN NULL ELSE sentiment_score END) AS avg_sentiment
FROM posts GROUP BY sentiment_label, emotion_type"""

ENGAGEMENT_RATE_AUDIT_SQL = POSTS + """
SELECT post_id, stored_rate, recomputed_rate,
       CASE WHEN stored_rate IS NULL OR recomputed_rate IS NULL THEN 'not_computable'
            WHEN abs(stored_rate - recomputed_rate) <= 0.000001 + 0.001 * abs(recomputed_rate) THEN 'match'
            ELSE 'mismatch' END AS status
FROM (SELECT post_id, engagement_rate AS stored_rate,
             CASE WHEN likes_count IS NOT NULL AND shares_count IS NOT NULL AND comments_count IS NOT NULL
                   AND impressions > 0
                  THEN (likes_count + shares_count + comments_count) / impressions END AS recomputed_rate
      FROM posts)"""

EMOTION_SHARE_BY_PLATFORM_SQL = POSTS + """
SELECT platform, emotion_type, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY platform) AS share, avg(toxicity_score) AS avg_toxicity
FROM posts WHERE platform IS NOT NULL AND emotion_type IS NOT NULL GROUP BY platform, emotion_type"""

ACCOUNT_LEADERBOARD_SQL = POSTS + f"""
SELECT a.user_id, a.posts, a.total_impressions, a.avg_engagement, m.top_platform,
       row_number() OVER (ORDER BY a.posts DESC, a.user_id) AS rank
FROM (SELECT user_id, count(*) AS posts, sum(impressions)::BIGINT AS total_impressions,
             avg(engagement_rate) AS avg_engagement
      FROM posts GROUP BY user_id) a
LEFT JOIN {mode_sql('posts', ['user_id'], 'platform', 'top_platform')} m ON a.user_id = m.user_id"""

TOPIC_SENTIMENT_SUMMARY_SQL = POSTS + """
SELECT topic_category, count(*) AS posts,
       avg(CASE WHEN isnan(sentiment_score) THEN NULL ELSE sentiment_score END) AS avg_sentiment,
       count(*) FILTER (WHERE sentiment_label = 'Positive') / count(*) AS positive_share,
       avg(toxicity_score) AS avg_toxicity
FROM posts WHERE topic_category IS NOT NULL GROUP BY topic_category"""

CAMPAIGN_WEEKLY_REACH_SQL = POSTS + """
SELECT campaign_name, CAST(date_trunc('week', posted_at) AS DATE) AS week_start, count(*) AS posts,
       sum(impressions)::BIGINT AS total_impressions, avg(engagement_rate) AS avg_engagement
FROM posts WHERE campaign_name IS NOT NULL AND posted_at IS NOT NULL GROUP BY 1, 2"""

BRAND_BAD_BUZZ_DAYS_SQL = POSTS + """,
named AS (SELECT brand_name, CAST(posted_at AS DATE) AS day, sentiment_label FROM posts
          WHERE brand_name IS NOT NULL AND posted_at IS NOT NULL),
calendar AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM named),
daily AS (
  SELECT b.brand_name, c.day, CAST(count(n.day) AS HUGEINT) AS n
  FROM (SELECT DISTINCT brand_name FROM named) b CROSS JOIN calendar c
  LEFT JOIN named n ON n.brand_name = b.brand_name AND n.day = c.day AND n.sentiment_label = 'Negative'
  GROUP BY ALL),
summed AS (
  SELECT *, count(*) OVER w AS days, sum(n) OVER w AS s, sum(n * n) OVER w AS q
  FROM daily WINDOW w AS (PARTITION BY brand_name ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT brand_name, day, CAST(n AS BIGINT) AS negative_posts, s / 28 AS usual, sqrt((28 * q - s * s)::DOUBLE) / 28 AS spread,
       28 * n > s AND (28 * n - s) * (28 * n - s) > 9 * (28 * q - s * s) AS is_alert
FROM summed WHERE days = 28"""

CAMPAIGN_LIFT_SQL = POSTS + """,
complete AS (SELECT post_id, campaign_name, platform, day_of_week, language, engagement_rate FROM posts
             WHERE campaign_name IS NOT NULL AND platform IS NOT NULL AND day_of_week IS NOT NULL
               AND language IS NOT NULL AND engagement_rate IS NOT NULL),
judged AS (
  SELECT a.campaign_name, a.post_id, any_value(a.engagement_rate) AS rate, avg(b.engagement_rate) AS expected
  FROM complete a LEFT JOIN complete b ON a.platform = b.platform AND a.day_of_week = b.day_of_week
    AND a.language = b.language AND a.campaign_name <> b.campaign_name
  GROUP BY a.campaign_name, a.post_id)
SELECT campaign_name, count(*) AS posts, count(expected) AS matched_posts,
       avg(rate) FILTER (WHERE expected IS NOT NULL) AS avg_engagement, avg(expected) AS expected_engagement,
       CASE WHEN avg(expected) <> 0 THEN avg(rate) FILTER (WHERE expected IS NOT NULL) / avg(expected) END AS lift
FROM judged GROUP BY campaign_name"""

MONTHLY_RESTATEMENT_SQL = POSTS + f""",
months AS (SELECT DISTINCT date_trunc('month', posted_at) AS month FROM post_records WHERE posted_at IS NOT NULL),
known AS (
  SELECT m.month, r.post_id, r.posted_at, r.impressions, {rate_sql('r.engagement_rate')} AS rate,
         row_number() OVER (PARTITION BY m.month, r.post_id ORDER BY r.loaded_at DESC) AS n
  FROM months m JOIN post_records r ON r.loaded_at < m.month + INTERVAL 1 MONTH),
reported AS (SELECT * FROM known WHERE n = 1 AND date_trunc('month', posted_at) = month),
present AS (SELECT date_trunc('month', posted_at) AS month, post_id, impressions, engagement_rate AS rate
            FROM posts WHERE posted_at IS NOT NULL)
SELECT CAST(coalesce(r.month, p.month) AS DATE) AS month,
       count(r.post_id) AS reported_posts, count(p.post_id) AS current_posts,
       count(*) FILTER (WHERE r.post_id IS NULL) AS late_posts,
       sum(r.impressions)::BIGINT AS reported_impressions, sum(p.impressions)::BIGINT AS current_impressions,
       avg(r.rate) AS reported_engagement, avg(p.rate) AS current_engagement
FROM reported r FULL JOIN present p ON r.month = p.month AND r.post_id = p.post_id GROUP BY 1"""

_HARMONIZED = ("day_of_week", "platform", "language", "emotion_type", "campaign_name")


def _leading_sql(col: str) -> str:
    return f"""{col}_leading AS (
  SELECT {clean_sql(col)} AS key, {col} AS leading FROM posts WHERE {col} IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY {clean_sql(col)} ORDER BY count(*) DESC, {col}) = 1)"""


HARMONIZED_POSTS_SQL = POSTS + ", " + ", ".join(map(_leading_sql, _HARMONIZED)) + f"""
SELECT p.post_id, {", ".join(f"{c}_leading.leading AS {c}" for c in _HARMONIZED)},
       list_filter([{", ".join(f"CASE WHEN p.{c} <> {c}_leading.leading THEN '{c}' END" for c in _HARMONIZED)}],
                   lambda x: x IS NOT NULL) AS changed_fields
FROM posts p {" ".join(f"LEFT JOIN {c}_leading ON {c}_leading.key = {clean_sql(f'p.{c}')}" for c in _HARMONIZED)}"""
