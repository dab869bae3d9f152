"""DuckDB reference SQL for the ranking queries."""

from postlens.sources.posts_sql import POSTS, POSTS_WITH_TOKENS, language_label_sql


def _top_posts(metric: str) -> str:
    return POSTS + f"""
SELECT row_number() OVER (ORDER BY {metric} DESC, post_id) AS rank, post_id, text_content, {metric},
       platform, substring(text_content, 1, 60) || '...' AS snippet
FROM posts WHERE {metric} IS NOT NULL ORDER BY {metric} DESC, post_id LIMIT 10"""


TOP_POSTS_BY_ENGAGEMENT_SQL = _top_posts("engagement_rate")
TOP_POSTS_BY_LIKES_SQL = _top_posts("likes_count")


def _top_tokens(token: str) -> str:
    return POSTS_WITH_TOKENS + f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, {token}) AS rank, {token}, count(*) AS occurrences
FROM {token}_tokens WHERE {token} IS NOT NULL GROUP BY {token}
ORDER BY rank LIMIT 10"""


TOP_HASHTAGS_SQL = _top_tokens("hashtag")
TOP_KEYWORDS_SQL = _top_tokens("keyword")

GOLDEN_COMBO_SQL = POSTS + f"""
SELECT platform, day_of_week, language, {language_label_sql('language')} AS language_label,
       avg(engagement_rate) AS avg_engagement
FROM posts
WHERE platform IS NOT NULL AND day_of_week IS NOT NULL AND language IS NOT NULL
GROUP BY platform, day_of_week, language
HAVING avg(engagement_rate) IS NOT NULL
ORDER BY avg_engagement DESC, platform, day_of_week, language LIMIT 1"""


RANKING_HIGHLIGHTS_SQL = POSTS_WITH_TOKENS + f""",
days AS (SELECT day_of_week, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, day_of_week) AS r
         FROM posts WHERE day_of_week IS NOT NULL GROUP BY day_of_week),
langs AS (SELECT {language_label_sql('language')} AS label, count(*) AS n,
                 row_number() OVER (ORDER BY count(*) DESC, language) AS r
          FROM posts WHERE language IS NOT NULL GROUP BY language),
tags AS (SELECT hashtag, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, hashtag) AS r
         FROM hashtag_tokens WHERE hashtag IS NOT NULL GROUP BY hashtag),
words AS (SELECT keyword, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, keyword) AS r
          FROM keyword_tokens WHERE keyword IS NOT NULL GROUP BY keyword),
by_rate AS (SELECT platform, engagement_rate AS v, text_content FROM posts WHERE engagement_rate IS NOT NULL
            ORDER BY engagement_rate DESC, post_id LIMIT 1),
by_likes AS (SELECT platform, likes_count AS v, text_content FROM posts WHERE likes_count IS NOT NULL
             ORDER BY likes_count DESC, post_id LIMIT 1)
SELECT 'busiest_day' AS highlight, day_of_week AS subject, CAST(n AS DOUBLE) AS value, NULL::VARCHAR AS snippet
FROM days WHERE r = 1
UNION ALL SELECT 'quietest_day', day_of_week, n, NULL FROM days WHERE r = (SELECT max(r) FROM days)
UNION ALL SELECT 'best_post_by_rate', platform, v, substring(text_content, 1, 40) || '...' FROM by_rate
UNION ALL SELECT 'best_post_by_likes', platform, v, substring(text_content, 1, 40) || '...' FROM by_likes
UNION ALL SELECT 'top_language', label, n, NULL FROM langs WHERE r = 1
UNION ALL SELECT 'second_language', label, n, NULL FROM langs WHERE r = 2
UNION ALL SELECT 'top_hashtag', hashtag, n, NULL FROM tags WHERE r = 1
UNION ALL SELECT 'second_hashtag', hashtag, n, NULL FROM tags WHERE r = 2
UNION ALL SELECT 'top_keyword', keyword, n, NULL FROM words WHERE r = 1"""
