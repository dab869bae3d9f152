"""DuckDB reference SQL for what the delivery streams hold after a whole replay."""

from postlens.sources.posts_sql import POSTS, clean_sql, rate_sql

_TOKEN = clean_sql("unnest(string_split(hashtags, ','))")

FIRSTS = """
WITH firsts AS (SELECT * EXCLUDE (_n) FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY loaded_at) AS _n FROM post_records) WHERE _n = 1),
on_time AS (SELECT * FROM firsts
            WHERE posted_at IS NOT NULL AND loaded_at <= posted_at + INTERVAL 48 HOURS)"""

STREAM_HASHTAG_COUNTS_SQL = FIRSTS + f"""
SELECT hashtag, count(*) AS occurrences FROM (
  SELECT {_TOKEN} AS hashtag FROM firsts WHERE hashtags IS NOT NULL)
GROUP BY hashtag"""

STREAM_PLATFORM_HOURLY_ENGAGEMENT_SQL = FIRSTS + f"""
SELECT platform, date_trunc('hour', posted_at) AS window_start, count(*) AS posts,
       avg({rate_sql('engagement_rate')}) AS avg_engagement
FROM on_time WHERE platform IS NOT NULL GROUP BY 1, 2"""

STREAM_TRENDING_HASHTAGS_SQL = FIRSTS + f""",
tags AS (SELECT posted_at, {_TOKEN} AS hashtag
         FROM on_time WHERE hashtags IS NOT NULL),
windows AS (SELECT hashtag, date_trunc('hour', posted_at) - INTERVAL (k) HOUR AS window_start
            FROM tags, range(0, 24) r(k) WHERE hashtag <> ''),
counted AS (SELECT window_start, hashtag, count(*) AS occurrences FROM windows GROUP BY 1, 2)
SELECT window_start, rank, hashtag, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY occurrences DESC, hashtag) AS rank FROM counted)
WHERE rank <= 3"""

STREAM_VIRAL_ALERTS_SQL = POSTS + """,
overall AS (SELECT avg(engagement_rate) AS rate, avg(shares_count) AS shares FROM posts),
means AS (SELECT platform, avg(engagement_rate) AS rate FROM posts WHERE platform IS NOT NULL GROUP BY platform),
viral AS (
  SELECT s.post_id, s.snapshot_id, s.sent_at, p.platform, s.shares_count,
         (s.likes_count + s.shares_count + s.comments_count) / s.impressions AS measured_rate
  FROM metric_snapshots s JOIN posts p USING (post_id) CROSS JOIN overall o LEFT JOIN means m ON m.platform = p.platform
  WHERE s.impressions > 0 AND s.shares_count > o.shares * 1.2
    AND (s.likes_count + s.shares_count + s.comments_count) / s.impressions > CASE WHEN p.platform IS NULL THEN o.rate ELSE m.rate END)
SELECT * EXCLUDE (_n) FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY sent_at, snapshot_id) AS _n FROM viral)
WHERE _n = 1"""
