"""DuckDB reference SQL for the hashtag and keyword analytics."""

from postlens.sources.posts_sql import POSTS_WITH_TOKENS

HASHTAG_ENGAGEMENT_SQL = POSTS_WITH_TOKENS + """
SELECT hashtag, count(*) AS occurrences, count(DISTINCT post_id) AS posts, avg(engagement_rate) AS avg_engagement
FROM hashtag_tokens WHERE hashtag IS NOT NULL GROUP BY hashtag"""

KEYWORD_PLATFORM_ENGAGEMENT_SQL = POSTS_WITH_TOKENS + """
SELECT keyword, platform, count(*) AS occurrences, avg(engagement_rate) AS avg_engagement
FROM keyword_tokens WHERE keyword IS NOT NULL AND platform IS NOT NULL GROUP BY keyword, platform"""

WEEKLY_KEYWORD_TREND_SQL = POSTS_WITH_TOKENS + """
SELECT CAST(date_trunc('week', posted_at) AS DATE) AS week_start, keyword, count(*) AS occurrences,
       count(DISTINCT post_id) AS posts
FROM keyword_tokens WHERE keyword IS NOT NULL AND posted_at IS NOT NULL GROUP BY 1, 2"""

TOP_HASHTAGS_PER_PLATFORM_SQL = POSTS_WITH_TOKENS + """
SELECT platform, rank, hashtag, occurrences FROM (
  SELECT platform, row_number() OVER (PARTITION BY platform ORDER BY count(*) DESC, hashtag) AS rank,
         hashtag, count(*) AS occurrences
  FROM hashtag_tokens WHERE hashtag IS NOT NULL AND platform IS NOT NULL GROUP BY platform, hashtag)
WHERE rank <= 5"""

HASHTAG_PAIRS_SQL = POSTS_WITH_TOKENS + """,
tag_sets AS (SELECT DISTINCT post_id, hashtag FROM hashtag_tokens WHERE hashtag IS NOT NULL AND hashtag <> '')
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS post_count
FROM tag_sets a JOIN tag_sets b ON a.post_id = b.post_id AND a.hashtag < b.hashtag
GROUP BY 1, 2 HAVING count(*) >= 2"""

HASHTAG_CLUSTERS_SQL = POSTS_WITH_TOKENS + """,
tag_sets AS (SELECT DISTINCT post_id, hashtag FROM hashtag_tokens WHERE hashtag IS NOT NULL AND hashtag <> ''),
strong AS (SELECT a.hashtag AS tag_a, b.hashtag AS tag_b
           FROM tag_sets a JOIN tag_sets b ON a.post_id = b.post_id AND a.hashtag < b.hashtag
           GROUP BY 1, 2 HAVING count(*) >= 3),
edges AS (SELECT tag_a AS a, tag_b AS b FROM strong UNION SELECT tag_b, tag_a FROM strong),
reach AS (SELECT a AS node, a AS other FROM edges),
closure AS (
  WITH RECURSIVE walk(node, other) AS (
    SELECT node, other FROM reach
    UNION
    SELECT w.node, e.b FROM walk w JOIN edges e ON w.other = e.a)
  SELECT node, min(other) AS cluster_id FROM walk GROUP BY node)
SELECT node AS hashtag, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM closure"""

HASHTAG_CLUSTERS_BY_PLATFORM_SQL = POSTS_WITH_TOKENS + """,
tag_sets AS (SELECT DISTINCT post_id, platform, hashtag FROM hashtag_tokens
             WHERE hashtag IS NOT NULL AND hashtag <> '' AND platform IS NOT NULL),
strong AS (SELECT a.platform, a.hashtag AS tag_a, b.hashtag AS tag_b
           FROM tag_sets a JOIN tag_sets b ON a.post_id = b.post_id AND a.hashtag < b.hashtag
           GROUP BY 1, 2, 3 HAVING count(*) >= 3),
edges AS (SELECT platform, tag_a AS a, tag_b AS b FROM strong UNION SELECT platform, tag_b, tag_a FROM strong),
closure AS (
  WITH RECURSIVE walk(platform, node, other) AS (
    SELECT platform, a, a FROM edges
    UNION
    SELECT w.platform, w.node, e.b FROM walk w JOIN edges e ON w.platform = e.platform AND w.other = e.a)
  SELECT platform, node, min(other) AS cluster_id FROM walk GROUP BY platform, node)
SELECT platform, node AS hashtag, cluster_id, count(*) OVER (PARTITION BY platform, cluster_id) AS cluster_size
FROM closure"""

HASHTAG_CLUSTER_ENGAGEMENT_SQL = HASHTAG_CLUSTERS_SQL.replace(
    "SELECT node AS hashtag, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM closure",
    """, members AS (SELECT node AS hashtag, cluster_id FROM closure),
used AS (SELECT DISTINCT m.cluster_id, t.post_id FROM hashtag_tokens t JOIN members m ON t.hashtag = m.hashtag)
SELECT u.cluster_id, (SELECT count(*) FROM members m WHERE m.cluster_id = u.cluster_id) AS tags,
       count(*) AS posts, sum(p.impressions)::BIGINT AS total_impressions,
       avg(p.engagement_rate) AS avg_engagement
FROM used u JOIN posts p ON u.post_id = p.post_id GROUP BY u.cluster_id""",
)

KEYWORD_CLUSTERS_SQL = HASHTAG_CLUSTERS_SQL.replace(
    "SELECT DISTINCT post_id, hashtag FROM hashtag_tokens WHERE hashtag IS NOT NULL AND hashtag <> ''",
    "SELECT DISTINCT post_id, keyword AS hashtag FROM keyword_tokens WHERE keyword IS NOT NULL AND keyword <> ''",
).replace("SELECT node AS hashtag", "SELECT node AS keyword")
