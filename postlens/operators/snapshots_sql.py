"""DuckDB reference SQL for the metric-snapshot queries."""

from postlens.sources.posts_sql import POSTS

_DISTINCT = """
WITH snaps AS (SELECT * EXCLUDE (_r) FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id) AS _r FROM metric_snapshots) WHERE _r = 1)"""

SNAPSHOT_LATEST_METRICS_SQL = _DISTINCT + """
SELECT post_id, snapshot_id, captured_at, likes_count, shares_count, comments_count, impressions FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY captured_at DESC, snapshot_id DESC) AS _n FROM snaps)
WHERE _n = 1"""

SNAPSHOT_GROWTH_SQL = _DISTINCT + """
SELECT post_id, count(*) AS snapshots,
       min(captured_at) AS first_captured_at, max(captured_at) AS last_captured_at,
       arg_max_null(impressions, (captured_at, snapshot_id)) - arg_min_null(impressions, (captured_at, snapshot_id))
         AS impressions_gain,
       arg_max_null(likes_count, (captured_at, snapshot_id)) - arg_min_null(likes_count, (captured_at, snapshot_id))
         AS likes_gain
FROM snaps GROUP BY post_id"""

SNAPSHOT_ENRICHMENT_SQL = _DISTINCT + """,
current AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY loaded_at DESC) AS _n FROM post_records) WHERE _n = 1)
SELECT s.snapshot_id, s.post_id, s.captured_at, c.platform, c.campaign_name, s.impressions
FROM snaps s JOIN current c ON s.post_id = c.post_id"""

POST_DELIVERY_MERGE_SQL = """
SELECT * EXCLUDE (_n) FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY loaded_at DESC) AS _n FROM post_records)
WHERE _n = 1"""

REACH_PROJECTION_SQL = POSTS + """,
snaps AS (SELECT DISTINCT ON (snapshot_id) * FROM metric_snapshots),
hourly AS (
  SELECT s.post_id, p.platform, s.impressions,
         CAST(floor((epoch_us(s.captured_at) - epoch_us(p.posted_at)) / 3600000000) AS BIGINT) AS age
  FROM snaps s JOIN posts p ON s.post_id = p.post_id
  WHERE s.impressions IS NOT NULL AND s.captured_at >= p.posted_at
  QUALIFY row_number() OVER (PARTITION BY s.post_id, age ORDER BY s.captured_at DESC, s.snapshot_id DESC) = 1),
finished AS (SELECT post_id, arg_min(impressions, age) AS final FROM hourly WHERE age >= 168 GROUP BY post_id),
refs AS (SELECT h.platform, h.age, h.impressions, f.final FROM hourly h JOIN finished f ON h.post_id = f.post_id),
growing AS (SELECT * FROM hourly WHERE post_id NOT IN (SELECT post_id FROM finished)
            QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY age DESC) = 1),
compared AS (
  SELECT g.post_id, r.impressions, r.final, r.platform IS NOT DISTINCT FROM g.platform AS same,
         bool_or(r.platform IS NOT DISTINCT FROM g.platform) OVER (PARTITION BY g.post_id) AS any_same
  FROM growing g JOIN refs r ON r.age = g.age),
grown AS (SELECT post_id, count(*) AS n, sum(impressions) AS before, sum(final) AS after
          FROM compared WHERE same OR NOT any_same GROUP BY post_id)
SELECT g.post_id, g.platform, g.age AS age_hours, g.impressions, coalesce(r.n, 0) AS reference_posts,
       CASE WHEN r.before <> 0 THEN g.impressions::DOUBLE * r.after / r.before END AS projected_impressions
FROM growing g LEFT JOIN grown r ON g.post_id = r.post_id"""
