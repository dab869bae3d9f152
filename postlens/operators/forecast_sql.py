"""DuckDB reference SQL for candidate validation, feature domains and encoding."""

from postlens.functions.labels import LANGUAGE_LABELS
from postlens.schema import FEATURES
from postlens.sources.posts_sql import TRAINING, clean_sql, language_label_sql, tokens_sql

_VALUES = " UNION ".join(f"SELECT '{f}' AS feature, {f} AS value FROM training" for f in FEATURES)


def _language_code(col: str) -> str:
    cases = " ".join(f"WHEN '{v}' THEN '{k}'" for k, v in LANGUAGE_LABELS.items())
    return f"CASE {col} {cases} ELSE {col} END"


_CANDIDATES = f""",
seen AS ({_VALUES}),
cands AS (SELECT candidate_id, day_of_week, {_language_code('language')} AS language, platform,
                 {clean_sql('primary_keyword')} AS primary_keyword, {clean_sql('primary_hashtag')} AS primary_hashtag,
                 campaign_name FROM planned_posts),
checked AS (
  SELECT c.*,
    list_filter([{", ".join(f"CASE WHEN c.{f} IS NULL THEN '{f}' END" for f in FEATURES)}], lambda x: x IS NOT NULL)
      AS missing_fields,
    list_filter([{", ".join(
        f"CASE WHEN c.{f} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.feature = '{f}' AND s.value = c.{f})"
        f" THEN '{f}' END" for f in FEATURES)}], lambda x: x IS NOT NULL) AS unseen_fields
  FROM cands c)"""

VALIDATE_CANDIDATES_SQL = TRAINING + _CANDIDATES + """
SELECT *, len(missing_fields) = 0 AS is_valid FROM checked"""

FEATURE_DOMAINS_SQL = TRAINING + f""",
seen AS ({_VALUES}),
labelled AS (
  SELECT feature, value,
         CASE WHEN feature = 'language' THEN {language_label_sql('value')} ELSE value END AS label,
         feature <> 'language' OR {language_label_sql('value')} <> value AS selectable
  FROM seen)
SELECT feature, value, label, selectable,
       row_number() OVER (PARTITION BY feature ORDER BY CASE WHEN feature = 'language' THEN label ELSE value END,
                          value) AS position
FROM labelled"""

_OFFSETS = " UNION ALL ".join(
    f"SELECT {i} AS k, '{f}' AS feature, (SELECT count(DISTINCT {f}) FROM training) AS n" for i, f in enumerate(FEATURES)
)

ENCODE_FEATURES_SQL = TRAINING + _CANDIDATES + f""",
numbered AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS idx FROM seen),
sizes AS ({_OFFSETS}),
offsets AS (SELECT feature, coalesce(sum(n) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                    AS off FROM sizes),
valid AS (SELECT * FROM checked WHERE len(missing_fields) = 0),
slots AS ({" UNION ALL ".join(
    f"SELECT v.candidate_id, CAST(o.off + n.idx AS INTEGER) AS slot FROM valid v "
    f"JOIN numbered n ON n.feature = '{f}' AND n.value = v.{f} JOIN offsets o ON o.feature = '{f}'"
    for f in FEATURES)})
SELECT v.candidate_id,
       coalesce((SELECT list(s.slot ORDER BY s.slot) FROM slots s WHERE s.candidate_id = v.candidate_id),
                []::INTEGER[]) AS slots,
       CAST((SELECT sum(n) FROM sizes) AS INTEGER) AS vector_size
FROM valid v"""


SIMILAR_PAST_POSTS_SQL = TRAINING + _CANDIDATES + f""",
compared AS (
  SELECT c.candidate_id, t.post_id, {" + ".join(f"CAST(c.{f} = t.{f} AS INTEGER)" for f in FEATURES)} AS matches,
         t.engagement_rate, t.impressions, t.emotion_type
  FROM checked c CROSS JOIN training t WHERE len(c.missing_fields) = 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY candidate_id ORDER BY matches DESC, engagement_rate DESC, post_id) AS rank
  FROM compared WHERE matches > 0)
SELECT candidate_id, rank, post_id, matches, engagement_rate, impressions, emotion_type FROM ranked WHERE rank <= 5"""


COMPANION_HASHTAGS_SQL = TRAINING + _CANDIDATES + f""",
hashtag_tokens AS ({tokens_sql('hashtags', 'hashtag', 'engagement_rate')}),
tag_sets AS (SELECT DISTINCT post_id, hashtag, engagement_rate FROM hashtag_tokens
             WHERE hashtag <> '' AND engagement_rate IS NOT NULL),
ranked AS (
  SELECT c.candidate_id, b.hashtag, count(*) AS shared_posts, avg(b.engagement_rate) AS avg_engagement,
         row_number() OVER (PARTITION BY c.candidate_id
                            ORDER BY round(avg(b.engagement_rate), 9) DESC, count(*) DESC, b.hashtag) AS rank
  FROM checked c JOIN tag_sets a ON a.hashtag = c.primary_hashtag
  JOIN tag_sets b ON b.post_id = a.post_id AND b.hashtag <> a.hashtag
  WHERE len(c.missing_fields) = 0 GROUP BY c.candidate_id, b.hashtag HAVING count(*) >= 3)
SELECT candidate_id, rank, hashtag, shared_posts, avg_engagement FROM ranked WHERE rank <= 5"""
