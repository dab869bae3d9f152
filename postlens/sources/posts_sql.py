"""DuckDB SQL for the posts table, used as an independent reference in tests.

The tables are visible as views under their own names (``post_records`` ...).
``POSTS`` is a CTE list that later SQL extends with ``, name AS (...)``.
"""

from postlens.functions.labels import LANGUAGE_LABELS
from postlens.functions.text import UNICODE_WHITESPACE

# The Unicode whitespace set as a DuckDB string expression.
WHITESPACE_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"


def clean_sql(expr: str) -> str:
    """DuckDB twin of functions.text.clean_token."""
    return f"lower(trim({expr}, {WHITESPACE_SQL}))"


def rate_sql(col: str) -> str:
    """DuckDB twin of functions.rates.normalize_rate."""
    return f"CASE WHEN isnan({col}) THEN NULL WHEN {col} > 2 THEN {col} / 100 ELSE {col} END"


POSTS = f"""
WITH posts AS (
  SELECT * EXCLUDE (_rn) REPLACE ({rate_sql('engagement_rate')} AS engagement_rate,
                                  {rate_sql('toxicity_score')} AS toxicity_score)
  FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY loaded_at DESC) AS _rn
        FROM post_records)
  WHERE _rn = 1
)"""


def tokens_sql(list_col: str, out_col: str, extra: str = "") -> str:
    """One row per piece of a comma list (null list: one null row), as a CTE body."""
    extra_cols = f", {extra}" if extra else ""
    return f"""
  SELECT post_id, CAST(generate_subscripts(l, 1) AS INTEGER) AS position,
         {clean_sql('unnest(l)')} AS {out_col}{extra_cols}
  FROM (SELECT *, string_split({list_col}, ',') AS l FROM posts WHERE {list_col} IS NOT NULL)
  UNION ALL
  SELECT post_id, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR){extra_cols}
  FROM posts WHERE {list_col} IS NULL"""


POSTS_WITH_TOKENS = POSTS + f""",
hashtag_tokens AS ({tokens_sql('hashtags', 'hashtag', 'platform, engagement_rate, posted_at')}),
keyword_tokens AS ({tokens_sql('keywords', 'keyword', 'platform, engagement_rate, posted_at')})"""


def primary_sql(list_col: str) -> str:
    return clean_sql(f"split_part({list_col}, ',', 1)")


TRAINING = POSTS + f""",
training AS (
  SELECT post_id, day_of_week, language, platform,
         {primary_sql('keywords')} AS primary_keyword, {primary_sql('hashtags')} AS primary_hashtag,
         campaign_name, likes_count, shares_count, comments_count, toxicity_score, impressions,
         engagement_rate, emotion_type
  FROM posts
  WHERE day_of_week IS NOT NULL AND language IS NOT NULL AND platform IS NOT NULL
    AND keywords IS NOT NULL AND hashtags IS NOT NULL AND campaign_name IS NOT NULL
    AND likes_count IS NOT NULL AND shares_count IS NOT NULL AND comments_count IS NOT NULL
    AND toxicity_score IS NOT NULL AND impressions IS NOT NULL AND engagement_rate IS NOT NULL
    AND emotion_type IS NOT NULL
)"""


def language_label_sql(col: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in LANGUAGE_LABELS.items())
    return f"CASE {col} {cases} ELSE {col} END"


def mode_sql(table: str, group: list[str], value: str, out: str) -> str:
    """Most frequent non-null value per group, ties to the smallest; as a subquery."""
    g = ", ".join(group)
    gsel = f"{g}, " if group else ""
    part = f"PARTITION BY {g} " if group else ""
    return f"""(SELECT {gsel}{value} AS {out} FROM (
      SELECT {gsel}{value}, row_number() OVER ({part}ORDER BY count(*) DESC, {value}) AS _r
      FROM {table} WHERE {value} IS NOT NULL GROUP BY {gsel}{value}) WHERE _r = 1)"""
