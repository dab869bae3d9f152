"""Per-post preparation: token tables, primary tags, training rows, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.labels import language_code, language_label
from postlens.functions.text import clean_token, first_token, snippet, split_list
from postlens.schema import FEATURES, LABEL, TARGETS
from postlens.sources.posts import normalize_rates


def explode_tokens(posts: DataFrame, list_col: str, out_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per comma-separated piece of ``list_col``, cleaned.

    Empty pieces and repeats are kept; ``position`` counts from 1. A null list
    gives one row with null position and token. The explode is narrow: no
    shuffle, and the extra columns in ``keep`` ride along for later grouping.
    """
    pieces = posts.select("post_id", *keep, F.posexplode_outer(split_list(list_col)).alias("_pos", "_tok"))
    return pieces.select(
        "post_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        clean_token("_tok").alias(out_col),
        *keep,
    )


def explode_hashtags(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return explode_tokens(posts, "hashtags", "hashtag", keep)


def explode_keywords(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return explode_tokens(posts, "keywords", "keyword", keep)


def with_primary_tags(posts: DataFrame) -> DataFrame:
    """Add the cleaned first keyword and first hashtag (first even when empty)."""
    return posts.withColumns(
        {"primary_keyword": first_token("keywords"), "primary_hashtag": first_token("hashtags")}
    )


def primary_tags(posts: DataFrame) -> DataFrame:
    return with_primary_tags(posts).select("post_id", "primary_keyword", "primary_hashtag")


def training_set(posts: DataFrame) -> DataFrame:
    """Posts complete in the six features, six targets and the emotion label."""
    cols = [*FEATURES, *TARGETS, LABEL]
    return with_primary_tags(posts).select("post_id", *cols).dropna(how="any", subset=cols)


def language_labels(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", "language", language_label("language").alias("language_label"))


def language_codes(candidates: DataFrame) -> DataFrame:
    return candidates.select("candidate_id", "language", language_code("language").alias("language_code"))


def text_snippets(posts: DataFrame) -> DataFrame:
    return posts.select(
        "post_id",
        snippet("text_content", 60).alias("snippet_60"),
        snippet("text_content", 40).alias("snippet_40"),
    )


def rate_view(records: DataFrame) -> DataFrame:
    """Every delivery with its two rates normalised, repeats included."""
    return normalize_rates(records.select("post_id", "loaded_at", "engagement_rate", "toxicity_score"))
