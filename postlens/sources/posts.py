"""From raw deliveries to the posts table.

A post may be delivered several times (re-deliveries with grown counts, exact
repeats). The current version of a post is its delivery with the greatest
``loaded_at``; deliveries sharing ``post_id`` and ``loaded_at`` are identical,
so any one of them may stand for the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.rates import RATE_COLUMNS, normalize_rate


def latest_per_key(df: DataFrame, key: str | list[str], order: list) -> DataFrame:
    """Keep the first row of each key under ``order``.

    Planned as a ``row_number() = 1`` filter, which Spark turns into a partial
    group limit before the shuffle (map-side dedupe) and a final one after it.
    Keys are post or snapshot ids, so no single key is large.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_deliveries(records: DataFrame) -> DataFrame:
    """One row per post_id: the delivery with the greatest loaded_at, values as delivered."""
    return latest_per_key(records, "post_id", [F.col("loaded_at").desc()])


def normalize_rates(df: DataFrame) -> DataFrame:
    """Normalise engagement_rate and toxicity_score once (see functions.rates)."""
    return df.withColumns({c: normalize_rate(c) for c in RATE_COLUMNS})


def load_posts(records: DataFrame) -> DataFrame:
    """The posts table: newest delivery of each post with its rates normalised once."""
    return normalize_rates(latest_deliveries(records))
