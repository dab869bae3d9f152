"""One spelling for values that differ only in case and outer whitespace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import clean_token

HARMONIZED = ("day_of_week", "platform", "language", "emotion_type", "campaign_name")


def spelling_variants(posts: DataFrame, columns: tuple[str, ...] = HARMONIZED) -> DataFrame:
    """(field, value, posts, replacement) for every value of ``columns``.

    Values of a column are variants of each other if they are equal without
    outer whitespace and in lower case. The replacement is the variant that most
    posts use, the smallest of equally frequent ones.
    """
    values = posts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in columns])))
    counted = values.where(F.col("value").isNotNull()).groupBy("field", "value").agg(F.count(F.lit(1)).alias("posts"))
    keyed = counted.withColumn("key", clean_token("value"))
    leading = keyed.groupBy("field", "key").agg(F.min(F.struct((-F.col("posts")).alias("rank"), "value")).alias("first"))
    return keyed.join(leading, ["field", "key"]).select("field", "value", "posts", F.col("first.value").alias("replacement"))


def harmonize(posts: DataFrame, variants: DataFrame, columns: tuple[str, ...] = HARMONIZED) -> DataFrame:
    """The posts' ``columns`` with every value replaced, and ``changed_fields``, the names of those that changed.

    ``variants`` comes from ``spelling_variants``. Only values that change are
    looked up. Spark measures that table and broadcasts it only if it is small.
    """
    out = posts.select("post_id", *columns)
    changes = variants.where(F.col("value") != F.col("replacement"))
    for c in columns:
        new = changes.where(F.col("field") == c).select(F.col("value").alias(c), F.col("replacement").alias(f"new_{c}"))
        out = out.join(new, c, "left")
    changed = F.array_compact(F.array(*[F.when(F.col(f"new_{c}").isNotNull(), F.lit(c)) for c in columns]))
    return out.select("post_id", *[F.coalesce(f"new_{c}", c).alias(c) for c in columns], changed.alias("changed_fields"))
