"""The search for similar past posts, against a comparison of all pairs."""

from __future__ import annotations

from pyspark.sql import functions as F

from postlens.operators import similar_posts
from postlens.schema import FEATURES


def _made_up(spark, n: int, id_col: str, salt: int):
    """Rows made up for the test, with two to seven values per feature."""
    value = lambda i, f: F.concat(F.lit(f), F.pmod(F.xxhash64("id", F.lit(i + salt)), F.lit(i + 2)))
    return spark.range(n).select(F.col("id").alias(id_col), *[value(i, f).alias(f) for i, f in enumerate(FEATURES)], (F.col("id") % 50 / 7).alias("engagement_rate"),
                                 (F.col("id") * 3).alias("impressions"), F.lit("Happy").alias("emotion_type"))


def test_similar_posts_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    """Only the best posts of planned combinations leave their task, however small its chunks."""
    monkeypatch.setattr(similar_posts, "CHUNK_ROWS", 300)
    posts = _made_up(spark, 3000, "post_id", 0).repartition(2)
    odd = _made_up(spark, 1, "candidate_id", 0).select(F.lit(-1).cast("long").alias("candidate_id"), *[F.lit("" if f == "language" else "unseen").alias(f) for f in FEATURES])
    candidates = _made_up(spark, 20, "candidate_id", 100).select("candidate_id", *FEATURES).unionByName(odd)
    past, expected = posts.collect(), set()
    for c in candidates.collect():
        matches = [(sum(c[f] == p[f] for f in FEATURES), p) for p in past]
        best = sorted((m for m in matches if m[0]), key=lambda m: (-m[0], -m[1].engagement_rate, m[1].post_id))[:5]
        expected |= {(c.candidate_id, rank, p.post_id, m, p.engagement_rate, p.impressions, p.emotion_type) for rank, (m, p) in enumerate(best, 1)}
    found = similar_posts.similar_posts(candidates, posts)
    assert set(map(tuple, found.collect())) == expected and len(expected) == 100


def test_posts_without_planned_values_are_not_shuffled(spark, monkeypatch):
    """One planned post: at most five posts of each of its 63 sets of features leave a task."""
    planned, shuffled, original = _made_up(spark, 1, "candidate_id", 0).select("candidate_id", *FEATURES), [], similar_posts.top_k_per_group

    def counting(df, group, *args):
        shuffled.append(df.count() if "subset" in group else 0)
        return original(df, group, *args)

    monkeypatch.setattr(similar_posts, "top_k_per_group", counting)
    similar_posts.similar_posts(planned, _made_up(spark, 3000, "post_id", 0).coalesce(1)).collect()
    assert 5 <= sum(shuffled) <= 5 * 63
