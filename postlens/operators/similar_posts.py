"""The past posts most like each planned post, as evidence for its forecast."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.ordering import top_k_per_group
from postlens.schema import FEATURES
from postlens.session import cut_lineage

FILTER_BITS = 27  # the filter of planned combinations takes 2**27 bits, 16 MB, however many there are
CHUNK_ROWS = 500_000
_HASHES = [f"_{f}" for f in FEATURES]
_SUBSETS = range(1, 2 ** len(FEATURES))


def _hashes() -> list[Column]:
    return [F.xxhash64(F.lit(i), F.col(f)).alias(h) for i, (f, h) in enumerate(zip(FEATURES, _HASHES))]


def _members(subset: int) -> list[str]:
    return [h for i, h in enumerate(_HASHES) if subset >> i & 1]


def _combinations(planned: DataFrame) -> DataFrame:
    """(plan, subset, key): for every set of features (a bit mask), a hash of the plan's values of these features."""
    keys = [F.struct(F.lit(s).alias("subset"), reduce(Column.bitwiseXOR, map(F.col, _members(s))).alias("key")) for s in _SUBSETS]
    return planned.select("plan", *_hashes()).select("plan", F.inline(F.array(*keys)))


def _filter_words(combinations: DataFrame) -> np.ndarray:
    """A bit for each remainder of a planned key, in 64-bit words; other keys seldom have theirs set."""
    place = F.col("key").bitwiseAND(2**FILTER_BITS - 1)
    bits = combinations.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(key & 63 AS int))").alias("bit"))
    found = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    words = np.zeros(2 ** (FILTER_BITS - 6), np.int64)
    words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return words


def _contenders(posts: DataFrame, words: np.ndarray, k: int) -> DataFrame:
    """(subset, key, post): the best ``k`` posts of each planned combination among every CHUNK_ROWS posts of a task."""
    columns = [c for c in posts.columns if c not in FEATURES]

    def leading(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        rows = rows.iloc[np.lexsort((rows["post_id"], -rows["engagement_rate"]))]
        for subset in _SUBSETS:
            key = np.bitwise_xor.reduce([rows[h].to_numpy() for h in _members(subset)])
            at = np.flatnonzero(words[(key & (2**FILTER_BITS - 1)) >> 6] >> (key & 63) & 1)
            at = at[pd.Series(at).groupby(key[at]).cumcount().to_numpy() < k]
            yield rows[columns].iloc[at].assign(subset=subset, key=key[at])

    def in_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, n = [], 0
        for batch in batches:
            waiting, n = [*waiting, batch], n + len(batch)
            if n >= CHUNK_ROWS:
                yield from leading(pd.concat(waiting))
                waiting, n = [], 0
        if n:
            yield from leading(pd.concat(waiting))

    schema = posts.select(*columns, F.lit(0).alias("subset"), F.lit(0).cast("long").alias("key")).schema
    return posts.select(*columns, *_hashes()).mapInPandas(in_chunks, schema)


def similar_posts(candidates: DataFrame, training: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` training posts that share most features with each valid candidate, one row per candidate and rank.

    At least one feature is shared; ties go to the greater engagement rate, then
    the smaller post_id, which must be unique. Candidates and posts are not
    compared with each other: for every set of features, only the best ``k``
    posts of each planned combination of values are kept, and a candidate looks
    up its own combinations. A post among its best ones is always among those of
    exactly the features that both share. Tasks drop all other posts before any
    are shuffled. Combinations are known by 64-bit hashes; by calculation, two
    would be confused once in ten thousand runs over 30 million posts.
    """
    best = [F.col("engagement_rate").desc(), F.col("post_id").asc()]
    posts = training.select("post_id", *FEATURES, "engagement_rate", "impressions", "emotion_type")
    planned = cut_lineage(candidates.select(*FEATURES).distinct().withColumn("plan", F.monotonically_increasing_id()))
    wanted = _combinations(planned)
    kept = cut_lineage(top_k_per_group(_contenders(posts, _filter_words(wanted), k), ["subset", "key"], best, k))
    # Where k posts share a set of features with a plan, sets of fewer features can add none.
    size = F.bit_count("subset")
    enough = wanted.join(kept.where(F.col("rank") == k).select("subset", "key"), ["subset", "key"]).groupBy("plan").agg(F.max(size).alias("enough"))
    looked_up = wanted.join(enough, "plan", "left").where(size >= F.coalesce("enough", F.lit(1)))
    found = looked_up.join(kept.drop("rank"), ["subset", "key"]).groupBy("plan", "post_id").agg(
        F.max(size).alias("matches"), *[F.first(c).alias(c) for c in ("engagement_rate", "impressions", "emotion_type")])
    ranked = planned.join(top_k_per_group(found, ["plan"], [F.col("matches").desc(), *best], k), "plan")
    return candidates.select("candidate_id", *FEATURES).join(ranked, list(FEATURES)).select(
        "candidate_id", "rank", "post_id", "matches", "engagement_rate", "impressions", "emotion_type")
