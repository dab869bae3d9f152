"""Fixed-size fingerprints of whole texts that estimate how alike two texts are: one-permutation MinHash.

Every shingle of five words is hashed once. The top bits of the hash name one of
256 bins, and each bin keeps its smallest hash. An empty bin borrows from a bin
that a hash of its own number picks, again and again until that bin has a
value, so two texts borrow alike (optimal densification). The low byte of each
bin is stored; agreement by chance, once in 256 bins, is subtracted from the
estimate.

All of it is Spark column expressions, computed row by row without a shuffle.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDTH = 5
BINS = 256
BITS = 8
_VALUE_BITS = 63 - 8
_EMPTY = (1 << _VALUE_BITS) - 1
_TRIES = 24


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _shingles(words: Column) -> Column:
    """63-bit hashes of the shingles; the whole sequence is the only shingle of fewer words."""

    def of_hashes(hashes: Column) -> Column:
        several = F.transform(F.slice(hashes, 1, F.size(hashes) - (WIDTH - 1)), lambda h, i: F.shiftrightunsigned(
            F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WIDTH)]), 1))
        return F.when(F.size(hashes) >= WIDTH, several).otherwise(F.array(F.shiftrightunsigned(F.xxhash64(hashes), 1)))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def _empty(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_EMPTY)) == F.lit(_EMPTY)


def _smallest(hashes: Column) -> Column:
    """The smallest hash of each bin, null for an empty bin.

    Each bin's largest possible number closes it, so in sorted order the value
    after such a number opens the next bin.
    """
    marked = F.sort_array(F.concat(F.lit([-1] + [(j << _VALUE_BITS) | _EMPTY for j in range(BINS)]), hashes))
    first = _let(marked, lambda all_: F.filter(all_, lambda _, i: _empty(F.get(all_, i - 1))))
    return F.transform(first, lambda h: F.when(~_empty(h), h))


def _densified(bins: Column) -> Column:
    """``bins`` with a value in each; the last step serves texts so short that the picks mostly meet empty bins."""
    draw = random.Random(1)
    picks = [F.lit([draw.randrange(BINS) for _ in range(BINS)]) for _ in range(_TRIES)]

    def filled(donors: Column) -> Column:
        def rest(number: Column) -> Column:
            return F.array_min(F.transform(donors, lambda d: F.struct(
                F.xxhash64(number, F.shiftright(d, _VALUE_BITS)).alias("order"), d.alias("value"))))["value"]

        return F.transform(bins, lambda own, j: F.coalesce(own, *[F.get(bins, F.get(p, j)) for p in picks], rest(j)))

    return _let(F.array_compact(bins), filled)


def text_bins(text: Column) -> Column:
    """The 256 stored bytes of a text as an array; null for a text without words and for null."""
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    words = F.array_remove(F.split(text, " "), "")
    low = lambda b: b.bitwiseAND(F.lit((1 << BITS) - 1)).cast("int")
    return _let(words, lambda w: F.when(F.size(w) > 0, F.transform(_let(_smallest(_shingles(w)), _densified), low)))


def packed(bins: Column) -> Column:
    """The bins as a string of two hexadecimal digits each; empty for a text without words."""
    digits = F.lit([f"{i:02x}" for i in range(1 << BITS)])
    return F.coalesce(F.array_join(F.transform(bins, lambda b: F.get(digits, b)), ""), F.lit(""))


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, 0 to 1. Two texts without words are alike, one is unlike any other."""
    chance = 2.0**-BITS
    same = F.size(F.filter(one, lambda b, i: b == F.get(other, i))) / BINS
    return F.when(one.isNull() & other.isNull(), 1.0).when(one.isNull() | other.isNull(), 0.0).otherwise(
        F.greatest(F.lit(0.0), (same - chance) / (1 - chance)))


def with_next(docs: DataFrame, parts: int, prepare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each row of ``docs`` with the row that follows by ``doc_id``, in column ``next``; the first follows the last.

    Rows are dealt to ``parts`` ranges of ids, and each range also gets the
    first row of the next one, so texts are shuffled once. ``prepare`` runs
    after the shuffle, before rows are paired. Only the ranges' first ids, at
    most ``parts``, pass through the driver.
    """
    shares = [i / parts for i in range(1, parts)] or [1.0]
    row = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 20 * parts)).first()
    firsts = sorted({row[0], *row[1]}) if row[0] is not None else [0]
    step = 64
    coarse, fine = F.lit(firsts[::step]), F.lit(firsts)
    reached = lambda bounds: F.size(F.filter(bounds, lambda b: b <= F.col("doc_id")))
    section = (reached(coarse) - 1) * step
    number = _let(section, lambda s: s + reached(F.slice(fine, s + 1, F.lit(step))) - 1)
    place = lambda part, guest: F.struct(part.cast("int").alias("part"), F.lit(guest).alias("guest"))
    dealt = docs.withColumn("part", number).withColumn("place", F.explode(
        F.when(F.get(fine, F.col("part")) == F.col("doc_id"), F.array(
            place(F.col("part"), False), place(F.pmod(F.col("part") - 1, F.lit(len(firsts))), True),
        )).otherwise(F.array(place(F.col("part"), False)))
    )).select("place.part", "place.guest", *docs.columns)
    ready = prepare(dealt.repartition("part"))
    others = [c for c in ready.columns if c not in ("part", "guest")]
    following = F.lead(F.struct(*others)).over(Window.partitionBy("part").orderBy("guest", "doc_id"))
    return ready.withColumn("next", following).where(~F.col("guest")).drop("part", "guest")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and the same text with its second half taken from the next document's beginning.

    Returns (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next): the likenesses compare a text with its edited form
    and with the next document. A null text counts as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = with_next(texts, parts, lambda df: df.withColumn("bins", text_bins(F.col("text"))))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next.text", F.lit(1), half))
    return (
        pairs.withColumn("edited", edited).withColumn("edited_bins", text_bins(F.col("edited")))
        .select(
            "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
            packed(F.col("bins")).alias("fingerprint"), packed(F.col("edited_bins")).alias("edited_fingerprint"),
            likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"),
            likeness(F.col("bins"), F.col("next.bins")).alias("near_next"),
        )
    )
