"""Mix document sources to target shares of a word budget, hitting each target exactly where sizes allow.

Each source takes every document a whole number of times and fits what is left
of its budget by subset sum over its table of document lengths: most of the
budget in proportion to how often each length occurs, the last few thousand
words, or four times the longest document, by a bounded-knapsack dynamic
programme. Which documents of a length are
taken is decided by a seeded hash, so reruns agree.

Spark counts lengths per source, so one source's task holds its distinct
lengths, not its documents. Documents of one source and length are spread over
hash buckets before they are numbered, so that a hot length does not meet in
one task. The per-source totals are the mixing plan and go through the driver:
one small row per source.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.words import WORD
from postlens.session import cut_lineage

BUCKETS = 64
RESERVE = 4096


def share_budget(sizes: Sequence[int], weights: Sequence[float], budget: float, most: float) -> list[float]:
    """Targets in proportion to ``weights``, none above ``most`` times its size; what a full source leaves is shared again."""
    targets = [0.0] * len(sizes)
    open_ = {i for i, size in enumerate(sizes) if size > 0}
    left = float(budget)
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total >= most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
        open_ -= full
    return targets


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum to ``budget``, or as little below as possible."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    reserve = max(RESERVE, 4 * int(lengths.max()))
    share = counts * (max(0, budget - reserve) / total)
    taken = np.floor(share).astype(np.int64)
    left = budget - int((taken * lengths).sum())
    order = np.argsort(-(share - taken), kind="stable")
    order = order[taken[order] < counts[order]]
    fits = np.cumsum(lengths[order]) <= left - reserve
    taken[order[fits]] += 1
    left -= int(lengths[order[fits]].sum())
    for i in np.argsort(-lengths, kind="stable"):
        if (more := min(int(counts[i] - taken[i]), max(0, left - reserve) // int(lengths[i]))) > 0:
            taken[i] += more
            left -= more * int(lengths[i])
    return taken + _knapsack(lengths, counts - taken, left)


def _knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Bounded subset sum; bit s of ``reached`` says that the sum s can be made of the items so far, ``first`` by which step."""
    reached, within, steps = 1, (1 << (budget + 1)) - 1, []
    first = np.zeros(budget + 1, dtype=np.int32)
    for i in np.flatnonzero((lengths <= budget) & (counts > 0)):
        copies, size = min(int(counts[i]), budget // int(lengths[i])), 1
        while copies > 0 and not reached >> budget & 1:
            size = min(size, copies)
            if new := reached << size * int(lengths[i]) & within & ~reached:
                bits = np.frombuffer(new.to_bytes(budget // 8 + 1, "little"), dtype=np.uint8)
                first[np.flatnonzero(np.unpackbits(bits, bitorder="little"))] = len(steps)
                steps.append((i, size))
                reached |= new
            copies -= size
            size *= 2
    taken, left = np.zeros(len(lengths), dtype=np.int64), reached.bit_length() - 1
    while left:
        i, size = steps[first[left]]
        taken[i] += size
        left -= size * int(lengths[i])
    return taken


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
                seed: int = 17) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken) for every row of ``docs``.

    size: words of the text, 0 for null. Sources in code point order, null
    last, get ``weights`` in turn. ``share`` is the budget as a share of all
    words and ``most`` bounds how often a document may be taken. ``copies`` is
    how often the mix takes the document, ``taken`` the words that makes.
    Empty texts are taken as often as their source's documents at least are.
    Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    sizes = cut_lineage(docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.when(F.col("source").isNull(), "-").otherwise(F.concat(F.lit("+"), "source")).alias("key"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BUCKETS)).alias("bucket"),
    ))
    totals = sizes.groupBy("key").agg(F.sum("size").alias("n")).collect()
    totals.sort(key=lambda r: (r["key"] == "-", r["key"]))
    ns = [r["n"] for r in totals]
    targets = share_budget(ns, [weights[i % len(weights)] for i in range(len(ns))], share * sum(ns), most)
    plan = []
    for row, n, target in zip(totals, ns, targets, strict=True):
        whole = int(target // n) if n else 0
        plan.append((row["key"], n, target, whole, int(round(target)) - whole * n))
    plan = spark.createDataFrame(plan, "key string, source_size long, target double, whole long, left long")

    buckets = sizes.where("size > 0").groupBy("key", "size", "bucket").agg(F.count("*").alias("n"))
    lengths = buckets.groupBy("key", "size").agg(F.sum("n").alias("n")).join(plan.where("left > 0"), "key")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("size", ignore_index=True)
        extra = fit_lengths(pdf["size"].to_numpy(), pdf["n"].to_numpy(), int(pdf["left"][0]))
        return pd.DataFrame({"key": pdf["key"], "size": pdf["size"], "extra": extra})

    extra = lengths.groupBy("key").applyInPandas(fit, "key string, size long, extra long").where("extra > 0")
    before = F.sum("n").over(Window.partitionBy("key", "size").orderBy("bucket")) - F.col("n")
    cuts = buckets.join(extra, ["key", "size"]).select(
        "key", "size", "bucket", F.least("n", F.col("extra") - before).alias("cut")).where("cut > 0")
    number = F.row_number().over(
        Window.partitionBy("key", "size", "bucket").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id"))
    return (
        sizes.join(cuts, ["key", "size", "bucket"], "left")
        .withColumn("again", (number <= F.coalesce("cut", F.lit(0))).cast("long"))
        .join(plan, "key")
        .select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("again")).alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their own columns.

    Document ids must be unique. Documents that the mix leaves out are dropped.
    """
    copies = mix_sources(docs, **options).where("copies > 0").select(
        F.col("doc_id").alias("_mixed_id"), F.expr("explode(sequence(1L, copies))").alias("_copy"))
    return docs.join(copies, F.col("doc_id") == F.col("_mixed_id")).select(*[docs[c] for c in docs.columns])
