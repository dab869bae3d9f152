"""Remove every byte that lies in a 400-byte string which also starts elsewhere in the collection.

Sorting all suffixes of a large collection would move it many times over. Two
equal 400-byte strings hold the same smallest hash of 96 bytes at the same
place, its anchor, so only suffixes that start at anchors are sorted:

1. Neighbouring strings with the same anchor form a segment. Segments that occur
   again as a whole are settled by their hash, counted before the shuffle.
2. Different segments around equal anchors meet, each once, and their suffixes
   are put in order by deep-shallow sorting. The common prefixes of neighbours
   and hashes of what stands before the anchors tell which strings are repeated.
3. An anchor with more than 256 different segments would make a hot group. Its
   segments are cut into runs of 18 strings, keyed by the bytes that all strings
   of a run share, which spreads them. Runs that occur again as a whole are
   settled by their hash; single strings are counted only where different runs
   share a key.

Equal hashes (two of 64 bits) are taken for equal strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import whole_groups
from postlens.llm.suffix_order import deep_shallow
from postlens.llm.words import mix
from postlens.plans.io import write_table
from postlens.session import cut_lineage, new_run_dir

LENGTH = 400
ANCHOR = 96
REACH = LENGTH - ANCHOR + 1
MOST_SEGMENTS = 256
RUN = 18
PART = 1 << 20
_PLACE = np.uint64(2**31 - 1)


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, the powers of an odd base, and those of its inverse, all modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    size = PART + LENGTH + 1
    letters = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64)
    return letters, *(np.cumprod(np.full(size, b, dtype=np.uint64)) for b in (base, pow(base, -1, 2**64)))


class Hashes:
    """Hashes of any substrings of a text of at most PART + LENGTH bytes."""

    def __init__(self, data: np.ndarray):
        letters, powers, _ = _powers()
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(letters[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _powers()[2][starts] + (ends - starts).astype(np.uint64))

    def all_of(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * _powers()[2][:n] + np.uint64(length))


def segments(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, segment hash, first start, distance from there to the anchor and number of starts, part by part."""
    for offset in range(0, max(0, len(data) - LENGTH + 1), PART):
        hashes = Hashes(data[offset : offset + PART + LENGTH - 1])
        anchors = hashes.all_of(ANCHOR)
        placed = (anchors & ~_PLACE) | np.arange(len(anchors), dtype=np.uint64)
        n = len(placed) - REACH + 1
        grid = np.concatenate([placed, np.full(-len(placed) % REACH, 2**64 - 1, dtype=np.uint64)]).reshape(-1, REACH)
        ahead = np.minimum.accumulate(grid, axis=1).ravel()
        behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
        least = (np.minimum(behind[:n], ahead[REACH - 1 : REACH - 1 + n]) & _PLACE).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(least)) + 1])
        counts = np.diff(np.append(starts, n))
        at = least[starts]
        yield anchors[at], hashes.of(starts, starts + counts + LENGTH - 1), starts + offset, at - starts, counts


def runs(text: bytes, before: int, starts: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Shared-bytes hash, whole hash, first start and string hashes of each run of a segment.

    Runs are laid out from the anchor, so equal strings of different segments
    fall into runs with equal shared bytes.
    """
    hashes = Hashes(np.frombuffer(text, dtype=np.uint8))
    place = (before - np.arange(starts)) // RUN
    first = np.flatnonzero(np.diff(place, prepend=-1))
    end = np.append(first[1:], starts)
    inner = before - place[first] * RUN
    shared = hashes.of(inner, inner + LENGTH - RUN + 1).view(np.int64)
    whole = hashes.of(first, end + LENGTH - 1).view(np.int64)
    each = hashes.all_of(LENGTH).view(np.int64)
    for key, run, a, b in zip(shared.tolist(), whole.tolist(), first.tolist(), end.tolist(), strict=True):
        yield key, run, a, each[a:b]


def repeated_starts(pdf: pd.DataFrame, bounds: np.ndarray) -> np.ndarray:
    """For each segment (row) and distance before its anchor, whether the string there is in another segment of its group.

    Strings that start ``d`` bytes before their anchors are equal if the
    suffixes at the anchors share 400 - d bytes, which holds for a run of
    neighbours in sorted order, and the ``d`` bytes before are equal.
    """
    texts, before, counts = list(pdf["text"]), pdf["before"].to_numpy(), pdf["starts"].to_numpy()
    order, shared = np.empty(len(pdf), dtype=np.int64), np.zeros(len(pdf), dtype=np.int64)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        rows, prefixes = deep_shallow([t[b:] for t, b in zip(texts[start:end], before[start:end], strict=True)], ANCHOR)
        order[start:end], shared[start:end] = np.array(rows) + start, prefixes
    farthest, nearest = before[order], before[order] - counts[order] + 1
    left = np.zeros((len(pdf), REACH), dtype=np.uint64)
    for i, row in enumerate(order):
        left[i, 1 : before[row] + 1] = np.frombuffer(texts[row], dtype=np.uint8, count=before[row])[::-1]
    found = np.zeros((len(pdf), REACH), dtype=bool)
    seen = np.zeros(len(pdf), dtype=np.uint64)
    for distance in range(int(farthest.max()) + 1):
        if distance:
            seen = mix(seen + left[:, distance] + np.uint64(1))
        here = np.flatnonzero((nearest <= distance) & (distance <= farthest))
        run = np.cumsum(shared < LENGTH - distance).astype(np.uint64)
        _, which, times = np.unique(mix(run[here]) ^ seen[here], return_inverse=True, return_counts=True)
        found[order[here], distance] = times[which] > 1
    return found


def _unpacked(packed: bytes) -> bytes:
    return zstandard.decompress(packed)


def remove_repeated(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) for every row; ``kept`` holds the remaining bytes.

    Texts are taken as UTF-8 bytes, null as empty; what remains may begin or end
    within a character. Strings are judged on the input, and also when they are
    repeated within one document. Ids must be unique; other columns are ignored.
    """
    spark = docs.sparkSession

    def anchor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["anchor", "segment", "start", "before", "starts"]
        for pdf in batches:
            out = []
            for doc_id, text in zip(pdf["doc_id"], pdf["text"], strict=True):
                for part in segments(np.frombuffer((text or "").encode(), dtype=np.uint8)):
                    columns = [c.view(np.int64) if c.dtype == np.uint64 else c for c in part]
                    out.append((np.full(len(part[0]), doc_id), *columns))
            if out:
                yield pd.DataFrame(dict(zip(["doc_id", *names], map(np.concatenate, zip(*out, strict=True)), strict=True)))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor(level=3)
        for pdf in batches:
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "packed": [packer.compress((t or "").encode()) for t in pdf["text"]]})

    texts = docs.select("doc_id", "text")
    packed = texts.mapInPandas(pack, "doc_id long, packed binary")
    every = write_table(texts.mapInPandas(anchor, "doc_id long, anchor long, segment long, start long, before int, starts int"),
                        f"{new_run_dir(spark, 'repeated_passages')}/segments")
    again = every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    common = cut_lineage(every.join(again, "anchor"))
    place = F.struct("doc_id", "start", "before", "starts")
    distinct = cut_lineage(common.groupBy("anchor", "segment").agg(F.count("*").alias("times"), F.min(place).alias("place")))
    settled = common.join(distinct.where("times > 1").select("anchor", "segment"), ["anchor", "segment"]).select(
        "doc_id", "start", F.col("start").alias("first"), (F.col("start") + F.col("starts") - 1).alias("last"))
    several = distinct.groupBy("anchor").agg(F.count("*").alias("segments")).where("segments > 1")
    open_ = distinct.join(several, "anchor").select("place.*", "anchor", (F.col("segments") > MOST_SEGMENTS).alias("hot"))
    wanted = open_.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "before", "starts", "hot")).alias("segments"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["key", "doc_id", "start", "before", "starts", "text", "run", "strings"]
        for pdf in batches:
            for doc_id, packed_, found in zip(pdf["doc_id"], pdf["packed"], pdf["segments"], strict=True):
                data, rows = _unpacked(packed_), []
                for s in found:
                    text = data[s["start"] : s["start"] + s["starts"] + LENGTH - 1]
                    if not s["hot"]:
                        rows.append((s["anchor"], doc_id, s["start"], s["before"], s["starts"], text, 0, None))
                        continue
                    rows.extend((key, doc_id, s["start"] + first, 0, len(each), None, run, each)
                                for key, run, first, each in runs(text, s["before"], s["starts"]))
                yield pd.DataFrame(rows, columns=names)

    strings = cut_lineage(packed.join(wanted, "doc_id").mapInPandas(
        cut, "key long, doc_id long, start long, before int, starts int, text binary, run long, strings array<long>"))

    def order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf, bounds in whole_groups(batches, ["key"]):
            row, distance = np.nonzero(repeated_starts(pdf, bounds))
            start = (pdf["start"].to_numpy() + pdf["before"].to_numpy())[row] - distance
            opens = np.flatnonzero(np.diff(row, prepend=-1) | (np.diff(start, prepend=-1) != -1))
            closes = np.append(opens[1:], len(row)) - 1
            if len(row):
                yield pd.DataFrame({"doc_id": pdf["doc_id"].to_numpy()[row[opens]], "first": start[closes], "last": start[opens]})

    ordered = strings.where("text is not null").repartition("key").sortWithinPartitions("key").mapInPandas(
        order, "doc_id long, first long, last long")
    spread = strings.where("text is null")
    kinds = cut_lineage(spread.groupBy("key", "run").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "start", "strings")).alias("place")))
    whole = spread.join(kinds.where("times > 1").select("key", "run"), ["key", "run"]).select(
        "doc_id", F.col("start").alias("first"), (F.col("start") + F.col("starts") - 1).alias("last"))
    differing = kinds.groupBy("key").agg(F.count("*").alias("runs")).where("runs > 1").select("key")
    single = kinds.join(differing, "key").select("key", "place.doc_id", "place.start", F.posexplode("place.strings").alias("at", "string"))
    counted = single.join(single.groupBy("key", "string").agg(F.count("*").alias("n")).where("n > 1"), ["key", "string"]).select(
        "doc_id", (F.col("start") + F.col("at")).alias("first"), (F.col("start") + F.col("at")).alias("last"))
    ranges = settled.select("doc_id", "first", "last").unionByName(ordered).unionByName(whole).unionByName(counted)
    by_doc = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for doc_id, packed_, found in zip(pdf["doc_id"], pdf["packed"], pdf["ranges"], strict=True):
                data, kept, done, removed, spans = _unpacked(packed_), [], 0, 0, 0
                for first, last in sorted((r["first"], r["last"]) for r in (found if found is not None else ())):
                    if first > done or not spans:
                        kept.append(data[done:first])
                        spans, done = spans + 1, first
                    removed += max(0, last + LENGTH - done)
                    done = max(done, last + LENGTH)
                rest = b"".join(kept) + data[done:]
                rows.append((doc_id, len(data), removed, spans, hashlib.sha256(rest).hexdigest(), rest))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return packed.join(by_doc, "doc_id", "left").mapInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
