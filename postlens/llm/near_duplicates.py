"""Group near-duplicate documents: MinHash signatures, a multi-index Hamming join, and a check on full shingle sets.

A signature has one 16-bit symbol per hash function; two texts differ in a
symbol about as often as they are unlike. Signatures are cut into chunks of five
symbols. By the pigeonhole principle, two signatures that differ in fewer than
twice as many symbols as there are chunks agree on some chunk but for one
symbol at most. So each chunk gives five keys, each leaving one symbol out, and
such pairs always share a key. The number of chunks is chosen so that a pair at
the similarity threshold differs in more symbols once in 100,000 cases.

Texts with equal shingle sets are one node. Documents that share a key are not
all compared: each is first compared with one other, found links are closed to
components, and only pairs that still lie in different components follow. No
pair that shares a key and could join two components is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import whole_groups
from postlens.llm.words import chunks, mix, shingle_sets
from postlens.operators.graph import connected_components
from postlens.session import cut_lineage

CHUNK = 5
BLOCK = 512
SLACK = 3
MISSED = 1e-5
MOST_CHARS = 1_000_000


def chunks_for(similarity: float) -> int:
    """The fewest chunks that lose a pair at the threshold with probability MISSED at most."""
    count = 1
    while True:
        n, unlike = CHUNK * count, 1 - similarity
        within = sum(math.comb(n, k) * unlike**k * similarity ** (n - k) for k in range(2 * count))
        if 1 - within <= MISSED:
            return count
        count += 1


def signatures(sets: list[np.ndarray], symbols: int) -> np.ndarray:
    """A row of 16-bit symbols for each set; zeros for an empty one."""
    draw = np.random.default_rng(11)
    factors = draw.integers(0, 2**63, symbols, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = draw.integers(0, 2**63, symbols, dtype=np.uint64)
    out = np.zeros((len(sets), symbols), dtype=np.uint64)
    for i, shingles in enumerate(sets):
        for start in range(0, len(shingles), 4096):
            least = (shingles[start : start + 4096, None] * factors + offsets).min(0)
            out[i] = np.minimum(out[i], least) if start else least
    return (mix(out) >> np.uint64(48)).astype(np.uint16)


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """For each row, a key for each symbol: its chunk without that symbol."""
    rows, symbols = signature.shape
    chunks = signature.reshape(rows, symbols // CHUNK, CHUNK).astype(np.uint64)
    keys = np.empty(chunks.shape, dtype=np.uint64)
    for left_out in range(CHUNK):
        key = np.zeros(chunks.shape[:2], dtype=np.uint64)
        for i in range(CHUNK):
            if i != left_out:
                key = key << np.uint64(16) | chunks[:, :, i]
        keys[:, :, left_out] = key
    places = np.arange(symbols, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(keys.reshape(rows, symbols) ^ mix(places)).view(np.int64)


def _in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of documents, cut so that few words are held at once."""
    for pdf in batches:
        for start, end in chunks(pdf["text"].str.len().fillna(0).to_numpy(dtype=np.int64), MOST_CHARS):
            yield pdf.iloc[start:end]


def _described(docs: DataFrame, width: int, symbols: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, signature); set_a and set_b together name the shingle set."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _in_parts(batches):
            sets = shingle_sets(pdf["text"], width)
            name = lambda salt: [int(mix(s ^ np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) for s in sets]
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "n_shingles": [len(s) for s in sets], "set_a": name(1), "set_b": name(2),
                                "signature": [s.tobytes() for s in signatures(sets, symbols)]})

    schema = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"
    return docs.select("doc_id", "text").mapInPandas(describe, schema)


def _keys(nodes: DataFrame, symbols: int) -> DataFrame:
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                found = chunk_keys(np.frombuffer(b"".join(pdf["signature"]), dtype=np.uint16).reshape(-1, symbols))
                yield pd.DataFrame({"key": found.ravel(), "node": np.repeat(pdf["node"].to_numpy(), symbols)})

    return nodes.select("node", "signature").mapInPandas(keys, "key long, node long")


def _alike(pdf: pd.DataFrame, starts: np.ndarray, symbols: int, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (one, other) of pairs within a group whose components differ and whose signatures are close.

    A pair is found in the group of the first key that it shares, and nowhere else.
    """
    signature = np.frombuffer(b"".join(pdf["signature"]), dtype=np.uint16).reshape(-1, symbols)
    component, size, key = (pdf[c].to_numpy() for c in ("component", "n_shingles", "key"))
    for start, end in zip(starts[:-1], starts[1:], strict=True):
        c, n, own = component[start:end], size[start:end], chunk_keys(signature[start:end])
        earlier = own[:, : int(np.argmax(own[0] == key[start]))]
        a, b = np.nonzero((c[:, None] < c) & (100 * n[:, None] >= percent * n) & (100 * n >= percent * n[:, None]))
        for i in range(0, len(a), 100_000):
            one, other = a[i : i + 100_000], b[i : i + 100_000]
            new = ~(earlier[one] == earlier[other]).any(1)
            one, other = one[new] + start, other[new] + start
            near = (signature[one] != signature[other]).sum(1) < 2 * symbols // CHUNK
            yield one[near], other[near]


def _close_pairs(members: DataFrame, nodes: DataFrame, sets: DataFrame, symbols: int, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that share a key and whose sets, cut to 32-bit hashes, reach the similarity.

    ``members`` has (key, node, component). Keys with many members are dealt
    out as pairs of blocks. Signatures are compared first, and only members
    with a close partner go on with their short sets; pairs that fall short
    never leave their task. Equal short hashes within a set hide a few
    shingles; the comparison allows for more than these, and the pairs that
    pass are compared in full afterwards.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    keys = ["key", "low", "high"]
    dealt = (
        members.join(members.groupBy("key").agg(F.count("*").alias("n")), "key")
        .withColumn("side", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("key", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "node", "component")
        .join(nodes, "node").select(*keys, "node", "component", "n_shingles", "signature")
    )

    def partnered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf, starts in whole_groups(batches, keys):
            found = np.zeros(len(pdf), dtype=bool)
            for one, other in _alike(pdf, starts, symbols, percent):
                found[one] = found[other] = True
            yield pdf[found]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf, starts in whole_groups(batches, keys):
            node, size = pdf["node"].to_numpy(), pdf["n_shingles"].to_numpy()
            brief = [np.frombuffer(x, dtype=np.uint32) for x in pdf["brief"]]
            for one, other in _alike(pdf, starts, symbols, percent):
                close = [(node[x], node[y]) for x, y in zip(one.tolist(), other.tolist(), strict=True) if (100 + percent) * (
                    len(np.intersect1d(brief[x], brief[y], assume_unique=True)) + SLACK + size[x] * size[y] / 2**30) >= percent * (size[x] + size[y])]
                if close:
                    yield pd.DataFrame(close, columns=["a", "b"])

    def by_key(rows: DataFrame) -> DataFrame:
        return rows.repartition(*keys).sortWithinPartitions(*keys)

    rest = by_key(dealt).mapInPandas(partnered, dealt.schema)
    return by_key(rest.join(sets.select("node", "brief"), "node")).mapInPandas(compare, "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(one, "a").join(other, "b").where(
        100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row.

    Documents are linked when the Jaccard similarity of their sets of ``width``
    word shingles is ``percent`` per cent or more. component_id is the smallest
    doc_id that links lead to, and ``kept`` marks that document. A text with
    fewer words is one shingle; a text without words, or null, has none and is
    linked with nothing. Ids must be unique; other columns are ignored.
    """
    symbols = CHUNK * chunks_for(percent / 100)
    described = cut_lineage(_described(docs, width, symbols))
    filled = described.where("n_shingles > 0")
    nodes = cut_lineage(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"),
                                                               F.first("n_shingles").alias("n_shingles")))
    shared = _keys(nodes, symbols).groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last")
    members = cut_lineage(_keys(nodes, symbols).join(shared.select("key"), "key"))

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _in_parts(batches):
            found = shingle_sets(pdf["text"], width)
            yield pd.DataFrame({"node": pdf["doc_id"], "shingles": [s.view(np.int64) for s in found],
                                "brief": [np.unique(s.astype(np.uint32)).tobytes() for s in found]})

    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    sets = cut_lineage(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInPandas(
        shingles, "node long, shingles array<long>, brief binary"))

    labels = cut_lineage(members.select("node").distinct().withColumn("component", F.col("node")))
    links = None
    while True:
        placed = members.join(labels, "node")
        mixed = placed.groupBy("key").agg(
            F.min(F.struct("component", "node")).alias("first"), F.max("component").alias("last")).where("first.component < last")
        across = placed.join(mixed, "key").where(F.col("component") != F.col("first.component"))
        pairs = across.groupBy(F.col("node").alias("b")).agg(F.min("first").alias("first")).select(F.col("first.node").alias("a"), "b")
        found = cut_lineage(_linked(pairs, sets, percent))
        if found.isEmpty():
            break
        links = found if links is None else links.unionByName(found)
        labels = cut_lineage(_relabel(labels, links))
    left = placed.join(mixed.select("key"), "key")
    pairs = _close_pairs(left, nodes, sets, symbols, percent).distinct()
    found = cut_lineage(_linked(pairs, sets, percent))
    if not found.isEmpty():
        labels = _relabel(labels, found if links is None else links.unionByName(found))

    groups = nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component_id"))
    named = filled.select("set_a", "set_b", "doc_id").join(nodes.select("set_a", "set_b", "node"), ["set_a", "set_b"]).join(
        groups, "node").select("doc_id", "component_id")
    return described.select("doc_id", "n_shingles").join(named, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def _relabel(labels: DataFrame, links: DataFrame) -> DataFrame:
    closed = connected_components(links, "a", "b").withColumnRenamed("component", "closed")
    return labels.select("node").join(closed, "node", "left").select("node", F.coalesce("closed", "node").alias("component"))
