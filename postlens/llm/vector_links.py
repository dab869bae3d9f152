"""Link near-duplicate vectors of equal label, with randomised-rotation binary codes.

A vector is rotated at random, several times over, and the signs of the results
are its code. Slices of 20 signs are bucket numbers: vectors at cosine 0.98 share
one of the 48 slices but for one pair in three million, and a pair is judged in
the bucket of the first slice that it shares.

Codes are worked out once per vector and stored with two correction factors and
the vector rounded to a byte per component. Buckets receive these alone. The
signs of one vector, corrected by its factors, give an unbiased estimate of its
inner product with the other, and a bound of the error. Only vectors in a pair
whose bound reaches the threshold are fetched in full, and compared in double
precision.

Equal vectors are one node with a count. Large buckets are dealt out as pairs of
blocks, and pairs of vectors never leave their task: it returns each vector's
number of links and the smallest vector that the block links it to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import whole_groups
from postlens.llm.words import mix
from postlens.operators.graph import connected_components
from postlens.session import cut_lineage

SLICES, SIGNS = 48, 20
BLOCK = 512
DEVIATIONS = 4.5
KEYS = ["size", "bucket", "low", "high"]
CODE = "code binary, factor double, spread double, brief binary, step double, lost double"


@cache
def rotations(dimensions: int) -> np.ndarray:
    """Random orthogonal matrices under each other, cut to a row for each sign of the code."""
    draw = np.random.default_rng(dimensions)
    parts = []
    while sum(map(len, parts)) < SLICES * SIGNS:
        q, r = np.linalg.qr(draw.standard_normal((dimensions, dimensions)))
        parts.append((q * np.sign(np.diag(r))).T)
    return np.concatenate(parts)[: SLICES * SIGNS]


def units(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def encode(x: np.ndarray) -> pd.DataFrame:
    """Codes of unit vectors.

    The signs, turned back, are ``factor`` times the vector and a rest at right
    angles to it, ``spread`` times as long. ``brief`` times ``step`` is the
    vector but for an error of length ``lost``.
    """
    turn = rotations(x.shape[1])
    signs = x @ turn.T > 0
    back = np.where(signs, 1.0, -1.0) @ turn
    factor = np.einsum("ij,ij->i", back, x)
    step = np.abs(x).max(1) / 127
    brief = np.rint(x / step[:, None]).astype(np.int8)
    return pd.DataFrame({
        "code": [c.tobytes() for c in np.packbits(signs, axis=1)], "factor": factor,
        "spread": np.linalg.norm(back / factor[:, None] - x, axis=1), "brief": [b.tobytes() for b in brief],
        "step": step, "lost": np.linalg.norm(x - brief * step[:, None], axis=1)})


def signs_of(codes: pd.Series) -> np.ndarray:
    packed = np.frombuffer(b"".join(codes), dtype=np.uint8).reshape(len(codes), -1)
    return np.unpackbits(packed, axis=1, count=SLICES * SIGNS)


def slices(signs: np.ndarray) -> np.ndarray:
    """The bucket number of each slice of each row's code."""
    return signs.reshape(len(signs), SLICES, SIGNS) @ (1 << np.arange(SIGNS))


def turned_back(signs: np.ndarray, factor: np.ndarray, dimensions: int) -> np.ndarray:
    """Vectors whose inner products with others estimate those of the encoded vectors, without bias."""
    return np.where(signs, 1.0, -1.0) @ rotations(dimensions) / factor[:, None]


def error_bound(spread: np.ndarray, dimensions: int, cosine: float = 0.0) -> np.ndarray:
    """How far estimates stray for pairs at ``cosine``: DEVIATIONS standard deviations, or the greatest error if that is less."""
    return spread * np.sqrt(1 - cosine**2) * min(1, DEVIATIONS / np.sqrt(max(1, dimensions - 1)))


def _firsts(pairs: np.ndarray, buckets: np.ndarray, number: int, sides: np.ndarray, crossing: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows (a, b) of the marked pairs that meet here first; in a crossing of two blocks, one of each."""
    pairs = np.triu(pairs, 1)
    if crossing:
        pairs &= sides[:, None] != sides
    a, b = np.nonzero(pairs)
    new = np.ones(len(a), dtype=bool)
    for i in range(0, len(a), 100_000):
        part = slice(i, i + 100_000)
        new[part] = ~(buckets[a[part], :number] == buckets[b[part], :number]).any(1)
    return a[new], b[new]


def _links(a: np.ndarray, b: np.ndarray, weights: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row its links in this group, and the smallest node that these links lead to."""
    links = np.bincount(a, weights[b], len(nodes)) + np.bincount(b, weights[a], len(nodes))
    reached = nodes.copy()
    while True:
        before = reached.copy()
        np.minimum.at(reached, a, reached[b])
        np.minimum.at(reached, b, reached[a])
        if (before == reached).all():
            return links.astype(np.int64), reached


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, int, list[tuple[int, int]]]]:
    """Batches of whole groups of two rows or more, each with one length of vectors."""
    for pdf, starts in whole_groups(batches, KEYS):
        size = pdf["size"].to_numpy()
        for dimensions in np.unique(size):
            held = [(s, e) for s, e in zip(starts[:-1], starts[1:], strict=True) if e - s > 1 and size[s] == dimensions]
            if held:
                rows = np.concatenate([np.arange(s, e) for s, e in held])
                ends = np.cumsum([e - s for s, e in held])
                yield pdf.iloc[rows], int(dimensions), list(zip([0, *ends[:-1]], ends, strict=True))


def _open_members(dealt: DataFrame, least: float) -> DataFrame:
    """The rows of ``dealt`` that are in a pair whose bound reaches ``least``."""

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf, dimensions, groups in _groups(batches):
            signs = signs_of(pdf["code"])
            guess, own = turned_back(signs, pdf["factor"].to_numpy(), dimensions), slices(signs)
            brief = np.frombuffer(b"".join(pdf["brief"]), dtype=np.int8).reshape(len(pdf), -1) * pdf["step"].to_numpy()[:, None]
            lost, spread = pdf["lost"].to_numpy(), pdf["spread"].to_numpy()
            bound, stretch = error_bound(spread, dimensions, least), np.sqrt(1 + spread**2)
            sides, numbers, crossing = pdf["side"].to_numpy(), pdf["slice"].to_numpy(), (pdf["low"] < pdf["high"]).to_numpy()
            found = np.zeros(len(pdf), dtype=bool)
            for start, end in groups:
                s = slice(start, end)
                likely = guess[s] @ brief[s].T + bound[s, None] + stretch[s, None] * lost[s] >= least
                a, b = _firsts(likely, own[s], numbers[start], sides[s], crossing[start])
                found[start + a] = found[start + b] = True
            if found.any():
                yield pdf.loc[found, columns]

    columns = [*KEYS, "slice", "side", "node"]
    return dealt.repartition(*KEYS).sortWithinPartitions(*KEYS).mapInPandas(
        judge, "size int, bucket long, low int, high int, slice int, side int, node long")


def _linked_members(members: DataFrame, least: float) -> DataFrame:
    """(node, links, reached) for the members whose full vectors reach ``least``."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf, _, groups in _groups(batches):
            x, own = units(pdf["embedding"]), slices(signs_of(pdf["code"]))
            nodes, weights, sides, numbers = (pdf[c].to_numpy() for c in ("node", "copies", "side", "slice"))
            crossing, out = (pdf["low"] < pdf["high"]).to_numpy(), []
            for start, end in groups:
                s = slice(start, end)
                a, b = _firsts(x[s] @ x[s].T >= least, own[s], numbers[start], sides[s], crossing[start])
                if len(a):
                    links, reached = _links(a, b, weights[s], nodes[s])
                    out.append(pd.DataFrame({"node": nodes[s], "links": links, "reached": reached})[links > 0])
            if out:
                yield pd.concat(out)

    return members.repartition(*KEYS).sortWithinPartitions(*KEYS).mapInPandas(compare, "node long, links long, reached long")


def link_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors of equal label and length are linked at a cosine of ``least`` or
    more. Vectors that are null, zero, or hold nulls or numbers that are not
    finite, and vectors without a label, are linked with nothing. Ids must be
    unique; other columns are ignored.
    """
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    usable = F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda v: v != 0)
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    name = [F.xxhash64(F.lit(i), "label", "embedding").alias(f"name_{i}") for i in (1, 2)]
    named = rows.where("usable").select("vec_id", *name, F.xxhash64("label").alias("place"), "embedding")
    grouped = named.groupBy("name_1", "name_2").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("place").alias("place"), F.first("embedding").alias("embedding"))

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for _, part in pdf.groupby(pdf["embedding"].map(len)):
                yield pd.concat([part.reset_index(drop=True), encode(units(part["embedding"]))], axis=1)

    nodes = cut_lineage(grouped.mapInPandas(code, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in grouped.schema) + ", " + CODE))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                place = mix(pdf["place"].to_numpy().astype(np.uint64))[:, None] + np.arange(SLICES, dtype=np.uint64)
                bucket = mix(mix(place) ^ slices(signs_of(pdf["code"])).astype(np.uint64))
                yield pd.DataFrame({"size": np.repeat(pdf["size"].to_numpy(), SLICES), "bucket": bucket.view(np.int64).ravel(),
                                    "slice": np.tile(np.arange(SLICES), len(pdf)), "node": np.repeat(pdf["node"].to_numpy(), SLICES)})

    buckets = nodes.select("node", "place", F.octet_length("brief").alias("size"), "code").mapInPandas(
        deal, "size int, bucket long, slice int, node long")
    shared = buckets.groupBy("size", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (
        buckets.join(shared, ["size", "bucket"])
        .withColumn("side", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("size", "bucket", "slice", "node", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
        .join(nodes.select("node", "code", "factor", "spread", "brief", "step", "lost"), "node")
    )
    members = _open_members(dealt, least).join(nodes.select("node", "copies", "code", "embedding"), "node")
    found = cut_lineage(_linked_members(members, least))

    groups = connected_components(found, "node", "reached").withColumnRenamed("component", "component_id")
    counted = nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left").select(
        "name_1", "name_2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"))
    linked = named.join(counted, ["name_1", "name_2"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
