"""Mine hard negatives: for an anchor and each of its positives, other labels' vectors that score nearly as high.

An inverted multi-index finds them. Each half of a vector has its own small
codebook, and a pair of codewords is a cell. For an anchor, each codeword bounds
what its half can add to a score: the inner product with the codeword plus the
anchor's length times the codeword's radius. A heap over the two sorted lists
visits cells by the sum of both bounds. First it visits the nearest cells; their
best scores then certify the windows, and it goes on until no cell can hold a
better one. Results are exact, however poorly the codewords fit.

Rows of a cell are compared in blocks, with the anchors that visit it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.batches import whole_groups
from postlens.session import cut_lineage

CODEWORDS = 8
SAMPLED_NUMBERS = 4_000_000
BLOCK = 4096
PROBED = 16
LONGEST = 2.0**55

REQUEST = "cell int, piece int, part int, id long, label long, vector binary, keys array<long>, lows array<long>, highs array<long>"
FOUND = "anchor_id long, key long, score long, vec_id long"


def codebook(points: np.ndarray, size: int = CODEWORDS, rounds: int = 12) -> np.ndarray:
    """Centres by k-means, started from spread-out points."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centres = points[:1]
    far = np.linalg.norm(points - centres[0], axis=1)
    while len(centres) < size and far.any():
        centres = np.vstack([centres, points[far.argmax()]])
        far = np.minimum(far, np.linalg.norm(points - centres[-1], axis=1))
    for _ in range(rounds):
        nearest = nearest_codeword(points, centres)[0]
        centres = np.stack([points[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return centres


def nearest_codeword(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centre and the distance to it."""
    near = np.zeros(len(points), dtype=np.int64)
    least = np.full(len(points), np.inf)
    for i, centre in enumerate(centres):
        distance = np.linalg.norm(points - centre, axis=1)
        near, least = np.where(distance < least, i, near), np.minimum(least, distance)
    return near, least


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves, the largest distance to each codeword, and the rows of each cell."""

    books: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    rows: dict[int, int]

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, float, int]]:
        """(highest score, lowest score, cell) of all cells, by their highest possible score."""
        half, sides = anchor.shape[0] // 2, []
        for part, book, radius in zip((anchor[:half], anchor[half:]), self.books, self.radii, strict=True):
            middle, reach = book @ part, np.linalg.norm(part) * radius
            order = np.argsort(-(middle + reach), kind="stable")
            sides.append((order.tolist(), (middle + reach)[order].tolist(), (middle - reach)[order].tolist()))
        (one, high, low), (other, high_, low_) = sides
        heap, seen = [(-high[0] - high_[0], 0, 0)], {(0, 0)}
        while heap:
            bound, i, j = heapq.heappop(heap)
            slack = 1 + 1e-9 * abs(bound)
            yield slack - bound, low[i] + low_[j] - slack, one[i] * len(other) + other[j]
            for step in ((i + 1, j), (i, j + 1)):
                if step[0] < len(one) and step[1] < len(other) and step not in seen:
                    seen.add(step)
                    heapq.heappush(heap, (-high[step[0]] - high_[step[1]], *step))


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors, exactly: as doubles where these are exact, which is faster."""
    a, b = anchors.astype(np.float64), rows.astype(np.float64)
    if np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() < 2**52:
        return (a @ b.T).astype(np.int64)
    return anchors @ rows.T


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype=np.int64).reshape(len(vectors), -1)


def _first(scored: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "key").orderBy(F.col("score").desc(), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


class _Search:
    """The indexed rows, and the search for the best of them within windows of scores."""

    def __init__(self, index: DataFrame, books: tuple[np.ndarray, np.ndarray]):
        cells = index.groupBy("cell").agg(F.count("*").alias("n"), F.max("far_1").alias("r1"), F.max("far_2").alias("r2")).collect()
        radii = np.zeros(len(books[0])), np.zeros(len(books[1]))
        for r in cells:
            for radius, codeword, far in zip(radii, divmod(r["cell"], len(books[1])), (r["r1"], r["r2"]), strict=True):
                radius[codeword] = max(radius[codeword], far)
        self.multi = MultiIndex(books, radii, {r["cell"]: r["n"] for r in cells})
        pieces = index.sparkSession.createDataFrame([(r["cell"], -(-r["n"] // BLOCK)) for r in cells], "cell int, pieces int")
        self.rows = index.join(F.broadcast(pieces), "cell").select(
            "cell", F.pmod(F.xxhash64("vec_id"), "pieces").cast("int").alias("piece"), F.col("vec_id").alias("id"), "label", "vector")

    def _requests(self, windows: DataFrame, probe: bool) -> DataFrame:
        """Each anchor with each block of rows that may hold what it looks for; ``probe`` takes the nearest cells, else the others."""
        multi, enough = self.multi, sum(self.multi.rows.values()) / PROBED
        parts = max(1, -(-windows.count() // BLOCK))

        def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                at, cells, pieces = [], [], []
                for i, (vector, lows, highs) in enumerate(zip(pdf["vector"], pdf["lows"], pdf["highs"], strict=True)):
                    seen, least, most = 0, min(lows), max(highs)
                    for high, low, cell in multi.visit(np.frombuffer(vector, dtype=np.int64).astype(np.float64)):
                        if high < least or probe and seen >= enough:
                            break
                        near, n = seen < enough, multi.rows.get(cell, 0)
                        seen += n
                        if near == probe and low <= most:
                            for piece in range(-(-n // BLOCK)):
                                at.append(i)
                                cells.append(cell)
                                pieces.append(piece)
                if at:
                    yield pdf.iloc[at].assign(cell=cells, piece=pieces)

        asked = windows.withColumns({"cell": F.lit(0), "piece": F.lit(0), "part": F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")})
        return asked.select(*[c.split()[0] for c in REQUEST.split(", ")]).mapInPandas(visit, REQUEST)

    def _pass(self, windows: DataFrame, same: bool, top: int, probe: bool) -> DataFrame:
        keys = ["cell", "piece", "part"]
        requests = cut_lineage(self._requests(windows, probe))
        rows = self.rows.join(requests.select(*keys).distinct(), ["cell", "piece"])

        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf, starts in whole_groups(batches, keys):
                asks = pdf["lows"].notna().to_numpy()
                for start, end in zip(starts[:-1], starts[1:], strict=True):
                    group, asking = pdf.iloc[start:end], asks[start:end]
                    others, anchors = group[~asking], group[asking]
                    for i in range(0, len(anchors) if len(others) else 0, 256):
                        yield from _best(anchors.iloc[i : i + 256], others, same, top)

        both = requests.unionByName(rows, allowMissingColumns=True)
        return both.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, FOUND)

    def best(self, windows: DataFrame, same: bool, top: int) -> DataFrame:
        """(anchor_id, key, score, vec_id, rank): the ``top`` best rows of each window, of the anchor's label or of others.

        ``windows`` has the anchors' (id, label, vector), and for each window its
        key, lowest and highest score.
        """
        near = cut_lineage(_first(self._pass(windows, same, top, True), top))
        full = near.where(F.col("rank") == top).groupBy(F.col("anchor_id").alias("id")).agg(
            F.map_from_entries(F.collect_list(F.struct("key", "score"))).alias("certified"))
        raised = F.zip_with("keys", "lows", lambda key, low: F.greatest(low, F.try_element_at("certified", key)))
        rest = windows.join(full, "id", "left").withColumn("lows", F.when(F.col("certified").isNull(), F.col("lows")).otherwise(raised))
        return _first(near.drop("rank").unionByName(self._pass(rest.drop("certified"), same, top, False)), top)


def _best(anchors: pd.DataFrame, rows: pd.DataFrame, same: bool, top: int) -> Iterator[pd.DataFrame]:
    """The best rows of one block for each window of each anchor."""
    score, ids, own = scores(_stack(anchors["vector"]), _stack(rows["vector"])), rows["id"].to_numpy(), anchors["id"].to_numpy()
    fits = (anchors["label"].to_numpy()[:, None] == rows["label"].to_numpy()) == same
    fits &= own[:, None] != ids
    for w in range(anchors["keys"].map(len).max()):
        key, low, high = (np.array([x[w] if w < len(x) else none for x in anchors[c]], dtype=np.int64)
                          for c, none in (("keys", 0), ("lows", 1), ("highs", 0)))
        a, b = np.nonzero(fits & (score >= low[:, None]) & (score <= high[:, None]) & (low <= high)[:, None])
        order = np.lexsort((ids[b], -score[a, b], a))
        a, b = a[order], b[order]
        place = np.arange(len(a)) - np.searchsorted(a, a)
        a, b = a[place < top], b[place < top]
        if len(a):
            yield pd.DataFrame({"anchor_id": own[a], "key": key[a], "score": score[a, b], "vec_id": ids[b]})


def _indexed(vectors: DataFrame, anchors: Column, scale: int) -> tuple[DataFrame, tuple[np.ndarray, np.ndarray]]:
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    rows = vectors.where(F.col("label").isNotNull() & F.forall("embedding", finite)).select(
        "vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"))
    width = max(2, rows.agg(F.max(F.size("embedding"))).first()[0] or 0)

    def whole(embeddings: pd.Series) -> np.ndarray:
        out = np.zeros((len(embeddings), width))
        for row, x in zip(out, embeddings, strict=True):
            row[: len(x)] = x
        return np.floor(out * scale)

    sample = whole(rows.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(
        max(1, SAMPLED_NUMBERS // width)).toPandas()["embedding"])
    books = codebook(sample[:, : width // 2]), codebook(sample[:, width // 2 :])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = whole(pdf["embedding"])
            short = (x**2).sum(1) < LONGEST
            if not short.any():
                continue
            pdf, x = pdf[short], x[short]
            (one, far_1), (two, far_2) = (nearest_codeword(part, book) for part, book in zip((x[:, : width // 2], x[:, width // 2 :]), books, strict=True))
            yield pd.DataFrame({"vec_id": pdf["vec_id"], "label": pdf["label"], "anchor": pdf["anchor"], "cell": one * len(books[1]) + two,
                                "far_1": far_1, "far_2": far_2, "vector": [v.tobytes() for v in x.astype(np.int64)]})

    schema = "vec_id long, label long, anchor boolean, cell int, far_1 double, far_2 double, vector binary"
    return cut_lineage(rows.mapInPandas(place, schema)), books


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100,
                   scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has (vec_id, embedding, label), and ``anchors`` tells which rows
    are anchors. Components are multiplied by ``scale`` and rounded down, and a
    score is the inner product of these integers; higher scores come first, then
    smaller ids. An anchor's positives are its ``positives`` best other rows of
    the same label; for each, the ``negatives`` best rows of other labels follow
    that score between ``least`` and ``most`` per cent of it.

    Rows without a label or vector, with null or infinite components, or whose
    integer vector is longer than 2**27.5, take no part. Shorter vectors are
    filled up with zeros. Ids must be unique; other columns are ignored.
    """
    index, books = _indexed(vectors, anchors, scale)
    search = _Search(index, books)
    asking = index.where("anchor").select(F.col("vec_id").alias("id"), "label", "vector")
    lowest, highest = -(2**62), 2**62
    anything = asking.select("*", F.array(F.lit(0).cast("long")).alias("keys"), F.array(F.lit(lowest)).alias("lows"), F.array(F.lit(highest)).alias("highs"))
    liked = cut_lineage(search.best(anything, True, positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"({least} * score + pmod(-{least} * score, 100)) div 100").alias("low"),
        F.expr(f"({most} * score - pmod({most} * score, 100)) div 100").alias("high")))
    windows = liked.where("low <= high").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "low", "high")).alias("w")).select(
        "id", F.col("w.positive_id").alias("keys"), F.col("w.low").alias("lows"), F.col("w.high").alias("highs"))
    mined = search.best(asking.join(windows, "id"), False, negatives)
    return mined.withColumnRenamed("key", "positive_id").join(liked, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
