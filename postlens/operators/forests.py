"""Random forests over one-hot features, grown from each row's active slots.

A row of one-hot features has one active slot per feature, however many slots
there are. Each level of all trees takes one pass over the rows: tasks add up
bootstrap weights and targets per tree, node and active slot, these sums meet in
one small group per tree, and only the chosen splits reach Spark's driver. Only
the rows with a split's slot are summed; the others' sums are what is left of
their parent's. Rows are neither copied per tree nor kept with their bins, so
memory grows with the encoded rows alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.session import cut_lineage

SUBSETS = {"onethird": lambda slots: math.ceil(slots / 3), "sqrt": lambda slots: math.ceil(math.sqrt(slots))}
_SUMS = "forest int, tree int, task int, sums binary, node array<int>"
_FOUND = f"{_SUMS}, slot array<int>, gain array<double>, rows array<double>, means array<double>"
_SAVED = "tree int, splits array<int>, leaves array<double>, importance array<double>, classes int, column string"
# How often a row is drawn when as many rows are drawn as there are: Poisson with mean 1, for each 16-bit number.
_DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]) * 2**16, np.arange(2**16), side="right").astype(np.uint8)


@dataclass
class Forest:
    """Complete binary trees. A node sends rows with its slot active to the right; a finished node tests a slot that no row has."""

    splits: list[np.ndarray]  # per level: (trees, nodes)
    leaves: np.ndarray  # (trees, leaves, 1 or classes): mean target, or share of each class
    importance: np.ndarray  # (trees, slots): decrease of squared error or Gini impurity, each tree's sum being 1
    classes: int  # 0: regression
    column: str

    @property
    def feature_importances(self) -> np.ndarray:
        mean = self.importance.mean(axis=0)
        return mean / (mean.sum() or 1.0)

    def transform(self, encoded: DataFrame, features: str = "features") -> DataFrame:
        """Add the prediction: the trees' mean, or the number of the class with the greatest mean share."""
        return with_predictions([self], encoded, features)

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(tree, [int(s) for level in self.splits for s in level[tree]], self.leaves[tree].ravel().tolist(), self.importance[tree].tolist(),
                 self.classes, self.column) for tree in range(len(self.leaves))]
        spark.createDataFrame(rows, _SAVED).coalesce(1).write.parquet(path)


def with_predictions(forests: Sequence[Forest], encoded: DataFrame, features: str = "features") -> DataFrame:
    """Add the predictions of forests over the same slots; all of them share one pass over the rows."""
    models, size = [(f.column, f.splits, f.leaves, f.classes) for f in forests], forests[0].importance.shape[1]

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for slots in batches:
            lengths = slots.str.len().to_numpy(np.int64)
            has_slot = np.zeros((len(slots), size + 2), np.uint8)
            if lengths.sum():
                has_slot[np.repeat(np.arange(len(slots)), lengths), np.concatenate(slots.to_numpy())] = 1
            found = {}
            for column, splits, leaves, classes in models:
                total = np.zeros((len(slots), leaves.shape[2]))
                for tree in range(len(leaves)):
                    total += leaves[tree][_nodes(has_slot, [level[tree] for level in splits])]
                found[column] = total.argmax(axis=1).astype(float) if classes else total[:, 0] / len(leaves)
            yield pd.DataFrame(found)

    schema = ", ".join(f"{f.column} double" for f in forests)
    scored = encoded.withColumn("_predictions", F.pandas_udf(predict, schema)(active_slots(features)))
    return scored.withColumns({f.column: F.col("_predictions")[f.column] for f in forests}).drop("_predictions")


def load_forest(spark: SparkSession, path: str) -> Forest:
    rows = spark.read.parquet(path).orderBy("tree").collect()
    splits, (classes, column) = np.array([r.splits for r in rows]), (rows[0].classes, rows[0].column)
    depth = (splits.shape[1] + 1).bit_length() - 1
    return Forest([splits[:, 2**d - 1:2 ** (d + 1) - 1] for d in range(depth)], np.array([r.leaves for r in rows]).reshape(len(rows), 2**depth, -1),
                  np.array([r.importance for r in rows]), classes, column)


def active_slots(features: str) -> Column:
    """The numbers of a vector's slots that are not zero."""
    vector = F.unwrap_udt(features)
    dense = F.filter(F.transform(vector["values"], lambda x, i: F.when(x != 0, i)), lambda i: i.isNotNull())
    return F.coalesce(vector["indices"], dense)


def _nodes(has_slot: np.ndarray, splits: Iterable[np.ndarray]) -> np.ndarray:
    """The node of one tree that each row reaches after the given levels."""
    flat, start = has_slot.ravel(), np.arange(len(has_slot)) * has_slot.shape[1]
    node = np.zeros(len(has_slot), np.int64)
    for level in splits:
        node = 2 * node + flat[start + level[node]]
    return node


def _draws(keys: np.ndarray, trees: int) -> np.ndarray:
    """(trees, rows): how often each tree's bootstrap sample holds each row; it depends on the row's key alone."""
    x = keys.astype(np.uint64)[:, None] + np.arange(1, (trees + 3) // 4 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return np.ascontiguousarray(_DRAWS[x.view(np.uint16)[:, :trees]].T)


def grow_forests(encoded: DataFrame, key: str, targets: dict[str, str], classes: int = 0, features: str = "features", width: int = 6, trees: int = 100,
                 seed: int = 42, depth: int = 5, subset: str = "sqrt", leaf_share: float = 0.0) -> list[Forest]:
    """A forest per entry of ``targets`` (target: prediction column); pass ``encoded`` persisted.

    Targets are numbers, or class numbers below ``classes``. Vectors of
    ``features`` hold ones in at most ``width`` slots. Each node tries a random
    ``subset`` of the slots. A leaf holds at least ``leaf_share`` of the rows.
    """
    size = encoded.select(F.max(F.coalesce(F.unwrap_udt(features)["size"], F.size(F.unwrap_udt(features)["values"])))).first()[0]
    least, tried, outputs = max(1.0, leaf_share * encoded.count()), SUBSETS[subset](size), classes or 1
    slots = active_slots(features)
    columns = [F.coalesce(F.get(slots, F.lit(i)), F.lit(size + 1)).alias(f"slot_{i}") for i in range(width)]
    rows = encoded.select(F.xxhash64(key, F.lit(seed)).alias("key"), *columns, *[F.col(t).cast("double").alias(f"target_{i}") for i, t in enumerate(targets)])
    splits: list[np.ndarray] = []
    growing = measured = np.ones((len(targets), trees, 1), bool)
    leaves, importance, before = np.zeros((len(targets), trees, 1, outputs)), np.zeros((len(targets), trees, size)), None
    for level in range(depth):
        sums = rows.mapInPandas(_summing(splits, measured, size, width, classes), _SUMS)
        sums = sums.union(before.select(sums.columns)) if before else sums
        found = cut_lineage(sums.groupBy("forest", "tree").applyInPandas(_splitting(splits, growing, measured, size, seed, tried, least, classes), _FOUND))
        chosen, leaves = np.full((len(targets), trees, 2**level), size), np.repeat(leaves, 2, axis=2)
        shape = (len(targets), trees, 2 ** (level + 1))
        alive, measured = np.zeros(shape, bool), np.zeros(shape, bool)
        for r in found.drop("task", "sums").collect():
            node, slot, split = np.array(r.node), np.array(r.slot), np.array(r.slot) < size
            chosen[r.forest, r.tree, node] = slot
            children = np.concatenate([2 * node, 2 * node + 1])
            leaves[r.forest, r.tree, children] = np.reshape(r.means, (-1, outputs))
            alive[r.forest, r.tree, children] = np.tile(split, 2) & (np.array(r.rows) >= 2 * least)
            np.add.at(importance[r.forest, r.tree], slot[split], np.array(r.gain)[split])
        measured[:, :, 1::2] = alive[:, :, ::2] | alive[:, :, 1::2]
        splits.append(chosen)
        growing, before = alive, found
    importance /= np.maximum(importance.sum(axis=2, keepdims=True), np.finfo(float).tiny)
    return [Forest([level[i] for level in splits], leaves[i], importance[i], classes, column) for i, column in enumerate(targets.values())]


def _summing(splits: Sequence[np.ndarray], measured: np.ndarray, size: int, width: int, classes: int):
    """A task's sums per forest and tree, by measured node and slot: of weights and weighted targets, or of each class's weights.

    Slot ``size`` stands for all rows of the node, the one after it for values without a slot.
    """
    wide, trees, columns = size + 2, measured.shape[1], ["forest", "tree", "task", "sums", "node"]

    def sum_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        task, rows = TaskContext.get().partitionId(), pd.concat(parts)
        slots = np.ascontiguousarray(rows[[f"slot_{i}" for i in range(width)]].to_numpy(np.int64).T)
        has_slot = np.zeros((wide, len(rows)), bool)
        has_slot[slots, np.arange(len(rows))] = True
        with_slot = [np.flatnonzero(has) for has in has_slot[:size]]
        has_slot[size] = not splits
        slots, draws = np.ascontiguousarray(slots.T, np.min_scalar_type(size + 1)), _draws(rows["key"].to_numpy(), trees)
        if not splits:
            targets = rows[[f"target_{i}" for i in range(len(measured))]].to_numpy().T
            sums = _root_sums(has_slot, draws, targets, classes)
            yield pd.DataFrame([(forest, tree, task, found.tobytes(), [0]) for forest, found_by_tree in enumerate(sums) for tree, found in enumerate(found_by_tree)], columns=columns)
            return
        out = []
        for forest, tree in np.argwhere(measured.any(axis=2)):
            target, nodes = rows[f"target_{forest}"].to_numpy(), np.flatnonzero(measured[forest, tree])
            members = [_members(_path([level[forest, tree] for level in splits], node), has_slot, with_slot, draws[tree]) for node in nodes]
            at, place = np.concatenate(members), np.repeat(np.arange(len(nodes)) * wide, [len(m) for m in members])
            if classes:
                place += target[at].astype(np.int64) * len(nodes) * wide
            cell, weight, cells = (slots[at] + place[:, None]).ravel(), draws[tree][at].astype(float), (classes or 1) * len(nodes) * wide
            weights = [weight] if classes else [weight, weight * target[at]]
            found = [np.bincount(cell, np.repeat(w, width), cells) + np.bincount(place + size, w, cells) for w in weights]
            out.append((forest, tree, task, np.concatenate(found).tobytes(), nodes))
        yield pd.DataFrame(out, columns=columns)

    return sum_rows


def _root_sums(has_slot: np.ndarray, draws: np.ndarray, targets: np.ndarray, classes: int) -> np.ndarray:
    """(targets, trees, weights and weighted targets or classes, slots): the sums over all rows, for all trees at once.

    A row is added up for its own slots only.
    """
    if classes:
        values = (targets[:, None] == np.arange(classes)[:, None]).astype(float)
    else:
        values = np.stack([np.ones_like(targets), targets], axis=1)
    flat = np.ascontiguousarray(values.reshape(-1, values.shape[2]).T)
    sums, times = np.zeros((len(has_slot), len(draws), flat.shape[1])), np.ascontiguousarray(draws.T)
    for found, has in zip(sums, has_slot):
        rows = np.flatnonzero(has)
        for start in range(0, len(rows), 1024):
            part = rows[start:start + 1024]
            found += times[part].astype(float).T @ flat[part]
    return np.ascontiguousarray(sums.reshape(*sums.shape[:2], *values.shape[:2]).transpose(2, 1, 3, 0))


def _path(splits: Sequence[np.ndarray], node: int) -> list[tuple[int, bool]]:
    """The slots tested on the way to a node of the next level, and whether its rows have them."""
    steps = [node >> up for up in range(len(splits), -1, -1)]
    return [(level[above], bool(below & 1)) for level, above, below in zip(splits, steps, steps[1:])]


def _members(path: list[tuple[int, bool]], has_slot: np.ndarray, with_slot: list[np.ndarray], draws: np.ndarray) -> np.ndarray:
    """The rows of a tree's sample that take a path, looked up from its rarest slot."""
    rows = min((with_slot[slot] for slot, has in path if has), key=len, default=None)
    rows = np.flatnonzero(draws) if rows is None else rows[draws[rows] > 0]
    for slot, has in path:
        rows = rows[has_slot[slot][rows] == has]
    return rows


def _splitting(splits: Sequence[np.ndarray], growing: np.ndarray, measured: np.ndarray, size: int, seed: int, tried: int, least: float, classes: int):
    """The best split of each growing node of a tree; slot ``size`` if none lowers the impurity. Keeps the nodes' sums for the next level."""
    stats, wide = classes or 2, size + 2

    def split_nodes(parts: pd.DataFrame) -> pd.DataFrame:
        forest, tree = int(parts["forest"].iloc[0]), int(parts["tree"].iloc[0])
        nodes, counted = np.flatnonzero(growing[forest, tree]), np.flatnonzero(measured[forest, tree])
        if not len(nodes):
            return pd.DataFrame({name.split()[0]: [] for name in _FOUND.split(", ")})
        # Added in the order of the tasks, so that a repeated fit gives the same digits.
        new = sum(np.frombuffer(s) for s in parts[parts["task"] >= 0].sort_values("task")["sums"]).reshape(stats, len(counted), wide)
        sums = new[:, np.searchsorted(counted, nodes | 1 if splits else nodes)]
        if splits:
            kept = parts.loc[parts["task"] < 0].iloc[0]
            parents = np.frombuffer(kept["sums"]).reshape(stats, -1, wide)[:, np.searchsorted(kept["node"], nodes >> 1)]
            sums = np.where((nodes & 1)[:, None], sums, parents - sums)
        counts, targets = (sums.sum(axis=0), sums) if classes else (sums[0], sums[1:])
        n, total, n_right, right = counts[:, size, None], targets[:, :, size, None], counts[:, :size], targets[:, :, :size]
        n_left, left = n - n_right, total - right
        squares = lambda s, w: (s**2).sum(axis=0) / np.maximum(w, 1.0)
        gain = squares(left, n_left) + squares(right, n_right) - squares(total, n)
        draw = np.random.default_rng([seed, len(splits), tree]).random((growing.shape[2], size))[nodes]
        gain[(draw.argsort(axis=1).argsort(axis=1) >= tried) | (np.minimum(n_left, n_right) < least)] = 0.0
        best, row = gain.argmax(axis=1), np.arange(len(nodes))
        good = gain[row, best] > 1e-12 * squares(total, n)[:, 0]
        mean = lambda s, w: np.where(good, s[:, row, best] / np.maximum(w[row, best], 1.0), total[:, :, 0] / np.maximum(n[:, 0], 1.0)).T.ravel()
        return pd.DataFrame({
            "forest": [forest], "tree": [tree], "task": [-1], "sums": [sums.tobytes()], "node": [nodes], "slot": [np.where(good, best, size)],
            "gain": [gain[row, best]], "rows": [np.concatenate([n_left[row, best], n_right[row, best]])],
            "means": [np.concatenate([mean(left, n_left), mean(right, n_right)])]})

    return split_nodes
