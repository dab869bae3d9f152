"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with pointer jumping: every node starts with the
smallest id among itself and its neighbours; each round takes the smallest
label among the neighbours' labels and then jumps to the label of its label.
Labels always name a node of the same component and only decrease, so the
loop ends with every node labelled by its component's smallest id. Each round
is a join and an aggregation; its result is checkpointed so lineage stays
short however many rounds the graph needs, and the loop runs until no label
changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import cut_lineage


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node with an edge; component is the smallest node id."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    both = cut_lineage(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())

    labels = cut_lineage(
        both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")).withColumnRenamed("a", "node")
    )
    while True:
        neighbour = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(
            F.min("label").alias("nlabel")
        )
        stepped = labels.join(neighbour.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("nlabel", "label")).alias("label")
        )
        hop = stepped.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        jumped = stepped.join(hop, "label", "left").select(
            "node", F.least("label", F.coalesce("jump", "label")).alias("label")
        )
        jumped = cut_lineage(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
