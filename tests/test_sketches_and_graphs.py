"""Approximate answers stay inside their stated bounds; clusters match a brute-force union-find."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from postlens.operators import graph, tags
from postlens.sources.posts import load_posts


@pytest.fixture(scope="module")
def posts(spark, data_root):
    return load_posts(spark.read.parquet(str(data_root / "sf0.01" / "post_records.parquet"))).cache()


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_match_union_find(spark):
    random.seed(11)
    edges = [(f"n{random.randint(0, 300):03d}", f"n{random.randint(0, 300):03d}") for _ in range(260)]
    # A long path, to need many rounds of label propagation.
    edges += [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(40)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    expected = _union_find([(a, b) for a, b in edges if a != b])
    assert got == {k: v[0] for k, v in expected.items()}


def test_hashtag_clusters_match_brute_force(spark, posts):
    pairs = tags.hashtag_pairs(posts)
    clusters = {r.hashtag: (r.cluster_id, r.cluster_size) for r in tags.hashtag_clusters(pairs).collect()}
    strong = [(r.tag_a, r.tag_b) for r in pairs.where("post_count >= 3").collect()]
    assert clusters == _union_find(strong)
    assert all(size >= 2 for _, size in clusters.values())
