import random

import numpy as np
import pytest

from postlens.llm.near_duplicates import chunk_keys, near_duplicates

SCHEMA = "doc_id long, text string, node long, key string, component_id long"


def plain(rows, width, percent):
    """Every pair compared, links followed one by one."""
    sets = {}
    for doc_id, text in rows:
        w = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    group = {d: d for d in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return {(d, len(sets[d]), group[d], d == group[d]) for d in ids}


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_equals_comparing_every_pair(spark, width, percent):
    pick = random.Random(width)
    word = lambda: f"w{pick.randint(0, 3000)}"
    texts = [None, "", " \n", "One", "one", "one two", "ONE\ttwo", "É x", "é x"]
    for _ in range(12):
        text = [word() for _ in range(pick.choice([30, 80, 300]))]
        for _ in range(pick.choice([1, 2, 12])):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(pick.randint(0, max(1, len(text) // 50))):
                text[pick.randrange(len(text))] = word()
    ids = pick.sample(range(-500, 5000), len(texts))
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in zip(ids, texts, strict=True)], SCHEMA)
    got = near_duplicates(docs, width, percent)
    assert {tuple(r) for r in got.collect()} == plain(list(zip(ids, texts, strict=True)), width, percent)


def test_one_error_in_each_chunk_leaves_a_common_key():
    draw = np.random.default_rng(1)
    one = draw.integers(0, 2**16, (50, 45), dtype=np.uint16)
    other = one.copy()
    for row in other:
        wrong = draw.permutation(45)[:17]
        row[wrong] ^= 1
    assert (chunk_keys(one) == chunk_keys(other)).any(1).all()


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
