import re
from collections import Counter, defaultdict

import numpy as np

from postlens.llm.mixing import fit_lengths, mix_sources, mixed_documents, share_budget

SCHEMA = "doc_id long, text string, source string, copies string"


def test_lengths_sum_to_the_budget():
    random = np.random.default_rng(3)
    for _ in range(30):
        lengths = np.unique(random.integers(1, 20_000, 900))
        counts = random.integers(1, 9, len(lengths))
        budget = int(random.integers(1, (lengths * counts).sum()))
        taken = fit_lengths(lengths, counts, budget)
        assert ((0 <= taken) & (taken <= counts)).all()
        assert 0 <= budget - (taken * lengths).sum() < 2


def test_small_sums_are_best_possible():
    for budget in range(1, 30):
        taken = fit_lengths(np.array([3, 7]), np.array([2, 3]), budget)
        best = max(s for a in range(3) for b in range(4) if (s := 3 * a + 7 * b) <= budget)
        assert (taken * [3, 7]).sum() == best


def test_few_long_documents_fill_the_budget():
    lengths = np.array([6000, 7000, 8000])
    assert fit_lengths(lengths, np.array([1, 1, 1]), 15_000).tolist() == [0, 1, 1]
    assert (fit_lengths(lengths, np.array([9, 9, 9]), 95_000) * lengths).sum() == 95_000


def test_full_sources_pass_their_share_on():
    assert share_budget([10, 100, 0], [3, 1, 2], 110, 2) == [20, 90, 0]
    assert share_budget([], [], 0, 2) == []


def test_mix(spark):
    texts = ["a b c", "", None, "x " * 40, "one", "a b c", "t\x0bu\x1fv", "a b c"]
    rows = [(i, texts[i % len(texts)], ["news", None, "Web", "web"][i % 4 if i % 3 else 0], "x") for i in range(400)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(got) == sorted(mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect())
    taken, size, targets = Counter(), Counter(), defaultdict(set)
    for r in got:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", rows[r.doc_id][1] or "")) and r.taken <= 2 * r.size
        taken[r.source] += r.taken
        size[r.source] += r.size
        targets[r.source].add((r.source_size, r.target))
    assert len(got) == 400
    order = sorted((s for s in size if s is not None)) + [None]
    want = share_budget([size[s] for s in order], [3, 1, 2, 3], 1.5 * sum(size.values()), 2)
    for source, target in zip(order, want, strict=True):
        assert targets[source] == {(size[source], target)} and abs(taken[source] - target) <= 1


def test_repeated_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(i, "a b", "s", str(i)) for i in range(10)], SCHEMA)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == 15
    assert mixed_documents(docs.where("false")).count() == 0
