import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm.hard_negatives import MultiIndex, codebook, hard_negatives, nearest_codeword

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain(rows, positives=5, negatives=5):
    """Every anchor compared with every row, in Python integers."""
    usable = {}
    for i, v, label, _ in rows:
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = (label, [math.floor(256 * x) for x in np.array(v, dtype=np.float32).tolist()])
    out = set()
    for a, (label, v) in usable.items():
        if a % 10 == 0:
            score = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in usable.items() if i != a}
            ranked = sorted(score, key=lambda i: (-score[i], i))
            for p in [i for i in ranked if usable[i][0] == label][:positives]:
                fits = [i for i in ranked if usable[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
                out |= {(a, p, k, n, score[p], score[n]) for k, n in enumerate(fits[:negatives], 1)}
    return out


@pytest.mark.parametrize("block", [16, 4096])
def test_equals_comparing_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr("postlens.llm.hard_negatives.BLOCK", block)
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((6, 12)) * 3
    vectors = [None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [None] * 12, [float("inf")] * 12, [1.0, 2.0], [50_000.0, -70_000.0], [900_000.0] * 2]
    vectors += [(centres[i % 6] + draw.standard_normal(12) * 0.3).tolist() for i in range(300)] + [centres[0].tolist()] * 60
    ids = draw.permutation(2000)[: len(vectors)]
    rows = [(int(i), v, [0, 1, 2, 2, None][k % 5] if k > 9 else 1, "x") for k, (i, v) in enumerate(zip(ids, vectors))]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    known = [r for r in rows if not r[1] or r[1][0] != 900_000.0]
    assert len(found) > 100 and {tuple(r) for r in found} == plain(known)


def test_no_vectors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    too_long = spark.createDataFrame([(i, [1e9, 1.0], i % 2, "x") for i in range(4)], SCHEMA)
    assert hard_negatives(too_long, F.lit(True)).count() == 0


def test_cells_are_visited_by_bounds_that_hold():
    draw = np.random.default_rng(1)
    x = np.floor(draw.standard_normal((500, 8)) * 50)
    books = codebook(x[:, :4]), codebook(x[:, 4:])
    (one, far), (two, far_) = nearest_codeword(x[:, :4], books[0]), nearest_codeword(x[:, 4:], books[1])
    radii = tuple(np.array([f[c == i].max(initial=0) for i in range(len(b))]) for c, f, b in ((one, far, books[0]), (two, far_, books[1])))
    cell = one * len(books[1]) + two
    visits = list(MultiIndex(books, radii, {}).visit(x[0]))
    assert [v[0] for v in visits] == sorted((v[0] for v in visits), reverse=True)
    assert sorted(v[2] for v in visits) == list(range(len(books[0]) * len(books[1])))
    assert all(low <= s <= high for high, low, c in visits for s in (x[cell == c] @ x[0]))
