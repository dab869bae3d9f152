import numpy as np
import pandas as pd

from postlens.llm.vector_links import encode, error_bound, link_vectors, signs_of, turned_back, units

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def plain(rows):
    """Every pair compared, links followed one by one."""
    usable = {}
    for i, v, label, _ in rows:
        if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            x = np.array(v, dtype=np.float32).astype(float)
            usable[i] = (label, x / np.linalg.norm(x))
    links, group = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    ids = sorted(usable)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            (la, x), (lb, y) = usable[a], usable[b]
            if la == lb and len(x) == len(y) and x @ y >= 0.98:
                links[a] += 1
                links[b] += 1
                if group[a] != group[b]:
                    old, new = max(group[a], group[b]), min(group[a], group[b])
                    group = {i: new if g == old else g for i, g in group.items()}
    return {(i, links[i], group[i], group[i] == i) for i in links}


def test_equals_comparing_every_pair(spark, monkeypatch):
    monkeypatch.setattr("postlens.llm.vector_links.BLOCK", 8)
    draw = np.random.default_rng(5)
    vectors = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    for size in (1, 1, 3, 5, 40):
        centre = draw.standard_normal(16)
        vectors += [(centre + draw.standard_normal(16) * np.linalg.norm(centre) * 0.03).tolist() for _ in range(size)]
        vectors += [vectors[-1]] * 3 + [[3 * x for x in vectors[-1]]]
    rows = [(int(i), v, [1, 1, 2, None][k % 4] if k > 8 else 1, "x") for k, (i, v) in enumerate(zip(draw.permutation(999), vectors))]
    assert {tuple(r) for r in link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()} == plain(rows)
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_estimates_are_unbiased_and_bounded():
    x = units(pd.Series(list(np.random.default_rng(1).standard_normal((400, 64)))))
    stored = encode(x)
    errors = turned_back(signs_of(stored["code"]), stored["factor"].to_numpy(), 64) @ x.T - x @ x.T
    assert abs(errors[~np.eye(400, dtype=bool)].mean()) < 0.003
    assert (np.abs(errors) <= error_bound(stored["spread"].to_numpy(), 64)[:, None] + 1e-9).mean() > 0.999
    brief = np.frombuffer(b"".join(stored["brief"]), dtype=np.int8).reshape(400, 64) * stored["step"].to_numpy()[:, None]
    assert np.allclose(np.linalg.norm(x - brief, axis=1), stored["lost"]) and stored["lost"].max() < 0.02


def test_pairs_at_the_threshold_stay_open():
    draw = np.random.default_rng(3)
    x = units(pd.Series(list(draw.standard_normal((5000, 64)))))
    away = draw.standard_normal(x.shape)
    away -= np.einsum("ij,ij->i", away, x)[:, None] * x
    y = 0.98 * x + np.sqrt(1 - 0.98**2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    stored = encode(x)
    guess = np.einsum("ij,ij->i", turned_back(signs_of(stored["code"]), stored["factor"].to_numpy(), 64), y)
    bound = error_bound(stored["spread"].to_numpy(), 64, 0.98)
    assert (guess + bound >= 0.98).all() and bound.max() < 0.05
