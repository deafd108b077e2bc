from __future__ import annotations

import numpy as np

from tickwise.llm import embeddings


def test_links_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    groups = [rng.normal(size=16) + rng.normal(size=(k, 16)) * s for k, s in [(1, 0)] * 300 + [(40, .2), (90, .25), (5, .1), (3, .4)]]
    x = np.concatenate(groups).astype(np.float32)
    x = np.concatenate([x, x[:3], x[-100:-90] * np.float32(2)])
    ids = rng.permutation(5 * len(x))[:len(x)]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    root = ids.copy()
    for _ in range(len(x)):
        new = np.minimum(root, np.where(near, root, root.max()).min(axis=1))
        if (new == root).all():
            break
        root = new
    odd = [(90_000, None), (90_001, [0.0] * 16), (90_002, [float("nan")] + [1.0] * 15), (90_003, [None] + [1.0] * 15),
           (90_004, [float("inf")] + [1.0] * 15)]
    df = spark.createDataFrame([*((int(i), v.tolist(), 1) for i, v in zip(ids, x, strict=True)), *((*o, 1) for o in odd)],
                               "vec_id long, embedding array<float>, id int")
    for block in (4000, 60):
        monkeypatch.setattr(embeddings, "BLOCK", block)
        out = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicates(df).collect()}
        assert len(out) == len(x) + len(odd) and all(out[i] == (0, i, True) for i, _ in odd)
        found, true = sum(out[i][0] for i in ids), near.sum()
        assert 0.95 * true <= found <= true
        assert np.mean([out[i][1] == r for i, r in zip(ids, root, strict=True)]) > 0.97


def test_a_large_group_over_many_shards_is_linked_whole(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 40)
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(size=16) + rng.normal(size=(500, 16)) * .2, rng.normal(size=(500, 16))])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum() - len(x)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = sum(r.n_links for r in embeddings.near_duplicates(df).collect())
    assert 0.95 * true <= found <= true


def test_empty(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert embeddings.near_duplicates(df).first().kept and embeddings.near_duplicates(df.limit(0)).count() == 0
