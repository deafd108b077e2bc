from __future__ import annotations

import hashlib
import math

import numpy as np

from tickwise.llm import centroids, queries


def brute_force(vectors, clusters, rounds, size):
    points = [(i, [math.floor(1024 * float(c)) for c in v]) for i, v in vectors
              if v is not None and len(v) == size and all(c is not None and math.isfinite(c) for c in v)]
    centres = [x for _, x in sorted(points, key=lambda p: hashlib.sha256(f"3:{p[0]}".encode()).hexdigest())[:clusters]]
    far = lambda x, c: sum((a - b) ** 2 for a, b in zip(x, c, strict=True))
    nearest = lambda x: min(range(len(centres)), key=lambda k: (far(x, centres[k]), k))
    for _ in range(rounds):
        groups = [[] for _ in centres]
        for _, x in points:
            groups[nearest(x)].append(x)
        centres = [[sum(c) // len(g) for c in zip(*g, strict=True)] if g else old for g, old in zip(groups, centres, strict=True)]
    return {i: (nearest(x), far(x, centres[nearest(x)])) for i, x in points}, centres


def vectors(n, size):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(6, size))[rng.integers(0, 6, n)] * .3 + rng.normal(size=(n, size)) * .2
    x[: n // 3] = x[0]
    odd = [None, [], [0.0] * (size - 1), [0.0] * (size + 1), [None, *[0.0] * (size - 1)], [float("nan"), *[0.0] * (size - 1)],
           [float("-inf"), *[0.0] * (size - 1)], [0.0] * size]
    return [(int(i), v) for i, v in enumerate([*x.astype(np.float32).tolist(), *odd])]


def test_clusters_equal_brute_force(spark):
    rows = vectors(300, 4)
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, cluster int").repartition(5)
    for clusters, rounds in [(8, 10), (1, 2), (40, 4)]:
        out, centres = centroids.cluster(df, clusters, rounds, size=4)
        true, final = brute_force(rows, clusters, rounds, 4)
        assert {r.vec_id: (r.cluster, r.distance) for r in out.collect()} == true
        assert centres == final


def test_drift_is_the_norm_of_the_whole_way():
    history = [np.array(c) for c in ([[0, 0], [9, 9], [5, 5]], [[6, 8], [9, 9], [5, 5]], [[0, 0], [9, 10], [5, 5]])]
    moved, others = centroids.drift(history)
    assert moved.tolist() == [[0, 1, 0], [10, 1, 0], [0, 0, 0]]
    assert others.tolist() == [[1, 0, 1], [1, 10, 10], [0, 0, 0]]


def test_bounds_spare_most_comparisons(spark, monkeypatch):
    history = [np.array([[0], [1000]]), np.array([[2], [1001]])]
    x = np.array([[1], [499], [900]], dtype=np.int32)
    compared = []
    monkeypatch.setattr(centroids, "assign", lambda x, c, whole=centroids.assign: compared.append(len(x)) or whole(x, c))
    import pyarrow as pa
    best, own, after = centroids.assign(x.astype(np.int64), history[0])
    names = ["vec_id", "x", "cluster", "seen", "own", "next", "moved"]
    batch = pa.RecordBatch.from_arrays(
        [pa.array([1, 2, 3]), pa.array([r.tobytes() for r in x]), pa.array(best), pa.array([0, 0, 0], pa.int32()),
         pa.array(np.sqrt(own)), pa.array(np.sqrt(after)), pa.array(best)], names=names)
    compared.clear()
    out = next(centroids._step(history)(iter([batch])))
    assert compared == [1] and out.column("cluster").to_pylist() == [0, 0, 1] and out.column("seen").to_pylist() == [0, 1, 0]


def test_very_large_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.0]), (3, [-1e299, 1.0])], "vec_id long, embedding array<double>")
    out, centres = centroids.cluster(df, 2, 3, size=2)
    assert out.count() == 3 and len(centres) == 2
    out, centres = centroids.cluster(df.limit(0), 2, 3, size=2)
    assert out.count() == 0 and centres == []


def test_every_vector_has_its_clusters_figures(spark, tmp_path):
    rows = vectors(200, 64)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    out = queries.vector_clusters(spark, str(tmp_path)).collect()
    true, centres = brute_force(rows, 8, 10, 64)
    assert {r.vec_id: (r.cluster, r.distance) for r in out} == true
    for r in out:
        assert r.inertia == sum(d for _, d in true.values())
        assert r.cluster_inertia == sum(d for c, d in true.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()
