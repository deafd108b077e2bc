from __future__ import annotations

import random

import pytest

from tickwise.llm import mixture


def water_filling(sizes, weights, most):
    """Targets by the stated procedure: share by weight, cut at the limit, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, target, full = sum(sizes.values()), {}, set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in order}
        over = {s for s in order if s not in full and target[s] >= most * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, " ".join("w" for _ in range(int(rng.paretovariate(1.1) * 20) % 4000)),
             rng.choices(["a", "b", "Z", "é", None, "tiny"], [40, 20, 20, 15, 4, 1])[0], 7) for i in range(3000)]
    rows += [(3000, None, "a", 7), (3001, "", "only-empty", 7), (3002, " \t", None, 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    out = mixture.mix(df).collect()
    assert len(out) == len(rows)
    sizes, taken, target = {}, {}, {}
    for r in out:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert all(r.source_size == sizes[r.source] for r in out)
    expected = water_filling(sizes, (1, 2, 3), 3)
    for s, t in expected.items():
        assert target[s] == pytest.approx(t, rel=1e-9)
        assert taken[s] == pytest.approx(t, rel=0.02, abs=5)
    again = mixture.mix(df.repartition(5, "text")).collect()
    assert sorted(again, key=lambda r: r.doc_id) == sorted(out, key=lambda r: r.doc_id)
    copies = mixture.repeated(df, mixture.mix(df))
    assert copies.columns == df.columns and copies.count() == sum(r.copies for r in out)


def test_rates_are_tilted_by_size(spark):
    df = spark.createDataFrame([(i, "w " * (i % 50 + 1), "ab"[i % 4 == 0]) for i in range(2000)],
                               "doc_id long, text string, source string")
    rates = {(r.source, r.size): r.rate for r in mixture.mix(df, weights=(1, 1)).collect()}
    import math
    for s in "ab":
        logs = {z: math.log(v) / z for (source, z), v in rates.items() if source == s and v < 3}
        assert max(logs.values()) - min(logs.values()) < 1e-9


def test_odd_tables(spark):
    schema = "doc_id long, text string, source string"
    assert mixture.mix(spark.createDataFrame([], schema)).count() == 0
    out = mixture.mix(spark.createDataFrame([(1, None, None), (1, None, None), (2, "", "x")], schema)).collect()
    assert len(out) == 3 and all(r.copies == 0 and r.target == 0 for r in out)
