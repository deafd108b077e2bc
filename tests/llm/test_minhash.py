from __future__ import annotations

import random

from tickwise.llm import minhash
from tickwise.llm.components import components


def brute_force(docs, n, percent):
    sets = {}
    for i, text in docs:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    group = {i: i for i in sets}
    find = lambda i: i if group[i] == i else find(group[i])
    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                group[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def test_groups_equal_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefgh") + rng.choice("rstuvxyz") + rng.choice("aeiou")
    docs = []
    for _ in range(25):
        base = [word() for _ in range(rng.choice([2, 3, 30, 120, 400]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 4, 9]) * len(base) // 200):
                copy[rng.randrange(len(copy))] = word()
            docs.append(" ".join(copy).upper() if rng.random() < .2 else "\n".join(copy))
    docs += [None, None, "", " ", "A", "a", "b"]
    docs = list(zip(rng.sample(range(10_000), len(docs)), docs, strict=True))
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, kept string")
    for block in (minhash.BLOCK, 3):
        monkeypatch.setattr(minhash, "BLOCK", block)
        out = minhash.near_duplicates(df, 3, 85).collect()
        assert len(out) == len(docs)
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out} == brute_force(docs, 3, 85)


def test_empty_and_repeated(spark):
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "a b c")], "doc_id long, text string")
    assert sorted((r.doc_id, r.kept) for r in minhash.near_duplicates(df).collect()) == [(1, True), (1, True), (2, False)]
    assert minhash.near_duplicates(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = list(range(100))
    random.Random(1).shuffle(chain)
    edges = [*zip(chain[:-1], chain[1:], strict=True), (200, 201), (201, 200), (300, 300)]
    out = {r.node: r.component for r in components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert out == {i: 0 for i in range(100)} | {200: 200, 201: 200}
