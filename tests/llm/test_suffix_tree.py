from __future__ import annotations

import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest

from tickwise.llm import suffix_tree


@pytest.mark.parametrize("frequent", [1_000_000, 3])
def test_base_is_exact_and_the_tree_learns_contexts(spark, monkeypatch, frequent):
    monkeypatch.setattr(suffix_tree, "FREQUENT", frequent)
    rng = random.Random(1)
    follow = {"a": "b", "b": "c", "c": "a", "d": "a"}

    def text():
        out = ["a"]
        for _ in range(rng.randrange(200)):
            out.append(follow[out[-1]] if rng.random() < .7 else rng.choice("abcd"))
        return " ".join(out)

    docs = [(i, text()) for i in range(200)] + [(900, None), (901, ""), (902, "new words A"), (902, "new words A")]
    df = spark.createDataFrame([(*d, 0.0) for d in docs], "doc_id long, text string, score double")
    train = df.where("doc_id % 3 != 0")
    split = lambda x: [*(x or "").lower().split(), None]
    counts = Counter(w for i, x in docs if i % 3 for w in split(x))
    n, v = sum(counts.values()), len(counts)
    out = suffix_tree.score(df, train).collect()
    assert len(out) == len(docs)
    texts = dict(docs)
    for r in out:
        tokens = split(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens))
    held = [r for r in out if r.doc_id % 3 == 0 and r.n_tokens > 20]
    if frequent > 3:
        assert sum(r.score for r in held) > 0.85 * sum(r.base_score for r in held)


def test_distributions_sum_to_one(spark):
    rows = spark.createDataFrame([("a b a b a c a b b",)] * 50, "text string")
    words = ["a", "b", "c", "unseen"]
    docs = spark.createDataFrame([(i, f"a {w}") for i, w in enumerate(words)] + [(9, "a")], "doc_id long, text string")
    total = 0.0
    for r in suffix_tree.score(docs, rows).collect():
        assert -20 < r.score < 0
        total += 10 ** r.score
    assert total < 1


def test_empty(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = suffix_tree.score(docs, docs.limit(0)).first()
    assert row.score == row.base_score == 0 and suffix_tree.score(docs.limit(0), docs).count() == 0


def brute_force(training, texts):
    """The tree's log10 probability of each text, from plain counts of every context."""
    split = lambda x: [None, *(x or "").lower().split(), None]
    counts = Counter()
    for x in training:
        t = split(x)
        for i in range(1, len(t)):
            for back in range(suffix_tree.DEPTH + 1):
                if i - back >= 0:
                    counts[tuple(t[i - back:i + 1])] += 1
    single = {k[0]: n for k, n in counts.items() if len(k) == 1}
    total = sum(single.values())
    size = lambda c: single[None] if c == (None,) else counts[c]

    @cache
    def stored(context):
        """The words that a context stores, and whether it is a state."""
        found = {k[-1]: n for k, n in counts.items() if k[:-1] == context and n >= suffix_tree.NEXT}
        if size(context) < suffix_tree.STATE or not found:
            return found, False
        n = size(context)
        below = {w: p(context[1:], w) for w in found}
        rest = 1 - sum(found.values()) / n
        apart = sum(c / n * math.log(c / n / below[w]) for w, c in found.items())
        if rest > 1e-12:
            apart += rest * math.log(rest / max(1e-12, 1 - sum(below.values())))
        return found, apart >= suffix_tree.DIVERGENCE

    @cache
    def p(context, word):
        if not context:
            return (single.get(word, 0) + 1) / (total + len(single) + 1)
        found, state = stored(context)
        shorter = p(context[1:], word)
        if not state:
            return shorter
        left = suffix_tree.SMOOTHING + size(context) - sum(found.values())
        return (found.get(word, 0) + left * shorter) / (size(context) + suffix_tree.SMOOTHING)

    out = []
    for x in texts:
        t = split(x)
        out.append(sum(math.log10(p(tuple(t[max(0, i - suffix_tree.DEPTH):i]), t[i])) for i in range(1, len(t))))
    return out


@pytest.mark.parametrize("frequent", [1_000_000, 12, 0])
def test_scores_equal_a_brute_force_tree(spark, monkeypatch, frequent):
    for name, value in {"FREQUENT": frequent, "STATE": 12, "NEXT": 3, "SMOOTHING": 4.0}.items():
        monkeypatch.setattr(suffix_tree, name, value)
    rng = random.Random(5)
    texts = [None, "", "a", "new", "A b\tC"]
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(30)):
            usual = {("a", "b"): "c", ("c", "b"): "a"}.get(tuple(words[-2:]), "b")
            words.append(usual if rng.random() < .6 else rng.choice("abcde"))
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.score for r in suffix_tree.score(docs, docs.where("doc_id % 4 != 0")).collect()}
    want = brute_force([x for i, x in enumerate(texts) if i % 4], texts)
    assert [got[i] for i in range(len(texts))] == pytest.approx(want)


def test_rare_runs_of_frequent_words_are_left_out_before_they_are_counted(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(500)) + " usual pair" for _ in range(40)]
    docs = spark.createDataFrame([(x,) for x in texts], "text string").repartition(4)
    everything = np.full(1 << suffix_tree.CELLS, ~np.uint64(0))
    pairs = Counter(p for x in texts for p in zip([None, *x.split()], [*x.split(), None]))
    often = spark.sparkContext.broadcast(suffix_tree._often(docs, 2, (everything, everything), 4))
    counted = suffix_tree._counted(docs, 2, often).select("n").collect()
    frequent = sorted(n for n in pairs.values() if n >= 4)
    assert len(pairs) > 15_000 and 40 in frequent
    assert sorted(r.n for r in counted if r.n >= 4) == frequent
    assert len(counted) < len(frequent) + 10
