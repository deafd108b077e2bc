from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tickwise.llm import phrases


def brute_force(docs, least, longest, top):
    f, total = Counter(), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            w = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(w)
            for n in range(1, longest + 1):
                f.update((lang, tuple(w[i:i + n])) for i in range(len(w) - n + 1))
    able = {p: a for p, a in f.items() if a >= least and len(p[1]) > 1}
    out = defaultdict(list)
    for (lang, p), a in able.items():
        if any(l == lang and len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q)))
               for (l, q), b in able.items()):
            continue
        score, k = min((1000 * a * total[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
        out[lang].append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return {(lang, rank, p.decode(), -a, l, r, total[lang], -score)
            for lang, rows in out.items() for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)}


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(8)
    words = ["ab", "É", "é", "c'd", "New", "york", "city", "x", " ", "😀", "of", "the"]
    fixed = ["New York city", "of the", "x x x x x x", "a\tb  c d e f", "é É"]
    text = lambda: "".join(rng.choice([rng.choice(fixed), rng.choice(words)]) + rng.choice([" ", "  ", "\t", " ", ", ", "\n", "!"])
                           for _ in range(rng.choice([1, 5, 200]))).strip(rng.choice([" ", "", " ,!\n\t"]))
    return [(text(), rng.choice(["en", "en", "fr", None, "und", ""])) for _ in range(150)] + [
        (None, "en"), ("", "de"), (" ,.", "en"), ("no end", "de"), ("x " * 30_000, "fr")]


@pytest.mark.parametrize("burst, held, bits", [(50_000, 500_000, 1 << 28), (3, 20, 1 << 28), (20, 100, 64)])
def test_phrases_equal_brute_force(spark, docs, monkeypatch, burst, held, bits):
    monkeypatch.setattr(phrases, "BURST", burst)
    monkeypatch.setattr(phrases, "HELD", held)
    monkeypatch.setattr(phrases, "FILTER", bits)
    df = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, n int").repartition(4)
    out = phrases.collocations(df, least=20, longest=5, top=40).collect()
    assert {tuple(r) for r in out} == brute_force(docs, 20, 5, 40) and len(out) > 60


def test_no_texts(spark):
    df = spark.createDataFrame([(None, None)], "text string, lang string")
    assert phrases.collocations(df).count() == 0 and phrases.collocations(df.limit(0)).count() == 0
