from __future__ import annotations

import random
import re

from tickwise.llm import decontaminate


def brute_force(docs, items, window):
    split = lambda s: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (s or "").encode().lower())
    out = {}
    for doc_id, text in docs:
        have, hit, found = split(text), set(), set()
        for item, item_text in items:
            want = split(item_text)
            m = min(window, len(want))
            windows = {tuple(want[i:i + m]) for i in range(len(want) - m + 1)} if m else set()
            for i in range(len(have) - m + 1):
                if tuple(have[i:i + m]) in windows:
                    hit.update(range(i, i + m))
                    if item is not None:
                        found.add(item)
        out[doc_id] = (len(have), len(hit), sorted(found))
    return out


def test_passages_equal_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["a", "b", "cé", "d4", "E", "the", "of"]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", "-"]) for _ in range(n))
    items = [(f"i{k}", text(rng.choice([1, 3, 6, 9, 14]))) for k in range(12)]
    items += [("none", None), ("blank", " .,"), (None, "of the of the of"), ("i1", items[1][1])]
    docs = [(k, text(rng.choice([0, 2, 8, 40, 900]))) for k in range(60)] + [(60, None), (61, ""), (62, items[3][1])]
    expected = brute_force(docs, items, 5)
    documents = spark.createDataFrame([(*d, "x", 0) for d in docs], "doc_id long, text string, n_hit string, id int")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for chars in (decontaminate.BLOCK_CHARS, 100):
        monkeypatch.setattr(decontaminate, "BLOCK_CHARS", chars)
        rows = decontaminate.passages(documents, benchmark, window=5).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == expected and len(rows) == len(docs)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    rows = decontaminate.digest(decontaminate.passages(documents, benchmark)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.n_items, r.contaminated) for r in rows] == [(2, 0, 0, False), (0, 0, 0, False)]
    assert decontaminate.passages(documents.limit(0), benchmark).count() == 0
