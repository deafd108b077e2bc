from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tickwise.llm import exact, queries


def brute_force(docs):
    groups = defaultdict(list)
    for i, text in docs:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(i)
    return {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    texts = [None, "", None, " ", "\n\t ", " a", "a", "a ", "a b", "a b", "a\vb", "a  \r\n b", "ü b", "b ü", "x" * 300_000]
    for _ in range(60):
        words = [rng.choice(["one", "two", "six", "ten"]) for _ in range(rng.choice([2, 3, 90, 91]))]
        for _ in range(rng.choice([1, 1, 2, 40])):
            texts.append(rng.choice([" ", "\n", " \t "]).join(words))
            if rng.random() < .3:  # equal up to the last word
                texts.append(" ".join([*words[:-1], "end"]))
    return list(zip(rng.sample(range(100_000), len(texts)), texts, strict=True))


@pytest.mark.parametrize("large, marks", [(10_000, 1 << 27), (5, 1 << 27), (5, 64)])
def test_groups_equal_brute_force(spark, docs, monkeypatch, large, marks):
    monkeypatch.setattr(exact, "LARGE", large)
    monkeypatch.setattr(exact, "MARKS", marks)
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, size int, length string")
    out, true = exact.duplicates(df).collect(), brute_force(docs)
    assert len(out) == len(docs)
    assert {r.row.doc_id: (r.keep_id, r.group_size, r.kept) for r in out} == {i: t[:3] for i, t in true.items()}
    assert all(r.text_hash in (None, true[r.row.doc_id][3]) for r in out)


def test_texts_of_their_own_length_are_not_hashed(spark):
    df = spark.createDataFrame([(1, "a"), (2, "bb"), (3, "cc"), (4, "dd"), (5, "dd")], "doc_id long, text string")
    out = {r.row.doc_id: r.text_hash for r in exact.duplicates(df).collect()}
    assert {i for i, h in out.items() if h} == {4, 5}


def test_repeated_null_and_no_keys(spark):
    df = spark.createDataFrame([(2, "a"), (2, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    out = exact.duplicates(df).collect()
    assert sorted((r.row.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in out) == [
        (0, 0, 1, True), (0, 2, 3, False), (2, 2, 3, False), (2, 2, 3, True)]
    assert exact.duplicates(df.limit(0)).count() == 0


def test_every_document_has_a_digest(spark, docs, tmp_path):
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    out = queries.exact_copies(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in out} == brute_force(docs)
