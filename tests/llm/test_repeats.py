from __future__ import annotations

import random
from collections import Counter

from tickwise.llm import repeats


def brute_force(docs):
    seen, out = set(), {}
    for i, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = b"x" * 100
            seen.add(data[s:s + 100])
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out[i] = (len(data), bytes(b for b, g in zip(data, gone, strict=True) if not g), spans)
    return out


def test_rest_equals_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    word = lambda: rng.choice(["the", "of", "tion", "é", "er", "and", "in"]) + rng.choice(["", "s", "ly"])
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(n) for n in (18, 25, 40, 40, 200)]
    docs = []
    for _ in range(150):
        parts = [text(rng.randrange(40)) for _ in range(3)] + rng.choices(shared, k=rng.randrange(3))
        rng.shuffle(parts)
        s = " ".join(parts)
        cut = rng.randrange(len(s) + 1) if rng.random() < .3 else 0
        docs.append(s[cut:])
    docs += [docs[0], docs[0], None, "", "ab" * 2000, "x" * 99, "x" * 99, "x" * 100, "x" * 500, docs[3][:150], docs[5][1:]]
    docs = list(zip(rng.sample(range(1000), len(docs)), docs, strict=True))
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rest string")
    expected = brute_force(docs)
    sort = repeats._found

    def few(batches):
        batches = list(batches)
        assert max(Counter(p for b in batches for p in b.column("piece").to_pylist()).values(), default=0) <= 3
        return sort(iter(batches))

    for buffer, most in ((repeats.BUFFER, repeats.SORTED), (2000, repeats.SORTED), (2000, 3)):
        monkeypatch.setattr(repeats, "BUFFER", buffer)
        monkeypatch.setattr(repeats, "SORTED", most)
        monkeypatch.setattr(repeats, "_found", few if most == 3 else sort)
        out = repeats.remove_repeats(df).collect()
        assert len(out) == len(docs)
        assert {r.doc_id: (r.n_bytes, bytes(r.rest), r.n_spans) for r in out} == expected
    assert repeats.remove_repeats(df.limit(0)).count() == 0


def test_a_text_that_repeats_only_itself(spark):
    line = "".join(map(chr, range(48, 88)))
    docs = [(1, "x" * 150), (2, "ha " * 55), (3, line * 4), (4, " ".join(map(str, range(90))))]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    for some in (df.where("doc_id = 1"), df):
        out = {r.doc_id: (r.n_bytes, bytes(r.rest), r.n_spans) for r in repeats.remove_repeats(some).collect()}
        assert out == {i: row for i, row in brute_force(docs).items() if i in out} and out[1][1] == b"x"


def test_rows_that_repeat_an_id_keep_their_text(spark):
    text = " ".join(map(str, range(100)))
    df = spark.createDataFrame([(1, text), (1, text), (2, "new " + text)], "doc_id long, text string")
    assert sorted((r.doc_id, bytes(r.rest)) for r in repeats.remove_repeats(df).collect()) == [
        (1, text.encode()), (1, text.encode()), (2, b"new ")]


def test_blind_trie_finds_equal_strings():
    rng = random.Random(1)
    strings = ["".join(rng.choice("ab") for _ in range(rng.choice([30, 32]))).encode() for _ in range(30)]
    strings = [s[:rng.choice([8, 16, 24])] + t[-16:] for s in strings for t in rng.sample(strings, 5)]
    for length in {len(s) for s in strings}:
        trie, first = repeats.BlindTrie(), {}
        for i, s in enumerate(x for x in strings * 2 if len(x) == length):
            assert trie.insert(s, i) == first.setdefault(s, i)
