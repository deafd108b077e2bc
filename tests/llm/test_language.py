from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from tickwise.llm import language, queries


def test_held_out_accuracy(spark, sf01):
    known = spark.read.parquet(os.path.join(sf01, "documents.parquet")).where("length(text) > 200")
    out = queries.languages(spark, sf01).where("held_out").join(known, "doc_id")
    assert out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_defined_results_for_odd_texts(spark):
    rng = random.Random(1)
    rows = [(f"{' '.join(rng.choice(words) for _ in range(30))}", lang) for lang, words in
            {"en": ["the", "and", "of"], "de": ["der", "und", "von"], "fr": ["les", "et", "que"], "xx": ["zq", "qz", "zz"]}.items()
            for _ in range(20)]
    labelled = spark.createDataFrame([*rows, (None, "en"), ("the", None)], "text string, lang string")
    machines = language.train(labelled)
    docs = spark.createDataFrame([("DER und, von", 1.0), (None, 1.0), ("", 1.0), ("12 .,!", 1.0), ("the of and " * 200_000, 1.0),
                                  ("zq zz", None)], "text string, score double")
    out = {(r.row.text or "")[:3]: (r.lang, 0 <= r.score <= 1) for r in language.identify(docs, machines).collect()}
    assert out == {"DER": ("de", True), "": ("und", True), "12 ": ("und", True), "the": ("en", True), "zq ": ("xx", True)}
    assert language.identify(docs, language.train(labelled.limit(0))).where("lang = 'und'").count() == 6
    assert {r.lang for r in language.identify(docs, language.train(labelled.where("lang = 'de'"))).collect()} == {"de", "und"}
    assert language.identify(docs.limit(0), machines).count() == 0


def test_the_only_language_of_a_family_is_learnt(spark):
    rng = random.Random(2)
    common = {"en": "the and of with", "de": "der und von mit", "ru": "и в не что", "fr": "les et que dans"}
    write = lambda lang: " ".join(rng.choice(common[lang].split()) for _ in range(30))
    texts = [(write(lang), lang) for lang in common for _ in range(20)]
    few = [(write("de"), "de") for _ in range(5)] * 2000  # a language of five texts with many copies
    for languages in (["en", "ru"], ["en", "de", "ru", "fr"]):
        known = [t for t in texts if t[1] in languages and t[1] != "de"] + (few if "de" in languages else [])
        model = language.train(spark.createDataFrame(known, "text string, lang string"))
        docs = spark.createDataFrame([(write(x), x) for x in languages for _ in range(5)], "text string, true string")
        assert all(r.lang == r.row.true for r in language.identify(docs, model).collect())
