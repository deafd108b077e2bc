from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tickwise.llm import mixture
from tickwise.llm.tables import kept


def test_stages_hand_on_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns == docs.columns and out.count() > 0
    assert out.select("doc_id").subtract(docs.select("doc_id")).isEmpty()


def test_a_repeated_row_stays(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    row = corpus_pipeline.run(spark, sf001).join(docs, ["doc_id", "text"], "left_semi").orderBy(F.desc("n_chars"), "doc_id").first()
    docs = docs.union(docs.where(docs.doc_id == row.doc_id))
    for name, stage in corpus_pipeline.STAGES:
        docs = kept(stage(spark, docs, sf001), f"repeated-{name}")
        assert {r.text for r in docs.where(docs.doc_id == row.doc_id).collect()} == {row.text}, name


def test_repeated_rows_and_rows_without_id_are_mixed_like_others(spark):
    words = lambda n, k: " ".join(f"w{k}x{i}" for i in range(n))
    rows = [(i, words(30 + i % 7, i), "en", "ab"[i % 2], 1) for i in range(60)]
    rows += [rows[0]] * 4 + [(None, words(30, 100 + i), "en", "a", 1) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.without_repeats(spark, docs, "").count() == len(rows)
    mix = mixture.mix(docs)
    out = mixture.repeated(docs, mix)
    planned = {r.doc_id: r.n for r in mix.groupBy("doc_id").agg(F.sum("copies").alias("n")).where("n > 0").collect()}
    assert {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()} == planned
    assert out.where("doc_id is null").select("text").distinct().count() == mix.where("doc_id is null and copies > 0").count()


def test_empty_table(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, sf001)
        assert out.columns == docs.columns and out.count() == 0
