"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go
on, with the columns of ``documents``. ``run`` stores what a stage returns in
the shared folder and hands it to the next one. Ids must not stand for different texts.
Rows that repeat an id and its text stay or go together, and each is mixed on its own.
Rows without an id keep their text whole, but for what the other stages decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import decontaminate, language, minhash, mixture, repeats
from tickwise.llm.tables import kept, only, read


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: those that are null or hold no letter."""
    named = language.identify(docs, language.train(docs))
    return named.where(F.col("lang") != language.UNKNOWN).select("row.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80% of their five-word shingles, keep the one with the smallest id."""
    dropped = kept(minhash.near_duplicates(docs).where("not kept").select("doc_id"), "near-copies")
    return only(docs, dropped, "doc_id", "left_anti")


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of 100 bytes or more that an earlier document holds; drop documents of which nothing is left.

    Rows without an id have no place in the order of documents and stay as they are.
    """
    rest = F.when(F.col("n_spans") == 0, F.col("rest").cast("string")).otherwise(
        # A cut may leave parts of a character at its edges.
        F.replace(F.make_valid_utf8(F.col("rest").cast("string")), F.lit("�"), F.lit("")))
    cut = repeats.remove_repeats(docs.where("doc_id is not null")).select("doc_id", rest.alias("text")).where("trim(text) != ''")
    joined = docs.drop("text", "n_chars").join(cut.dropDuplicates(["doc_id"]), "doc_id")
    return joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns).union(
        docs.where("doc_id is null"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    found = decontaminate.passages(docs, read(spark, folder, "benchmark"))
    return only(docs, kept(found.where("n_hit > 0").select("doc_id"), "contaminated"), "doc_id", "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: each document as often as its source's weight asks for, one row for each time."""
    return mixture.repeated(docs, mixture.mix(docs))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_copies),
    ("repeated_text", without_repeats),
    ("benchmarks", without_benchmarks),
    ("mixture", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, on the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), f"corpus-{name}")
    return docs
