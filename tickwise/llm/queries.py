"""The operators applied to the corpus tables of a folder, with production parameters.

Each function takes ``(spark, folder)``, works on every row of its tables and
returns the whole result.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    centroids,
    decontaminate,
    embeddings,
    exact,
    language,
    minhash,
    mixture,
    phrases,
    repeats,
    suffix_tree,
    toxicity,
    urls,
    warc,
)
from tickwise.llm.tables import kept, read, small
from tickwise.plans.inputs import work_path


def _fold(count: int) -> Column:
    """A document's fold for held-out tests."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those with a known one."""
    documents = read(spark, folder, "documents")
    machines = language.train(documents.where(_fold(4) != 2))
    return language.identify(documents.select("doc_id", "text"), machines).select(
        F.col("row.doc_id").alias("doc_id"), F.col("lang").alias("lang_pred"), "score").select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a suffix tree grown from six sevenths of them."""
    documents = read(spark, folder, "documents")
    return suffix_tree.score(documents, documents.where(_fold(7) != 2)).select(
        "doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learnt from four fifths of the labelled ones."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", "toxic")
    letters = toxicity.letter_model(documents)
    drawn = small(kept(toxicity.draw(labels), "drawn-labels"))
    model = toxicity.fit(documents.join(drawn, "doc_id"), letters)
    return toxicity.score(documents, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of ten or more words of the benchmark items."""
    return decontaminate.digest(
        decontaminate.passages(read(spark, folder, "documents"), read(spark, folder, "benchmark")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of every document in a mix whose sources weigh 1, 2, 3 in turn, as large as the whole corpus."""
    return mixture.mix(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


#: Hosts and paths whose pages are allowed or blocked.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge(read(spark, folder, "pages"), rules).select("page.page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives in the shared folder, and list the records read back from them."""
    path = work_path(spark, "warc")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc.write(warc.records(read(spark, folder, "pages")), path, date)
    return warc.read(spark, path, payloads=False).where("last").select(
        F.col("record_id").try_cast("long").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"), "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return minhash.near_duplicates(read(spark, folder, "documents"), shingle=3, percent=85)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return embeddings.near_duplicates(read(spark, folder, "embeddings"), limit=0.9)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text of 100 bytes or more, and a hash of the rest."""
    return repeats.remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("rest")).alias("n_removed"), "n_spans",
        F.sha2("rest", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, which of them stays, and a hash of every text."""
    documents = read(spark, folder, "documents").select(
        "doc_id", "text", F.sha2(exact.normalised("text"), 256).alias("text_sha256"))
    return exact.duplicates(documents).select("row.doc_id", "keep_id", "group_size", "kept", "row.text_sha256")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings with 64 components, how tight each is, and a hash of its centroid."""
    found, centres = centroids.cluster(read(spark, folder, "embeddings"), clusters=8, rounds=10, size=64)
    sums = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    figures = spark.createDataFrame(
        [(k, total, sum(sums.values()), centroids.digest(centres[k])) for k, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(figures), "cluster").select("vec_id", "cluster", "distance", *figures.columns[1:])


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return phrases.collocations(read(spark, folder, "documents"), least=100, longest=5, top=2000)
