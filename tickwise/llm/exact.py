"""Exact duplicates by progressive refinement.

Texts are told apart by the cheapest property first: texts of a length that no
other text has are unique, then those whose start is unique among texts of
their length. Only what is left is read to the end and hashed whole.

What survives a step is handed on as marks: one bit for each key that several
rows share. The marks have a fixed greatest size however large the corpus is, so
every task can hold them and no text is ever shuffled. Two keys that share a bit
cost a needless hash, never a wrong result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import kept

#: Characters of a text that the second step compares.
START = 256
#: Bits that mark surviving keys, 64 in a row: two million rows at most.
MARKS = 1 << 27
#: Copies from which a group is joined by broadcast; there are at most a million such groups.
LARGE = 10_000


def normalised(text: str) -> Column:
    """The text with every run of white space as one space; null is empty."""
    # A space that stands alone is left as it is, which saves most replacements.
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _bit(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(MARKS))


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """Marks of the keys that more than one row has."""
    bits = rows.groupBy(*keys).count().where("count > 1").select(_bit(*keys).alias("bit"))
    return bits.groupBy(F.shiftright("bit", 6).alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("marks"))


def _marked(rows: DataFrame, marks: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with ``shared``: whether their key is marked."""
    bit = _bit(*keys)
    return rows.withColumn("cell", F.shiftright(bit, 6)).join(F.broadcast(marks), "cell", "left").withColumn(
        "shared", F.coalesce(F.getbit("marks", (bit % 64).cast("int")) == 1, F.lit(False))).drop("cell", "marks")


def duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Groups of documents whose texts are equal but for the kind and amount of white space.

    Returns for each row of ``docs``: ``row`` (its columns but the text),
    ``keep_id`` (the smallest key among equal texts), ``group_size``, ``kept``
    (true for one row of each group) and ``text_hash`` (SHA-256 of the normalised
    text; null where length or start already showed that it is unique).

    Null texts count as empty, and all empty texts are equal. Rows that repeat a key are
    rows like any other: one of them is kept. A null key is larger than any other.
    """
    rest = [c for c in docs.columns if c != text]
    whole = docs.select(F.struct(*rest).alias("row"), normalised(text).alias("body"))
    first = [F.octet_length("body").alias("length"), F.xxhash64(F.substring("body", 1, START)).alias("start")]

    sizes = kept(whole.select(*first), "text-sizes")
    lengths = _shared(sizes, "length")
    starts = _shared(_marked(sizes, lengths, "length").where("shared"), "length", "start")
    rows = kept(
        _marked(whole.select("row", "body", *first), kept(starts, "shared-starts"), "length", "start").select(
            "row", F.when(F.col("shared"), F.sha2("body", 256)).alias("text_hash"),
            F.monotonically_increasing_id().alias("number")), "text-hashes")

    order = F.struct(F.col(f"row.{key}").isNull(), F.col(f"row.{key}").alias("id"), "number")
    hashed = rows.where("text_hash is not null")
    groups = kept(hashed.groupBy("text_hash").agg(F.min(order).alias("first"), F.count("*").alias("size")), "text-groups")
    # The copies of a large group stay where they are; all other groups are small enough for one task.
    limit = max(LARGE, rows.count() // 1_000_000)
    large = F.broadcast(groups.where(F.col("size") >= limit))
    grouped = hashed.join(large, "text_hash").unionByName(
        hashed.join(large, "text_hash", "left_anti").join(groups.where(F.col("size") < limit), "text_hash"))
    alone = rows.where("text_hash is null").withColumn("first", order).withColumn("size", F.lit(1).cast("long"))
    return grouped.unionByName(alone.select(*grouped.columns)).select(
        "row", F.col("first.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("number") == F.col("first.number")).alias("kept"), "text_hash")
