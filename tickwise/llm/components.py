"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import kept


def _stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has no other neighbour; ``edges`` go from ``u`` to a smaller ``v``."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("down")).union(edges.select("v", F.lit(0)))
    return ends.groupBy("node").agg(F.max("down").alias("down"), F.count("*").alias("n")).where("down = 1 and n > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, as ``node`` and ``component``.

    ``edges`` has two columns of numbers; direction and repetition don't matter. Nodes
    without an edge to another node don't appear.

    In turn, every node hands its larger neighbours, then its smaller ones, to
    the smallest node it knows. Stars around the smallest nodes remain after
    about as many rounds as the logarithm of the longest path.
    """
    a, b = edges.columns
    edges = kept(edges.where(F.col(a) != F.col(b))
                 .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    while not _stars(edges):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        # At most one row for each edge; rows that repeat are dropped with those of the second half.
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(
            F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = kept(smaller.select("e.u", "e.v").where("u != v").distinct(), "edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v"), F.col("v")).distinct())
