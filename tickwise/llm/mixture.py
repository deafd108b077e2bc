"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words. Among all ways to take documents
at rates between 0 and ``max_copies`` that meet the targets, entropy balancing
picks the rates that stay closest to 1. They have the form
``exp(tilt * size)``, with one tilt for each source: the solution of a convex
dual problem with one constraint per source. Newton iterations find it, each
one an aggregation over the counts of documents per source and size.

Rates then become whole numbers of copies. Documents of a source are lined up
by size and their rates summed up; each whole number that the running sum
passes is one copy. Neighbours in that line have nearly the same size, so the
errors cancel out and the words taken stay near the target.

All work is done by DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.tables import kept

#: Documents that one ordered run holds when rates are rounded; larger sources get several runs.
RUN = 100_000
#: Rates are summed in units of 1 / ONE, as whole numbers, so that reruns agree.
ONE = 1 << 20
#: Starting points tried for the running sums; the one that comes nearest to the target is used.
STARTS = 16
MAX_ITERATIONS = 40
TOLERANCE = 1e-6


def word_count(text: Column) -> Column:
    """Number of words between white space (space and 0x09 to 0x0D); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """Words to take from each source.

    ``sources`` has ``source`` and ``source_size``. Sources in code-point order
    (null last) take the ``weights`` in turn and share ``share`` times all
    words by weight. No source gives more than ``max_copies`` times its words;
    what it can't give is shared by the others, again by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    numbered = (sources.withColumn("number", F.row_number().over(order) - 1)
                .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                   F.col("number") % len(weights) + 1))
                .withColumn("most", (F.col("source_size") * max_copies).cast("double"))
                .withColumn("full_at", F.col("most") / F.col("weight")))
    before = Window.orderBy("full_at", "number").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(every) * F.lit(float(share))
    level = ((total - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    full = numbered.withColumn("total", total).withColumn("full", level >= F.col("full_at"))
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every)
    return full.select("source", "number", "source_size", "full",
                       F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * left / open_weight)
                       .alias("target"))


def _rate(max_copies: int) -> Column:
    tilted = F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean_size"), F.lit(50.0)))
    return F.when(F.col("full"), F.lit(float(max_copies))).otherwise(F.least(F.lit(float(max_copies)), tilted))


def solve(sizes: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Add to each source the ``tilt`` at which its documents' rates give its target.

    Each step is Newton's, on the logarithm of the words taken; where it would
    leave the interval known to hold the solution, the interval is halved.
    """
    counts = kept(sizes.where("size > 0").groupBy("number", "size").agg(F.count("*").alias("n")), "mixture-sizes")
    means = counts.groupBy("number").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean_size"))
    state = kept(sources.join(means, "number", "left").withColumn("tilt", F.lit(0.0))
                 .withColumn("low", F.lit(-1e4)).withColumn("high", F.lit(1e4)).withColumn("off", F.lit(1.0)),
                 "mixture-tilts")
    for _ in range(MAX_ITERATIONS):
        rated = counts.join(state.where("not full"), "number").withColumn("rate", _rate(max_copies))
        words = F.col("n") * F.col("size") * F.col("rate")
        free = F.when(F.col("rate") < max_copies, words * F.col("size") / F.col("mean_size")).otherwise(0.0)
        sums = rated.groupBy("number").agg(F.sum(words).alias("taken"), F.sum(free).alias("slope"))
        low = F.when(F.col("taken") < F.col("target"), F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("taken") < F.col("target"), F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") - F.try_divide(F.log(F.col("taken") / F.col("target")) * F.col("taken"), F.col("slope"))
        off = F.abs(F.col("taken") / F.col("target") - 1)
        stepped = (state.join(sums, "number", "left")
                   .withColumn("off", F.coalesce(off, F.lit(0.0)))
                   .withColumn("low", F.when(F.col("taken").isNotNull(), low).otherwise(F.col("low")))
                   .withColumn("high", F.when(F.col("taken").isNotNull(), high).otherwise(F.col("high")))
                   .withColumn("tilt", F.when(F.col("off") < TOLERANCE, F.col("tilt"))
                               .when((newton > F.col("low")) & (newton < F.col("high")), newton)
                               .otherwise((F.col("low") + F.col("high")) / 2)))
        state = kept(stepped.select(*state.columns), "mixture-tilts")
        if (state.agg(F.max("off")).first()[0] or 0.0) < TOLERANCE:
            break
    # Sums of floating-point numbers depend on the order of rows in their last digits; the tilts must not.
    return state.withColumn("tilt", F.round("tilt", 9))


def mix(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0, max_copies: int = 3,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often to take each document so that the sources meet their target weights.

    Returns a row for each document row, whatever its other columns:
    ``doc_id``, ``source``, ``size`` (words; 0 for null and empty texts),
    ``source_size``, ``target`` (words its source should give), ``rate`` and
    ``copies`` (0 to ``max_copies``). Rows without a source form a source of
    their own. An empty table gives no rows. The same rows always give the
    same copies, in whatever order they are read.
    """
    every = kept(documents.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                  word_count(F.col(text)).alias("size")), "mixture-documents")
    sources = every.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    wanted = kept(targets(sources, weights, share, max_copies)
                  .join(sources.select(F.col("source").alias("s"), "source_rows"),
                        F.col("source").eqNullSafe(F.col("s"))).drop("s"), "mixture-targets")
    sizes = every.join(wanted.select(F.col("source").alias("s"), "number"), F.col("source").eqNullSafe(F.col("s")))
    solved = solve(sizes.select("number", "size"), wanted, max_copies)

    lot = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("source_rows") / RUN))
    line = Window.partitionBy("number", "lot").orderBy(F.desc("size"), "doc_id")
    lined = (every.join(solved.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
             .withColumn("rate", F.when(F.col("size") > 0, _rate(max_copies)).otherwise(0.0))
             .withColumn("lot", lot).withColumn("units", F.round(F.col("rate") * ONE).cast("long"))
             .withColumn("sum", F.sum("units").over(line.rowsBetween(Window.unboundedPreceding, 0))))

    def copies(start: Column | int) -> Column:
        begin = F.lit(ONE // STARTS) * start + F.pmod(F.col("lot") * 648_055, F.lit(ONE))
        return F.shiftright(F.col("sum") + begin, 20) - F.shiftright(F.col("sum") - F.col("units") + begin, 20)

    tried = lined.groupBy("number", "target").agg(
        *[F.sum(F.col("size") * copies(k)).alias(f"taken_{k}") for k in range(STARTS)])
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")).alias("off"),
                                          F.lit(k).alias("start")) for k in range(STARTS)]))
    starts = tried.select("number", best["start"].alias("start"))
    return (lined.join(starts, "number")
            .select("doc_id", "source", "size", "source_size", "target", "rate", copies(F.col("start")).alias("copies")))


def _key(doc_id: Column, source: Column, size: Column) -> Column:
    """A hash by which a document and its row in the mix find each other."""
    return F.when(doc_id.isNotNull(), F.xxhash64(doc_id)).otherwise(F.xxhash64(source, size))


def repeated(documents: DataFrame, mixed: DataFrame, doc_id: str = "doc_id", text: str = "text",
             source: str = "source") -> DataFrame:
    """The mix itself: each document as many times as ``mixed`` takes it, with the columns of ``documents``.

    Of rows that repeat an id, each is taken as often as ``mixed`` says for one of them. Rows without an id are told
    apart by source and size.
    """
    times = (mixed.withColumnsRenamed({"doc_id": doc_id, "source": source})
             .groupBy(_key(F.col(doc_id), F.col(source), F.col("size")).alias("_key"))
             .agg(F.sort_array(F.collect_list(F.struct("size", "copies"))).alias("_times")).where("exists(_times, t -> t.copies > 0)"))
    keyed = documents.withColumn("_key", _key(F.col(doc_id), F.col(source), word_count(F.col(text))))
    nth = F.row_number().over(Window.partitionBy("_key").orderBy(F.octet_length(text), F.xxhash64(text)))
    taken = keyed.join(times, "_key").withColumn("_copies", F.get("_times", nth - 1)["copies"].cast("int"))
    return taken.select(*documents.columns, F.explode(F.array_repeat(F.lit(0), F.col("_copies"))).alias("_time")).drop("_time")
