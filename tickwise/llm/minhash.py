"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles. For each of ``HASHES`` hash
functions the sketch finds the smallest value in the set. Two sets agree in a
minimum as often as their Jaccard similarity says.

* Bands of minima are bucket keys: documents that meet in a bucket may be near duplicates.
* Of each minimum only the lowest ``BITS`` bits are stored, packed into bit
  planes. Counting equal bits, corrected for chance, estimates the similarity
  of two documents and drops pairs that are far below the limit.
* What remains is confirmed on the full sets.

Documents with equal sets count as one until the end. In a bucket, documents
are first compared with one member at a time and joined into components.
Large groups of near copies thus need about as many comparisons as they have
members. What is left apart is compared block by block inside tasks, which
return links only, never pairs to be tested.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import components
from tickwise.llm.tables import kept, only
from tickwise.llm.text import mix, texts_in_parts, word_runs, words

HASHES = 64
BITS = 4
#: Chance of missing a pair just at the limit, at most.
MISS = 1e-5
#: Members of a cluster that a task compares with as many others at a time; larger clusters are cut into blocks.
BLOCK = 512

_XOR = mix(np.arange(1, HASHES + 1, dtype=np.uint64)).astype(np.uint32)
_TIMES = mix(np.arange(101, HASHES + 101, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def band_rows(similarity: float) -> int:
    """Minima in a band: as many as still find pairs at ``similarity`` with a chance of ``1 - MISS``."""
    return max(r for r in range(1, HASHES + 1)
               if r == 1 or (1 - similarity ** r) ** (HASHES // r) <= MISS)


def _sets(batch: pa.RecordBatch, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, one after another, and where each text's begin."""
    runs, first = word_runs(words(batch.column("text")), shingle)
    sets = [np.unique(runs[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    return (np.concatenate(sets) if sets else runs), np.cumsum([0, *map(len, sets)])


def _sketches(batches: Iterator[pa.RecordBatch], shingle: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in texts_in_parts(batches, "text"):
        runs, first = _sets(batch, shingle)
        full = np.flatnonzero(np.diff(first))
        starts = first[full]
        minima = np.zeros((HASHES, len(full)), dtype=np.uint32)
        prints = np.zeros((2, batch.num_rows), dtype=np.uint64)
        if len(full):
            half = (runs >> np.uint64(32)).astype(np.uint32)
            for k in range(HASHES):
                minima[k] = np.minimum.reduceat((half ^ _XOR[k]) * _TIMES[k], starts)
            for k in range(2):
                prints[k, full] = np.add.reduceat(mix(runs + np.uint64(k)), starts)
        planes = np.zeros((batch.num_rows, BITS), dtype=np.uint64)
        for bit in range(BITS):
            low = (minima >> np.uint32(bit)) & np.uint32(1)
            planes[full, bit] = (low.astype(np.uint64) << np.arange(HASHES, dtype=np.uint64)[:, None]).sum(axis=0)
        bands = np.zeros((len(full), HASHES // rows), dtype=np.uint64)
        for band in range(HASHES // rows):
            key = np.full(len(full), band + 1, dtype=np.uint64)
            for k in range(band * rows, (band + 1) * rows):
                key = mix(key * np.uint64(3) + minima[k])
            bands[:, band] = key
        counts = np.zeros(batch.num_rows, dtype=np.int32)
        counts[full] = bands.shape[1]
        at = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        signed = lambda x: pa.array(x.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(first), pa.int64()), signed(prints[0]), signed(prints[1]),
             pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * BITS), signed(planes.ravel())),
             pa.ListArray.from_arrays(pa.array(at), signed(bands.ravel()))],
            names=["id", "n_shingles", "print_1", "print_2", "planes", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in texts_in_parts(batches, "text"):
        runs, first = _sets(batch, shingle)
        sets = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(runs.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), sets], names=["id", "shingles"])


def least_equal_bits(similarity: float) -> int:
    """Equal positions (of ``HASHES``) below which a pair is taken to be under ``similarity``: six deviations less."""
    chance = 0.5 ** BITS
    p = similarity + (1 - similarity) * chance
    return math.floor(HASHES * p - 6 * math.sqrt(HASHES * p * (1 - p)))


def _equal_bits(a: Column, b: Column) -> Column:
    differ = F.lit(0).cast("long")
    for k in range(BITS):
        differ = differ.bitwiseOR(F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k))))
    return HASHES - F.bit_count(differ)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` whose full sets share at least ``percent`` of their union."""
    with_a = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
    with_b = with_a.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return with_b.where(shared * 100 >= union * percent).select("a", "b")


def _links_of_block(left: dict, right: dict, least: int, percent: int) -> Iterator[tuple[int, int]]:
    """Links between documents of different components; one for each document and component it reaches."""
    sizes = np.array([len(x) for x in right["shingles"]])
    keys = np.concatenate(right["shingles"])
    order = np.argsort(keys, kind="stable")
    keys, owner = keys[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    for i, own in enumerate(left["shingles"]):
        differ = np.bitwise_or.reduce(left["planes"][i] ^ right["planes"], axis=1)
        near = (HASHES - np.bitwise_count(differ) >= least) & (right["component"] != left["component"][i])
        near &= np.minimum(sizes, len(own)) * 100 >= np.maximum(sizes, len(own)) * percent
        if not near.any():
            continue
        low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, side="right")
        counts = high - low
        at = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        shared = np.bincount(owner[at], minlength=len(sizes))
        linked = np.flatnonzero(near & (shared * 100 >= (sizes + len(own) - shared) * percent))
        _, one = np.unique(right["component"][linked], return_index=True)
        for j in linked[one]:
            yield int(left["id"][i]), int(right["id"][j])


def _across(batches: Iterator[pa.RecordBatch], least: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the components of a cluster; rows come by cluster and pair of blocks."""
    def links(rows: list[tuple]) -> pa.RecordBatch:
        sides = []
        for block in rows[0][1:3]:
            _, _, _, _, ids, component, planes, shingles = zip(*(r for r in rows if r[3] == block), strict=True)
            sides.append({"id": np.array(ids), "component": np.array(component), "planes": np.stack(planes),
                          "shingles": shingles})
        found = list(_links_of_block(*sides, least, percent))
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    held: list[tuple] = []
    for batch in batches:
        planes = batch.column("planes").flatten().to_numpy().view(np.uint64).reshape(-1, BITS)
        shingles = (x.values.to_numpy() for x in batch.column("shingles"))
        plain = (batch.column(c).to_pylist() for c in ("cluster", "a", "b", "own", "id", "component"))
        for row in zip(*plain, planes, shingles, strict=True):
            if held and held[-1][:3] != row[:3]:
                if {r[3] for r in held} == {*held[0][1:3]}:
                    yield links(held)
                held = []
            held.append(row)
    if held and {r[3] for r in held} == {*held[0][1:3]}:
        yield links(held)


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group documents whose shingle sets are linked.

    Words stand between white space, with A-Z lower-cased. A document's set
    holds its distinct runs of ``shingle`` words, or all its words as one run
    if it has fewer. Two documents are linked if their intersection is at least
    ``percent`` percent of their union.

    Returns a row for each document row, whatever its other columns:
    ``doc_id``, ``n_shingles`` (the size of the set), ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is the
    document itself). Null, empty and blank texts have an empty set and are
    linked with nothing. Ids are whole numbers; rows that repeat an id and its text
    are one document. An empty table gives no rows.
    """
    rows = band_rows(percent / 100)
    texts = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = kept(texts.mapInArrow(lambda b: _sketches(b, shingle, rows), (
        "id long, n_shingles long, print_1 long, print_2 long, planes array<long>, bands array<long>")), "sketches")
    same = ["n_shingles", "print_1", "print_2"]
    classes = kept(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("id")), "classes")
    single = sketches.join(classes, ["id", *same], "left_semi").dropDuplicates(["id"])
    met = single.select("id", "planes", F.explode("bands").alias("bucket"))
    shared = met.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    buckets = kept(met.join(shared, "bucket"), "buckets")
    members = kept(buckets.select("id").distinct(), "members")
    sets = kept(only(texts, members, "id").dropDuplicates(["id"])
                .mapInArrow(lambda b: _shingle_sets(b, shingle), "id long, shingles array<long>"), "shingle-sets")

    least = least_equal_bits(percent / 100)
    links = None
    grouped = buckets.withColumn("component", F.col("id"))
    turn = 0
    while True:
        # One member of each bucket, another one each time, is compared with all that aren't yet joined to it.
        order = F.struct(F.col("id") if turn == 0 else F.xxhash64("id", F.lit(turn)), F.col("id"))
        pivots = grouped.groupBy("bucket").agg(
            F.min_by(F.struct("id", "component", "planes"), order).alias("pivot"))
        near = (grouped.join(pivots, "bucket").where(F.col("component") != F.col("pivot.component"))
                .where(_equal_bits(F.col("planes"), F.col("pivot.planes")) >= least)
                .select(F.least("id", "pivot.id").alias("a"), F.greatest("id", "pivot.id").alias("b")).distinct())
        found = kept(_confirmed(near, sets, percent), "links")
        new = found.count()
        links = found if links is None else links.union(found)
        joined = components(links)
        grouped = _open(buckets, joined)
        turn += 1
        if new * 50 <= members.count():
            break
    # Documents that met in buckets form clusters; only links between a cluster's components are still missing.
    centres = grouped.groupBy("bucket").agg(F.min("id").alias("centre"))
    clusters = components(grouped.join(centres, "bucket").select("id", "centre")).select(
        F.col("node").alias("id"), F.col("component").alias("cluster"))
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    split = (grouped.select("id", "component", "planes").distinct().join(clusters, "id").join(sizes, "cluster")
             .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
             .join(sets, "id")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("cluster", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own",
                     "id", "component", "planes", "shingles"))
    last = kept(split.repartition("cluster", "a", "b").sortWithinPartitions("cluster", "a", "b")
                .mapInArrow(lambda b: _across(b, least, percent), "a long, b long"), "links")
    if not last.isEmpty():
        joined = components(links.union(last))

    of_class = classes.join(joined, classes["id"] == joined["node"], "left").select(
        *same, F.coalesce("component", "id").alias("component_id"))
    return (sketches.join(of_class, same, "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _open(buckets: DataFrame, joined: DataFrame) -> DataFrame:
    """Buckets whose members are still in several components, with each member's component."""
    now = buckets.join(joined.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    several = now.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    return kept(now.join(several.select("bucket"), "bucket", "left_semi"), "open-buckets")
