"""Near-duplicate embeddings by search in a robustly pruned graph.

Vectors are dealt to shards around centres fitted on a sample, each vector to
its two nearest ones. Every shard builds a graph in which a vector keeps edges
to near vectors and to a few far ones, unless a kept neighbour already leads
there (robust pruning). A vector's edges from both shards are united.

The search for a vector's links starts at the medoid of a block and goes
greedily towards it; everything within the limit is expanded further until
nothing new comes up. Links are confirmed in double precision. A brute-force
sample audits the recall. If it is low, vectors are dealt to more shards and
searched more widely, since a pair without a common shard can't be found. When
that would cost as much as comparing all pairs, all pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import components
from tickwise.llm.tables import kept

#: Vectors in a block; larger shards are cut into blocks, and each block is searched for all vectors of the shard.
BLOCK = 4000
#: Vectors in a block when all pairs are compared.
WHOLE_BLOCK = 32_000
#: Vectors that the shards' centres are fitted on, about.
SAMPLE = 20_000
#: Edges of a vector from one shard, near and far candidates for them, and how much nearer a detour must be.
DEGREE, NEAR, FAR, DETOUR = 16, 48, 16, 1.2
#: Vectors whose links are counted by brute force, about, and the share of these links that must be found.
AUDITED, RECALL = 1000, 0.95


def _centres(x: np.ndarray, k: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(8):
        nearest = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    return centres


def prune(x: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` neighbours of each unit vector, as positions; -1 fills the rest."""
    n, rng = len(x), np.random.default_rng(0)
    edges = np.full((n, DEGREE), -1)
    for at in range(0, n, 256):
        rows = np.arange(at, min(n, at + 256))
        near = x[rows] @ x.T
        near[np.arange(len(rows)), rows] = -2
        k = min(NEAR, n - 1)
        if k < 1:
            break
        found = np.argpartition(-near, k - 1, axis=1)[:, :k]
        found = np.hstack([found, rng.integers(0, n, (len(rows), FAR))])
        away = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(near, found, 1)))
        away[found == rows[:, None]] = np.inf
        for slot in range(DEGREE):
            best = away.argmin(axis=1)
            some = np.isfinite(away[np.arange(len(rows)), best])
            chosen = found[np.arange(len(rows)), best]
            edges[rows[some], slot] = chosen[some]
            between = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("rkd,rd->rk", x[found], x[chosen])))
            away[(between * DETOUR <= away) | (found == chosen[:, None])] = np.inf
    return edges


def search(x: np.ndarray, edges: np.ndarray, queries: np.ndarray, limit: float, width: int) -> Iterator[tuple]:
    """For runs of queries: positions of queries and of the vectors found with at least about ``limit``.

    A search as wide as the block compares every vector.
    """
    medoid = int((x @ x.mean(axis=0)).argmax())
    for at in range(0, len(queries), 64):
        q = queries[at:at + 64]
        if width >= len(x):
            row, node = np.nonzero(q @ x.T >= limit - 1e-4)
            yield from _parts(row + at, node)
            continue
        near = np.full((len(q), len(x)), -2.0, dtype=np.float32)
        near[:, medoid] = q @ x[medoid]
        expanded = np.zeros(near.shape, dtype=bool)
        while True:
            reach = np.minimum(limit, np.partition(near, len(x) - width, axis=1)[:, len(x) - width])
            row, node = np.nonzero((near >= reach[:, None]) & ~expanded & (near > -2))
            if not len(row):
                break
            expanded[row, node] = True
            new = np.zeros(near.shape, dtype=bool)
            to = edges[node]
            new[np.repeat(row, to.shape[1])[to.ravel() >= 0], to.ravel()[to.ravel() >= 0]] = True
            row, node = np.nonzero(new & (near == -2))
            for part in range(0, len(row), 100_000):
                r, v = row[part:part + 100_000], node[part:part + 100_000]
                near[r, v] = np.einsum("ij,ij->i", q[r], x[v])
        row, node = np.nonzero(near >= limit - 1e-4)
        yield from _parts(row + at, node)


def _parts(row: np.ndarray, node: np.ndarray) -> Iterator[tuple]:
    for part in range(0, len(row), 100_000):
        yield row[part:part + 100_000], node[part:part + 100_000]


def _roots(pairs: np.ndarray, n: int) -> np.ndarray:
    """The smallest position that each of ``n`` positions reaches over ``pairs``."""
    root = np.arange(n)
    while len(pairs):
        low = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
        before = root.copy()
        np.minimum.at(root, pairs.ravel(), np.repeat(low, 2))
        np.minimum.at(root, before[pairs].ravel(), np.repeat(low, 2))
        root = root[root]
        if (root == before).all():
            break
    return root


def _search_once(members: DataFrame, limit: float, width: int) -> DataFrame:
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        x, ids = np.stack(rows["unit"].to_numpy()), rows["id"].to_numpy()
        return pd.DataFrame({"id": ids, "to": [ids[e[e >= 0]].tolist() for e in prune(x)]})

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        shard, a, b = (int(rows[c].iloc[0]) for c in ("shard", "a", "b"))
        nodes, asking = rows[rows["own"] == a], rows[rows["own"] == b]
        out = []
        for nodes, asking in [(nodes, asking)] + ([(asking, nodes)] if a != b else []):
            if not len(nodes) or not len(asking):
                continue
            x, q = np.stack(nodes["unit"].to_numpy()), np.stack(asking["unit"].to_numpy())
            place = pd.Series(np.arange(len(nodes)), index=nodes["id"].to_numpy())
            edges = np.full((len(nodes), max(1, nodes["to"].map(len).max())), -1)
            for i, to in enumerate(nodes["to"]):
                here = place.reindex(to).dropna().to_numpy(dtype=int)
                edges[i, :len(here)] = here
            ids, other = nodes["id"].to_numpy(), asking["id"].to_numpy()
            size, shards, theirs = nodes["size"].to_numpy(), np.stack(nodes["shards"]), np.stack(asking["shards"])
            links, seen = np.zeros(len(asking), dtype=np.int64), np.zeros(len(nodes), dtype=bool)
            root = np.arange(len(nodes) + len(asking))
            for i, j in search(x, edges, q, limit, width):
                good = (ids[j] != other[i]) & (np.einsum("ij,ij->i", q[i], x[j]) >= limit)
                i, j = i[good], j[good]
                # A pair that shares several shards counts in the first of them.
                lower = np.where((shards[j][:, :, None] == theirs[i][:, None, :]).any(axis=2), shards[j], 1 << 30).min(axis=1)
                once = lower == shard
                np.add.at(links, i[once], size[j[once]])
                seen[j] = True
                pairs = root[np.stack([i + len(nodes), j], axis=1)]
                pairs = pairs[pairs[:, 0] != pairs[:, 1]]
                if len(pairs):
                    root = _roots(pairs, len(root))[root]
            every = np.concatenate([ids, other])
            out.append(pd.DataFrame({"id": other, "links": links, "root": every[root[len(nodes):]]}))
            out.append(pd.DataFrame({"id": ids[seen], "links": 0, "root": every[root[:len(nodes)][seen]]}))
        return pd.concat(out) if out else pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")

    if width >= WHOLE_BLOCK:  # every vector is compared, without edges
        linked = members.withColumn("to", F.array().cast("array<long>"))
    else:
        edges = (members.groupBy("shard", "own").applyInPandas(build, "id long, to array<long>")
                 .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("to"))).alias("to")))
        linked = members.join(edges, "id")
    pairs = (linked
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("a", F.least("own", "other")).withColumn("b", F.greatest("own", "other")))
    return kept(pairs.groupBy("shard", "a", "b").applyInPandas(find, "id long, links long, root long"), "vector-links")


def _dealt(classes: DataFrame, centres: np.ndarray, spread: int) -> DataFrame:
    """Each vector in the shards of its ``spread`` nearest centres, and its block there."""

    @F.pandas_udf("array<int>")
    def nearest(unit: pd.Series) -> pd.Series:
        near = np.stack(unit.to_numpy()) @ centres.T
        return pd.Series(list(np.argsort(-near, axis=1, kind="stable")[:, :spread].astype("int32")))

    dealt = classes.select("id", "size", "unit", nearest("unit").alias("shards")).withColumn("shard", F.explode("shards"))
    blocks = dealt.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    return kept(dealt.join(blocks, "shard").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks"))), "shards")


def _together(classes: DataFrame, n: int) -> DataFrame:
    """All vectors in one shard, and their blocks."""
    blocks = F.lit(-(-n // WHOLE_BLOCK)).cast("long")
    return classes.select(F.lit(0).alias("shard"), "id", "size", "unit", F.array(F.lit(0)).alias("shards"),
                          blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).alias("own"))


def _recall(classes: DataFrame, found: DataFrame, limit: float, n: int) -> float:
    """Share of the links of a sample of vectors, counted by brute force, that were found."""
    asked = classes.sample(min(1.0, AUDITED / n), seed=3).select("id", "unit").toPandas()
    if not len(asked):
        return 1.0
    q = np.stack(asked["unit"].to_numpy())

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            near = np.stack(f["unit"].to_numpy()) @ q.T >= limit
            near &= f["id"].to_numpy()[:, None] != asked["id"].to_numpy()
            yield pd.DataFrame({"id": asked["id"], "true": f["size"].to_numpy() @ near.astype(np.int64)})

    true = classes.select("id", "unit", "size").mapInPandas(count, "id long, true long").groupBy("id").agg(F.sum("true").alias("true"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    true, links = true.join(links, "id", "left").agg(F.sum("true"), F.sum("links")).first()
    return (links or 0) / true if true else 1.0


def near_duplicates(vectors: DataFrame, limit: float = 0.9, vec_id: str = "vec_id",
                    embedding: str = "embedding") -> DataFrame:
    """Group vectors whose cosine is at least ``limit``.

    Returns a row for each input row, whatever its other columns: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    id reachable over links) and ``kept`` (whether that is the vector itself).
    Null and zero vectors and those with null or non-finite components are
    linked with nothing. Equal vectors count as one in the search. All vectors
    must have the same length. An empty table gives no rows.
    """
    every = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    usable = every.withColumn("length", length).where(
        "length > 0 and length < double('infinity') and not isnan(length)")
    classes = kept(usable.groupBy("v", "length").agg(F.min("id").alias("id"), F.count("*").alias("size"))
                   .select("id", "size", "v", F.transform("v", lambda x: x / F.col("length")).alias("unit")), "vectors")
    n = classes.count()
    if not n:
        return every.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                            F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    sample = classes.sample(min(1.0, SAMPLE / n), seed=1).orderBy("id").select("unit").toPandas()["unit"]
    sample = sample if len(sample) else classes.limit(1).toPandas()["unit"]
    centres = _centres(np.stack(sample.to_numpy()), min(max(1, round(2 * n / BLOCK)), SAMPLE // 20))

    spread, width = 2, 16
    while True:
        found = _search_once(_dealt(classes, centres, spread), limit, width)
        if _recall(classes, found, limit, n) >= RECALL:
            break
        spread, width = spread * 2, width * 4
        if spread ** 2 >= len(centres):  # shards would overlap so much that all pairs cost no more
            found = _search_once(_together(classes, n), limit, 2 * n + WHOLE_BLOCK)
            break
    joined = components(found.select("id", "root"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_class = (classes.join(links, "id", "left").join(joined.withColumnRenamed("node", "id"), "id", "left")
                .select("v", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"),
                        F.coalesce("component", "id").alias("component_id")))
    return (every.join(of_class, "v", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
