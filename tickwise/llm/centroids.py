"""Centroid clustering (Lloyd's algorithm) with ns-bounds, in exact integer arithmetic.

A vector that was compared with all centroids in some round remembers two
distances from then: to its own centroid and to the next one. As long as the
centroids have since moved too little to change their order, the vector keeps its
cluster without being compared again. How far a centroid has moved is the norm of
its whole displacement since that round, taken from the kept history of all
centroids. This is never more than the sum of its steps, and much less when a centroid
goes to and fro. Vectors whose bounds fail are compared with every centroid
exactly, so the result is that of the plain algorithm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import kept

#: Components are this many steps to 1.
SCALE = 1024
#: Steps that a component counts as at most, so that distances fit 64 bits.
LARGEST = 1 << 27
#: What the bounds allow for rounding in double precision, relative to distances.
SLACK = 1e-9

_STATE = "vec_id long, x binary, cluster int, seen int, own double, next double, moved int"


def _steps(values: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    flat = (values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values).flatten()
    x = np.asarray(flat.cast(pa.float64())).reshape(-1, size)
    return np.clip(np.floor(x * SCALE), -LARGEST, LARGEST).astype(np.int32)


def usable(vectors: DataFrame, size: int, column: str = "embedding") -> DataFrame:
    """The rows of ``vectors`` with exactly ``size`` components, all finite."""
    x = F.col(column)
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    return vectors.where(F.coalesce((F.size(x) == size) & finite, F.lit(False)))


def squared(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows of ``x`` from ``centre``."""
    away = x - centre
    return np.einsum("ij,ij->i", away, away)


def assign(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each row's nearest centroid (the first of equally near ones), and squared distances to it and the next."""
    best = np.zeros(len(x), dtype=np.int32)
    own = squared(x, centres[0])
    after = np.full(len(x), np.iinfo(np.int64).max)
    for k in range(1, len(centres)):
        d = squared(x, centres[k])
        nearer = d < own
        after = np.where(nearer, own, np.minimum(after, d))
        own = np.where(nearer, d, own)
        best[nearer] = k
    return best, own, after


def drift(history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each earlier round: how far every centroid has moved since then, and the most that any other one has."""
    now = history[-1].astype(float)
    moved = np.array([np.linalg.norm(now - then, axis=1) for then in history])
    if moved.shape[1] == 1:
        return moved, np.zeros_like(moved)
    order = np.sort(moved, axis=1)
    others = np.where(moved == order[:, -1:], order[:, -2:-1], order[:, -1:])
    # Of several centroids that moved furthest, each still has another one.
    others = np.where((moved == order[:, -1:]).sum(axis=1, keepdims=True) > 1, order[:, -1:], others)
    return moved, others


def _step(history: list[np.ndarray]):
    """One round for stored vectors: keep the cluster where the bounds prove it, compare with all centroids elsewhere."""
    size, this = history[0].shape[1], len(history) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moved, others = drift(history)
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = {n: batch.column(n) for n in batch.schema.names}
            x = np.frombuffer(b"".join(columns["x"].to_pylist()), dtype=np.int32).reshape(-1, size)
            cluster, seen, own, after = (np.array(columns[n]) for n in ("cluster", "seen", "own", "next"))
            before = cluster.copy()
            known = np.flatnonzero(seen >= 0)
            safe = np.zeros(len(x), dtype=bool)
            upper = own[known] + moved[seen[known], cluster[known]]
            lower = after[known] - others[seen[known], cluster[known]]
            safe[known] = upper * (1 + SLACK) + SLACK < lower * (1 - SLACK)
            failed = np.flatnonzero(~safe)
            if len(failed):
                best, near, far = assign(x[failed].astype(np.int64), history[-1])
                cluster[failed], seen[failed] = best, this
                own[failed], after[failed] = np.sqrt(near.astype(float)), np.sqrt(far.astype(float))
            yield pa.RecordBatch.from_arrays(
                [columns["vec_id"], columns["x"], *map(pa.array, (cluster, seen, own, after, before))],
                names=["vec_id", "x", "cluster", "seen", "own", "next", "moved"])

    return run


def _changes(size: int, clusters: int):
    """Per task: what vectors that changed their cluster add to the sums and counts of clusters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((clusters, size + 1), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                x = np.frombuffer(b"".join(batch.column("x").to_pylist()), dtype=np.int32).reshape(-1, size)
                x = np.hstack([x, np.ones((len(x), 1), dtype=np.int32)]).astype(np.int64)
                to, was = np.array(batch.column("cluster")), np.array(batch.column("moved"))
                np.add.at(total, to, x)
                np.subtract.at(total, was[was >= 0], x[was >= 0])
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], names=["place", "change"])

    return run


def first_centres(points: DataFrame, clusters: int, size: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these."""
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.select(lot.alias("lot"), "x").orderBy("lot", "x").limit(clusters).collect()
    return np.array([np.frombuffer(r.x, dtype=np.int32) for r in rows], dtype=np.int64).reshape(-1, size)


def cluster(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, seed: int = 3,
            column: str = "embedding", key: str = "vec_id") -> tuple[DataFrame, list[list[int]]]:
    """The cluster of every usable vector (``vec_id``, ``cluster``, ``distance``, squared), and the final centroids.

    Components count in whole steps of 1/``SCALE``, rounded down, up to ``LARGEST`` steps. Vectors that are null, have
    another length than ``size`` or hold null, NaN or infinite components are left out. Each round moves every
    centroid to the mean of its vectors, rounded down; one without vectors stays. Of equally near centroids
    the first counts. Rows that repeat an id are vectors like any other. With fewer vectors than ``clusters``, each
    is a centroid; without any, the result is empty.

    Only the centroids (``rounds`` x ``clusters`` x ``size`` numbers) pass the driver.
    """
    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, x = batch.num_rows, _steps(batch.column("x"), size)
            none = pa.array(np.full(n, -1, dtype=np.int32))
            zero = pa.array(np.zeros(n))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([r.tobytes() for r in x], pa.binary()),
                                              none, none, zero, zero, none],
                                             names=["vec_id", "x", "cluster", "seen", "own", "next", "moved"])

    points = usable(vectors, size, column).select(F.col(key).cast("long").alias("vec_id"), F.col(column).alias("x"))
    state = kept(points.mapInArrow(stored, _STATE), "vectors")
    history = [first_centres(state, clusters, size, seed)]
    k = len(history[0])
    sums = np.zeros((k, size + 1), dtype=object)
    # Each round is read from the one before. A lost executor's part is computed again from the stored vectors.
    held = []
    for _ in range(rounds if k else 0):
        state = state.mapInArrow(_step(history), _STATE).persist(StorageLevel.DISK_ONLY)
        held.append(state)
        changes = state.where("cluster != moved").mapInArrow(_changes(size, k), "place long, change long")
        for row in changes.groupBy("place").agg(F.sum(F.col("change").cast("decimal(38,0)")).alias("change")).collect():
            sums[divmod(row.place, size + 1)] += int(row.change)
        history.append(np.array([[s // int(total[-1]) for s in total[:-1]] if total[-1] else old.tolist()
                                 for total, old in zip(sums, history[-1], strict=True)], dtype=np.int64))
        for old in held[:-1]:
            old.unpersist()
        held = held[-1:]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _step(history)(batches):
            x = np.frombuffer(b"".join(batch.column("x").to_pylist()), dtype=np.int32).reshape(-1, size).astype(np.int64)
            own = history[-1][np.array(batch.column("cluster"))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("cluster"), pa.array(squared(x, own))],
                                             names=["vec_id", "cluster", "distance"])

    result = kept(state.mapInArrow(measured, "vec_id long, cluster int, distance long"), "clusters")
    for old in held:
        old.unpersist()
    return result, history[-1].tolist()


def digest(centre: list[int]) -> str:
    """SHA-256 of a centroid's components."""
    return hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest()
