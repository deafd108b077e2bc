"""Finding benchmark passages in documents with Wu-Manber multi-pattern search.

Every run of ``window`` consecutive words of a benchmark item is a pattern.
The search looks at the two words that end a possible match. A shift table
says how far the search may jump ahead from there: if no pattern holds these
two words at all, nearly a whole window. Only where the shift is 0 may a
pattern end; the patterns that share the last two words and the first one are
then compared word by word.

Words are compared by 64-bit hashes, and the search moves through thousands
of text stretches at once with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import ALPHANUMERIC, Words, mix, texts_in_parts, words

#: Characters of benchmark text that are searched for in one pass over the documents.
BLOCK_CHARS = 64_000_000
#: Window ends that one search lane covers; long texts are searched in several lanes at once.
LANE = 256


def _block(h: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    return mix(h[end - 1] * np.uint64(3) + h[end]) if size == 2 else h[end]


class Patterns(NamedTuple):
    """Distinct patterns of one length, ordered by the key of their last and first words."""

    length: int
    block: int
    bits: int
    shift: np.ndarray
    keys: np.ndarray
    rows: np.ndarray
    items: list[tuple[str, ...]]


def prepare(item_ids: list[str | None], texts: list[str | None], window: int) -> list[Patterns]:
    """Shift tables and pattern buckets of all windows, one set for each pattern length."""
    w = words(pa.array(texts, pa.large_string()), ALPHANUMERIC)
    by_length: dict[int, dict[tuple[int, ...], set[str]]] = {}
    for i, item in enumerate(item_ids):
        h = w.hashes[w.first[i]:w.first[i + 1]].tolist()
        length = min(window, len(h))
        for at in range(len(h) - length + 1 if h else 0):
            found = by_length.setdefault(length, {}).setdefault(tuple(h[at:at + length]), set())
            if item is not None:
                found.add(item)
    sets = []
    for m, found in sorted(by_length.items()):
        rows = np.array(list(found), dtype=np.uint64).reshape(-1, m)
        block = min(2, m)
        bits = min(24, max(12, int(np.ceil(np.log2(rows.size * 16)))))
        shift = np.full(1 << bits, m - block + 1, dtype=np.int64)
        flat = rows.ravel()
        for end in range(block - 1, m):
            slot = _block(flat, np.arange(len(rows)) * m + end, block) >> np.uint64(64 - bits)
            np.minimum.at(shift, slot.astype(np.int64), m - 1 - end)
        keys = mix(_block(flat, np.arange(len(rows)) * m + m - 1, block) + rows[:, 0])
        order = np.argsort(keys, kind="stable")
        items = [tuple(sorted(x)) for x in found.values()]
        sets.append(Patterns(m, block, bits, shift, keys[order], rows[order], [items[i] for i in order]))
    return sets


def search(w: Words, p: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of a pattern: the position of its last word in the batch, and the pattern."""
    h, m = w.hashes, p.length
    ends, patterns = [], []
    first_end, after = w.first[:-1] + m - 1, w.first[1:]
    lanes = np.maximum(0, -(-(after - first_end) // LANE))
    text = np.repeat(np.arange(len(lanes)), lanes)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    at = first_end[text] + nth * LANE
    stop = np.minimum(at + LANE, after[text])
    while len(at):
        last = _block(h, at, p.block)
        shift = p.shift[(last >> np.uint64(64 - p.bits)).astype(np.int64)]
        possible = np.flatnonzero(shift == 0)
        if len(possible):
            end = at[possible]
            key = mix(last[possible] + h[end - m + 1])
            low, high = np.searchsorted(p.keys, key), np.searchsorted(p.keys, key, side="right")
            found = high > low
            end, low, high = end[found], low[found], high[found]
            while len(end):
                same = (h[end[:, None] + np.arange(1 - m, 1)] == p.rows[low]).all(axis=1)
                ends.append(end[same])
                patterns.append(low[same])
                low = low + 1
                more = low < high
                end, low, high = end[more], low[more], high[more]
        at = at + np.maximum(shift, 1)
        on = at < stop
        at, stop = at[on], stop[on]
    none = np.zeros(0, dtype=np.int64)
    return (np.concatenate(ends), np.concatenate(patterns)) if ends else (none, none)


def _spans(hit: np.ndarray, first: np.ndarray) -> list[list[int]]:
    """Per text, begin and end of each run of hit words, counted in words from the text's start."""
    edge = np.zeros(len(hit) + 1, dtype=bool)
    edge[first] = True
    begin = np.flatnonzero(hit & (np.concatenate([[False], ~hit[:-1]]) | edge[:-1]))
    end = np.flatnonzero(hit & (np.concatenate([~hit[1:], [True]]) | edge[1:])) + 1
    out: list[list[int]] = [[] for _ in range(len(first) - 1)]
    text = np.searchsorted(first, begin, side="right") - 1
    for t, b, e, zero in zip(text.tolist(), begin.tolist(), end.tolist(), first[text].tolist(), strict=True):
        out[t] += [b - zero, e - zero]
    return out


def passages(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
             item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """Which words of every document stand in a passage that a benchmark item holds too.

    Words are runs of ASCII letters and digits and of any other characters
    outside ASCII, with A-Z lower-cased. ``window`` consecutive words of an
    item are searched for in whole texts; an item with fewer words is one
    pattern, an item without words none.

    Returns a row for each document row, whatever its other columns:
    ``doc_id``; ``n_words``; ``n_hit``, the words inside any occurrence;
    ``spans``, begin and end of each run of such words, as a flat list of word
    positions; ``items``, the sorted ids (as strings) of the items found. Null
    texts have no words. Rows with a null item id are searched for but not
    listed. Without documents or items the result is empty or all clean.

    The benchmark is searched for in blocks of bounded size, each in a further
    step over the documents, so that no task needs to hold all of it.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    found = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"),
                             F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("spans"),
                             F.array().cast("array<string>").alias("items"))
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).collect()
        patterns = spark.sparkContext.broadcast(prepare([r.item for r in rows], [r.text for r in rows], window))
        last = b == blocks - 1

        def step(batches: Iterator[pa.RecordBatch], patterns=patterns, last=last) -> Iterator[pa.RecordBatch]:
            for batch in texts_in_parts(batches, "text"):
                yield _search_batch(batch, patterns.value, last)

        found = found.mapInArrow(step, found.schema)
    hits = F.aggregate(F.sequence(F.lit(0), F.size("spans") - 2, F.lit(2)), F.lit(0).cast("long"),
                       lambda n, i: n + F.get("spans", i + 1) - F.get("spans", i))
    return found.select(F.col("id").alias("doc_id"), "n_words",
                        F.when(F.size("spans") > 0, hits).otherwise(0).alias("n_hit"), "spans", "items")


def _search_batch(batch: pa.RecordBatch, patterns: list[Patterns], last: bool) -> pa.RecordBatch:
    """Add what ``patterns`` find to the spans and items of earlier steps; the last step drops the texts."""
    w = words(batch.column("text"), ALPHANUMERIC)
    change = np.zeros(len(w.hashes) + 1, dtype=np.int64)
    items = [set(x) for x in batch.column("items").to_pylist()]
    for t, spans in enumerate(batch.column("spans").to_pylist()):
        for b, e in zip(spans[::2], spans[1::2], strict=True):
            change[w.first[t] + b] += 1
            change[w.first[t] + e] -= 1
    for p in patterns:
        end, pattern = search(w, p)
        np.add.at(change, end - p.length + 1, 1)
        np.add.at(change, end + 1, -1)
        text = np.searchsorted(w.first, end, side="right") - 1
        for t, k in set(zip(text.tolist(), pattern.tolist(), strict=True)):
            items[t].update(p.items[k])
    spans = _spans(np.cumsum(change[:-1]) > 0, w.first)
    text = pa.nulls(batch.num_rows, batch.schema.field("text").type) if last else batch.column("text")
    columns = [batch.column("id"), text, pa.array(np.diff(w.first), pa.int64()),
               pa.array(spans, pa.list_(pa.int32())), pa.array([sorted(x) for x in items], pa.list_(pa.string()))]
    return pa.RecordBatch.from_arrays(columns, names=batch.schema.names)


def digest(found: DataFrame) -> DataFrame:
    """One comparable line per document: counts, a hash of the item ids found, and whether any word was hit."""
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
