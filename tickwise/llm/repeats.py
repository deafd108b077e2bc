"""Removing text that repeats earlier text, by sorting suffixes.

Every string of ``LENGTH`` bytes that also starts earlier in the corpus is
removed. Sorting all suffixes of a large corpus would copy it a hundredfold.
So strings are first grouped by the smallest hash among the short pieces
inside them: equal strings have equal smallest pieces, and neighbouring
strings mostly share theirs, which turns a text into runs of strings. Only
runs whose smallest piece occurs more than once, in several runs or within
one, are looked at. Equal runs are told by their hashes, and only the first of
them goes on. Where very many different runs share a piece, their single
strings are grouped by hash instead of being sorted in one task.

The others are sorted deep-shallow: a multikey quicksort splits them by eight bytes
at a time up to a shallow depth. Strings that still agree there mostly have
long common prefixes; they are ordered by blind tries, which look at
branching positions only and compare whole strings once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.tables import BROADCAST_ROWS, kept
from tickwise.llm.text import prefix_hashes, span_hashes, texts_in_parts, utf8

LENGTH = 100
#: Bytes of the pieces whose hashes group strings.
PIECE = 24
#: Strings in a run, at most.
RUN = 128
#: Bytes that the shallow sort looks at; a multiple of 8.
SHALLOW = 24
#: Bytes of text that a task sorts at a time, about; a group of equal pieces stays together.
BUFFER = 4 << 20
#: Different runs with the same piece that one task sorts, at most.
SORTED = 10_000


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same smallest piece: its hash, the text, the first string's start in it, and their number.

    Then come whether strings of the run may equal each other, and the hash of all its bytes.
    """
    size = len(data) - LENGTH + 1
    none = np.zeros(0, dtype=np.int64)
    if size <= 0:
        return none.astype(np.uint64), none, none, none, none.astype(bool), none.astype(np.uint64)
    at = np.arange(len(data) - PIECE + 1)
    sums = prefix_hashes(data)
    hashes = span_hashes(sums, at, at + PIECE)
    pieces = LENGTH - PIECE + 1
    least = _over_windows(np.minimum, hashes, pieces)
    # Equal strings of a run hold its piece at two places. No smallest piece of another string fits between these.
    edges = np.zeros(pieces - 1, dtype=np.uint64)
    places = np.flatnonzero(hashes == _over_windows(np.maximum, np.concatenate([edges, least, edges]), pieces))
    twins = np.flatnonzero(hashes[places[1:]] == hashes[places[:-1]])
    twin, other = places[twins], np.append(places[twins + 1], len(data))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:size]
    inside = np.arange(size) + LENGTH <= offsets[text + 1]
    edge = np.ones(size, dtype=bool)
    edge[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(edge)
    count = np.diff(np.append(start, size))
    start, count = start[inside[start]], count[inside[start]]
    parts = -(-count // RUN)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start, count = np.repeat(start, parts) + nth * RUN, np.minimum(RUN, np.repeat(count, parts) - nth * RUN)
    inner = other[np.searchsorted(twin, start)] < start + count + pieces - 1
    return least[start], text[start], start - offsets[text[start]], count, inner, span_hashes(sums, start, start + count + LENGTH - 1)


def _over_windows(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The smallest or largest (as ``pick`` says) of every ``size`` neighbouring values."""
    width = 1
    while width * 2 <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[:width - size], values[size - width:]) if size > width else values


class BlindTrie:
    """Strings under the eight-byte words where they branch; equal strings share a leaf."""

    def __init__(self) -> None:
        self.root: list | None = None

    def insert(self, s: bytes, owner: int) -> int:
        """Add a string and return the first owner of an equal one (its own owner if there is none)."""
        if self.root is None:
            self.root = [len(s), s, owner]
            return owner
        word = lambda x, depth: x[depth:depth + 8]
        node = self.root
        while isinstance(node[1], dict):  # blindly down to some leaf, which shares the longest prefix seen
            node = node[1].get(word(s, node[0])) or next(iter(node[1].values()))
        if node[1] == s:
            return node[2]
        leaf, depth = node[1], 0
        while word(leaf, depth) == word(s, depth):
            depth += 8
        node = self.root
        while isinstance(node[1], dict) and node[0] < depth:
            node = node[1][word(s, node[0])]
        if isinstance(node[1], dict) and node[0] == depth:
            node[1][word(s, depth)] = [len(s), s, owner]
        else:
            below = node[:]
            node[:] = [depth, {word(leaf, depth): below, word(s, depth): [len(s), s, owner]}]
        return owner


def first_equal(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each string (in order) the first one equal to it. Strings are at least ``SHALLOW`` bytes long."""
    first = np.arange(len(starts))
    rows, group = first, lengths.copy()
    for depth in range(0, SHALLOW, 8):
        word = np.zeros(len(rows), dtype=np.uint64)
        for k in range(8):
            word = (word << np.uint64(8)) | data[starts[rows] + depth + k]
        order = np.lexsort((word, group))
        rows, group, word = rows[order], group[order], word[order]
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (group[1:] != group[:-1]) | (word[1:] != word[:-1])
        group = np.cumsum(new)
        shared = ~(new & np.append(new[1:], True))
        rows, group = rows[shared], group[shared]
    # Rows are in order within a group. Most equal its first one; a trie orders the others.
    head = np.flatnonzero(np.diff(group, prepend=-1))
    leader = np.repeat(rows[head], np.diff(np.append(head, len(rows))))
    same = np.ones(len(rows), dtype=bool)
    for depth in range(SHALLOW, int(lengths[rows].max()) if len(rows) else 0):
        some = np.flatnonzero(same & (lengths[rows] > depth))
        if not len(some):
            break
        same[some] = data[starts[rows[some]] + depth] == data[starts[leader[some]] + depth]
    first[rows[same]] = leader[same]
    trie, at = BlindTrie(), -1
    for row, number in zip(rows[~same].tolist(), group[~same].tolist(), strict=True):
        if number != at:
            trie, at = BlindTrie(), number
        first[row] = trie.insert(data[starts[row]:starts[row] + lengths[row]].tobytes(), row)
    return first


def _strings(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All strings of the runs: the runs' bytes, and for each string its run, its number there and its position in the bytes."""
    data, offsets = utf8(table.column("context"))
    count = np.diff(offsets) - LENGTH + 1
    run = np.repeat(np.arange(len(count)), count)
    nth = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    return data, run, nth, offsets[run] + nth


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each string of the runs."""
    for batch in texts_in_parts(batches, "context", 1 << 20):
        data, run, nth, at = _strings(batch)
        piece, ids, start = (batch.column(c).to_numpy()[run] for c in ("piece", "id", "start"))
        string = span_hashes(prefix_hashes(data), at, at + LENGTH).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (piece, string, ids, start + nth)],
                                         names=["piece", "string", "id", "begin"])


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings among runs sorted by piece, text and start, as spans of bytes."""

    def sort(table: pa.Table) -> pa.RecordBatch:
        data, run, nth, at = _strings(table)
        ids, start = (table.column(c).to_numpy() for c in ("id", "start"))
        again = first_equal(data, at, np.full(len(at), LENGTH)) != np.arange(len(at))
        edge = np.flatnonzero(again & ~((nth > 0) & np.append(False, again[:-1]))) if len(at) else at
        stop = np.flatnonzero(again & ~(np.append(nth[1:] > 0, False) & np.append(again[1:], False))) if len(at) else at
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[run[edge]]), pa.array(start[run[edge]] + nth[edge]), pa.array(start[run[edge]] + nth[stop] + LENGTH)],
            names=["id", "begin", "end"])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > BUFFER:
            table = pa.Table.from_batches(held)
            piece = table.column("piece").to_numpy()
            cut = int(np.searchsorted(piece, piece[-1])) if len(piece) else 0
            if cut:
                yield sort(table.slice(0, cut))
                held, size = table.slice(cut).to_batches(), 0
    if held:
        yield sort(pa.Table.from_batches(held))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the merged spans out of each text."""
    for batch in texts_in_parts(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        rest, counts = [], []
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            text, at, out, n = data[offsets[i]:offsets[i + 1]].tobytes(), 0, [], 0
            end = -1
            for s in sorted((s["begin"], s["end"]) for s in spans or []):
                if s[0] > end:
                    out.append(text[max(0, end):s[0]])
                    n += 1
                end = max(end, s[1])
            out.append(text[max(0, end):])
            rest.append(b"".join(out))
            counts.append(n)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(offsets)), pa.array(rest, pa.binary()),
                                          pa.array(counts, pa.int64())], names=["id", "n_bytes", "rest", "n_spans"])


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each text without the bytes of strings that start earlier in the corpus.

    A string is ``LENGTH`` bytes of one UTF-8 text. Earlier means in a text
    with a smaller id, or further to the front of the same text. All strings
    are judged on the texts as given. Returns a row for each document row,
    whatever its other columns: ``doc_id``, ``n_bytes``, ``rest`` (binary; cuts
    may fall within a character) and ``n_spans`` (runs of bytes removed). Null
    is an empty text. Ids are whole numbers; rows that repeat an id must repeat
    its text, and each gets the same result.
    """
    texts = documents.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    prints = kept(texts.select("id", F.octet_length("text").alias("size"), F.xxhash64("text").alias("x"),
                               F.md5(F.col("text").cast("binary")).alias("y")), "text-prints")
    first = prints.groupBy("size", "x", "y").agg(F.min("id").alias("first")).where(F.col("size") >= LENGTH)
    # A later copy of a whole text goes as a whole, and holds no string that its first copy doesn't hold.
    copies = kept(prints.join(first, ["size", "x", "y"]).where("id != first").select("id").distinct(), "copies")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts_in_parts(batches, "text", 1 << 20):
            piece, row, start, count, inner, whole = runs(*utf8(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece.view(np.int64)), batch.column("id").take(pa.array(row)), pa.array(start.astype(np.int32)),
                 pa.array(count.astype(np.int32)), pa.array(inner), pa.array(whole.view(np.int64))],
                names=["piece", "id", "start", "count", "inner", "whole"])

    def few(ids: DataFrame) -> DataFrame:
        return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids

    single = texts.join(few(copies), "id", "left_anti")
    found = single.mapInArrow(split, "piece long, id long, start int, count int, inner boolean, whole long")
    piece = Window.partitionBy("piece")
    equal = Window.partitionBy("piece", "whole", "count").orderBy("id", "start")
    shared = (found.withColumn("times", F.count("*").over(piece)).where("times > 1 or inner")
              .withColumn("copy", F.dense_rank().over(equal) > 1)
              .withColumn("different", F.count_if(~F.col("copy")).over(piece)).where("copy or different > 1 or inner")
              .withColumn("many", F.col("different") > SORTED))
    # A set, as rows that repeat an id give the same runs again.
    run = F.struct("piece", "start", "count", "copy", "many")
    marked = kept(shared.groupBy("id").agg(F.collect_set(run).alias("runs")), "runs")

    def contexts(many: bool) -> DataFrame:
        """The bytes of the first of equal runs, of pieces with many different runs or of the others."""
        some = marked.select("id", F.filter("runs", lambda r: ~r.copy & (r.many == many)).alias("runs")).where("size(runs) > 0")
        inside = texts.join(few(some.select("id")), "id", "left_semi").dropDuplicates(["id"]).join(some, "id")
        context = F.substring(F.col("text").cast("binary"), F.col("r.start") + 1, F.col("r.count") + (LENGTH - 1))
        return (inside.select("id", "text", F.explode("runs").alias("r"))
                .select("r.piece", "id", F.col("r.start").alias("start"), context.alias("context")))

    spans = (contexts(False).repartition("piece").sortWithinPartitions("piece", "id", "start")
             .mapInArrow(_found, "id long, begin long, end long"))
    spans = spans.union(marked.select("id", F.explode("runs").alias("r")).where("r.copy").select(
        "id", F.col("r.start").cast("long"), (F.col("r.start") + F.col("r.count") + (LENGTH - 1)).cast("long")))
    if not marked.where(F.exists("runs", lambda r: r.many & ~r.copy)).isEmpty():
        string = Window.partitionBy("piece", "string").orderBy("id", "begin")
        again = (contexts(True).mapInArrow(_hashed, "piece long, string long, id long, begin long")
                 .withColumn("nth", F.row_number().over(string)).where("nth > 1"))
        spans = spans.union(again.select("id", "begin", F.col("begin") + LENGTH))
    spans = kept(spans.groupBy("id").agg(F.collect_list(F.struct("begin", "end")).alias("spans")), "spans")

    output = "id long, n_bytes long, rest binary, n_spans long"
    partly = texts.join(few(spans.select("id")), "id", "left_semi").join(spans, "id").mapInArrow(_cut, output)
    others = single.join(few(spans.select("id")), "id", "left_anti").select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"), F.col("text").cast("binary").alias("rest"),
        F.lit(0).cast("long").alias("n_spans"))
    whole = texts.join(few(copies), "id", "left_semi").select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(b"").alias("rest"),
        F.lit(1).cast("long").alias("n_spans"))
    return partly.union(others).union(whole).withColumnRenamed("id", "doc_id")
