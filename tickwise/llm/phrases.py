"""Phrases whose words stand together more often than by chance.

Phrases are counted in tries over words whose leaves are hash containers. A
container that grows too large bursts: its phrases are dealt to new containers by
their next word. When a task's tries hold too much, whole subtrees leave as
sorted runs, largest first. Runs are merged by ranges of phrases. A range may begin or end
anywhere, so a frequent first word is split over many tasks.

A long phrase can only be frequent if all its words and pairs of words are. These are
counted first, by hash, and handed to the tasks as a filter of fixed size. It lets some
rare phrases through, but drops no frequent one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm import text
from tickwise.llm.tables import kept, small

#: Bits of the filter (16 MB), the same for any corpus.
FILTER = 1 << 27
#: Phrases in a container before it bursts, levels of the trie above containers, and phrases in a task's trie before subtrees leave.
BURST, DEPTH, HELD = 50_000, 3, 500_000
#: Bytes of text that are looked at together, about.
PART = 1 << 20
#: The language of documents without one.
UNKNOWN = "und"

_IN_WORD = text.classes(b" \t\n\v\f\r.,;:!?")
_ENDS_PIECE = ~text.classes(b"\n\v\f\r.,;:!?")


class Marked:
    """A document batch as words, with the hash of each word and whether the next word belongs to the same piece."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = text.words(batch.column("text"), _IN_WORD)
        self.data, _ = text.utf8(batch.column("text"))
        count = len(self.words.hashes)
        self.doc = np.repeat(np.arange(batch.num_rows), np.diff(self.words.first))
        self.langs, self.lang = np.unique(np.array(batch.column("lang").to_pylist(), dtype=object), return_inverse=True)
        seeds = text.mix(np.frombuffer(b"".join(_seed(name) for name in self.langs), dtype=np.uint64))
        self.hashes = text.mix(self.words.hashes ^ seeds[self.lang[self.doc]]) if count else self.words.hashes
        self.joined = np.zeros(count, dtype=bool)
        if count:
            ends = np.flatnonzero(_ENDS_PIECE[self.data])
            same = self.doc[1:] == self.doc[:-1]
            self.joined[:-1] = same & (np.searchsorted(ends, self.words.starts[1:]) == np.searchsorted(ends, self.words.ends[:-1]))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """First words of all pairs, and the pairs' hashes."""
        at = np.flatnonzero(self.joined)
        return at, text.mix(self.hashes[at] * np.uint64(3) + self.hashes[at + 1])


def _seed(name: str) -> bytes:
    return hashlib.blake2b(name.encode(), digest_size=8).digest()


def _short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of words and pairs of words, with their counts in a part of the texts."""
    for batch in text.texts_in_parts(batches, "text", PART):
        part = Marked(batch)
        hashes, counts = np.unique(np.concatenate([part.hashes, part.pairs()[1]]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], names=["hash", "n"])


def _filter(docs: DataFrame, least: int) -> np.ndarray:
    """A bit array in which every word and pair that occurs ``least`` times has its bit set."""
    frequent = docs.mapInArrow(_short, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.col("hash").bitwiseAND(F.lit(FILTER - 1))
    cells = frequent.groupBy(F.shiftright(bit, 6).cast("int").alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, cast(hash & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(FILTER >> 6, dtype=np.int64)
    bits[np.asarray(cells.column("cell"))] = np.asarray(cells.column("bits"))
    return bits.view(np.uint64)


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(64 * len(bits) - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of many spans behind each other, and where each span starts there (one more at the end)."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])], offsets


class Trie:
    """Counts of phrases: inner nodes by word, leaves with the counts of all phrases below them."""

    def __init__(self, burst: int) -> None:
        self.burst = burst
        self.root: dict = {}
        self.held = 0

    def add(self, phrases: pa.Table) -> None:
        """Count a table of ``lang``, ``phrase``, ``words`` and ``n``."""
        self.held += self._insert(self.root, phrases, 0)

    def _insert(self, node: dict, phrases: pa.Table, level: int) -> int:
        """Count phrases below ``node``, whose children differ by a byte of the hash of the word at ``level``; returns how many are new."""
        slots = np.asarray(phrases.column(f"way{level}"))
        order = np.argsort(slots, kind="stable")
        cuts = (np.flatnonzero(np.diff(slots[order])) + 1).tolist()
        phrases, grown = phrases.take(pa.array(order)), 0
        for at, end in zip([0, *cuts], [*cuts, len(order)], strict=True):
            slot, part = int(slots[order[at]]), phrases.slice(at, end - at)
            child = node.get(slot)
            if isinstance(child, dict):
                grown += self._insert(child, part, level + 1)
                continue
            node[slot] = _merge(pa.concat_tables([child, part])) if child else part
            grown += node[slot].num_rows - (child.num_rows if child else 0)
            if node[slot].num_rows > self.burst and level + 1 < DEPTH:
                container, node[slot] = node[slot], {}
                self._insert(node[slot], container, level + 1)
        return grown

    def spill(self, keep: int) -> Iterator[pa.RecordBatch]:
        """Hand out whole subtrees, the largest first, as sorted runs until at most ``keep`` phrases are held."""
        sizes = {k: _size(v) for k, v in self.root.items()} if self.held > keep else {}
        for k in sorted(sizes, key=sizes.get, reverse=True):
            if self.held <= keep:
                break
            self.held -= sizes[k]
            run = pa.concat_tables(_leaves(self.root.pop(k))).sort_by([("lang", "ascending"), ("phrase", "ascending")])
            yield from run.combine_chunks().to_batches(max_chunksize=10_000)


def _merge(phrases: pa.Table) -> pa.Table:
    keys = [c for c in phrases.column_names if c != "n"]
    return phrases.group_by(keys, use_threads=False).aggregate([("n", "sum")]).rename_columns([*keys, "n"]).select(
        phrases.column_names)


def _leaves(node: dict | pa.Table) -> list[pa.Table]:
    return [t for child in node.values() for t in _leaves(child)] if isinstance(node, dict) else [node]


def _size(node: dict | pa.Table) -> int:
    return sum(t.num_rows for t in _leaves(node))


def _phrases(part: Marked, bits: np.ndarray, longest: int) -> Iterator[pa.Table]:
    """The distinct phrases of a part of the texts whose words and pairs all pass the filter, with their counts."""
    # All words behind each other, each with a space after it.
    w = part.words
    ends = np.cumsum(w.ends - w.starts)
    data = np.insert(text.LOWER[part.data[_IN_WORD[part.data]]], ends, 32)
    at = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
    known = _passes(bits, part.hashes)
    firsts, pairs = part.pairs()
    linked = np.zeros(len(known), dtype=bool)
    linked[firsts[_passes(bits, pairs)]] = True
    linked[:-1] &= known[:-1] & known[1:]
    here, hashes = np.flatnonzero(known), part.hashes
    ways = (part.hashes >> np.uint64(56)).astype(np.int16)
    run = hashes[here]
    for n in range(1, longest + 1):
        if n > 1:
            goes_on = linked[here + n - 2]
            here, run = here[goes_on], run[goes_on]
            run = text.mix(run * np.uint64(3) + hashes[here + n - 1])
        if not len(here):
            return
        _, index, counts = np.unique(run, return_index=True, return_counts=True)
        first = here[index]
        body, offsets = _spans(data, at[first], at[first + n] - 1 - at[first])
        phrase = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(body)])
        level = [pa.array(ways[first + k] if k < n else np.full(len(first), -1, dtype=np.int16)) for k in range(DEPTH)]
        lang = pa.array(part.langs[part.lang[part.doc[first]]].tolist(), pa.large_string())
        yield pa.table([lang, phrase, pa.array(np.full(len(first), n, dtype=np.int32)), pa.array(counts), *level],
                       names=["lang", "phrase", "words", "n", *(f"way{k}" for k in range(DEPTH))])


def _count(bits: Broadcast, longest: int, burst: int, held: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(burst)
        fields = ["lang", "phrase", "words", "n"]
        for batch in text.texts_in_parts(batches, "text", PART):
            part = Marked(batch)
            # An empty phrase stands for all words of a language.
            total = np.bincount(part.lang[part.doc], minlength=len(part.langs))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.langs.tolist(), pa.large_string()), pa.array([""] * len(total), pa.large_string()),
                 pa.array(np.zeros(len(total), dtype=np.int32)), pa.array(total)], names=fields)
            if found := list(_phrases(part, bits.value, longest)):
                trie.add(pa.concat_tables(found))
            for out in trie.spill(held):
                yield out.select(fields)
        for out in trie.spill(0):
            yield out.select(fields)

    return run


def counts(docs: DataFrame, least: int = 100, longest: int = 5) -> DataFrame:
    """How often every phrase of up to ``longest`` words occurs in its language, for those with ``least`` occurrences.

    Returns ``lang``, ``phrase`` (words joined by single spaces), ``words`` and ``n``. The row of a language whose phrase
    is empty (0 words) counts all words. ``docs`` needs ``text`` and ``lang``; null texts are empty, a null language is ``und``.
    A-Z are lower-cased; ``. , ; : ! ?`` and line breaks end a phrase, spaces and tabs separate words.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    bits = docs.sparkSession.sparkContext.broadcast(_filter(docs, least))
    runs = kept(docs.mapInArrow(_count(bits, longest, BURST, HELD), "lang string, phrase string, words int, n long"), "phrase-runs")
    merged = runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(
        F.first("words").alias("words"), F.sum("n").alias("n"))
    return kept(merged.where((F.col("n") >= least) | (F.col("words") == 0)), "phrase-counts")


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("w", first, size), " ")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int | None = 2000) -> DataFrame:
    """The phrases of each language whose parts attract each other most.

    A phrase of 2 to ``longest`` words that occurs ``a`` times (``least`` at least) is cut in two where its parts, which occur
    ``l`` and ``r`` times, attract each other least: ``score`` is the smallest ``1000 a n / (l r)``, rounded down, with ``n``
    words in the language. Of equal cuts the first counts. A phrase that never occurs outside a longer one is left out.
    Returns the ``top`` phrases of each language (all if None) by score, then count, then phrase, with their ``rank``.
    """
    known = counts(docs, least, longest)
    phrases = known.where("words > 0").select("lang", "phrase", "words", F.col("n").alias("a"))
    several = phrases.where("words > 1").withColumn("w", F.split("phrase", " ", -1))

    inner = F.explode(F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: _part(at, size))))))
    # A phrase without an occurrence of its own is as frequent as the longer one around it.
    covered = several.where("words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("around"))
    free = several.join(covered, ["lang", "phrase"], "left").where("around is null or around < a")

    cuts = free.select("lang", "phrase", "a", "w", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    parts = small(phrases.select("lang", "phrase", "a"))
    total = known.where("words = 0").select("lang", "n")
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
        .join(total, "lang")
        .withColumn("a18", exact("a")).withColumn("n18", exact("n")).withColumn("l18", exact("l")).withColumn("r18", exact("r"))
        .withColumn("score", F.expr("(a18 * n18 * 1000BD) div (l18 * r18)")))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order))
    return (ranked if top is None else ranked.where(F.col("rank") <= top)).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
