"""Scoring texts with a probabilistic suffix tree over words.

The tree predicts a word from the words before it. A context of one or more
words is kept as a state if it occurs often enough and if the words that follow
it differ enough from those that follow its own shorter suffix (a divergence
test). Each state's distribution is smoothed with that of its suffix, down to
single-word frequencies. A text is scored from the longest state at each word.

The limits are numbers of occurrences, not shares, so the tree grows with the
training texts. It is a table that Spark counts and joins, never held whole in
one place. Most runs of words are rare. Before runs are counted one by one, their
hashes are counted in cells, a few bytes each, and runs in cells with too small a count are
left out: none of them can occur often enough. A text's score is a sum over entries of that table: what a state
says of a word is stored as the difference to what its suffix says. So texts
are scored by adding up entries. The most frequent ones go to every task; the
rarer ones are joined to the texts that may need them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import kept
from tickwise.llm.text import mix, texts_in_parts, words

#: Most words in a context.
DEPTH = 3
#: Occurrences from which a context may become a state.
STATE = 200
#: Occurrences from which a state stores a following word.
NEXT = 20
#: Least divergence (nats for each word) between a state and its suffix.
DIVERGENCE = 0.01
#: Entries of the tree that go to every task, at most (16 bytes each).
FREQUENT = 2_000_000
#: Weight of the shorter suffix's distribution, in words.
SMOOTHING = 50.0
#: Stands for the end of a text, and before its first word.
END = np.uint64(0xE4D0F7E87)
#: Binary logarithm of the 64-bit cells in a filter of keys (16 MB).
CELLS = 21
#: Runs are counted in 2**32 cells, which are added up in 2**10 ranges.
INNER = 22
#: Runs that a task holds before it hands out the counts of their cells.
HELD = 4_000_000


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, an end after each text and one before the first; and the ends' positions."""
    w = words(batch.column("text"))
    ends = w.first[1:] + np.arange(1, batch.num_rows + 1)
    return np.insert(w.hashes, np.concatenate([[0], w.first[1:]]), END), ends


def _runs(tokens: np.ndarray, longest: int) -> list[np.ndarray]:
    """Keys of the runs of 1, 2, ... ``longest`` tokens that end at each token; 0 where a run would cross two texts."""
    runs = [mix(tokens * np.uint64(3) + np.uint64(1))]
    for n in range(2, longest + 1):
        before = runs[-1][:-1]
        whole = before != 0
        if n > 2:
            whole &= tokens[:-1] != END
        runs.append(np.concatenate([[np.uint64(0)], np.where(whole, mix(before * np.uint64(3) + tokens[1:]), np.uint64(0))]))
    return runs


def _filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of the column ``key``, of the same size for any number of keys.

    It lets every key pass, and few others while there are fewer keys than bits.
    """
    cells = keys.select(F.shiftrightunsigned("key", 64 - CELLS).alias("cell"),
                        F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit")).groupBy("cell").agg(F.bit_or("bit"))
    cell, bits = _arrays(cells)
    out = np.zeros(1 << CELLS, dtype=np.uint64)
    out[cell] = bits.view(np.uint64)
    return out


def _tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands once, and how often it occurs."""
    order = np.argsort(keys)
    changes = np.flatnonzero(np.diff(keys[order])) + 1
    first = np.concatenate([[0], changes]) if len(keys) else changes
    return order[first], np.diff(np.append(first, len(keys)))


def _passes(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (cells[keys >> np.uint64(64 - CELLS)] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


def _arrays(df: DataFrame) -> list[np.ndarray]:
    table = df.toArrow()
    return [c.combine_chunks().to_numpy(zero_copy_only=False) for c in table.columns]


def _packed(cells: np.ndarray, least: int) -> pa.RecordBatch:
    """How often each cell occurs (up to ``least``), in a row for each range.

    A range holds its cells in order, as their lower 16 bits (``low``); ``sizes`` tells how many share the bits above.
    """
    cells = np.sort(cells)
    first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    n = np.minimum(np.diff(np.append(first, len(cells))), least)
    sizes = np.bincount(cells[first] >> np.uint32(16), minlength=1 << 16).reshape(-1, 1 << INNER - 16)
    held = sizes.sum(axis=1)
    there = np.flatnonzero(held)
    ends = pa.array(np.append(0, np.cumsum(held[there])).astype(np.int32))
    return pa.RecordBatch.from_arrays([
        pa.array(there.astype(np.int32)),
        pa.ListArray.from_arrays(pa.array(np.arange(len(there) + 1, dtype=np.int32) * sizes.shape[1]),
                                 pa.array(sizes[there].ravel().astype(np.int32))),
        pa.ListArray.from_arrays(ends, pa.array(cells[first].astype(np.uint16).view(np.int16))),
        pa.ListArray.from_arrays(ends, pa.array(n.astype(np.int16)))], names=["range", "sizes", "low", "n"])


def _often(texts: DataFrame, length: int, filters: tuple[np.ndarray, np.ndarray], least: int) -> np.ndarray:
    """A filter, as of :func:`_filter`, that every run of ``length`` tokens with ``least`` occurrences passes, and few others.

    Only runs count whose context (all but the last token) and suffix (all but the first) pass ``filters``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(filters)
    below = 32 - CELLS  # bits of a cell that tell apart what shares a place in the filter

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in texts_in_parts(batches, "text", limit=2 << 20):
            *_, shorter, runs = _runs(_tokens(batch)[0], length)
            here = np.flatnonzero(runs[1:])
            for cells, part in zip(shared.value, (shorter[:-1], shorter[1:])):
                here = here[_passes(cells, part[here])]
            keys = runs[1:][here]
            held.append((keys >> np.uint64(64 - CELLS) << np.uint64(below) | keys & np.uint64((1 << below) - 1)).astype(np.uint32))
            size += len(keys)
            if size >= HELD:
                yield _packed(np.concatenate(held), least)
                held, size = [], 0
        if size:
            yield _packed(np.concatenate(held), least)

    def add(parts: pa.Table) -> pa.Table:
        sizes, low, n = (parts[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("sizes", "low", "n"))
        high = np.repeat(np.tile(np.arange(1 << INNER - 16), parts.num_rows), sizes)
        counts = np.sort((high << 16 | low.view(np.uint16)) << 16 | n)
        first = np.flatnonzero(np.append(True, np.diff(counts >> 16)))
        hit = (counts[first] >> 16)[np.add.reduceat(counts & 0xFFFF, first) >= least]
        bits = np.zeros(1 << INNER - below, dtype=np.uint64)
        np.bitwise_or.at(bits, hit >> below, np.uint64(1) << (hit & 63).astype(np.uint64))
        return pa.table({"range": parts["range"][:1], "bits": pa.array([bits.view(np.int64)], pa.list_(pa.int64()))})

    found = texts.mapInArrow(count, "range int, sizes array<int>, low array<short>, n array<short>").groupBy("range").applyInArrow(
        add, "range int, bits array<long>").toArrow()
    out = np.zeros((1 << 32 - INNER, 1 << INNER - below), dtype=np.uint64)
    for at, bits in zip(found["range"].to_pylist(), found["bits"]):
        out[at] = bits.values.to_numpy().view(np.uint64)
    shared.destroy()
    return out.ravel()


def _counted(texts: DataFrame, length: int, often: Broadcast | None = None) -> DataFrame:
    """How often each run of ``length`` tokens occurs, as ``key`` and ``n``.

    Of longer runs, which must pass the filter ``often``, also the keys of the
    ``context`` (all but the last token) and the ``suffix`` (all but the first).
    """
    names = ["key", "context", "suffix"] if often else ["key"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts_in_parts(batches, "text", limit=2 << 20):
            runs = _runs(_tokens(batch)[0], length)
            columns = [runs[-1][1:]]
            if often:
                here = np.flatnonzero(columns[0])
                here = here[_passes(often.value, columns[0][here])]
                columns = [c[here] for c in (columns[0], runs[-2][:-1], runs[-2][1:])]
            one, n = _tally(columns[0])
            yield pa.RecordBatch.from_arrays([*(pa.array(c[one].view(np.int64)) for c in columns), pa.array(n)],
                                             names=[*names, "n"])

    return texts.mapInArrow(count, ", ".join(f"{c} long" for c in [*names, "n"])).groupBy(*names).agg(F.sum("n").alias("n"))


def grow(texts: DataFrame) -> tuple[DataFrame, int, int]:
    """The tree of all ``texts`` (a column ``text``), the number of their tokens and of distinct ones.

    An entry has a ``key``, its occurrences ``n``, whether it is a single
    ``word``, and a ``value``: of a word the logarithm of its count plus one; of a
    state (with inverted key) what it takes from words that it doesn't store; of
    a state followed by a stored word what it adds to its suffix's prediction.
    """
    counts = kept(_counted(texts, 1), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    entries = [counts.select("key", "n", F.lit(True).alias("word"), F.log10(F.col("n") + 1).alias("value"))]
    shorter = counts.where(F.col("n") >= NEXT).select("key", "n", ((F.col("n") + 1) / (total + distinct + 1)).alias("p"))
    for length in range(2, DEPTH + 2):
        filters = _filter(shorter.where(F.col("n") >= STATE)), _filter(shorter)
        if not filters[0].any():
            break
        often = texts.sparkSession.sparkContext.broadcast(_often(texts, length, filters, NEXT))
        runs = _counted(texts, length, often).where(F.col("n") >= NEXT)
        runs = kept(runs.join(shorter.select(F.col("key").alias("suffix"), F.col("p").alias("q")), "suffix")
                    .select("key", "context", "n", "q"), "runs")
        often.destroy()
        sizes = shorter.where(F.col("n") >= STATE).select(F.col("key").alias("context"), F.col("n").alias("size"))
        stored, size = F.col("stored"), F.col("size")
        rest, rest_below = 1 - stored / size, F.greatest(F.lit(1e-12), 1 - F.col("below"))
        divergence = (F.col("surprise") - stored * F.log(size)) / size + F.when(
            stored < size, rest * F.log(rest / rest_below)).otherwise(0.0)
        states = kept(
            runs.groupBy("context").agg(F.sum("n").alias("stored"), F.sum("q").alias("below"),
                                        F.sum(F.col("n") * F.log(F.col("n") / F.col("q"))).alias("surprise"))
            .join(sizes, "context").where(divergence >= DIVERGENCE)
            .select("context", "size", (SMOOTHING + size - stored).alias("left")), "states")
        p = (F.col("n") + F.col("left") * F.col("q")) / (size + SMOOTHING)
        otherwise = F.log10(F.col("left") / (size + SMOOTHING))
        grown = kept(runs.join(states, "context", "left").select(
            "key", "n", F.coalesce(p, "q").alias("p"), (F.log10(p / F.col("q")) - otherwise).alias("value")), "grown")
        entries += [states.select(F.bitwise_not("context"), "size", F.lit(False), otherwise),
                    grown.where("value is not null").select("key", "n", F.lit(False), "value")]
        shorter = grown.select("key", "n", "p")
    tree = entries[0]
    for more in entries[1:]:
        tree = tree.union(more)
    return kept(tree, "tree"), total, distinct


def _least(tree: DataFrame) -> int:
    """The number of occurrences from which entries go to every task: as low as ``FREQUENT`` allows."""
    held, least = 0, None
    steps = tree.groupBy(F.floor(8 * F.log2("n")).alias("step")).agg(F.count("*").alias("rows"), F.min("n").alias("n"))
    for row in steps.orderBy(F.desc("step")).collect():
        held += row.rows
        if held > FREQUENT:
            break
        least = row.n
    return least or 1 << 62


def score(documents: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log probabilities of all whole texts under a tree grown from the texts of ``training``.

    Words stand between white space, with A-Z lower-cased; the end of a text
    counts as one more. Returns a row for each document row, whatever its
    other columns: ``doc_id``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (log10 probability from single-word
    counts, each plus one) and ``score`` (that of the tree). Null and empty
    texts consist of their end. Without training texts both scores are equal.
    """
    tree, total, distinct = grow(training.select(F.col(text).alias("text")))
    least = _least(tree)
    keys, values = _arrays(tree.where(F.col("n") >= least).select("key", "value"))
    # The added last key keeps searches within the array.
    keys, values = np.append(keys.view(np.uint64), ~np.uint64(0)), np.append(values, 0.0)
    order = np.argsort(keys)
    rarer = tree.where(F.col("n") < least)
    shared = documents.sparkSession.sparkContext.broadcast(
        (keys[order], values[order], _filter(tree), not rarer.isEmpty()))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, values, cells, more = shared.value

        def look_up(keys: np.ndarray, at: np.ndarray, into: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Add the values of the keys at the places ``at``. Returns the places found, and those that may be in the tree."""
            at = at[_passes(cells, keys[at])]
            at = at[np.argsort(keys[at])]  # neighbouring keys are found several times faster
            wanted = keys[at]
            entry = np.searchsorted(frequent, wanted)
            hit = frequent[entry] == wanted
            into[at[hit]] += values[entry[hit]]
            if more:
                places.append(at[~hit])
                missing.append(wanted[~hit])
            return at[hit], at if more else at[hit]

        for batch in texts_in_parts(batches, "text", limit=1 << 20):
            tokens, ends = _tokens(batch)
            begins = np.concatenate([[0], ends[:-1]])
            runs = _runs(tokens, DEPTH + 1)
            size = len(tokens) - 1
            logs, gain, known = np.zeros(size), np.zeros(size), np.zeros(size, dtype=np.int64)
            places, missing = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
            known[look_up(runs[0][1:], np.arange(size), logs)[0]] = 1
            for context, run in zip(runs, runs[1:]):
                # A run is 0 where its context would reach back into the text before.
                _, states = look_up(~context[:-1], np.flatnonzero(run[1:]), gain)
                look_up(run[1:], states, gain)
            place = np.concatenate(places)
            by_text = np.argsort(place, kind="stable")
            cuts = np.searchsorted(place[by_text], np.concatenate([begins, ends[-1:]])).astype(np.int32)
            sums = [np.add.reduceat(x, begins) for x in (known, logs, gain)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(ends - begins), *map(pa.array, sums),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate(missing)[by_text].view(np.int64)))],
                names=["row", "doc_id", "n_tokens", "known", "logs", "gain", "rare"])

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                            F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = kept(rows.mapInArrow(step, f"row long, doc_id {kind}, n_tokens long, known long, logs double, gain double, "
                                        "rare array<long>"), "scored")
    rest = (scored.select("row", F.explode("rare").alias("key")).join(rarer, "key").groupBy("row").agg(
        F.count_if("word").alias("more"), F.sum(F.when(F.col("word"), F.col("value"))).alias("more_logs"),
        F.sum(F.when(~F.col("word"), F.col("value"))).alias("more_gain")))
    zero = F.lit(0.0)
    base = (F.col("logs") + F.coalesce("more_logs", zero)
            - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1))))
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (base + F.col("gain") + F.coalesce("more_gain", zero)).alias("score"))
