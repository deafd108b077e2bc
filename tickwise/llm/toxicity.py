"""Toxicity of texts, also where words are disguised.

People hide insults behind look-alike signs (``1d10t``), gaps (``i d i o t``)
and repeated letters (``idiooot``). This is treated as a noisy channel: some
word was written, and the channel changed letters. Every piece that looks
disguised becomes a lattice of the letters that each sign may stand for. The
Viterbi algorithm finds the way through it that a character language model,
counted over the whole corpus, and the channel together find most likely.

The restored text is then scored by a logistic model over the words that
differ most between toxic and other texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import kept
from tickwise.llm.text import grams, texts_in_parts, utf8

#: Letters that a sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
#: Log probabilities of the channel: a sign for a letter, and a letter written more than once.
SIGN, REPEAT = math.log(0.05), math.log(0.05)
#: Labelled texts of each kind that the model learns from, about.
SAMPLE = 6000
#: Words that the model knows at most.
VOCABULARY = 1000

_LETTER = "a-z\\x80-\\xff"
_SIGNS = re.escape("".join(LOOKALIKES))
_DISGUISED = re.compile(
    # single letters or signs with gaps; letters and signs in one word; a letter three times or more
    rf"(?<![{_LETTER}{_SIGNS}])(?:[{_LETTER}{_SIGNS}][ .*_-]){{3,}}[{_LETTER}{_SIGNS}](?![{_LETTER}])"
    rf"|(?<![{_LETTER}{_SIGNS}])(?=[{_SIGNS}]*[{_LETTER}])[{_LETTER}]*[{_SIGNS}]+[{_LETTER}][{_LETTER}{_SIGNS}]*"
    # (each from the start of a word only, so that long words are read once)
    rf"|(?<![{_LETTER}])[{_LETTER}]*([{_LETTER}])\1\1[{_LETTER}{_SIGNS}]*".encode("latin-1"))
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: a-z are 1 to 26, everything else is 0.
_SYMBOLS = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 0 for b in range(256)], dtype=np.uint8)


def letter_model(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Log probabilities of a letter after two others (27 x 27 x 27), counted over all whole texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27 ** 3, dtype=np.int64)
        for batch in texts_in_parts(batches, "text", 1 << 20):
            data, offsets = utf8(batch.column("text"))
            total += np.bincount(grams(_SYMBOLS[data], offsets, 3, 27)[0], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["k", "n"])

    counts = np.zeros(27 ** 3)
    for k, n in (texts.select(F.col(text).alias("text")).mapInArrow(count, "k long, n long")
                 .groupBy("k").agg(F.sum("n")).collect()):
        counts[k] = n
    counts = counts.reshape(27, 27, 27)
    last = (counts.sum(axis=(0, 1)) + 1) / (counts.sum() + 27)
    return np.log((counts + 5 * last) / (counts.sum(axis=2, keepdims=True) + 5))


def restore(piece: bytes, letters: np.ndarray) -> bytes:
    """The likeliest word behind a disguised piece of lower-case text."""
    chars = re.sub(rb"[ .*_-]", b"", piece).decode("latin-1")
    runs = [(m[0][0], len(m[0])) for m in re.finditer(r"(.)\1*", chars, re.S)]
    paths = {(0, 0): (0.0, None)}  # by the last two symbols: how likely, and the letters so far as (earlier ones, last ones)
    for char, times in runs:
        ways = []
        for letter in LOOKALIKES.get(char, char):
            cost = SIGN * times if char in LOOKALIKES else 0.0
            ways += [(letter, cost + (REPEAT if times > 1 else 0.0))]
            if times > 1:
                ways.append((letter * 2, cost + (REPEAT if times > 2 else 0.0)))
        following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, word) in paths.items():
            for text, cost in ways:
                x, y, value = a, b, score + cost
                for letter in text:
                    code = ord(letter) - 96 if "a" <= letter <= "z" else 0
                    value += letters[x, y, code]
                    x, y = y, code
                if value > following.get((x, y), (-math.inf, None))[0]:
                    following[x, y] = value, (word, text)
        paths = following
    word, found = max(((score + letters[a, b, 0], word) for (a, b), (score, word) in paths.items()), key=lambda p: p[0])[1], []
    while word:
        word, text = word
        found.append(text)
    return "".join(reversed(found)).encode("latin-1")


def word_finder(letters: np.ndarray) -> Callable[[bytes], set[bytes]]:
    """A function that gives the distinct words of a text and their stems, disguised ones both restored and as written.

    The stem of a word is its first five bytes and ``*``. Single letters
    beside a word with gaps may or may not belong to it, so all readings count.
    """
    def readings(piece: bytes) -> set[bytes]:
        return {restore(x, letters) for x in ((piece, piece[2:], piece[:-2], piece[2:-2]) if piece[1:2] in b" .*_-" else (piece,))}

    remembered = lru_cache(200_000)(readings)

    def known(piece: bytes) -> set[bytes]:
        return remembered(piece) if len(piece) < 64 else readings(piece)

    def words(text: bytes) -> set[bytes]:
        text = text.translate(_LOWER)
        found = set(text.translate(_WORDS).split()).union(*(known(m[0]) for m in _DISGUISED.finditer(text)))
        return found | {w[:5] + b"*" for w in found if len(w) > 5}

    return words


class Model(NamedTuple):
    letters: np.ndarray
    weights: dict[bytes, float]
    offset: float


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients (the last one is the offset) by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty),
                               x.T @ (weight * (y - p)) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def draw(labelled: DataFrame, toxic: str = "toxic", sample: int = SAMPLE) -> DataFrame:
    """About ``sample`` toxic and as many other rows, with ``weight``: how many rows each of them stands for.

    ``toxic`` is 0 or 1; rows without such a label are left out. The texts need
    not be among the columns, so they can be joined to the drawn rows alone.
    """
    rows = labelled.where(F.col(toxic).cast("int").isin(0, 1))
    share = {r.toxic: min(1.0, sample / r["count"]) for r in
             rows.groupBy(F.col(toxic).cast("int").alias("toxic")).count().collect()}
    mine = F.when(F.col(toxic) == 1, share.get(1, 1.0)).otherwise(share.get(0, 1.0))
    return rows.where(F.pmod(F.xxhash64(*labelled.columns), F.lit(1_000_003)) < mine * 1_000_003).withColumn("weight", 1 / mine)


def train(labelled: DataFrame, letters: np.ndarray, text: str = "text", toxic: str = "toxic",
          sample: int = SAMPLE) -> Model:
    """Fit the word model on rows drawn from ``labelled`` (see ``draw`` and ``fit``)."""
    return fit(draw(labelled.select(F.col(text).alias("text"), F.col(toxic).alias("toxic")), "toxic", sample), letters)


def fit(drawn: DataFrame, letters: np.ndarray) -> Model:
    """Fit the word model on the columns ``text``, ``toxic`` and ``weight`` of drawn rows.

    With texts of one kind only, every text gets that kind's score.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_finder(letters)
        for batch in texts_in_parts(batches, "text"):
            found = [sorted(words((x or "").encode())) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("weight"), pa.array(found, pa.list_(pa.binary()))],
                                             names=["toxic", "weight", "words"])

    bags = kept(drawn.select("text", F.col("toxic").cast("int"), "weight")
                .mapInArrow(split, "toxic int, weight double, words array<binary>"), "word-sets")
    size = {r.toxic: r["count"] for r in bags.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return Model(letters, {}, 5.0 if 1 in size else -5.0)
    in_toxic, in_other = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    n1, n0 = float(size[1]), float(size[0])
    seen = (bags.select("toxic", F.explode("words").alias("word")).groupBy("word")
            .agg(in_toxic.alias("a"), in_other.alias("b")).where("a + b >= 5"))
    p, q = (F.col("a") + 0.5) / (n1 + 1), (F.col("b") + 0.5) / (n0 + 1)
    gap = F.abs(p - q) / F.sqrt(p * (1 - p) / (n1 + 1) + q * (1 - q) / (n0 + 1))
    chosen = [bytes(r.word) for r in seen.withColumn("gap", gap).where("gap > 4")
              .orderBy(F.desc("gap"), "word").limit(VOCABULARY).collect()]
    known = F.array(*[F.lit(w) for w in chosen]).cast("array<binary>")
    examples = (bags.select("toxic", "weight", F.array_intersect("words", known).alias("words"))
                .groupBy("toxic", "weight", "words").count())
    at = {w: i for i, w in enumerate(chosen)}
    rows = sorted(examples.collect(), key=lambda r: (r.toxic, [bytes(w) for w in r.words]))
    x = np.zeros((len(rows), len(chosen)))
    for i, r in enumerate(rows):
        x[i, [at[bytes(w)] for w in r.words]] = 1
    weight = np.array([r["count"] * r.weight for r in rows])
    w = _logistic(x, np.array([r.toxic for r in rows], dtype=float), weight)
    return Model(letters, dict(zip(chosen, w[:-1].tolist(), strict=True)), float(w[-1]))


def score(documents: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How likely each whole text is toxic.

    Returns ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of
    0.5), one row for each document row, whatever its other columns. Null and
    empty texts have no words and get the score of such texts.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, weights = word_finder(model.letters), model.weights
        for batch in texts_in_parts(batches, "text"):
            sums = [model.offset + math.fsum(weights[w] for w in weights.keys() & words((x or "").encode()))
                    for x in batch.column("text").to_pylist()]
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores),
                                              pa.array((scores >= 0.5).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(step, f"doc_id {kind}, score double, predicted int")
