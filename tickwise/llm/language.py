"""Language identification in two steps: the family first, then the language within it.

Linear support vector machines do both. One machine stands between any two
families, and one between any two languages of a family, so that close
relatives are told apart by what differs between just these two. The machines
see how often short runs of letters occur in the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import grams, texts_in_parts, utf8

#: Languages (ISO 639-1) by family. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa si ur",
    "turkic": "az kk ky tk tr tt uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}
UNKNOWN = "und"
#: Labelled documents of each language that the machines learn from, about.
SAMPLE = 800
#: Texts whose profiles are held at once.
ROWS = 512
BITS = 12
WIDTH = 1 << BITS
#: Letters outside ASCII stay as they are; digits, signs and white space become a space.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint8)


class Machine(NamedTuple):
    """Above 0 on the side of ``first``."""

    first: str
    second: str
    weights: np.ndarray
    offset: float


class Model(NamedTuple):
    """The languages learnt, and the machines between them and between their families."""

    languages: list[str]
    machines: list[Machine]


def profiles(column: pa.Array) -> np.ndarray:
    """A row for each text: square roots of the shares of its runs of 2 and 3 bytes, in hashed positions."""
    data, offsets = utf8(column)
    counts = np.zeros(len(column) * WIDTH)
    for n in (2, 3):
        codes, text = grams(_LETTERS[data], offsets, n, 256)
        slots = (codes * np.uint32(2654435761)) >> np.uint32(32 - BITS)
        counts += np.bincount(text * WIDTH + slots, minlength=len(counts))
    counts = counts.reshape(len(column), WIDTH)
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, passes: int = 20) -> np.ndarray:
    """Weights (the last one is the offset) of a linear SVM with squared hinge loss, by dual coordinate descent."""
    x = np.hstack([x, np.ones((len(x), 1))])
    norms, alpha, w = (x ** 2).sum(axis=1) + 0.5 / cost, np.zeros(len(x)), np.zeros(x.shape[1])
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            step = max(-alpha[i], (1 - y[i] * (w @ x[i]) - alpha[i] * 0.5 / cost) / norms[i])
            if step:
                alpha[i] += step
                w += step * y[i] * x[i]
    return w


def _profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts_in_parts(batches, "text", 1 << 20, ROWS):
        values = pa.array(profiles(batch.column("text")).astype(np.float32).ravel())
        at = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * WIDTH)
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.ListArray.from_arrays(at, values)],
                                         names=["lang", "profile"])


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> Model:
    """Fit all machines on about ``sample`` different texts of each language; rows without text or language don't count.

    Each machine is fitted in a task of its own.
    """
    rows = labelled.select(F.lower(text).alias("text"), F.col(lang).alias("lang")).where("text != '' and lang is not null")
    counts = {r.lang: r.texts for r in
              rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    family = {x: FAMILY_OF.get(x, x) for x in counts}
    pairs = [*combinations(sorted(set(family.values())), 2),
             *((a, b) for a, b in combinations(sorted(counts), 2) if family[a] == family[b])]
    if not pairs:
        return Model(sorted(counts), [])
    spark = labelled.sparkSession
    shares = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, sample / n))])
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.element_at(shares, F.col("lang")) * 1_000_003).distinct()
    sides = [(k, x, 1.0 if x == a or family[x] == a else -1.0)
             for k, (a, b) in enumerate(pairs) for x in counts if {x, family[x]} & {a, b}]
    known = drawn.mapInArrow(_profiled, "lang string, profile array<float>")
    examples = known.join(F.broadcast(spark.createDataFrame(sides, "machine int, lang string, side double")), "lang")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        w = fit_machine(np.stack(rows["profile"].to_numpy()).astype(float), rows["side"].to_numpy())
        return pd.DataFrame({"machine": rows["machine"].iloc[:1], "weights": [w.tolist()]})

    fitted = examples.groupBy("machine").applyInPandas(fit, "machine int, weights array<double>").collect()
    return Model(sorted(counts), [Machine(*pairs[r.machine], np.array(r.weights[:-1]), r.weights[-1]) for r in fitted])


def _choose(names: list[str], machines: list[Machine], values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The name that wins most of its duels in each row, and how surely it wins its closest one (0.5 to 1, or less)."""
    wins, margin = np.zeros((len(values), len(names))), np.full((len(values), len(names)), np.inf)
    for k, m in enumerate(machines):
        for name, value in ((m.first, values[:, k]), (m.second, -values[:, k])):
            if name in names:
                i = names.index(name)
                wins[:, i] += (value > 0) + 0.5 * (value == 0) + 1e-3 * np.tanh(value)
                margin[:, i] = np.minimum(margin[:, i], value)
    best = wins.argmax(axis=1)
    return best, 1 / (1 + np.exp(-2 * np.clip(margin[np.arange(len(best)), best], -20, 20)))


def identify(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add the language of every whole text to the rows of ``documents``.

    Returns ``row`` (a struct of all columns, whatever their names), ``lang``
    and ``score`` (0 to 1, how surely). Texts that are null or hold no letter,
    and all texts if nothing was learnt, get ``und`` and score 0.
    """
    languages, machines = model
    family = {x: FAMILY_OF.get(x, x) for x in languages}
    families = sorted(set(family.values()))
    weights = np.array([m.weights for m in machines]).reshape(-1, WIDTH).T
    offsets = np.array([m.offset for m in machines])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts_in_parts(batches, "text", 1 << 20, ROWS):
            values = profiles(batch.column("text")) @ weights + offsets
            chosen, sure = _choose(families, machines, values)
            names = np.full(len(chosen), UNKNOWN, dtype=object)
            for k, name in enumerate(families):
                own, here = [x for x in languages if family[x] == name], chosen == k
                best, surely = _choose(own, machines, values[here])
                names[here] = np.array(own, dtype=object)[best]
                sure[here] *= surely
            found = batch.column("letters").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(np.where(found, names, UNKNOWN), pa.string()),
                 pa.array(np.where(found, sure, 0.0))], names=["row", "lang", "score"])

    rows = documents.select(F.struct("*").alias("row"), F.lower(text).alias("text"),
                            F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if not languages:
        return rows.select("row", F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(step, f"row {rows.schema['row'].dataType.simpleString()}, lang string, score double")
