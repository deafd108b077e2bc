"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule names a host and the beginning of a path. It fits that host and its
subdomains. Written as the reversed host, ``/`` and the path, a rule is a
prefix, and the keys that begin with a prefix form one interval in sorted
order. Each URL has such a key for every host suffix at which rules exist.

Keys and rules are split into ranges of sorted keys; a rule goes to every
range that its interval touches. Each task then walks through its ranges in
order with a stack of the rules open at that point. Intervals of prefixes
either nest or lie apart, so the top of the stack is the longest rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys sampled for each range to choose the points where ranges end.
SAMPLES = 60
LAST = "\U0010ffff"
FOUND = pa.schema({"url": pa.string(), "length": pa.int32(), "host_length": pa.int32(), "verdict": pa.string(),
                   "rule": pa.string()})
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _key(host: Column, path: Column, labels: Column) -> Column:
    """The last ``labels`` labels of a host in reversed order, ``/`` (no host holds one) and the path."""
    return F.concat(F.array_join(F.slice(F.reverse(F.split(host, r"\.")), 1, labels), "."), F.lit("/"), path)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each URL key the innermost rule open at it. Rows come sorted by range, key and rule."""
    open_rules: list[tuple[str, tuple]] = []
    at = None
    for batch in batches:
        found = []
        for part, key, url, *rule in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if part != at:
                at, open_rules = part, []
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if url is None:
                open_rules.append((key, rule))
            elif open_rules:
                found.append((url, *open_rules[-1][1]))
        columns = list(zip(*found, strict=True)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, FOUND.types, strict=True)], schema=FOUND)


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Judge the URL of every page by the longest rule that fits it.

    ``rules`` has ``host``, ``path`` (``/...`` or empty) and ``verdict``. Rules
    of equal length: the longer host wins, then the verdict that sorts last
    (``block`` over ``allow``). Without a fitting rule the verdict is ``default``.

    Returns ``page`` (a struct of all columns of ``pages``, whatever their
    names), ``host``, ``path``, ``rule`` (as host and path, or null) and
    ``verdict``, one row for each row of ``pages``. Null URLs and those without
    ``://`` have an empty host and path, which no rule with a path fits.
    """
    spark = pages.sparkSession
    rule_host = F.translate("host", ascii_uppercase, ascii_lowercase)
    rules = rules.select(rule_host.alias("host"), "path", "verdict").distinct()
    labels = F.size(F.split("host", r"\."))
    depths = sorted(r[0] for r in rules.select(labels).distinct().collect())  # a host has at most 127 labels
    urls = pages.select(F.col(url).alias("url")).where("url is not null").distinct()
    label_count = F.size(F.split(host(F.col("url")), r"\."))
    keys = (urls.select("url", F.explode(F.array(*map(F.lit, depths)).cast("array<int>")).alias("labels"))
            .where(F.col("labels") <= label_count)
            # The hash keeps equal keys of many URLs apart, so that they can go to several ranges.
            .select("url", F.concat(_key(host(F.col("url")), path(F.col("url")), F.col("labels")),
                                    F.lit("\x01"), F.hex(F.xxhash64("url"))).alias("key")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, parts * SAMPLES / max(1, keys.count()))
    sample = np.array(sorted(r.key for r in keys.sample(share, seed=1).select("key").collect()), dtype=object)
    ends = sample[np.linspace(0, len(sample), parts, endpoint=False)[1:].astype(int)] if len(sample) else sample

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, key.to_numpy(dtype=object), side="right").astype("int32"))

    text = F.concat("host", "path")
    prefix = _key(F.col("host"), F.col("path"), labels)
    bounded = rules.select(prefix.alias("key"), F.length(text).alias("length"), F.length("host").alias("host_length"),
                           "verdict", text.alias("rule"), range_of(prefix).alias("first"),
                           range_of(F.concat(prefix, F.lit(LAST))).alias("last"))
    spread = bounded.select(F.explode(F.sequence("first", "last")).alias("part"), "key", F.lit(None).cast("string")
                            .alias("url"), "length", "host_length", "verdict", "rule")
    null = F.lit(None)
    asked = keys.select(range_of("key").alias("part"), "key", "url", null.cast("int").alias("length"),
                        null.cast("int").alias("host_length"), null.cast("string").alias("verdict"),
                        null.cast("string").alias("rule"))
    found = (asked.union(spread).repartition(parts, "part")
             .sortWithinPartitions("part", "key", F.col("url").asc_nulls_first(), "verdict")
             .mapInArrow(_sweep, "url string, length int, host_length int, verdict string, rule string"))
    longest = found.groupBy("url").agg(F.max(F.struct("length", "host_length", "verdict", "rule")).alias("best"))
    listed = pages.select(F.struct("*").alias("page"), F.col(url).alias("page_url"))
    return (listed.join(longest, F.col("page_url") == F.col("url"), "left")
            .select("page", host(F.col("page_url")).alias("host"), path(F.col("page_url")).alias("path"),
                    F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
