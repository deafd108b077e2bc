"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["bar_landing", "index_landing", "info_landing", "run_universes", "forecast_log", "audit_log",
          "forest_models"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(v, places: int = 12):
    if hasattr(v, "asDict"):
        return normalise(v.asDict(), places)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x, places) for x in v)
    if isinstance(v, dict):
        return tuple((k, normalise(x, places)) for k, x in sorted(v.items()))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    import pyspark.sql.functions as F

    out = df
    for f in df.schema.fields:
        if f.dataType.typeName() == "timestamp":
            out = out.withColumn(f.name, F.unix_micros(F.col(f.name)))
    rows = [tuple(r) for r in out.collect()]
    return df.columns, rows


def _key(row):
    return tuple((x is None, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, folder: str, sql: str, places: int = 12):
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s = sorted((tuple(normalise(v, places) for v in r) for r in s_rows), key=_key)
    d = sorted((tuple(normalise(_ts_text(v), places) for v in r) for r in d_rows), key=_key)
    assert len(s) == len(d), f"row counts differ: spark {len(s)} vs duckdb {len(d)}"
    diffs = [(a, b) for a, b in zip(s, d) if not _close(a, b)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[0]}"


def _ts_text(v):
    """DuckDB instants as microseconds since the epoch, as Spark's side is given."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return v
