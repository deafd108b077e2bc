"""Small made-up landed tables for hand-checked cases (all values invented for the tests)."""

from __future__ import annotations

import datetime as dt

from tickwise.schemas import BAR_LANDING, INFO_LANDING

UTC = dt.timezone.utc
FETCHED = dt.datetime(2030, 1, 1, tzinfo=UTC)


def weekdays(start: dt.date, n: int) -> list[dt.date]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def bar_rows(ticker: str, closes, start=dt.date(2024, 1, 1), fetch_id: int = 1, fetched_at=FETCHED,
             opens=None, volume: int = 1000, dates=None):
    dates = dates or weekdays(start, len(closes))
    rows = []
    for i, (d, c) in enumerate(zip(dates, closes)):
        o = opens[i] if opens is not None else c
        hi = None if c is None else max(c, o) + 1
        lo = None if c is None else min(c, o) - 0.5
        ts = dt.datetime(d.year, d.month, d.day, 5, tzinfo=UTC)
        rows.append((fetch_id, ticker, fetched_at, ts, o, hi, lo, c, volume + i, 0.0, 0.0))
    return rows


def landed(spark, rows):
    return spark.createDataFrame(rows, BAR_LANDING)


def index_rows(dates, sp_start: float = 100.0, vix: float = 20.0, fetch_id: int = 900):
    rows = []
    for i, d in enumerate(dates):
        ts = dt.datetime(d.year, d.month, d.day, 5, tzinfo=UTC)
        rows.append((fetch_id, "SP500", FETCHED, ts, None, None, None, sp_start + i, 0, 0.0, 0.0))
        rows.append((fetch_id + 1, "VIX", FETCHED, ts, None, None, None, vix, 0, 0.0, 0.0))
    return rows


def info(spark, rows):
    return spark.createDataFrame(rows, INFO_LANDING)
