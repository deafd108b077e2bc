"""Ingest writes: only the run's tickers with landed rows are replaced."""

from __future__ import annotations

import datetime as dt
import os

from tests.builders import UTC, bar_rows, landed
from tickwise.sources import snapshot
from tickwise.schemas import RUN_UNIVERSES


def test_parse_universe_rules(spark, tmp_path):
    # Ticker settings below are made up for the test.
    runs = [(1, "d", "fetch", dt.datetime(2026, 10, 1, tzinfo=UTC), " ABCD , abcd,,ABCD, XY.L ,"),
            (2, "d", "train", dt.datetime(2026, 10, 1, tzinfo=UTC), None),
            (3, "d", "train", dt.datetime(2026, 10, 1, tzinfo=UTC), "  ,  "),
            (4, "d", "train", dt.datetime(2026, 10, 1, tzinfo=UTC), "")]
    from tickwise.sources.universe import parse_universe

    got = sorted((r.run_id, r.list_pos, r.ticker, r.job)
                 for r in parse_universe(spark.createDataFrame(runs, RUN_UNIVERSES)).collect())
    assert got == [(1, 1, "ABCD", "fetch"), (1, 2, "abcd", "fetch"), (1, 3, "XY.L", "fetch"), (2, 1, "KZM", "train")]


def test_universe_trims_unicode_space(spark):
    from tickwise.sources.universe import parse_universe

    # A ticker setting made up for the test, with no-break and ideographic spaces around entries.
    runs = [(1, "d", "fetch", dt.datetime(2026, 10, 1, tzinfo=UTC), " ABCD　,XY")]
    got = [r.ticker for r in parse_universe(spark.createDataFrame(runs, RUN_UNIVERSES)).orderBy("list_pos").collect()]
    assert got == ["ABCD", "XY"]


def test_more_tickers_are_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(snapshot, "AT_ONCE", 2)
    rows = [r for k in range(30) for r in bar_rows(f"T{k}", [10.0 + k, 11.0 + k], fetch_id=k, start=dt.date(2026, 9, 1))]
    bars = snapshot.current_bars(landed(spark, rows))
    assert bars.rdd.getNumPartitions() == 15 and sorted(r.close for r in bars.collect()) == sorted(
        10.0 + k + day for k in range(30) for day in range(2))
