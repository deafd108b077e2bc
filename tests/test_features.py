"""Feature builder: brute-force pandas comparison and hand-checked cases."""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import FETCHED, UTC, bar_rows, index_rows, info, landed, weekdays
from tickwise.operators import features as feat
from tickwise.operators import labels
from tickwise.plans.inputs import Tables
from tickwise.schemas import FEATURES
from tickwise.sources import market, snapshot
from tickwise.sources.landing import clean_prices


def python_fundamentals(info_pdf: pd.DataFrame) -> dict:
    """Brute force: the latest lookup per symbol, parsed with Python's json (which accepts NaN tokens)."""
    out = {}
    info_pdf = info_pdf.sort_values(["fetched_at", "snapshot_id"])
    for sym, g in info_pdf.groupby("symbol"):
        r = g.iloc[-1]
        body = None
        if r["http_status"] == 200 and isinstance(r["info_json"], str):
            try:
                body = json.loads(r["info_json"])
            except ValueError:
                body = None
        ok = isinstance(body, dict)

        def value(k):
            v = body.get(k) if ok else None
            if isinstance(v, bool) or not isinstance(v, (int, float)) or not math.isfinite(v):
                return None
            return float(v)

        eps, rps, g_ = value("trailingEps"), value("revenuePerShare"), value("revenueGrowth")
        out[sym] = (int(r["snapshot_id"]), ok, eps if eps not in (None, 0.0) else 1.0,
                    rps if rps not in (None, 0.0) else 1.0, g_ if g_ is not None else 0.0)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_company_fundamentals_matches_python_json(spark, request, which):
    folder = request.getfixturevalue(which)
    t = Tables(spark, folder)
    expect = python_fundamentals(t.info_landing.toPandas())
    got = {r.ticker: (r.snapshot_id, r.ok, r.trailing_eps, r.revenue_per_share, r.revenue_growth)
           for r in t.fundamentals.collect()}
    assert got == expect


def pandas_features(bars: pd.DataFrame, series: pd.DataFrame, fund: dict) -> pd.DataFrame:
    """Brute-force 19 features per ticker with pandas rolling windows."""
    out = []
    series = series.set_index("trade_date")
    for tk, g in bars.sort_values(["ticker", "trade_date"]).groupby("ticker"):
        g = g.reset_index(drop=True).copy()
        c, o, v = g["close"], g["open"], g["volume"].astype(float)
        prev = c.shift(1)
        g["ma_5"] = c.rolling(5).mean()
        g["ma_20"] = c.rolling(20).mean()
        ma200 = c.rolling(200).mean()
        g["daily_return"] = c / prev.where(prev != 0) - 1
        g["volatility_5"] = g["daily_return"].rolling(5).std()
        g["intraday_return"] = (c - o) / o.where(o != 0)
        g["day_range"] = (g["high"] - g["low"]) / g["low"].where(g["low"] != 0)
        g["gap"] = (o - prev) / prev.where(prev != 0)
        g["day_of_week"] = [d.weekday() for d in g["trade_date"]]
        v15 = v.rolling(15).mean()
        g["volume_ratio"] = v / v15.where(v15 != 0)
        g["sp500_return"] = [series["sp500_return"].get(d, np.nan) for d in g["trade_date"]]
        g["vix_close"] = [series["vix_close"].get(d, np.nan) for d in g["trade_date"]]
        move = (c - prev).fillna(0.0)
        gain = move.where(move > 0, 0.0).rolling(14).mean()
        loss = (-move).where(move < 0, 0.0).rolling(14).mean()
        g["rsi_14"] = 100 - 100 / (1 + gain / loss.where(loss != 0, 1e-9))
        g["distance_to_ma200"] = (c - ma200) / ma200.where(ma200 != 0)
        g["earnings_season"] = [int(d.month in (1, 4, 7, 10)) for d in g["trade_date"]]
        eps, rps, growth = fund.get(tk, (1.0, 1.0, 0.0))
        g["pe_ratio"] = c / eps
        g["ps_ratio"] = c / rps
        g["revenue_growth"] = growth
        out.append(g)
    df = pd.concat(out)
    df = df[["ticker", "trade_date", *FEATURES]].dropna()
    return df.reset_index(drop=True)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_build_features_matches_pandas(spark, request, which):
    folder = request.getfixturevalue(which)
    t = Tables(spark, folder)
    bars = t.bars.toPandas()
    series = t.index_series.toPandas()
    fund = {r.ticker: (r.trailing_eps, r.revenue_per_share, r.revenue_growth) for r in t.fundamentals.collect()}
    expect = pandas_features(bars, series, fund).sort_values(["ticker", "trade_date"]).reset_index(drop=True)
    got = t.features.toPandas().sort_values(["ticker", "trade_date"]).reset_index(drop=True)
    assert list(got.columns) == ["ticker", "trade_date", *FEATURES]
    assert len(got) == len(expect)
    assert (got["ticker"] == expect["ticker"]).all() and (got["trade_date"] == expect["trade_date"]).all()
    for c in FEATURES:
        np.testing.assert_allclose(got[c].astype(float), expect[c].astype(float), rtol=1e-9, atol=1e-9, err_msg=c)


def test_features_do_not_depend_on_input_order(spark, sf001):
    t = Tables(spark, sf001)
    shuffled = t.raw("bar_landing").repartition(7, F.rand(3))
    bars = snapshot.current_bars(clean_prices(shuffled))
    a = feat.build_features(bars, t.index_series, t.index_landing, t.fundamentals)
    assert a.exceptAll(t.features).isEmpty() and t.features.exceptAll(a).isEmpty()


def test_warmup_and_null_hole(spark):
    closes = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, None, 8.0, 9.0, 10.0, 11.0, 12.0, 13.0]
    bars = snapshot.current_bars(clean_prices(landed(spark, bar_rows("AAA", closes))))
    rm = {r.trade_date: r.ma_5 for r in feat.rolling_means(bars).collect()}
    vals = [rm[d] for d in sorted(rm)]
    assert vals[:4] == [None] * 4 and vals[4] == 3.0 and vals[5] == 4.0
    assert vals[6:11] == [None] * 5 and vals[11] == 10.0


def test_rsi_flat_and_rising(spark):
    flat = bar_rows("FLAT", [10.0] * 14)
    rising = bar_rows("UP", [float(i) for i in range(1, 15)], fetch_id=2)
    bars = snapshot.current_bars(clean_prices(landed(spark, flat + rising)))
    rsi = {(r.ticker, r.trade_date): r.rsi_14 for r in feat.rsi_14(bars).collect()}
    last = max(d for _, d in rsi)
    assert sum(v is None for (tk, _), v in rsi.items() if tk == "FLAT") == 13
    assert rsi[("FLAT", last)] == 0.0
    assert 99.99 < rsi[("UP", last)] < 100.0


def test_utc_date_east_of_utc(spark):
    ts = dt.datetime(2024, 3, 11, 0, 0, tzinfo=dt.timezone(dt.timedelta(hours=9)))
    rows = [(1, "TKY.T", FETCHED, ts, 1.0, 1.0, 1.0, 1.0, 10, 0.0, 0.0)]
    bars = snapshot.current_bars(clean_prices(landed(spark, rows))).collect()
    assert bars[0].trade_date == dt.date(2024, 3, 10)


def test_latest_fetch_wins_and_later_bar_same_day(spark):
    old = bar_rows("AAA", [1.0, 2.0, 3.0], fetch_id=1, fetched_at=dt.datetime(2030, 1, 1, tzinfo=UTC))
    new = bar_rows("AAA", [10.0, 20.0], fetch_id=2, fetched_at=dt.datetime(2030, 2, 1, tzinfo=UTC))
    same_day_later = [(2, "AAA", dt.datetime(2030, 2, 1, tzinfo=UTC), dt.datetime(2024, 1, 2, 9, tzinfo=UTC),
                       5.0, 5.0, 5.0, 25.0, 7, 0.0, 0.0)]
    nan_row = [(2, "AAA", dt.datetime(2030, 2, 1, tzinfo=UTC), dt.datetime(2024, 1, 4, 5, tzinfo=UTC),
                float("nan"), 1.0, 1.0, float("nan"), 7, 0.0, 0.0)]
    bars = snapshot.current_bars(clean_prices(landed(spark, old + new + new + same_day_later + nan_row)))
    got = {r.trade_date: (r.close, r.open) for r in bars.collect()}
    assert got == {dt.date(2024, 1, 1): (10.0, 10.0), dt.date(2024, 1, 2): (25.0, 5.0),
                   dt.date(2024, 1, 4): (None, None)}


def _feature_inputs(spark, rows, dates):
    index_landed = clean_prices(landed(spark, index_rows(dates)))
    series = market.index_series(index_landed)
    fundamentals = market.company_fundamentals(info(spark, []))
    bars = snapshot.current_bars(clean_prices(landed(spark, rows)))
    return bars, series, index_landed, fundamentals


def test_history_status_thresholds(spark):
    rows = []
    for i, n in enumerate([199, 204, 224, 225]):
        closes = [100.0 + (k % 7) for k in range(n)]
        rows += bar_rows(f"T{n}", closes, fetch_id=10 + i)
    dates = weekdays(dt.date(2024, 1, 1), 225)
    bars, series, index_landed, fundamentals = _feature_inputs(spark, rows, dates)
    rows = feat.feature_rows(bars, series, index_landed, fundamentals)
    status = labels.history_status(labels.status_rows(rows))
    got = {r.ticker: (r.feature_rows, r.status) for r in status.collect()}
    assert got == {"T199": (0, "no_features"), "T204": (5, "no_labels"), "T224": (25, "no_train_rows"),
                   "T225": (26, "ok")}


def test_targets_step_over_dropped_rows(spark):
    n = 210
    closes = [100.0] * (n - 3) + [100.0, 110.0, 121.0]
    dates = weekdays(dt.date(2024, 1, 1), n + 10)
    rows = bar_rows("AAA", closes, dates=dates[:n])
    index_dates = [d for d in dates if d != dates[n - 2]]
    bars, series, index_landed, fundamentals = _feature_inputs(spark, rows, index_dates)
    features = feat.build_features(bars, series, index_landed, fundamentals)
    feats = {r.trade_date for r in features.collect()}
    assert dates[n - 2] not in feats
    lab = labels.forward_targets(features.filter(F.col("trade_date") >= F.lit(dates[n - 3])))
    full = feat.build_features(bars, series, index_landed, fundamentals)
    tgt = {r.trade_date: r.target_1d for r in labels.forward_targets(full).collect()}
    assert lab is not None
    closes_by_date = {r.trade_date: r.close for r in full.collect()}
    kept = sorted(closes_by_date)
    i = kept.index(dates[n - 3])
    assert kept[i + 1] == dates[n - 1]
    assert abs(closes_by_date[kept[i + 1]] / closes_by_date[kept[i]] - 1 - 0.21) < 1e-12
    assert dates[n - 3] not in tgt or abs(tgt[dates[n - 3]] - 0.21) < 1e-12


def test_valuation_defaults(spark):
    rows = bar_rows("NULLEPS", [100.0]) + bar_rows("ZEROEPS", [100.0], fetch_id=2) + \
        bar_rows("NEGEPS", [100.0], fetch_id=3) + bar_rows("NOSNAP", [100.0], fetch_id=4)
    bars = snapshot.current_bars(clean_prices(landed(spark, rows)))
    # Company-information bodies below are made up for the test.
    infos = info(spark, [
        (1, "NULLEPS", FETCHED, 200, '{"trailingEps": null, "revenueGrowth": 0.5}'),
        (2, "ZEROEPS", FETCHED, 200, '{"trailingEps": 0, "revenuePerShare": NaN}'),
        (3, "NEGEPS", FETCHED, 200, '{"trailingEps": -2, "revenuePerShare": "12"}'),
    ])
    v = {r.ticker: (r.pe_ratio, r.ps_ratio, r.revenue_growth)
         for r in feat.valuation_features(bars, market.company_fundamentals(infos)).collect()}
    assert v == {"NULLEPS": (100.0, 100.0, 0.5), "ZEROEPS": (100.0, 100.0, 0.0), "NEGEPS": (-50.0, 100.0, 0.0),
                 "NOSNAP": (100.0, 100.0, 0.0)}


def test_failed_lookup_is_missing(spark):
    # Response bodies below are made up for the test.
    infos = info(spark, [
        (1, "A", FETCHED, 500, '{"trailingEps": 3}'),
        (2, "B", FETCHED, 200, '{"trailingEps": 3'),
        (3, "C", FETCHED, 200, None),
        (4, "D", FETCHED, 200, '[{"trailingEps": 3}]'),
        (5, "E", FETCHED, 200, '{"TrailingEps": 3, "x": Infinity, "revenueGrowth": -Infinity}'),
        (6, "F", FETCHED, 200, '{"trailingEps": 3}'),
        (7, "F", FETCHED + dt.timedelta(days=1), 404, None),
    ])
    got = {r.ticker: (r.ok, r.trailing_eps, r.revenue_growth) for r in market.company_fundamentals(infos).collect()}
    assert got == {"A": (False, 1.0, 0.0), "B": (False, 1.0, 0.0), "C": (False, 1.0, 0.0),
                   "D": (False, 1.0, 0.0), "E": (True, 1.0, 0.0), "F": (False, 1.0, 0.0)}


def test_market_defaults_and_strict(spark):
    rows = bar_rows("AAA", [1.0, 2.0])
    bars = snapshot.current_bars(clean_prices(landed(spark, rows)))
    empty = clean_prices(landed(spark, []))
    series = market.index_series(empty)
    got = feat.market_context(bars, series, empty).collect()
    assert {(r.sp500_return, r.vix_close) for r in got} == {(0.0, 15.0)}
    with pytest.raises(Exception):
        feat.market_context(bars, series, empty, strict=True).collect()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_one_pass_status_and_roles_equal_definitions(spark, request, which):
    folder = request.getfixturevalue(which)
    t = Tables(spark, folder)
    bars = {r.ticker: r["count"] for r in t.bars.groupBy("ticker").count().collect()}
    feats = {r.ticker: r["count"] for r in t.features.groupBy("ticker").count().collect()}
    labs = {r.ticker: r["count"] for r in t.labelled.groupBy("ticker").count().collect()}
    got = {r.ticker: (r.bars, r.feature_rows, r.labelled_rows, r.train_rows)
           for r in labels.history_status(labels.status_rows(t.feature_rows)).collect()}
    assert got == {k: (v, feats.get(k, 0), labs.get(k, 0), max(labs.get(k, 0) - 20, 0)) for k, v in bars.items()}
    roles = labels.split_roles(t.features)
    hold = labels.holdout_split(t.labelled).filter("holdout").select("ticker", "trade_date")
    assert roles.filter("holdout").select("ticker", "trade_date").exceptAll(hold).isEmpty()
    assert hold.exceptAll(roles.filter("holdout").select("ticker", "trade_date")).isEmpty()
    latest = roles.filter("latest").select("ticker", "trade_date")
    assert latest.exceptAll(t.latest_features.select("ticker", "trade_date")).isEmpty()


def test_only_whole_json_objects_count_as_lookups(spark):
    from datetime import datetime

    from tickwise.sources.market import company_fundamentals

    # Made-up response bodies.
    bodies = {"GOOD": '{"trailingEps": 3, "x": NaN}', "QUOT": "{'trailingEps': 3}", "TAIL": '{"trailingEps": 3} more',
              "TWOS": '{"trailingEps": 3}, {}', "LIST": "[3]", "CUTS": '{"trailingEps": 3'}
    rows = [(i, t, datetime(2026, 1, 1), 200, b) for i, (t, b) in enumerate(bodies.items())]
    df = spark.createDataFrame(rows, "snapshot_id long, symbol string, fetched_at timestamp, http_status int, info_json string")
    assert {r.ticker for r in company_fundamentals(df).where("ok").collect()} == {"GOOD"}


def test_roles_sort_each_ticker_once(spark, sf001):
    features = Tables(spark, sf001).features.localCheckpoint()
    plan = labels.split_roles(features)._jdf.queryExecution().executedPlan().toString()
    assert plan.count(" Sort [") == 1
