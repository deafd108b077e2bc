"""Properties of the feature builder: causality and independence of tickers."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import bar_rows, index_rows, info, landed, weekdays
from tickwise.operators import features as feat
from tickwise.plans.inputs import Tables
from tickwise.sources import market, snapshot
from tickwise.sources.landing import clean_prices


def _features(spark, rows, dates):
    index_landed = clean_prices(landed(spark, index_rows(dates)))
    series = market.index_series(index_landed)
    fundamentals = market.company_fundamentals(info(spark, []))
    bars = snapshot.current_bars(clean_prices(landed(spark, rows)))
    return {(r.ticker, r.trade_date): tuple(r)[2:] for r in
            feat.build_features(bars, series, index_landed, fundamentals).collect()}


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.floats(min_value=1.0, max_value=500.0, allow_nan=False), min_size=230, max_size=240),
       st.integers(min_value=1, max_value=20))
def test_later_bars_never_change_earlier_features(spark, closes, cut):
    dates = weekdays(dt.date(2024, 1, 1), len(closes))
    full = _features(spark, bar_rows("AAA", closes), dates)
    short = _features(spark, bar_rows("AAA", closes[:-cut]), dates)
    assert short and all(full[k] == v for k, v in short.items())


def test_tickers_are_independent(spark, sf001):
    t = Tables(spark, sf001)
    one = t.bars.select("ticker").distinct().orderBy("ticker").first().ticker
    alone = snapshot.current_bars(t.bar_landing.filter(F.col("symbol") == one))
    a = feat.build_features(alone, t.index_series, t.index_landing, t.fundamentals)
    b = t.features.filter(F.col("ticker") == one)
    assert a.count() > 0 and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
