"""Contributions add up to forecasts; drift from summaries equals drift from all values."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tickwise.operators.explain import explain_forecasts
from tickwise.plans import features, models
from tickwise.schemas import FEATURES, FOREST_MODELS


def test_credits_follow_the_way_through_the_tree(spark):
    gap = FEATURES.index("gap")
    node = lambda f, t, l, r, a, b: (f, t, l, r, a, b)
    leaf = lambda a, b: (-1, None, -1, -1, a, b)
    trees = [[node(gap, 0.5, 1, 2, .01, .1), leaf(.03, None), leaf(9., 9.)], [leaf(.05, .2)]]
    table = spark.createDataFrame([(1, i, "A", None, 1, t) for i, t in enumerate(trees)], FOREST_MODELS)
    row = spark.createDataFrame([("A", *[0.25] * len(FEATURES))], ["ticker", *FEATURES])
    out = {r.feature: r for r in explain_forecasts(row, table).collect()}
    assert list(map(len, (out, FEATURES))) == [19, 19] and math.isclose(out["gap"].contribution_1d, .01)
    assert math.isclose(out["close"].base_1d, .03) and out["close"].contribution_1d == 0 and out["gap"].feature_value == .25
    assert all(r.base_5d is None and r.contribution_5d is None for r in out.values())


def test_contributions_add_up_to_forecasts(spark, odd):
    sums = defaultdict(float)
    for r in models.explain_forecasts(spark, odd).collect():
        sums[r.ticker] += r.contribution_1d if r.contribution_1d is not None else math.nan
        if r.feature == "close":
            sums[r.ticker] += r.base_1d if r.base_1d is not None else math.nan
    true = {r.ticker: r.pred_return_1d for r in models.forecast_from_models(spark, odd).collect()}
    assert set(sums) == set(true) and sums
    assert all(v is None or math.isclose(sums[k], v, abs_tol=1e-12) for k, v in true.items())


def test_drift_equals_that_of_all_values(spark, sf001):
    rows = features.build_features(spark, sf001, persist=False).withColumn("month", F.trunc("trade_date", "month")).toPandas()
    out = {(r.feature, r.month): r for r in features.feature_drift(spark, sf001).collect()}
    months = sorted(rows.month.unique())
    number = lambda m: 12 * m.year + m.month
    seen = 0
    for month in months:
        own, base = rows[rows.month == month], rows[[0 < number(month) - number(m) <= 12 for m in rows.month]]
        for f in ("close", "rsi_14", "day_of_week", "vix_close"):
            if base.empty:
                assert (f, month) not in out
                continue
            r, a, b = out[f, month], np.sort(own[f].astype(float)), np.sort(base[f].astype(float))
            x = np.concatenate([a, b])
            true = np.abs(np.searchsorted(a, x, "right") / len(a) - np.searchsorted(b, x, "right") / len(b)).max()
            assert (r.row_count, r.base_count) == (len(a), len(b)) and abs(r.drift - true) <= .02
            for n, v, m in ((len(a), a, r.median), (len(b), b, r.base_median)):
                low, high = np.searchsorted(v, m, "left") + 1, np.searchsorted(v, m, "right")
                assert low - 1 - .01 * n <= n / 2 <= high + 1 + .01 * n
            seen += 1
    assert seen > 50
