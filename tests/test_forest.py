"""Forest fitting laws and scoring against a NumPy walk of the same trees."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickwise.operators import forest
from tickwise.plans.inputs import Tables
from tickwise.schemas import FEATURES


def training_frame(spark, n=120, tickers=("AAA", "BBB"), seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for tk in tickers:
        X = rng.normal(size=(n, len(FEATURES)))
        y1 = np.where(X[:, 3] > 0.25, 0.02, -0.01)
        y5 = X[:, 7] * 0.01
        for i in range(n):
            rows.append((tk, dt.date(2024, 1, 1) + dt.timedelta(days=i), *map(float, X[i]), float(y1[i]),
                         float(y5[i])))
    cols = ["ticker", "trade_date", *FEATURES, "target_1d", "target_5d"]
    return spark.createDataFrame(pd.DataFrame(rows, columns=cols))


def depth(nodes) -> int:
    d = {0: 0}
    for i, n in enumerate(nodes):
        if n["feature"] >= 0:
            assert n["left"] > i and n["right"] > i
            d[n["left"]] = d[i] + 1
            d[n["right"]] = d[i] + 1
    return max(d[i] for i, n in enumerate(nodes) if n["feature"] < 0)


def test_fit_laws_and_determinism(spark):
    train = training_frame(spark)
    a = forest.fit_forests(train, trees=6, max_depth=4, min_leaf=3, seed=42, trees_per_task=4)
    b = forest.fit_forests(train.repartition(5, F.rand(9)), trees=6, max_depth=4, min_leaf=3, seed=42,
                           trees_per_task=3)
    ra = sorted((r.ticker, r.tree_id, str(r.nodes)) for r in a.collect())
    rb = sorted((r.ticker, r.tree_id, str(r.nodes)) for r in b.collect())
    assert ra == rb and len(ra) == 12
    pdf = train.toPandas()
    for r in a.collect():
        nodes = [n.asDict() for n in r.nodes]
        assert depth(nodes) <= 4
        g = pdf[pdf.ticker == r.ticker]
        for n in nodes:
            if n["feature"] < 0:
                assert n["threshold"] is None and n["left"] == -1 and n["right"] == -1
                assert g.target_1d.min() - 1e-12 <= n["value_1d"] <= g.target_1d.max() + 1e-12
                assert g.target_5d.min() - 1e-12 <= n["value_5d"] <= g.target_5d.max() + 1e-12
            else:
                col = g[FEATURES[n["feature"]]]
                assert col.min() <= n["threshold"] <= col.max()


def test_planted_signal_is_predicted_on_held_out_rows(spark):
    train = training_frame(spark, n=200, tickers=("AAA",), seed=1)
    held_out = training_frame(spark, n=100, tickers=("AAA",), seed=2)
    fitted = forest.fit_forests(train, trees=20, max_depth=8, min_leaf=3, seed=42)
    scored = forest.score_by_ticker(held_out, fitted).toPandas()
    err = (scored.pred_return_1d - scored.target_1d).abs().mean()
    baseline = (scored.target_1d - scored.target_1d.mean()).abs().mean()
    assert err < 0.2 * baseline


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_per_ticker_scoring_equals_jvm_scoring(spark, request, which):
    """Tickers with rows but no trees (and trees but no rows) are dropped by both scorers."""
    t = Tables(spark, request.getfixturevalue(which))
    trees = forest.latest_models(t.forest_models)
    cols = ["ticker", "trade_date", "pred_return_1d", "pred_return_5d"]
    a = forest.score_rows(t.features, forest.forest_arrays(trees)).select(*cols)
    b = forest.score_by_ticker(t.features, trees).select(*cols)
    assert a.count() == b.count()
    diff = a.join(b, ["ticker", "trade_date"]).select(
        F.max(F.abs(a.pred_return_1d - b.pred_return_1d)).alias("d")).first().d
    assert diff is None or diff < 1e-12


def test_malformed_forest_leaves_only_its_ticker_without_forecast(spark, sf001):
    from tickwise.plans import models as model_plans

    t = Tables(spark, sf001)
    trees = forest.latest_models(t.forest_models)
    tickers = sorted(r.ticker for r in trees.select("ticker").distinct().collect())
    broken = tickers[0]
    # A corrupted tree made up for the test: the root's left link points past the end of the array.
    bad = trees.withColumn("nodes", F.when(
        F.col("ticker") == broken,
        F.transform("nodes", lambda n, i: F.when(i == 0, n.withField("left", F.lit(99))).otherwise(n)),
    ).otherwise(F.col("nodes")))
    got = {r.ticker: r.pred_1d for r in model_plans._forecast(t.latest_features, forest.forest_arrays(bad)).collect()}
    ok = {r.ticker: r.pred_1d for r in model_plans._forecast(t.latest_features, forest.forest_arrays(trees)).collect()}
    assert ok[broken] is not None and got == ok | {broken: None}


def test_deep_trees_are_scored_to_their_leaves(spark):
    """A chain of 100 splits: inputs above every threshold end in the last leaf."""
    depth, nodes = 100, []
    for k in range(depth):
        nodes += [(0, float(k), 2 * k + 1, 2 * k + 2, 0.0, 0.0), (-1, None, -1, -1, float(k), float(-k))]
    nodes.append((-1, None, -1, -1, 500.0, -500.0))
    kind = "array<struct<feature:int,threshold:double,left:int,right:int,value_1d:double,value_5d:double>>"
    trees = spark.createDataFrame([("DEEP", 1, 0, nodes)], f"ticker string, model_id long, tree_id int, nodes {kind}")
    rows = spark.createDataFrame([("DEEP", *[x] * len(FEATURES)) for x in (1000.0, 70.5)],
                                 "ticker string, " + ", ".join(f"{c} double" for c in FEATURES))
    out = forest.score_rows(rows, forest.forest_arrays(trees)).collect()
    assert sorted(r.pred_return_1d for r in out) == [71.0, 500.0]
