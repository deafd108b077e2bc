"""Inference and backfill agree; forecasts follow their definitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickwise.plans import backfill, models


def test_backfill_last_day_equals_inference(spark, sf001):
    cols = ["ticker", "prediction_date", "current_price", "pred_1d", "pred_5d"]
    a = backfill.forecast_backfill(spark, sf001, "2026-12-28", "2026-12-31").filter(
        F.col("as_of") == "2026-12-31").select(*cols)
    b = models.infer_forecasts(spark, sf001, as_of="2026-12-31").select(*cols)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_forecast_prices_follow_returns(spark, sf001):
    for r in models.forecast_from_models(spark, sf001).collect():
        assert abs(r.pred_1d - r.current_price * (1 + r.pred_return_1d)) < 1e-9
        assert r.target_date_1d > r.prediction_date and r.target_date_5d.weekday() < 5


def test_infer_labels(spark, sf001):
    for r in models.infer_forecasts(spark, sf001).collect():
        assert r.trend_1d == ("up" if r.pred_1d > r.current_price else "down")
        assert r.label_1d.endswith(")") and "(" in r.label_1d


def test_holdout_mae_and_digest_match_pandas(spark, odd):
    hold = models.score_holdout(spark, odd).toPandas()
    latest = {r.ticker: r.close for r in models.latest_features_for(spark, odd).collect()}
    hold["e1"] = (hold.target_1d - hold.pred_return_1d).abs()
    hold["e5"] = (hold.target_5d - hold.pred_return_5d).abs()
    expect = hold.groupby("ticker")[["e1", "e5"]].mean()
    got = {r.ticker: r for r in models.holdout_mae(spark, odd).collect()}
    assert set(got) == set(expect.index)
    for tk, row in expect.iterrows():
        g = got[tk]
        assert abs(g.mae_1d - row.e1) < 1e-12 and abs(g.mae_5d - row.e5) < 1e-12
        assert abs(g.mae_1d_usd - row.e1 * latest[tk]) < 1e-9 and g.current_price == latest[tk]
    dig = {(r.ticker, r.horizon): r for r in models.forecast_digest(spark, odd).collect()}
    assert {tk for tk, _ in dig} == set(expect.index)
    for tk, row in expect.iterrows():
        assert dig[(tk, "1d")].mae_pct == round(row.e1 * 100, 2)
        assert dig[(tk, "5d")].current_price == round(latest[tk], 2)


def test_backfill_day_equals_inference_on_data_landed_by_then(spark, odd):
    """By definition, for one day: inference over what had landed before the next midnight."""
    import datetime as dt

    from tickwise.functions.columns import instant
    from tickwise.operators import features as feat
    from tickwise.operators import forest
    from tickwise.plans.inputs import Tables
    from tickwise.sources import market, snapshot

    t = Tables(spark, odd)
    day = dt.date(2026, 12, 30)
    cut = instant(day + dt.timedelta(days=1))
    bars = snapshot.current_bars(t.bar_landing.filter(F.col("fetched_at") < cut))
    index_landed = t.index_landing.filter(F.col("fetched_at") < cut)
    fundamentals = market.company_fundamentals(t.info_landing.filter(F.col("fetched_at") < cut))
    trees = forest.latest_models(t.forest_models.filter(F.col("trained_at") < cut))
    rows = models.inference_inputs(t, day, 24, bars, index_landed, fundamentals)
    latest = feat.latest_features(rows.join(trees.select("ticker").distinct(), "ticker", "left_semi"))
    expect = models._forecast(latest, forest.forest_arrays(trees)).select(
        "ticker", "model_id", "prediction_date", "current_price", "pred_1d", "pred_5d")
    got = backfill.forecast_backfill(spark, odd, "2026-12-28", "2026-12-31").filter(
        F.col("as_of") == F.lit(day)).drop("as_of")
    assert got.exceptAll(expect).isEmpty() and expect.exceptAll(got).isEmpty()
