"""Brute-force (pandas / Python) checks of report queries without reference SQL."""

from __future__ import annotations

import pandas as pd
import pytest

from tickwise.plans import audit, models
from tickwise.plans.inputs import Tables


def tree_depth(nodes) -> int:
    depth = {0: 0}
    for i, n in enumerate(nodes):
        if n["feature"] >= 0:
            depth[n["left"]] = depth[i] + 1
            depth[n["right"]] = depth[i] + 1
    return max(depth.values())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_model_inventory(spark, request, which):
    folder = request.getfixturevalue(which)
    fm = Tables(spark, folder).forest_models.toPandas()
    got = {r.ticker: r for r in models.model_inventory(spark, folder).collect()}
    assert set(got) == set(fm.ticker)
    for tk, g in fm.groupby("ticker"):
        per_model = g.groupby("model_id").trained_at.max().reset_index()
        best = per_model.sort_values(["trained_at", "model_id"]).iloc[-1]
        trees = g[g.model_id == best.model_id].drop_duplicates(["model_id", "tree_id"])
        nodes = [list(n) for n in trees.nodes]
        r = got[tk]
        assert r.models == g.model_id.nunique() and r.latest_model_id == best.model_id
        assert r.trees == len(trees) and r.nodes == sum(len(n) for n in nodes)
        assert r.leaves == sum(1 for t in nodes for n in t if n["feature"] == -1)
        assert r.max_depth == max(tree_depth(t) for t in nodes)
        assert r.features_used == sorted({n["feature"] for t in nodes for n in t if n["feature"] >= 0})


def test_run_counts(spark, odd):
    t = Tables(spark, odd)
    log = t.forecast_log.toPandas()
    r = audit.run_counts(spark, odd).collect()[0]
    assert r.log_rows == len(log) and r.logged_tickers == log.ticker.nunique()
    assert r.audited_ids == t.audit_log.select("eval_id").distinct().count()
    assert r.new_rows == audit.audit_forecasts(spark, odd).count()
    assert r.models == models.latest_models(spark, odd).select("ticker").distinct().count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_audit_digest_ranks_and_rounds(spark, request, which):
    folder = request.getfixturevalue(which)
    new = audit.audit_forecasts(spark, folder).toPandas()
    dig = audit.audit_digest(spark, folder).toPandas()
    assert len(dig) == len(new)
    for h, g in new.groupby("horizon"):
        g = g.sort_values(["prediction_date", "ticker"]).reset_index(drop=True)
        d = dig[dig.horizon == h].sort_values("line_no").reset_index(drop=True)
        assert list(d.line_no) == list(range(1, len(g) + 1))
        assert list(d.ticker) == list(g.ticker)
        win = g.direction_correct.mean() * 100
        assert (d.win_rate - win).abs().max() <= 0.05 + 1e-9
        assert list(d.hit) == [x == 1 for x in g.direction_correct]
        assert ((d.actual_price - g.actual_price).abs() <= 0.005 + 1e-9).all()


def test_audit_digest_ranks_across_many_dates(spark):
    """Two-level ranking gives 1..n in (date, ticker) order; rows below are made up for the test."""
    import datetime as dt

    from tickwise.operators.audit import ranked_within

    rows = [("1d", dt.date(2024, 1, 1 + (i % 5)), f"T{(i * 7) % 13:02d}{i}") for i in range(40)]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["horizon", "prediction_date", "ticker"]))
    got = ranked_within(df, "horizon", "prediction_date", "ticker", "line_no").toPandas()
    expect = sorted(rows, key=lambda r: (r[1], r[2]))
    got = got.sort_values("line_no")
    assert list(got.line_no) == list(range(1, 41))
    assert list(got.ticker) == [r[2] for r in expect]


def _first_audits_pandas(log: pd.DataFrame) -> pd.DataFrame:
    log = log.copy()
    log["_p_null"] = log.predicted_price.isna()
    log["_a_null"] = log.actual_price.isna()
    log = log.sort_values(["eval_id", "audited_at", "_p_null", "predicted_price", "_a_null", "actual_price"],
                          na_position="last")
    return log.groupby("eval_id", as_index=False).head(1)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_accuracy_drift(spark, request, which):
    folder = request.getfixturevalue(which)
    first = _first_audits_pandas(Tables(spark, folder).audit_log.toPandas())
    got = {(r.ticker, r.horizon): r for r in audit.accuracy_drift(spark, folder).collect()}
    assert set(got) == set(map(tuple, first[["ticker", "horizon"]].drop_duplicates().to_numpy()))
    for (tk, h), g in first.groupby(["ticker", "horizon"]):
        recent = g.sort_values(["target_date", "eval_id"], ascending=False).head(20)
        r = got[(tk, h)]
        assert r.evaluated == len(g) and r.recent_evaluated == len(recent)
        for a, b in ((r.avg_mae_pct, g.mae_pct.mean()), (r.recent_avg_mae_pct, recent.mae_pct.mean()),
                     (r.recent_win_rate, recent.direction_correct.mean() * 100)):
            assert (a is None and pd.isna(b)) or abs(a - b) < 1e-9


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_accuracy_by_run(spark, request, which):
    folder = request.getfixturevalue(which)
    first = _first_audits_pandas(Tables(spark, folder).audit_log.toPandas())
    runs = audit.first_forecasts(spark, folder).select("eval_id", "run_id").toPandas()
    merged = first.merge(runs, on="eval_id")
    got = {(r.run_id, r.horizon): r for r in audit.accuracy_by_run(spark, folder).collect()}
    assert set(got) == set(map(tuple, merged[["run_id", "horizon"]].drop_duplicates().to_numpy()))
    for (run, h), g in merged.groupby(["run_id", "horizon"]):
        r = got[(run, h)]
        assert r.evaluated == len(g) and r.last_target_date == g.target_date.max()
        expect = g.mae_pct.mean()
        assert (r.avg_mae_pct is None and pd.isna(expect)) or abs(r.avg_mae_pct - expect) < 1e-9


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feature_coverage(spark, request, which):
    from tickwise.operators import features as feat

    folder = request.getfixturevalue(which)
    t = Tables(spark, folder)
    bars = t.bars.groupBy("ticker").count().toPandas().set_index("ticker")["count"]
    feats = t.features.toPandas()
    ctx = feat.market_context(t.bars, t.index_series, t.index_landing).toPandas()
    no_market = ctx[ctx.sp500_return.isna() | ctx.vix_close.isna()].groupby("ticker").size()
    got = {r.ticker: r for r in feat.feature_coverage(t.feature_rows).collect()}
    assert set(got) == set(bars.index)
    for tk, n in bars.items():
        r = got[tk]
        f = feats[feats.ticker == tk]
        assert (r.bars, r.feature_rows, r.no_market_rows, r.warmup_rows) == (n, len(f), no_market.get(tk, 0), min(n, 199))
        assert r.first_feature_date == (f.trade_date.min() if len(f) else None)
        assert r.last_feature_date == (f.trade_date.max() if len(f) else None)
