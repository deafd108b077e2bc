"""Features that use only the company figures published by each day."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tests import builders
from tickwise.operators import features as feat
from tickwise.operators.reported import bars_as_reported
from tickwise.plans import features
from tickwise.schemas import COMPANY_REPORTS, FEATURES
from tickwise.sources.snapshot import snapshot_rows

DAY = dt.date(2024, 1, 1)


def known(spark, rows, reports):
    """EPS by day (numbered from the first of January 2024)."""
    made = [(i, "AAAA", DAY + dt.timedelta(days=90 * q), dt.datetime(2024, 1, d, h, tzinfo=builders.UTC), eps, 2.0, g)
            for i, (q, d, h, eps, g) in enumerate(reports)]
    out = bars_as_reported(snapshot_rows(builders.landed(spark, rows)), spark.createDataFrame(made, COMPANY_REPORTS))
    return {r.trade_date.day: r for r in out.collect()}


def bars(splits=None):
    rows = builders.bar_rows("AAAA", [10.0] * 12, DAY)
    return [(*r[:-1], (splits or {}).get(r[3].day, 0.0)) for r in rows]


def test_the_newest_quarter_published_so_far_counts(spark):
    # quarter, day and hour of publication, figure: a late correction of quarter 1 comes after quarter 2.
    out = known(spark, bars(), [(1, 2, 23, 5.0, .1), (2, 4, 0, 6.0, .2), (1, 8, 3, 7.0, .3), (2, 10, 9, float("nan"), None)])
    assert {d: r.trailing_eps for d, r in out.items()} == {1: 1, 2: 5, 3: 5, 4: 6, 5: 6, 8: 6, 9: 6, 10: 1, 11: 1, 12: 1, 15: 1, 16: 1}
    assert out[1].revenue_growth == 0 and out[3].revenue_growth == .1 and out[12].revenue_growth == 0


def test_figures_per_share_follow_later_splits(spark):
    out = known(spark, bars({3: 2.0, 9: 4.0, 10: float("inf"), 11: -3.0}), [(1, 3, 5, 8.0, .1), (2, 4, 5, 8.0, .1), (3, 15, 5, 8.0, .1)])
    assert [out[d].trailing_eps for d in (2, 3, 4, 12, 15)] == [1, 2, 2, 2, 8]


def test_a_new_report_changes_no_earlier_day(spark):
    reports = [(1, 2, 5, 5.0, .1), (2, 9, 5, 6.0, .2)]
    before, after = known(spark, bars(), reports[:1]), known(spark, bars(), reports)
    assert all(before[d] == after[d] for d in before if d < 9) and before[9] != after[9]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_tables_equal_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    out = features.features_as_reported(spark, folder)
    plain = features.build_features(spark, folder, persist=False)
    same = ["ticker", "trade_date", *[c for c in FEATURES if c not in ("pe_ratio", "ps_ratio", "revenue_growth")]]
    assert out.columns == plain.columns
    a, b = (df.select(*same).orderBy("ticker", "trade_date").collect() for df in (out, plain))
    assert len(a) == len(b) and all(
        x[:2] == y[:2] and all(math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-12) for p, q in zip(x[2:], y[2:])) for x, y in zip(a, b))

    reports = {}
    for r in spark.read.parquet(f"{folder}/company_reports.parquet").withColumn("t", F.unix_micros("published_at")).collect():
        reports.setdefault(r.ticker, []).append(r)
    splits = {}
    rows = snapshot_rows(spark.read.parquet(f"{folder}/bar_landing.parquet")).where("stock_splits > 0")
    for r in rows.select("ticker", F.floor(F.unix_micros("bar_ts") / 86_400_000_000).alias("day"), "stock_splits").distinct().collect():
        splits.setdefault(r.ticker, []).append((r.day, r.stock_splits))
    for r in out.orderBy(F.xxhash64("ticker", "trade_date")).limit(3000).collect():
        day = (r.trade_date - dt.date(1970, 1, 1)).days
        seen = [x for x in reports.get(r.ticker, []) if x.t < (day + 1) * 86_400_000_000]
        best = max(seen, key=lambda x: (x.period_end, x.t, x.report_id), default=None)
        eps = best and best.trailing_eps
        for d, ratio in splits.get(r.ticker, []):
            if eps and d > best.t // 86_400_000_000:
                eps /= ratio
        eps = 1.0 if not eps or math.isnan(eps) else eps
        growth = best and best.revenue_growth
        assert math.isclose(r.pe_ratio, r.close / eps, rel_tol=1e-12)
        assert r.revenue_growth == (0.0 if growth is None or math.isnan(growth) else growth)


def test_long_means_forget_what_left_the_window(spark):
    for spike in (float("inf"), 4e9):
        closes = [1.5] * 5 + [spike] * 3 + [1.4015] * 450
        frame = spark.createDataFrame([("AAAA", DAY + dt.timedelta(days=i), c, 1) for i, c in enumerate(closes)],
                                      "ticker string, trade_date date, close double, volume long")
        last = feat.rolling_means(frame).orderBy(F.desc("trade_date")).first()
        assert last.ma_200 == pytest.approx(1.4015, abs=1e-12)
