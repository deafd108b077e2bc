"""Corporate actions and the reports that follow today's prices."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import builders
from tickwise.operators import restated
from tickwise.operators.audit import first_audits
from tickwise.plans import audit
from tickwise.plans import restated as plans
from tickwise.schemas import AUDIT_LOG


UTC = builders.UTC


def day(n):
    return dt.date(2024, 1, n)


def test_actions_and_outdated_downloads(spark):
    days = [day(n) for n in range(1, 13)]
    def fetch(number, last, factor, actions=()):
        rows = builders.bar_rows("AAAA", [100.0 * factor] * last, dates=days[:last], fetch_id=number,
                                 fetched_at=dt.datetime(2024, 2, number, tzinfo=UTC))
        return [(*r[:9], *dict(actions).get(r[3].day, (0.0, 0.0))) for r in rows]
    rows = fetch(1, 4, 1.0) + fetch(2, 6, 1.0) + fetch(3, 6, .5, [(6, (0.0, 2.0))]) + fetch(
        4, 12, .25, [(3, (1.5, 0.0)), (6, (0.0, 2.0)), (9, (0.5, 2.0)), (10, (float("nan"), 0.0))])
    out = sorted(tuple(r) for r in restated.corporate_actions(builders.landed(spark, rows + rows[:5])).collect())
    assert out == [("AAAA", day(3), 1.5, None, 0, None, None),
                   ("AAAA", day(6), None, 2.0, 1, .25, 2),
                   ("AAAA", day(9), .5, 2.0, 3, .5, 1)]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_actions_equal_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    landed = spark.read.parquet(f"{folder}/bar_landing.parquet")
    date = F.date_from_unix_date(F.floor(F.unix_micros("bar_ts") / 86_400_000_000).cast("int")).alias("date")
    fetches, values = defaultdict(dict), {}
    for r in landed.select("*", date, F.unix_micros("fetched_at").alias("at"), F.unix_micros("bar_ts").alias("ts")).collect():
        bars = fetches[r.symbol].setdefault(r.fetch_id, {})
        values[r.fetch_id] = r.at
        if r.date not in bars or bars[r.date].ts < r.ts:
            bars[r.date] = r
    ok = lambda x: x is not None and x == x and x != 0
    true = {}
    for ticker, downloads in fetches.items():
        order = sorted(downloads, key=lambda f: (values[f], f))
        new = downloads[order[-1]]
        acts = sorted(d for d, r in new.items() if ok(r.dividends) or ok(r.stock_splits))
        for d in acts:
            old = [f for f in order[:-1] if max(downloads[f]) < d]
            last = max(old, key=lambda f: (max(downloads[f]), values[f], f), default=None)
            common = [] if last is None else [x for x, r in downloads[last].items() if x < max(downloads[last])
                                              and ok(r.close) and x in new and ok(new[x].close)]
            factor = new[max(common)].close / downloads[last][max(common)].close if common else None
            true[ticker, d] = (len(old), factor, None if last is None else sum(a > max(downloads[last]) for a in acts))
    out = {(r.ticker, r.action_date): (r.outdated_downloads, r.price_factor, r.actions_since)
           for r in plans.corporate_actions(spark, folder).collect()}
    assert out == true and out


def test_a_split_is_no_forecast_error(spark):
    row = ("x", day(2), day(3), "AAAA", "1d", 100.0, 102.0, 51.0, 51.0, 100.0, 0, dt.datetime(2024, 1, 4, tzinfo=UTC))
    log = spark.createDataFrame([row, ("y", *row[1:6], None, *row[7:]), ("z", *row[1:3], "BBBB", *row[4:])], AUDIT_LOG)
    bars = spark.createDataFrame([("AAAA", day(2), 50.0), ("AAAA", day(3), 51.0), ("BBBB", day(2), 50.0)],
                                 "ticker string, trade_date date, close double")
    out = {r.eval_id: tuple(r)[5:] for r in restated.reaudit_history(log, bars).collect()}
    assert out == {"x": (50, 51, 51, 0, 0, 1, True), "y": (50, None, 51, None, None, 0, True), "z": (*row[5:11], None)}


def test_each_forecast_counts_for_one_desk(spark, odd):
    desks = {r.run_id: r.desk for r in spark.read.parquet(f"{odd}/run_universes.parquet").where("job = 'train'").collect()}
    first = {r.eval_id: r.run_id for r in audit.first_forecasts(spark, odd).collect()}
    groups = defaultdict(list)
    for r in first_audits(spark.read.parquet(f"{odd}/audit_log.parquet")).collect():
        if first.get(r.eval_id) in desks:
            groups[desks[first[r.eval_id]], r.horizon].append(r)
    out = {(r.desk, r.horizon): r for r in plans.desk_accuracy(spark, odd).collect()}
    assert set(out) == set(groups) and out
    for key, rows in groups.items():
        errors = [r.mae_pct for r in rows if r.mae_pct is not None]
        assert out[key].evaluated == len(rows) and math.isclose(out[key].avg_mae_pct, sum(errors) / len(errors))
        right = [r.direction_correct for r in rows if r.direction_correct is not None]
        assert math.isclose(out[key].win_rate, 100 * sum(right) / len(right))
