"""Hand-worked cases of the reports over the forecast and audit logs."""

from __future__ import annotations

import datetime as dt

import pytest

from tickwise.operators import audit
from tickwise.schemas import AUDIT_LOG, FORECAST_LOG

DAY = dt.date(2026, 3, 2)


def audited(eval_id: str, pct: float | None, horizon: str = "1d", hour: int = 5):
    return (eval_id, DAY, DAY + dt.timedelta(1), "ABC", horizon, 100.0, 101.0, 102.0, 1.0, pct, 1,
            dt.datetime(2026, 3, 4, hour))


def logged(run_id: int, pred: float, day: dt.date = DAY, hour: int = 5, ticker: str = "ABC"):
    return day, ticker, 100.0, pred, pred + 1, run_id, dt.datetime(2026, 3, 3, hour)


@pytest.fixture(scope="module")
def audits(spark):
    rows = [audited(f"e{i:03}", float(i)) for i in range(1, 101)]
    # A later audit of e001, one without an error, and two equal errors of another horizon.
    rows += [audited("e001", 900.0, hour=9), audited("e999", None), audited("b", 7.0, "5d"), audited("a", 7.0, "5d")]
    return spark.createDataFrame(rows, AUDIT_LOG)


def test_error_quantiles_use_first_audits_with_an_error(audits):
    got = {r.horizon: tuple(r)[1:] for r in audit.audit_error_quantiles(audits).collect()}
    assert got == {"1d": (100, 50.0, 90.0, 99.0), "5d": (2, 7.0, 7.0, 7.0)}


def test_worst_forecasts_break_ties_by_id(audits):
    got = [(r.horizon, r.place, r.eval_id) for r in audit.worst_forecasts(audits, k=2).orderBy("horizon", "place").collect()]
    assert got == [("1d", 1, "e100"), ("1d", 2, "e099"), ("5d", 1, "a"), ("5d", 2, "b")]


def test_forecasts_of_several_runs(spark):
    later = DAY + dt.timedelta(1)
    log = spark.createDataFrame([
        logged(2, 110.0, hour=6), logged(1, 105.0, hour=6), logged(1, 105.0, hour=6), logged(3, 90.0, hour=7),
        logged(5, 120.0, later, hour=9), logged(4, 130.0, later, hour=8), logged(1, 50.0, ticker="XYZ"),
    ], FORECAST_LOG)
    sequence = {(r.prediction_date, r.ticker, r.run_id): r.run_seq for r in audit.forecast_log_sequenced(log).collect()}
    assert sequence == {(DAY, "ABC", 1): 1, (DAY, "ABC", 2): 2, (DAY, "ABC", 3): 3,
                        (later, "ABC", 4): 1, (later, "ABC", 5): 2, (DAY, "XYZ", 1): 1}
    repeats = {r.prediction_date: (r.runs, r.first_run_id, r.pred_1d_min, r.pred_1d_max)
               for r in audit.duplicate_forecasts(log).collect()}
    assert repeats == {DAY: (3, 1, 90.0, 110.0), later: (2, 4, 120.0, 130.0)}
    latest = {r.ticker: (r.prediction_date, r.run_id) for r in audit.latest_logged_forecast(log).collect()}
    assert latest == {"ABC": (later, 4), "XYZ": (DAY, 1)}
