"""Audit semantics: business days, direction, first forecast, idempotent runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickwise.functions.columns import add_business_days, direction_correct
from tickwise.plans import audit as audit_plans
from tickwise.plans import models as model_plans
from tickwise.plans.inputs import Tables
from tickwise.schemas import AUDIT_LOG


def test_business_days(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 8),), (dt.date(2024, 3, 9),), (dt.date(2024, 3, 10),),
                                (dt.date(2024, 3, 11),)], "d date")
    got = df.select("d", add_business_days("d", 1).alias("a"), add_business_days("d", 5).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [
        (dt.date(2024, 3, 11), dt.date(2024, 3, 15)), (dt.date(2024, 3, 11), dt.date(2024, 3, 15)),
        (dt.date(2024, 3, 11), dt.date(2024, 3, 15)), (dt.date(2024, 3, 12), dt.date(2024, 3, 18))]


def test_business_days_brute_force(spark):
    import numpy as np

    start = dt.date(2023, 12, 1)
    days = [start + dt.timedelta(days=i) for i in range(60)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    for n in (1, 2, 5, 7):
        got = {r.d: r.t for r in df.select("d", add_business_days("d", n).alias("t")).collect()}
        for d in days:
            assert got[d] == np.busday_offset(np.datetime64(d), n, roll="forward").astype(dt.date) or \
                got[d] == np.busday_offset(np.datetime64(d), n - 1 if d.weekday() >= 5 else n,
                                           roll="forward").astype(dt.date)


def test_direction_flat(spark):
    df = spark.createDataFrame([(100.0, 100.0, 100.0), (100.0, 100.0, 101.0), (100.0, None, 100.0)],
                               "c double, p double, a double")
    got = [r.x for r in df.select(direction_correct("c", "p", "a").alias("x")).collect()]
    assert got == [1, 0, 1]


def test_audit_run_is_idempotent(spark, sf001, scratch_dir):
    log_path = f"{scratch_dir}/audit_log"
    Tables(spark, sf001).audit_log.write.parquet(log_path)
    before = spark.read.schema(AUDIT_LOG).parquet(log_path).count()
    first = audit_plans.run_audit(spark, sf001, log_path, audited_at="2027-01-01T00:00:00Z").count()
    after = spark.read.schema(AUDIT_LOG).parquet(log_path).count()
    again = audit_plans.run_audit(spark, sf001, log_path, audited_at="2027-01-02T00:00:00Z").count()
    assert first > 0 and after == before + first and again == 0
    assert spark.read.schema(AUDIT_LOG).parquet(log_path).count() == after
    expected = audit_plans.audit_forecasts(spark, sf001).count()
    assert expected == first


def test_absent_log_is_empty(spark, sf001, scratch_dir):
    log_path = f"{scratch_dir}/none/audit_log"
    new = audit_plans.run_audit(spark, sf001, log_path, audited_at="2027-01-01T00:00:00Z")
    assert new.count() == spark.read.schema(AUDIT_LOG).parquet(log_path).count()


def test_append_forecasts_retry_appends_once(spark, sf001, scratch_dir):
    log_path = f"{scratch_dir}/forecast_log"
    log = Tables(spark, sf001).forecast_log
    log.write.parquet(log_path)
    n0 = log.count()
    a = model_plans.append_forecasts_to_log(spark, sf001, log_path, 42, "2027-01-01T00:00:00Z").count()
    b = model_plans.append_forecasts_to_log(spark, sf001, log_path, 42, "2027-01-01T00:00:00Z").count()
    added = model_plans.forecast_from_models(spark, sf001).count()
    assert a == n0 + added and b == a


def test_replay_never_adds_an_id_twice(spark, sf001):
    rows = audit_plans.audit_replay(spark, sf001)
    assert rows.groupBy("eval_id").count().filter("count > 1").isEmpty()
    assert rows.filter(F.col("audited_on") < F.col("target_date")).isEmpty()


def test_replay_last_day_matches_batch_audit_superset(spark, sf001):
    replay = {r.eval_id for r in audit_plans.audit_replay(spark, sf001).collect()}
    batch = {r.eval_id for r in audit_plans.audit_forecasts(spark, sf001).collect()}
    assert batch <= replay


def test_replay_equals_day_by_day_loop(spark, odd):
    """By definition: run the audit for each day on the data landed by then."""
    import datetime as dt

    from tickwise.functions.columns import instant
    from tickwise.operators import audit as ops
    from tickwise.sources import snapshot

    t = Tables(spark, odd)
    first = ops.first_forecasts(ops.forecast_horizons(ops.forecast_log_sequenced(t.forecast_log)))
    log = t.audit_log.select("eval_id")
    added = []
    day = dt.date(2026, 12, 10)
    while day <= dt.date(2026, 12, 18):
        cut = instant(day + dt.timedelta(days=1))
        bars = snapshot.current_bars(t.bar_landing.filter(F.col("fetched_at") < cut))
        new = ops.audit_forecasts(first, log, bars, day).withColumn("audited_on", F.lit(day)).collect()
        added += new
        if new:
            log = log.unionByName(spark.createDataFrame([(r.eval_id,) for r in new], "eval_id string"))
        day += dt.timedelta(days=1)
    got = audit_plans.audit_replay(spark, odd, "2026-12-10", "2026-12-18").collect()
    norm = sorted(tuple(r) for r in got)
    assert norm == sorted(tuple(r) for r in added)
