"""Streaming jobs equal their batch definitions for any split of the input into files."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import UTC, bar_rows
from tickwise.operators import audit as ops
from tickwise.plans import audit as audit_plans
from tickwise.plans.inputs import Tables
from tickwise.schemas import BAR_LANDING, FORECAST_LOG
from tickwise.sources import snapshot
from tickwise.streaming import audit_stream, bar_snapshot, feature_stream, first_forecasts


def land_in_files(df, folder, order, n_files):
    """Write df as n_files Parquet files, in ``order``, each landing after the previous one."""
    os.makedirs(folder, exist_ok=True)
    numbered = df.withColumn("_part", F.floor(F.percent_rank().over(Window.orderBy(*order)) * n_files).cast("int"))
    for i in range(n_files + 1):
        numbered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.02)
    files = sorted((os.path.getmtime(os.path.join(folder, f)), f) for f in os.listdir(folder) if f.endswith(".parquet"))
    base = time.time()
    for k, (_, f) in enumerate(files):
        os.utime(os.path.join(folder, f), (base + k, base + k))


def test_snapshot_stream_any_order(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    land_in_files(t.raw("bar_landing").withColumn("_k", F.rand(5)), str(tmp_path / "in"), ["_k"], 5)
    got = bar_snapshot.run(spark, str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "ck"),
                           max_files_per_trigger=1)
    ref = snapshot.current_bars(t.bar_landing)
    assert got.exceptAll(ref).isEmpty() and ref.exceptAll(got).isEmpty()


def test_first_forecasts_stream(spark, odd, tmp_path):
    t = Tables(spark, odd)
    land_in_files(t.forecast_log.withColumn("_k", F.rand(9)), str(tmp_path / "in"), ["_k"], 4)
    got = first_forecasts.run(spark, str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "ck"),
                              max_files_per_trigger=2)
    ref = ops.first_forecasts(ops.forecast_horizons(ops.forecast_log_sequenced(t.forecast_log)))
    assert got.exceptAll(ref).isEmpty() and ref.exceptAll(got).isEmpty()


def test_audit_stream_in_landing_order(spark, odd, tmp_path):
    t = Tables(spark, odd)
    land_in_files(t.raw("bar_landing"), str(tmp_path / "in"), ["fetched_at", "fetch_id"], 4)
    log_path = str(tmp_path / "audit_log")
    t.audit_log.write.parquet(log_path)
    after = audit_stream.run(spark, str(tmp_path / "in"), t.forecast_log, log_path, str(tmp_path / "ck"),
                             max_files_per_trigger=1)
    added = after.join(t.audit_log.select("eval_id"), "eval_id", "left_anti").drop("audited_at")
    ref = audit_plans.audit_by_first_landed(spark, odd)
    assert added.exceptAll(ref).isEmpty() and ref.exceptAll(added).isEmpty()
    again = audit_stream.run(spark, str(tmp_path / "in"), t.forecast_log, log_path, str(tmp_path / "ck"))
    assert again.count() == after.count()


def test_state_path_with_scheme(spark, odd, tmp_path):
    t = Tables(spark, odd)
    land_in_files(t.forecast_log.withColumn("_k", F.rand(3)), str(tmp_path / "in"), ["_k"], 3)
    got = first_forecasts.run(spark, str(tmp_path / "in"), f"file:{tmp_path}/state", str(tmp_path / "ck"),
                              max_files_per_trigger=1)
    ref = ops.first_forecasts(ops.forecast_horizons(ops.forecast_log_sequenced(t.forecast_log)))
    assert got.exceptAll(ref).isEmpty() and ref.exceptAll(got).isEmpty()


def test_audit_stream_for_any_batches(spark, tmp_path):
    """A download with two bars on one date, in two files, scores alike in one batch, in two, and across a restart."""
    at = dt.datetime(2026, 9, 3, 6, tzinfo=UTC)
    bars = [(1, "AAA", at, dt.datetime(2026, 9, 2, hour, tzinfo=UTC), 1.0, 1.0, 1.0, close, 5, 0.0, 0.0)
            for hour, close in ((0, 10.0), (4, 20.0))]
    log = spark.createDataFrame([(dt.date(2026, 9, 1), "AAA", 9.0, 11.0, 12.0, 1, at)], FORECAST_LOG)

    def land(name, rows):
        spark.createDataFrame(rows, BAR_LANDING).coalesce(1).write.mode("append").parquet(str(tmp_path / name))

    def audited(name, per_batch=None):
        rows = audit_stream.run(spark, str(tmp_path / name), log, str(tmp_path / f"{name}-log"),
                                str(tmp_path / f"{name}-ck"), max_files_per_trigger=per_batch)
        return [(r.eval_id, r.actual_price) for r in rows.collect()]

    for name in ("together", "apart"):
        land(name, bars[:1])
        land(name, bars[1:])
    land("restart", bars[:1])
    audited("restart")
    land("restart", bars[1:])
    expected = [("2026-09-01_AAA_1d", 10.0)]
    assert audited("together") == audited("apart", 1) == audited("restart") == expected


def test_feature_stream_in_any_order_and_across_a_restart(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    landing = str(tmp_path / "in")

    def consume():
        return feature_stream.run(spark, landing, t.index_series, t.index_landing, t.fundamentals, str(tmp_path / "bars"),
                                  str(tmp_path / "features"), str(tmp_path / "ck"), max_files_per_trigger=2)

    bars = t.raw("bar_landing").withColumn("_k", F.hash("fetch_id", "bar_ts"))
    land_in_files(bars.where("_k % 3 = 0"), landing, ["_k"], 2)
    consume()
    bars.where("_k % 3 != 0").drop("_k").coalesce(1).write.mode("append").parquet(landing)
    got, ref = consume(), t.features
    assert got.columns == ref.columns and not ref.isEmpty()
    assert got.exceptAll(ref).isEmpty() and ref.exceptAll(got).isEmpty()
    # A newer download too short for any complete day takes the ticker's rows away.
    ticker = ref.first().ticker
    short = bar_rows(ticker, [1.0, 2.0], fetch_id=10**9)
    spark.createDataFrame(short, BAR_LANDING).coalesce(1).write.mode("append").parquet(landing)
    assert consume().where(F.col("ticker") == ticker).isEmpty()
