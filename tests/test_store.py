"""Tables that change by commits survive jobs that die half-way."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from tickwise.sources import bars_table
from tickwise.sources.bars_table import read_ticker_partitions, write_ticker_partitions
from tickwise.sources.store import Change, Store

SCHEMA = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("n", T.LongType())])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_commit_shows_all_its_tables_or_none(spark, scratch_dir):
    store = Store(spark, scratch_dir)
    make = lambda n: spark.createDataFrame([("A", n)], SCHEMA)
    assert store.commits() == {} and store.read("x", SCHEMA).isEmpty()
    dead = store.begin("2024-01-01")  # a job that dies before its commit
    dead.write("x", make(1))
    assert store.read("x", SCHEMA).isEmpty()
    again = store.begin("2024-01-01")
    assert rows(again.write("x", make(2), "ticker").select("ticker", "n")) == [("A", 2)]
    again.write("y", make(3))
    again.commit()
    assert rows(store.read("x", SCHEMA)) == [("A", 2, "2024-01-01")] and rows(store.read("y", SCHEMA)) == [("A", 3, "2024-01-01")]
    late = store.begin("2024-01-01")
    late.write("x", make(4))
    late.commit()
    assert rows(store.read("x", SCHEMA)) == [("A", 2, "2024-01-01")]


def test_tickers_are_replaced_whole_and_survive_a_crash(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(bars_table, "EVERY", 2)
    write = lambda *r: write_ticker_partitions(spark.createDataFrame(r, SCHEMA), scratch_dir)
    now = lambda: rows(read_ticker_partitions(spark, scratch_dir, SCHEMA))
    assert now() == []
    write(("A", 1), ("A", 2), ("007", 3))
    write(("A", 4))
    assert now() == [("007", 3), ("A", 4)]
    with monkeypatch.context() as m:
        m.setattr(Change, "commit", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            write(("A", 5), ("B", 5))
    assert now() == [("007", 3), ("A", 4)]
    for n in range(6, 11):
        write(("B", n))
        assert now() == [("007", 3), ("A", 4), ("B", n)]
    assert sum(name.endswith("whole") for name in Store(spark, scratch_dir).commits()) == 2


def test_many_tickers_share_files(spark, scratch_dir):
    many = spark.range(500).selectExpr("cast(id as string) ticker", "id n")
    write_ticker_partitions(many, scratch_dir)
    table = read_ticker_partitions(spark, scratch_dir, SCHEMA)
    assert table.count() == 500 and len(table.inputFiles()) <= 8


def test_rows_are_not_shuffled_to_find_the_newest(spark, scratch_dir):
    for n in (1, 2):
        write_ticker_partitions(spark.createDataFrame([("A", n), ("B", n)], SCHEMA), scratch_dir)
    table = read_ticker_partitions(spark, scratch_dir, SCHEMA)
    assert "SortMergeJoin" not in (plan := table._jdf.queryExecution().executedPlan().toString()) and "BroadcastHashJoin" in plan
    assert rows(table) == [("A", 2), ("B", 2)]
