"""Landed history CSV files and JSON-lines lookups read into the landing layouts."""

from __future__ import annotations

import datetime as dt
import os

from tickwise.sources import files, snapshot
from tickwise.sources.landing import clean_prices
from tickwise.sources.market import company_fundamentals


def write(path, text):
    with open(path, "w") as fh:
        fh.write(text)


def test_history_csv_to_snapshot(spark, tmp_path):
    folder = str(tmp_path)
    # Price files below are made up for the test.
    write(os.path.join(folder, "AAA_history.csv"),
          "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits\n"
          "2024-03-08 00:00:00-05:00,100.0,103.0,99.0,102.0,1200,0.0,0.0\n"
          "2024-03-11 00:00:00+09:00,102.5,104.0,101.0,103.0,900,0.0,0.0\n"
          "2024-03-12 00:00:00-04:00,NaN,NaN,NaN,NaN,,0.0,0.0\n")
    write(os.path.join(folder, "SP500_history.csv"),
          "Date,Open,High,Low,Close,Volume\n2024-03-08 00:00:00-05:00,1,1,1,5000.0,0\n")
    write(os.path.join(folder, "notes.txt"), "not a history file\n")
    bars = snapshot.current_bars(clean_prices(files.read_bar_files(spark, folder)))
    got = sorted((r.ticker, r.trade_date, r.close, r.volume) for r in bars.collect())
    assert got == [("AAA", dt.date(2024, 3, 8), 102.0, 1200), ("AAA", dt.date(2024, 3, 10), 103.0, 900),
                   ("AAA", dt.date(2024, 3, 12), None, None)]
    idx = files.read_index_files(spark, folder).collect()
    assert [(r.symbol, r.close) for r in idx] == [("SP500", 5000.0)]


def test_info_json_lines(spark, tmp_path):
    folder = str(tmp_path)
    # Lookups below are made up for the test.
    write(os.path.join(folder, "info.jsonl"),
          '{"ticker": "AAA", "trailingEps": 2.5, "revenuePerShare": 20.0, "revenueGrowth": 0.1}\n'
          '{"ticker": "BBB", "trailingEps": 0, "revenueGrowth": NaN}\n\n')
    f = {r.ticker: (r.ok, r.trailing_eps, r.revenue_per_share, r.revenue_growth)
         for r in company_fundamentals(files.read_info_json_lines(spark, folder)).collect()}
    assert f == {"AAA": (True, 2.5, 20.0, 0.1), "BBB": (True, 1.0, 1.0, 0.0)}
