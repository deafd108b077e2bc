"""Declared schemas of the landed tables and of the tables the jobs write.

Every scan uses one of these, so a file with a different layout fails at
read time instead of being silently re-inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ts = T.TimestampType()
_d = T.DateType()
_s = T.StringType()
_f = T.DoubleType()
_l = T.LongType()
_i = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BAR_LANDING = _struct(
    ("fetch_id", _l), ("symbol", _s), ("fetched_at", _ts), ("bar_ts", _ts),
    ("open", _f), ("high", _f), ("low", _f), ("close", _f), ("volume", _l),
    ("dividends", _f), ("stock_splits", _f),
)
INDEX_LANDING = BAR_LANDING

INFO_LANDING = _struct(
    ("snapshot_id", _l), ("symbol", _s), ("fetched_at", _ts), ("http_status", _i), ("info_json", _s),
)

RUN_UNIVERSES = _struct(
    ("run_id", _l), ("desk", _s), ("job", _s), ("started_at", _ts), ("ticker_list", _s),
)

FORECAST_LOG = _struct(
    ("prediction_date", _d), ("ticker", _s), ("current_price", _f), ("pred_1d", _f),
    ("pred_5d", _f), ("run_id", _l), ("logged_at", _ts),
)

AUDIT_ROW = _struct(
    ("eval_id", _s), ("prediction_date", _d), ("target_date", _d), ("ticker", _s),
    ("horizon", _s), ("current_price", _f), ("predicted_price", _f), ("actual_price", _f),
    ("mae_usd", _f), ("mae_pct", _f), ("direction_correct", _i),
)
AUDIT_LOG = T.StructType(AUDIT_ROW.fields + [T.StructField("audited_at", _ts, True)])

NODE = _struct(
    ("feature", _i), ("threshold", _f), ("left", _i), ("right", _i), ("value_1d", _f), ("value_5d", _f),
)
NODES = T.ArrayType(NODE, True)

FOREST_MODELS = _struct(
    ("model_id", _l), ("tree_id", _i), ("ticker", _s), ("trained_at", _ts), ("run_id", _l), ("nodes", NODES),
)

COMPANY_REPORTS = _struct(
    ("report_id", _l), ("ticker", _s), ("period_end", _d), ("published_at", _ts),
    ("trailing_eps", _f), ("revenue_per_share", _f), ("revenue_growth", _f),
)

BARS = _struct(
    ("ticker", _s), ("trade_date", _d), ("open", _f), ("high", _f), ("low", _f), ("close", _f), ("volume", _l),
)

LANDED_TABLES = {
    "bar_landing": BAR_LANDING,
    "index_landing": INDEX_LANDING,
    "info_landing": INFO_LANDING,
    "run_universes": RUN_UNIVERSES,
    "forecast_log": FORECAST_LOG,
    "audit_log": AUDIT_LOG,
    "forest_models": FOREST_MODELS,
    "company_reports": COMPANY_REPORTS,
}

# The 19 forecast inputs, in the fixed order that model node features index.
FEATURES = [
    "close", "volume", "ma_5", "ma_20", "daily_return", "volatility_5", "intraday_return",
    "day_range", "gap", "day_of_week", "volume_ratio", "sp500_return", "vix_close", "rsi_14",
    "distance_to_ma200", "earnings_season", "pe_ratio", "ps_ratio", "revenue_growth",
]
