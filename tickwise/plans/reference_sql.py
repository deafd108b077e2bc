"""Reference SQL (DuckDB dialect) for the deterministic queries, used by the test suite.

Each constant states what one query returns, over views named after the
landed tables; the tests run it in DuckDB and compare with the Spark
result. Shared steps are common table expressions composed below.
"""

from __future__ import annotations

def nan_null(column: str) -> str:
    """NULL for NaN; DuckDB's isnan can miss NaN read from Parquet, so its text form is tested too."""
    return f"CASE WHEN isnan({column}) OR lower(CAST({column} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {column} END"


# Landed bars with NaN prices as NULL and the UTC trade date.
_LANDED = f"""
landed AS (
  SELECT fetch_id, symbol, fetched_at, bar_ts,
         CAST(timezone('UTC', bar_ts) AS DATE) AS trade_date,
         {nan_null('open')} AS open,
         {nan_null('high')} AS high,
         {nan_null('low')} AS low,
         {nan_null('close')} AS close,
         volume
  FROM bar_landing)"""

# Each ticker's newest fetch, one bar per UTC date (the latest bar_ts wins).
_CURRENT_BARS = _LANDED + """,
fetch_rank AS (
  SELECT symbol, fetch_id,
         row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, fetch_id DESC) AS fetch_rank
  FROM (SELECT DISTINCT symbol, fetch_id, fetched_at FROM landed)),
current_bars AS (
  SELECT ticker, trade_date, open, high, low, close, volume FROM (
    SELECT l.symbol AS ticker, l.trade_date, l.open, l.high, l.low, l.close, l.volume,
           row_number() OVER (PARTITION BY l.symbol, l.trade_date ORDER BY l.bar_ts DESC) AS rn
    FROM landed l JOIN fetch_rank f ON f.fetch_id = l.fetch_id AND f.fetch_rank = 1) t
  WHERE rn = 1)"""

CURRENT_BARS_SQL = "WITH " + _CURRENT_BARS + "\nSELECT * FROM current_bars"

ROLLING_MEANS_SQL = "WITH " + _CURRENT_BARS + """
SELECT ticker, trade_date,
  CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS ma_5,
  CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma_20,
  CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS ma_200,
  CASE WHEN count(volume) OVER w15 = 15 THEN avg(volume) OVER w15 END AS volume_ma15
FROM current_bars
WINDOW w5 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w15 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w200 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)"""

RETURN_FEATURES_SQL = "WITH " + _CURRENT_BARS + """,
r AS (
  SELECT ticker, trade_date,
    close / nullif(lag(close) OVER w, 0) - 1 AS daily_return,
    (open - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS gap
  FROM current_bars WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))
SELECT ticker, trade_date, daily_return,
  CASE WHEN count(daily_return) OVER w5 = 5 THEN stddev_samp(daily_return) OVER w5 END AS volatility_5, gap
FROM r WINDOW w5 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

RSI_14_SQL = "WITH " + _CURRENT_BARS + """,
m AS (
  SELECT ticker, trade_date, coalesce(close - lag(close) OVER w, 0) AS move
  FROM current_bars WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
g AS (
  SELECT ticker, trade_date,
    CASE WHEN count(*) OVER w14 = 14 THEN avg(CASE WHEN move > 0 THEN move ELSE 0 END) OVER w14 END AS gain,
    CASE WHEN count(*) OVER w14 = 14 THEN avg(CASE WHEN move < 0 THEN -move ELSE 0 END) OVER w14 END AS loss
  FROM m WINDOW w14 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT ticker, trade_date,
  100 - 100 / (1 + gain / CASE WHEN loss = 0 THEN 1e-9 ELSE loss END) AS rsi_14
FROM g"""

SESSION_FEATURES_SQL = "WITH " + _CURRENT_BARS + """
SELECT ticker, trade_date,
  (close - open) / nullif(open, 0) AS intraday_return,
  (high - low) / nullif(low, 0) AS day_range,
  CAST(isodow(trade_date) - 1 AS INTEGER) AS day_of_week,
  CAST(month(trade_date) IN (1, 4, 7, 10) AS INTEGER) AS earnings_season
FROM current_bars"""

RELATIVE_FEATURES_SQL = "WITH " + _CURRENT_BARS + """,
m AS (
  SELECT ticker, trade_date, close, volume,
    CASE WHEN count(volume) OVER w15 = 15 THEN avg(volume) OVER w15 END AS v15,
    CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS m200
  FROM current_bars
  WINDOW w15 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW))
SELECT ticker, trade_date, volume / nullif(v15, 0) AS volume_ratio, (close - m200) / nullif(m200, 0) AS distance_to_ma200
FROM m"""

# The newest fetch of each index, one close per UTC date, and the market return on its own dates.
_INDEX_SERIES = f"""
ilanded AS (
  SELECT fetch_id, symbol, fetched_at, bar_ts, CAST(timezone('UTC', bar_ts) AS DATE) AS trade_date,
         {nan_null('close')} AS close
  FROM index_landing WHERE symbol IN ('SP500', 'VIX')),
ipick AS (
  SELECT symbol, fetch_id FROM (
    SELECT symbol, fetch_id,
           row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, fetch_id DESC) AS r
    FROM (SELECT DISTINCT symbol, fetch_id, fetched_at FROM ilanded)) WHERE r = 1),
icloses AS (
  SELECT symbol, trade_date, close FROM (
    SELECT l.symbol, l.trade_date, l.close,
           row_number() OVER (PARTITION BY l.symbol, l.trade_date ORDER BY l.bar_ts DESC) AS rn
    FROM ilanded l JOIN ipick p ON p.fetch_id = l.fetch_id) WHERE rn = 1),
sp AS (
  SELECT trade_date, close AS sp500_close,
         close / nullif(lag(close) OVER (ORDER BY trade_date), 0) - 1 AS sp500_return
  FROM icloses WHERE symbol = 'SP500'),
vx AS (SELECT trade_date, close AS vix_close FROM icloses WHERE symbol = 'VIX'),
index_series AS (
  SELECT coalesce(sp.trade_date, vx.trade_date) AS trade_date, sp500_close, sp500_return, vix_close
  FROM sp FULL OUTER JOIN vx ON sp.trade_date = vx.trade_date)"""

INDEX_SERIES_SQL = "WITH " + _INDEX_SERIES + "\nSELECT * FROM index_series"

MARKET_CONTEXT_SQL = "WITH " + _CURRENT_BARS + "," + _INDEX_SERIES + """
SELECT b.ticker, b.trade_date,
  CASE WHEN (SELECT count(*) FROM index_landing WHERE symbol = 'SP500') = 0 THEN 0.0 ELSE s.sp500_return END AS sp500_return,
  CASE WHEN (SELECT count(*) FROM index_landing WHERE symbol = 'VIX') = 0 THEN 15.0 ELSE s.vix_close END AS vix_close
FROM current_bars b LEFT JOIN index_series s ON s.trade_date = b.trade_date"""

# Run universes: trimmed, non-empty, first occurrence kept; NULL means the default ticker.
_UNIVERSE = """
entries AS (
  SELECT run_id, job, trim(x.e, ' \t\n\r') AS ticker, x.pos
  FROM run_universes,
       LATERAL (SELECT unnest(string_split(ticker_list, ',')) AS e,
                       generate_subscripts(string_split(ticker_list, ','), 1) AS pos) x
  WHERE ticker_list IS NOT NULL
  UNION ALL
  SELECT run_id, job, 'KZM', 1 FROM run_universes WHERE ticker_list IS NULL),
universe AS (
  SELECT run_id, job, CAST(row_number() OVER (PARTITION BY run_id ORDER BY min(pos)) AS INTEGER) AS list_pos, ticker
  FROM entries WHERE ticker <> '' GROUP BY run_id, job, ticker)"""

PARSE_UNIVERSE_SQL = "WITH " + _UNIVERSE + "\nSELECT * FROM universe"

TRAIN_RUN_REPORT_SQL = "WITH " + _UNIVERSE + """,
logged AS (SELECT DISTINCT run_id, ticker FROM forecast_log)
SELECT r.run_id, r.desk,
  CAST((SELECT count(*) FROM universe u WHERE u.run_id = r.run_id) AS INTEGER) AS requested,
  CAST((SELECT count(*) FROM logged l WHERE l.run_id = r.run_id) AS INTEGER) AS forecast,
  coalesce((SELECT list(u.ticker ORDER BY u.ticker) FROM universe u
            WHERE u.run_id = r.run_id
              AND NOT EXISTS (SELECT 1 FROM logged l WHERE l.run_id = u.run_id AND l.ticker = u.ticker)),
           []) AS not_forecast
FROM run_universes r WHERE r.job = 'train'"""

INGEST_SUMMARY_SQL = "WITH " + _CURRENT_BARS + "," + _UNIVERSE + """,
runs AS (SELECT run_id, CAST(timezone('UTC', started_at) AS DATE) AS as_of FROM run_universes WHERE job = 'fetch'),
per_ticker AS (
  SELECT u.run_id, u.ticker,
    (SELECT count(*) FROM current_bars b
     WHERE b.ticker = u.ticker AND b.trade_date > r.as_of - INTERVAL 60 MONTH AND b.trade_date <= r.as_of) AS n
  FROM universe u JOIN runs r ON r.run_id = u.run_id)
SELECT r.run_id,
  CAST(coalesce((SELECT count(*) FROM per_ticker p WHERE p.run_id = r.run_id), 0) AS INTEGER) AS requested,
  CAST(coalesce((SELECT count(*) FROM per_ticker p WHERE p.run_id = r.run_id AND n > 0), 0) AS INTEGER) AS loaded,
  CAST(coalesce((SELECT sum(n) FROM per_ticker p WHERE p.run_id = r.run_id), 0) AS BIGINT) AS bars,
  coalesce((SELECT list(ticker ORDER BY ticker) FROM per_ticker p WHERE p.run_id = r.run_id AND n = 0), []) AS missing
FROM runs r"""

BAR_QUALITY_REPORT_SQL = "WITH " + _CURRENT_BARS + """,
per_symbol AS (
  SELECT symbol AS ticker, count(DISTINCT fetch_id) AS fetches, count(*) AS landed_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bar_landing b2 WHERE b2.symbol = b.symbol)) AS repeated_rows,
    count(*) FILTER (WHERE """ + " OR ".join(f"({nan_null(c)}) IS NULL" for c in ("open", "high", "low", "close")) + """)
      AS nan_price_rows,
    count(*) FILTER (WHERE open = 0) AS zero_open_rows,
    count(*) FILTER (WHERE volume IS NULL) AS null_volume_rows
  FROM bar_landing b GROUP BY symbol),
kept AS (SELECT ticker, count(*) AS snapshot_rows, min(trade_date) AS first_date, max(trade_date) AS last_date
         FROM current_bars GROUP BY ticker)
SELECT p.ticker, p.fetches, p.landed_rows, p.repeated_rows, p.nan_price_rows, p.zero_open_rows,
       p.null_volume_rows, coalesce(k.snapshot_rows, 0) AS snapshot_rows, k.first_date, k.last_date
FROM per_symbol p LEFT JOIN kept k ON k.ticker = p.ticker"""

RESTATED_HISTORY_SQL = "WITH " + _LANDED + """,
fr AS (
  SELECT symbol, fetch_id,
         row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, fetch_id DESC) AS fetch_rank
  FROM (SELECT DISTINCT symbol, fetch_id, fetched_at FROM landed)),
pairs AS (
  SELECT symbol, max(fetch_id) FILTER (WHERE fetch_rank = 1) AS latest_fetch_id,
         max(fetch_id) FILTER (WHERE fetch_rank = 2) AS previous_fetch_id
  FROM fr GROUP BY symbol HAVING count(*) >= 2),
daily AS (
  SELECT symbol, fetch_rank, trade_date, close FROM (
    SELECT l.symbol, f.fetch_rank, l.trade_date, l.close,
           row_number() OVER (PARTITION BY l.fetch_id, l.trade_date ORDER BY l.bar_ts DESC) AS rn
    FROM landed l JOIN fr f ON f.fetch_id = l.fetch_id WHERE f.fetch_rank <= 2) WHERE rn = 1),
cmp AS (
  SELECT a.symbol, count(*) AS common_dates,
    count(*) FILTER (WHERE abs(a.close - b.close) > 1e-6 * abs(b.close)) AS changed_dates,
    max(abs(a.close / nullif(b.close, 0) - 1)) AS max_rel_change
  FROM daily a JOIN daily b ON a.symbol = b.symbol AND a.trade_date = b.trade_date
   AND a.fetch_rank = 1 AND b.fetch_rank = 2
  WHERE a.close IS NOT NULL AND b.close IS NOT NULL GROUP BY a.symbol)
SELECT p.symbol AS ticker, p.latest_fetch_id, p.previous_fetch_id,
       coalesce(c.common_dates, 0) AS common_dates, coalesce(c.changed_dates, 0) AS changed_dates, c.max_rel_change
FROM pairs p LEFT JOIN cmp c ON c.symbol = p.symbol"""

# The forecast log with run_seq, expanded to horizons.
_FORECASTS = """
sequenced AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY prediction_date, ticker ORDER BY logged_at, run_id) AS INTEGER) AS run_seq
  FROM (SELECT DISTINCT * FROM forecast_log)),
horizons AS (
  SELECT strftime(prediction_date, '%Y-%m-%d') || '_' || ticker || '_' || h.horizon AS eval_id,
    run_id, run_seq, prediction_date,
    CAST(prediction_date + CAST(h.n + 2 * ((least(isodow(prediction_date) - 1, 4) + h.n) // 5)
         - greatest(isodow(prediction_date) - 1 - 4, 0) AS INTEGER) AS DATE) AS target_date,
    ticker, h.horizon, current_price,
    CASE h.horizon WHEN '1d' THEN pred_1d ELSE pred_5d END AS predicted_price
  FROM sequenced, (VALUES ('1d', 1), ('5d', 5)) h(horizon, n)),
first_forecasts AS (
  SELECT eval_id, run_id, prediction_date, target_date, ticker, horizon, current_price, predicted_price
  FROM horizons WHERE run_seq = 1)"""

FORECAST_LOG_SEQUENCED_SQL = "WITH " + _FORECASTS + "\nSELECT * FROM sequenced"
FORECAST_HORIZONS_SQL = "WITH " + _FORECASTS + "\nSELECT * FROM horizons"
FIRST_FORECASTS_SQL = "WITH " + _FORECASTS + "\nSELECT * FROM first_forecasts"

_PENDING = _CURRENT_BARS + "," + _FORECASTS + """,
pending AS (
  SELECT f.*, b.close AS actual_price,
    CASE WHEN f.target_date > DATE '2026-12-31' THEN 'future'
         WHEN f.target_date <= DATE '2026-12-31' - INTERVAL 1 MONTH THEN 'expired'
         WHEN b.close IS NOT NULL THEN 'due' ELSE 'missing' END AS status
  FROM first_forecasts f
  LEFT JOIN current_bars b ON b.ticker = f.ticker AND b.trade_date = f.target_date AND b.close IS NOT NULL
  WHERE f.eval_id NOT IN (SELECT eval_id FROM audit_log)),
new_rows AS (
  SELECT eval_id, prediction_date, target_date, ticker, horizon, current_price, predicted_price, actual_price,
    abs(actual_price - predicted_price) AS mae_usd,
    abs(actual_price - predicted_price) / nullif(actual_price, 0) * 100 AS mae_pct,
    CAST(sign(actual_price - current_price) = sign(coalesce(predicted_price, current_price) - current_price) AS INTEGER)
      AS direction_correct
  FROM pending WHERE status = 'due')"""

PENDING_AUDITS_SQL = "WITH " + _PENDING + """
SELECT eval_id, ticker, horizon, prediction_date, target_date, status FROM pending"""

AUDIT_FORECASTS_SQL = "WITH " + _PENDING + "\nSELECT * FROM new_rows"

HORIZON_SUMMARY_SQL = "WITH " + _PENDING + """
SELECT horizon, count(*) AS evaluated, avg(mae_pct) AS avg_mae_pct, avg(direction_correct) * 100 AS win_rate
FROM new_rows GROUP BY horizon"""

AUDIT_LOG_CONFLICTS_SQL = """
SELECT eval_id, count(*) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM audit_log b WHERE b.eval_id = a.eval_id)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (audited_at) FROM audit_log b WHERE b.eval_id = a.eval_id)) > 1
    AS conflicting,
  min(audited_at) AS first_audited_at
FROM audit_log a GROUP BY eval_id HAVING count(*) > 1"""

# One row per eval_id: the earliest audit, ties to the smaller predicted then actual price.
_FIRST_AUDITS = """
first_audits AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY eval_id
      ORDER BY audited_at, predicted_price NULLS LAST, actual_price NULLS LAST) AS rn
    FROM audit_log) WHERE rn = 1)"""

ACCURACY_BY_TICKER_SQL = "WITH " + _FIRST_AUDITS + """
SELECT ticker, horizon, count(*) AS evaluated, avg(mae_pct) AS avg_mae_pct,
       avg(direction_correct) * 100 AS win_rate, max(target_date) AS last_target_date
FROM first_audits GROUP BY ticker, horizon"""

ACCURACY_BY_MONTH_SQL = "WITH " + _FIRST_AUDITS + """
SELECT horizon, CAST(date_trunc('month', target_date) AS DATE) AS target_month, count(*) AS evaluated,
       avg(mae_pct) AS avg_mae_pct, avg(direction_correct) * 100 AS win_rate
FROM first_audits GROUP BY ALL"""

WORST_FORECASTS_SQL = "WITH " + _FIRST_AUDITS + """
SELECT horizon, place, eval_id, ticker, target_date, mae_pct FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY horizon ORDER BY mae_pct DESC, eval_id) AS INTEGER) AS place
  FROM first_audits WHERE mae_pct IS NOT NULL) WHERE place <= 10"""

DUPLICATE_FORECASTS_SQL = "WITH " + _FORECASTS + """
SELECT prediction_date, ticker, count(DISTINCT run_id) AS runs,
  max(run_id) FILTER (WHERE run_seq = 1) AS first_run_id,
  min(pred_1d) AS pred_1d_min, max(pred_1d) AS pred_1d_max, min(pred_5d) AS pred_5d_min, max(pred_5d) AS pred_5d_max
FROM sequenced GROUP BY prediction_date, ticker HAVING count(DISTINCT run_id) > 1"""

LATEST_LOGGED_FORECAST_SQL = "WITH " + _FORECASTS + """
SELECT ticker, prediction_date, current_price, pred_1d, pred_5d, run_id, logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY prediction_date DESC) AS rn
  FROM sequenced WHERE run_seq = 1) WHERE rn = 1"""

RESTATED_FORECASTS_SQL = "WITH " + _CURRENT_BARS + "," + _FORECASTS + """
SELECT s.prediction_date, s.ticker, s.current_price AS logged_price, b.close AS snapshot_close,
  b.close / nullif(s.current_price, 0) AS ratio, abs(b.close / nullif(s.current_price, 0) - 1) > 1e-6 AS restated
FROM sequenced s JOIN current_bars b ON b.ticker = s.ticker AND b.trade_date = s.prediction_date
WHERE s.run_seq = 1 AND b.close IS NOT NULL"""

LATEST_MODELS_SQL = """
WITH models AS (SELECT ticker, model_id, max(trained_at) AS trained_at FROM forest_models GROUP BY ALL),
pick AS (SELECT ticker, model_id FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trained_at DESC, model_id DESC) AS rn FROM models)
  WHERE rn = 1)
SELECT DISTINCT ON (m.model_id, m.tree_id) m.ticker, m.model_id, m.tree_id, m.trained_at, m.nodes
FROM forest_models m JOIN pick p ON p.model_id = m.model_id"""

BARS_AS_OF_SQL = CURRENT_BARS_SQL.replace(
    "FROM bar_landing)", "FROM bar_landing WHERE fetched_at <= TIMESTAMPTZ '2026-12-01 00:00:00+00')", 1)

REFERENCE_SQL = {
    "rolling_means": ROLLING_MEANS_SQL,
    "return_features": RETURN_FEATURES_SQL,
    "rsi_14": RSI_14_SQL,
    "session_features": SESSION_FEATURES_SQL,
    "relative_features": RELATIVE_FEATURES_SQL,
    "market_context": MARKET_CONTEXT_SQL,
    "forecast_log_sequenced": FORECAST_LOG_SEQUENCED_SQL,
    "forecast_horizons": FORECAST_HORIZONS_SQL,
    "first_forecasts": FIRST_FORECASTS_SQL,
    "pending_audits": PENDING_AUDITS_SQL,
    "audit_forecasts": AUDIT_FORECASTS_SQL,
    "horizon_summary": HORIZON_SUMMARY_SQL,
    "audit_log_conflicts": AUDIT_LOG_CONFLICTS_SQL,
    "accuracy_by_ticker": ACCURACY_BY_TICKER_SQL,
    "accuracy_by_month": ACCURACY_BY_MONTH_SQL,
    "worst_forecasts": WORST_FORECASTS_SQL,
    "duplicate_forecasts": DUPLICATE_FORECASTS_SQL,
    "latest_logged_forecast": LATEST_LOGGED_FORECAST_SQL,
    "restated_forecasts": RESTATED_FORECASTS_SQL,
    "latest_models": LATEST_MODELS_SQL,
}
