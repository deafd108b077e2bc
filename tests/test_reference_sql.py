"""Every deterministic query equals its reference SQL run in DuckDB, on the small and the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tickwise.plans import audit, features, models
from tickwise.plans.reference_sql import REFERENCE_SQL

QUERIES = {
    "rolling_means": features.rolling_means,
    "return_features": features.return_features,
    "rsi_14": features.rsi_14,
    "session_features": features.session_features,
    "relative_features": features.relative_features,
    "market_context": features.market_context,
    "forecast_log_sequenced": audit.forecast_log_sequenced,
    "forecast_horizons": audit.forecast_horizons,
    "first_forecasts": audit.first_forecasts,
    "pending_audits": audit.pending_audits,
    "audit_forecasts": audit.audit_forecasts,
    "horizon_summary": audit.horizon_summary,
    "audit_log_conflicts": audit.audit_log_conflicts,
    "accuracy_by_ticker": audit.accuracy_by_ticker,
    "accuracy_by_month": audit.accuracy_by_month,
    "worst_forecasts": audit.worst_forecasts,
    "duplicate_forecasts": audit.duplicate_forecasts,
    "latest_logged_forecast": audit.latest_logged_forecast,
    "restated_forecasts": audit.restated_forecasts,
    "latest_models": models.latest_models,
}


def test_every_reference_has_a_query():
    assert set(REFERENCE_SQL) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_on_odd_tables(spark, odd, name):
    assert_same(QUERIES[name](spark, odd), odd, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sf001(spark, sf001, name):
    assert_same(QUERIES[name](spark, sf001), sf001, REFERENCE_SQL[name])
