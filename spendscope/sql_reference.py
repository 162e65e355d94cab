"""Plain-SQL statements of forecasts, anomaly flags and growth figures, by query name.

Each statement lives next to the operator it describes. They read tables named
``staff`` and ``request_facts`` and are written for DuckDB, so the tests can check the
operators against an independent engine.
"""

from __future__ import annotations

from spendscope.operators import forecast


def by_query() -> dict[str, str]:
    return {
        "detect_anomalies": forecast.DETECT_ANOMALIES_SQL,
        "detect_anomalies_by_user": forecast.DETECT_ANOMALIES_BY_USER_SQL,
        "anomaly_details": forecast.ANOMALY_DETAILS_SQL,
        "usage_growth": forecast.USAGE_GROWTH_SQL,
        "usage_growth_by_model": forecast.USAGE_GROWTH_BY_MODEL_SQL,
        "usage_growth_by_practice": forecast.USAGE_GROWTH_BY_PRACTICE_SQL,
        "forecast_costs": forecast.FORECAST_COSTS_SQL,
        "forecast_costs_by_model": forecast.FORECAST_COSTS_BY_MODEL_SQL,
    }
