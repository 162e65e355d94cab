"""Forecasts, anomaly flags and the JSON export against numpy restatements."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest

from spendscope.operators import forecast
from spendscope.plans import jobs
from tests.compare import assert_same_rows


def _series(df):
    rows = sorted((r["ds"], r["y"]) for r in df.collect())
    return [d for d, _ in rows], np.array([y for _, y in rows], dtype=float)


def _rows_with_band(ds, y, fit, future_ds, future_fit):
    s = float(np.std(y - fit))
    out = [(d, float(v), max(f, 0.0), max(f - 1.96 * s, 0.0), f + 1.96 * s, False) for d, v, f in zip(ds, y, fit)]
    out += [(d, None, max(f, 0.0), max(f - 1.96 * s, 0.0), f + 1.96 * s, True) for d, f in zip(future_ds, future_fit)]
    return out


def trend_forecast(ds, y, h=14):
    if len(ds) < 7:
        return []
    x = np.array([(d - ds[0]).days for d in ds], dtype=float)
    deg = 1 if len(ds) <= 19 else 2
    coef = np.polyfit(x, y, deg)
    future = [ds[-1] + dt.timedelta(days=i) for i in range(1, h + 1)]
    fx = np.array([(d - ds[0]).days for d in future], dtype=float)
    return _rows_with_band(ds, y, np.polyval(coef, x), future, np.polyval(coef, fx))


def weekday_forecast(ds, y, h=14):
    if len(ds) < 14:
        return trend_forecast(ds, y, h)
    x = np.array([(d - ds[0]).days for d in ds], dtype=float)
    wd = np.array([d.weekday() for d in ds])
    mx = {w: x[wd == w].mean() for w in set(wd)}
    my = {w: y[wd == w].mean() for w in set(wd)}
    dx = x - np.array([mx[w] for w in wd])
    dy = y - np.array([my[w] for w in wd])
    b = (dx * dy).sum() / (dx * dx).sum()
    fit = np.array([my[w] for w in wd]) + b * dx
    future = [ds[-1] + dt.timedelta(days=i) for i in range(1, h + 1)]
    ffit = []
    for d in future:
        w = d.weekday()
        mxw, myw = (mx[w], my[w]) if w in mx else (x.mean(), y.mean())
        ffit.append(myw + b * ((d - ds[0]).days - mxw))
    return _rows_with_band(ds, y, fit, future, np.array(ffit))


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_forecast_costs_matches_polyfit(spark, request, folder):
    base = request.getfixturevalue(folder)
    ds, y = _series(jobs.daily_cost_series(spark, base))
    assert_same_rows(jobs.forecast_costs(spark, base).collect(), trend_forecast(ds, y), digits=5)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_seasonal_forecast_matches_weekday_model(spark, request, folder):
    base = request.getfixturevalue(folder)
    ds, y = _series(jobs.daily_cost_series(spark, base))
    assert_same_rows(jobs.seasonal_forecast(spark, base).collect(), weekday_forecast(ds, y), digits=5)


def test_short_series_fall_back_or_vanish(spark):
    start = dt.date(2026, 1, 1)
    for n, expect_rows in [(5, 0), (9, 9 + 3), (16, 16 + 3)]:
        ds = [start + dt.timedelta(days=2 * i) for i in range(n)]
        y = [float(i % 4) + 0.5 * i for i in range(n)]
        series = spark.createDataFrame(list(zip(ds, y)), "ds date, y double")
        got = forecast.seasonal_forecast(series, horizon=3).collect()
        assert len(got) == expect_rows
        assert_same_rows(got, weekday_forecast(ds, np.array(y), 3), digits=6)


def test_keyed_forecast_treats_each_series_alone(spark):
    start = dt.date(2026, 3, 1)
    rows, expected = [], []
    for key, n, slope in [("a", 25, 1.0), ("b", 10, -0.5), ("c", 4, 2.0)]:
        ds = [start + dt.timedelta(days=i + (i // 5)) for i in range(n)]
        y = np.array([10 + slope * i + (i % 3) for i in range(n)], dtype=float)
        rows += [(key, d, float(v)) for d, v in zip(ds, y)]
        expected += [r + (key,) for r in trend_forecast(ds, y, 5)]
    series = spark.createDataFrame(rows, "model string, ds date, y double")
    got = forecast.forecast_costs(series, horizon=5, keys=["model"]).collect()
    assert_same_rows(got, expected, digits=6)


def test_horizon_is_bounded(spark):
    series = spark.createDataFrame([(dt.date(2026, 1, 1), 1.0)], "ds date, y double")
    with pytest.raises(ValueError):
        forecast.forecast_costs(series, horizon=61)


def test_forecast_export_round_trip(spark, medium_dir):
    rows = {r["ds"]: r for r in jobs.forecast_costs(spark, medium_dir).collect()}
    records = [json.loads(r["record"]) for r in jobs.forecast_export(spark, medium_dir).collect()]
    assert len(records) == len(rows)
    for rec in records:
        assert set(rec) == {"ds", "y", "yhat", "yhat_lower", "yhat_upper", "is_forecast"}
        row = rows[dt.date.fromisoformat(rec["ds"])]
        assert rec["is_forecast"] == row["is_forecast"]
        for k in ("y", "yhat", "yhat_lower", "yhat_upper"):
            if row[k] is None:
                assert rec[k] is None
            else:
                assert rec[k] == pytest.approx(row[k], rel=1e-9, abs=1e-9)


def test_anomaly_flags_follow_centred_window(spark):
    start = dt.date(2026, 2, 1)
    y = [10.0, 11.0, 9.0, 10.0, 12.0, 10.0, 60.0, 10.0, 11.0, 9.0, 10.0, 0.5, 10.0, 11.0]
    series = spark.createDataFrame([(start + dt.timedelta(days=i), v) for i, v in enumerate(y)], "ds date, y double")
    got = {r["ds"]: r for r in forecast.detect_anomalies(series, threshold=2.0).collect()}
    arr = np.array(y)
    for i, d in enumerate(start + dt.timedelta(days=k) for k in range(len(y))):
        win = arr[max(0, i - 3): i + 4]
        mean = win.mean()
        std = win.std(ddof=1) if len(win) > 1 else float("nan")
        z = (arr[i] - mean) / max(std, 0.001)
        assert got[d]["z_score"] == pytest.approx(z, rel=1e-6, abs=1e-3)
        assert got[d]["is_anomaly"] == (abs(z) > 2.0)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_seasonal_forecast_by_practice_treats_each_practice_alone(spark, request, folder):
    import duckdb

    base = request.getfixturevalue(folder)
    rows = duckdb.sql(f"""
        SELECT s.practice, CAST(r.timestamp AS DATE) AS ds, SUM(CAST(r.cost_usd AS DECIMAL(38,10)))::DOUBLE AS y
        FROM read_parquet('{base}/request_facts.parquet') r JOIN read_parquet('{base}/staff.parquet') s
          ON r.user_email = s.email
        GROUP BY 1, 2 ORDER BY 1, 2""").fetchall()
    series: dict = {}
    for practice, ds, y in rows:
        series.setdefault(practice, []).append((ds, y))
    expected = []
    for practice, points in series.items():
        ds = [d for d, _ in points]
        y = np.array([v for _, v in points])
        expected += [r + (practice,) for r in weekday_forecast(ds, y)]
    got = jobs.seasonal_forecast_by_practice(spark, base).collect()
    assert_same_rows(got, expected, digits=5)
