"""Worked examples with exact expected figures, on small tables built here.

Each case pins one rule that is easy to get subtly wrong: rounding mode,
timestamp shapes, text typing, natural level order, the centred anomaly
window, growth halves, forecast floors and concentration measures.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spendscope.functions.typing import decimal_or, event_time, integer_or, true_text
from spendscope.operators import costs, forecast, tools, users

STAFF_SCHEMA = "email string, full_name string, practice string, level string, location string"
SESSION_SCHEMA = (
    "session_id string, user_email string, started_at timestamp_ntz, ended_at timestamp_ntz, event_count bigint, "
    "total_cost_usd double, total_input_tokens bigint, total_output_tokens bigint"
)
TOOL_SCHEMA = (
    "session_id string, user_email string, timestamp timestamp_ntz, event_type string, tool_name string, "
    "decision string, decision_source string, success boolean, duration_ms bigint"
)
REQUEST_SCHEMA = (
    "session_id string, user_email string, timestamp timestamp_ntz, model string, input_tokens bigint, "
    "output_tokens bigint, cache_read_tokens bigint, cache_creation_tokens bigint, cost_usd double, duration_ms bigint"
)
T0 = dt.datetime(2026, 1, 5, 9, 0, 0)


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_integer_decimal_and_boolean_text(spark):
    df = _one_col(spark, ["42", "abc", None, "", " 42 ", "+7", "3.7", "99999999999999999999"])
    assert [r[0] for r in df.select(integer_or(F.col("v"))).collect()] == [42, 0, 0, 0, 42, 7, 0, 0]
    assert [r[0] for r in df.select(integer_or(F.col("v"), 5)).collect()][3] == 5
    df = _one_col(spark, ["3.14", "abc", None, "1e-3", " 2.5 ", "nan", "inf"])
    assert [r[0] for r in df.select(decimal_or(F.col("v"))).collect()] == [3.14, 0.0, 0.0, 0.001, 2.5, 0.0, 0.0]
    df = _one_col(spark, ["true", "false", "TRUE", "True", "abc", "1", "yes", None])
    assert [r[0] for r in df.select(true_text(F.col("v"))).collect()] == [True, False, True, True, False, False,
                                                                            False, False]


def test_event_timestamp_shapes(spark):
    df = _one_col(spark, ["2026-12-05T10:30:45Z", "2026-12-05T10:30:45.1234567Z", "2026-12-05T10:30:45.1Z",
                          "2026-1-5T9:3:4.000001Z", "2026-02-30T10:00:00.0Z", "2026-12-05 10:30:45.1Z", None])
    got = [r[0] for r in df.select(event_time(F.col("v"))).collect()]
    assert got == [None, None, dt.datetime(2026, 12, 5, 10, 30, 45, 100000), dt.datetime(2026, 1, 5, 9, 3, 4, 1),
                   None, None, None]


def _tool_rows(name, results, successes, duration):
    return [("s", "u", T0, "result", name, None, None, i < successes, duration) for i in range(results)]


def test_success_rate_rounding_differs_by_report(spark):
    df = spark.createDataFrame(_tool_rows("Read", 16, 1, 10), TOOL_SCHEMA)
    assert tools.tool_success_rates(df).first()["success_rate"] == 6.3
    assert tools.tool_overview(df).first()["success_rate"] == 6.2


def test_tool_efficiency_scores(spark):
    rows = _tool_rows("Read", 40, 38, 50) + _tool_rows("Bash", 30, 27, 2000) + _tool_rows("Edit", 20, 16, 500)
    got = {r["tool_name"]: r["efficiency_score"] for r in tools.tool_efficiency(spark.createDataFrame(rows, TOOL_SCHEMA))
           .collect()}
    assert got == {"Read": 92.6, "Edit": 60.0, "Bash": 0.0}


def _staff(spark, n, levels=None):
    rows = [(f"u{i}@example.com", f"User {i}", "Eng" if i % 2 else "Ops", (levels or ["L1"])[i % len(levels or ["L1"])],
             "Remote") for i in range(n)]
    return spark.createDataFrame(rows, STAFF_SCHEMA)


def _sessions(spark, costs_by_user, minutes=None):
    rows = []
    for i, c in enumerate(costs_by_user):
        length = dt.timedelta(minutes=(minutes[i] if minutes else 1))
        rows.append((f"s{i}", f"u{i}@example.com", T0, T0 + length, 3, float(c), 10, 5))
    return spark.createDataFrame(rows, SESSION_SCHEMA)


def test_usage_distribution_concentration(spark):
    spend = [1, 2, 4, 8, 16, 32, 64, 128, 256, 512]
    row = users.usage_distribution(_staff(spark, 10), _sessions(spark, spend)).first()
    assert (row["active_users"], row["inactive_users"]) == (10, 0)
    # The ranks times the costs add up to 9217, the costs to 1023; three users make up 80% of these.
    assert row["gini_coefficient"] == round(2 * 9217 / (10 * 1023) - 1.1, 3) == 0.702
    assert row["pareto_pct_users_for_80_cost"] == 30.0
    assert row["avg_cost_per_active_user"] == 102.3
    top = users.power_users(_staff(spark, 10), _sessions(spark, spend), top_n=5).collect()
    assert [r["total_cost"] for r in top] == [512.0, 256.0, 128.0, 64.0, 32.0]


def test_idle_staff_give_zero_concentration(spark):
    empty = spark.createDataFrame([], SESSION_SCHEMA)
    row = users.usage_distribution(_staff(spark, 10), empty).first()
    assert (row["total_users"], row["active_users"], row["gini_coefficient"], row["pareto_pct_users_for_80_cost"]) == (
        10, 0, 0.0, 0.0)


def test_session_duration_figures(spark):
    stats = users.session_stats(_sessions(spark, [1, 1, 1, 1], minutes=[1, 2, 5, 10]), _staff(spark, 4))
    row = users.session_duration_stats(stats).first()
    assert (row["mean_duration_min"], row["median_duration_min"], row["p90_duration_min"], row["max_duration_min"],
            row["total_sessions"]) == (4.5, 3.5, 8.5, 10.0, 4)


def _requests(spark, rows):
    return spark.createDataFrame(
        [(f"s{i}", email, T0, model, tin, tout, 0, 0, float(cost), 100) for i, (email, model, tin, tout, cost)
         in enumerate(rows)], REQUEST_SCHEMA)


def test_level_orders(spark):
    staff = _staff(spark, 4, levels=["L1", "L2", "L10", "X"])
    reqs = _requests(spark, [(f"u{i}@example.com", "m", 1, 1, 1.0) for i in range(4)])
    by_level = costs.cost_by_level(reqs, staff)
    assert [r["level"] for r in by_level.collect()] == ["L1", "L10", "L2", "X"]
    assert [r["level"] for r in users.level_comparison(by_level).collect()] == ["L1", "L2", "L10", "X"]


def test_model_shares_and_zero_token_model(spark):
    reqs = _requests(spark, [("u0@example.com", "a", 2000, 1000, 4), ("u0@example.com", "b", 6000, 1000, 9),
                             ("u0@example.com", "c", 700, 200, 2), ("u0@example.com", "z", 0, 0, 1)])
    got = {r["model"]: r for r in costs.model_comparison(reqs).collect()}
    assert got["a"]["cost_per_1k_tokens"] == 1.3333
    assert got["b"]["cost_per_1k_tokens"] == 1.2857
    assert got["c"]["cost_per_1k_tokens"] == 2.2222
    assert got["z"]["cost_per_1k_tokens"] is None
    assert sum(r["cost_share_pct"] for r in got.values()) == pytest.approx(100.0, abs=0.2)


def _series(spark, ys, start=dt.date(2026, 1, 5)):
    return spark.createDataFrame([(start + dt.timedelta(days=i), float(y)) for i, y in enumerate(ys)],
                                 "ds date, y double")


def test_single_spike(spark):
    series = _series(spark, [100 if i == 10 else 10 for i in range(21)])
    flagged = [r for r in forecast.detect_anomalies(series, 2.0).collect() if r["is_anomaly"]]
    assert len(flagged) == 1 and flagged[0]["anomaly_type"] == "spike"
    assert flagged[0]["z_score"] == pytest.approx(2.2678, abs=1e-4)
    assert not [r for r in forecast.detect_anomalies(series, 2.3).collect() if r["is_anomaly"]]


def test_growth_figures(spark):
    row = forecast.usage_growth(_series(spark, range(1, 15))).first()
    assert (row["daily_avg_cost"], row["first_half_daily_avg"], row["second_half_daily_avg"], row["growth_rate_pct"],
            row["projected_monthly_cost"], row["weekly_avg_cost"]) == (7.5, 4.0, 11.0, 175.0, 225.0, 52.5)


def test_forecast_degree_by_length_and_floors(spark):
    assert forecast.forecast_costs(_series(spark, range(6)), horizon=3).count() == 0
    for n in (7, 19, 20):
        assert forecast.forecast_costs(_series(spark, [5.0 + i for i in range(n)]), horizon=3).count() == n + 3
    falling = forecast.forecast_costs(_series(spark, [19 - i for i in range(20)]), horizon=5).collect()
    future = [r for r in falling if r["is_forecast"]]
    assert all(r["yhat"] == 0.0 and r["yhat_lower"] == 0.0 for r in future)
    assert all(r["yhat_upper"] < 0 for r in future)


def test_jsonl_files_become_ordered_lines(spark, scratch):
    from spendscope.sources.logs import read_jsonl_lines, read_log_batches

    # Made-up log files: a valid batch, a blank line, a broken line and a list.
    folder = f"{scratch}/logs"
    os.makedirs(folder)
    with open(f"{folder}/a.jsonl", "w", encoding="utf-8") as f:
        f.write('{"logEvents": [{"id": "1", "message": "{}"}, {"id": "2", "message": ""}]}\n')
        f.write("   \n")
        f.write('{"logEvents": [\n')
    with open(f"{folder}/b.jsonl", "w", encoding="utf-8") as f:
        f.write("[]\n")
        f.write('{"messageType": "CONTROL_MESSAGE"}\n')
    lines = read_jsonl_lines(spark, folder)
    got = sorted((r["file_name"].rsplit("/", 1)[-1], r["line"]) for r in lines.collect())
    assert len(got) == 5 and got[0][0] == "a.jsonl"
    ids = {(r["file_name"].rsplit("/", 1)[-1], r["line"]): r["line_id"] for r in lines.collect()}
    assert len(set(ids.values())) == 5
    batches = sorted((r["parsed"], r["n_log_events"]) for r in read_log_batches(lines).collect())
    assert batches == [(False, None), (False, None), (True, 0), (True, 2)]


def test_directory_csv_binds_columns_by_name(spark, scratch):
    from spendscope.sources.directory import read_directory_csv, read_employees

    # Made-up directory: columns reordered, one missing, padded values.
    path = f"{scratch}/staff.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("level,email,full_name,cost_center,location\n")
        f.write(" L3 ,\tAna@Example.com ,Ana Lima,cc1,Lisbon\n")
        f.write("L5,bo@example.com,,cc2,\n")
    rows = [tuple(r) for r in read_employees(read_directory_csv(spark, path)).collect()]
    assert sorted(rows) == [("Ana@Example.com", "Ana Lima", "", "L3", "Lisbon"), ("bo@example.com", "", "", "L5", "")]
