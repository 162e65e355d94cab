"""Properties that must hold for any input, checked on generated data.

* Money totals are exact decimals, so they do not depend on how the rows are
  partitioned or in which order partial sums are combined.
* The concentration figures equal a brute-force restatement for any set of
  costs, ties and idle staff included.
* Validation counts add up: valid plus invalid equals all events.
"""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spendscope.operators import costs, users
from spendscope.plans import jobs

STAFF_SCHEMA = "email string, full_name string, practice string, level string, location string"
SESSION_SCHEMA = (
    "session_id string, user_email string, started_at timestamp_ntz, ended_at timestamp_ntz, event_count bigint, "
    "total_cost_usd double, total_input_tokens bigint, total_output_tokens bigint"
)
T0 = dt.datetime(2026, 1, 5, 9, 0, 0)


def test_money_totals_do_not_depend_on_partitioning(spark, medium_dir):
    requests = spark.read.parquet(f"{medium_dir}/request_facts.parquet")
    one = sorted(tuple(r) for r in costs.daily_costs(requests.repartition(1)).collect())
    many = sorted(tuple(r) for r in costs.daily_costs(requests.repartition(13, "model")).collect())
    shuffled = sorted(tuple(r) for r in costs.daily_costs(requests.orderBy("cost_usd").repartition(7)).collect())
    assert one == many == shuffled


def _brute_force(costs_by_user: list[float], idle: int):
    values = sorted(costs_by_user + [0.0] * idle)
    n, total = len(values), math.fsum(values)
    active = len(costs_by_user)
    if total == 0:
        gini = 0.0
    else:
        weighted = math.fsum((i + 1) * c for i, c in enumerate(values))
        gini = max(0.0, 2 * weighted / (n * total) - (n + 1) / n)
    pareto, running = 0.0, 0.0
    if total > 0:
        k = 0
        for c in sorted(values, reverse=True):
            if running >= 0.8 * total:
                break
            running += c
            k += 1
        pareto = 100.0 * k / n
    return n, active, gini, pareto, total / max(1, active)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    spend=st.lists(st.sampled_from([0.0, 0.5, 1.0, 2.25, 7.0, 40.0, 300.0]), min_size=1, max_size=25),
    idle=st.integers(min_value=0, max_value=5),
)
def test_concentration_matches_brute_force(spark, spend, idle):
    n_users = len(spend) + idle
    staff = spark.createDataFrame(
        [(f"u{i}@example.com", f"User {i}", "Eng", "L1", "Remote") for i in range(n_users)], STAFF_SCHEMA
    )
    sessions = spark.createDataFrame(
        [(f"s{i}", f"u{i}@example.com", T0, T0 + dt.timedelta(minutes=5), 2, c, 1, 1) for i, c in enumerate(spend)],
        SESSION_SCHEMA,
    )
    row = users.usage_distribution(staff, sessions).first()
    n, active, gini, pareto, per_active = _brute_force(spend, idle)
    assert (row["total_users"], row["active_users"], row["inactive_users"]) == (n, active, n - active)
    assert 0.0 <= row["gini_coefficient"] < 1.0
    assert abs(row["gini_coefficient"] - gini) <= 0.0005 + 1e-9
    assert abs(row["pareto_pct_users_for_80_cost"] - pareto) <= 0.05 + 1e-9
    assert abs(row["avg_cost_per_active_user"] - per_active) <= 0.005 + 1e-9


def test_validation_counts_add_up(spark, odd_dir):
    rows = jobs.validation_stats(spark, odd_dir).collect()
    assert sum(r["event_count"] for r in rows) == rows[0]["total_events"]
    assert rows[0]["valid_events"] + rows[0]["invalid_events"] == rows[0]["total_events"]
    assert len({(r["total_events"], r["valid_events"], r["invalid_events"]) for r in rows}) == 1
