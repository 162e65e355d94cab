"""Billing, cost drivers, user segments and display tables against plain Python. People and costs are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from spendscope.operators import billing, drivers, reports, segments
from spendscope.plans import jobs
from tests.compare import assert_same_rows

DAY = dt.datetime(2026, 12, 5, 23, 0)


def test_cost_arrival(spark):
    rows = [
        ("logs/2026/12/05/a.jsonl", DAY, 1.0),
        ("logs/2026/12/07/a.jsonl", DAY, 5.0),
        ("logs/2026/12/07/b.jsonl", DAY, 2.0),
        ("old/logs/2026/12/04/b.jsonl", DAY, 2.0),
        ("logs/2026/02/30/b.jsonl", DAY, 8.0),
        ("other.jsonl", DAY, 4.0),
    ]
    found = billing.cost_arrival(spark.createDataFrame(rows, "file_name string, timestamp timestamp_ntz, cost_usd double"))
    assert_same_rows(found.collect(), [(-1, 1, 2.0, 20.0), (0, 1, 1.0, 30.0), (2, 2, 7.0, 100.0), (None, 2, 12.0, None)])
    free = spark.createDataFrame([(*rows[0][:2], 0.0)], "file_name string, timestamp timestamp_ntz, cost_usd double")
    assert tuple(billing.cost_arrival(free).first()) == (0, 1, 0.0, None)


def test_cost_center_chargeback(spark):
    people = [("a@x", "C1"), (" a@x\t", "C1 "), ("b@x", "C1"), ("b@x", "C2"), ("c@x", ""), ("c@x", "C2"), ("d@x", None), ("", "C9"), (None, "C9")]
    january, may = dt.datetime(2026, 1, 31, 23), dt.datetime(2026, 5, 1)
    rows = [("a@x", january, 1.0), ("a@x", january, 1.0), ("a@x", may, 2.0), ("b@x", may, 4.0), ("c@x", may, 8.0)]
    rows += [("d@x", may, 16.0), ("A@x", may, 32.0), ("", may, 64.0), (None, may, 128.0)]
    found = billing.cost_center_chargeback(
        spark.createDataFrame(rows, "user_email string, timestamp timestamp_ntz, cost_usd double"),
        spark.createDataFrame(people, "email string, cost_center string"),
    )
    first, fifth = dt.date(2026, 1, 1), dt.date(2026, 5, 1)
    expected = [(first, "C1", 2, 1, 2.0), (fifth, "C1", 1, 1, 2.0), (fifth, "C2", 1, 1, 8.0), (fifth, None, 5, 4, 244.0)]
    assert_same_rows(found.collect(), expected)


@pytest.mark.parametrize("name", ["cost_arrival", "cost_center_chargeback"])
def test_billing_accounts_for_all_cost(spark, odd_dir, name):
    whole = jobs.daily_spend_from_logs(spark, odd_dir).collect()
    rows = getattr(jobs, name)(spark, odd_dir).collect()
    assert sum(r["request_count"] for r in rows) == sum(r["request_count"] for r in whole)
    assert sum(r["total_cost"] for r in rows) == pytest.approx(sum(r["total_cost"] for r in whole))


def test_cost_growth_drivers(spark):
    rng = random.Random(1)
    staff = [("u0", "Web"), ("u1", ""), ("u2", "Web")]
    rows = []
    for day in rng.sample(range(40), 15):
        for _ in range(rng.randint(1, 6)):
            model = rng.choice("mn" if day < 25 else "mnz")
            rows.append((rng.choice(["u0", "u1", "u2", "gone"]), model, DAY + dt.timedelta(day), rng.random()))
    requests = spark.createDataFrame(rows, "user_email string, model string, timestamp timestamp_ntz, cost_usd double")
    people = spark.createDataFrame(staff, "email string, practice string")
    dates = sorted({r[2].date() for r in rows})
    early, figures = set(dates[:7]), defaultdict(lambda: np.zeros(4))
    for user, model, at, cost in rows:
        late = at.date() not in early
        figures[dict(staff).get(user), model] += np.array([cost, 1, 0, 0] if not late else [0, 0, cost, 1]) / (8 if late else 7)
    growth = sum(x[3] for x in figures.values()) / sum(x[1] for x in figures.values())
    expected = []
    for key, (c1, r1, c2, r2) in figures.items():
        effects = (c1 * (growth - 1), (r2 - r1 * growth) * c1 / r1, c2 - r2 * c1 / r1) if r1 else (0.0, c2, 0.0)
        expected.append((*key, c1, c2, *effects))
    found = drivers.cost_growth_drivers(requests, people).collect()
    assert_same_rows(found, [tuple(x if isinstance(x, str | None) else float(x) for x in row) for row in expected])
    for r in found:
        assert r["growth_effect"] + r["mix_effect"] + r["rate_effect"] == pytest.approx(r["second_half_daily_cost"] - r["first_half_daily_cost"])
    assert drivers.cost_growth_drivers(requests.where(f"date(timestamp) < date'{dates[13]}'"), people).count() == 0


def test_model_prices_are_found_again(spark):
    rng = random.Random(2)
    prices = {"a": (3e-6, 15e-6, 3e-7, 4e-6), "b": (1e-6, 0.0, 1e-7, 0.0)}
    rows = []
    for model, price in prices.items():
        for _ in range(50):
            tokens = [rng.randrange(10**6) for _ in range(4)]
            rows.append((model, *tokens, sum(n * p for n, p in zip(tokens, price, strict=True))))
    rows += [("few", 1, 2, 3, 4, 5.0)] * 9 + [("unused", rng.randrange(99), 1, rng.randrange(99), 0, 0.0) for _ in range(9)]
    found = drivers.model_switch_costs(spark.createDataFrame(rows, "model string, input_tokens long, output_tokens long, cache_read_tokens long, cache_creation_tokens long, cost_usd double"))
    found = {(r["model"], r["other_model"]): r for r in found.collect()}
    assert set(found) == set(product(["a", "b", "few", "unused"], "ab"))
    for (model, other), r in found.items():
        mine = [row for row in rows if row[0] == model]
        cost = sum(row[5] for row in mine)
        switched = sum(n * p for row in mine for n, p in zip(row[1:5], prices[other], strict=True))
        assert (r["request_count"], r["total_cost"]) == (len(mine), pytest.approx(cost))
        assert r["switched_cost"] == pytest.approx(switched, rel=1e-8)
        assert r["saving_pct"] == (pytest.approx(100 * (cost - switched) / cost, abs=1e-6) if cost else None)


def test_no_price_is_below_zero():
    rng = np.random.default_rng(3)
    for _ in range(200):
        tokens, costs = rng.integers(0, 50, (12, 4)), rng.normal(size=12) * 9
        found = drivers.least_squares_prices([[int(x) for x in row] for row in tokens.T @ tokens], [float(x) for x in tokens.T @ costs])

        def error(prices, tokens=tokens, costs=costs):
            return ((tokens @ prices - costs) ** 2).sum()

        assert min(found) >= 0
        # No small step that stays at or above zero lowers the error.
        for step in np.vstack([np.eye(4), -np.eye(4), rng.normal(size=(20, 4))]) * 1e-4:
            assert error(np.maximum(np.array(found) + step, 0)) >= error(np.array(found)) - 1e-9


def test_users_are_nearest_to_their_own_segment(spark, medium_dir):
    rows = jobs.user_segments(spark, medium_dir).collect()
    sessions = spark.read.parquet(f"{medium_dir}/session_facts.parquet").collect()
    prompts = spark.read.parquet(f"{medium_dir}/prompt_facts.parquet").collect()
    spent, chats, asked = defaultdict(float), defaultdict(int), defaultdict(int)
    for s in sessions:
        spent[s["user_email"]] += s["total_cost_usd"]
        chats[s["user_email"]] += 1
    for p in prompts:
        asked[p["user_email"]] += 1
    assert {r["user_email"]: r["sessions"] for r in rows} == chats
    for r in rows:
        assert r["cost_per_session"] == pytest.approx(spent[r["user_email"]] / r["sessions"])
        assert r["prompts_per_session"] == pytest.approx(asked[r["user_email"]] / r["sessions"])
    points = np.log1p(np.array([tuple(r)[1:5] for r in rows], dtype=float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    own = np.array([r["segment"] for r in rows]) - 1
    means = np.array([points[own == i].mean(axis=0) for i in range(4)])
    distances = ((points[:, None] - means) ** 2).sum(axis=2)
    assert (distances[np.arange(len(rows)), own] <= distances.min(axis=1) + 1e-9).all()
    costs = [sum(spent[r["user_email"]] for r in rows if r["segment"] == i) for i in (1, 2, 3, 4)]
    assert costs == sorted(costs, reverse=True)


def test_few_different_users_make_few_segments(spark):
    sessions = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 9.0)], "user_email string, total_cost_usd double")
    none = spark.createDataFrame([], "user_email string, event_type string")
    found = {r["user_email"]: r["segment"] for r in segments.user_segments(sessions, none, none).collect()}
    assert found == {"a": 2, "b": 2, "c": 1}
    assert {r["segment"] for r in segments.user_segments(sessions.where("total_cost_usd = 1"), none, none).collect()} == {1}
    assert segments.user_segments(sessions.limit(0), none, none).collect() == []


def test_display_tables_in_cells(spark, odd_dir):
    cells = defaultdict(dict)
    for r in jobs.report_tables(spark, odd_dir).collect():
        value = r["text_value"] if r["number_value"] is None else r["number_value"]
        cells[r["report"], r["row_no"]][r["column_no"], r["column_name"]] = value
    for name in ("model_report", "tool_report", "user_report", "error_report"):
        table = getattr(jobs, name)(spark, odd_dir)
        rows = table.collect()
        assert len([1 for report, _ in cells if report == name]) == len(rows)
        for i, row in enumerate(rows, 1):
            assert cells[name, i] == {(k, column): row[column] for k, column in enumerate(table.columns, 1)}


def test_rows_are_numbered_over_many_tasks(spark):
    shuffled = spark.range(5000, numPartitions=7).selectExpr("(id * 37) % 5000 as x")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = reports.numbered(shuffled.orderBy("x")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert all(r["row_no"] == r["x"] + 1 for r in rows) and len(rows) == 5000
