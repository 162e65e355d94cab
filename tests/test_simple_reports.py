"""Reports by day, model, staff group and tool against plain Python over the same rows."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from spendscope.plans import jobs
from tests.compare import assert_same_rows
from tests.ingest_oracle import read_rows


def grouped(rows: list[dict], key) -> dict:
    found = defaultdict(list)
    for row in rows:
        found[key(row)].append(row)
    return found


def even(value: float, digits: int) -> float:
    """Rounded as it is shown, ties to even."""
    return round(value * 10**digits) / 10**digits


def percent(part: int, whole: int) -> float:
    """One digit, ties away from zero."""
    return float(Decimal(repr(100.0 * part / whole)).quantize(Decimal("0.1"), ROUND_HALF_UP))


def mean(values: list) -> float:
    return math.fsum(values) / len(values)


def usage(rows: list[dict]) -> tuple:
    """Requests, cost, and both token totals."""
    return len(rows), math.fsum(r["cost_usd"] for r in rows), sum(r["input_tokens"] for r in rows), sum(r["output_tokens"] for r in rows)


def expected_costs(base: str) -> dict[str, list[tuple]]:
    requests, staff = read_rows(base, "request_facts"), {r["email"]: r for r in read_rows(base, "staff")}
    found = defaultdict(list)
    trailing, running = [], 0.0
    for date, rows in sorted(grouped(requests, lambda r: r["timestamp"].date()).items()):
        n, cost, tokens_in, tokens_out = usage(rows)
        found["daily_costs"].append((date, n, cost, tokens_in, tokens_out, cost / n, mean([r["duration_ms"] for r in rows])))
        trailing.append((cost, tokens_in + tokens_out))
        running += cost
        costs = [mean([c for c, _ in trailing[-days:]]) for days in (7, 14)]
        found["cost_trends"].append((*found["daily_costs"][-1], *costs, running))
        found["token_trends"].append((*found["daily_costs"][-1], trailing[-1][1], mean([t for _, t in trailing[-7:]])))
    for model, rows in grouped(requests, lambda r: r["model"]).items():
        n, cost, tokens_in, tokens_out = usage(rows)
        row = (model, n, cost, cost / n, tokens_in, tokens_out, mean([r["duration_ms"] for r in rows]))
        tokens = tokens_in + tokens_out
        share, price = even(100 * cost / running, 1), even(1000 * cost / tokens, 4) if tokens else None
        found["cost_by_model"].append(row)
        found["model_comparison"].append((*row, share, tokens, price))
        found["model_report"].append((model, n, even(cost, 2), even(cost / n, 4), share, price))
    for attribute in ("practice", "level"):
        known = [r for r in requests if r["user_email"] in staff]
        for value, rows in grouped(known, lambda r: staff[r["user_email"]][attribute]).items():
            n, cost, *_ = usage(rows)
            users = len({r["user_email"] for r in rows})
            found[f"cost_by_{attribute}"].append((value, n, cost, cost / n, users))
            if attribute == "level":
                found["level_comparison"].append((value, n, cost, cost / n, users, even(cost / users, 2)))
    return found


def expected_tools(base: str) -> dict[str, list[tuple]]:
    found = defaultdict(list)
    for tool, rows in grouped(read_rows(base, "tool_facts"), lambda r: r["tool_name"]).items():
        decisions, results = ([r for r in rows if r["event_type"] == kind] for kind in ("decision", "result"))
        accepted, rejected = (sum(r["decision"] == verdict for r in decisions) for verdict in ("accept", "reject"))
        successes = sum(r["success"] is True for r in results)
        counts = (tool, len(rows), len(decisions), accepted, rejected, len(results), successes)
        rates = tuple(even(100 * (a / max(b, 1)), 1) for a, b in ((accepted, len(decisions)), (successes, len(results))))
        found["tool_popularity"].append(counts)
        found["tool_overview"].append((*counts, *rates))
        found["tool_report"].append((*counts[:5], *rates))
        if results:
            times = [r["duration_ms"] for r in results if r["duration_ms"] is not None]
            rate = percent(successes, len(results))
            found["tool_success_rates"].append((tool, len(results), successes, rate))
            if times:
                found["tool_durations"].append((tool, len(times), mean(times), max(times)))
            found["tool_efficiency"].append((tool, len(times), mean(times) if times else 0.0, max(times, default=0), len(results), successes, rate))
    slowest = max(row[2] for row in found["tool_efficiency"])
    scored = [(*row, even(row[6] * (1 - row[2] / slowest), 1) if slowest > 0 else row[6]) for row in found["tool_efficiency"]]
    found["tool_efficiency"] = scored
    found["fastest_tools"] = sorted((row for row in scored if row[2] > 0), key=lambda row: (row[2], row[0]))[:15]
    found["top_tools"] = sorted(found["tool_overview"], key=lambda row: (-row[1], row[0]))[:15]
    return found


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("expected", [expected_costs, expected_tools])
def test_reports_equal_plain_python(spark, request, folder, expected):
    base = request.getfixturevalue(folder)
    for name, rows in expected(base).items():
        found = getattr(jobs, name)(spark, base).collect()
        try:
            assert_same_rows(found, rows)
        except AssertionError as difference:
            raise AssertionError(f"{name}: {difference}") from None


@pytest.mark.parametrize(
    ("name", "column", "falling"),
    [
        ("daily_costs", "date", False),
        ("cost_trends", "date", False),
        ("cost_by_model", "total_cost", True),
        ("model_comparison", "total_cost", True),
        ("cost_by_practice", "total_cost", True),
        ("cost_by_level", "level", False),
        ("tool_popularity", "total_events", True),
        ("tool_success_rates", "success_rate", False),
        ("tool_durations", "avg_duration_ms", True),
        ("tool_efficiency", "efficiency_score", True),
        ("top_tools", "total_events", True),
        ("fastest_tools", "avg_duration_ms", False),
    ],
)
def test_reports_are_in_order(spark, medium_dir, name, column, falling):
    values = [row[column] for row in getattr(jobs, name)(spark, medium_dir).collect()]
    assert values == sorted(values, reverse=falling)
