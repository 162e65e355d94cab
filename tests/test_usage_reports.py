"""Reports on staff, sessions, activity and errors against plain Python over the same rows."""

from __future__ import annotations

import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from spendscope.plans import jobs
from tests.compare import assert_same_rows
from tests.ingest_oracle import read_rows
from tests.test_simple_reports import even, grouped


def total(rows: list[dict], column: str) -> float | int:
    """The exact sum; costs count as the decimal numbers that they are shown as."""
    values = [r[column] for r in rows if r[column] is not None]
    return float(sum(Decimal(repr(v)) for v in values)) if any(isinstance(v, float) for v in values) else sum(values)


def expected_activity(base: str) -> dict[str, list[dict]]:
    requests = read_rows(base, "request_facts")

    def by(**keys) -> list[dict]:
        """Requests and cost for each combination of ``keys``."""
        groups = grouped(requests, lambda r: tuple(key(r) for key in keys.values()))
        return [dict(zip(keys, values, strict=True)) | {"request_count": len(rows), "total_cost": total(rows, "cost_usd"), "rows": rows} for values, rows in groups.items()]

    def without(row: dict, *names: str) -> dict:
        return {name: value for name, value in row.items() if name not in names}

    def date(row: dict):
        return row["timestamp"].date()

    weekdays = [without(r, "rows") for r in by(day_of_week=lambda r: r["timestamp"].isoweekday() % 7)]
    days = by(ds=date)
    return {
        "hourly_activity": [without(r, "rows") for r in by(hour=lambda r: r["timestamp"].hour)],
        "weekday_activity": weekdays,
        "weekday_activity_named": [r | {"day_name": ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"][r["day_of_week"]]} for r in weekdays],
        "daily_cost_series": [{"ds": r["ds"], "y": r["total_cost"]} for r in days],
        "daily_usage_series": [{"ds": r["ds"], "y": r["request_count"]} for r in days],
        "model_daily_usage": [without(r, "rows") for r in by(date=date, model=lambda r: r["model"])],
        "user_daily_costs": [
            without(r, "rows") | {f"total_{kind}_tokens": total(r["rows"], f"{kind}_tokens") for kind in ("input", "output")}
            for r in by(user_email=lambda r: r["user_email"], date=date)
        ],
    }


def expected_overview(base: str) -> dict[str, list[dict]]:
    names = ("staff", "session_facts", "request_facts", "tool_facts", "prompt_facts", "error_facts")
    staff, sessions, requests, tools, prompts, errors = (read_rows(base, name) for name in names)
    cost, tokens = total(requests, "cost_usd"), [total(requests, f"{kind}_tokens") for kind in ("input", "output")]
    summary = {
        "total_users": len(staff),
        "total_sessions": len(sessions),
        "total_api_requests": len(requests),
        "total_cost_usd": cost,
        "total_input_tokens": tokens[0],
        "total_output_tokens": tokens[1],
        "total_tool_events": len(tools),
        "total_prompts": len(prompts),
        "total_errors": len(errors),
        "date_range_start": min(s["started_at"] for s in sessions),
        "date_range_end": max(s["ended_at"] for s in sessions),
    }
    ratios = {
        "total_tokens": sum(tokens),
        "avg_cost_per_session": cost / len(sessions),
        "avg_cost_per_user": cost / len(staff),
        "avg_tokens_per_session": sum(tokens) / len(sessions),
        "avg_sessions_per_user": len(sessions) / len(staff),
        "error_rate": 100 * len(errors) / len(requests),
    }
    per_error = Counter(e["error"] for e in errors)
    counts = Counter((e["error"], e["status_code"]) for e in errors)
    days = Counter(e["timestamp"].date() for e in errors)
    return {
        "summary_stats": [summary],
        "overview_kpis": [summary | ratios],
        "error_summary": [{"error": e, "status_code": s, "error_count": n} for (e, s), n in counts.items()],
        "error_report": [{"Error": e, "Status": s, "Count": n} for (e, s), n in counts.items()],
        "error_share": [{"error": e, "error_count": n, "share_pct": 100 * n / len(errors)} for e, n in per_error.items()],
        "daily_errors": [{"date": day, "error_count": n} for day, n in sorted(days.items())],
    }


def expected_decisions(base: str) -> dict[str, list[dict]]:
    tools, practices = read_rows(base, "tool_facts"), {r["email"]: r["practice"] for r in read_rows(base, "staff")}
    decisions = [t for t in tools if t["event_type"] == "decision"]
    pairs, sources = Counter((t["decision_source"], t["decision"]) for t in decisions), Counter(t["decision_source"] for t in decisions)
    uses = Counter((t["tool_name"], practices[t["user_email"]]) for t in tools if t["event_type"] == "result" and t["user_email"] in practices)
    counted = [{"decision_source": s, "decision": d, "is_subtotal": False, "count": n} for (s, d), n in pairs.items()]
    return {
        "decision_source_distribution": [{k: v for k, v in row.items() if k != "is_subtotal"} for row in counted],
        "decision_source_rollup": counted + [{"decision_source": s, "decision": None, "is_subtotal": True, "count": n} for s, n in sources.items()],
        "tool_usage_by_practice": [{"tool_name": tool, "practice": practice, "usage_count": n} for (tool, practice), n in uses.items()],
    }


def expected_staff(base: str) -> dict[str, list[dict]]:
    staff, sessions = read_rows(base, "staff"), read_rows(base, "session_facts")
    own = grouped(sessions, lambda s: s["user_email"])
    users = []
    for person in staff:
        rows = own.get(person["email"], [])
        figures = {
            "session_count": len(rows),
            "total_cost": float(total(rows, "total_cost_usd")),
            "total_input_tokens": total(rows, "total_input_tokens"),
            "total_output_tokens": total(rows, "total_output_tokens"),
            "total_events": total(rows, "event_count"),
        }
        users.append({name: person[name] for name in ("email", "full_name", "practice", "level", "location")} | figures)
    users.sort(key=lambda u: (-u["total_cost"], u["email"]))
    shown = {"Name": "full_name", "Email": "email", "Practice": "practice", "Level": "level", "Location": "location", "Sessions": "session_count"}
    found = {
        "user_activity": users,
        "power_users": [u | {"total_tokens": u["total_input_tokens"] + u["total_output_tokens"]} for u in users[:10]],
        "user_report": [{title: u[name] for title, name in shown.items()} | {"Cost ($)": even(u["total_cost"], 2), "Events": u["total_events"]} for u in users],
    }
    for attribute in ("practice", "location"):
        usage, comparison = [], []
        for value, rows in grouped(users, lambda u: u[attribute]).items():
            people, count, cost = len({u["email"] for u in rows}), total(rows, "session_count"), total(rows, "total_cost")
            row = {attribute: value, "user_count": people, "session_count": count, "total_cost": cost}
            per_user = {"cost_per_user": even(cost / people, 2)}
            if attribute == "practice":
                row["avg_session_cost"] = cost / count if count else 0.0
                per_user["sessions_per_user"] = even(count / people, 1)
            usage.append(row)
            comparison.append(row | per_user)
        found[f"usage_by_{attribute}"], found[f"{attribute}_comparison"] = usage, comparison
    return found | expected_spread([u["total_cost"] for u in users], sum(u["session_count"] > 0 for u in users))


def expected_spread(costs: list[float], active: int) -> dict[str, list[dict]]:
    """Concentration and histogram of the users' ``costs``, given from high to low."""
    n, whole = len(costs), math.fsum(costs)
    ranked = math.fsum(rank * cost for rank, cost in enumerate(reversed(costs), 1))
    reached = next(k for k in range(n + 1) if math.fsum(costs[:k]) >= 0.8 * whole)
    distribution = {
        "total_users": n,
        "active_users": active,
        "inactive_users": n - active,
        "gini_coefficient": even(max(0.0, 2 * ranked / (n * whole) - (n + 1) / n), 3),
        "pareto_pct_users_for_80_cost": even(100 * reached / n, 1),
        "avg_cost_per_active_user": even(whole / active, 2),
    }
    low, width = costs[-1], (costs[0] - costs[-1]) / 20
    edges = [low + i * width for i in range(21)]
    bins = Counter(20 if cost == costs[0] else next(b for b in range(1, 21) if cost < edges[b] or b == 20) for cost in costs)
    histogram = [{"bin": b, "bin_start": edges[b - 1], "bin_end": edges[b], "user_count": count} for b, count in bins.items()]
    return {"usage_distribution": [distribution], "user_cost_histogram": histogram}


def expected_sessions(base: str) -> dict[str, list[dict]]:
    staff, rows = {r["email"]: r for r in read_rows(base, "staff")}, []
    kept = ("session_id", "user_email", "started_at", "ended_at", "event_count", "total_cost_usd", "total_input_tokens", "total_output_tokens")
    for session in read_rows(base, "session_facts"):
        if (person := staff.get(session["user_email"])) is not None:
            seconds = Decimal(str((session["ended_at"] - session["started_at"]).total_seconds())).quantize(Decimal(1), ROUND_HALF_UP)
            row = {name: session[name] for name in kept} | {name: person[name] for name in ("practice", "level", "location")}
            rows.append(row | {"duration_seconds": float(seconds)})
    minutes = [row["duration_seconds"] / 60 for row in rows]
    figures = {"mean": math.fsum(minutes) / len(minutes), "median": np.percentile(minutes, 50), "p90": np.percentile(minutes, 90), "max": max(minutes)}
    lengths = {f"{name}_duration_min": even(float(value), 1) for name, value in figures.items()}
    return {"session_stats": rows, "session_duration_stats": [lengths | {"total_sessions": len(rows)}]}


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("expected", [expected_activity, expected_overview, expected_decisions, expected_staff, expected_sessions])
def test_reports_equal_plain_python(spark, request, folder, expected):
    base = request.getfixturevalue(folder)
    for name, rows in expected(base).items():
        found = getattr(jobs, name)(spark, base)
        assert found.columns == list(rows[0]), name
        try:
            assert_same_rows(found.collect(), [tuple(row.values()) for row in rows])
        except AssertionError as difference:
            raise AssertionError(f"{name}: {difference}") from None


@pytest.mark.parametrize(("name", "expected"), [("daily_errors", expected_overview), ("user_activity", expected_staff), ("power_users", expected_staff)])
def test_reports_keep_their_order(spark, medium_dir, name, expected):
    found = [row[0] for row in getattr(jobs, name)(spark, medium_dir).collect()]
    assert found == [next(iter(row.values())) for row in expected(medium_dir)[name]]
