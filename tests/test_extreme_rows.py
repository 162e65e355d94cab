"""Costs no decimal can hold, repeated JSON keys, and spend concentration over many users."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest

from spendscope.operators import normalize, users
from spendscope.plans import etl
from spendscope.sources.logs import LINE_SCHEMA, ingest_stats, read_log_batches


def _request(cost, session="s"):
    attributes = {
        "event.timestamp": "2026-02-03T04:05:06.7Z", "session.id": session, "user.email": "u@x.org", "model": "m",
        "input_tokens": "1", "output_tokens": "1", "cost_usd": cost, "duration_ms": "1",
    }
    return {"id": "e", "message": json.dumps({"body": "code_assistant.api_request", "attributes": attributes})}


def test_extreme_costs_are_summed(spark):
    # Events here are made up for the test.
    cases = [(["1e30", "2.5"], 1e30), (["1e-11"] * 3, 3e-11), (["0.1"] * 3, 0.3), (["9e27"] * 2, 1.8e28), (["999999999999999.9"] * 2, 2e15)]
    for costs, total in cases:
        line = json.dumps({"logEvents": [_request(c) for c in costs]})
        lines = spark.createDataFrame([(1, "f", line)], LINE_SCHEMA)
        row = etl.daily_spend_from_logs(lines).first()
        assert row["total_cost"] == pytest.approx(total, rel=1e-12) and row["cumulative_cost"] == row["total_cost"]
        sessions = normalize.derive_sessions(etl.typed_events(lines))
        assert sessions.first()["total_cost_usd"] == pytest.approx(round(total, 6), rel=1e-12)
        merged = normalize.merge_sessions(sessions, sessions).first()
        assert merged["total_cost_usd"] == pytest.approx(2 * round(total, 6), rel=1e-12)


def test_text_that_closes_the_array_by_itself_is_malformed(spark):
    # Lines and messages are made up for the test.
    forged = ['{"a":1},{}] x}', '{"logEvents":[]},{}]}', '{"a":1},"x"]}', '{"a":1}{}', '{"a":1},{"b":2}']
    lines = spark.createDataFrame([(i, "f", text) for i, text in enumerate(forged)], LINE_SCHEMA)
    assert [r["parsed"] for r in read_log_batches(lines).collect()] == [False] * len(forged)
    assert tuple(ingest_stats(lines).first()) == (len(forged), 0, len(forged))
    batch = json.dumps({"logEvents": [{"id": "e", "message": text} for text in [*forged, ' {"body": "b"} ']]})
    lines = spark.createDataFrame([(1, "f", batch)], LINE_SCHEMA)
    assert tuple(ingest_stats(lines).first()) == (1, 1, len(forged))
    assert [r["body"] for r in etl.unpack_events(lines).collect()] == ["b"]


def test_repeated_keys_keep_the_last_value(spark):
    message = json.dumps('{"body": "first", "body": "last", "attributes": {"a": 1}}')
    line = f'{{"logEvents": [], "logEvents": [{{"id": "e", "message": {message}}}]}}'
    lines = spark.createDataFrame([(1, "f", line)], LINE_SCHEMA)
    assert tuple(ingest_stats(lines).first()) == (1, 1, 0)
    assert etl.unpack_events(lines).first()["body"] == "last"


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_spend_concentration_over_many_users(spark, reuse):
    n = 100_000
    costs = np.round(np.random.default_rng(3).lognormal(1, 1.5, n), 6)
    costs[: n // 10] = 0
    staff = spark.range(n).selectExpr("cast(id as string) email", "'n' full_name", "'p' practice", "'L1' level", "'o' location")
    table = {"id": np.arange(n), "total_cost_usd": costs}
    sessions = spark.createDataFrame(pd.DataFrame(table)).selectExpr(
        "cast(id as string) user_email", "total_cost_usd", "1L total_input_tokens", "1L total_output_tokens", "1L event_count"
    )
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        row = users.usage_distribution(staff, sessions).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    ordered = np.sort(costs)
    gini = 2 * (np.arange(1, n + 1) * ordered).sum() / (n * ordered.sum()) - (n + 1) / n
    fewest = np.searchsorted(np.cumsum(ordered[::-1]), 0.8 * ordered.sum()) + 1
    assert row["gini_coefficient"] == pytest.approx(gini, abs=6e-4)
    assert row["pareto_pct_users_for_80_cost"] == pytest.approx(100 * fewest / n, abs=0.051)
