"""Streaming jobs, the all-or-nothing load and the sketch-based reports.

Streams are checked against the batch results of the same lines, including a
restart in which new files arrive between runs. The load is checked for its
publication gate: a clean input becomes current, a failing one leaves the
previous snapshot current.
"""

from __future__ import annotations

import json
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendscope.plans import etl, jobs
from spendscope.sources.directory import read_employees
from spendscope.sources.logs import LINE_SCHEMA
from spendscope.streaming import jobs as streams
from tests.compare import assert_same_rows
from tests.ingest_oracle import Load, read_rows


def _write_lines(folder: str, name: str, rows: list[dict]) -> None:
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist(
        rows, schema=pa.schema([("line_id", pa.int64()), ("file_name", pa.string()), ("line", pa.string())])
    )
    pq.write_table(table, f"{folder}/{name}.parquet")


def _split_lines(base: str, folder: str, parts: int) -> list[list[dict]]:
    rows = sorted(read_rows(base, "telemetry_lines"), key=lambda r: r["line_id"])
    size = -(-len(rows) // parts)
    return [rows[i * size:(i + 1) * size] for i in range(parts)]


@pytest.mark.parametrize("compact_every", [2, 10])
def test_stream_load_survives_restart(spark, small_dir, scratch, compact_every):
    src, root = f"{scratch}/lines", f"{scratch}/load"
    chunks = _split_lines(small_dir, src, 4)
    directory = spark.read.parquet(f"{small_dir}/employee_directory.parquet")

    def run(**options):
        lines = streams.read_line_stream(spark, src, **options)
        return streams.stream_load_lines(spark, lines, directory, root, compact_every=compact_every)

    _write_lines(src, "part-0", chunks[0])
    _write_lines(src, "part-1", chunks[1])
    run(max_files_per_trigger=1)
    _write_lines(src, "part-2", chunks[2])
    _write_lines(src, "part-3", chunks[3])
    run(max_files_per_trigger=1)
    # A run with nothing new must not change anything.
    counts = run()

    load = Load(small_dir)
    tables = streams.stream_tables(spark, root)
    assert {r["table_name"]: r["row_count"] for r in counts.collect()} == {
        "employees": len(load.employees),
        "sessions": len(load.sessions),
        "api_requests": len(load.requests),
        "tool_events": len(load.decisions) + len(load.results),
        "user_prompts": len(load.prompts),
        "api_errors": len(load.errors),
    }
    cols = ["session_id", "user_email", "started_at", "ended_at", "event_count", "total_cost_usd",
            "total_input_tokens", "total_output_tokens"]
    assert_same_rows(tables["sessions"].select(*cols).collect(), [tuple(s[c] for c in cols) for s in load.sessions])
    req_cols = ["line_id", "pos", "session_id", "user_email", "timestamp", "model", "cost_usd"]
    assert_same_rows(
        tables["api_requests"].select(*req_cols).collect(), [tuple(r[c] for c in req_cols) for r in load.requests]
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stream_daily_costs_equal_batch(spark, request, folder):
    base = request.getfixturevalue(folder)
    by_day: dict = {}
    for r in Load(base).requests:
        n, c = by_day.get(r["timestamp"].date(), (0, 0.0))
        by_day[r["timestamp"].date()] = (n + 1, c + r["cost_usd"])
    want = [(d, n, c) for d, (n, c) in by_day.items()]
    assert_same_rows(jobs.stream_daily_costs(spark, base).collect(), want)


def test_stream_ingest_stats_equal_batch(spark, odd_dir):
    load = Load(odd_dir)
    row = jobs.stream_ingest_stats(spark, odd_dir).first().asDict()
    assert row == {
        "batches": len(load.batches),
        "events": len(load.events),
        "errors": load.ingest_errors,
        "valid_events": len(load.valid),
        "invalid_events": len(load.events) - len(load.valid),
    }


def _event(kind: str, sid: str, email: str, stamp: str, **attrs) -> str:
    # Made-up telemetry for the test: two users, three sessions.
    a = {"event.timestamp": stamp, "session.id": sid, "user.email": email, **attrs}
    return json.dumps({"body": f"code_assistant.{kind}", "attributes": a})


def _clean_lines() -> list[dict]:
    events = [
        [_event("user_prompt", "s1", "ana@example.com", "2026-12-01T09:00:00.100Z", prompt_length="12"),
         _event("api_request", "s1", "ana@example.com", "2026-12-01T09:00:01.5Z", model="m1", input_tokens="10",
                output_tokens="5", cost_usd="0.25", duration_ms="900")],
        [_event("tool_decision", "s1", "ana@example.com", "2026-12-01T09:00:02.000001Z", tool_name="Read",
                decision="accept", source="config"),
         _event("tool_result", "s1", "ana@example.com", "2026-12-01T09:00:03.2Z", tool_name="Read", success="TRUE",
                duration_ms="40")],
        [_event("api_error", "s2", "bo@example.com", "2026-12-02T10:00:00.0Z", model="m1", error="overloaded",
                status_code="529", attempt="2"),
         _event("api_request", "s3", "bo@example.com", "2026-12-03T23:59:59.999Z", model="m2", input_tokens="7",
                output_tokens="x", cost_usd="1e-3", duration_ms="10")],
    ]
    return [
        {"line_id": i, "file_name": "logs/2026/12/01/a.jsonl",
         "line": json.dumps({"messageType": "DATA_MESSAGE",
                             "logEvents": [{"id": str(i * 10 + j), "timestamp": 0, "message": m}
                                           for j, m in enumerate(batch)]})}
        for i, batch in enumerate(events)
    ]


def _directory(spark, emails: list[str]):
    rows = [(f"  {e}\t", "Name", "Eng", "L3", "Remote", "cc") for e in emails]
    return spark.createDataFrame(rows, "email string, full_name string, practice string, level string, "
                                       "location string, cost_center string")


def test_load_publishes_only_clean_snapshots(spark, scratch):
    lines = spark.createDataFrame(_clean_lines(), LINE_SCHEMA)
    root = f"{scratch}/warehouse"

    first = {r["table_name"]: (r["row_count"], r["published"])
             for r in etl.load_warehouse(spark, lines, _directory(spark, ["ana@example.com", "bo@example.com"]),
                                         root).collect()}
    assert first == {"employees": (2, True), "sessions": (3, True), "api_requests": (2, True),
                     "tool_events": (2, True), "user_prompts": (1, True), "api_errors": (1, True)}
    current = etl.current_snapshot(spark, root)
    assert current is not None
    sessions = etl.read_snapshot_table(spark, current, "sessions")
    assert sorted((r["session_id"], r["event_count"]) for r in sessions.collect()) == [("s1", 4), ("s2", 1), ("s3", 1)]

    # bo is missing from the directory: the load must not become current.
    failed = etl.load_warehouse(spark, lines, _directory(spark, ["ana@example.com"]), root).collect()
    assert all(not r["published"] for r in failed)
    assert etl.current_snapshot(spark, root) == current

    # A rerun on the same clean input publishes identical tables.
    etl.load_warehouse(spark, lines, _directory(spark, ["ana@example.com", "bo@example.com"]), root)
    again = etl.current_snapshot(spark, root)
    assert again != current
    for name in etl.TABLE_NAMES:
        a = etl.read_snapshot_table(spark, current, name)
        b = etl.read_snapshot_table(spark, again, name)
        assert_same_rows(a.collect(), b.select(*a.columns).collect())

    # The failed load and the first one can go; with two to keep, only the failed one.
    old = etl.superseded_snapshots(spark, root)
    assert len(old) == 2 and current in old and again not in old
    assert etl.superseded_snapshots(spark, root, keep=2) == [path for path in old if path != current]
    with pytest.raises(ValueError, match="keep"):
        etl.superseded_snapshots(spark, root, keep=0)


def test_each_table_reads_its_own_staged_events(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/telemetry_lines.parquet")
    events = etl.stage_events(lines, f"{scratch}/events").where(F.col("kind") != etl.REJECTED)
    tables = etl.candidate_tables(events, jobs.read_employees(spark, small_dir))
    kinds = {"api_requests": {"api_request"}, "tool_events": {"tool_decision", "tool_result"}, "user_prompts": {"user_prompt"}, "api_errors": {"api_error"}}
    for name, expected in kinds.items():
        assert {path.split("kind=")[1].split("/")[0] for path in tables[name].inputFiles()} >= expected
        scan = [x for x in tables[name]._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in x]
        assert len(scan) == 1 and all(kind in scan[0].split("PartitionFilters: ")[1] for kind in expected)


def test_a_second_call_loads_nothing_again(spark, small_dir, scratch):
    for name in ("telemetry_lines", "employee_directory"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").coalesce(1).write.parquet(f"{scratch}/in/{name}.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    first = jobs.stream_load_lines(spark, f"{scratch}/in").collect()
    assert jobs.stream_load_lines(spark, f"{scratch}/in").collect() == first
    # A file that arrives later is loaded once; its lines repeat the others.
    spark.read.parquet(f"{small_dir}/telemetry_lines.parquet").coalesce(1).write.mode("append").parquet(f"{scratch}/in/telemetry_lines.parquet")
    for _ in range(2):
        again = {r["table_name"]: r["row_count"] for r in jobs.stream_load_lines(spark, f"{scratch}/in").collect()}
        assert again == {r["table_name"]: r["row_count"] * (1 + r["table_name"].startswith(("api", "tool", "user"))) for r in first}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_load_of_test_folder_is_gated(spark, small_dir):
    load = Load(small_dir)
    rows = jobs.load_warehouse(spark, small_dir).collect()
    published = not any(load.violations().values())
    assert {r["table_name"]: r["published"] for r in rows} == {n: published for n in etl.TABLE_NAMES}


def test_directory_rows_are_trimmed_not_merged(spark):
    df = read_employees(_directory(spark, ["x@example.com", "x@example.com", " y@example.com "]))
    assert [r["email"] for r in df.collect()] == ["x@example.com", "x@example.com", "y@example.com"]


def _exact(base: str, sql: str):
    con = duckdb.connect()
    for t in ("staff", "session_facts", "request_facts", "tool_facts", "prompt_facts", "error_facts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir", "odd_dir"])
def test_approx_daily_active_users_within_two_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact = dict(_exact(base, """
        SELECT CAST(timestamp AS DATE), COUNT(DISTINCT user_email) FROM (
          SELECT timestamp, user_email FROM request_facts UNION ALL SELECT timestamp, user_email FROM tool_facts
          UNION ALL SELECT timestamp, user_email FROM prompt_facts UNION ALL SELECT timestamp, user_email FROM error_facts)
        GROUP BY 1"""))
    got = {r["date"]: r["active_users"] for r in jobs.approx_daily_active_users(spark, base).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.02 * n


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir", "odd_dir"])
def test_approx_unique_users_within_five_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact = {r[0]: r for r in _exact(base, """
        SELECT s.practice, COUNT(*), SUM(CAST(r.cost_usd AS DECIMAL(38,10))), COUNT(DISTINCT r.user_email)
        FROM request_facts r JOIN staff s ON r.user_email = s.email GROUP BY 1""")}
    got = jobs.approx_unique_users_by_practice(spark, base).collect()
    assert {r["practice"] for r in got} == exact.keys()
    for r in got:
        e = exact[r["practice"]]
        assert r["request_count"] == e[1]
        assert r["total_cost"] == pytest.approx(float(e[2]), rel=1e-12)
        assert abs(r["unique_users"] - e[3]) <= 0.05 * e[3]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_duration_quantiles_rank_within_one_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    minutes = sorted(r["duration_seconds"] / 60.0 for r in jobs.session_stats(spark, base).collect())
    row = jobs.approx_session_duration_quantiles(spark, base).first()
    n = len(minutes)
    assert row["total_sessions"] == n
    for q, value in ((0.5, row["median_duration_min"]), (0.9, row["p90_duration_min"])):
        ranks = [i + 1 for i, m in enumerate(minutes) if m == value]
        assert ranks, "the quantile must be an input value"
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
