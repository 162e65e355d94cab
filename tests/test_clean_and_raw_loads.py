"""The load with quarantine, and the load from JSONL and CSV files."""

from __future__ import annotations

import csv
import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from compare import assert_same_rows
from spendscope.plans import clean_load, etl, jobs, raw_files
from spendscope.sources.logs import read_jsonl_lines
from spendscope.sources.storage import input_folder


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_clean_load_publishes_only_sound_rows(spark, folder, odd_dir, small_dir):
    base = odd_dir if folder == "odd" else small_dir
    rows = {r["table_name"]: r.asDict() for r in jobs.load_clean_warehouse(spark, base).collect()}
    root = input_folder(spark, "clean-warehouse", base)
    tables = {name: clean_load.read_clean_table(spark, root, name) for name in etl.TABLE_NAMES}
    assert etl.integrity_violations(tables).where("violation_count > 0").collect() == []

    candidates = etl.candidate_tables(jobs.type_attributes(spark, base), jobs.read_employees(spark, base))
    for name, row in rows.items():
        assert row["candidate_rows"] == candidates[name].count()
        assert row["candidate_rows"] == row["published_rows"] + sum(row[rule] for rule in clean_load.RULES)
        assert row["published_rows"] == tables[name].count()

    staff = [tuple(r) for r in candidates["employees"].collect()]
    emails = {r[0] for r in set(staff)}
    sound = {e for e in emails if len({r for r in staff if r[0] == e}) == 1}
    assert {r["email"] for r in tables["employees"].collect()} == sound
    sessions = {r["session_id"] for r in candidates["sessions"].collect() if r["user_email"] in sound}
    assert {r["session_id"] for r in tables["sessions"].collect()} == sessions
    for name in ("api_requests", "tool_events", "user_prompts", "api_errors"):
        kept = [r for r in candidates[name].collect() if r["session_id"] in sessions and r["user_email"] in sound]
        assert rows[name]["published_rows"] == len(kept)


def test_clean_load_of_empty_tables(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/telemetry_lines.parquet").limit(0)
    staff = spark.read.parquet(f"{small_dir}/employee_directory.parquet").limit(0)
    rows = clean_load.load_clean_warehouse(spark, lines, staff, scratch).collect()
    assert len(rows) == 6 and all(sum(r[1:]) == 0 for r in rows)
    assert {r["row_count"] for r in etl.load_warehouse(spark, lines, staff, f"{scratch}/full").collect()} == {0}


def _event(kind, session, email, **more):
    attributes = {"event.timestamp": "2026-02-03T04:05:06.7Z", "session.id": session, "user.email": email, **more}
    return {"id": session, "message": json.dumps({"body": f"code_assistant.{kind}", "attributes": attributes})}


def test_raw_files_keep_order_and_quoted_text(spark, scratch, tmp_path):
    # People and events here are made up for the test.
    logs = tmp_path / "log files"
    logs.mkdir()
    prompt = {"prompt_length": "3"}
    second = [json.dumps({"logEvents": [_event("user_prompt", "s1", "late@x.org", **prompt)]}), "{}{}", ""]
    first = [json.dumps({"logEvents": [_event("user_prompt", "s1", "early@x.org", **prompt)]})] * 40
    (logs / "b.jsonl").write_text("\n".join(second))
    (logs / "a.jsonl").write_text("\r\n".join(first + [json.dumps({"logEvents": [_event("odd", "s2", "late@x.org")]})]))
    people = [
        ["level", "email", "full_name", "practice", "location"],
        ["L2", "late@x.org", 'A "B", C\nD', "Data", ""],
        ["L2", "late@x.org", 'A "B", C\nD', "Data", ""],
        ["L1", "early@x.org", "E", "Web", "Oslo"],
    ]
    with open(tmp_path / "staff.csv", "w", newline="") as out:
        csv.writer(out).writerows(people)
    got = raw_files.load_raw_files(spark, str(logs), str(tmp_path / "staff.csv"), f"{scratch}/out")
    late = ("late@x.org", 'A "B", C\nD', "Data", "L2", "", 1, 0.0, 41)
    assert_same_rows(got.collect(), [late, late, ("early@x.org", "E", "Web", "L1", "Oslo", 0, 0.0, 0)])
    assert tuple(spark.read.parquet(f"{scratch}/out/load_counts").first()) == (43, 42, 1, 1)
    with pytest.raises(AnalysisException):
        raw_files.load_raw_files(spark, f"{scratch}/none", str(tmp_path / "staff.csv"), f"{scratch}/other")


def test_line_ids_count_lines_however_files_are_split(spark, tmp_path):
    for name, count in (("c", 30), ("a", 4000), ("b", 900)):
        (tmp_path / f"{name}.jsonl").write_text("".join(f"{name}{i}\n" * (i % 7 != 0) or "\n" for i in range(count)))
    expected = [f"{n}{i}" if i % 7 else "" for n, c in (("a", 4000), ("b", 900), ("c", 30)) for i in range(c)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("700", "2000", "1m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = read_jsonl_lines(spark, str(tmp_path)).orderBy("line_id").select("line_id", "line").collect()
            assert [tuple(r) for r in rows] == list(enumerate(expected))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_raw_files_equal_the_stored_lines(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/telemetry_lines.parquet").where(~F.col("line").rlike("[\r\n]"))
    lines.orderBy("line_id").select("line").write.text(f"{scratch}/logs")
    spark.read.parquet(f"{small_dir}/employee_directory.parquet").write.csv(f"{scratch}/staff", header=True, escape='"')
    raw_files.load_raw_files(spark, f"{scratch}/logs", f"{scratch}/staff", f"{scratch}/out")
    expected = etl.candidate_tables(etl.typed_events(lines), jobs.read_employees(spark, small_dir))
    for name in etl.TABLE_NAMES:
        columns = [c for c in expected[name].columns if c != "line_id"]
        assert_same_rows(
            spark.read.parquet(f"{scratch}/out/{name}").select(*columns).collect(), expected[name].select(*columns).collect()
        )
