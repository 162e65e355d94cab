"""The shareable copy of logs and staff. People, machines and prompts here are made up for the test."""

from __future__ import annotations

import hashlib
import hmac
import json

import pytest

from compare import assert_same_rows
from spendscope.operators import normalize
from spendscope.plans import etl, jobs, sharing
from spendscope.sources.directory import read_directory_csv, read_employees
from spendscope.sources.logs import LINE_SCHEMA, ingest_stats, read_jsonl_lines

SECRET = b"made up for the test"


def pseudonym(email: str, secret: bytes = SECRET) -> str:
    return hmac.new(secret, email.encode(), hashlib.sha256).hexdigest() if email else email


def rewritten(spark, *lines: str | None, secret: bytes = SECRET) -> list[str | None]:
    table = spark.createDataFrame([(i, "a.jsonl", line) for i, line in enumerate(lines)], LINE_SCHEMA)
    return [r["line"] for r in sorted(sharing.shareable_lines(table, secret).collect())]


def test_only_what_reports_use_stays(spark):
    attributes = {"user.email": "Zoë@x", "session.id": "s", "prompt": "my secret", "host.name": "pc", "cost_usd": 0.5, "model": None, "error": ["a"]}
    message = {"body": "code_assistant.api_request", "attributes": attributes, "resource": {"host": "pc"}, "scope": 1}
    event = {"id": "0012", "timestamp": 1770000000123, "message": json.dumps(message), "host": "pc"}
    found = json.loads(rewritten(spark, "  " + json.dumps({"owner": "me", "logEvents": [event]}) + "\t")[0])
    kept = json.loads(found["logEvents"][0].pop("message"))
    assert found == {"logEvents": [{"id": "0012", "timestamp": 1770000000123}]}
    values = {"user.email": pseudonym("Zoë@x"), "session.id": "s", "prompt": None, "host.name": None, "cost_usd": "0.5", "model": None, "error": '["a"]'}
    assert kept == {"body": "code_assistant.api_request", "attributes": values}


def test_odd_lines_and_messages(spark):
    lines = [None, "", " \t", "me@x", "[]", "null", '{"a":1},{}]', "{}", '{"owner":"me"}', '{"logEvents":null}', '{"logEvents":"me"}', '{"logEvents":[]}']
    assert rewritten(spark, *lines) == [
        None, "", " \t", "removed", "removed", "removed", "removed", "{}", "{}", '{"logEvents":null}', '{"logEvents":null}', '{"logEvents":[]}',
    ]
    messages = {
        None: None, "": "", "me": "removed", "[]": "removed", '{"a":1}{}': "removed", "{}": {}, ' {"body":"b"} ': {"body": "b"}, '{"body":["me"]}': {"body": None},
        '{"attributes":null}': {"attributes": None}, '{"attributes":["me"]}': {"attributes": None}, '{"attributes":{}}': {"attributes": {}},
        '{"attributes":{"user.email":null}}': {"attributes": {"user.email": None}}, '{"attributes":{"user.email":""}}': {"attributes": {"user.email": ""}},
    }
    events = json.loads(rewritten(spark, json.dumps({"logEvents": [{"message": m} for m in messages] + [{}, 5, None]}))[0])["logEvents"]
    assert [e["message"] if (e["message"] or "")[:1] != "{" else json.loads(e["message"]) for e in events[:-3]] == list(messages.values())
    assert events[-3:] == [{}, {}, {}]


@pytest.mark.parametrize("secret", [b"k", b"k" * 64, b"k" * 65])
def test_pseudonyms_are_keyed_hashes(spark, secret):
    people = spark.createDataFrame([(" a@x ", "Ann"), ("A@x", "Ann"), (None, "Bo")], "email string, full_name string")
    found = sharing.shareable_staff(people, secret)
    assert found.columns == ["email", "practice", "level", "location"]
    assert {r["email"] for r in found.collect()} == {pseudonym("a@x", secret), pseudonym("A@x", secret), ""}
    assert "6B" * 8 not in (plan := found._jdf.queryExecution().toString()).upper() and secret.hex() * 8 not in plan


def test_reports_are_the_same_on_the_copy(spark, odd_dir, small_dir, scratch):
    for base in (odd_dir, small_dir):
        lines, directory = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("telemetry_lines", "employee_directory"))
        root = f"{scratch}/{base.rsplit('/', 1)[1]}"
        copy = f"{root}/copy"
        shared = sharing.share_logs(spark, lines, directory, root, SECRET)
        shared.write.parquet(f"{copy}/telemetry_lines.parquet")
        assert sorted(r["line_id"] for r in shared.collect()) == sorted(r["line_id"] for r in lines.collect())
        for job in (jobs.ingest_stats, jobs.validation_stats, jobs.replayed_spend, jobs.cost_arrival):
            assert_same_rows(job(spark, copy).collect(), job(spark, base).collect())
        sessions = [(r[0], pseudonym(r[1]), *r[2:]) for r in jobs.derive_sessions(spark, base).collect()]
        assert_same_rows(jobs.derive_sessions(spark, copy).collect(), sessions)

        files = read_jsonl_lines(spark, f"{root}/logs")
        assert_same_rows(ingest_stats(files).collect(), jobs.ingest_stats(spark, base).collect())
        assert_same_rows(normalize.derive_sessions(etl.typed_events(files)).collect(), sessions)
        people = [(pseudonym(r[0]), "", *r[2:]) for r in read_employees(directory).collect()]
        assert_same_rows(read_employees(read_directory_csv(spark, f"{root}/staff")).collect(), people)


def test_every_copy_has_its_own_pseudonyms(spark, odd_dir, scratch):
    staff = spark.read.parquet(f"{odd_dir}/employee_directory.parquet")
    lines = spark.createDataFrame([], LINE_SCHEMA)
    emails = []
    for i in range(2):
        assert sharing.share_logs(spark, lines, staff, f"{scratch}/{i}").count() == 0
        emails.append({r["email"] for r in read_employees(read_directory_csv(spark, f"{scratch}/{i}/staff")).collect()} - {""})
    assert emails[0] and emails[0].isdisjoint(emails[1])
    with pytest.raises(ValueError, match="secret"):
        sharing.share_logs(spark, lines, staff, f"{scratch}/none", b"")
