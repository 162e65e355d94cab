"""A plain-Python restatement of the log load, for checking the Spark jobs.

It reads the small test tables with pyarrow and walks every line with the
standard ``json`` module, one event at a time, exactly as the rules read. It
is slow and only meant for the small and odd test folders.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

PREFIX = "code_assistant."
COMMON = ["event.timestamp", "session.id", "user.email"]
REQUIRED = {
    "api_request": ["model", "input_tokens", "output_tokens", "cost_usd", "duration_ms"],
    "tool_decision": ["tool_name", "decision", "source"],
    "tool_result": ["tool_name", "success", "duration_ms"],
    "user_prompt": ["prompt_length"],
    "api_error": ["error", "status_code"],
}
INT_KEYS = ["input_tokens", "output_tokens", "cache_read_tokens", "cache_creation_tokens", "duration_ms", "prompt_length"]
TEXT_KEYS = ["model", "tool_name", "decision", "source", "decision_type", "decision_source", "error", "status_code"]
_INT = re.compile(r"[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*", re.ASCII)
_DEC = re.compile(r"[ \t\n\r\f\v]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\v]*", re.ASCII)


def read_rows(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def _load_object(text: str):
    """The JSON value of ``text`` when it is one object, else None."""
    try:
        value = json.loads(text, parse_constant=lambda c: float(c))
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def batches(lines: list[dict]) -> list[dict]:
    out = []
    for r in lines:
        text = (r["line"] or "").strip()
        if not text:
            continue
        doc = _load_object(text)
        n = None
        if doc is not None:
            ev = doc.get("logEvents")
            n = len(ev) if isinstance(ev, list) else 0
        out.append({"line_id": r["line_id"], "file_name": r["file_name"], "parsed": doc is not None,
                    "n_log_events": n, "_doc": doc})
    return out


def events(lines: list[dict]) -> tuple[list[dict], int]:
    """Unpacked events and the ingest error count."""
    out, errors = [], 0
    for b in batches(lines):
        doc = b["_doc"]
        if doc is None:
            errors += 1
            continue
        ev = doc.get("logEvents")
        if not isinstance(ev, list):
            continue
        for pos, e in enumerate(ev):
            if not isinstance(e, dict):
                continue
            msg = e.get("message")
            if msg is None or msg == "":
                continue
            if not isinstance(msg, str):
                msg = _as_text(msg)
            m = _load_object(msg)
            if m is None:
                errors += 1
                continue
            body = m.get("body") if isinstance(m.get("body"), str) else None
            attrs = m.get("attributes")
            amap = {k: _as_text(v) for k, v in attrs.items()} if isinstance(attrs, dict) else None
            out.append({"line_id": b["line_id"], "pos": pos, "log_event_id": _as_text(e.get("id")),
                        "body": body, "attributes": amap, "has_attributes": "attributes" in m})
    return out, errors


def parse_time(value):
    if value is None:
        return None
    try:
        return dt.datetime.strptime(value, "%Y-%m-%dT%H:%M:%S.%fZ")
    except ValueError:
        return None


def validate(e: dict) -> str | None:
    body, attrs = e["body"], e["attributes"]
    if body is None or body == "":
        return "Missing 'body' field"
    if not attrs:
        return f"Missing or invalid 'attributes' for {body}"
    kind = body[len(PREFIX):] if body.startswith(PREFIX) else None
    if kind not in REQUIRED:
        return f"Unknown event type: {body}"
    for k in COMMON + REQUIRED[kind]:
        if k not in attrs:
            return f"Missing required field '{k}' in {body}"
    stamp = attrs["event.timestamp"]
    if parse_time(stamp) is None:
        return f"Invalid timestamp format: {stamp}"
    return None


def to_int(text, default=0):
    if text is None or not _INT.fullmatch(text):
        return default
    v = int(text.strip(" \t\n\r\f\v"))
    return v if -(2**63) <= v < 2**63 else default


def to_float(text):
    if text is None or not _DEC.fullmatch(text):
        return 0.0
    v = float(text.strip(" \t\n\r\f\v"))
    return v if math.isfinite(v) else 0.0


def typed(e: dict) -> dict:
    a = e["attributes"]
    row = {"line_id": e["line_id"], "pos": e["pos"], "body": e["body"],
           "event_time": parse_time(a["event.timestamp"]),
           "session_id": a.get("session.id"), "user_email": a.get("user.email")}
    row.update({k: a.get(k) for k in TEXT_KEYS})
    row.update({k: to_int(a.get(k)) for k in INT_KEYS})
    row["attempt"] = to_int(a.get("attempt")) if "attempt" in a else 1
    row["cost_usd"] = to_float(a.get("cost_usd"))
    s = a.get("success")
    row["success"] = s is not None and s.lower() == "true"
    return row


class Load:
    """Every output of one load of a test folder, computed in Python."""

    def __init__(self, base: str):
        lines = read_rows(base, "telemetry_lines")
        self.batches = batches(lines)
        self.events, self.ingest_errors = events(lines)
        for e in self.events:
            e["error"] = validate(e)
        self.valid = [typed(e) for e in self.events if e["error"] is None]
        self.employees = [
            {k: (r.get(k) or "").strip() for k in ("email", "full_name", "practice", "level", "location")}
            for r in read_rows(base, "employee_directory")
        ]
        self.requests = [self._fact(t, "model", "input_tokens", "output_tokens", "cache_read_tokens",
                                    "cache_creation_tokens", "cost_usd", "duration_ms")
                         for t in self._of("api_request")]
        self.decisions = [dict(self._fact(t), event_type="decision", tool_name=t["tool_name"],
                               decision=t["decision"], decision_source=t["source"], success=None, duration_ms=None)
                          for t in self._of("tool_decision")]
        self.results = [dict(self._fact(t), event_type="result", tool_name=t["tool_name"],
                             decision=t["decision_type"], decision_source=t["decision_source"],
                             success=t["success"], duration_ms=t["duration_ms"])
                        for t in self._of("tool_result")]
        self.prompts = [self._fact(t, "prompt_length") for t in self._of("user_prompt")]
        self.errors = [self._fact(t, "model", "error", "status_code", "attempt", "duration_ms")
                       for t in self._of("api_error")]
        self.sessions = self._sessions()

    def _of(self, kind: str) -> list[dict]:
        return [t for t in self.valid if t["body"] == PREFIX + kind]

    @staticmethod
    def _fact(t: dict, *keys: str) -> dict:
        row = {"line_id": t["line_id"], "pos": t["pos"], "session_id": t["session_id"],
               "user_email": t["user_email"], "timestamp": t["event_time"]}
        row.update({k: t[k] for k in keys})
        return row

    def _sessions(self) -> list[dict]:
        groups = defaultdict(list)
        for t in self.valid:
            if t["session_id"]:
                groups[t["session_id"]].append(t)
        out = []
        for sid, evs in groups.items():
            last = max(evs, key=lambda t: (t["line_id"], t["pos"]))
            if last["user_email"] is None:
                continue
            reqs = [t for t in evs if t["body"] == PREFIX + "api_request"]
            out.append({
                "session_id": sid, "user_email": last["user_email"],
                "started_at": min(t["event_time"] for t in evs), "ended_at": max(t["event_time"] for t in evs),
                "event_count": len(evs),
                "total_cost_usd": round(math.fsum(t["cost_usd"] for t in reqs), 6),
                "total_input_tokens": sum(t["input_tokens"] for t in reqs),
                "total_output_tokens": sum(t["output_tokens"] for t in reqs),
            })
        return out

    def violations(self) -> dict[tuple[str, str], int]:
        emails = {e["email"] for e in self.employees}
        sids = {s["session_id"] for s in self.sessions}
        out = {("employees", "duplicate_key"): len(self.employees) - len(emails),
               ("sessions", "missing_employee"): sum(s["user_email"] not in emails for s in self.sessions)}
        facts = {"api_requests": (self.requests, "model"), "tool_events": (self.decisions + self.results, "tool_name"),
                 "user_prompts": (self.prompts, None), "api_errors": (self.errors, None)}
        for name, (rows, extra) in facts.items():
            required = ["session_id", "user_email", "timestamp"] + ([extra] if extra else [])
            out[(name, "null_required")] = sum(any(r[k] is None for k in required) for r in rows)
            out[(name, "missing_session")] = sum(r["session_id"] is not None and r["session_id"] not in sids
                                                 for r in rows)
            out[(name, "missing_employee")] = sum(r["user_email"] is not None and r["user_email"] not in emails
                                                  for r in rows)
        return out
