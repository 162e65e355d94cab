"""Load jobs: raw log lines and the staff directory into the warehouse.

The parse is the expensive step, so every job that needs several outputs of
it parses the lines once, stores the typed events (a written table or a
reliable checkpoint, both in the shared folder) and derives all outputs from
that copy. This also cuts the lineage: a lost executor recomputes from the
stored events, not from the raw text.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators import costs
from spendscope.operators.normalize import (
    build_tool_events,
    derive_sessions,
    extract_api_errors,
    extract_api_requests,
    extract_user_prompts,
    input_order,
    merge_sessions,
)
from spendscope.operators.overview import summary_stats
from spendscope.operators.validation import (
    DEFAULT_PREFIX,
    type_attributes,
    valid_events,
    validate_events,
)
from spendscope.sources.directory import read_employees
from spendscope.sources.logs import ingest_counters, spread, unpack_events
from spendscope.sources.storage import (
    advance_pointer,
    list_children,
    read_pointer,
    read_pointers,
    remove_own_folder,
    write_text_atomically,
)
from spendscope.sources.tables import Warehouse

log = logging.getLogger(__name__)

# Warehouse tables of a load, in publication order.
TABLE_NAMES = ("employees", "sessions", "api_requests", "tool_events", "user_prompts", "api_errors")

_FACT_TABLES = ("api_requests", "tool_events", "user_prompts", "api_errors")

# The rule under which all rows of a table are counted.
ALL_ROWS = "all_rows"

# The kind under which rejected events are stored.
REJECTED = "rejected"


def typed_events(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Typed valid events of raw lines: unpack, validate, type."""
    return type_attributes(valid_events(validate_events(unpack_events(lines), prefix)))


def candidate_tables(typed: DataFrame, employees: DataFrame, prefix: str = DEFAULT_PREFIX) -> dict[str, DataFrame]:
    """The six warehouse tables derived from typed valid events and employees.

    Events that were stored by ``kind`` (see :func:`stage_events`) are read by it, so
    each fact table reads only its own.
    """

    def of(*kinds: str) -> DataFrame:
        return typed.where(F.col("kind").isin(*kinds)) if "kind" in typed.columns else typed

    return {
        "employees": employees,
        "sessions": derive_sessions(typed, prefix),
        "api_requests": extract_api_requests(of("api_request"), prefix),
        "tool_events": build_tool_events(of("tool_decision", "tool_result"), prefix),
        "user_prompts": extract_user_prompts(of("user_prompt"), prefix),
        "api_errors": extract_api_errors(of("api_error"), prefix),
    }


def integrity_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key, not-null and parent violations of a set of warehouse tables.

    One row per (table_name, rule) of a fixed list, zero counts included.
    """
    return checked_tables(tables).where(F.col("rule") != ALL_ROWS)


def checked_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The counts of :func:`integrity_violations`, and each table's number of rows under the rule ``ALL_ROWS``.

    All rows are first counted per table, session and email in one pass; only these
    counts are joined with the distinct sessions and emails, so a key that holds a
    large share of the rows never crowds one join task.
    """
    required_extra = {"api_requests": "model", "tool_events": "tool_name"}
    sessions = tables["sessions"]

    def checked(name: str, df: DataFrame, nulls: F.Column) -> DataFrame:
        return df.select(F.lit(name).alias("table"), "session_id", "user_email", nulls.alias("nulls"))

    rows = checked("sessions", sessions, F.lit(False))
    for name in _FACT_TABLES:
        nulls = F.col("session_id").isNull() | F.col("user_email").isNull() | F.col("timestamp").isNull()
        if name in required_extra:
            nulls = nulls | F.col(required_extra[name]).isNull()
        rows = rows.unionAll(checked(name, tables[name], nulls))
    counted = rows.groupBy("table", "session_id", "user_email").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("nulls").alias("nulls")
    )

    session_ids = sessions.select("session_id", F.lit(True).alias("has_session")).distinct()
    per_email = tables["employees"].groupBy(F.col("email").alias("user_email")).agg(F.count(F.lit(1)).alias("employees"))
    counted = counted.join(session_ids, "session_id", "left").join(per_email, "user_email", "left")
    missing = {
        "null_required": F.col("nulls"),
        "missing_session": F.when(F.col("session_id").isNotNull() & F.col("has_session").isNull(), F.col("rows")),
        "missing_employee": F.when(F.col("user_email").isNotNull() & F.col("employees").isNull(), F.col("rows")),
    }
    checks = [("sessions", "missing_employee"), *[(name, rule) for name in _FACT_TABLES for rule in missing]]
    checks += [(name, ALL_ROWS) for name in ("sessions", *_FACT_TABLES)]
    missing[ALL_ROWS] = F.col("rows")
    totals = counted.agg(
        *[F.sum(F.when(F.col("table") == name, missing[rule])).alias(f"{name}.{rule}") for name, rule in checks]
    )

    def row(name: str, rule: str, count: F.Column) -> F.Column:
        count = F.coalesce(count, F.lit(0)).cast("bigint").alias("violation_count")
        return F.struct(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), count)

    repeated = per_email.agg(F.sum(F.col("employees") - 1).alias("repeated"), F.sum("employees").alias("rows"))
    staff = [row("employees", "duplicate_key", F.col("repeated")), row("employees", ALL_ROWS, F.col("rows"))]
    return repeated.select(F.inline(F.array(*staff))).unionAll(
        totals.select(F.inline(F.array(*[row(name, rule, F.col(f"`{name}.{rule}`")) for name, rule in checks])))
    )


def _snapshots_dir(root: str) -> str:
    return f"{root}/snapshots"


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Folder of the published snapshot under ``root``, or None."""
    name = read_pointer(spark, f"{root}/_current")
    return f"{_snapshots_dir(root)}/{name}" if name else None


def superseded_snapshots(spark: SparkSession, root: str, keep: int = 1) -> list[str]:
    """Snapshot folders under ``root`` that nobody needs any more, oldest first.

    The last ``keep`` published snapshots stay, and so does everything begun after the
    current one, which may still be loading. Loads that failed before that are listed
    too. Nothing is deleted here: earlier runs made these folders, and readers may still
    have them open, so when they go is for the caller to decide.
    """
    if keep < 1:
        raise ValueError("keep must be at least 1: the current snapshot is in use")
    published = read_pointers(spark, f"{root}/_current")
    if not published:
        return []
    # Names begin with the time at which a load started.
    older = [name for name in sorted(list_children(spark, _snapshots_dir(root))) if name <= published[-1]]
    return [f"{_snapshots_dir(root)}/{name}" for name in older if name not in published[-keep:]]


def read_snapshot_table(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{snapshot}/{name}")


def _written_table(table: DataFrame, path: str, name: str) -> DataFrame:
    """The table as written to ``path``; a fact table without rows has no files to take its columns from."""
    columns = table.withColumn("event_date", F.to_date("timestamp")) if name in _FACT_TABLES else table
    return table.sparkSession.read.schema(columns.schema).parquet(path)


def _write_table(df: DataFrame, path: str, name: str) -> None:
    """Write one warehouse table; facts are partitioned by event date.

    Facts are rebalanced on the date before the write: adaptive execution
    gathers each date's rows into about one file, and splits a date that is
    larger than the advisory partition size into several, so neither many
    tiny files nor one oversized task arise.
    """
    if name in _FACT_TABLES:
        dated = df.withColumn("event_date", F.to_date("timestamp")).hint("rebalance", "event_date")
        dated.write.mode("overwrite").partitionBy("event_date").parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def staged_events(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Typed columns for every event plus its verdict.

    ``is_valid`` and ``reject_reason`` (the first broken rule) travel with
    the typed attributes, so valid rows, rejects and every count come from
    one parse of the lines.
    """
    validated = validate_events(unpack_events(lines), prefix).withColumnRenamed("error", "reject_reason")
    return type_attributes(validated, keep=("is_valid", "reject_reason"))


def stage_events(lines: DataFrame, path: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """:func:`staged_events` written to ``path`` in a folder for each ``kind``: the event types and ``REJECTED``."""
    kind = F.when(F.col("is_valid"), F.substring("body", len(prefix) + 1, 1 << 30)).otherwise(REJECTED)
    events = staged_events(lines, prefix).withColumn("kind", kind)
    events.write.mode("overwrite").partitionBy("kind").parquet(path)
    return lines.sparkSession.read.schema(events.schema).parquet(path)


def load_warehouse(
    spark: SparkSession,
    lines: DataFrame,
    directory: DataFrame,
    root: str,
    prefix: str = DEFAULT_PREFIX,
    tasks: int | None = None,
) -> DataFrame:
    """Full refresh of the warehouse under ``root``, all or nothing.

    1. Parse and validate the lines once, over ``tasks`` tasks if given; the
       typed events are written by type to the new snapshot's staging folder
       (removed once the tables are written) and the rejected events are kept
       beside the tables for review.
    2. Write the six tables into the new snapshot folder (facts partitioned
       by event date, so date filters prune files).
    3. Check integrity on the written tables. Only when every count is zero
       is the snapshot marked complete and the pointer ``root/_current``
       advanced to it, as the very last step. A run stopped earlier leaves the previous snapshot
       current; a rerun writes a fresh snapshot with identical content.

    Returns ``table_name, row_count, published`` for the candidate tables.
    """
    snap_name = f"snapshot-{int(time.time())}-{uuid.uuid4().hex[:8]}"
    snap = f"{_snapshots_dir(root)}/{snap_name}"

    events = stage_events(spread(lines, tasks), f"{snap}/_staging", prefix)
    rejected = events.where(F.col("kind") == REJECTED).select("line_id", "pos", "body", "reject_reason")
    rejected.write.parquet(f"{snap}/rejected_events")

    tables = candidate_tables(events.where(F.col("kind") != REJECTED), read_employees(directory), prefix)
    for name in TABLE_NAMES:
        _write_table(tables[name], f"{snap}/{name}", name)
    written = {name: _written_table(tables[name], f"{snap}/{name}", name) for name in TABLE_NAMES}

    checked = checked_tables(written).collect()
    counts = {r["table_name"]: r["violation_count"] for r in checked if r["rule"] == ALL_ROWS}
    violations = [r for r in checked if r["rule"] != ALL_ROWS and r["violation_count"]]
    # The staged copy of every parsed event was only needed to build the
    # tables; this run wrote it, so it removes it.
    remove_own_folder(spark, f"{snap}/_staging")
    published = not violations
    if published:
        write_text_atomically(spark, f"{snap}/_COMPLETE", snap_name)
        advance_pointer(spark, f"{root}/_current", snap_name)
        wh = Warehouse(
            staff=written["employees"],
            sessions=written["sessions"],
            requests=written["api_requests"],
            tools=written["tool_events"],
            prompts=written["user_prompts"],
            errors=written["api_errors"],
        )
        log.info("published %s: %s", snap_name, summary_stats(wh).first().asDict())
    else:
        log.warning(
            "load %s not published, integrity violations: %s",
            snap_name,
            [(r["table_name"], r["rule"], r["violation_count"]) for r in violations],
        )
    rows = [(name, counts[name], published) for name in TABLE_NAMES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, published boolean")


def etl_run_report(
    spark: SparkSession,
    lines: DataFrame,
    directory: DataFrame,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """One row of load counts: ingest, validation and rows per output table.

    A single pass: every counter is summed per session id (events that form
    no session fall into one null group, combined map-side), and the per
    session rows are then summed again. The session count is the number of
    non-null groups whose last event carries an email, the rule the session
    table uses, so no copy of the parsed events is needed.
    """
    counters = ingest_counters(lines)
    validated = validate_events(counters, prefix).withColumnRenamed("error", "reject_reason")
    rows = type_attributes(validated, keep=("batch", "event", "ingest_error", "is_valid"))

    is_event = F.col("event") == 1
    ok = is_event & F.col("is_valid")
    forms_session = ok & F.col("session_id").isNotNull() & (F.col("session_id") != "")

    def body_is(*kinds: str) -> F.Column:
        return F.col("body").isin(*[prefix + k for k in kinds])

    counts = {
        "batches": F.col("batch"),
        "events": F.col("event"),
        "ingest_errors": F.col("ingest_error"),
        "valid_events": ok.cast("long"),
        "invalid_events": (is_event & ~F.col("is_valid")).cast("long"),
        "api_requests": (ok & body_is("api_request")).cast("long"),
        "tool_events": (ok & body_is("tool_decision", "tool_result")).cast("long"),
        "user_prompts": (ok & body_is("user_prompt")).cast("long"),
        "api_errors": (ok & body_is("api_error")).cast("long"),
    }
    owner = F.when(forms_session, F.col("user_email")).alias("_owner")
    per_owner = rows.groupBy(F.when(forms_session, F.col("session_id")).alias("_session"), owner).agg(
        *[F.sum(c).alias(name) for name, c in counts.items()], F.max(input_order()).alias("_last")
    )
    per_session = per_owner.groupBy("_session").agg(
        *[F.sum(name).alias(name) for name in counts], F.max_by("_owner", "_last").alias("_owner")
    )
    totals = per_session.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in counts],
        F.count_if(F.col("_session").isNotNull() & F.col("_owner").isNotNull()).alias("sessions"),
    )
    employees = directory.select(F.count(F.lit(1))).scalar()
    return totals.select(
        "batches",
        "events",
        "ingest_errors",
        "valid_events",
        "invalid_events",
        employees.alias("employees"),
        "sessions",
        "api_requests",
        "tool_events",
        "user_prompts",
        "api_errors",
    )


def daily_spend_from_logs(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """End to end: raw lines to daily request cost with trailing means and running total.

    Only the request rows are needed, so a single pass parses each line and
    message once and feeds the daily aggregate directly.
    """
    return costs.cost_trends(extract_api_requests(typed_events(lines, prefix), prefix))


def merge_sessions_incremental(
    spark: SparkSession,
    old_sessions: DataFrame,
    lines: DataFrame,
    root: str,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Upsert sessions of new log lines into an existing session table.

    The merged table is written as a new version under ``root`` and read
    back; the input table is never modified. A rerun after a stop therefore
    starts again from the same old table and the same lines, and cannot count
    the new lines twice. The version becomes visible through ``root/_current``
    only once it is completely written.
    """
    new = derive_sessions(typed_events(lines, prefix), prefix)
    merged = merge_sessions(old_sessions, new)
    version = f"version-{int(time.time())}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/versions/{version}"
    merged.write.mode("overwrite").parquet(path)
    advance_pointer(spark, f"{root}/_current", version)
    return spark.read.parquet(path)
