"""A warehouse load that bad rows can't block: they go to quarantine, the rest is published."""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators.validation import DEFAULT_PREFIX
from spendscope.plans.etl import REJECTED, TABLE_NAMES, candidate_tables, stage_events
from spendscope.sources.directory import EMPLOYEE_COLUMNS, read_employees
from spendscope.sources.logs import spread
from spendscope.sources.storage import advance_pointer, read_pointer, remove_own_folder

# The verdict of a row that is published, and the rules that put it in quarantine.
PUBLISHED = "published"
RULES = ("duplicate_key", "null_required", "missing_session", "missing_employee")

_REQUIRED = {
    "api_requests": ("session_id", "user_email", "timestamp", "model"),
    "tool_events": ("session_id", "user_email", "timestamp", "tool_name"),
    "user_prompts": ("session_id", "user_email", "timestamp"),
    "api_errors": ("session_id", "user_email", "timestamp"),
}


def _judged_employees(employees: DataFrame) -> DataFrame:
    """One row of equal ones is published; an email with differing rows has none."""
    differing = (
        employees.distinct().groupBy("email").agg((F.count(F.lit(1)) > 1).alias("differs"))
    )
    # Equal rows are counted, then written out again: the first of them is published.
    copies = employees.groupBy(*EMPLOYEE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    numbered = copies.join(differing, "email").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    kept = (F.col("copy") == 1) & ~F.col("differs")
    return numbered.select(*EMPLOYEE_COLUMNS, F.when(kept, PUBLISHED).otherwise("duplicate_key").alias("verdict"))


def _with_flag(rows: DataFrame, key: str, parents: DataFrame, flag: str) -> DataFrame:
    """``rows`` with ``flag`` true where ``key`` is among the distinct values of ``parents``."""
    known = parents.select(F.col(key), F.lit(True).alias(flag))
    return rows.join(known, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def load_clean_warehouse(
    spark: SparkSession,
    lines: DataFrame,
    directory: DataFrame,
    root: str,
    prefix: str = DEFAULT_PREFIX,
    tasks: int | None = None,
) -> DataFrame:
    """Load raw logs and directory; publish every row that breaks no constraint.

    Each candidate row is published or quarantined under the first rule it breaks:
    ``duplicate_key`` (employees whose email has several, differing rows, and all but
    one of equal rows), ``null_required``, ``missing_session`` (a fact whose session
    is not published) and ``missing_employee``. The lines are parsed over ``tasks`` tasks
    if given.

    Every table is written once, below a new snapshot folder, in one folder for each
    verdict, so published and quarantined rows lie side by side. The snapshot becomes
    current only as the last step; a run stopped earlier changes nothing, and a rerun
    writes the same tables. Returns the number of rows for each table and verdict.
    """
    name = f"snapshot-{int(time.time())}-{uuid.uuid4().hex[:8]}"
    snapshot = f"{root}/snapshots/{name}"
    staging = f"{snapshot}/_staging"
    events = stage_events(spread(lines, tasks), f"{staging}/events", prefix).where(F.col("kind") != REJECTED)
    tables = candidate_tables(events, read_employees(directory), prefix)

    written: dict[str, DataFrame] = {}

    def store(table: str, judged: DataFrame) -> None:
        path = f"{snapshot}/{table}"
        judged.write.partitionBy("verdict").parquet(path)
        written[table] = spark.read.schema(judged.schema).parquet(path)

    def published(table: str, key: str) -> DataFrame:
        return written[table].where(F.col("verdict") == PUBLISHED).select(key)

    store("employees", _judged_employees(tables["employees"]))
    emails = published("employees", "email").withColumnRenamed("email", "user_email")

    sessions = _with_flag(tables["sessions"], "user_email", emails, "_employee")
    verdict = F.when(F.col("_employee"), PUBLISHED).otherwise("missing_employee")
    store("sessions", sessions.select(*tables["sessions"].columns, verdict.alias("verdict")))

    # Parents are looked up once for each pair of session and email, not for each fact.
    pairs = events.select("session_id", "user_email").distinct()
    pairs = _with_flag(pairs, "session_id", published("sessions", "session_id"), "_session")
    pairs = _with_flag(pairs, "user_email", emails, "_employee")
    parents = F.when(~F.col("_session"), "missing_session").when(~F.col("_employee"), "missing_employee").otherwise(PUBLISHED)
    pairs.select("session_id", "user_email", parents.alias("_parents")).write.parquet(f"{staging}/parents")
    known = spark.read.schema("session_id string, user_email string, _parents string").parquet(f"{staging}/parents")

    for table, required in _REQUIRED.items():
        facts = tables[table].join(known, ["session_id", "user_email"], "left")
        incomplete = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
        verdict = F.when(incomplete, "null_required").otherwise(F.col("_parents"))
        store(table, facts.select(*tables[table].columns, verdict.alias("verdict")))

    counts = reduce(DataFrame.unionAll, [_verdict_counts(table, written[table]) for table in TABLE_NAMES])
    remove_own_folder(spark, staging)
    advance_pointer(spark, f"{root}/_current", name)
    return counts


def _verdict_counts(table: str, judged: DataFrame) -> DataFrame:
    return judged.agg(
        F.count(F.lit(1)).alias("candidate_rows"),
        *[F.count_if(F.col("verdict") == v).alias(f"{v}_rows" if v == PUBLISHED else v) for v in (PUBLISHED, *RULES)],
    ).select(F.lit(table).alias("table_name"), "*")


def read_clean_table(spark: SparkSession, root: str, table: str, verdict: str = PUBLISHED) -> DataFrame:
    """Rows of the current snapshot with one verdict: the published ones, or those a rule quarantined."""
    rows = spark.read.parquet(f"{root}/snapshots/{read_pointer(spark, f'{root}/_current')}/{table}")
    return rows.where(F.col("verdict") == verdict).drop("verdict")
