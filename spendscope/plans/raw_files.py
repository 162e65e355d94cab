"""Load the warehouse straight from JSONL log files and a staff CSV file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions.numeric import money_sum
from spendscope.operators.validation import DEFAULT_PREFIX, type_attributes, validate_events
from spendscope.plans.etl import candidate_tables
from spendscope.sources.directory import read_directory_csv, read_employees
from spendscope.sources.logs import ingest_counters, read_jsonl_lines

log = logging.getLogger(__name__)


def load_raw_files(
    spark: SparkSession, log_paths: str | list[str], directory_path: str, root: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Write the six warehouse tables below ``root`` and report the usage of every staff row.

    The logs are parsed once into ``root/events``, from which all tables are derived.
    ``root/load_counts`` holds the numbers of lines, events, malformed lines and
    messages, and rejected events. A missing input file is an error. No integrity
    gate applies.

    Returns the employees, repeated rows included, each with the number, cost and
    events of the sessions that carry exactly its email.
    """
    employees = read_employees(read_directory_csv(spark, directory_path))
    counted = validate_events(ingest_counters(read_jsonl_lines(spark, log_paths)), prefix)
    parsed = type_attributes(counted, keep=("batch", "event", "ingest_error", "is_valid"))
    parsed.write.parquet(f"{root}/events")
    events = spark.read.parquet(f"{root}/events")

    rejected = ((F.col("event") == 1) & ~F.col("is_valid")).cast("long")
    totals = {"lines": F.col("batch"), "events": F.col("event"), "malformed": F.col("ingest_error"), "rejected": rejected}
    counts = events.agg(*[F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in totals.items()])
    counts.write.parquet(f"{root}/load_counts")
    log.info("read %s: %s", log_paths, spark.read.parquet(f"{root}/load_counts").first().asDict())

    tables = candidate_tables(events.where((F.col("event") == 1) & F.col("is_valid")), employees, prefix)
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}")

    per_email = (
        spark.read.parquet(f"{root}/sessions")
        .groupBy(F.col("user_email").alias("email"))
        .agg(
            F.count(F.lit(1)).alias("session_count"),
            money_sum("total_cost_usd").alias("total_cost"),
            F.sum("event_count").alias("total_events"),
        )
    )
    return (
        spark.read.parquet(f"{root}/employees")
        .join(per_email, "email", "left")
        .fillna({"session_count": 0, "total_cost": 0.0, "total_events": 0})
    )
