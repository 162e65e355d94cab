"""Structured Streaming jobs over arriving log lines.

Lines are read with the file stream source; progress lives in a checkpoint
folder, so a restarted job neither loses nor repeats input files. Every write
inside ``foreachBatch`` goes to a folder named by the batch id and replaces
it, so a batch replayed after a failure rewrites the same output instead of
appending it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendscope.functions.numeric import money_sum
from spendscope.operators.normalize import (
    extract_api_requests,
    finish_sessions,
    merge_session_partials,
    session_partials,
)
from spendscope.operators.validation import DEFAULT_PREFIX, type_attributes, validate_events
from spendscope.plans.etl import REJECTED, candidate_tables, stage_events
from spendscope.sources.directory import read_employees
from spendscope.sources.logs import LINE_SCHEMA, ingest_counters
from spendscope.sources.storage import advance_pointer, list_children, read_pointer, remove_own_folder

_FACTS = ("api_requests", "tool_events", "user_prompts", "api_errors")


def read_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw lines ``(line_id, file_name, line)`` from the Parquet files or folders that ``source`` matches."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _started(stream_writer, checkpoint: str) -> StreamingQuery:
    """The stream over all lines available now."""
    return stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _batch_versions(spark: SparkSession, folder: str) -> list[int]:
    out = []
    for name in list_children(spark, folder):
        if name.startswith("batch_id="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _typed_batch(batch: DataFrame, prefix: str) -> DataFrame:
    validated = validate_events(ingest_counters(batch).where(F.col("event") == 1), prefix)
    return type_attributes(validated.withColumnRenamed("error", "reject_reason"), keep=("is_valid", "reject_reason"))


def _session_partials_upto(spark: SparkSession, root: str, upto: int) -> DataFrame | None:
    """Session partials of all batches up to ``upto``: the latest compaction
    at or before it plus the per-batch deltas written after that compaction.
    """
    state = f"{root}/state/sessions"
    compacted = [v for v in _batch_versions(spark, f"{state}/compacted") if v <= upto]
    deltas = [v for v in _batch_versions(spark, f"{state}/deltas") if v <= upto]
    last = compacted[-1] if compacted else -1
    parts = []
    if compacted:
        parts.append(spark.read.parquet(f"{state}/compacted/batch_id={last}"))
    if any(v > last for v in deltas):
        # The deltas folder is read as one table partitioned by batch id, so
        # only the batches after the compaction are scanned.
        later = spark.read.parquet(f"{state}/deltas").where(
            (F.col("batch_id") > last) & (F.col("batch_id") <= upto)
        )
        parts.append(later.drop("batch_id"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_load_lines(
    spark: SparkSession,
    lines: DataFrame,
    directory: DataFrame,
    root: str,
    prefix: str = DEFAULT_PREFIX,
    compact_every: int = 10,
) -> DataFrame:
    """Load a stream of lines into the six warehouse tables, restart-safe.

    Per micro-batch: the batch's typed events are staged once; the four fact
    tables receive the batch's rows; the batch's session partial aggregates
    are written as a delta; rejected events are counted. Every
    ``compact_every`` batches the deltas are folded into a compacted session
    state, so a batch writes work in proportion to its own size and readers
    merge at most ``compact_every`` deltas onto the last compaction. Sessions
    keep the ordinal of their last event, so the owner stays right across
    batches. Returns ``table_name, row_count`` of the tables after all
    available lines are processed.
    """
    tables = f"{root}/tables"
    state = f"{root}/state/sessions"
    read_employees(directory).write.mode("overwrite").parquet(f"{tables}/employees")

    def process(batch: DataFrame, batch_id: int) -> None:
        staging = f"{root}/staging/batch_id={batch_id}"
        events = stage_events(batch, staging, prefix)
        valid = events.where(F.col("kind") != REJECTED)
        # Events are staged by type, so each table reads only its own.
        current = candidate_tables(valid, directory, prefix)
        for name in _FACTS:
            current[name].write.mode("overwrite").parquet(f"{tables}/{name}/batch_id={batch_id}")
        events.where(F.col("kind") == REJECTED).groupBy("reject_reason").agg(
            F.count(F.lit(1)).alias("event_count")
        ).write.mode("overwrite").parquet(f"{root}/rejects/batch_id={batch_id}")
        session_partials(valid, prefix).write.mode("overwrite").parquet(f"{state}/deltas/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            merged = merge_session_partials(_session_partials_upto(spark, root, batch_id))
            merged.write.mode("overwrite").parquet(f"{state}/compacted/batch_id={batch_id}")
        advance_pointer(spark, f"{root}/_sessions_version", str(batch_id), order=batch_id)
        # The batch's staged events were written above and are no longer needed;
        # a replay of the batch stages them again from its input files.
        remove_own_folder(spark, staging)

    _started(lines.writeStream.foreachBatch(process), f"{root}/_checkpoint").awaitTermination()
    return stream_table_counts(spark, root)


def stream_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six tables of a streaming load as they stand now."""
    tables = f"{root}/tables"
    out = {"employees": spark.read.parquet(f"{tables}/employees")}
    version = read_pointer(spark, f"{root}/_sessions_version")
    if version:
        partials = _session_partials_upto(spark, root, int(version))
        if partials is not None:
            out["sessions"] = finish_sessions(merge_session_partials(partials))
    for name in _FACTS:
        if _batch_versions(spark, f"{tables}/{name}"):
            out[name] = spark.read.parquet(f"{tables}/{name}")
    return out


def stream_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the six tables as they stand now, in one query."""
    current = stream_tables(spark, root)
    parts = []
    for name in ("employees", "sessions", *_FACTS):
        if name in current:
            counted = current[name].agg(F.count(F.lit(1)).alias("row_count"))
        else:
            counted = spark.range(1).select(F.lit(0).cast("bigint").alias("row_count"))
        parts.append(counted.select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    rows = [(r["table_name"], r["row_count"]) for r in out.collect()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# State partitions of the small running aggregates (one row per date, or one
# row of counters): more would only add empty state stores per micro-batch.
SMALL_STATE_PARTITIONS = 8


def _complete_result(
    spark: SparkSession, aggregated: DataFrame, root: str, state_partitions: int = SMALL_STATE_PARTITIONS
) -> DataFrame:
    """Run a complete-mode aggregation to the end of the input; return its last result.

    The aggregation's state is split into ``state_partitions`` stores; the
    number is fixed in the checkpoint when the query first starts, so a
    restart keeps it. A stream copies the session's settings when it starts, so
    the session's own shuffle setting is back before the first batch is read.
    """
    results = f"{root}/results"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{results}/batch_id={batch_id}")
        advance_pointer(spark, f"{root}/_latest", str(batch_id), order=batch_id)

    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        writer = aggregated.writeStream.outputMode("complete").foreachBatch(publish)
        query = _started(writer, f"{root}/_checkpoint")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    latest = read_pointer(spark, f"{root}/_latest")
    if latest is None:
        return spark.createDataFrame([], aggregated.schema)
    return spark.read.parquet(f"{results}/batch_id={latest}")


def stream_daily_costs(spark: SparkSession, lines: DataFrame, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Daily request count and cost kept current as lines arrive.

    No watermark: an event that arrives weeks late still updates its own
    date. The state is one row per calendar date, so it grows with the
    calendar, not with the data.
    """
    typed = _typed_batch(lines, prefix).where(F.col("is_valid"))
    requests = extract_api_requests(typed, prefix)
    daily = requests.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("request_count"),
        money_sum("cost_usd").alias("total_cost"),
    )
    result = _complete_result(spark, daily, root)
    return result.select("date", "request_count", "total_cost").orderBy("date")


def stream_ingest_stats(spark: SparkSession, lines: DataFrame, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Running ingest and validation counters over a stream of lines."""
    validated = validate_events(ingest_counters(lines), prefix)
    is_event = F.col("event") == 1
    counters = validated.agg(
        F.sum("batch").alias("batches"),
        F.sum("event").alias("events"),
        F.sum("ingest_error").alias("errors"),
        F.count_if(is_event & F.col("is_valid")).alias("valid_events"),
        F.count_if(is_event & ~F.col("is_valid")).alias("invalid_events"),
    )
    result = _complete_result(spark, counters, root)
    return result.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("batches", "events", "errors")],
        "valid_events",
        "invalid_events",
    )
