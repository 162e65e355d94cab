"""Normalisation of typed events into warehouse fact tables and sessions.

Inputs are the typed valid events of
:func:`spendscope.operators.validation.type_attributes`. Each fact extractor is
a filter plus a projection, so all of them can share one scan of the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.numeric import MONEY_DECIMAL, merged_money_sums, money_parts, money_sums
from spendscope.operators.validation import DEFAULT_PREFIX

_KEY_COLUMNS = ("line_id", "pos", "session_id", "user_email")

SESSION_COLUMNS = (
    "session_id",
    "user_email",
    "started_at",
    "ended_at",
    "event_count",
    "total_cost_usd",
    "total_input_tokens",
    "total_output_tokens",
)

TOOL_EVENT_COLUMNS = (
    *_KEY_COLUMNS,
    "timestamp",
    "event_type",
    "tool_name",
    "decision",
    "decision_source",
    "success",
    "duration_ms",
)


def _of_type(typed: DataFrame, kind: str, prefix: str) -> DataFrame:
    return typed.where(F.col("body") == F.lit(prefix + kind))


def _keys() -> list:
    return [*_KEY_COLUMNS, F.col("event_time").alias("timestamp")]


def extract_api_requests(typed: DataFrame, prefix: str = DEFAULT_PREFIX, keep: tuple[str, ...] = ()) -> DataFrame:
    """API requests: model, four token counts, cost and duration (bad numbers are 0), and the columns in ``keep``."""
    return _of_type(typed, "api_request", prefix).select(
        *_keys(),
        "model",
        "input_tokens",
        "output_tokens",
        "cache_read_tokens",
        "cache_creation_tokens",
        "cost_usd",
        "duration_ms",
        *keep,
    )


def extract_tool_decisions(typed: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Tool decisions; the attribute ``source`` becomes ``decision_source``."""
    return _of_type(typed, "tool_decision", prefix).select(
        *_keys(),
        F.lit("decision").alias("event_type"),
        "tool_name",
        "decision",
        F.col("source").alias("decision_source"),
        F.lit(None).cast("boolean").alias("success"),
        F.lit(None).cast("bigint").alias("duration_ms"),
    )


def extract_tool_results(typed: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Tool results; ``decision_type`` becomes ``decision``; success and duration never null."""
    return _of_type(typed, "tool_result", prefix).select(
        *_keys(),
        F.lit("result").alias("event_type"),
        "tool_name",
        F.col("decision_type").alias("decision"),
        "decision_source",
        "success",
        "duration_ms",
    )


def build_tool_events(typed: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Decisions and results in one table, from a single pass over the events."""
    is_decision = F.col("body") == F.lit(prefix + "tool_decision")
    is_result = F.col("body") == F.lit(prefix + "tool_result")
    return typed.where(is_decision | is_result).select(
        *_keys(),
        F.when(is_decision, F.lit("decision")).otherwise(F.lit("result")).alias("event_type"),
        "tool_name",
        F.when(is_decision, F.col("decision")).otherwise(F.col("decision_type")).alias("decision"),
        F.when(is_decision, F.col("source")).otherwise(F.col("decision_source")).alias("decision_source"),
        F.when(is_result, F.col("success")).alias("success"),
        F.when(is_result, F.col("duration_ms")).alias("duration_ms"),
    )


def extract_user_prompts(typed: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """User prompts with their length; the prompt text is not kept."""
    return _of_type(typed, "user_prompt", prefix).select(*_keys(), "prompt_length")


def extract_api_errors(typed: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """API errors; ``status_code`` stays text and ``attempt`` is 1 when absent."""
    return _of_type(typed, "api_error", prefix).select(
        *_keys(),
        "model",
        "error",
        "status_code",
        "attempt",
        "duration_ms",
    )


def input_order() -> Column:
    """The place of an event in the input as one number, which hash aggregates can hold."""
    return F.col("line_id").cast("decimal(19,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("pos")


def session_partials(typed: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per-session partial aggregates that can be merged with later ones.

    Besides the session figures this keeps ``last_ordinal`` (the place of the last
    event in the input) so that the owner can be chosen correctly when partials of
    several loads or micro-batches are combined. The cost is kept in two exact parts
    until the final rounding.

    Events are first summed up per session and email, in numbers only; the owner is
    then chosen among these few rows.
    """
    is_request = F.col("body") == F.lit(prefix + "api_request")
    per_owner = (
        typed.where(F.col("session_id").isNotNull() & (F.col("session_id") != ""))
        .groupBy("session_id", "user_email")
        .agg(
            F.max(input_order()).alias("last_ordinal"),
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count(F.lit(1)).alias("event_count"),
            *money_sums(F.when(is_request, F.col("cost_usd")), "cost"),
            F.coalesce(F.sum(F.when(is_request, F.col("input_tokens"))), F.lit(0).cast("bigint")).alias(
                "total_input_tokens"
            ),
            F.coalesce(F.sum(F.when(is_request, F.col("output_tokens"))), F.lit(0).cast("bigint")).alias(
                "total_output_tokens"
            ),
        )
    )
    return merge_session_partials(per_owner)


def merge_session_partials(partials: DataFrame) -> DataFrame:
    """Combine several partial rows of the same session into one partial row."""
    return partials.groupBy("session_id").agg(
        F.max_by("user_email", "last_ordinal").alias("user_email"),
        F.max("last_ordinal").alias("last_ordinal"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("event_count").alias("event_count"),
        *merged_money_sums("cost"),
        F.sum("total_input_tokens").alias("total_input_tokens"),
        F.sum("total_output_tokens").alias("total_output_tokens"),
    )


def _rounded_cost(exact: Column, rest: Column) -> Column:
    """Half-even to 6 decimals; what the exact part can't hold is added if it is at least half a unit."""
    extra = F.when(F.abs(rest) >= 5e-7, F.when(F.abs(rest) < 1e9, F.bround(rest, 6)).otherwise(rest)).otherwise(0.0)
    return F.coalesce(F.bround(exact, 6).cast("double"), F.lit(0.0)) + F.coalesce(extra, F.lit(0.0))


def finish_sessions(partials: DataFrame) -> DataFrame:
    """Final session rows: cost rounded half-even to 6 decimals, ownerless sessions dropped."""
    return partials.where(F.col("user_email").isNotNull()).select(
        "session_id",
        "user_email",
        "started_at",
        "ended_at",
        F.col("event_count").cast("bigint").alias("event_count"),
        _rounded_cost(F.col("cost_exact"), F.col("cost_rest")).alias("total_cost_usd"),
        F.col("total_input_tokens").cast("bigint").alias("total_input_tokens"),
        F.col("total_output_tokens").cast("bigint").alias("total_output_tokens"),
    )


def derive_sessions(typed: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row per non-empty session id of the valid events.

    Span from least to greatest event time, count of all events, request cost
    (half-even to 6 decimals) and tokens, and the email of the last event in
    input order; a session whose last email is null is dropped. Every aggregate is
    combined map-side first, so a very busy session or account does not overload one
    task.
    """
    return finish_sessions(session_partials(typed, prefix))


def merge_sessions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` session rows into ``old`` on exact ``session_id``.

    Ids on one side keep their row. Ids on both take the earlier start, the
    later end, summed counts and tokens, the summed cost rounded half-even to
    6 decimals, and the owner of ``new``.
    """
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in SESSION_COLUMNS])
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in SESSION_COLUMNS])
    j = o.join(n, F.col("o_session_id") == F.col("n_session_id"), "full_outer")
    both = F.col("o_session_id").isNotNull() & F.col("n_session_id").isNotNull()

    def pick(c: str, combine):
        return F.when(both, combine(F.col(f"o_{c}"), F.col(f"n_{c}"))).otherwise(
            F.coalesce(F.col(f"n_{c}"), F.col(f"o_{c}"))
        )

    (old_exact, old_rest), (new_exact, new_rest) = money_parts("o_total_cost_usd"), money_parts("n_total_cost_usd")
    zero = F.lit(0).cast(MONEY_DECIMAL)
    cost = _rounded_cost(F.coalesce(old_exact, zero) + F.coalesce(new_exact, zero), old_rest + new_rest)
    return j.select(
        F.coalesce(F.col("n_session_id"), F.col("o_session_id")).alias("session_id"),
        F.coalesce(F.col("n_user_email"), F.col("o_user_email")).alias("user_email"),
        pick("started_at", F.least).alias("started_at"),
        pick("ended_at", F.greatest).alias("ended_at"),
        pick("event_count", lambda a, b: a + b).alias("event_count"),
        F.when(both, cost).otherwise(F.coalesce(F.col("n_total_cost_usd"), F.col("o_total_cost_usd"))).alias(
            "total_cost_usd"
        ),
        pick("total_input_tokens", lambda a, b: a + b).alias("total_input_tokens"),
        pick("total_output_tokens", lambda a, b: a + b).alias("total_output_tokens"),
    )
