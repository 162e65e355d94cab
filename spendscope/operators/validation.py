"""Event validation and attribute typing.

An event is valid when it has a non-empty ``body`` naming a known event type,
a non-empty ``attributes`` object holding every required key, and a parsable
``event.timestamp``. Each rejected event carries the message of the first rule
it breaks, so that rejects can be reviewed and counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.typing import decimal_or, event_time, integer_or, true_text

# Tag prefix of every event type in the telemetry stream.
DEFAULT_PREFIX = "code_assistant."

# Keys every event must carry, checked first and in this order.
COMMON_FIELDS = ("event.timestamp", "session.id", "user.email")

# Further required keys per event type, in check order.
REQUIRED_FIELDS = {
    "api_request": ("model", "input_tokens", "output_tokens", "cost_usd", "duration_ms"),
    "tool_decision": ("tool_name", "decision", "source"),
    "tool_result": ("tool_name", "success", "duration_ms"),
    "user_prompt": ("prompt_length",),
    "api_error": ("error", "status_code"),
}

EVENT_TYPES = tuple(REQUIRED_FIELDS)

# Attributes whose values become typed columns, by how they are read.
TEXT_KEYS = ("model", "tool_name", "decision", "source", "decision_type", "decision_source", "error", "status_code")
INTEGER_KEYS = ("input_tokens", "output_tokens", "cache_read_tokens", "cache_creation_tokens", "duration_ms", "prompt_length")
TYPED_KEYS = (*COMMON_FIELDS, *TEXT_KEYS, *INTEGER_KEYS, "attempt", "cost_usd", "success")


def _required_keys(body: Column, prefix: str) -> Column:
    """Array of required keys for the event's type, null for an unknown type."""
    expr = None
    for kind, fields in REQUIRED_FIELDS.items():
        keys = F.array(*[F.lit(k) for k in (*COMMON_FIELDS, *fields)])
        cond = body == F.lit(prefix + kind)
        expr = F.when(cond, keys) if expr is None else expr.when(cond, keys)
    return expr


def validate_events(events: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Tag every event with ``is_valid`` and the first rule it breaks.

    Keeps the input columns and adds ``event_time`` (the parsed timestamp, so
    later steps do not parse it again), ``is_valid`` and ``error``.
    """
    body = F.col("body")
    attrs = F.col("attributes")
    required = _required_keys(body, prefix)
    missing = F.try_element_at(F.filter(required, lambda k: ~F.map_contains_key(attrs, k)), F.lit(1))
    stamp = attrs.getItem("event.timestamp")
    parsed_time = event_time(stamp)
    error = (
        F.when(body.isNull() | (body == ""), F.lit("Missing 'body' field"))
        .when(attrs.isNull() | (F.size(attrs) == 0), F.concat(F.lit("Missing or invalid 'attributes' for "), body))
        .when(required.isNull(), F.concat(F.lit("Unknown event type: "), body))
        .when(missing.isNotNull(), F.concat(F.lit("Missing required field '"), missing, F.lit("' in "), body))
        .when(parsed_time.isNull(), F.concat(F.lit("Invalid timestamp format: "), F.coalesce(stamp, F.lit("None"))))
    )
    return events.withColumns(
        {
            "event_time": parsed_time,
            "error": error,
        }
    ).withColumn("is_valid", F.col("error").isNull())


def validation_report(validated: DataFrame) -> DataFrame:
    """The contract view of :func:`validate_events`: ``line_id, pos, body, is_valid, error``."""
    return validated.select("line_id", "pos", "body", "is_valid", "error")


def valid_events(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("is_valid"))


def rejected_events(validated: DataFrame) -> DataFrame:
    """Rejected events with their error, kept for review."""
    return validated.where(~F.col("is_valid"))


def validation_stats(validated: DataFrame) -> DataFrame:
    """Counts per error message, plus a null-error row for the valid events.

    Overall totals are sums over the per-message counts, attached as scalar
    subqueries: the events are aggregated once, and no window gathers the
    (possibly large) set of messages into one task.
    """
    per_error = validated.groupBy("error").agg(F.count(F.lit(1)).alias("event_count"))
    totals = per_error.agg(
        F.sum("event_count").alias("total_events"),
        F.coalesce(F.sum(F.when(F.col("error").isNull(), F.col("event_count"))), F.lit(0)).alias("valid_events"),
        F.coalesce(F.sum(F.when(F.col("error").isNotNull(), F.col("event_count"))), F.lit(0)).alias("invalid_events"),
    )
    return per_error.select(
        "error",
        "event_count",
        totals.select("total_events").scalar().alias("total_events"),
        totals.select("valid_events").scalar().alias("valid_events"),
        totals.select("invalid_events").scalar().alias("invalid_events"),
    )


def type_attributes(valid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns of valid events with the warehouse defaults.

    Text keys stay text (null when absent); integer keys default to 0, except
    ``attempt`` which is 1 when absent; ``cost_usd`` defaults to 0.0;
    ``success`` is true only for the text ``true`` in any case. Columns named
    in ``keep`` are carried through unchanged.
    """
    attrs = F.col("attributes")

    def text(key: str) -> Column:
        return attrs.getItem(key)

    event_time_col = F.col("event_time") if "event_time" in valid.columns else event_time(text("event.timestamp"))
    return valid.select(
        "line_id",
        "pos",
        "body",
        event_time_col.alias("event_time"),
        text("session.id").alias("session_id"),
        text("user.email").alias("user_email"),
        *[text(k).alias(k) for k in TEXT_KEYS],
        *[integer_or(text(k)).alias(k) for k in INTEGER_KEYS],
        F.when(~F.map_contains_key(attrs, "attempt"), F.lit(1).cast("bigint"))
        .otherwise(integer_or(text("attempt")))
        .alias("attempt"),
        decimal_or(text("cost_usd")).alias("cost_usd"),
        true_text(text("success")).alias("success"),
        *keep,
    )


def classify_events(valid: DataFrame) -> DataFrame:
    """Valid events counted per exact ``body`` tag: ``body, event_count``."""
    return valid.groupBy("body").agg(F.count(F.lit(1)).alias("event_count"))
