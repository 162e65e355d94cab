"""Spend that is counted more than once because log events were delivered again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.numeric import merged_money_sums, money_parts, money_sums, money_total
from spendscope.operators.normalize import input_order
from spendscope.operators.validation import DEFAULT_PREFIX


def replayed_spend(typed: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Requests and cost of each day, and how much of both comes from replays.

    ``typed`` holds typed valid events with their ``log_event_id``. Of the requests
    with one id, the first in input order is the original and all others are
    replays; a request without an id is never a replay.

    Requests are summed per id and day, so an id delivered very often is one row a
    day when the originals are found, and the original is taken off its own day.
    """
    exact, rest = money_parts("cost_usd")
    first = {"first": F.min(input_order()), "first_exact": F.min_by(exact, input_order()), "first_rest": F.min_by(rest, input_order())}
    per_day = (
        typed.where(F.col("body") == F.lit(prefix + "api_request"))
        .groupBy("log_event_id", F.to_date("event_time").alias("date"))
        .agg(F.count(F.lit(1)).alias("requests"), *money_sums("cost_usd", "cost"), *[c.alias(name) for name, c in first.items()])
    )
    has_original = F.col("first") == F.min("first").over(Window.partitionBy("log_event_id"))
    known = F.col("log_event_id").isNotNull()
    zero = F.lit(0)

    def replays(total: str, original) -> F.Column:
        others = F.col(total) - F.when(F.col("has_original"), F.coalesce(original, zero)).otherwise(zero)
        return F.when(known, others).otherwise(zero)

    return (
        per_day.withColumn("has_original", has_original)
        .select(
            "date",
            "requests",
            "cost_exact",
            "cost_rest",
            replays("requests", F.lit(1)).alias("replayed"),
            replays("cost_exact", F.col("first_exact")).alias("again_exact"),
            replays("cost_rest", F.col("first_rest")).alias("again_rest"),
        )
        .groupBy("date")
        .agg(
            F.sum("requests").alias("request_count"),
            F.sum("replayed").alias("replayed_requests"),
            *merged_money_sums("cost"),
            *merged_money_sums("again"),
        )
        .select(
            "date",
            "request_count",
            money_total("cost").alias("total_cost"),
            "replayed_requests",
            money_total("again").alias("replayed_cost"),
        )
    )
