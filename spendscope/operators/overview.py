"""Warehouse totals and headline KPIs, one row each.

Each total is an uncorrelated scalar subquery. Spark merges the subqueries
that read the same table into one scan, so the six tables are read once each
and no cross join is needed to put the figures side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.numeric import money_sum, ratio
from spendscope.sources.tables import Warehouse


def summary_stats(wh: Warehouse) -> DataFrame:
    """Users, sessions, requests, cost, tokens, tool events, prompts, errors, date range."""
    spark = wh.staff.sparkSession

    def one(df: DataFrame, agg) -> F.Column:
        return df.select(agg).scalar()

    zero = F.lit(0).cast("bigint")
    return spark.range(1).select(
        one(wh.staff, F.count(F.lit(1))).alias("total_users"),
        one(wh.sessions, F.count(F.lit(1))).alias("total_sessions"),
        one(wh.requests, F.count(F.lit(1))).alias("total_api_requests"),
        F.coalesce(one(wh.requests, money_sum("cost_usd")), F.lit(0.0)).alias("total_cost_usd"),
        F.coalesce(one(wh.requests, F.sum("input_tokens")), zero).alias("total_input_tokens"),
        F.coalesce(one(wh.requests, F.sum("output_tokens")), zero).alias("total_output_tokens"),
        one(wh.tools, F.count(F.lit(1))).alias("total_tool_events"),
        one(wh.prompts, F.count(F.lit(1))).alias("total_prompts"),
        one(wh.errors, F.count(F.lit(1))).alias("total_errors"),
        one(wh.sessions, F.min("started_at")).alias("date_range_start"),
        one(wh.sessions, F.max("ended_at")).alias("date_range_end"),
    )


def overview_kpis(summary: DataFrame) -> DataFrame:
    """Summary totals plus per-session, per-user and error-rate ratios.

    Denominators are floored at 1, and so is the session count in
    ``avg_sessions_per_user`` (0 sessions over 10 users gives 0.1). Nothing is
    rounded and cache tokens are not part of ``total_tokens``.
    """
    tokens = F.col("total_input_tokens") + F.col("total_output_tokens")
    return summary.select(
        "*",
        tokens.alias("total_tokens"),
        ratio("total_cost_usd", "total_sessions").alias("avg_cost_per_session"),
        ratio("total_cost_usd", "total_users").alias("avg_cost_per_user"),
        ratio(tokens, F.col("total_sessions")).alias("avg_tokens_per_session"),
        ratio(F.greatest(F.col("total_sessions"), F.lit(1)), F.col("total_users")).alias("avg_sessions_per_user"),
        ratio(F.lit(100.0) * F.col("total_errors"), F.col("total_api_requests")).alias("error_rate"),
    )
