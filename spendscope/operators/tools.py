"""Tool usage: popularity, acceptance, success, duration and efficiency.

Inputs are the tool event table (decisions and results together) and, for
the practice split, the staff table. Each operator is one aggregation over the
tool events, combined map-side before its shuffle on ``tool_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.numeric import ratio, round_half_even, round_half_up


def _is_decision():
    return F.col("event_type") == F.lit("decision")


def _is_result():
    return F.col("event_type") == F.lit("result")


def tool_popularity(tools: DataFrame) -> DataFrame:
    """Per tool: all events, decisions accepted and rejected, results and successes."""
    return tools.groupBy("tool_name").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(_is_decision()).alias("decisions"),
        F.count_if(_is_decision() & (F.col("decision") == F.lit("accept"))).alias("accepted"),
        F.count_if(_is_decision() & (F.col("decision") == F.lit("reject"))).alias("rejected"),
        F.count_if(_is_result()).alias("results"),
        F.count_if(_is_result() & F.col("success")).alias("successes"),
    ).orderBy(F.desc("total_events"), "tool_name")


def tool_success_rates(tools: DataFrame) -> DataFrame:
    """Result rows per tool: count, successes, percentage to 1 decimal, halves up."""
    g = tools.where(_is_result()).groupBy("tool_name").agg(
        F.count(F.lit(1)).alias("total_results"),
        F.count_if(F.col("success")).alias("successes"),
    )
    return g.withColumn(
        "success_rate", round_half_up(F.lit(100.0) * F.col("successes") / F.col("total_results"), 1)
    ).orderBy("success_rate", "tool_name")


def tool_durations(tools: DataFrame) -> DataFrame:
    """Result rows with a duration per tool: executions, mean and maximum duration."""
    return (
        tools.where(_is_result() & F.col("duration_ms").isNotNull())
        .groupBy("tool_name")
        .agg(
            F.count(F.lit(1)).alias("executions"),
            F.avg("duration_ms").alias("avg_duration_ms"),
            F.max("duration_ms").alias("max_duration_ms"),
        )
        .orderBy(F.desc("avg_duration_ms"), "tool_name")
    )


def tool_overview(tools: DataFrame) -> DataFrame:
    """Popularity plus acceptance and success percentages (1 decimal, halves to even)."""
    p = tool_popularity(tools)
    return p.select(
        "*",
        round_half_even(F.lit(100.0) * ratio("accepted", "decisions"), 1).alias("acceptance_rate"),
        round_half_even(F.lit(100.0) * ratio("successes", "results"), 1).alias("success_rate"),
    ).orderBy(F.desc("total_events"), "tool_name")


def top_tools(tools: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` tools with the most events, with their rates."""
    return tool_overview(tools).orderBy(F.desc("total_events"), "tool_name").limit(n)


def tool_efficiency(tools: DataFrame) -> DataFrame:
    """Success rate scaled down by relative slowness, per tool.

    ``efficiency_score = r(success_rate * (1 - avg / M), 1)`` with ``M`` the
    greatest mean duration over tools, or the success rate when ``M <= 0``.
    The duration and success figures both come from the result rows, so one
    aggregation stands in for joining the two per-tool tables.
    """
    g = tools.where(_is_result()).groupBy("tool_name").agg(
        F.count("duration_ms").alias("executions"),
        F.coalesce(F.avg("duration_ms"), F.lit(0.0)).alias("avg_duration_ms"),
        F.coalesce(F.max("duration_ms"), F.lit(0).cast("bigint")).alias("max_duration_ms"),
        F.count(F.lit(1)).alias("total_results"),
        F.count_if(F.col("success")).alias("successes"),
    )
    g = g.withColumn(
        "success_rate", round_half_up(F.lit(100.0) * F.col("successes") / F.col("total_results"), 1)
    )
    # One row per tool: a window over all of them is small, and the events are read once.
    slowest = F.max("avg_duration_ms").over(Window.partitionBy())
    score = F.when(
        slowest > 0,
        round_half_even(F.col("success_rate") * (F.lit(1.0) - F.col("avg_duration_ms") / slowest), 1),
    ).otherwise(F.col("success_rate"))
    return g.withColumn("efficiency_score", score).orderBy(F.desc("efficiency_score"), "tool_name")


def fastest_tools(tools: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` tools with the smallest positive mean duration."""
    return (
        tool_efficiency(tools)
        .where(F.col("avg_duration_ms") > 0)
        .orderBy("avg_duration_ms", "tool_name")
        .limit(n)
    )


def tool_usage_by_practice(tools: DataFrame, staff: DataFrame) -> DataFrame:
    """Result rows of known staff per (tool, practice).

    Results are counted per (email, tool) first, so the join to staff sees
    one row per user and tool rather than one per event.
    """
    per_user = tools.where(_is_result()).groupBy("user_email", "tool_name").agg(F.count(F.lit(1)).alias("n"))
    joined = per_user.join(staff.select(F.col("email").alias("user_email"), "practice"), "user_email", "inner")
    return (
        joined.groupBy("tool_name", "practice")
        .agg(F.sum("n").cast("bigint").alias("usage_count"))
        .orderBy(F.desc("usage_count"), "tool_name", "practice")
    )


def decision_source_distribution(tools: DataFrame) -> DataFrame:
    """Decision rows per (decision_source, decision), nulls as their own value."""
    return (
        tools.where(_is_decision())
        .groupBy("decision_source", "decision")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "decision_source", "decision")
    )


def decision_source_rollup(tools: DataFrame) -> DataFrame:
    """Decision counts per (source, decision) plus a subtotal row per source.

    A ``rollup`` without its grand-total row; ``grouping`` tells a subtotal
    apart from a genuine null decision.
    """
    r = (
        tools.where(_is_decision())
        .rollup("decision_source", "decision")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.grouping("decision_source").alias("_g_source"),
            F.grouping("decision").alias("_g_decision"),
        )
    )
    return r.where(F.col("_g_source") == 0).select(
        "decision_source",
        "decision",
        (F.col("_g_decision") == 1).alias("is_subtotal"),
        "count",
    )
