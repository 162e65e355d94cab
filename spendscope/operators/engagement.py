"""How people take up the assistant: retention, cost of prompts, sessions at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.numeric import merged_money_sums, money_sums, money_total


def weekly_retention(facts: list[DataFrame]) -> DataFrame:
    """Of the users first seen in a week, how many are active in each later week.

    A user is active in a week (Monday to Sunday) with any row of theirs in any
    of ``facts``. The rows are reduced to distinct (user, week) pairs before they are
    grouped by user, and a user's set of weeks is bounded by the calendar.
    """
    seen = [
        fact.where(F.col("user_email").isNotNull() & F.col("timestamp").isNotNull()).select(
            "user_email", F.trunc(F.to_date("timestamp"), "week").alias("week")
        )
        for fact in facts
    ]
    weeks = (
        reduce(DataFrame.unionAll, seen)
        .distinct()
        .groupBy("user_email")
        .agg(F.collect_set("week").alias("weeks"))
        .select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    )
    active = weeks.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    # Every member of a cohort is active in its first week.
    cohort = Window.partitionBy("cohort_week")
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active_users"))).over(cohort)
    return active.withColumn("cohort_size", size).withColumn(
        "retention_pct", 100.0 * F.col("active_users") / F.col("cohort_size")
    )


_PROMPT_FIGURES = ("prompt_count", "request_count", "total_output_tokens", "tool_runs", "error_count")


def prompt_costs(prompts: DataFrame, requests: DataFrame, tools: DataFrame, errors: DataFrame) -> DataFrame:
    """Requests, cost, tool runs and errors that followed each prompt of a session.

    A row belongs to the latest prompt of its session that is not after it; rows
    before any prompt make one row with ``prompted_at`` null. Prompts at the same
    instant are one row, with their number in ``prompt_count``.

    The latest prompt is first looked up among the rows of the same hour. What
    precedes the first prompt of an hour is summed into one row, which then takes
    the last prompt of an earlier hour, so a very long session is never ordered
    in one task.
    """

    def part(df: DataFrame, **figures: Column) -> DataFrame:
        values = [figures.get(name, F.lit(0)).cast("bigint").alias(name) for name in _PROMPT_FIGURES]
        cost = figures.get("cost", F.lit(0.0)).alias("cost")
        return df.select("session_id", F.col("timestamp").alias("at"), *values, cost)

    one = F.lit(1)
    rows = reduce(
        DataFrame.unionAll,
        [
            part(prompts, prompt_count=one),
            part(requests, request_count=one, total_output_tokens=F.col("output_tokens"), cost=F.col("cost_usd")),
            part(tools.where(F.col("event_type") == "result"), tool_runs=one),
            part(errors, error_count=one),
        ],
    )
    sums = [F.sum(name).alias(name) for name in _PROMPT_FIGURES]
    instants = rows.groupBy(
        "session_id", "at", F.to_date("at").alias("day"), F.hour("at").alias("hour")
    ).agg(*sums, *money_sums("cost", "cost"))
    so_far = Window.partitionBy("session_id", "day", "hour").orderBy("at")
    prompt_at = F.when(F.col("prompt_count") > 0, F.col("at"))
    in_hour = (
        instants.withColumn("prompted_at", F.max(prompt_at).over(so_far))
        .groupBy("session_id", "day", "hour", "prompted_at")
        .agg(*sums, *merged_money_sums("cost"))
    )

    figures = [*_PROMPT_FIGURES, "cost_exact", "cost_rest"]
    leading = F.col("prompted_at").isNull()
    earlier = Window.partitionBy("session_id").orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        in_hour.groupBy("session_id", "day", "hour")
        .agg(
            F.max("prompted_at").alias("last_prompt"),
            F.max(leading).alias("has_leading"),
            *[F.sum(F.when(leading, F.col(name))).alias(name) for name in figures],
        )
        .withColumn("prompted_at", F.max("last_prompt").over(earlier))
        .where("has_leading")
    )
    columns = ["session_id", "prompted_at", *figures]
    return (
        in_hour.where(~leading)
        .select(*columns)
        .unionAll(carried.select(*columns))
        .groupBy("session_id", "prompted_at")
        .agg(*sums, *merged_money_sums("cost"))
        .select(
            "session_id",
            "prompted_at",
            "prompt_count",
            "request_count",
            money_total("cost").alias("total_cost"),
            "total_output_tokens",
            "tool_runs",
            "error_count",
        )
    )


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """The most sessions open at one instant of each day, and the first such instant.

    A session is open from its start to its end, both included. One row per day on
    which a session starts; sessions that end before they start are left out.

    Starts and ends are counted per instant. Running counts are then taken inside
    each minute, over the minutes of each day and over the days, so that no task
    orders more than one minute of sessions, one day of minutes or all days.
    """
    valid = sessions.where(F.col("ended_at") >= F.col("started_at"))
    edges = valid.select(
        F.explode(
            F.array(
                F.struct(F.col("started_at").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                F.struct(F.col("ended_at").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
            )
        ).alias("edge")
    ).select("edge.*")
    minute = (F.hour("at") * 60 + F.minute("at")).alias("minute")
    instants = edges.groupBy(F.to_date("at").alias("date"), minute, "at").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    )

    def before(column: str, *keys: str, order: str) -> Column:
        frame = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(frame), F.lit(0))

    def peak(count: Column, at: Column) -> Column:
        # The least of these has the greatest count and, among equals, the earliest instant.
        return F.struct((-count).cast("bigint").alias("minus"), at.alias("at"))

    # A session still counts at the instant it ends.
    instants = instants.withColumn("change", F.col("opened") - F.col("closed"))
    instants = instants.withColumn("open", before("change", "date", "minute", order="at") + F.col("opened"))
    minutes = instants.groupBy("date", "minute").agg(
        F.sum("change").alias("change"), F.min(F.when(F.col("opened") > 0, peak(F.col("open"), F.col("at")))).alias("top")
    )
    minutes = minutes.withColumn("open", before("change", "date", order="minute"))
    # The peak of a part, raised by what is open when the part begins.
    on_top = peak(F.col("open") - F.col("top.minus"), F.col("top.at"))
    days = minutes.groupBy("date").agg(
        F.sum("change").alias("change"), F.min(F.when(F.col("top").isNotNull(), on_top)).alias("top")
    )
    days = days.withColumn("open", before("change", order="date")).where(F.col("top").isNotNull())
    midnight = F.col("date").cast("timestamp_ntz")
    best = F.least(peak(F.col("open"), midnight), on_top)
    return days.withColumn("best", best).select(
        "date", (-F.col("best.minus")).alias("peak_sessions"), F.col("best.at").alias("peak_at")
    )
