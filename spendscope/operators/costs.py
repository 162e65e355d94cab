"""Cost, token and activity aggregates over the request fact table.

Every money total is an exact decimal sum (see
:func:`spendscope.functions.numeric.money_sum`), so a figure does not depend on
partitioning. Joins to staff aggregate the facts per email first: the join then
sees one row per user instead of one per request, and the distinct-user count
becomes a count of those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.numeric import money_sum, money_sum_over, round_half_even, share_or_null


def _date(c: str = "timestamp"):
    return F.to_date(F.col(c))


def _daily_base(requests: DataFrame) -> DataFrame:
    return requests.groupBy(_date().alias("date")).agg(
        F.count(F.lit(1)).alias("request_count"),
        money_sum("cost_usd").alias("total_cost"),
        F.sum("input_tokens").alias("total_input_tokens"),
        F.sum("output_tokens").alias("total_output_tokens"),
        F.avg("duration_ms").alias("avg_duration_ms"),
    )


def daily_costs(requests: DataFrame) -> DataFrame:
    """Per calendar date: requests, cost, tokens, mean cost and duration."""
    d = _daily_base(requests)
    return d.select(
        "date",
        "request_count",
        "total_cost",
        "total_input_tokens",
        "total_output_tokens",
        (F.col("total_cost") / F.col("request_count")).alias("avg_cost_per_request"),
        "avg_duration_ms",
    ).orderBy("date")


def cost_by_model(requests: DataFrame) -> DataFrame:
    """Per exact model text: requests, cost, mean cost, tokens, mean duration."""
    m = requests.groupBy("model").agg(
        F.count(F.lit(1)).alias("request_count"),
        money_sum("cost_usd").alias("total_cost"),
        F.sum("input_tokens").alias("total_input_tokens"),
        F.sum("output_tokens").alias("total_output_tokens"),
        F.avg("duration_ms").alias("avg_duration_ms"),
    )
    return m.select(
        "model",
        "request_count",
        "total_cost",
        (F.col("total_cost") / F.col("request_count")).alias("avg_cost"),
        "total_input_tokens",
        "total_output_tokens",
        "avg_duration_ms",
    ).orderBy(F.desc("total_cost"), "model")


def _requests_per_user(requests: DataFrame) -> DataFrame:
    """Requests pre-aggregated per email; combined map-side, so a busy account stays cheap."""
    return requests.groupBy("user_email").agg(
        F.count(F.lit(1)).alias("n"),
        money_sum("cost_usd").alias("cost"),
    )


def _cost_by_staff_attribute(requests: DataFrame, staff: DataFrame, attribute: str, avg_name: str) -> DataFrame:
    per_user = _requests_per_user(requests)
    joined = per_user.join(
        staff.select(F.col("email").alias("user_email"), F.col(attribute)), "user_email", "inner"
    )
    g = joined.groupBy(attribute).agg(
        F.sum("n").alias("request_count"),
        money_sum("cost").alias("total_cost"),
        F.countDistinct("user_email").alias("unique_users"),
    )
    return g.select(
        attribute,
        F.col("request_count").cast("bigint").alias("request_count"),
        "total_cost",
        (F.col("total_cost") / F.col("request_count")).alias(avg_name),
        "unique_users",
    )


def cost_by_practice(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """Requests of known staff per practice: count, cost, mean cost, distinct users."""
    return _cost_by_staff_attribute(requests, staff, "practice", "avg_cost").orderBy(
        F.desc("total_cost"), "practice"
    )


def cost_by_level(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """Requests of known staff per level, in text order (L1, L10, L2)."""
    return _cost_by_staff_attribute(requests, staff, "level", "avg_cost_per_request").orderBy("level")


def hourly_activity(requests: DataFrame) -> DataFrame:
    """Requests and cost per hour of day (UTC wall clock); empty hours absent."""
    return (
        requests.groupBy(F.hour("timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("request_count"), money_sum("cost_usd").alias("total_cost"))
        .orderBy("hour")
    )


def weekday_activity(requests: DataFrame) -> DataFrame:
    """Requests and cost per weekday, 0 = Sunday to 6 = Saturday."""
    return (
        requests.groupBy((F.dayofweek("timestamp") - 1).alias("day_of_week"))
        .agg(F.count(F.lit(1)).alias("request_count"), money_sum("cost_usd").alias("total_cost"))
        .orderBy("day_of_week")
    )


# Short weekday names, Sunday first, as day_of_week 0..6.
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def weekday_activity_named(requests: DataFrame) -> DataFrame:
    """:func:`weekday_activity` plus ``day_name`` (Sun..Sat)."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return weekday_activity(requests).withColumn(
        "day_name", F.element_at(names, F.col("day_of_week") + 1)
    )


def daily_cost_series(requests: DataFrame) -> DataFrame:
    """Series ``(ds, y)``: cost per date with requests, for forecasting."""
    return (
        requests.groupBy(_date().alias("ds")).agg(money_sum("cost_usd").alias("y")).orderBy("ds")
    )


def daily_usage_series(requests: DataFrame) -> DataFrame:
    """Series ``(ds, y)``: request count per date with requests."""
    return requests.groupBy(_date().alias("ds")).agg(F.count(F.lit(1)).alias("y")).orderBy("ds")


def model_daily_usage(requests: DataFrame) -> DataFrame:
    """Requests and cost per (date, model)."""
    return (
        requests.groupBy(_date().alias("date"), "model")
        .agg(F.count(F.lit(1)).alias("request_count"), money_sum("cost_usd").alias("total_cost"))
        .orderBy("date", "model")
    )


def user_daily_costs(requests: DataFrame) -> DataFrame:
    """Requests, cost and tokens per (user_email, date)."""
    return requests.groupBy("user_email", _date().alias("date")).agg(
        F.count(F.lit(1)).alias("request_count"),
        money_sum("cost_usd").alias("total_cost"),
        F.sum("input_tokens").alias("total_input_tokens"),
        F.sum("output_tokens").alias("total_output_tokens"),
    )


def _trailing(n_rows: int):
    # One row per date: a single ordered window over days is small by nature.
    return Window.orderBy("date").rowsBetween(-(n_rows - 1), Window.currentRow)


def _exact_mean(c: str, w) -> F.Column:
    """Mean over a frame from an exact sum, identical on any engine."""
    return money_sum_over(c, w) / F.count(F.lit(1)).over(w)


def cost_trends(requests: DataFrame) -> DataFrame:
    """Daily costs with 7- and 14-row trailing means and a running total.

    Windows count rows, not dates: a day without requests is not a row.
    """
    d = daily_costs(requests)
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return d.select(
        "*",
        _exact_mean("total_cost", _trailing(7)).alias("cost_7d_ma"),
        _exact_mean("total_cost", _trailing(14)).alias("cost_14d_ma"),
        money_sum_over("total_cost", running).alias("cumulative_cost"),
    ).orderBy("date")


def token_trends(requests: DataFrame) -> DataFrame:
    """Daily costs plus ``total_tokens`` and its 7-row trailing mean."""
    d = daily_costs(requests).withColumn(
        "total_tokens", F.col("total_input_tokens") + F.col("total_output_tokens")
    )
    w = _trailing(7)
    return d.withColumn(
        "tokens_7d_ma", F.sum("total_tokens").over(w) / F.count(F.lit(1)).over(w)
    ).orderBy("date")


def model_comparison(requests: DataFrame) -> DataFrame:
    """Per-model costs with share of total cost and cost per thousand tokens."""
    m = cost_by_model(requests)
    # One row per model: a window over all of them is small, and the requests are read once.
    grand_total = money_sum_over("total_cost", Window.partitionBy())
    tokens = F.col("total_input_tokens") + F.col("total_output_tokens")
    return m.select(
        "*",
        round_half_even(share_or_null(F.lit(100.0) * F.col("total_cost"), grand_total), 1).alias("cost_share_pct"),
        tokens.alias("total_tokens"),
        round_half_even(share_or_null(F.lit(1000.0) * F.col("total_cost"), tokens), 4).alias("cost_per_1k_tokens"),
    ).orderBy(F.desc("total_cost"), "model")
