"""Sketch-based variants of distinct counts and quantiles.

At large scale exact distinct counts and exact quantiles need state that
grows with the data. These operators keep fixed-size sketches instead
(HyperLogLog registers, quantile summaries) that merge map-side, with error
bounds chosen well inside what each report tolerates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.numeric import merged_money_sums, money_sums, money_total

# Register counts (log2) of the HyperLogLog sketches. A sketch of 2^k
# registers has a relative standard error near 1.04 / 2^(k/2): 0.4% at 16,
# five times inside a 2% tolerance, and 0.8% at 14, six times inside 5%.
# Below a few thousand values the sketch still holds the values themselves
# and counts exactly.
DAILY_USERS_LG_K = 16
GROUP_USERS_LG_K = 14
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def _distinct_estimate(column: str, lg_k: int) -> F.Column:
    """Estimated distinct count from a HyperLogLog sketch merged map-side."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_unique_users_by_practice(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """Per practice request cost with an approximate distinct-user count.

    Counts and cost are exact; ``unique_users`` comes from a HyperLogLog
    sketch of the emails. Requests are summed per user before the join, so an account
    with a large share of them is one row there.
    """
    per_user = requests.groupBy("user_email").agg(F.count(F.lit(1)).alias("requests"), *money_sums("cost_usd", "cost"))
    joined = per_user.join(staff.select(F.col("email").alias("user_email"), "practice"), "user_email", "inner")
    g = joined.groupBy("practice").agg(
        F.sum("requests").alias("request_count"),
        *merged_money_sums("cost"),
        _distinct_estimate("user_email", GROUP_USERS_LG_K).alias("unique_users"),
    ).withColumn("total_cost", money_total("cost"))
    return g.select(
        "practice",
        "request_count",
        "total_cost",
        (F.col("total_cost") / F.col("request_count")).alias("avg_cost"),
        "unique_users",
    ).orderBy(F.desc("total_cost"), "practice")


def approx_session_duration_quantiles(session_stats_df: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of session minutes, exact count.

    Each quantile is an actual input value whose rank is within n/10000 of
    the exact rank. No row when there are no sessions.
    """
    m = F.col("duration_seconds") / F.lit(60.0)
    q = session_stats_df.agg(
        F.percentile_approx(m, [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
        F.count(F.lit(1)).alias("total_sessions"),
    )
    return q.where(F.col("total_sessions") > 0).select(
        F.col("q")[0].alias("median_duration_min"),
        F.col("q")[1].alias("p90_duration_min"),
        "total_sessions",
    )


def approx_daily_active_users(*facts: DataFrame) -> DataFrame:
    """Approximate distinct users per calendar day across fact tables.

    Only ``timestamp`` and ``user_email`` are read from each table; each task
    folds its rows into one sketch per day before the shuffle.
    """
    parts = [f.select(F.to_date("timestamp").alias("date"), "user_email") for f in facts]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (
        union.groupBy("date")
        .agg(_distinct_estimate("user_email", DAILY_USERS_LG_K).alias("active_users"))
        .orderBy("date")
    )
