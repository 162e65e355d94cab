"""Per-user usage, group comparisons, session lengths and spend concentration.

Sessions are aggregated per email before they meet the staff table, so each
join sees one row per user. Staff without sessions stay in with zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.numeric import money_sum, money_sum_over, ratio, round_half_even, round_half_up

# Staff levels in their natural order; any other level sorts after these.
LEVEL_ORDER = ("L1", "L2", "L3", "L4", "L5", "L6", "L7", "L8", "L9", "L10")

USER_ACTIVITY_COLUMNS = (
    "email",
    "full_name",
    "practice",
    "level",
    "location",
    "session_count",
    "total_cost",
    "total_input_tokens",
    "total_output_tokens",
    "total_events",
)


def _sessions_per_user(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(F.col("user_email").alias("email")).agg(
        F.count(F.lit(1)).alias("session_count"),
        money_sum("total_cost_usd").alias("total_cost"),
        F.sum("total_input_tokens").alias("total_input_tokens"),
        F.sum("total_output_tokens").alias("total_output_tokens"),
        F.sum("event_count").alias("total_events"),
    )


def _user_activity_unsorted(staff: DataFrame, sessions: DataFrame) -> DataFrame:
    per_user = _sessions_per_user(sessions)
    j = staff.select("email", "full_name", "practice", "level", "location").join(per_user, "email", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "email",
        "full_name",
        "practice",
        "level",
        "location",
        F.coalesce("session_count", zero).alias("session_count"),
        F.coalesce("total_cost", F.lit(0.0)).alias("total_cost"),
        F.coalesce("total_input_tokens", zero).alias("total_input_tokens"),
        F.coalesce("total_output_tokens", zero).alias("total_output_tokens"),
        F.coalesce("total_events", zero).alias("total_events"),
    )


def user_activity(staff: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every staff row with its session count, cost, tokens and events (zeros when idle)."""
    return (
        _user_activity_unsorted(staff, sessions)
        .select(*USER_ACTIVITY_COLUMNS)
        .orderBy(F.desc("total_cost"), "email")
    )


def _usage_by(staff: DataFrame, sessions: DataFrame, attribute: str) -> DataFrame:
    ua = _user_activity_unsorted(staff, sessions)
    return ua.groupBy(attribute).agg(
        F.countDistinct("email").alias("user_count"),
        F.sum("session_count").cast("bigint").alias("session_count"),
        money_sum("total_cost").alias("total_cost"),
    )


def usage_by_practice(staff: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per practice: staff (idle included), sessions, cost, mean session cost."""
    g = _usage_by(staff, sessions, "practice")
    return g.withColumn(
        "avg_session_cost",
        F.when(F.col("session_count") > 0, F.col("total_cost") / F.col("session_count")).otherwise(F.lit(0.0)),
    ).orderBy(F.desc("total_cost"), "practice")


def usage_by_location(staff: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per location: staff (idle included), sessions and cost."""
    return _usage_by(staff, sessions, "location").orderBy(F.desc("total_cost"), "location")


def practice_comparison(staff: DataFrame, sessions: DataFrame) -> DataFrame:
    """Usage per practice with cost (2 dp) and sessions (1 dp) per staff member."""
    u = usage_by_practice(staff, sessions)
    return u.select(
        "*",
        round_half_even(ratio("total_cost", "user_count"), 2).alias("cost_per_user"),
        round_half_even(ratio("session_count", "user_count"), 1).alias("sessions_per_user"),
    ).orderBy(F.desc("total_cost"), "practice")


def location_comparison(staff: DataFrame, sessions: DataFrame) -> DataFrame:
    """Usage per location with cost per staff member (2 dp)."""
    u = usage_by_location(staff, sessions)
    return u.withColumn("cost_per_user", round_half_even(ratio("total_cost", "user_count"), 2)).orderBy(
        F.desc("total_cost"), "location"
    )


def level_comparison(cost_by_level: DataFrame) -> DataFrame:
    """Cost per level in natural order L1..L10 (others last) with cost per requesting user."""
    levels = F.array(*[F.lit(v) for v in LEVEL_ORDER])
    rank = F.array_position(levels, F.col("level"))
    return cost_by_level.withColumn(
        "cost_per_user", round_half_even(ratio("total_cost", "unique_users"), 2)
    ).orderBy(F.when(rank > 0, rank).asc_nulls_last(), "level")


def power_users(staff: DataFrame, sessions: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` staff members by total session cost, with total tokens."""
    if not 1 <= top_n <= 100:
        raise ValueError("top_n must be between 1 and 100")
    ua = _user_activity_unsorted(staff, sessions).select(*USER_ACTIVITY_COLUMNS)
    return (
        ua.withColumn("total_tokens", F.col("total_input_tokens") + F.col("total_output_tokens"))
        .orderBy(F.desc("total_cost"), "email")
        .limit(top_n)
    )


def staff_sessions(sessions: DataFrame, staff: DataFrame) -> DataFrame:
    """Sessions of known staff with practice, level, location and whole-second duration, in no order."""
    micros = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at"))
    j = sessions.join(
        staff.select(F.col("email").alias("user_email"), "practice", "level", "location"), "user_email", "inner"
    )
    return j.select(
        "session_id",
        "user_email",
        "started_at",
        "ended_at",
        "event_count",
        "total_cost_usd",
        "total_input_tokens",
        "total_output_tokens",
        "practice",
        "level",
        "location",
        round_half_up(micros / F.lit(1e6), 0).cast("double").alias("duration_seconds"),
    )


def session_stats(sessions: DataFrame, staff: DataFrame) -> DataFrame:
    """:func:`staff_sessions` by start and id."""
    return staff_sessions(sessions, staff).orderBy("started_at", "session_id")


def session_duration_stats(session_stats_df: DataFrame) -> DataFrame:
    """Mean, exact median and 90th percentile, and maximum session length in minutes.

    Durations are whole seconds, so the exact percentile's value-count state
    stays bounded. No row when there are no sessions.
    """
    m = F.col("duration_seconds") / F.lit(60.0)
    g = session_stats_df.agg(
        F.avg(m).alias("mean"),
        F.percentile(m, F.lit(0.5)).alias("median"),
        F.percentile(m, F.lit(0.9)).alias("p90"),
        F.max(m).alias("mx"),
        F.count(F.lit(1)).alias("total_sessions"),
    )
    return g.where(F.col("total_sessions") > 0).select(
        round_half_even("mean", 1).alias("mean_duration_min"),
        round_half_even("median", 1).alias("median_duration_min"),
        round_half_even("p90", 1).alias("p90_duration_min"),
        round_half_even("mx", 1).alias("max_duration_min"),
        "total_sessions",
    )


def _cost_groups(activity: DataFrame) -> DataFrame:
    """Distinct user costs ``v`` with their number ``k``, and the count and sum of all smaller costs.

    Costs are dealt into slices by their magnitude, 64 to each doubling. The totals of
    the slices (at most some 100,000 rows, whatever the number of users) give each
    slice its offsets, and running totals are taken inside each slice. The slice
    follows from the cost alone, so a step that is computed again gives the same.
    """
    size = F.floor(F.log2(F.abs("v")) * 64)
    slice_of = F.when(F.col("v") > 0, size + 100_000).when(F.col("v") < 0, -size - 100_000).otherwise(0)
    groups = activity.groupBy(F.col("total_cost").alias("v")).agg(F.count(F.lit(1)).alias("k")).withColumn("slice", slice_of)
    groups = groups.withColumn("s", F.col("v") * F.col("k"))
    per_slice = groups.groupBy("slice").agg(F.sum("k").alias("k"), money_sum("s").alias("s"))
    order = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        "slice", F.coalesce(F.sum("k").over(order), F.lit(0)).alias("k_before"), money_sum_over("s", order).alias("s_before")
    )
    inside = Window.partitionBy("slice").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    return groups.join(F.broadcast(offsets), "slice").select(
        "v",
        "k",
        (F.col("k_before") + F.coalesce(F.sum("k").over(inside), F.lit(0))).alias("k_below"),
        (F.col("s_before") + money_sum_over("s", inside)).alias("s_below"),
    )


def usage_distribution(staff: DataFrame, sessions: DataFrame) -> DataFrame:
    """How concentrated spend is across staff.

    One row: ``total_users``, ``active_users`` (with sessions),
    ``inactive_users``, ``gini_coefficient`` (costs ranked ascending,
    ``max(0, 2*sum(i*c_i)/(n*T) - (n+1)/n)`` to 3 dp, 0 when T = 0),
    ``pareto_pct_users_for_80_cost`` (fewest top spenders reaching 80% of T,
    as a percentage of all staff to 1 dp, 0 when T <= 0) and
    ``avg_cost_per_active_user`` (2 dp).

    Users with the same cost are handled as one group: their rank sum and
    their contribution to the Pareto count follow in closed form, which is why
    the order among ties does not matter and all idle users cost one row.
    """
    activity = _user_activity_unsorted(staff, sessions)
    totals = activity.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("session_count") > 0).alias("active"),
        money_sum("total_cost").alias("t"),
    )
    n = totals.select("n").scalar()
    t = totals.select("t").scalar()
    active = totals.select("active").scalar()

    g = _cost_groups(activity)
    # Ascending ranks of a tie group are k_below+1 .. k_below+k.
    rank_sum = F.col("k") * F.col("k_below") + F.col("k") * (F.col("k") + 1) / 2
    # Descending: cost strictly above this group.
    s_above = t - F.col("s_below") - F.col("v") * F.col("k")
    threshold = t * 0.8
    # Members j = 0..k-1 of the group have s_above + j*v of cost before them.
    # Rounding keeps the last bits of a double from adding a user at an exact 80%.
    members = F.ceil(F.round((threshold - s_above) / F.col("v"), 6))
    need = F.when(F.col("v") > 0, F.least(F.col("k"), F.greatest(F.lit(0), members))).otherwise(
        F.when(s_above < threshold, F.col("k")).otherwise(F.lit(0))
    )
    parts = g.agg(
        F.sum(rank_sum.cast("double") * F.col("v")).alias("weighted"),
        F.sum(need).alias("k80"),
    )
    n_double = n.cast("double")
    gini = F.when(
        t == 0, F.lit(0.0)
    ).otherwise(
        F.greatest(
            F.lit(0.0),
            F.lit(2.0) * parts.select("weighted").scalar() / (n_double * t) - (n_double + 1) / n_double,
        )
    )
    pareto = F.when(t <= 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * parts.select("k80").scalar().cast("double") / n_double
    )
    spark = staff.sparkSession
    return spark.range(1).select(
        n.alias("total_users"),
        active.alias("active_users"),
        (n - active).alias("inactive_users"),
        round_half_even(gini, 3).alias("gini_coefficient"),
        round_half_even(pareto, 1).alias("pareto_pct_users_for_80_cost"),
        round_half_even(ratio(t, active), 2).alias("avg_cost_per_active_user"),
    )


def user_cost_histogram(staff: DataFrame, sessions: DataFrame, bins: int = 20) -> DataFrame:
    """Staff counts in ``bins`` equal-width bins of total session cost.

    Bin ``b`` holds ``lo + (b-1)w <= c < lo + bw``; the maximum falls in the
    last bin; when every cost is equal all staff are in bin 1.
    """
    ua = _user_activity_unsorted(staff, sessions).select("total_cost")
    stats = ua.agg(F.min("total_cost").alias("lo"), F.max("total_cost").alias("hi"))
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    w = (hi - lo) / F.lit(float(bins))
    # Division can put a cost on an edge into the bin below; the printed edges decide.
    near = F.floor((F.col("total_cost") - lo) / w) + 1
    raw = near + F.when(F.col("total_cost") >= lo + near * w, 1).when(F.col("total_cost") < lo + (near - 1) * w, -1).otherwise(0)
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins))).cast("int")
    counted = ua.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("user_count"))
    return counted.select(
        "bin",
        (lo + (F.col("bin") - 1) * w).alias("bin_start"),
        (lo + F.col("bin") * w).alias("bin_end"),
        "user_count",
    ).orderBy("bin")
