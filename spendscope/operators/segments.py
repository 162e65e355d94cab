"""Groups of users who work with the assistant in a similar way."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.numeric import money_sum
from spendscope.sources.storage import new_run_folder

# Clusterings from different starts, of which the closest is taken.
STARTS = 8


def user_segments(sessions: DataFrame, prompts: DataFrame, tools: DataFrame, k: int = 4) -> DataFrame:
    """Every user of ``sessions`` with their habits and one of up to ``k`` segments.

    Habits are the number of sessions and the cost, prompts and tool runs per session.
    Users are clustered by the logarithms of these, scaled to the same spread. Segments
    are numbered by falling cost. Facts are summed per user before they are joined.
    """
    per_user = sessions.groupBy("user_email").agg(F.count(F.lit(1)).alias("sessions"), F.coalesce(money_sum("total_cost_usd"), F.lit(0.0)).alias("cost"))
    counts = {"prompts": prompts, "tool_runs": tools.where(F.col("event_type") == "result")}
    for name, facts in counts.items():
        per_user = per_user.join(facts.groupBy("user_email").agg(F.count(F.lit(1)).alias(name)), "user_email", "left")
    measures = ["sessions", "cost_per_session", "prompts_per_session", "tool_runs_per_session"]
    totals = {"cost_per_session": "cost", "prompts_per_session": "prompts", "tool_runs_per_session": "tool_runs"}
    habits = per_user.withColumns({name: F.coalesce(F.col(total), F.lit(0)) / F.col("sessions") for name, total in totals.items()})

    # The facts are read once; what follows goes over one row for each user.
    path = new_run_folder(sessions.sparkSession, "user-habits")
    habits.select("user_email", "cost", *measures).write.parquet(path)
    habits = sessions.sparkSession.read.parquet(path)

    logs = {name: F.log1p(F.greatest(F.col(name), F.lit(0)).cast("double")) for name in measures}
    spread = habits.agg(
        F.count_distinct(*measures).alias("different"),
        *[F.avg(value).alias(f"{name}_mean") for name, value in logs.items()],
        *[F.stddev_pop(value).alias(f"{name}_spread") for name, value in logs.items()],
    ).first()

    def scaled(name: str) -> F.Column:
        width = spread[f"{name}_spread"] or 0.0
        # Equal values may differ by rounding in their mean.
        return F.lit(0.0) if width < 1e-12 else (logs[name] - spread[f"{name}_mean"]) / width

    if not spread["different"]:
        return habits.select("user_email", *measures, F.lit(1).alias("segment"))
    placed = habits.withColumns({f"_{name}": scaled(name) for name in measures})
    points = VectorAssembler(inputCols=[f"_{name}" for name in measures], outputCol="features").transform(placed)
    groups = min(k, spread["different"])
    if groups > 1:
        fits = [KMeans(k=groups, seed=seed, maxIter=500, tol=0.0, predictionCol="cluster").fit(points) for seed in range(STARTS)]
        grouped = min(fits, key=lambda model: model.summary.trainingCost).transform(points)
    else:
        grouped = points.withColumn("cluster", F.lit(0))
    order = grouped.groupBy("cluster").agg(money_sum("cost").alias("spent"))
    # One row for each segment.
    order = order.select("cluster", F.row_number().over(Window.orderBy(F.desc("spent"), "cluster")).alias("segment"))
    return grouped.join(F.broadcast(order), "cluster").select("user_email", *measures, "segment")
