"""Display tables: selected, renamed and rounded views of the warehouse reports.

These are the tables a reader sees next to the charts: the model comparison
with costs to 2 and 4 decimals, the full tool metrics, every staff member's
activity with cost to 2 decimals, and the error summary. Rounding is half to
even on the double value, as for every other display figure. Each view is a
projection of an existing report, so it adds no shuffle of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.numeric import round_half_even
from spendscope.sources.storage import new_run_folder


def model_report(comparison: DataFrame) -> DataFrame:
    """Model comparison table from the output of ``model_comparison``."""
    return comparison.select(
        F.col("model").alias("Model"),
        F.col("request_count").alias("Requests"),
        round_half_even("total_cost", 2).alias("Total Cost ($)"),
        round_half_even("avg_cost", 4).alias("Avg Cost ($)"),
        F.col("cost_share_pct").alias("Cost Share (%)"),
        F.col("cost_per_1k_tokens").alias("$/1K Tokens"),
    )


def tool_report(overview: DataFrame) -> DataFrame:
    """Full tool metrics table from the output of ``tool_overview``."""
    return overview.select(
        F.col("tool_name").alias("Tool"),
        F.col("total_events").alias("Total Events"),
        F.col("decisions").alias("Decisions"),
        F.col("accepted").alias("Accepted"),
        F.col("rejected").alias("Rejected"),
        F.col("acceptance_rate").alias("Accept Rate (%)"),
        F.col("success_rate").alias("Success Rate (%)"),
    )


def user_report(activity: DataFrame) -> DataFrame:
    """All-staff table from the output of ``user_activity``."""
    return activity.select(
        F.col("full_name").alias("Name"),
        F.col("email").alias("Email"),
        F.col("practice").alias("Practice"),
        F.col("level").alias("Level"),
        F.col("location").alias("Location"),
        F.col("session_count").alias("Sessions"),
        round_half_even("total_cost", 2).alias("Cost ($)"),
        F.col("total_events").alias("Events"),
    )


def error_report(summary: DataFrame) -> DataFrame:
    """Error table from the output of ``error_summary``."""
    return summary.select(
        F.col("error").alias("Error"),
        F.col("status_code").alias("Status"),
        F.col("error_count").alias("Count"),
    )


def numbered(table: DataFrame) -> DataFrame:
    """A sorted table with ``row_no`` from 1 in its order.

    The rows are stored as they come from the sort, each with its place in its task; a
    task's rows then follow those of all tasks before it. No task sees the whole table.
    """
    path = new_run_folder(table.sparkSession, "numbered-rows")
    place = F.monotonically_increasing_id()
    table.withColumn("_place", place).write.parquet(path)
    rows = table.sparkSession.read.parquet(path).withColumn("_task", F.shiftright("_place", 33))
    tasks = rows.groupBy("_task").agg(F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first"))
    before = F.sum("_rows").over(Window.orderBy("_task")) - F.col("_rows")
    shifts = tasks.select("_task", (before - F.col("_first") + 1).alias("_shift"))
    return rows.join(shifts, "_task").withColumn("row_no", F.col("_place") + F.col("_shift")).drop("_task", "_place", "_shift")


def report_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """Sorted display tables, by name, as one table with a row for each cell.

    Columns ``report, row_no, column_no, column_name`` and the value, as ``text_value``
    for text columns and ``number_value`` for all others.
    """

    def cells(name: str, table: DataFrame) -> DataFrame:
        found = []
        for i, (column, kind) in enumerate(table.dtypes, 1):
            text, value = kind == "string", F.col(f"`{column}`")
            found.append(
                F.struct(
                    F.lit(i).alias("column_no"),
                    F.lit(column).alias("column_name"),
                    (value if text else F.lit(None)).cast("string").alias("text_value"),
                    (F.lit(None) if text else value).cast("double").alias("number_value"),
                )
            )
        return numbered(table).select(F.lit(name).alias("report"), "row_no", F.inline(F.array(*found)))

    return reduce(DataFrame.unionAll, [cells(name, table) for name, table in tables.items()])
