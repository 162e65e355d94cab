"""Who pays for request cost, and when a day's figure is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.numeric import merged_money_sums, money_sum, money_sum_over, money_sums, money_total
from spendscope.sources.directory import stripped

# Log files lie in folders for the day of their delivery.
_DELIVERY_DAY = r"^(?:.*/)?logs/([0-9]{4})/([0-9]{2})/([0-9]{2})/"


def cost_arrival(requests: DataFrame) -> DataFrame:
    """How many days after the fact request cost reaches the logs.

    ``requests`` has a ``file_name``, whose folders give the day of delivery. One row
    for each number of days between an event and its delivery (null without a valid
    day), with its requests and cost, and the share of the cost that has arrived by then.
    """
    day = F.concat_ws("-", *[F.regexp_extract("file_name", _DELIVERY_DAY, i) for i in (1, 2, 3)]).try_cast("date")
    late = requests.groupBy(F.datediff(day, F.to_date("timestamp")).alias("days_late")).agg(
        F.count(F.lit(1)).alias("request_count"), money_sum("cost_usd").alias("total_cost")
    )
    # One row for each number of days.
    known = F.when(F.col("days_late").isNotNull(), F.col("total_cost"))
    so_far = money_sum_over(known, Window.orderBy("days_late"))
    every = money_sum_over(known, Window.partitionBy())
    arrived = F.when(F.col("days_late").isNotNull() & (every != 0), 100.0 * so_far / every)
    return late.select("days_late", "request_count", "total_cost", arrived.alias("arrived_pct"))


def cost_center_chargeback(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Monthly request cost of each cost center; what can't be allocated has a null one.

    An account belongs to the cost center that its directory rows name, if they name
    exactly one. Requests are summed per month and account before the directory is
    joined, so neither repeated directory rows nor busy accounts matter.
    """
    rows = stripped(directory, "email", "cost_center").where("email != ''")
    named = F.when(F.col("cost_center") != "", F.col("cost_center"))
    centers = rows.groupBy(F.col("email").alias("user_email")).agg(F.min(named).alias("a"), F.max(named).alias("b"))
    per_account = requests.groupBy(F.trunc(F.to_date("timestamp"), "month").alias("month"), "user_email").agg(
        F.count(F.lit(1)).alias("requests"), *money_sums("cost_usd", "cost")
    )
    allocated = per_account.join(centers, "user_email", "left").withColumn("cost_center", F.when(F.col("a") == F.col("b"), F.col("a")))
    return (
        allocated.groupBy("month", "cost_center")
        .agg(F.sum("requests").alias("request_count"), F.count("user_email").alias("user_count"), *merged_money_sums("cost"))
        .select("month", "cost_center", "request_count", "user_count", money_total("cost").alias("total_cost"))
    )
