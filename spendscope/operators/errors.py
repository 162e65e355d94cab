"""API error aggregates over the error fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def error_summary(errors: DataFrame) -> DataFrame:
    """Errors per exact (error, status_code), null being its own value."""
    return (
        errors.groupBy("error", "status_code")
        .agg(F.count(F.lit(1)).alias("error_count"))
        .orderBy(F.desc("error_count"), "error", "status_code")
    )


def daily_errors(errors: DataFrame) -> DataFrame:
    """Errors per calendar date (UTC wall clock)."""
    return (
        errors.groupBy(F.to_date("timestamp").alias("date"))
        .agg(F.count(F.lit(1)).alias("error_count"))
        .orderBy("date")
    )


def error_share(errors: DataFrame) -> DataFrame:
    """Errors per message across status codes, with each message's percentage."""
    per_error = errors.groupBy("error").agg(F.count(F.lit(1)).alias("error_count"))
    total = per_error.select(F.sum("error_count")).scalar()
    return per_error.withColumn(
        "share_pct", F.lit(100.0) * F.col("error_count") / total
    ).orderBy(F.desc("error_count"), "error")
