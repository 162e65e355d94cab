"""Warehouse tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (``<base>/<name>.parquet``)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(base, name))


@dataclass(frozen=True)
class Warehouse:
    """The six warehouse tables an analysis reads.

    ``staff`` is the employee dimension; ``sessions`` the session fact table;
    ``requests``, ``tools``, ``prompts`` and ``errors`` the event fact tables.
    """

    staff: DataFrame
    sessions: DataFrame
    requests: DataFrame
    tools: DataFrame
    prompts: DataFrame
    errors: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, base: str) -> "Warehouse":
        """Read the tables as the earlier warehouse load stored them."""
        return cls(
            staff=read_table(spark, base, "staff"),
            sessions=read_table(spark, base, "session_facts"),
            requests=read_table(spark, base, "request_facts"),
            tools=read_table(spark, base, "tool_facts"),
            prompts=read_table(spark, base, "prompt_facts"),
            errors=read_table(spark, base, "error_facts"),
        )
