"""Sinks: JSON records for serving results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.functions.numeric import finite_or_null


def json_records(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One JSON object text per row, in column ``record``.

    Dates and timestamps become ISO text, NaN and infinities become null, and
    null fields are written rather than dropped.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in columns or df.columns:
        dtype = fields[name]
        c = F.col(name)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            c = finite_or_null(c)
        elif isinstance(dtype, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        cols.append(c.alias(name))
    return df.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("record"))


def write_json_lines(records: DataFrame, path: str) -> None:
    """Write a ``record`` column as JSON-lines text files under ``path``."""
    records.select("record").write.mode("overwrite").text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines text back as a ``record`` column."""
    return spark.read.text(path).select(F.col("value").alias("record"))
