"""What the document operators share: the tables, stored intermediate results and the corpus' words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.sources.storage import new_run_folder

#: Words are runs of anything but ASCII white space, for Spark's and Python's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def documents(spark: SparkSession, base: str) -> DataFrame:
    """The table of documents in the folder ``base``."""
    return spark.read.parquet(f"{base}/documents.parquet")


def text_of(docs: DataFrame) -> Column:
    """The text column; null counts as empty."""
    return F.coalesce(docs["text"], F.lit(""))


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(text, _UPPER, _LOWER)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in the shared checkpoint folder and read from there.

    This cuts the lineage: later steps and lost executors go back to the files.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
