"""Staff directory source.

The directory arrives as CSV text with a header. Columns are bound by name,
never by position, surrounding white space (tabs and Unicode spaces too) is
removed and an empty or missing field becomes the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EMPLOYEE_COLUMNS = ("email", "full_name", "practice", "level", "location")

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def read_directory_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read directory CSV files with a header; every column stays text.

    Quoted fields keep their line breaks, commas and doubled quotes.
    """
    return spark.read.csv(path, header=True, inferSchema=False, escape='"', multiLine=True)


def read_employees(directory: DataFrame) -> DataFrame:
    """Normalise directory rows to ``email, full_name, practice, level, location``.

    One row per input row: repeated rows and repeated emails are kept, other
    columns are dropped, case, accents and inner spaces are untouched.
    """
    return stripped(directory, *EMPLOYEE_COLUMNS)


def stripped(directory: DataFrame, *columns: str) -> DataFrame:
    """The ``columns`` without white space around their text; what is missing is the empty string."""
    present = set(directory.columns)

    def clean(name: str):
        raw = F.col(name).cast("string") if name in present else F.lit(None).cast("string")
        return F.coalesce(F.regexp_replace(raw, _EDGE_SPACE, ""), F.lit("")).alias(name)

    return directory.select(*[clean(c) for c in columns])
