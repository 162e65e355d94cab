"""Typing rules for telemetry attribute text.

Every attribute of an event arrives as text. These expressions turn that text
into typed values with the defaults the warehouse expects, entirely inside the
JVM so that they stay in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: optional surrounding white space, optional sign, ASCII digits.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# A finite decimal or exponent number with optional surrounding white space.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Event time: year-month-dayThour:minute:second.fractionZ, one to six fraction
# digits, month to second fields may be unpadded, T and Z in either case.
EVENT_TIME_TEXT = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[Tt]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
    r"\.([0-9]{1,6})[Zz]$"
)


def integer_or(text: Column, default: int = 0) -> Column:
    """Text as BIGINT when it is a plain integer in range, else ``default``."""
    parsed = F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    return F.coalesce(parsed, F.lit(default).cast("bigint"))


def decimal_or(text: Column, default: float = 0.0) -> Column:
    """Text as a finite DOUBLE when it is a decimal number, else ``default``."""
    parsed = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    finite = F.when(~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf"))), parsed)
    return F.coalesce(finite, F.lit(default).cast("double"))


def true_text(text: Column) -> Column:
    """True exactly when the text is ``true`` in any letter case; never null."""
    return F.coalesce(F.lower(text) == F.lit("true"), F.lit(False))


def event_time(text: Column) -> Column:
    """Parse an event timestamp to TIMESTAMP_NTZ (wall-clock UTC), else null.

    The text must match :data:`EVENT_TIME_TEXT` exactly and name a real
    calendar instant (no 30 February, no second 60, no year 0). The value is
    built from the text itself, so the session time zone never shifts it.
    """
    canonical = F.regexp_replace(text, EVENT_TIME_TEXT, "$1-$2-$3 $4:$5:$6.$7")
    ok = text.rlike(EVENT_TIME_TEXT) & ~text.startswith("0000-")
    return F.when(ok, canonical.try_cast("timestamp_ntz"))
