"""Column expressions for money, rounding and guarded ratios.

Ordinary amounts are summed as decimals, so that a total never depends on the order
in which partitions are combined; the result is handed back as a double.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Totals of amounts below ORDINARY: they fit for up to 1e13 rows.
MONEY_DECIMAL = "decimal(38,10)"
ORDINARY = 1e15


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_parts(c: Column | str) -> tuple[Column, Column]:
    """A double amount as an exact decimal and the double it leaves over.

    The decimal holds all of an ordinary amount. What it can't hold, an amount of
    ``ORDINARY`` or more or digits past its scale, is in the second part.
    """
    amount = _as_col(c)
    exact = F.when(F.abs(amount) < ORDINARY, amount).try_cast(MONEY_DECIMAL)
    return exact, F.when(exact.isNull(), amount).otherwise(amount - exact.cast("double"))


def money_sum(c: Column | str) -> Column:
    """Order-independent sum of a double money column, as a double.

    Both parts of each amount are summed, so no amount is lost or fails.
    """
    exact, rest = money_parts(c)
    some = F.when(F.count(_as_col(c)) > 0, F.lit(0.0))
    return F.coalesce(F.sum(exact).cast("double"), some) + F.coalesce(F.sum(rest), F.lit(0.0))


def money_sum_over(c: Column | str, window: WindowSpec) -> Column:
    """:func:`money_sum` over the rows of a window frame."""
    exact, rest = money_parts(c)
    return F.coalesce(F.sum(exact).over(window).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(rest).over(window), F.lit(0.0))


def money_sums(c: Column | str, name: str) -> list[Column]:
    """Partial sums ``<name>_exact`` and ``<name>_rest`` that :func:`merged_money_sums` adds up."""
    exact, rest = money_parts(c)
    return [F.sum(exact).alias(f"{name}_exact"), F.sum(rest).alias(f"{name}_rest")]


def merged_money_sums(name: str) -> list[Column]:
    """Partial sums of partial sums, under the same two names."""
    return [F.sum(f"{name}_exact").alias(f"{name}_exact"), F.sum(f"{name}_rest").alias(f"{name}_rest")]


def money_total(name: str) -> Column:
    """The double total of the two partial sums of ``name``, 0 where both are null."""
    zero = F.lit(0.0)
    return F.coalesce(F.col(f"{name}_exact").cast("double"), zero) + F.coalesce(F.col(f"{name}_rest"), zero)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, on the scaled double.

    This is the rounding of ``numpy.round``: ``rint(x * 10^d) / 10^d``.
    """
    scale = float(10**digits)
    return F.rint(_as_col(c) * F.lit(scale)) / F.lit(scale)


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties away from zero (SQL ``ROUND``)."""
    return F.round(_as_col(c), digits)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / max(denominator, 1)``: never divides by zero."""
    return _as_col(numerator) / F.greatest(_as_col(denominator), F.lit(1))


def share_or_null(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator``, null when the denominator is zero or null."""
    return F.try_divide(_as_col(numerator).cast("double"), _as_col(denominator).cast("double"))


def finite_or_null(c: Column | str) -> Column:
    """Replace NaN and infinities by null, keep every other value."""
    col = _as_col(c)
    return F.when(F.isnan(col) | (F.abs(col) == F.lit(float("inf"))), F.lit(None)).otherwise(col)
