"""Reusable column expressions: money, rounding, ratios and text typing."""

from spendscope.functions.numeric import (
    MONEY_DECIMAL,
    finite_or_null,
    merged_money_sums,
    money_parts,
    money_sum,
    money_sum_over,
    money_sums,
    money_total,
    ratio,
    round_half_even,
    round_half_up,
    share_or_null,
)
from spendscope.functions.typing import decimal_or, event_time, integer_or, true_text

__all__ = [
    "MONEY_DECIMAL",
    "decimal_or",
    "event_time",
    "finite_or_null",
    "integer_or",
    "merged_money_sums",
    "money_parts",
    "money_sum",
    "money_sum_over",
    "money_sums",
    "money_total",
    "ratio",
    "round_half_even",
    "round_half_up",
    "share_or_null",
    "true_text",
]
