"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits)
    if hasattr(v, "item") and not isinstance(v, (str, bytes, dt.datetime, dt.date)):
        return _norm(v.item(), digits)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(actual, expected, digits: int = 6) -> None:
    a = normalise(actual, digits)
    b = normalise(expected, digits)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
