"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.000001"))
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual_df, expected_rows, limit: int = 8) -> None:
    actual = as_multiset(r for r in actual_df.collect())
    expected = as_multiset(expected_rows)
    if actual != expected:
        missing = list((expected - actual).elements())[:limit]
        extra = list((actual - expected).elements())[:limit]
        raise AssertionError(
            f"rows differ: {sum((expected - actual).values())} missing, {sum((actual - expected).values())} extra\n"
            f"missing: {missing}\nextra: {extra}"
        )
