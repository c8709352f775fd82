"""Reusable column expressions.

All of these are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_revenue(price: str | Column, quantity: str | Column, discount: str | Column) -> Column:
    """Line revenue ``price * quantity * (1 - discount)``; the discount is a fraction."""
    return col(price) * col(quantity) * (F.lit(1.0) - col(discount))


def flag(predicate: Column) -> Column:
    """1 where ``predicate`` holds, else 0; a NULL predicate gives 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def label_by_rules(rules: Iterable[tuple[Column, str]], default: str) -> Column:
    """The label of the first rule whose condition holds, else ``default``."""
    expr = None
    for condition, label in rules:
        expr = F.when(condition, F.lit(label)) if expr is None else expr.when(condition, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def month_start(date: str | Column) -> Column:
    return F.trunc(col(date), "month")


def month_diff(start: str | Column, end: str | Column) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end``, ignoring the day of month."""
    s, e = col(start), col(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def weekday(date: str | Column) -> Column:
    """Day of week with Monday as 0."""
    return F.weekday(col(date))


def lookup(c: str | Column, mapping: Mapping) -> Column:
    """Dictionary lookup; values missing from ``mapping`` become NULL."""
    if not mapping:
        return F.lit(None)
    pairs = list(itertools.chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.try_element_at(F.create_map(*pairs), col(c))


def replace_values(c: str | Column, mapping: Mapping) -> Column:
    """Whole-value, case-sensitive replacement; unmapped values (NULL included) pass through."""
    return F.coalesce(lookup(c, mapping), col(c)) if mapping else col(c)


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round the double to ``digits`` places the way NumPy does: ``rint(x * 10^d) / 10^d``.

    ``bround`` works on the decimal expansion and rounds 1.015 up; this form
    rounds the binary value, so 1.015 becomes 1.01. Adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def clip(c: str | Column, low: float | None = None, high: float | None = None) -> Column:
    """Clamp into ``[low, high]``; NULL stays NULL."""
    out = col(c)
    if low is not None:
        out = F.when(out.isNull(), out).otherwise(F.greatest(out, F.lit(low)))
    if high is not None:
        out = F.when(out.isNull(), out).otherwise(F.least(out, F.lit(high)))
    return out


def zero_to_null(c: str | Column) -> Column:
    """NULL where the value is 0, e.g. before using it as a denominator."""
    return F.nullif(col(c), F.lit(0))


def shortest_decimal_text(c: str | Column) -> Column:
    """Text of a double without a trailing '.0': 3.0 gives '3', 2.5 gives '2.5'."""
    return F.regexp_replace(col(c).cast("string"), r"\.0$", "")


def money_text(c: str | Column, symbol: str = "£", digits: int = 0) -> Column:
    """Currency text with thousands separators, rounded half-to-even, e.g. '£1,234'."""
    return F.concat(F.lit(symbol), F.format_number(col(c), digits))


def percent_text(c: str | Column, digits: int = 1) -> Column:
    """A fraction as percentage text, e.g. 0.25 gives '25.0%'."""
    return F.concat(F.format_number(col(c) * F.lit(100.0), digits), F.lit("%"))


def seeded_hash(key: str | Column, salt: str, seed: int | str = 42) -> Column:
    """Unsigned 32-bit hash of ``key``: the first 8 hex digits of md5('seed|salt|key').

    The value depends only on the key, never on partitioning or row order, so
    samples and faults chosen by it are reproducible on any cluster.
    """
    text = F.concat(F.lit(f"{seed}|{salt}|"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def hash_below(key: str | Column, salt: str, fraction: float, seed: int | str = 42) -> Column:
    """True for keys whose seeded hash falls below ``fraction * 2^32``."""
    return seeded_hash(key, salt, seed) < F.lit(fraction * 2.0 ** 32)
