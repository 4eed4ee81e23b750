"""Small scalar expressions: safe division, keys, label tests, NaN handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """``a / b``, NULL when ``b`` is zero or either side is NULL."""
    return F.try_divide(_col(a), _col(b))


def nan_to_null(c: Column | str) -> Column:
    """Replace floating NaN by NULL, so that thresholds treat it as missing.

    In Spark ``NaN > 2`` is true; missing values must be NULL before any
    comparison.
    """
    c = _col(c)
    return F.when(~F.isnan(c), c)


def composite_key(*cols: Column | str, sep: str = "_") -> Column:
    """Join the decimal text of ``cols`` with ``sep``; NULL if any part is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def label_matches(label: Column | str, text: str) -> Column:
    """Plain substring test of ``text`` in the lower-cased label."""
    return F.instr(F.lower(_col(label)), text.lower()) > 0


def categorize(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """Searched CASE: the first rule whose condition holds gives the value."""
    expr = None
    for cond, value in rules:
        value_col = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value_col) if expr is None else expr.when(cond, value_col)
    if expr is None:
        return F.lit(default)
    if default is not None:
        expr = expr.otherwise(default if isinstance(default, Column) else F.lit(default))
    return expr
