"""Casts and numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent, optional surrounding blanks.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Decimal type used to sum doubles exactly.
EXACT_SUM_TYPE = "decimal(38,12)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_cast(col: Column | str, dtype: str) -> Column:
    """Cast that gives null for bad input instead of failing under ANSI mode."""
    return _col(col).try_cast(dtype)


def is_decimal_text(col: Column | str) -> Column:
    """True when the text reads as a decimal number (``n/a``, blanks, NaN do not)."""
    return F.coalesce(_col(col).rlike(DECIMAL_TEXT), F.lit(False))


def exact_mean(col: Column | str) -> Column:
    """Mean of the non-null values, null when there are none.

    Doubles are summed as decimals, so the result does not depend on how
    rows are split across partitions or in which order partial sums merge.
    A group holding a value the decimal cannot represent (NaN, an infinity,
    a magnitude beyond its range, or one so small that digits would be lost) or whose sum overflows takes the plain
    floating-point mean instead, so such input never fails the job.
    """
    c = _col(col)
    d = c.try_cast(EXACT_SUM_TYPE)
    total = F.try_sum(d)
    exact = total.cast("double") / F.count(d)
    rounded = F.coalesce(F.max(F.abs(d.cast("double") - c) > F.abs(c) * 1e-9), F.lit(False))
    unrepresentable = (F.count(c) > F.count(d)) | (total.isNull() & (F.count(d) > 0)) | rounded
    return F.when(unrepresentable, F.avg(c)).otherwise(exact)
