"""Rounding and division helpers with explicit, engine-independent semantics.

Rounding scales by a power of ten, rounds the double to an integer and scales back, so the
result does not depend on how an engine renders a double as decimal text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, digits: int) -> Column:
    """Round to ``digits`` decimals with ties away from zero."""
    scale = float(10 ** digits)
    return F.round(c * F.lit(scale), 0) / F.lit(scale)


def round_half_even(c: Column, digits: int) -> Column:
    """Round to ``digits`` decimals with ties to even."""
    scale = float(10 ** digits)
    return F.bround(c * F.lit(scale), 0) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when den is zero (a metric convention)."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))
