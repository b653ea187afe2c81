"""Null-, NaN- and zero-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a non-null value that is neither NaN nor +/-infinity."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def safe_ratio(num, den) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(_col(num), _col(den))


def ratio_or(num, den, default: float = 0.0) -> Column:
    """num / den, or ``default`` when the ratio is undefined."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den)), F.lit(default))
