"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from demand_analytics.functions.dates import (
    month_end,
    parse_month_int,
    parse_snapshot_ts,
    parse_yyyymmdd,
    parse_yyyymmdd_int,
    period_days,
    period_end,
    week_end_sunday,
)
from demand_analytics.functions.hashing import md5_fraction
from demand_analytics.functions.numeric import is_finite, ratio_or, safe_ratio

__all__ = [
    "is_finite", "md5_fraction", "month_end", "parse_month_int", "parse_snapshot_ts",
    "parse_yyyymmdd", "parse_yyyymmdd_int", "period_days", "period_end", "ratio_or",
    "safe_ratio", "week_end_sunday",
]
