"""Strict date parsing and calendar period labels.

Raw extracts hold dates as ``yyyyMMdd`` text or integers and months as ``yyyyMM``
integers. Parsing is strict: only a value with exactly the expected digits that
forms a real calendar date gives a date; anything else gives null. Nothing here
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SNAPSHOT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_yyyymmdd(c) -> Column:
    """Text ``yyyyMMdd`` -> date; null unless exactly eight digits forming a real date."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def parse_yyyymmdd_int(c) -> Column:
    """Integer ``yyyyMMdd`` -> date, reading its decimal digits like the text form."""
    return parse_yyyymmdd(_col(c).cast("string"))


def parse_snapshot_ts(c) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` -> timestamp_ntz; null when malformed or impossible."""
    c = _col(c)
    return F.when(
        c.rlike(SNAPSHOT_PATTERN),
        F.try_make_timestamp_ntz(
            F.substring(c, 1, 4).cast("int"),
            F.substring(c, 6, 2).cast("int"),
            F.substring(c, 9, 2).cast("int"),
            F.substring(c, 12, 2).cast("int"),
            F.substring(c, 15, 2).cast("int"),
            F.substring(c, 18, 2).cast("int"),
        ),
    )


def parse_month_int(c) -> Column:
    """Integer or text ``yyyyMM`` -> first day of that month; null unless six digits
    with a month from 01 to 12."""
    s = _col(c).cast("string")
    return F.when(
        s.rlike(r"^[0-9]{6}$"),
        F.try_to_date(F.concat(s, F.lit("01")), "yyyyMMdd"),
    )


def week_end_sunday(d) -> Column:
    """The Sunday that closes the Monday-Sunday week of ``d``."""
    d = _col(d)
    return F.date_add(d, 6 - F.weekday(d))


def month_end(d) -> Column:
    return F.last_day(_col(d))


def period_end(d, freq: str) -> Column:
    """Label of the day (``D``), Sunday-ending week (``W``) or month (``M``) holding ``d``."""
    freq = freq.upper()
    if freq == "D":
        return _col(d)
    if freq == "W":
        return week_end_sunday(d)
    if freq == "M":
        return month_end(d)
    raise ValueError(f"freq must be D, W or M, got {freq!r}")


def period_days(period_end_col, freq: str) -> Column:
    """Days in the full period ending at ``period_end_col``: 1, 7 or the month length."""
    freq = freq.upper()
    if freq == "D":
        return F.lit(1)
    if freq == "W":
        return F.lit(7)
    return F.dayofmonth(F.last_day(_col(period_end_col)))
