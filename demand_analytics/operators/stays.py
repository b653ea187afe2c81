"""Stay expansion: bookings become one row per occupied night, and nightly rows
become gap-free daily series.

Expansion is a map-side ``explode(sequence(...))`` that stays inside whole-stage
code generation. Whenever the nights are aggregated afterwards, Spark's partial
aggregation collapses them per task before the shuffle, so the shuffle carries
one row per (series key, date) per task, not one per room-night.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demand_analytics.functions.numeric import is_finite

OCCUPANCY_MEASURES = ("rooms", "guests", "adults", "children")


def expand_stays(df: DataFrame, max_nights: int | None = None, date_col: str = "ds") -> DataFrame:
    """One row per date in ``[check_in, check_out)`` for each row with both typed
    dates and ``check_in < check_out``; other rows give none. With ``max_nights``,
    rows whose stay is longer give none (a guard against corrupt check-outs)."""
    ci, co = F.col("check_in"), F.col("check_out")
    cond = ci.isNotNull() & co.isNotNull() & (ci < co)
    if max_nights is not None:
        cond = cond & (F.datediff(co, ci) <= max_nights)
    return (df.filter(cond)
            .withColumn(date_col, F.explode(F.sequence(ci, F.date_sub(co, 1)))))


def counts_for_kpis(df: DataFrame) -> DataFrame:
    """Rows that count for revenue KPIs: non-null nights, rooms and fare, a finite
    fare, nights > 0 and a typed check-in."""
    return df.filter(
        F.col("nights").isNotNull() & F.col("rooms").isNotNull() & is_finite("fare")
        & (F.col("nights") > 0) & F.col("check_in").isNotNull())


def prorate_revenue(df: DataFrame, date_col: str = "ds") -> DataFrame:
    """Spread each counting row's fare evenly over ``nights`` dates from check-in.

    Check-out is ignored: the stay is ``nights`` dates long. Each output row
    carries the booking's rooms and ``fare / nights`` as revenue.
    """
    ci = F.col("check_in")
    return (counts_for_kpis(df)
            .withColumn(date_col, F.explode(F.sequence(ci, F.date_add(ci, F.col("nights") - 1))))
            .withColumn("revenue", F.col("fare") / F.col("nights")))


def _following_periods(d: Column, upto: Column, freq: str) -> Column:
    """Period labels from ``d`` to ``upto`` inclusive, in steps of one period."""
    if freq == "D":
        return F.sequence(d, upto)
    if freq == "W":
        return F.sequence(d, upto, F.expr("INTERVAL 7 DAYS"))
    months = F.sequence(F.trunc(d, "month"), F.trunc(upto, "month"), F.expr("INTERVAL 1 MONTH"))
    return F.transform(months, lambda m: F.last_day(m))


def _previous_period(d: Column, freq: str) -> Column:
    if freq == "D":
        return F.date_sub(d, 1)
    if freq == "W":
        return F.date_sub(d, 7)
    return F.last_day(F.add_months(F.trunc(d, "month"), -1))


def fill_calendar(df: DataFrame, keys: Sequence[str], measures: Iterable[str],
                  date_col: str = "ds", freq: str = "D") -> DataFrame:
    """Add every missing period between each series' first and last one, with
    ``measures`` filled by 0. ``df`` holds one row per key and period label
    (a date, a Sunday week end or a month end for ``freq`` D, W or M).

    Each row is followed by the labels up to, not including, the next present
    row of its series (``lead`` over the series), so the gaps are generated in
    one pass over the already aggregated rows, with no second scan of the
    input for the series bounds and no calendar join.
    """
    keys = list(keys)
    measures = list(measures)
    freq = freq.upper()
    d = F.col(date_col)
    dtypes = dict(df.dtypes)
    with_next = df.withColumn("_next", F.lead(d).over(Window.partitionBy(*keys).orderBy(d)))
    upto = F.coalesce(_previous_period(F.col("_next"), freq), d)
    out = with_next.select(*keys, *measures, F.posexplode(_following_periods(d, upto, freq)).alias("_i", date_col))
    filled = {m: F.when(F.col("_i") == 0, F.col(m)).otherwise(F.lit(0).cast(dtypes[m])) for m in measures}
    return out.withColumns(filled).select(*keys, date_col, *measures)


def daily_occupancy(df: DataFrame, keys: Sequence[str] = ("property_id",),
                    measures: Iterable[str] = OCCUPANCY_MEASURES, max_nights: int | None = None,
                    start=None, end=None) -> DataFrame:
    """Sum occupied rooms and guests per series key and night, gap-free.

    Rows with a null key are dropped. Null counts add 0. When ``start`` and
    ``end`` are both given the output is clipped to that inclusive range after
    the gaps are filled from the unclipped bounds.
    """
    keys = list(keys)
    measures = list(measures)
    nights = expand_stays(df, max_nights)
    for k in keys:
        nights = nights.filter(F.col(k).isNotNull())
    daily = nights.groupBy(*keys, "ds").agg(
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).cast("bigint").alias(m) for m in measures])
    out = fill_calendar(daily, keys, measures).select(*keys, "ds", *measures)
    if start is not None and end is not None:
        out = out.filter(F.col("ds").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return out
