"""Hotel KPIs: room-nights, revenue, occupancy, ADR (revenue per room-night sold)
and RevPAR (revenue per room-night available), by day, week or month, plus the
dashboard's headline figures and distributions.

Inputs are bookings with typed dates (see ``cleaning.parse_booking_dates``).
Every aggregate is a grouped or global aggregate with map-side partial
aggregation; distributions are built from value histograms so no single task
ever holds the raw values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demand_analytics.functions.dates import period_days, period_end
from demand_analytics.operators.stays import counts_for_kpis, fill_calendar, prorate_revenue

DEFAULT_CAPACITY = 735


def _capacity(capacity) -> Column:
    return F.col(capacity) if isinstance(capacity, str) else F.lit(float(capacity))


def _zero_if_undefined(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def daily_kpis(bookings: DataFrame, capacity=DEFAULT_CAPACITY, keys: Sequence[str] = ()) -> DataFrame:
    """One row per (keys, date) that some counting booking occupies.

    ``capacity`` is a number of rooms or the name of a column (for example a
    property's ``rooms_total`` joined beforehand and included in ``keys``).
    Occupancy and RevPAR are null where the capacity is 0 or unknown.
    """
    keys = list(keys)
    nights = prorate_revenue(bookings)
    daily = nights.groupBy(*keys, "ds").agg(
        F.sum("rooms").cast("bigint").alias("room_nights"), F.sum("revenue").alias("revenue"))
    cap = _capacity(capacity)
    return daily.select(
        *keys, "ds", "room_nights", "revenue",
        F.try_divide(100.0 * F.col("room_nights"), cap).alias("occupancy_pct"),
        _zero_if_undefined(F.col("revenue"), F.col("room_nights")).alias("adr"),
        F.try_divide(F.col("revenue"), cap).alias("revpar"),
    )


def period_kpis(daily: DataFrame, freq: str = "W", capacity=DEFAULT_CAPACITY,
                keys: Sequence[str] = ()) -> DataFrame:
    """Roll ``daily_kpis`` output up to days, Sunday-ending weeks or months.

    KPIs are ratios of sums. Capacity counts the full period (1, 7 or the days
    of the month) even for a partial first or last period. Periods between the
    first and last occupied ones that hold nothing are reported as zeros.
    """
    keys = list(keys)
    freq = freq.upper()
    agg = (daily.withColumn("period_end", period_end(F.col("ds"), freq))
           .groupBy(*keys, "period_end")
           .agg(F.sum("room_nights").cast("bigint").alias("room_nights"), F.sum("revenue").alias("revenue")))
    out = fill_calendar(agg, keys, ["room_nights", "revenue"], "period_end", freq)
    days = period_days(F.col("period_end"), freq)
    cap = _capacity(capacity) * days
    return out.select(
        F.lit(freq).alias("freq"), *keys, "period_end", "room_nights", "revenue",
        F.try_divide(100.0 * F.col("room_nights"), cap).alias("occupancy_pct"),
        _zero_if_undefined(F.col("revenue"), F.col("room_nights")).alias("adr"),
        F.try_divide(F.col("revenue"), cap).alias("revpar"),
    )


def summary_kpis(bookings: DataFrame, capacity=DEFAULT_CAPACITY) -> DataFrame:
    """One row of headline KPIs over counting bookings.

    Occupancy divides all room-nights by capacity over the check-in span only,
    so it can pass 100. An empty input gives one row of zeros.
    """
    rows = counts_for_kpis(bookings)
    cap = float(capacity)
    agg = rows.agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(F.col("nights").cast("bigint") * F.col("rooms")).alias("room_nights"),
        (F.datediff(F.max("check_in"), F.min("check_in")) + 1).alias("span_days"),
        F.sum("fare").alias("_fare"),
        F.avg("nights").alias("mean_nights"),
    )
    occupancy = _zero_if_undefined(100.0 * F.col("room_nights"), cap * F.col("span_days"))
    adr = _zero_if_undefined(F.col("_fare"), F.col("room_nights"))
    return agg.select(
        "bookings",
        F.coalesce(F.col("room_nights"), F.lit(0)).cast("bigint").alias("room_nights"),
        F.coalesce(F.col("span_days"), F.lit(0)).cast("int").alias("span_days"),
        occupancy.alias("occupancy_pct"),
        adr.alias("adr"),
        (adr * occupancy / 100.0).alias("revpar"),
        F.coalesce(F.col("mean_nights"), F.lit(0.0)).alias("mean_nights"),
    )


def status_rates(bookings: DataFrame, statuses: DataFrame) -> DataFrame:
    """Percent of counting bookings whose status name contains 'cancel' or
    'no show', ignoring case; a null or unknown status never matches."""
    rows = counts_for_kpis(bookings).join(statuses.select("status_id", "status_name"), "status_id", "left")
    name = F.lower(F.col("status_name"))
    agg = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(name.contains("cancel"), F.lit(False))).alias("_cancel"),
        F.count_if(F.coalesce(name.contains("no show"), F.lit(False))).alias("_no_show"),
    )
    return agg.select(
        "rows",
        _zero_if_undefined(100.0 * F.col("_cancel"), F.col("rows")).alias("cancel_pct"),
        _zero_if_undefined(100.0 * F.col("_no_show"), F.col("rows")).alias("no_show_pct"),
    )


def booking_volume(bookings: DataFrame, freq: str = "D") -> DataFrame:
    """Bookings, distinct reservations and room-nights per check-in period."""
    freq = freq.upper()
    n, r = F.col("nights"), F.col("rooms")
    positive = n.isNotNull() & r.isNotNull() & (n > 0) & (r > 0)
    return (bookings.filter(F.col("check_in").isNotNull())
            .withColumn("period_end", period_end(F.col("check_in"), freq))
            .groupBy("period_end")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.count_distinct("booking_id").alias("distinct_bookings"),
                 F.sum(F.when(positive, n.cast("bigint") * r).otherwise(0)).cast("bigint").alias("room_nights"))
            .select(F.lit(freq).alias("freq"), "period_end", "bookings", "distinct_bookings", "room_nights"))


def equal_width_histogram(values: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Counts of ``column`` in ``bins`` equal-width bins from its min to its max.

    Bin ``i`` (1-based) covers ``[lo, hi)``; the last bin includes the max. When
    min equals max there is one bin. Empty bins appear with count 0. The
    min and max come from one scalar subquery, so the histogram needs a single
    partial aggregate over the data.
    """
    v = F.col(column).cast("double")
    data = values.select(v.alias("_v")).filter(F.col("_v").isNotNull())
    stats = data.agg(F.struct(F.min("_v").alias("lo"), F.max("_v").alias("hi")).alias("s")).scalar()
    lo, hi = stats.getField("lo"), stats.getField("hi")
    nbins = F.when(hi > lo, F.lit(bins)).otherwise(F.lit(1))
    width = F.when(hi > lo, (hi - lo) / bins).otherwise(F.lit(0.0))
    bin_of = F.when(hi > lo, F.least(F.floor((F.col("_v") - lo) * bins / (hi - lo)).cast("int") + 1, F.lit(bins))).otherwise(1)
    counts = data.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = (values.sparkSession.range(1).filter(lo.isNotNull())
            .select(F.explode(F.sequence(F.lit(1), nbins)).alias("bin")))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    (lo + (F.col("bin") - 1) * width).alias("lo"),
                    F.when(F.col("bin") == nbins, hi).otherwise(lo + F.col("bin") * width).alias("hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def lead_time_histogram(bookings: DataFrame, bins: int = 30) -> DataFrame:
    """Histogram of lead time (check-in minus booking date, in days)."""
    lead = bookings.filter(F.col("check_in").isNotNull() & F.col("booked_on").isNotNull()).select(
        F.datediff("check_in", "booked_on").alias("lead"))
    return equal_width_histogram(lead, "lead", bins)


PACE_DAYS = (0, 7, 14, 30, 60, 90)


def booking_pace(bookings: DataFrame, days_ahead=PACE_DAYS) -> DataFrame:
    """Room-nights on the books so many days ahead, per property and month of stay.

    Each booking counts on every night from check-in to the day before check-out, in that
    night's month. ``share`` compares with all room-nights of the month, whenever booked.
    """
    rows = bookings.filter(F.col("property_id").isNotNull() & F.col("booked_on").isNotNull()
                           & (F.col("check_in") < F.col("check_out")))
    nights = rows.select("property_id", "booked_on", F.col("rooms").cast("bigint").alias("rooms"),
                         F.explode(F.sequence("check_in", F.date_sub("check_out", 1))).alias("ds"))
    ahead = F.datediff("ds", "booked_on")
    sums = nights.groupBy("property_id", F.trunc("ds", "month").alias("month")).agg(
        F.sum("rooms").alias("total"),
        *[F.coalesce(F.sum(F.when(ahead >= d, F.col("rooms"))), F.lit(0)).alias(f"d{d}") for d in days_ahead])
    each = F.explode(F.array(*[F.struct(F.lit(d).alias("days_ahead"), F.col(f"d{d}").alias("room_nights"))
                               for d in days_ahead]))
    return sums.select("property_id", "month", "total", each.alias("e")).select(
        "property_id", "month", "e.days_ahead", "e.room_nights",
        F.try_divide(F.col("e.room_nights"), F.col("total")).alias("share"))


def value_histogram(values: DataFrame, column: str) -> DataFrame:
    """``(value, cnt, start, cum, n)``: a frequency table with cumulative ranks.

    It is built with a partial aggregate, so its size is the number of distinct
    values; the rank window then runs over that small table only.
    """
    hist = values.groupBy(F.col(column).cast("double").alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return (hist.withColumn("cum", F.sum("cnt").over(w))
            .withColumn("n", F.sum("cnt").over(Window.partitionBy()))
            .withColumn("start", F.col("cum") - F.col("cnt")))


def _quantile_from_hist(q: float) -> list[Column]:
    pos = F.lit(q) * (F.col("n") - 1)

    def at(rank):
        return F.max(F.when((F.col("start") <= rank) & (rank < F.col("cum")), F.col("value")))

    v0, v1 = at(F.floor(pos)), at(F.ceil(pos))
    frac = F.first(pos - F.floor(pos))
    return [v0, v1, frac]


def stay_length_summary(bookings: DataFrame) -> DataFrame:
    """Box-plot statistics (linear quartiles, 1.5 IQR whiskers) and mean of
    positive night counts."""
    positive = bookings.filter(F.col("nights") > 0).select("nights")
    hist = value_histogram(positive, "nights")
    parts = {}
    for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        v0, v1, frac = _quantile_from_hist(q)
        parts[name] = (v0.alias(f"{name}_v0"), v1.alias(f"{name}_v1"), frac.alias(f"{name}_f"))
    stats = hist.agg(
        F.first("n").alias("n"),
        (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("mean"),
        *[c for triple in parts.values() for c in triple])
    for name in parts:
        stats = stats.withColumn(name, F.col(f"{name}_v0") + F.col(f"{name}_f") * (F.col(f"{name}_v1") - F.col(f"{name}_v0")))
    stats = stats.withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = stats.select(
        F.struct("q1", "q3", (F.col("q1") - 1.5 * F.col("iqr")).alias("lo"),
                 (F.col("q3") + 1.5 * F.col("iqr")).alias("hi")).alias("f")).scalar()
    whiskers = hist.agg(
        F.min(F.when(F.col("value") >= fences.getField("lo"), F.col("value"))).alias("whisker_lo"),
        F.max(F.when(F.col("value") <= fences.getField("hi"), F.col("value"))).alias("whisker_hi"),
    )
    w = whiskers.select(F.struct("whisker_lo", "whisker_hi").alias("w")).scalar()
    outliers = hist.agg(F.sum(F.when((F.col("value") < w.getField("whisker_lo"))
                                     | (F.col("value") > w.getField("whisker_hi")), F.col("cnt")).otherwise(0))
                        .alias("o")).select(F.col("o").cast("bigint")).scalar()
    return stats.select(
        F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
        w.getField("whisker_lo").alias("whisker_lo"), w.getField("whisker_hi").alias("whisker_hi"),
        F.coalesce(outliers, F.lit(0)).cast("bigint").alias("outliers"), "mean")


def trailing_days(bookings: DataFrame, days: int = 180, date_col: str = "check_in") -> DataFrame:
    """Rows whose ``date_col`` lies in the ``days + 1`` dates ending at its latest value."""
    end = bookings.agg(F.max(date_col)).scalar()
    return bookings.filter(F.col(date_col).between(F.date_sub(end, days), end))


def slice_domains(bookings: DataFrame, properties: DataFrame, channels: DataFrame,
                  agencies: DataFrame) -> DataFrame:
    """The choices a KPI slicer offers: the latest check-in and the id-name pairs
    of each dimension that occurs in the bookings (names trimmed)."""
    parts = []
    for dim, key, table, name_col in (("property", "property_id", properties, "property_name"),
                                      ("channel", "channel_id", channels, "channel_name"),
                                      ("agency", "agency_id", agencies, "agency_name")):
        ids = bookings.select(F.col(key).alias("id")).filter(F.col("id").isNotNull()).distinct()
        names = table.select(F.col(key).alias("id"), F.trim(F.col(name_col)).alias("name"))
        parts.append(ids.join(names, "id", "left").select(F.lit(dim).alias("dimension"), "id", "name"))
    latest = bookings.agg(F.date_format(F.max("check_in"), "yyyy-MM-dd").alias("name")).select(
        F.lit("latest_check_in").alias("dimension"), F.lit(None).cast("bigint").alias("id"), "name")
    out = latest
    for p in parts:
        out = out.unionByName(p)
    return out


def table_profile(df: DataFrame) -> DataFrame:
    """Row count and null count of every column; NaN counts as null in floating columns."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name, dtype in df.dtypes:
        missing = F.col(name).isNull()
        if dtype in ("double", "float"):
            missing = missing | F.isnan(F.col(name))
        aggs.append(F.count_if(missing).alias(f"n__{name}"))
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("column"), F.col("_rows").alias("rows"), F.col(f"n__{name}").alias("nulls"))
        for name in df.columns])).alias("p")).select("p.column", "p.rows", "p.nulls")
