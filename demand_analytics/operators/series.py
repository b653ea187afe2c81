"""Daily series features and shaping for forecasting.

Series are long DataFrames ``(keys..., ds, values...)``: one row per series and
date. Every window here is partitioned by the series keys and ordered by date,
so each series is processed by one task and different series in parallel. A
series has one row per day, so its size is bounded by the calendar (a few
thousand rows), not by the number of bookings behind it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demand_analytics.operators.stays import OCCUPANCY_MEASURES, expand_stays, fill_calendar

LAGS = (1, 7, 28, 30, 364)
ROLLING_MEANS = (7, 21)
ROLLING_STDS = (7, 14, 30)
WARMUP_COLUMNS = ("lag_1", "lag_7", "lag_28", "lag_30", "lag_364", "mean_7", "mean_21", "trend",
                  "std_7", "std_14", "std_30")
MODEL_FEATURES = ("rooms", "guests", "adults", "children", "weekday", "month", "day_of_year", "lag_7",
                  "lag_30", "mean_7", "mean_21", "std_30", "is_weekend", "is_holiday")


def _w(keys: Sequence[str], order: str = "ds") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def occupancy_series(bookings: DataFrame, keys: Sequence[str] = (), max_nights: int | None = None) -> DataFrame:
    """Rooms, guests, adults and children per night, gap-free between the first
    and last occupied dates of each series."""
    keys = list(keys)
    nights = expand_stays(bookings, max_nights)
    daily = nights.groupBy(*keys, "ds").agg(
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).cast("bigint").alias(m) for m in OCCUPANCY_MEASURES])
    return fill_calendar(daily, keys, OCCUPANCY_MEASURES).select(*keys, "ds", *OCCUPANCY_MEASURES)


def add_calendar_features(df: DataFrame, date_col: str = "ds") -> DataFrame:
    """Weekday (Monday = 0), month, day of year, weekend flag and the day of year
    as a point on the unit circle (period 365 days, also in leap years)."""
    d = F.col(date_col)
    doy = F.dayofyear(d)
    angle = 2.0 * math.pi * doy / 365.0
    return df.withColumns({
        "weekday": F.weekday(d),
        "month": F.month(d),
        "day_of_year": doy,
        "is_weekend": (F.weekday(d) >= 5).cast("int"),
        "doy_sin": F.sin(angle),
        "doy_cos": F.cos(angle),
    })


def add_holiday_flag(df: DataFrame, holidays: DataFrame, date_col: str = "ds",
                     holiday_col: str = "holiday_date") -> DataFrame:
    """``is_holiday`` = 1 when the date is in the calendar (duplicates ignored)."""
    days = holidays.select(F.col(holiday_col).alias(date_col)).distinct().withColumn("_h", F.lit(1))
    return df.join(days, date_col, "left").withColumn("is_holiday", F.coalesce("_h", F.lit(0))).drop("_h")


def add_lag_features(df: DataFrame, keys: Sequence[str] = (), target: str = "rooms",
                     lags: Iterable[int] = LAGS) -> DataFrame:
    """``lag_n`` = the target ``n`` rows earlier in the series, null when absent."""
    w = _w(keys)
    return df.withColumns({f"lag_{n}": F.lag(target, n).over(w) for n in lags})


def add_rolling_features(df: DataFrame, keys: Sequence[str] = (), target: str = "rooms",
                         means: Iterable[int] = ROLLING_MEANS, stds: Iterable[int] = ROLLING_STDS,
                         include_current: bool = True) -> DataFrame:
    """Rolling means and sample deviations over the last ``n`` rows, null until
    ``n`` rows exist, and ``trend`` = target - 7-row mean.

    With ``include_current`` the frame ends at the row itself; otherwise it ends
    one row earlier, which is what a model predicting that row may use.
    """
    end = 0 if include_current else -1
    cols = {}
    for n in means:
        frame = _w(keys).rowsBetween(end - n + 1, end)
        cols[f"mean_{n}"] = F.when(F.count(target).over(frame) == n, F.avg(target).over(frame))
    for n in stds:
        frame = _w(keys).rowsBetween(end - n + 1, end)
        cols[f"std_{n}"] = F.when(F.count(target).over(frame) == n, F.stddev_samp(target).over(frame))
    out = df.withColumns(cols)
    if 7 in tuple(means):
        out = out.withColumn("trend", F.col(target) - F.col("mean_7"))
    return out


def daily_features(bookings: DataFrame, holidays: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The gap-free occupancy series with lag, rolling, calendar and holiday features."""
    keys = list(keys)
    series = occupancy_series(bookings, keys)
    out = add_rolling_features(add_lag_features(series, keys), keys)
    out = add_holiday_flag(add_calendar_features(out), holidays)
    return out.select(
        *keys, "ds", *OCCUPANCY_MEASURES, "weekday", "month", "day_of_year", "is_weekend",
        *[f"lag_{n}" for n in LAGS], "mean_7", "mean_21", "trend", "std_7", "std_14", "std_30",
        "doy_sin", "doy_cos", "is_holiday")


def impute_warmup(df: DataFrame, columns: Iterable[str] = WARMUP_COLUMNS, keys: Sequence[str] = ()) -> DataFrame:
    """Fill the leading nulls of each column so the first weeks can train a model.

    With ``k`` leading nulls and first value ``v``, positions up to
    ``m = 8 * floor((k - 1) / 8)`` become 0 and later leading positions ramp
    linearly to ``v``: ``v * (p - m) / (k - m)``. An all-null column becomes 0.
    Later values are unchanged. The fill is a closed form of window aggregates,
    with no per-row Python.
    """
    keys = list(keys)
    w = _w(keys)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = df.withColumn("_p", F.row_number().over(w) - 1)
    cols = {}
    for c in columns:
        x = F.col(c).cast("double")
        k = F.min(F.when(F.col(c).isNotNull(), F.col("_p"))).over(whole)
        v = F.first(x, ignorenulls=True).over(whole)
        m = F.lit(8) * F.floor((k - 1) / 8)
        p = F.col("_p")
        cols[c] = (F.when(x.isNotNull(), x)
                   .when(k.isNull(), F.lit(0.0))
                   .when(p <= m, F.lit(0.0))
                   .when(p < k, v * (p - m) / (k - m)))
    return out.withColumns(cols).drop("_p")


def interpolate_linear(df: DataFrame, column: str, keys: Sequence[str] = (), order: str = "ds") -> DataFrame:
    """Fill nulls linearly by row position between the surrounding values.

    Leading nulls stay null and trailing nulls take the last value.
    """
    keys = list(keys)
    w = _w(keys, order)
    before = w.rowsBetween(Window.unboundedPreceding, 0)
    after = w.rowsBetween(0, Window.unboundedFollowing)
    out = df.withColumn("_p", F.row_number().over(w))
    x = F.col(column).cast("double")
    known_p = F.when(F.col(column).isNotNull(), F.col("_p"))
    out = out.withColumns({
        "_pv": F.last(x, ignorenulls=True).over(before), "_pp": F.last(known_p, ignorenulls=True).over(before),
        "_nv": F.first(x, ignorenulls=True).over(after), "_np": F.first(known_p, ignorenulls=True).over(after),
    })
    filled = (F.when(x.isNotNull(), x)
              .when(F.col("_pv").isNotNull() & F.col("_nv").isNotNull(),
                    F.col("_pv") + (F.col("_nv") - F.col("_pv")) * (F.col("_p") - F.col("_pp"))
                    / (F.col("_np") - F.col("_pp")))
              .when(F.col("_pv").isNotNull(), F.col("_pv")))
    return out.withColumn(column, filled).drop("_p", "_pv", "_pp", "_nv", "_np")


def forward_fill(df: DataFrame, column: str, keys: Sequence[str] = (), order: str = "ds") -> DataFrame:
    """Carry the last non-null value of ``column`` into later nulls."""
    w = _w(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(column, F.last(column, ignorenulls=True).over(w))


def as_daily(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Make a series daily between its first and last dates, then forward-fill."""
    keys = list(keys)
    bounds = df.groupBy(*keys).agg(F.min("ds").alias("_lo"), F.max("ds").alias("_hi"))
    calendar = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("ds"))
    return forward_fill(calendar.join(df, [*keys, "ds"], "left"), column, keys)


def sliding_windows(df: DataFrame, features: Sequence[str] = MODEL_FEATURES, target: str = "rooms",
                    window: int = 60, horizon: int = 90, keys: Sequence[str] = ()) -> DataFrame:
    """Cut each series into samples of ``window`` consecutive rows with the
    target ``horizon`` steps after the window's last row.

    Sample ``i`` (0-based per series) holds rows ``i .. i+window-1`` (oldest
    first) as ``array<array<double>>`` and the target at row
    ``i + window + horizon - 1``. Only full samples are kept.
    """
    keys = list(keys)
    w = _w(keys)
    frame = w.rowsBetween(0, window - 1)
    row = F.array(*[F.col(f).cast("double") for f in features])
    out = (df.withColumn("_row", row)
           .withColumn("sample", (F.row_number().over(w) - 1).cast("int"))
           .withColumn("features", F.collect_list("_row").over(frame))
           .withColumn("target", F.lead(F.col(target).cast("double"), window + horizon - 1).over(w)))
    return (out.filter((F.size("features") == window) & F.col("target").isNotNull())
            .select(*keys, "sample", F.col("ds").alias("first_ds"), "features", "target"))


def expanding_split(samples: DataFrame, n_splits: int = 6, keys: Sequence[str] = (),
                    order: str = "sample") -> DataFrame:
    """Train and test sets of the last fold of an expanding time split: the last
    ``floor(n / (n_splits + 1))`` samples are test, all earlier ones train."""
    keys = list(keys)
    whole = Window.partitionBy(*keys)
    w = Window.partitionBy(*keys).orderBy(order)
    n = F.count(F.lit(1)).over(whole)
    test_size = F.floor(n / (n_splits + 1))
    pos = F.row_number().over(w)
    return samples.withColumn("split", F.when(pos > n - test_size, "test").otherwise("train"))


def holdout_split(df: DataFrame, periods: int = 90, keys: Sequence[str] = ()) -> DataFrame:
    """The last ``periods`` dates of each series are test, the rest train."""
    w = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    return df.withColumn("split", F.when(F.row_number().over(w) <= periods, "test").otherwise("train"))


def latest_rows(df: DataFrame, n: int = 90, keys: Sequence[str] = (), required: Sequence[str] = ()) -> DataFrame:
    """The ``n`` latest dates of each series, minus rows lacking a required value."""
    w = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    out = df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")
    return out.na.drop(subset=list(required)) if required else out


def fit_standard_scaler(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Per-series mean and population deviation of ``column``: the fitted scaler
    as a small table that can be stored and joined back."""
    return df.groupBy(*keys).agg(F.avg(column).alias("mean"), F.stddev_pop(column).alias("sd"))


def apply_standard_scaler(df: DataFrame, scaler: DataFrame, column: str, keys: Sequence[str] = (),
                          out: str = "scaled") -> DataFrame:
    """(x - mean) / sd, or 0 when sd is 0."""
    joined = df.join(scaler, list(keys), "left") if keys else df.join(scaler, how="left")
    return joined.withColumn(out, F.when(F.col("sd") > 0, (F.col(column) - F.col("mean")) / F.col("sd"))
                             .otherwise(F.lit(0.0)))


def invert_standard_scaler(scaled: Column, mean: Column, sd: Column) -> Column:
    """scaled * sd + mean."""
    return scaled * sd + mean


def future_frame(series: DataFrame, holidays: DataFrame, horizon: int = 90,
                 regressors: Sequence[str] = ("lag_7", "mean_7"), keys: Sequence[str] = (),
                 target: str = "rooms") -> DataFrame:
    """Extend each series ``horizon`` days past its end.

    The target stays null after the end; weekend and holiday flags come from
    the date; other regressors take the series value, then the latest earlier
    value, then the earliest later value, then 0.
    """
    keys = list(keys)
    bounds = series.groupBy(*keys).agg(F.min("ds").alias("_lo"), F.max("ds").alias("_hi"))
    calendar = bounds.select(*keys, F.explode(F.sequence("_lo", F.date_add("_hi", horizon))).alias("ds"))
    out = calendar.join(series.select(*keys, "ds", target, *regressors), [*keys, "ds"], "left")
    w = _w(keys)
    before = w.rowsBetween(Window.unboundedPreceding, 0)
    after = w.rowsBetween(0, Window.unboundedFollowing)
    out = out.withColumns({
        r: F.coalesce(F.col(r).cast("double"), F.last(F.col(r).cast("double"), ignorenulls=True).over(before),
                      F.first(F.col(r).cast("double"), ignorenulls=True).over(after), F.lit(0.0))
        for r in regressors})
    out = out.withColumn("is_weekend", (F.weekday("ds") >= 5).cast("int"))
    return add_holiday_flag(out, holidays).select(*keys, "ds", target, "is_weekend", "is_holiday", *regressors)
