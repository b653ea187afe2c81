"""Daily series jobs: the forecasting feature table and the shaping steps that
turn it into model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from demand_analytics.operators import series as ser
from demand_analytics.operators import stays
from demand_analytics.plans.bookings import _bookings, cleaned_bookings
from demand_analytics.session import scratch_path
from demand_analytics.sources.files import write_parquet
from demand_analytics.sources.tables import read_table

FEATURE_COLUMNS = ("ds", "rooms", "guests", "adults", "children", "weekday", "month", "day_of_year",
                   "is_weekend", "lag_1", "lag_7", "lag_28", "lag_30", "lag_364", "mean_7", "mean_21", "trend",
                   "std_7", "std_14", "std_30", "doy_sin", "doy_cos", "is_holiday")


def daily_features(spark: SparkSession, root: str, pct: float | None = 0.01) -> DataFrame:
    """The feature series over all cleaned reservations, as a lazy plan."""
    clean = cleaned_bookings(spark, root, pct)
    holidays = read_table(spark, root, "holiday_calendar")
    return ser.daily_features(clean, holidays).select(*FEATURE_COLUMNS)


def daily_occupancy_features_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Build the daily feature table and write it as Parquet; returns the written table."""
    output = output or scratch_path(spark, "daily-features")
    write_parquet(daily_features(spark, root), output)
    return spark.read.parquet(output)


def warmup_imputation(spark: SparkSession, root: str) -> DataFrame:
    out = ser.impute_warmup(daily_features(spark, root))
    return out.select("ds", *ser.WARMUP_COLUMNS)


def sliding_window_samples(spark: SparkSession, root: str, window: int = 60, horizon: int = 90) -> DataFrame:
    return ser.sliding_windows(daily_features(spark, root), ser.MODEL_FEATURES, "rooms", window, horizon)


def expanding_split(spark: SparkSession, root: str, n_splits: int = 6) -> DataFrame:
    samples = sliding_window_samples(spark, root).select("sample")
    return ser.expanding_split(samples, n_splits).select("sample", "split")


def future_regressor_frame(spark: SparkSession, root: str, horizon: int = 90) -> DataFrame:
    holidays = read_table(spark, root, "holiday_calendar")
    return ser.future_frame(daily_features(spark, root), holidays, horizon)


def property_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return stays.daily_occupancy(_bookings(spark, root), ["property_id"])


def holdout_split(spark: SparkSession, root: str, periods: int = 90) -> DataFrame:
    return ser.holdout_split(property_occupancy(spark, root), periods, ["property_id"]).select(
        "property_id", "ds", "split")


def latest_rows(spark: SparkSession, root: str, n: int = 90) -> DataFrame:
    daily = ser.add_rolling_features(property_occupancy(spark, root), ["property_id"], means=(7,), stds=())
    return ser.latest_rows(daily, n, ["property_id"], required=["mean_7"]).select(
        "property_id", "ds", "rooms", "mean_7")


def standard_scale_series(spark: SparkSession, root: str, periods: int = 90) -> DataFrame:
    """Scale rooms per property with statistics of its train dates only, and
    restore them exactly."""
    split = ser.holdout_split(property_occupancy(spark, root), periods, ["property_id"])
    scaler = ser.fit_standard_scaler(split.filter(F.col("split") == "train"), "rooms", ["property_id"])
    scaled = ser.apply_standard_scaler(split, scaler, "rooms", ["property_id"])
    restored = F.when(F.col("sd") > 0, ser.invert_standard_scaler(F.col("scaled"), F.col("mean"), F.col("sd"))
                      ).otherwise(F.col("mean"))
    return scaled.select("property_id", "ds", "scaled", restored.alias("restored"))


def forward_fill_daily(spark: SparkSession, root: str) -> DataFrame:
    """Bookings per check-in date per property, made daily with the last known
    count carried into dates without check-ins."""
    counts = (_bookings(spark, root).filter(F.col("property_id").isNotNull() & F.col("check_in").isNotNull())
              .groupBy("property_id", F.col("check_in").alias("ds")).agg(F.count(F.lit(1)).alias("bookings")))
    return ser.as_daily(counts, "bookings", ["property_id"]).select("property_id", "ds", "bookings")
