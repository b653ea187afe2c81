"""Forecasting jobs: per-property seasonal regression and seasonal ARIMA,
recursive and window forecasts of the total series, training with holdout
metrics and a run log, model storage, serving and forecast KPIs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demand_analytics.functions.dates import parse_yyyymmdd, period_days, period_end
from demand_analytics.operators import cleaning, evaluate, forecast, kpis, series, stays, tuning
from demand_analytics.plans.bookings import _bookings, _dimensions
from demand_analytics.plans.series import daily_features
from demand_analytics.session import scratch_path
from demand_analytics.sources import runs
from demand_analytics.sources.files import to_json_records, write_parquet
from demand_analytics.sources.tables import read_table

HORIZON, WINDOW = 90, 60
ORIGIN = "2000-01-01"
TERMS = ["trend_t", *forecast.fourier_terms()]
SERIES_KEY = "series_id"


def _regressor_frame(daily: DataFrame, keys, holidays: DataFrame) -> DataFrame:
    """Per-series regressors for a model predicting a date: calendar flags, lags
    and rolling statistics that end the day before."""
    out = series.add_lag_features(daily, keys, "rooms", (7, 30))
    out = series.add_rolling_features(out, keys, "rooms", means=(7, 21), stds=(30,), include_current=False)
    out = out.withColumn("is_weekend", (F.weekday("ds") >= 5).cast("int"))
    return series.add_holiday_flag(out, holidays)


def _calendar_frame(daily: DataFrame, keys, holidays: DataFrame, horizon: int) -> DataFrame:
    """What the dates alone tell a model, with the last ``horizon`` dates as test."""
    flags = series.add_holiday_flag(daily.withColumn("is_weekend", (F.weekday("ds") >= 5).cast("int")), holidays)
    return series.holdout_split(forecast.design_columns(flags, ORIGIN), horizon, keys)


def _stored_model_terms() -> list[str]:
    return TERMS + list(forecast.SEASONAL_REGRESSORS)


def _fit_for_storage(history: DataFrame, keys) -> DataFrame:
    """The seasonal regression of scaled rooms on training rows, as a table to store."""
    train = forecast.design_columns(history, ORIGIN).na.drop(subset=list(forecast.SEASONAL_REGRESSORS))
    return forecast.fit_seasonal_regression(train, keys, _stored_model_terms(), "scaled")


def _score_stored(rows: DataFrame, model: DataFrame, scaler: DataFrame, keys) -> DataFrame:
    """Apply a stored model and scaler: rooms in original units with their interval, never negative."""
    scored = forecast.score_seasonal_regression(forecast.design_columns(rows, ORIGIN), model, keys, _stored_model_terms())
    joined = scored.join(scaler, list(keys), "left")
    return joined.withColumns({c: F.greatest(F.lit(0.0), series.invert_standard_scaler(F.col(c), F.col("mean"), F.col("sd")))
                               for c in ("yhat", "yhat_lower", "yhat_upper")})


def _property_daily(spark: SparkSession, root: str) -> DataFrame:
    return stays.daily_occupancy(_bookings(spark, root), ["property_id"])


def seasonal_regression_forecast(spark: SparkSession, root: str, min_dates: int = 120,
                                 horizon: int = HORIZON) -> DataFrame:
    """Per property with at least ``min_dates`` dates: fit on train dates and
    predict each of the last ``horizon`` dates with an 80% interval."""
    daily = _property_daily(spark, root)
    sizes = daily.groupBy("property_id").agg(F.count(F.lit(1)).alias("_n"))
    daily = daily.join(sizes.filter(F.col("_n") >= min_dates), "property_id", "left_semi")
    frame = _calendar_frame(daily, ["property_id"], read_table(spark, root, "holiday_calendar"), horizon)
    return forecast.forecast_seasonal_regression(frame, ["property_id"], _stored_model_terms())


def seasonal_arima_forecast(spark: SparkSession, root: str, horizon: int = HORIZON) -> DataFrame:
    """Per property: seasonal ARIMA (3,1,6)(1,1,1,7) fitted before the holdout
    and forecast blind over it, with the actual rooms alongside."""
    daily = series.holdout_split(_property_daily(spark, root), horizon, ["property_id"])
    train = daily.filter(F.col("split") == "train").withColumn("y", F.col("rooms").cast("double"))
    fc = forecast.sarima_per_series(train, ["property_id"], horizon, "y")
    actual = daily.filter(F.col("split") == "test").select("property_id", "ds", F.col("rooms").alias("actual"))
    return fc.join(actual, ["property_id", "ds"], "left").select("property_id", "ds", "step", "yhat", "actual",
                                                                 "status")


def forecast_vs_actual(spark: SparkSession, root: str, horizon: int = HORIZON) -> DataFrame:
    """Both per-property forecasters over the holdout, aligned to the actual
    nightly rooms: one row per model, property and holdout date with the
    forecast ``step`` (1 = first holdout date), so models are compared only at
    equal horizons. Dates without an actual keep a null ``actual``. ``status``
    tells fitted forecasts from those that repeat the last season.
    """
    actual = _property_daily(spark, root).select("property_id", "ds", F.col("rooms").alias("actual"))
    step = F.row_number().over(Window.partitionBy("property_id").orderBy("ds"))
    regression = seasonal_regression_forecast(spark, root, horizon=horizon).select(
        F.lit("seasonal_regression").alias("model"), "property_id", "ds", step.cast("int").alias("step"), "yhat",
        F.lit("fitted").alias("status"))
    arima = seasonal_arima_forecast(spark, root, horizon).select(
        F.lit("seasonal_arima").alias("model"), "property_id", "ds", F.col("step").cast("int").alias("step"), "yhat", "status")
    aligned = regression.unionByName(arima).join(actual, ["property_id", "ds"], "left")
    return aligned.select("model", "property_id", "ds", "step", "yhat", "actual",
                          F.abs(F.col("actual") - F.col("yhat")).alias("abs_error"), "status")


def _total_series(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "daily-features")
    write_parquet(daily_features(spark, root), path)
    return spark.read.parquet(path).withColumn(SERIES_KEY, F.lit(0))


def recursive_forecast(spark: SparkSession, root: str, horizon: int = HORIZON) -> DataFrame:
    """Forecast each property's holdout one day at a time, rebuilding lags and the
    rolling mean from earlier predictions."""
    daily = series.holdout_split(_property_daily(spark, root), horizon, ["property_id"])
    train = daily.filter(F.col("split") == "train").withColumn("y", F.col("rooms").cast("double"))
    fc = forecast.recursive_forecast_per_series(train, ["property_id"], horizon, "y")
    actual = daily.filter(F.col("split") == "test").select("property_id", "ds", F.col("rooms").alias("actual"))
    return fc.join(actual, ["property_id", "ds"], "left").select("property_id", "ds", "step", "yhat", "actual", "status")


def occupancy_tuning_job(spark: SparkSession, root: str, output: str | None = None, n_trials: int = 20,
                         seed: int = 42) -> DataFrame:
    """Try settings of the occupancy window model for every property and keep the best.

    Every trial is fitted on the dates before a property's last 90 and judged on those 90.
    Under ``output``: all ``trials``, and the ``best`` settings of each property with the model
    refitted on its whole series, from which ``tuning.predict`` makes later forecasts.
    """
    output = output or scratch_path(spark, "occupancy-tuning")
    tried = tuning.tune(_property_daily(spark, root), "property_id", "rooms", tuning.draw_trials(n_trials, seed), HORIZON)
    write_parquet(tried, f"{output}/trials")
    trials = spark.read.parquet(f"{output}/trials")
    write_parquet(trials.where("best"), f"{output}/best")
    return trials.select("property_id", "trial", "window_size", "settings", "mse", "best")


def _scaled_features(feats: DataFrame, scaler: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Warm-up-imputed model features scaled by ``scaler``, fitted here if none is given.

    The scaler is a table of one row for each feature: ``feature``, ``mean`` and ``sd``.
    """
    imputed = series.impute_warmup(feats)
    if scaler is None:
        scaler = imputed.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in series.MODEL_FEATURES])).alias("f")
        ).groupBy("f.feature").agg(F.avg("f.x").alias("mean"), F.stddev_pop("f.x").alias("sd"))
    known = {r.feature: r for r in scaler.collect()}
    return imputed.withColumns({c: (F.col(c) - known[c].mean) / (known[c].sd or 1.0) for c in series.MODEL_FEATURES}), scaler


def _windows(feats: DataFrame, window: int = WINDOW, horizon: int = HORIZON) -> DataFrame:
    """Windows of the model features with the date and value of each target."""
    samples = series.sliding_windows(feats, series.MODEL_FEATURES, "target_rooms", window, horizon)
    w = Window.orderBy("ds")
    target_ds = feats.select(F.col("ds").alias("target_ds"),
                             (F.row_number().over(w) - 1 - (window + horizon - 1)).cast("int").alias("sample"))
    return forecast.flatten_windows(samples.join(target_ds, "sample", "left"))


def window_regression_forecast(spark: SparkSession, root: str, n_splits: int = 6) -> DataFrame:
    """One linear model from 60-day windows to rooms 90 days ahead, trained on
    the expanding split's train samples and scored on its test samples."""
    feats, _ = _scaled_features(daily_features(spark, root).withColumn("target_rooms", F.col("rooms")))
    samples = series.expanding_split(_windows(feats), n_splits).persist(StorageLevel.MEMORY_AND_DISK)
    model = forecast.fit_window_regression(samples.filter(F.col("split") == "train"))
    test = model.transform(samples.filter(F.col("split") == "test"))
    return test.select("sample", "target", F.col("prediction"))


def nonlinear_forecast_training_job(spark: SparkSession, root: str, output: str | None = None,
                                    n_splits: int = 6) -> DataFrame:
    """Train boosted trees on 60-day windows of the total series and judge them on its later dates.

    The first dates train, the last seventh of the windows tests; neither the model nor the
    scaler reads anything from the first test date on. Under ``output``: the ``model`` and its
    ``scaler`` for scoring without training, the ``predictions`` and the run table (``runs``).
    """
    output = output or scratch_path(spark, "nonlinear-forecast")
    feats = _total_series(spark, root).drop(SERIES_KEY).withColumn("target_rooms", F.col("rooms"))
    span = feats.agg(F.min("ds").alias("start"), F.count("*").alias("n")).first()
    reach = WINDOW + HORIZON - 1
    samples = max(span.n - reach, 0)
    first_test = F.date_add(F.lit(span.start), reach + samples - samples // (n_splits + 1))
    _, scaler = _scaled_features(feats.where(F.col("ds") < first_test))
    runs.save_table(scaler, f"{output}/scaler")
    scaled, _ = _scaled_features(feats, runs.load_table(spark, f"{output}/scaler"))
    write_parquet(series.expanding_split(_windows(scaled), n_splits), f"{output}/windows")
    windows = spark.read.parquet(f"{output}/windows")
    model = forecast.fit_window_trees(windows.where("split = 'train'"))
    model.write().save(f"{output}/model")
    write_parquet(model.transform(windows.where("split = 'test'")).select(
        F.col("target_ds").alias("ds"), F.col("target").alias("actual"), F.col("prediction").alias("yhat")), f"{output}/predictions")
    predictions = spark.read.parquet(f"{output}/predictions")
    errors = evaluate.forecast_errors(predictions.withColumn("model", F.lit("window_trees")), "actual", "yhat", ["model"])
    run_id = runs.new_run_id()
    runs.append_run(runs.params_rows(spark, run_id, "window_trees", {"window": WINDOW, "horizon": HORIZON}).unionByName(
        runs.metric_rows(run_id, errors.unpivot(["model"], ["mae", "rmse", "wmape"], "metric", "value"))), f"{output}/runs")
    return predictions


def occupancy_forecast_training_job(spark: SparkSession, root: str, output: str | None = None,
                                    horizon: int = HORIZON) -> DataFrame:
    """Fit the three forecasters on the total daily series, score the last
    ``horizon`` dates and record the run. No model reads a holdout date.

    Under ``output``: holdout predictions per model and date with their ``status``
    (``predictions``), the appended run table (``runs``), the scalers of rooms and of the
    window features over the training dates (``scaler``, ``window_scaler``), the seasonal
    coefficient table (``models/seasonal_regression``) and the window model
    (``models/window_regression``).
    """
    output = output or scratch_path(spark, "forecast-training")
    total = _total_series(spark, root)
    feats = series.holdout_split(total, horizon, [SERIES_KEY])
    is_train, is_test = F.col("split") == "train", F.col("split") == "test"
    actual = feats.filter(is_test).select("ds", F.col("rooms").cast("double").alias("actual"))
    holidays = read_table(spark, root, "holiday_calendar")

    scaler = series.fit_standard_scaler(feats.filter(is_train), "rooms", [SERIES_KEY])
    runs.save_table(scaler, f"{output}/scaler")

    train = feats.filter(is_train).withColumn("y", F.col("rooms").cast("double"))
    arima = forecast.sarima_per_series(train, [SERIES_KEY], horizon, "y").select(
        F.lit("seasonal_arima").alias("model"), "ds", "yhat", "status")

    past = _regressor_frame(feats.filter(is_train).select(SERIES_KEY, "ds", "rooms"), [SERIES_KEY], holidays)
    scaled = series.apply_standard_scaler(past, scaler, "rooms", [SERIES_KEY])
    runs.save_table(_fit_for_storage(scaled, [SERIES_KEY]), f"{output}/models/seasonal_regression")
    calendar = _calendar_frame(total.select(SERIES_KEY, "ds", "rooms"), [SERIES_KEY], holidays, horizon)
    seasonal = forecast.forecast_seasonal_regression(calendar, [SERIES_KEY], _stored_model_terms()).select(
        F.lit("seasonal_regression").alias("model"), "ds", "yhat", F.lit("fitted").alias("status"))

    # A window ends ``horizon`` days before its target, so windows of holdout targets hold training dates only.
    holdout_start = feats.filter(is_test).agg(F.min("ds")).first()[0]
    unscaled = total.drop(SERIES_KEY).withColumn("target_rooms", F.col("rooms"))
    _, window_scaler = _scaled_features(unscaled.filter(F.col("ds") < holdout_start))
    runs.save_table(window_scaler, f"{output}/window_scaler")
    scaled_features, _ = _scaled_features(unscaled, runs.load_table(spark, f"{output}/window_scaler"))
    windows = _windows(scaled_features)
    win_model = forecast.fit_window_regression(windows.filter(F.col("target_ds") < holdout_start))
    win_model.write().overwrite().save(f"{output}/models/window_regression")
    window = win_model.transform(windows.filter(F.col("target_ds") >= holdout_start)).select(
        F.lit("window_regression").alias("model"), F.col("target_ds").alias("ds"), F.col("prediction").alias("yhat"),
        F.lit("fitted").alias("status"))

    preds = arima.unionByName(seasonal).unionByName(window).join(actual, "ds", "inner")
    write_parquet(preds, f"{output}/predictions")
    preds = spark.read.parquet(f"{output}/predictions")
    errors = evaluate.forecast_errors(preds, "actual", "yhat", ["model"])
    metrics = errors.unpivot(["model"], ["mae", "rmse", "mse", "wmape"], "metric", "value").select(
        "model", "metric", "value")
    run_id = runs.new_run_id()
    log = runs.params_rows(spark, run_id, "all", {"horizon": horizon, "window": 60,
                                                  "arima_order": "(3,1,6)(1,1,1,7)", "terms": ",".join(TERMS)})
    step = F.datediff("ds", F.lit(holdout_start)) + 1
    log = log.unionByName(runs.metric_rows(run_id, metrics)).unionByName(
        runs.forecast_rows(run_id, preds.withColumn("step", step)))
    runs.append_run(log, f"{output}/runs")
    return metrics


def _serving_history(spark: SparkSession, root: str, days: int = 180) -> DataFrame:
    """Extracts whose check-in lies in the latest ``days`` days, cleaned without the
    quantile trim, as the total daily series with what the stored model reads."""
    raw = read_table(spark, root, "bookings")
    check_in = parse_yyyymmdd("check_in")
    end = raw.agg(F.max(check_in)).scalar()
    clean = cleaning.clean_bookings(raw.filter(check_in.between(F.date_sub(end, days), end)), *_dimensions(spark, root),
                                    pct=None)
    daily = series.occupancy_series(clean, []).select("ds", "rooms").withColumn(SERIES_KEY, F.lit(0))
    return _regressor_frame(daily, [SERIES_KEY], read_table(spark, root, "holiday_calendar"))


def forecast_serving_job(spark: SparkSession, root: str, trained: str | None = None,
                         periods: int = HORIZON) -> DataFrame:
    """Score the stored seasonal regression on the latest 180 days: the last
    ``periods`` dates whose regressors are all present get a forecast and an
    interval; non-finite values become null.

    ``trained`` is the output folder of ``occupancy_forecast_training_job``, from which the
    model and its scaler are loaded; without it that job runs first.
    """
    trained = trained or _trained(spark, root)
    usable = _serving_history(spark, root).na.drop(subset=list(forecast.SEASONAL_REGRESSORS))
    scored = _score_stored(series.latest_rows(usable, periods, [SERIES_KEY]),
                           runs.load_table(spark, f"{trained}/models/seasonal_regression"),
                           runs.load_table(spark, f"{trained}/scaler"), [SERIES_KEY])
    return scored.select("ds", *[forecast.finite_or_null(c).alias(c) for c in ("yhat", "yhat_lower", "yhat_upper")])


def _trained(spark: SparkSession, root: str) -> str:
    output = scratch_path(spark, "forecast-training")
    occupancy_forecast_training_job(spark, root, output)
    return output


def future_occupancy_job(spark: SparkSession, root: str, trained: str | None = None, window: int = WINDOW,
                         horizon: int = HORIZON) -> DataFrame:
    """Rooms for each of the ``horizon`` days after the series ends, from the stored window model.

    The forecast of a day reads the ``window`` days that end ``horizon`` days before it,
    scaled by the stored scaler. Days without a full window are left out. ``trained`` is as
    for ``forecast_serving_job``.
    """
    trained = trained or _trained(spark, root)
    feats, _ = _scaled_features(_total_series(spark, root).drop(SERIES_KEY),
                                runs.load_table(spark, f"{trained}/window_scaler"))
    ending = Window.orderBy("ds").rowsBetween(1 - window, 0)
    row = F.array(*[F.col(c).cast("double") for c in series.MODEL_FEATURES])
    last = feats.agg(F.max("ds")).scalar()
    windows = feats.select("ds", F.collect_list(row).over(ending).alias("features")).filter(
        (F.size("features") == window) & (F.col("ds") > F.date_sub(last, horizon)))
    model = LinearRegressionModel.load(f"{trained}/models/window_regression")
    return model.transform(forecast.flatten_windows(windows)).select(
        F.date_add("ds", horizon).alias("ds"), F.col("ds").alias("window_end"), F.col("prediction").alias("yhat"))


def forecast_serving_records(spark: SparkSession, root: str, trained: str | None = None) -> DataFrame:
    """The served forecast as JSON records with ISO dates."""
    return to_json_records(forecast_serving_job(spark, root, trained), "ds", date_format="yyyy-MM-dd")


def forecast_period_kpis(spark: SparkSession, root: str, freqs=("W", "M"),
                         capacity=kpis.DEFAULT_CAPACITY) -> DataFrame:
    """Forecast rooms summed per week or month, turned into forecast occupancy
    and RevPAR with the historical ADR of all counting bookings."""
    fc = forecast_serving_job(spark, root)
    adr = kpis.summary_kpis(_bookings(spark, root), capacity).select("adr").scalar()
    out = None
    for freq in freqs:
        part = (fc.withColumn("period_end", period_end(F.col("ds"), freq)).groupBy("period_end")
                .agg(F.sum("yhat").alias("forecast_rooms"), F.count(F.lit(1)).alias("forecast_days"))
                .withColumn("days", period_days(F.col("period_end"), freq)))
        occ = 100.0 * F.col("forecast_rooms") / (F.lit(float(capacity)) * F.col("days"))
        part = part.select(F.lit(freq).alias("freq"), "period_end", "forecast_rooms", "forecast_days", "days",
                           occ.alias("occupancy_pct"), adr.alias("adr"), (adr * occ / 100.0).alias("revpar"))
        out = part if out is None else out.unionByName(part)
    return out


def model_store_roundtrip(spark: SparkSession, root: str, horizon: int = HORIZON) -> DataFrame:
    """Fit per-property scalers and seasonal models, save them, reload them and
    score the latest history with both copies; the reloaded scores must match."""
    path = scratch_path(spark, "model-store")
    keys = ["property_id"]
    frame = series.holdout_split(_regressor_frame(_property_daily(spark, root), keys,
                                                  read_table(spark, root, "holiday_calendar")), horizon, keys)
    train = frame.filter(F.col("split") == "train")
    scaler = series.fit_standard_scaler(train, "rooms", keys)
    model = _fit_for_storage(series.apply_standard_scaler(train, scaler, "rooms", keys), keys)
    runs.save_table(scaler, f"{path}/scaler")
    runs.save_table(model, f"{path}/model")
    scaler2, model2 = runs.load_table(spark, f"{path}/scaler"), runs.load_table(spark, f"{path}/model")
    rows = frame.filter(F.col("split") == "test").fillna(0, subset=list(forecast.SEASONAL_REGRESSORS))
    before, after = (_score_stored(rows, m, sc, keys).drop("mean", "sd") for m, sc in ((model, scaler), (model2, scaler2)))

    def scaled(df, sc):
        return series.apply_standard_scaler(df.select("property_id", "ds", "rooms", "yhat"), sc, "yhat",
                                            ["property_id"], "yhat_scaled").select(
            "property_id", "ds", "yhat", "yhat_scaled")

    b = scaled(before, scaler).withColumnsRenamed({"yhat": "yhat_before", "yhat_scaled": "scaled_before"})
    a = scaled(after, scaler2).withColumnsRenamed({"yhat": "yhat_after", "yhat_scaled": "scaled_after"})
    out = b.join(a, ["property_id", "ds"])
    return out.withColumn("identical", (F.col("yhat_before") == F.col("yhat_after"))
                          & (F.col("scaled_before") == F.col("scaled_after")))


def run_metrics_log(spark: SparkSession, root: str, horizon: int = HORIZON) -> DataFrame:
    """Two training runs appended to one run table, read back: parameters,
    per-property holdout metrics and per-step forecasts of each run."""
    path = scratch_path(spark, "run-log")
    for regressors in (("is_weekend", "is_holiday"), forecast.SEASONAL_REGRESSORS):
        frame = _calendar_frame(_property_daily(spark, root), ["property_id"], read_table(spark, root, "holiday_calendar"),
                                horizon)
        scored = forecast.forecast_seasonal_regression(frame, ["property_id"], [*TERMS, *regressors]).join(
            frame.select("property_id", "ds", "rooms"), ["property_id", "ds"])
        scored = scored.withColumn("model", F.concat(F.lit("seasonal_regression/property="),
                                                     F.col("property_id").cast("string")))
        errors = evaluate.forecast_errors(scored, "rooms", "yhat", ["model"])
        metrics = errors.unpivot(["model"], ["mae", "rmse", "mse", "wmape"], "metric", "value")
        step = F.row_number().over(Window.partitionBy("model").orderBy("ds"))
        run_id = runs.new_run_id()
        log = (runs.params_rows(spark, run_id, "seasonal_regression",
                                {"regressors": ",".join(regressors), "horizon": horizon})
               .unionByName(runs.metric_rows(run_id, metrics))
               .unionByName(runs.forecast_rows(run_id, scored.withColumn("step", step))))
        runs.append_run(log, path)
    return runs.read_runs(spark, path)
