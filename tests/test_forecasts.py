"""Forecasters on made-up series with a trend and a weekly pattern, and stored models."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from demand_analytics.operators import forecast
from demand_analytics.plans import forecasting as fc

FIRST = dt.date(2021, 1, 4)


def weekly_series(n, seed=0, noise=5.0):
    t = np.arange(n)
    return np.maximum(60 + 0.04 * t + 12 * (t % 7 >= 5) + np.random.default_rng(seed).normal(0, noise, n), 0)


def test_seasonal_arima_beats_repeating_the_last_week():
    gains = []
    for seed in range(3):
        y = weekly_series(700, seed)
        found, status = forecast.sarima_forecast_array(y[:610], 90)
        naive = np.array([y[603 + i % 7] for i in range(90)])
        assert status == "fitted" and found.min() >= 0
        gains.append(np.abs(naive - y[610:]).mean() - np.abs(found - y[610:]).mean())
    assert np.mean(gains) > 0


def test_seasonal_arima_is_never_negative_and_tells_its_fallback():
    falling = np.maximum(np.linspace(40, 0, 300) + np.tile([0, 3, 1, 0, 2, 5, 4], 43)[:300], 0)
    assert forecast.sarima_forecast_array(falling, 90)[0].min() >= 0
    for y in ([], [3.0], [5.0] * 200, [1.0, 2.0] * 10):
        found, status = forecast.sarima_forecast_array(np.array(y), 5)
        assert status == "seasonal_naive" and len(found) == 5


def frame(spark, values_of, n, horizon=90):
    rows = [(p, FIRST + dt.timedelta(days=i), int(v)) for p, values in values_of.items() for i, v in enumerate(values[:n])]
    holidays = spark.createDataFrame([(dt.date(2021, 5, 1), "made up")], "holiday_date date, holiday_name string")
    daily = spark.createDataFrame(rows, "property_id long, ds date, rooms long")
    return fc._calendar_frame(daily, ["property_id"], holidays, horizon)


def test_regression_never_reads_the_holdout(spark):
    y = weekly_series(400)
    changed = np.concatenate([y[:310], y[310:] * 3 + 50])
    terms = fc._stored_model_terms()
    found = [forecast.forecast_seasonal_regression(frame(spark, {1: v}, 400), ["property_id"], terms).orderBy("ds").collect()
             for v in (y, changed)]
    assert found[0] == found[1] and len(found[0]) == 90
    assert np.mean([abs(r.yhat - a) for r, a in zip(found[0], y[310:])]) < 10


def test_short_and_constant_series_get_forecasts(spark):
    out = forecast.forecast_seasonal_regression(frame(spark, {1: weekly_series(120), 2: [7] * 200}, 200), ["property_id"],
                                                fc._stored_model_terms()).collect()
    assert sum(r.property_id == 1 for r in out) == 90
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in out)
    assert {(r.yhat, r.yhat_lower, r.yhat_upper) for r in out if r.property_id == 2} == {(7.0, 7.0, 7.0)}


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("trained"))
    metrics = {(r.model, r.metric): r.value for r in fc.occupancy_forecast_training_job(spark, sf001, folder).collect()}
    return folder, metrics


def test_training_reports_and_stores_every_model(spark, trained):
    folder, metrics = trained
    assert len(metrics) == 12
    for model in ("seasonal_arima", "seasonal_regression", "window_regression"):
        assert metrics[model, "rmse"] == pytest.approx(metrics[model, "mse"] ** 0.5)
        assert metrics[model, "rmse"] >= metrics[model, "mae"] > 0
    stored = spark.read.parquet(f"{folder}/predictions")
    assert {r["count"] for r in stored.groupBy("model").count().collect()} == {90}
    assert stored.where("status is null").count() == 0


def test_stored_models_are_scored_without_training(spark, sf001, trained, monkeypatch):
    monkeypatch.setattr(fc, "_trained", lambda *_: pytest.fail("trained again"))
    served = fc.forecast_serving_job(spark, sf001, trained[0]).collect()
    assert 0 < len(served) == len({r.ds for r in served}) <= 90
    assert all(0 <= r.yhat_lower <= r.yhat <= r.yhat_upper for r in served)
    record = fc.forecast_serving_records(spark, sf001, trained[0]).first()
    assert record.record.startswith(f'{{"ds":"{record.ds}"' if isinstance(record.ds, str) else f'{{"ds":"{record.ds.isoformat()}"')
    future = fc.future_occupancy_job(spark, sf001, trained[0])
    last = fc._total_series(spark, sf001).agg(F.max("ds")).first()[0]
    rows = sorted(future.collect())
    assert [r.ds for r in rows] == [last + dt.timedelta(days=i + 1) for i in range(90)]
    assert all(np.isfinite(r.yhat) and (r.ds - r.window_end).days == 90 for r in rows)
