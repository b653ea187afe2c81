"""Status histories and tuned window models on small made-up series."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import numpy as np
import pytest

from demand_analytics.operators import forecast, history, series as shaping, tuning
from demand_analytics.plans import bookings as bk
from demand_analytics.plans import forecasting as fc
from demand_analytics.sources.tables import read_table
from oracle import compare


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_status_history_matches_sql(spark, data_root, name):
    root = os.path.join(data_root, name)
    ok, detail = compare(bk.booking_status_history_job(spark, root), bk.BOOKING_STATUS_HISTORY_SQL, root)
    assert ok, detail


def test_late_and_repeated_extracts_give_the_full_history(spark, odd, tmp_path):
    rows = read_table(spark, odd, "bookings")
    folders = []
    for part in (1, 0, 1):  # the later half first, then the earlier one, then the later one again
        folder = str(tmp_path / f"extract-{len(folders)}")
        rows.where(f"pmod(hash(snapshot_at), 2) = {part}").write.parquet(f"{folder}/bookings.parquet")
        folders.append(folder)
    for folder in folders:
        found = bk.booking_status_history_job(spark, folder, target=str(tmp_path / "known"))
    whole = bk.booking_status_history_job(spark, odd)
    assert found.exceptAll(whole).isEmpty() and whole.exceptAll(found).isEmpty()


def test_a_status_that_returns_starts_a_new_version(spark):
    seen = [(1, "2020-01-01 00:00:00", 1), (1, "2020-01-03 00:00:00", 1), (1, "2020-01-02 00:00:00", None),
            (1, "2020-01-02 00:00:00", None), (1, "2020-01-04 00:00:00", 2), (1, "2020-01-04 00:00:00", 1), (1, "soon", 9)]
    out = history.status_versions(history.observed_statuses(spark.createDataFrame(
        seen, "booking_id long, snapshot_at string, status_id long"))).orderBy("version").collect()
    days = [dt.datetime(2020, 1, d) for d in range(1, 5)]
    assert [tuple(r)[1:] for r in out] == [(1, 1, days[0], days[1]), (2, None, days[1], days[2]), (3, 1, days[2], days[3]),
                                           (4, 2, days[3], None)]


def series(spark, sizes, noise=3):
    start = dt.date(2020, 1, 6)
    rng = np.random.default_rng(noise)
    return spark.createDataFrame(
        [(p, start + dt.timedelta(days=i), 50 * p + 20 * math.sin(i / 7 * 2 * math.pi) + float(rng.normal())) for p, n in sizes.items()
         for i in range(n)], "property_id long, ds date, rooms double")


def test_tuning_judges_every_trial_and_keeps_the_best(spark):
    trials = tuning.draw_trials()
    assert trials == tuning.draw_trials() and len({json.dumps(t) for t in trials}) == 20
    daily = series(spark, {1: 400, 2: 500, 3: 300})
    tried = tuning.tune(daily, "property_id", "rooms", trials).collect()
    assert {(r.property_id, r.trial) for r in tried} == {(p, t) for p in (1, 2) for t in range(1, 21)}
    for p in (1, 2):
        own = [r for r in tried if r.property_id == p]
        best = min(own, key=lambda r: (r.mse, r.trial))
        assert [r.trial for r in own if r.best] == [best.trial] and best.mse < 5 < 200
        assert all((r.weights is not None) == r.best for r in own)
    alone = tuning.tune(daily.where("property_id = 2"), "property_id", "rooms", trials).collect()
    assert [r.mse for r in alone] == [r.mse for r in tried if r.property_id == 2]


def test_a_trial_is_an_ordinary_ridge_fit():
    rng = np.random.default_rng(1)
    values, weekdays = rng.normal(size=300).cumsum(), np.arange(300) % 7
    rows, at = tuning.design(values, weekdays, window=30, horizon=90)
    assert rows[5][:30].tolist() == values[at[5] - 119:at[5] - 89].tolist()
    used = np.arange(30)
    constant, weights = tuning.Moments(rows, values[at]).solve(used, 0.5)
    x, y = rows[:, used] - rows[:, used].mean(0), values[at] - values[at].mean()
    strength = 0.5 * x[:, 0].var() / 30 * len(x)
    expected = np.linalg.solve(x.T @ x + strength * np.eye(30), x.T @ y)
    assert np.allclose(weights, expected) and np.isclose(constant, values[at].mean() - rows[:, used].mean(0) @ expected)


def test_stored_models_forecast_the_next_dates(spark):
    daily = series(spark, {1: 400})
    best = tuning.tune(daily, "property_id", "rooms", tuning.draw_trials()).where("best")
    out = tuning.predict(daily, best, "property_id", "rooms").orderBy("ds").collect()
    assert len(out) == 90 and out[0].ds == dt.date(2020, 1, 6) + dt.timedelta(days=400)
    assert all(abs(r.yhat - 50 - 20 * math.sin((400 + i) / 7 * 2 * math.pi)) < 5 for i, r in enumerate(out))


def test_recursive_forecast_is_per_series(spark):
    daily = series(spark, {1: 200, 2: 200})
    both = forecast.recursive_forecast_per_series(daily, ["property_id"], 14, "rooms")
    one = forecast.recursive_forecast_per_series(daily.where("property_id = 2"), ["property_id"], 14, "rooms")
    assert both.where("property_id = 2").orderBy("ds").collect() == one.orderBy("ds").collect()
    for r in both.where("property_id = 1").collect():
        assert abs(r.yhat - 50 - 20 * math.sin((199 + r.step) / 7 * 2 * math.pi)) < 5


def test_tuning_job_keeps_trials_and_best(spark, sf001, tmp_path):
    out = fc.occupancy_tuning_job(spark, sf001, output=str(tmp_path / "tuned"))
    counts = out.groupBy("property_id").agg({"trial": "count", "mse": "max"}).collect()
    assert counts and all(r["count(trial)"] == 20 and 0 <= r["max(mse)"] < math.inf for r in counts)
    assert spark.read.parquet(str(tmp_path / "tuned/best")).count() == len(counts)


def test_trees_learn_what_no_line_can(spark):
    """Each value follows from the one 90 dates before as 4x(1-x), a parabola without linear trend."""
    x = list(np.random.default_rng(4).random(90))
    while len(x) < 1000:
        x.append(4 * x[-90] * (1 - x[-90]))
    days = spark.createDataFrame([(dt.date(2020, 1, 1) + dt.timedelta(days=i), 1000 * float(v)) for i, v in enumerate(x)],
                                 "ds date, rooms double")
    windows = shaping.expanding_split(forecast.flatten_windows(shaping.sliding_windows(days, ["rooms"], window=10))).cache()
    train, test = (windows.where(f"split = '{name}'") for name in ("train", "test"))
    mean = train.agg({"target": "avg"}).first()[0]
    spread = test.selectExpr(f"avg(pow(target - {mean}, 2))").first()[0]
    error = {name: fit(train).transform(test).selectExpr("avg(pow(target - prediction, 2))").first()[0]
             for name, fit in (("trees", forecast.fit_window_trees), ("line", forecast.fit_window_regression))}
    assert error["trees"] < 0.2 * spread and error["line"] > 0.7 * spread
    windows.unpersist()


def test_nonlinear_training_job(spark, sf001, tmp_path):
    out = fc.nonlinear_forecast_training_job(spark, sf001, output=str(tmp_path / "trees")).orderBy("ds").collect()
    assert all(math.isfinite(r.yhat) for r in out) and len({r.ds for r in out}) == len(out) > 0
    metrics = {r.name: r.value for r in spark.read.parquet(str(tmp_path / "trees/runs")).where("kind = 'metric'").collect()}
    assert metrics["mae"] == pytest.approx(np.mean([abs(r.actual - r.yhat) for r in out]))
