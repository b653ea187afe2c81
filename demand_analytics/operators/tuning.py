"""Search of window-model settings for many daily series at once.

The model predicts a date's value from the ``window_size`` values that end ``horizon`` dates
before it, by ridge regression. For one series and window size, all settings need the same
sums of products, so these are taken once and every trial is a small solve on a part of them.
A series is bounded by its calendar and stays in one task; series are spread over all tasks.
"""

from __future__ import annotations

import itertools
import json
import random
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What a trial may choose: the window, the strength of the penalty and whether weekdays count.
CHOICES = {"window_size": (30, 60, 90, 120, 180), "penalty": (0.01, 0.1, 1.0, 10.0, 100.0), "weekdays": (False, True)}


def draw_trials(n: int = 20, seed: int = 42) -> list[dict]:
    """``n`` different settings, the same for each seed."""
    return random.Random(seed).sample([dict(zip(CHOICES, values)) for values in itertools.product(*CHOICES.values())], n)


def design(values: np.ndarray, weekdays: np.ndarray, window: int, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Regressors of every date with a whole window, and those dates' places in the series.

    The columns are the window's values, oldest first, then one for each weekday but the last.
    """
    at = np.arange(window + horizon - 1, len(values))
    past = np.lib.stride_tricks.sliding_window_view(values, window)[:len(at)]
    return np.column_stack([past, weekdays[at, None] == np.arange(6)]).astype(float), at


class Moments:
    """Means and centred products of regressors and target, from which any ridge fit follows."""

    def __init__(self, rows: np.ndarray, target: np.ndarray):
        table = np.column_stack([rows, target])
        self.mean = table.mean(0)
        self.products = (table - self.mean).T @ (table - self.mean) / len(table)

    def solve(self, used: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
        """Constant and weights on the ``used`` columns; the penalty is in units of the window's variance."""
        own = self.products[np.ix_(used, used)]
        strength = penalty * max(float(self.products[0, 0]), 1e-9) / len(used)
        weights = np.linalg.solve(own + strength * np.eye(len(used)), self.products[used, -1])
        return float(self.mean[-1] - self.mean[used] @ weights), weights


def tune(daily: DataFrame, key: str, value: str, trials: Sequence[dict], horizon: int = 90, min_dates: int = 365) -> DataFrame:
    """Judge every trial on each series' last ``horizon`` dates, then refit the best one on the whole series.

    ``daily`` has one row per ``key`` and date ``ds`` without gaps; series with fewer than
    ``min_dates`` dates are left out. Returns one row per series and ``trial`` (from 1) with
    ``window_size``, ``settings`` as JSON, ``mse`` and ``best`` (the lowest, ties to the earlier
    trial); the best one also has the refitted ``intercept`` and ``weights``.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ds")
        values, weekdays = rows.value.to_numpy(float), pd.to_datetime(rows.ds).dt.weekday.to_numpy()
        held, made, out = len(values) - horizon, {}, []
        if len(values) < min_dates:
            return pd.DataFrame(columns=columns)

        def columns_used(trial: dict) -> np.ndarray:
            return np.arange(trial["window_size"] + 6 * trial["weekdays"])

        for number, trial in enumerate(trials, 1):
            size = trial["window_size"]
            if size not in made:
                regressors, at = design(values, weekdays, size, horizon)
                made[size] = regressors, at, Moments(regressors[at < held], values[at[at < held]])
            regressors, at, moments = made[size]
            used = columns_used(trial)
            constant, weights = moments.solve(used, trial["penalty"])
            errors = constant + regressors[at >= held][:, used] @ weights - values[held:]
            out.append([rows.series.iloc[0], number, size, json.dumps(trial), float(np.mean(errors ** 2)), False, None, None])
        best = min(range(len(out)), key=lambda i: out[i][4])
        regressors, at, _ = made[out[best][2]]
        out[best][5:] = True, *Moments(regressors, values[at]).solve(columns_used(trials[best]), trials[best]["penalty"])
        return pd.DataFrame(out, columns=columns)

    kind = daily.schema[key].dataType.simpleString()
    schema = (f"{key} {kind}, trial int, window_size int, settings string, mse double, best boolean, intercept double, "
              "weights array<double>")
    columns = [c.split()[0] for c in schema.split(", ")]
    return daily.where(F.col(key).isNotNull()).select(F.col(key).alias("series"), "ds", F.col(value).alias("value")).groupBy(
        "series").applyInPandas(run, schema)


def predict(daily: DataFrame, models: DataFrame, key: str, value: str, horizon: int = 90) -> DataFrame:
    """Forecast the ``horizon`` dates after each series' last one with its stored best model.

    ``models`` are the best rows of ``tune``. Forecasts are never negative.
    """

    def run(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(own):
            return pd.DataFrame(columns=[key, "ds", "yhat"])
        rows, model = rows.sort_values("ds"), own.iloc[0]
        dates = pd.date_range(pd.Timestamp(rows.ds.iloc[-1]) + pd.Timedelta(days=1), periods=horizon)
        values = np.concatenate([rows.value.to_numpy(float), np.zeros(horizon)])
        weekdays = np.concatenate([pd.to_datetime(rows.ds).dt.weekday, dates.weekday])
        regressors, _ = design(values, weekdays, int(model.window_size), horizon)
        yhat = model.intercept + regressors[-horizon:, :len(model.weights)] @ np.asarray(model.weights)
        return pd.DataFrame({key: rows.series.iloc[0], "ds": dates.date, "yhat": np.maximum(yhat, 0.0)})

    kind = daily.schema[key].dataType.simpleString()
    return daily.select(F.col(key).alias("series"), "ds", F.col(value).alias("value")).groupBy("series").cogroup(
        models.select(F.col(key).alias("series"), "window_size", "intercept", "weights").groupBy("series")).applyInPandas(
        run, f"{key} {kind}, ds date, yhat double")
