"""Forecasters for many daily series at once.

* Seasonal regression: trend + weekly and yearly Fourier terms + regressors,
  fitted per series by ridge least squares. Design columns are Spark
  expressions; the small per-series solve runs in ``applyInPandas`` (one task
  per series, a series is bounded by its calendar); the fitted model is a
  coefficient table and scoring is a join plus column arithmetic on the JVM.
* Seasonal ARIMA ``(p,1,q)(P,1,Q)_s`` estimated per series by conditional least
  squares and forecast blind.
* Recursive one-step regression on lags, rebuilt from its own predictions.
* Window regression: one MLlib model mapping a flattened feature window to the
  value ``h`` steps ahead, over all samples of all series; linear, or boosted
  trees where the future depends on the past in a non-linear way.

Each per-series routine returns a status and falls back to a seasonal-naive
forecast for short, constant or ill-conditioned series instead of failing.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# The per-group pandas functions below run in Python workers. Pickling this
# module by value ships them with the task, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEASONAL_REGRESSORS = ("is_weekend", "is_holiday", "lag_7", "lag_30", "mean_7", "mean_21", "std_30")
WEEKLY_ORDER = 3
YEARLY_ORDER = 6
INTERVAL = (0.1, 0.9)


def fourier_terms(weekly_order: int = WEEKLY_ORDER, yearly_order: int = YEARLY_ORDER) -> list[str]:
    names = []
    for k in range(1, weekly_order + 1):
        names += [f"w_sin_{k}", f"w_cos_{k}"]
    for k in range(1, yearly_order + 1):
        names += [f"y_sin_{k}", f"y_cos_{k}"]
    return names


def design_columns(df: DataFrame, origin: Column | str, weekly_order: int = WEEKLY_ORDER,
                   yearly_order: int = YEARLY_ORDER, date_col: str = "ds") -> DataFrame:
    """Add ``trend`` (years since ``origin``) and Fourier seasonality columns."""
    origin = F.lit(origin).cast("date") if isinstance(origin, str) else origin
    days = F.datediff(F.col(date_col), origin).cast("double")
    cols = {"trend_t": days / 365.25}
    for k in range(1, weekly_order + 1):
        a = 2.0 * math.pi * k * days / 7.0
        cols[f"w_sin_{k}"], cols[f"w_cos_{k}"] = F.sin(a), F.cos(a)
    for k in range(1, yearly_order + 1):
        a = 2.0 * math.pi * k * days / 365.25
        cols[f"y_sin_{k}"], cols[f"y_cos_{k}"] = F.sin(a), F.cos(a)
    return df.withColumns(cols)


MODEL_SCHEMA = "term string, value double"


def _ridge_fit(x: np.ndarray, y: np.ndarray, alpha: float) -> tuple[float, np.ndarray]:
    """Ridge on standardised columns with an unpenalised intercept."""
    mu, sd = x.mean(0), x.std(0)
    sd[sd == 0] = 1.0
    z = (x - mu) / sd
    ym = y.mean()
    a = z.T @ z + alpha * np.eye(z.shape[1])
    beta_z = np.linalg.solve(a, z.T @ (y - ym))
    beta = beta_z / sd
    return float(ym - mu @ beta), beta


def fit_seasonal_regression(train: DataFrame, keys: Sequence[str], terms: Sequence[str], target: str = "y",
                            alpha: float = 1.0, interval=INTERVAL) -> DataFrame:
    """Fit per series; returns the model table ``(keys..., term, value)`` with
    terms ``intercept``, each design term, ``resid_lo`` and ``resid_hi`` (the
    training residual quantiles that give the prediction interval)."""
    keys = list(keys)
    terms = list(terms)
    key_schema = ", ".join(f"{k} {t}" for k, t in train.select(*keys).dtypes)
    schema = f"{key_schema}, {MODEL_SCHEMA}"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        key_vals = {k: pdf[k].iloc[0] for k in keys}
        data = pdf[terms + [target]].astype("float64").dropna()
        y = data[target].to_numpy()
        if len(y) >= 2 and float(np.std(y)) > 0:
            x = data[terms].to_numpy()
            intercept, beta = _ridge_fit(x, y, alpha)
            resid = y - (intercept + x @ beta)
            lo, hi = np.quantile(resid, interval[0]), np.quantile(resid, interval[1])
        else:
            intercept, beta = (float(y.mean()) if len(y) else 0.0), np.zeros(len(terms))
            lo = hi = 0.0
        rows = [("intercept", intercept), *zip(terms, beta.tolist()),
                ("resid_lo", float(min(lo, 0.0))), ("resid_hi", float(max(hi, 0.0)))]
        out = pd.DataFrame(rows, columns=["term", "value"])
        for k, v in key_vals.items():
            out.insert(0, k, v)
        return out[keys + ["term", "value"]]

    return train.select(*keys, *terms, target).groupBy(*keys).applyInPandas(fit, schema)


def score_seasonal_regression(rows: DataFrame, model: DataFrame, keys: Sequence[str],
                              terms: Sequence[str]) -> DataFrame:
    """Apply a model table to design rows: ``yhat`` and the interval bounds.

    ``keys`` name the series (use a constant key column for a single series).

    The model is pivoted to one row per series over the known term list (no
    driver round trip) and joined to the rows; the prediction is a linear
    expression evaluated in generated code. Rows missing a regressor get null.
    """
    keys = list(keys)
    all_terms = ["intercept", *terms, "resid_lo", "resid_hi"]
    wide = model.groupBy(*keys).pivot("term", all_terms).agg(F.first("value"))
    wide = wide.select(*keys, *[F.col(t).alias(f"c__{t}") for t in all_terms])
    joined = rows.join(wide, keys, "inner")
    yhat = F.col("c__intercept")
    for t in terms:
        yhat = yhat + F.col(f"c__{t}") * F.col(t).cast("double")
    out = joined.withColumn("yhat", yhat).withColumns({
        "yhat_lower": F.col("yhat") + F.col("c__resid_lo"),
        "yhat_upper": F.col("yhat") + F.col("c__resid_hi")})
    return out.drop(*[f"c__{t}" for t in all_terms])


def _history_regressors(y: np.ndarray, names: Sequence[str]) -> dict[str, float]:
    """Lags (``lag_n``), means (``mean_n``) and deviations (``std_n``) of the days
    before the next one. While there are fewer days, the mean of those there are
    stands in, and 0 for a deviation."""
    out = {}
    for name in names:
        kind, n = name.split("_")
        n = int(n)
        if len(y) < n or not len(y):
            out[name] = 0.0 if kind == "std" or not len(y) else float(np.mean(y))
        else:
            out[name] = {"lag": lambda: y[-n], "mean": lambda: np.mean(y[-n:]), "std": lambda: np.std(y[-n:], ddof=1)}[kind]()
    return out


def forecast_seasonal_regression(frame: DataFrame, keys: Sequence[str], terms: Sequence[str], target: str = "rooms",
                                 alpha: float = 1.0, interval=INTERVAL) -> DataFrame:
    """Fit each series on its ``train`` dates and forecast its ``test`` dates blind.

    ``frame`` has ``ds``, ``split`` and, for every date, those ``terms`` that the date
    alone decides. Terms named ``lag_n``, ``mean_n`` and ``std_n`` come from the target:
    from actual values while training, from earlier forecasts afterwards, so no actual
    value of a test date is read. The interval comes from the errors of the same forecast
    made for the last training dates. Returns ``(keys..., ds, yhat, yhat_lower,
    yhat_upper)``; forecasts are never negative.
    """
    keys = list(keys)
    own = [t for t in terms if t.split("_")[0] in ("lag", "mean", "std")]
    known = [t for t in terms if t not in own]
    key_schema = ", ".join(f"{k} {t}" for k, t in frame.select(*keys).dtypes)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        is_test = (pdf["split"] == "test").to_numpy()
        n, x = int((~is_test).sum()), pdf[known].to_numpy(dtype="float64")
        y = pdf[target].to_numpy(dtype="float64")[:n]
        past = np.array([[v for v in _history_regressors(y[:t], own).values()] for t in range(n)]).reshape(n, len(own))

        def predict(until: int, horizon: int) -> np.ndarray:
            if until < 2 or np.std(y[:until]) == 0:
                return np.full(horizon, y[:until].mean() if until else 0.0)
            constant, beta = _ridge_fit(np.column_stack([x[:until], past[:until]]), y[:until], alpha)
            seen = list(y[:until])
            for t in range(until, until + horizon):
                row = [*x[t], *_history_regressors(np.array(seen[-400:]), own).values()]
                seen.append(max(constant + float(np.dot(beta, row)), 0.0))
            return np.array(seen[until:])

        horizon = int(is_test.sum())
        yhat = predict(n, horizon)
        held = min(horizon, n // 3)
        errors = y[n - held:] - predict(n - held, held) if held else np.zeros(1)
        low, high = np.quantile(errors, interval[0]), np.quantile(errors, interval[1])
        out = pdf.loc[is_test, [*keys, "ds"]].copy()
        out["yhat"], out["yhat_lower"], out["yhat_upper"] = yhat, np.maximum(yhat + min(low, 0), 0), yhat + max(high, 0)
        return out

    return frame.select(*keys, "ds", "split", target, *known).groupBy(*keys).applyInPandas(
        run, f"{key_schema}, ds date, yhat double, yhat_lower double, yhat_upper double")


def finite_or_null(c: str) -> Column:
    x = F.col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


# ---------------------------------------------------------------- seasonal ARIMA

def _expanded(plain: np.ndarray, seasonal: np.ndarray, s: int) -> np.ndarray:
    """Lag weights 1, 2, ... of the product of a plain and a seasonal polynomial
    ``1 - w1 B - w2 B^2 ...``."""
    far = np.zeros(s * len(seasonal) + 1)
    far[0], far[s::s] = 1.0, -seasonal
    return -np.convolve(np.concatenate(([1.0], -plain)), far)[1:]


def _innovations(w: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """One-step errors of several ARMA models, with nothing before the first value.

    Each row of ``ar`` and ``ma`` is one model; all of them share one pass over the series.
    """
    open_errors = np.array([np.convolve(w, np.concatenate(([1.0], -weights)))[:len(w)] for weights in ar])
    lags = ma.shape[1]
    eps = np.zeros((len(ma), len(w) + lags))
    back = ma[:, ::-1].copy()
    for t in range(len(w)):
        eps[:, t + lags] = open_errors[:, t] + np.einsum("ij,ij->i", back, eps[:, t:t + lags])
    return eps[:, lags:]


def sarima_forecast_array(y: np.ndarray, horizon: int, order=(3, 1, 6), seasonal=(1, 1, 1, 7),
                          rounds: int = 25) -> tuple[np.ndarray, str]:
    """Forecast ``horizon`` steps with a seasonal ARIMA, differenced once and once seasonally.

    The weights minimise the sum of squared one-step errors (Levenberg-Marquardt steps from
    an exponential smoothing start). Forecasts set future errors to 0, integrate back and
    are never negative. Returns the forecast and a status: ``fitted``, or
    ``seasonal_naive`` where a series is constant or too short for the weights, or its
    forecast diverges, and the last season is repeated.
    """
    p, _, q = order
    sp, _, sq, s = seasonal
    y = np.asarray(y, dtype="float64")
    last = y[-s:] if len(y) >= s else y[-1:] if len(y) else np.zeros(1)
    naive = np.array([last[i % len(last)] for i in range(horizon)])
    if len(y) < 4 * (p + q + s * (sp + sq + 1)) or np.std(y) == 0:
        return naive, "seasonal_naive"
    w = np.diff(y)
    w = w[s:] - w[:-s]

    def errors(*models: np.ndarray) -> np.ndarray:
        ar = np.array([_expanded(m[:p], m[p:p + sp], s) for m in models])
        ma = np.array([_expanded(m[p + sp:p + sp + q], m[p + sp + q:], s) for m in models])
        with np.errstate(all="ignore"):
            return _innovations(w, ar, ma)

    weights = np.zeros(p + sp + q + sq)
    weights[p + sp], weights[p + sp + q:] = 0.8, 0.8 / sq
    now, damping = errors(weights)[0], 1e-2
    for _ in range(rounds):
        slope = ((errors(*(weights + np.eye(len(weights)) * 1e-5)) - now) / 1e-5).T
        normal = slope.T @ slope
        while damping < 1e6:
            moved = weights - np.linalg.solve(normal + damping * np.diag(np.diag(normal) + 1e-9), slope.T @ now)
            after = errors(moved)[0]
            if np.abs(after).max() < 1e100 and after @ after < now @ now:
                break
            damping *= 10
        else:
            break
        gain = 1 - (after @ after) / (now @ now)
        weights, now, damping = moved, after, damping / 10
        if gain < 1e-5:
            break
    ar = _expanded(weights[:p], weights[p:p + sp], s)
    ma = _expanded(weights[p + sp:p + sp + q], weights[p + sp + q:], s)
    ahead, eps, steps, level = list(w), list(now), list(np.diff(y)), list(y)
    for _ in range(horizon):
        ahead.append(float(ar @ ahead[:-len(ar) - 1:-1] - ma @ eps[:-len(ma) - 1:-1]))
        eps.append(0.0)
        steps.append(ahead[-1] + steps[-s])
        level.append(level[-1] + steps[-1])
    forecast = np.array(level[len(y):])
    if not np.all(np.isfinite(forecast)) or np.abs(forecast).max() > 10 * (np.abs(y).max() + 1):
        return naive, "seasonal_naive"
    return np.maximum(forecast, 0.0), "fitted"


def sarima_per_series(history: DataFrame, keys: Sequence[str], horizon: int = 90, target: str = "y",
                      order=(3, 1, 6), seasonal=(1, 1, 1, 7)) -> DataFrame:
    """Blind forecasts of ``horizon`` days after each series' last date:
    ``(keys..., ds, step, yhat, status)``."""
    keys = list(keys)
    key_schema = ", ".join(f"{k} {t}" for k, t in history.select(*keys).dtypes)
    schema = f"{key_schema}, ds date, step int, yhat double, status string"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        fc, status = sarima_forecast_array(pdf[target].to_numpy(dtype="float64"), horizon, order, seasonal)
        last = pd.Timestamp(pdf["ds"].iloc[-1])
        out = pd.DataFrame({"ds": [(last + pd.Timedelta(days=i + 1)).date() for i in range(horizon)],
                            "step": np.arange(1, horizon + 1, dtype="int32"), "yhat": fc, "status": status})
        for k in reversed(keys):
            out.insert(0, k, pdf[k].iloc[0])
        return out

    return history.select(*keys, "ds", target).groupBy(*keys).applyInPandas(run, schema)


# ---------------------------------------------------------------- recursive forecast

RECURSIVE_LAGS = (1, 7, 14, 28)


def _recursive_features(hist: list[float], t_weekday: int, lags=RECURSIVE_LAGS) -> list[float]:
    row = [hist[-lag] for lag in lags]
    row.append(float(np.mean(hist[-7:])))
    row += [1.0 if t_weekday == d else 0.0 for d in range(6)]
    return row


def recursive_forecast_per_series(history: DataFrame, keys: Sequence[str], horizon: int = 90,
                                  target: str = "y", alpha: float = 1.0) -> DataFrame:
    """Fit a one-step ridge model on lags, the trailing 7-day mean and weekday
    indicators, then forecast ``horizon`` days by feeding each prediction back
    as history. The loop runs inside one task per series."""
    keys = list(keys)
    key_schema = ", ".join(f"{k} {t}" for k, t in history.select(*keys).dtypes)
    schema = f"{key_schema}, ds date, step int, yhat double, status string"
    max_lag = max(RECURSIVE_LAGS)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        y = pdf[target].astype("float64").to_numpy()
        dates = pd.to_datetime(pdf["ds"])
        last = dates.iloc[-1]
        future = [last + pd.Timedelta(days=i + 1) for i in range(horizon)]
        if len(y) < max_lag + 30 or np.std(y) == 0:
            base = y[-7:] if len(y) >= 7 else np.full(7, y[-1] if len(y) else 0.0)
            fc, status = np.array([base[i % len(base)] for i in range(horizon)]), "seasonal_naive"
        else:
            xs, ys = [], []
            for t in range(max_lag, len(y)):
                xs.append(_recursive_features(list(y[:t]), dates.iloc[t].weekday()))
                ys.append(y[t])
            intercept, beta = _ridge_fit(np.array(xs), np.array(ys), alpha)
            hist = list(y)
            fc = []
            for d in future:
                nxt = intercept + float(np.dot(beta, _recursive_features(hist, d.weekday())))
                nxt = max(nxt, 0.0)
                fc.append(nxt)
                hist.append(nxt)
            fc, status = np.array(fc), "fitted"
        out = pd.DataFrame({"ds": [d.date() for d in future], "step": np.arange(1, horizon + 1, dtype="int32"),
                            "yhat": fc, "status": status})
        for k in reversed(keys):
            out.insert(0, k, pdf[k].iloc[0])
        return out

    return history.select(*keys, "ds", target).groupBy(*keys).applyInPandas(run, schema)


# ---------------------------------------------------------------- window regression

def flatten_windows(samples: DataFrame, out: str = "features") -> DataFrame:
    """``array<array<double>>`` windows -> one vector per sample (nulls as 0)."""
    flat = F.transform(F.flatten("features"), lambda v: F.coalesce(v, F.lit(0.0)))
    return samples.withColumn(out, array_to_vector(flat))


def fit_window_regression(train: DataFrame, reg_param: float = 10.0, elastic_net: float = 0.0):
    """One MLlib linear model over all training windows (features standardised
    inside the estimator, predictions in original units)."""
    lr = LinearRegression(featuresCol="features", labelCol="target", regParam=reg_param,
                          elasticNetParam=elastic_net, standardization=True, maxIter=200)
    return lr.fit(train)


def fit_window_trees(train: DataFrame, seed: int = 42):
    """Boosted regression trees over all training windows; they follow non-linear patterns."""
    cores = train.sparkSession.sparkContext.defaultParallelism
    trees = GBTRegressor(featuresCol="features", labelCol="target", maxIter=40, maxDepth=4, stepSize=0.2, maxBins=64,
                         minInstancesPerNode=5, maxMemoryInMB=1024, seed=seed)
    return trees.fit(train.select("features", "target").repartition(cores))
