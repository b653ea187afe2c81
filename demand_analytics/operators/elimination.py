"""Recursive feature elimination for a balanced logistic regression.

The regression is fitted by reweighted least squares: one pass over the rows sums the weighted
products of all features, a matrix whose size is the number of features squared, and the
coefficients follow from it. When the weakest feature goes, its row and column leave the same
matrix, which already gives nearly the coefficients of the next fit; one more pass confirms
them. No feature is fitted anew from the start.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Largest change of a coefficient at which a fit counts as settled, and passes that one fit may take.
SETTLED, PASSES = 1e-3, 30


def _summed(batches: Iterator[pa.RecordBatch], active: np.ndarray, beta: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The weighted products of the active features and the slope of the likelihood, over one partition."""
    total = np.zeros((len(beta), len(beta) + 1))
    for batch in batches:
        if batch.num_rows:
            rows = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)[:, active]
            rows = np.column_stack([rows, np.ones(len(rows))])
            weight, label = (batch.column(c).to_numpy() for c in ("weight", "success"))
            chance = 1 / (1 + np.exp(-np.clip(rows @ beta, -500, 500)))
            total[:, :-1] += rows.T @ (rows * (weight * chance * (1 - chance))[:, None])
            total[:, -1] += rows.T @ (weight * (label - chance))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])


def eliminate(rows: DataFrame, n_features: int, keep: int, C: float = 1.0) -> tuple[list[tuple[int, float]], list[int]]:
    """Drop the feature with the smallest absolute coefficient until ``keep`` remain.

    ``rows`` is a stored table of ``features`` (an array of doubles), ``success`` and
    ``weight``; it is read once for each pass. ``C`` is the inverse strength of the squared
    penalty, which spares the intercept. Returns the dropped features in order, each with its
    last coefficient, and the kept ones. Ties drop the earlier feature.
    """
    rows = rows.select("features", F.col("success").cast("double"), F.col("weight").cast("double"))
    active, beta, dropped = np.arange(n_features), np.zeros(n_features + 1), []
    while True:
        for _ in range(PASSES):
            sums = rows.mapInArrow(lambda b, a=active, c=beta: _summed(b, a, c), "place long, value double")
            total = np.zeros(len(beta) * (len(beta) + 1))
            for row in sums.groupBy("place").agg(F.sum("value").alias("value")).collect():
                total[row.place] = row.value
            total = total.reshape(len(beta), -1)
            penalty = np.append(np.full(len(active), 1 / C), 0.0)
            curve = total[:, :-1] + np.diag(penalty)
            step = np.linalg.lstsq(curve, total[:, -1] - penalty * beta, rcond=None)[0]
            beta = beta + step
            if np.abs(step).max() < SETTLED:
                break
        if len(active) <= keep:
            return dropped, active.tolist()
        weakest = int(np.argmin(np.abs(beta[:-1])))
        dropped.append((int(active[weakest]), float(abs(beta[weakest]))))
        rest = np.arange(len(beta)) != weakest
        beta = beta[rest] + np.linalg.lstsq(curve[np.ix_(rest, rest)], curve[rest, weakest] * beta[weakest], rcond=None)[0]
        active = active[rest[:-1]]
