"""Feature elimination, keyed areas and reports per category, against plain versions on small rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from demand_analytics.operators import classify, elimination, evaluate


def test_elimination_drops_what_full_refits_drop(spark):
    rng, strength = np.random.default_rng(3), np.array([3.0, 0.0, -1.5, 0.4, 0.9, -0.1])
    x = rng.normal(size=(600, 6))
    label = (rng.random(600) < 1 / (1 + np.exp(-(x @ strength + 0.3)))).astype(int)
    rows = spark.createDataFrame([(a.tolist(), b, 1.0 + b) for a, b in zip(x, label.tolist())],
                                 "features array<double>, success int, weight double").repartition(3).cache()
    dropped, kept = elimination.eliminate(rows, 6, keep=2, C=0.5)
    active, expected = list(range(6)), []
    while len(active) > 2:
        vectors = rows.withColumn("v", array_to_vector(F.array(*[F.col("features")[i] for i in active])))
        fit = LogisticRegression(featuresCol="v", labelCol="success", weightCol="weight", standardization=False, maxIter=200,
                                 tol=1e-9, regParam=1 / (0.5 * (600 + int(label.sum())))).fit(vectors)
        sizes = np.abs(fit.coefficients.toArray())
        expected.append((active.pop(int(sizes.argmin())), sizes.min()))
    assert [f for f, _ in dropped] == [f for f, _ in expected] and sorted(kept) == sorted(active)
    assert [c for _, c in dropped] == pytest.approx([c for _, c in expected], abs=2e-3)
    rows.unpersist()


def test_area_counts_ordered_pairs(spark):
    rng = random.Random(5)
    rows = [(key, rng.choice([0, 1]), rng.choice([0.0, 0.1, 0.25, 0.2501, 0.9, 1.0])) for key in "ab" for _ in range(80)]
    rows.append(("one class", 1, 0.5))
    out = {r.key: r.auc for r in evaluate.auc_by_key(
        spark.createDataFrame(rows, "key string, label int, score double"), ["key"], ranges=4).collect()}
    for key in "ab":
        own = [(s, label) for k, label, s in rows if k == key]
        pairs = [(p > n) + (p == n) / 2 for p, a in own if a == 1 for n, b in own if b == 0]
        assert out[key] == pytest.approx(sum(pairs) / len(pairs))
    assert out["one class"] is None


#: Actual, predicted, category. Six rows of "tea", one without a category.
PREDICTED = [(1, 1, "tea"), (1, 0, "tea"), (0, 1, "tea"), (0, 1, "tea"), (0, 0, "tea"), (0, 0, "tea"), (0, 0, None)]


def test_matrix_has_each_scope_and_every_cell(spark):
    df = spark.createDataFrame(PREDICTED, "label int, predicted int, category string")
    out = {(r.scope, r.category, r.actual, r.predicted): r.n for r in evaluate.confusion_matrix(df).collect()}
    assert out == {("all", None, 0, 0): 3, ("all", None, 0, 1): 2, ("all", None, 1, 0): 1, ("all", None, 1, 1): 1,
                   ("category", "tea", 0, 0): 2, ("category", "tea", 0, 1): 2, ("category", "tea", 1, 0): 1,
                   ("category", "tea", 1, 1): 1, ("category", None, 0, 0): 1, ("category", None, 0, 1): 0,
                   ("category", None, 1, 0): 0, ("category", None, 1, 1): 0}


def test_report_per_category(spark):
    df = spark.createDataFrame(PREDICTED, "label int, predicted int, category string")
    out = {(r.scope, r.category, r["class"]): r for r in evaluate.classification_report(df, group="category").collect()}
    assert len(out) == 12
    tea = out["category", "tea", "1"]
    assert (tea.support, tea.predicted, tea.correct) == (2, 3, 1)
    assert (tea.precision, tea.recall, tea.f1) == pytest.approx((1 / 3, 1 / 2, 2 / 5))
    weighted = out["category", "tea", "weighted"]
    assert (weighted.support, weighted.predicted, weighted.correct) == (6, 6, 3)
    assert weighted.recall == pytest.approx((4 * 2 / 4 + 2 * 1 / 2) / 6)
    assert (out["category", None, "1"].precision, out["category", None, "1"].recall) == (1.0, 1.0)
    assert out["all", None, "0"].support == 5


def test_configurations_are_scored_side_by_side(spark):
    rows = [((float(i % 7), float(i % 3)), int(i % 7 > 3)) for i in range(84)]
    df = spark.createDataFrame(rows, "f struct<a:double,b:double>, success int").select(
        "success", array_to_vector(F.array("f.a", "f.b")).alias("features"))
    out = {r.config: r for r in classify.compare_configs(df, df, "forest", {"few": {"numTrees": 3}, "more": {"numTrees": 9}}).collect()}
    assert set(out) == {"few", "more"}
    for r in out.values():
        assert r.roc_auc == 1.0 and r.f1 == pytest.approx(2 * r.precision * r.recall / (r.precision + r.recall))
