"""Trees and forests on made-up rows: same trees however they are grown, and sound chances."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from demand_analytics.operators import classify


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(7)
    x = np.column_stack([rng.normal(size=(900, 3)), rng.integers(0, 2, (900, 2))])
    y = ((x[:, 0] > 0.3) ^ (x[:, 3] == 1)).astype(int)
    df = spark.createDataFrame([(i, a.tolist(), b) for i, (a, b) in enumerate(zip(x, y.tolist()))], "id int, x array<double>, success int")
    return df.select("id", "success", array_to_vector("x").alias("features")).repartition(3).cache()


def scores(model, rows):
    return {r.id: (r.success, r.probability) for r in classify.with_probability(model, rows).collect()}


def test_one_class_and_single_rows(rows):
    none = rows.where("success = 0")
    assert {p for _, p in scores(classify.fit_classifier(none, "forest", {"numTrees": 3}), none).values()} == {0.0}
    assert len(scores(classify.fit_classifier(rows.limit(1), "forest", {"numTrees": 3}), rows)) == 900


def test_forests_compared_on_the_same_rows_bin_them_once(spark, rows):
    def stored() -> int:
        return len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("training-rows-*")))

    before = stored()
    scored = classify.fit_and_score(rows, rows, "forest", {"a": {"numTrees": 3}, "b": {"numTrees": 3}, "c": {"numTrees": 3}},
                                    seeds={"a": 1, "b": 2, "c": 1})
    found = {name: sorted(r.score for r in scored.where(scored.config == name).collect()) for name in "abc"}
    assert stored() == before + 1
    assert len(found["a"]) == 900 and found["a"] == found["c"] != found["b"]
