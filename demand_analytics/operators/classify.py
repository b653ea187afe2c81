"""Adoption classifiers on the pair feature table.

Preparation is fitted on training rows only and kept as small tables that can
be stored: a vocabulary of categorical levels (indicator columns, unknown
levels give all zeros) and min-max bounds of the numeric columns. Models are
trained on the cluster with balanced instance weights: trees and forests by the
``forest`` module, dense networks by ``network``, all others by MLlib.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_analytics.operators import evaluate, forest, network
from demand_analytics.session import scratch_path

CATEGORICAL = ("container", "product_type", "product_category", "sub_channel")
NUMERIC = ("ml_size", "first_month_num", "n_products", "schools", "population", "any_park", "any_supermarket",
           "any_hospital", "any_worship")
PROFILE = "profile"
PROFILE_COLUMNS = tuple(f"profile_{i:02d}" for i in range(1, 13))


def _level_key(c: str):
    return F.lower(F.trim(F.col(c)))


@dataclass
class FeatureSpec:
    """The fitted preparation: categorical levels and numeric bounds (train only)."""

    levels: dict[str, list[str]] = field(default_factory=dict)
    bounds: dict[str, tuple[float, float]] = field(default_factory=dict)
    numeric: tuple[str, ...] = ()

    @property
    def feature_names(self) -> list[str]:
        names = [f"{c}={lv}" for c, lvs in self.levels.items() for lv in lvs]
        return names + list(self.numeric)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The preparation as a table for storage; ``position`` keeps the order of the features."""
        rows = [("level", c, lv, None, None) for c, lvs in self.levels.items() for lv in lvs]
        rows += [("bounds", c, None, float(lo), float(hi)) for c, (lo, hi) in self.bounds.items()]
        return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                     "position int, kind string, column string, level string, lo double, hi double")

    @classmethod
    def from_frame(cls, df: DataFrame) -> "FeatureSpec":
        spec = cls()
        numeric = []
        for r in df.orderBy("position").collect():
            if r.kind == "level":
                spec.levels.setdefault(r.column, []).append(r.level)
            else:
                spec.bounds[r.column] = (r.lo, r.hi)
                numeric.append(r.column)
        spec.numeric = tuple(numeric)
        return spec


def expand_profile(df: DataFrame, profile: str = PROFILE) -> DataFrame:
    """Split the 12-value profile array into columns (missing profile gives 0)."""
    return df.withColumns({name: F.coalesce(F.element_at(F.col(profile), i + 1), F.lit(0.0))
                           for i, name in enumerate(PROFILE_COLUMNS)})


def fit_features(train: DataFrame, categorical: Sequence[str] = CATEGORICAL,
                 numeric: Sequence[str] = NUMERIC + PROFILE_COLUMNS) -> FeatureSpec:
    """Learn categorical levels (trimmed, lower-cased) and numeric min/max from
    training rows. Both are tiny summaries: one aggregate row and a distinct
    level list per categorical column of a bounded dimension."""
    levels = {}
    for c in categorical:
        rows = train.select(_level_key(c).alias("v")).filter(F.col("v").isNotNull()).distinct().orderBy("v").collect()
        levels[c] = [r.v for r in rows]
    agg = train.agg(*[F.min(F.col(c).cast("double")).alias(f"lo__{c}") for c in numeric],
                    *[F.max(F.col(c).cast("double")).alias(f"hi__{c}") for c in numeric]).first()
    bounds = {c: (agg[f"lo__{c}"] or 0.0, agg[f"hi__{c}"] or 0.0) for c in numeric}
    return FeatureSpec(levels, bounds, tuple(numeric))


def transform_features(df: DataFrame, spec: FeatureSpec, out: str = "features") -> DataFrame:
    """Indicator and scaled numeric columns assembled into a vector column.

    Unknown or null categories give all-zero indicators; numeric values are
    scaled with the training bounds (a zero range divides by 1) and nulls are 0.
    """
    cols = []
    for c, lvs in spec.levels.items():
        key = _level_key(c)
        cols += [F.coalesce((key == F.lit(lv)).cast("double"), F.lit(0.0)) for lv in lvs]
    for c in spec.numeric:
        lo, hi = spec.bounds[c]
        span = (hi - lo) or 1.0
        cols.append(F.coalesce((F.col(c).cast("double") - F.lit(lo)) / F.lit(span), F.lit(0.0)))
    return df.withColumn(out, array_to_vector(F.array(*cols)))


def with_balanced_weight(df: DataFrame, label: str = "success", out: str = "weight",
                         positive_weight: float | None = None) -> DataFrame:
    """Instance weights: balanced (total / (2 * class count)) or a fixed positive weight."""
    if positive_weight is not None:
        return df.withColumn(out, F.when(F.col(label) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0)))
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    weight = F.lit(None).cast("double")
    for value, n in counts.items():
        weight = F.when(F.col(label).eqNullSafe(F.lit(value)), sum(counts.values()) / (len(counts) * n)).otherwise(weight)
    return df.withColumn(out, weight)


def with_probability(model: Model | forest.Forest | network.Network, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's ``probability`` of success as a plain column."""
    if isinstance(model, (forest.Forest, network.Network)):
        return model.score(rows)
    return model.transform(rows).withColumn("probability", vector_to_array(F.col("probability")).getItem(1))


def save_model(model: Model | forest.Forest | network.Network, path: str) -> None:
    """Store a fitted model, over an earlier one if there is any."""
    if isinstance(model, (forest.Forest, network.Network)):
        model.save(path)
    else:
        model.write().overwrite().save(path)


#: The deepest trees and forests.
MAX_DEPTH = 30

MODEL_CONFIGS: dict[str, dict[str, dict]] = {
    "logistic": {f"C={c}": {"C": c} for c in (0.01, 0.1, 1.0, 5.0, 10.0)},
    "tree": {"gini": {"impurity": "gini"},
             "entropy_min5": {"impurity": "entropy", "minInstancesPerNode": 5},
             "gini_min3": {"impurity": "gini", "minInstancesPerNode": 3}},
    "forest": {"trees50_sqrt": {"numTrees": 50, "featureSubsetStrategy": "sqrt"},
               "trees100_log2": {"numTrees": 100, "featureSubsetStrategy": "log2"},
               "trees200_sqrt": {"numTrees": 200, "featureSubsetStrategy": "sqrt"},
               "trees150_sqrt_min2": {"numTrees": 150, "featureSubsetStrategy": "sqrt", "minInstancesPerNode": 2},
               "trees300_log2_min2": {"numTrees": 300, "featureSubsetStrategy": "log2", "minInstancesPerNode": 2}},
    "boosted": {"pos_weight=3": {"positive_weight": 3, "maxIter": 500, "stepSize": 0.1, "maxDepth": 6},
                "pos_weight=4": {"positive_weight": 4, "maxIter": 1000, "stepSize": 0.05, "maxDepth": 8},
                "pos_weight=2": {"positive_weight": 2, "maxIter": 800, "stepSize": 0.2, "maxDepth": 4,
                                 "featureSubsetStrategy": "0.8"},
                "pos_weight=5": {"positive_weight": 5, "maxIter": 600, "stepSize": 0.15, "maxDepth": 10},
                "pos_weight=3.5": {"positive_weight": 3.5, "maxIter": 1200, "stepSize": 0.07, "maxDepth": 6,
                                   "featureSubsetStrategy": "0.9"}},
    "naive_bayes": {"gaussian": {}},
}


def make_classifier(kind: str, params: Mapping, n_weighted_rows: float | None = None, seed: int = 42):
    """An MLlib estimator for one configuration (all read ``features``,
    ``success`` and ``weight``)."""
    common = {"featuresCol": "features", "labelCol": "success"}
    if kind == "logistic":
        # scikit-learn's C multiplies the summed loss; MLlib averages the weighted
        # loss, so the equivalent L2 strength is 1 / (C * sum of weights).
        reg = 1.0 / (params["C"] * (n_weighted_rows or 1.0))
        return LogisticRegression(regParam=reg, elasticNetParam=0.0, standardization=False,
                                  weightCol="weight", maxIter=200, **common)
    if kind == "boosted":
        return GBTClassifier(maxIter=params.get("maxIter", 500), maxDepth=params.get("maxDepth", 6),
                             stepSize=params.get("stepSize", 0.1), maxMemoryInMB=1024,
                             featureSubsetStrategy=params.get("featureSubsetStrategy", "all"),
                             weightCol="weight", seed=seed, **common)
    if kind == "naive_bayes":
        return NaiveBayes(modelType="gaussian", weightCol="weight", **common)
    raise ValueError(f"unknown classifier kind {kind!r}")


def fit_trees(train: DataFrame | forest.TrainingRows, kind: str, params: Mapping, seed: int = 42) -> forest.Forest:
    """A balanced decision tree on all rows and features, or a balanced random forest."""
    share = {"sqrt": math.sqrt, "log2": math.log2}[params.get("featureSubsetStrategy", "sqrt")]

    def settings(n_features: int) -> forest.Settings:
        return forest.Settings(per_node=n_features if kind == "tree" else max(1, math.ceil(share(n_features))),
                               impurity=params.get("impurity", "gini"), min_rows=params.get("minInstancesPerNode", 1),
                               max_depth=params.get("maxDepth", MAX_DEPTH), bootstrap=kind == "forest", seed=seed)

    return forest.fit(train, params.get("numTrees", 1), settings)


def weighted_training_rows(train: DataFrame, kind: str, params: Mapping) -> DataFrame:
    if kind == "boosted":
        return with_balanced_weight(train, positive_weight=params.get("positive_weight", 3))
    return with_balanced_weight(train)


def shared_rows(train: DataFrame, kind: str) -> DataFrame | forest.TrainingRows:
    """``train`` in the form from which ``fit_classifier`` fits many models of one kind."""
    return forest.training_rows(train) if kind in ("tree", "forest") else train


def fit_classifier(train: DataFrame | forest.TrainingRows, kind: str, params: Mapping, seed: int = 42,
                   validation: DataFrame | None = None) -> Model | forest.Forest | network.Network:
    """Fit one configuration. Boosting stops when its error on ``validation``
    (rows like those of ``train``) no longer falls, if that table is given."""
    if kind == "mlp":
        return network.fit(train, params["hidden"], seed)
    if kind in ("tree", "forest"):
        return fit_trees(train, kind, params, seed)
    weighted = weighted_training_rows(train, kind, params)
    total = None
    if kind == "logistic":
        total = weighted.agg(F.sum("weight")).first()[0]
    estimator = make_classifier(kind, params, total, seed)
    if kind == "boosted" and validation is not None and not validation.isEmpty():
        held = weighted_training_rows(validation, kind, params)
        columns = ["features", "success", "weight"]
        weighted = weighted.select(*columns, F.lit(False).alias("held")).unionByName(
            held.select(*columns, F.lit(True).alias("held")))
        estimator = estimator.setValidationIndicatorCol("held")
    return estimator.fit(weighted)


def test_scores(model: Model | forest.Forest | network.Network, test: DataFrame) -> DataFrame:
    """``label`` and ``score`` of each test row."""
    return with_probability(model, test.select("features", "success")).select(
        F.col("success").alias("label"), F.col("probability").alias("score"))


def test_metrics(scored: DataFrame, threshold: float = 0.5, keys: Sequence[str] = ()) -> DataFrame:
    """Accuracy, precision, recall and F1 at ``threshold`` plus exact ROC AUC, for each key."""
    sweep = evaluate.threshold_sweep(scored, thresholds=[threshold], keys=keys).drop("threshold")
    auc = evaluate.auc_by_key(scored, keys).withColumnRenamed("auc", "roc_auc")
    return sweep.join(auc, list(keys), "left") if keys else sweep.join(auc, how="left")


#: Configurations fitted at the same time; their small jobs then fill the cluster between them.
FITS_AT_ONCE = 5


def fit_and_score(train: DataFrame, test: DataFrame, kind: str, configs: Mapping[str, Mapping],
                  seeds: Mapping[str, int] | None = None, validation: DataFrame | None = None) -> DataFrame:
    """``config``, ``label`` and ``score`` of each test row under every configuration of one model kind.

    Every model scores the test rows once, into a table that all metrics are taken from.
    """
    spark, path, rows = train.sparkSession, scratch_path(train.sparkSession, "test-scores"), shared_rows(train, kind)

    def run(at: int, name: str, params: Mapping) -> DataFrame:
        model = fit_classifier(rows, kind, params, (seeds or {}).get(name, 42), validation)
        test_scores(model, test).select(F.lit(name).alias("config"), "*").write.parquet(f"{path}/{at}")
        return spark.read.parquet(f"{path}/{at}")

    jobs = [(at, *config) for at, config in enumerate(configs.items())]
    with ThreadPool(min(FITS_AT_ONCE, len(jobs))) as pool:
        return reduce(DataFrame.unionByName, pool.starmap(inheritable_thread_target(spark)(run), jobs))


def compare_configs(train: DataFrame, test: DataFrame, kind: str,
                    configs: Mapping[str, Mapping] | None = None, validation: DataFrame | None = None) -> DataFrame:
    """One row of test metrics per configuration of one model kind."""
    return test_metrics(fit_and_score(train, test, kind, configs or MODEL_CONFIGS[kind], validation=validation), keys=["config"])


def kmeans_segments(points: DataFrame, k: int = 5, features: str = "features", weight: str | None = None,
                    seed: int = 42):
    """MLlib k-means (k-means|| initialisation), optionally with row weights."""
    km = KMeans(k=k, seed=seed, featuresCol=features, predictionCol="segment", maxIter=50)
    if weight:
        km = km.setWeightCol(weight)
    return km.fit(points)
