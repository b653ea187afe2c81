"""Adoption model jobs: classifier training and comparison, scoring, outlet
ranking for a proposed product, launch back-tests, neighbour voting and outlet
segmentation.

Each job builds the pair feature table once and writes it to the checkpoint folder,
which cuts the lineage before iterative fits.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demand_analytics.operators import classify, elimination, evaluate, neighbours, sales, splits
from demand_analytics.plans.adoption import _counted_rows, labelled_pairs, pair_features
from demand_analytics.session import scratch_path
from demand_analytics.sources.files import parquet_roundtrip, write_parquet
from demand_analytics.sources.tables import read_table

FOREST = {"numTrees": 150, "featureSubsetStrategy": "sqrt"}
BOOSTED = classify.MODEL_CONFIGS["boosted"]["pos_weight=3"]


def prepared_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pair features with the cohort split, written once.

    A table too small for all cores is dealt out to them, as iterative fits read it often.
    """
    path = scratch_path(spark, "pair-features")
    write_parquet(splits.cohort_split(classify.expand_profile(pair_features(spark, root))), path)
    pairs, cores = spark.read.parquet(path), spark.sparkContext.defaultParallelism
    return pairs if pairs.rdd.getNumPartitions() >= cores else pairs.repartition(cores)


def _split(df: DataFrame, name: str) -> DataFrame:
    return df.filter(F.col("split") == name)


def fitted_inputs(spark: SparkSession, root: str, pairs: DataFrame | None = None):
    """(spec, train, validation, test) with feature vectors, preparation fitted on train only."""
    pairs = pairs or prepared_pairs(spark, root)
    spec = classify.fit_features(_split(pairs, "train"))
    return spec, *[classify.transform_features(_split(pairs, name), spec) for name in ("train", "validation", "test")]


def adoption_classifier_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Train the balanced forest and the boosted model on the train cohort and
    report test metrics per threshold.

    Under ``output`` it stores the fitted preparation (``scaler``), the models
    (``models/forest``, ``models/boosted``) and per-row test scores (``scores``).
    """
    output = output or scratch_path(spark, "adoption-classifier")
    spec, train, validation, test = fitted_inputs(spark, root)
    write_parquet(spec.to_frame(spark), f"{output}/scaler")
    models = {"forest": ("forest", FOREST), "boosted": ("boosted", BOOSTED)}
    scores = None
    for name, (kind, params) in models.items():
        model = classify.fit_classifier(train, kind, params, validation=validation)
        classify.save_model(model, f"{output}/models/{name}")
        scored = classify.with_probability(model, test).select(
            F.lit(name).alias("model"), "outlet_id", "material_id", F.col("success").alias("label"),
            F.col("probability").alias("score"))
        scores = scored if scores is None else scores.unionByName(scored)
    write_parquet(scores, f"{output}/scores")
    stored = spark.read.parquet(f"{output}/scores")
    return evaluate.threshold_sweep(stored, keys=["model"]).select(
        "model", "threshold", "accuracy", "precision", "recall", "f1")


def adoption_category_report_job(spark: SparkSession, root: str, threshold: float = 0.2) -> DataFrame:
    """How well the forest, trained once on all categories, tells success within each product category.

    A test pair counts as predicted from ``threshold`` on. Scope ``all`` covers every test
    pair; pairs of products that are not in the product table form a category of their own.
    """
    _, train, _, test = fitted_inputs(spark, root)
    model = classify.fit_classifier(train, "forest", FOREST)
    scored = classify.with_probability(model, test).select(
        "material_id", "success", (F.col("probability") >= threshold).cast("int").alias("predicted"))
    categories = read_table(spark, root, "products").select("material_id", F.trim("product_category").alias("category"))
    return evaluate.classification_report(scored.join(categories, "material_id", "left"), "success", group="category").select(
        "scope", "category", "class", "support", "predicted", "correct", "precision", "recall", "f1")


def _forest(spark: SparkSession, root: str, pairs: DataFrame | None = None):
    spec, train, _, _ = fitted_inputs(spark, root, pairs)
    return spec, classify.fit_classifier(train, "forest", FOREST)


def score_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled pair with the forest's probability of success."""
    pairs = prepared_pairs(spark, root)
    spec, model = _forest(spark, root, pairs)
    pairs = classify.transform_features(pairs, spec)
    return classify.with_probability(model, pairs).select("outlet_id", "material_id",
                                                                           "probability")


def outlet_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per outlet in the outlet table: surroundings, scaled profile and product
    count (0 and a zero profile when it has no sales)."""
    outlets = read_table(spark, root, "outlets")
    rows = _counted_rows(spark, root)
    profile = sales.monthly_profile(rows).select("outlet_id", F.col("scaled").alias("profile"))
    n_products = labelled_pairs(spark, root).groupBy("outlet_id").agg(F.count(F.lit(1)).alias("n_products"))
    base = outlets.select(
        "outlet_id", F.trim("sub_channel").alias("sub_channel"),
        sales._sum0(sales.SCHOOL_COLUMNS).alias("schools"),
        sales._sum0([f"pop_{s}_{b}" for b in sales.POPULATION_BANDS for s in ("f", "m")]).alias("population"),
        *[sales.binarize(src).alias(flag) for flag, src in sales.AMENITY_FLAGS.items()])
    out = (base.join(profile, "outlet_id", "left").join(n_products, "outlet_id", "left")
           .withColumn("n_products", F.coalesce("n_products", F.lit(0)).cast("bigint")))
    return classify.expand_profile(out)


def rank_outlets(model, spec, outlets: DataFrame, candidates: DataFrame, k: int = 100) -> DataFrame:
    """Score every outlet against every candidate product and keep each
    candidate's ``k`` most likely adopters (ties by smaller outlet id).

    Candidates are a short list of proposed products: they travel as one scalar
    array and each outlet row expands over it, so no join of the two tables is
    needed; the per-candidate top-k is limited per task before its shuffle.
    """
    cand = candidates.agg(F.collect_list(F.struct(*candidates.columns))).scalar()
    grid = outlets.select("*", F.explode(cand).alias("_c")).select(
        "*", *[F.col(f"_c.{c}").alias(c) for c in candidates.columns]).drop("_c")
    scored = classify.with_probability(model, classify.transform_features(grid, spec))
    w = Window.partitionBy("candidate").orderBy(F.col("probability").desc(), F.col("outlet_id"))
    return (scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("candidate", F.col("rank").cast("int").alias("rank"), "outlet_id", "probability"))


def new_product_ranking_job(spark: SparkSession, root: str, ml_size: float = 600.0, container: str = "Can",
                            product_type: str = "Isotonic", launch_month: str = "2022-07-01",
                            k: int = 100) -> DataFrame:
    """The ``k`` outlets most likely to adopt one proposed product."""
    spec, model = _forest(spark, root)
    candidate = spark.createDataFrame(
        [(0, float(ml_size), container, product_type, None, int(launch_month[5:7]))],
        "candidate long, ml_size double, container string, product_type string, product_category string, "
        "first_month_num int")
    ranked = rank_outlets(model, spec, outlet_profiles(spark, root), candidate, k)
    return ranked.select("rank", "outlet_id", "probability")


def launch_backtest_job(spark: SparkSession, root: str, start: str = "2022-06-01", end: str = "2022-08-31",
                        k: int = 100) -> DataFrame:
    """For products first sold in ``[start, end]``: buyers, recommended outlets
    and how many recommended outlets bought the product."""
    spec, model = _forest(spark, root)
    pairs = labelled_pairs(spark, root)
    first = pairs.groupBy("material_id").agg(F.min("first_month").alias("first_month"),
                                             F.count(F.lit(1)).alias("buyers"))
    launches = first.filter(F.col("first_month").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    products = read_table(spark, root, "products").select(
        "material_id", "ml_size", F.trim("container").alias("container"), F.trim("product_type").alias("product_type"))
    candidates = launches.join(products, "material_id", "left").select(
        F.col("material_id").alias("candidate"), "ml_size", "container", "product_type",
        F.lit(None).cast("string").alias("product_category"), F.month("first_month").alias("first_month_num"))
    ranked = rank_outlets(model, spec, outlet_profiles(spark, root), candidates, k)
    bought = pairs.select(F.col("material_id").alias("candidate"), "outlet_id", F.lit(1).alias("_bought"))
    hits = (ranked.join(bought, ["candidate", "outlet_id"], "left").groupBy("candidate")
            .agg(F.count(F.lit(1)).alias("recommended"), F.count("_bought").alias("hits"))
            .withColumnRenamed("candidate", "material_id"))
    return (launches.join(hits, "material_id", "left")
            .select("material_id", "first_month", "buyers",
                    F.coalesce("recommended", F.lit(0)).cast("bigint").alias("recommended"),
                    F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")))


def _compare(spark: SparkSession, root: str, kind: str) -> DataFrame:
    _, train, validation, test = fitted_inputs(spark, root)
    return classify.compare_configs(train, test, kind, validation=validation).select(
        "config", "accuracy", "precision", "recall", "f1", "roc_auc")


def logistic_adoption(spark: SparkSession, root: str) -> DataFrame:
    return _compare(spark, root, "logistic")


def tree_adoption(spark: SparkSession, root: str) -> DataFrame:
    return _compare(spark, root, "tree")


def forest_adoption(spark: SparkSession, root: str) -> DataFrame:
    return _compare(spark, root, "forest")


def boosted_adoption(spark: SparkSession, root: str) -> DataFrame:
    return _compare(spark, root, "boosted")


def naive_bayes_adoption(spark: SparkSession, root: str) -> DataFrame:
    return _compare(spark, root, "naive_bayes")


def _eliminated(spark: SparkSession, spec: classify.FeatureSpec, train: DataFrame, keep: int,
                C: float = 1.0) -> tuple[list[tuple[int, float]], list[int]]:
    """Feature numbers dropped, with their coefficients, and kept."""
    path = scratch_path(spark, "elimination-rows")
    write_parquet(classify.with_balanced_weight(train).select(
        classify.vector_to_array("features").alias("features"), "success", "weight"), path)
    return elimination.eliminate(spark.read.parquet(path), len(spec.feature_names), keep, C)


def feature_elimination(spark: SparkSession, root: str, keep: int = 10, C: float = 1.0) -> DataFrame:
    """Drop the weakest feature of a balanced logistic regression until ``keep`` remain.

    One row per dropped feature (with its round and coefficient) and one per kept feature
    (``selected``)."""
    spec, train, _, _ = fitted_inputs(spark, root)
    names = spec.feature_names
    dropped, kept = _eliminated(spark, spec, train, keep, C)
    rows = [(i, names[feature], False, coefficient, len(names) - i - 1) for i, (feature, coefficient) in enumerate(dropped)]
    rows += [(None, names[feature], True, None, len(kept)) for feature in kept]
    return spark.createDataFrame(rows, "round int, feature string, selected boolean, abs_coefficient double, remaining int")


def mlp_adoption(spark: SparkSession, root: str, hidden_layers=((96, 96), (32, 32, 32), (160,) * 5),
                 n_selected: int = 10) -> DataFrame:
    """Dense networks of two to five layers on the ten features kept by
    feature elimination, both classes weighing the same."""
    from pyspark.ml.feature import VectorSlicer
    spec, train, _, test = fitted_inputs(spark, root)
    _, kept = _eliminated(spark, spec, train, n_selected)
    slicer = VectorSlicer(inputCol="features", outputCol="sel", indices=kept)
    tr, te = (slicer.transform(rows).select("success", F.col("sel").alias("features")) for rows in (train, test))
    configs = {"layers=" + "-".join(str(x) for x in (len(kept), *hidden, 2)): {"hidden": hidden} for hidden in hidden_layers}
    return classify.compare_configs(tr, te, "mlp", configs).select(
        "config", "accuracy", "precision", "recall", "f1", "roc_auc")


def parameter_search(spark: SparkSession, root: str, trials: int = 8, seed: int = 42,
                     metric: str = "f1") -> DataFrame:
    """Seeded random search over forest settings scored on the validation
    cohort; the best trial is refitted on train plus validation and scored on
    test. One row per trial plus the refit, flagged ``best``."""
    pairs = prepared_pairs(spark, root)
    train_raw, valid_raw, test_raw = (_split(pairs, s) for s in ("train", "validation", "test"))
    spec = classify.fit_features(train_raw)
    train, valid = (classify.transform_features(d, spec) for d in (train_raw, valid_raw))
    rng = random.Random(seed)
    tried = {}
    for t in range(trials):
        tried[str(t)] = {"numTrees": rng.choice([50, 100, 150, 200]), "maxDepth": rng.randint(4, classify.MAX_DEPTH),
                         "featureSubsetStrategy": rng.choice(["sqrt", "log2"]),
                         "minInstancesPerNode": rng.choice([1, 2, 4, 8])}
    scored = classify.fit_and_score(train, valid, "forest", tried, seeds={t: seed + int(t) for t in tried})
    found = {r.config: float(r[metric]) for r in classify.test_metrics(scored, keys=["config"]).collect()}
    results = [(int(t), params, found[t]) for t, params in tried.items()]
    best_t, best_params, _ = max(results, key=lambda r: (r[2], -r[0]))
    full_raw = train_raw.unionByName(valid_raw)
    full_spec = classify.fit_features(full_raw)
    refit = classify.fit_classifier(classify.transform_features(full_raw, full_spec), "forest", best_params, seed)
    test_m = classify.test_metrics(classify.test_scores(refit, classify.transform_features(test_raw, full_spec))).first()
    rows = [(t, "validation", str(sorted(p.items())), v, t == best_t) for t, p, v in results]
    rows.append((best_t, "test", str(sorted(best_params.items())), float(test_m[metric]), True))
    return spark.createDataFrame(rows, "trial int, evaluated_on string, params string, score double, best boolean")


KNN_FEATURES = (*classify.PROFILE_COLUMNS, "schools", "n_products")


def _knn_inputs(spark: SparkSession, root: str):
    pairs = prepared_pairs(spark, root)
    train_raw, test_raw = _split(pairs, "train"), _split(pairs, "test")
    spec = classify.fit_features(train_raw, categorical=(), numeric=KNN_FEATURES)

    def vec(df):
        cols = []
        for c in KNN_FEATURES:
            lo, hi = spec.bounds[c]
            cols.append(F.coalesce((F.col(c).cast("double") - F.lit(lo)) / F.lit((hi - lo) or 1.0), F.lit(0.0)))
        return df.select("outlet_id", "material_id", F.col("success").alias("label"), F.array(*cols).alias("vec"))

    return vec(train_raw), vec(test_raw)


def _knn_votes(spark: SparkSession, root: str, k: int, exact: bool) -> DataFrame:
    """Votes of the nearest training pairs for each test pair; all pairs of an outlet share its features."""
    train, test = _knn_inputs(spark, root)
    first_labels = F.slice(F.transform(F.array_sort(F.collect_list(F.struct("material_id", "label"))), lambda x: x["label"]), 1, k)
    refs = train.groupBy(F.col("outlet_id").alias("item"), "vec").agg(first_labels.alias("labels"))
    queries = test.select(F.col("outlet_id").alias("query"), "vec").distinct()
    found = neighbours.votes(queries, neighbours.build_index(refs), k, exact)
    return test.select("outlet_id", "material_id").join(found.withColumnRenamed("query", "outlet_id"), "outlet_id").select(
        "outlet_id", "material_id", "votes", "predicted")


def knn_adoption_exact(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    return _knn_votes(spark, root, k, exact=True)


def knn_adoption_approx(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Neighbour voting within the closest blocks of the index only."""
    return _knn_votes(spark, root, k, exact=False).drop("votes")


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    """Outlets with their scaled profile and number of products, stored once.

    Clustering reads them hundreds of times, and each task reports to the driver. Read from
    files, they come in a few partitions by size, not in one for each shuffle partition.
    """
    rows = _counted_rows(spark, root)
    prof = sales.monthly_profile(rows).select("outlet_id", "scaled")
    counts = rows.select(*sales.PAIR).distinct().groupBy("outlet_id").agg(F.count(F.lit(1)).cast("double").alias("w"))
    stored = parquet_roundtrip(spark, prof.join(counts, "outlet_id"), scratch_path(spark, "outlet-profiles"))
    return stored.select("outlet_id", "w", classify.array_to_vector("scaled").alias("features"))


def customer_segments(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """k-means segments of outlets' scaled monthly profiles, weighted by their
    number of distinct products."""
    pts = _profiles(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    model = classify.kmeans_segments(pts, k, weight="w")
    return model.transform(pts).select("outlet_id", F.col("segment").cast("int"))


def kmeans_elbow(spark: SparkSession, root: str, k_max: int = 10) -> DataFrame:
    """Weighted clustering cost for k = 1..k_max; k = 1 is the exact weighted
    squared distance to the weighted mean, computed by one aggregate."""
    pts = _profiles(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    arr = pts.select("w", F.col("features").alias("f")).select("w", classify.vector_to_array("f").alias("x"))
    sums = arr.agg(F.sum("w").alias("sw"),
                   *[F.sum(F.col("w") * F.col("x")[i]).alias(f"s{i}") for i in range(12)],
                   *[F.sum(F.col("w") * F.col("x")[i] * F.col("x")[i]).alias(f"q{i}") for i in range(12)]).first()
    k1 = sum(sums[f"q{i}"] - sums[f"s{i}"] ** 2 / sums["sw"] for i in range(12)) if sums["sw"] else 0.0
    rows = [(1, max(float(k1), 0.0))]
    for k in range(2, k_max + 1):
        model = classify.kmeans_segments(pts, k, weight="w")
        rows.append((k, float(model.summary.trainingCost)))
    return spark.createDataFrame(rows, "k int, inertia double")
