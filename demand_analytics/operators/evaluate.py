"""Model evaluation over scored tables ``(label, score, ...)``.

Binary metrics are computed from a score histogram: rows are first reduced to
``(score, positives, negatives)`` by a partial aggregate, so threshold sweeps
and curves work on one row per distinct score rather than per scored row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

THRESHOLDS = tuple(round(i / 10, 1) for i in range(1, 10))


def score_counts(scored: DataFrame, score: str = "score", label: str = "label",
                 keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., score, pos, neg)``: label counts per distinct score."""
    return scored.groupBy(*keys, F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))


def _confusion_at(counts: DataFrame, thresholds: Iterable[float], keys: Sequence[str] = (),
                  strict: bool = False) -> DataFrame:
    """tp, fp, tn, fn per threshold, predicting 1 when score >= t (or > t)."""
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    rows = counts.withColumn("threshold", F.explode(ts))
    hit = (F.col("score") > F.col("threshold")) if strict else (F.col("score") >= F.col("threshold"))
    return rows.groupBy(*keys, "threshold").agg(
        F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(hit, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~hit, F.col("neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(~hit, F.col("pos")).otherwise(0)).alias("fn"))


def _metrics(precision_if_none: float, recall_if_none: float) -> dict[str, Column]:
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    p = F.coalesce(F.try_divide(tp, tp + fp), F.lit(precision_if_none))
    r = F.coalesce(F.try_divide(tp, tp + fn), F.lit(recall_if_none))
    return {
        "accuracy": F.coalesce(F.try_divide(tp + tn, tp + fp + tn + fn), F.lit(0.0)),
        "precision": p,
        "recall": r,
        "f1": F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0)),
    }


def threshold_sweep(scored: DataFrame, score: str = "score", label: str = "label",
                    thresholds: Iterable[float] = THRESHOLDS, keys: Sequence[str] = (),
                    strict: bool = False) -> DataFrame:
    """Accuracy, precision (1 when nothing is predicted positive), recall (0 when
    there are no positives) and F1 at each threshold."""
    conf = _confusion_at(score_counts(scored, score, label, keys), thresholds, keys, strict)
    m = _metrics(1.0, 0.0)
    return conf.select(*keys, "threshold", *[v.alias(k) for k, v in m.items()])


def model_comparison(scored: DataFrame, scorers: Sequence[str], label: str = "label",
                     thresholds: Iterable[float] = (0.3, 0.5),
                     metrics: Sequence[str] = ("accuracy", "recall", "f1")) -> DataFrame:
    """Long table ``(metric, scorer, threshold, value)`` for several score
    columns; undefined ratios are 0."""
    long = scored.select(F.col(label).alias("label"), F.explode(F.array(*[
        F.struct(F.lit(s).alias("scorer"), F.col(s).cast("double").alias("score")) for s in scorers])).alias("s")
    ).select("label", "s.scorer", "s.score")
    conf = _confusion_at(score_counts(long, "score", "label", ["scorer"]), thresholds, ["scorer"])
    m = _metrics(0.0, 0.0)
    wide = conf.select("scorer", "threshold", *[m[k].alias(k) for k in metrics])
    return wide.unpivot(["scorer", "threshold"], list(metrics), "metric", "value").select(
        "metric", "scorer", "threshold", "value")


def scoped_cells(predicted: DataFrame, label: str = "label", prediction: str = "predicted",
                 group: str = "category") -> DataFrame:
    """Counts ``c00``, ``c01``, ``c10`` and ``c11`` (actual, then predicted class) of each scope.

    Scope ``all`` covers every row and has no category; scope ``category`` has one row for each
    value of ``group``, null included. Both come from one pass with grouping sets.
    """
    rows = predicted.select(F.col(group).cast("string").alias("category"), F.col(label).cast("int").alias("_actual"),
                            F.col(prediction).cast("int").alias("_predicted"))
    cells = {f"c{a}{p}": F.count_if((F.col("_actual") == a) & (F.col("_predicted") == p)) for a in (0, 1) for p in (0, 1)}
    return rows.groupingSets([["category"], []], "category").agg(
        F.grouping_id().alias("_all"), *[n.alias(c) for c, n in cells.items()]).select(
        F.when(F.col("_all") == 0, "category").otherwise("all").alias("scope"), "category", *cells)


def confusion_matrix(predicted: DataFrame, label: str = "label", prediction: str = "predicted",
                     group: str = "category") -> DataFrame:
    """Counts ``n`` of each actual and predicted class over all rows and for each ``group``; absent cells are 0."""
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("n"))
                      for a in (0, 1) for p in (0, 1)])
    return scoped_cells(predicted, label, prediction, group).select("scope", "category", F.inline(cells))


def _report_rows(zero_division: float) -> Column:
    """Both classes, their plain mean and their mean by support, from the counts of ``scoped_cells``."""
    one = F.lit(float(zero_division))
    classes = []
    for own, other in ((0, 1), (1, 0)):
        correct = F.col(f"c{own}{own}")
        support, predicted = correct + F.col(f"c{own}{other}"), correct + F.col(f"c{other}{own}")
        classes.append({"support": support, "predicted": predicted, "correct": correct,
                        "precision": F.coalesce(F.try_divide(correct, predicted), one),
                        "recall": F.coalesce(F.try_divide(correct, support), one),
                        "f1": F.coalesce(F.try_divide(2.0 * correct, support + predicted), one)})
    zero, first = classes
    total = zero["support"] + first["support"]
    counts = {c: zero[c] + first[c] for c in ("support", "predicted", "correct")}
    ratios = ("precision", "recall", "f1")
    macro = counts | {m: (zero[m] + first[m]) / 2 for m in ratios}
    weighted = counts | {m: F.try_divide(zero[m] * zero["support"] + first[m] * first["support"], total) for m in ratios}
    named = {"0": zero, "1": first, "macro": macro, "weighted": weighted}
    return F.array(*[F.struct(F.lit(name).alias("class"), *[value.alias(c) for c, value in row.items()])
                     for name, row in named.items()])


def classification_report(predicted: DataFrame, label: str = "label", prediction: str = "predicted",
                          zero_division: float = 1.0, group: str | None = None) -> DataFrame:
    """Precision, recall, F1 and counts of each class, then their plain and support-weighted means.

    With ``group``, the rows carry ``scope`` and ``category`` as in ``confusion_matrix``.
    """
    keys = ["scope", "category"] if group else []
    cells = scoped_cells(predicted if group else predicted.withColumn("category", F.lit(None).cast("string")),
                         label, prediction, group or "category")
    return (cells if group else cells.where("scope = 'all'")).select(*keys, F.inline(_report_rows(zero_division)))


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label", buckets: int = 64) -> DataFrame:
    """ROC points for every distinct score, highest first, plus the origin (with
    score +infinity), and the exact trapezoid area on every row (null unless
    both classes occur).

    The cumulative counts are a distributed prefix sum over the distinct-score
    histogram: the scores are cut into ``buckets`` ordered ranges at
    approximate quantiles (a few numbers on the driver), each range is summed
    in its own window partition, and the running totals of the earlier ranges
    (one small row per range) are added back. No step orders all scores in one
    task, so tables with continuous scores are fine; ``binned_auc`` remains the
    cheaper approximate option.
    """
    # The histogram feeds the range cuts, the range totals and the curve; keep
    # it so the scoring upstream (often a model transform) runs once.
    counts = score_counts(scored, score, label).persist(StorageLevel.MEMORY_AND_DISK)
    origin = scored.sparkSession.range(1).select(F.lit(float("inf")).alias("score"), F.lit(0).cast("bigint").alias("pos"),
                                                  F.lit(0).cast("bigint").alias("neg"))
    pts = counts.unionByName(origin)
    finite = counts.filter(~F.isnan("score"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(finite.approxQuantile("score", probs, 0.001))) if buckets > 1 else []
    # Range number: how many cuts lie at or above the score, so higher scores
    # fall in lower ranges and equal scores share one range.
    edges = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    pts = pts.withColumn("_b", F.size(F.filter(edges, lambda c: c >= F.col("score"))))
    sums = pts.groupBy("_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_b", F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_op"),
                          F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"))
    totals = sums.agg(F.struct(F.sum("_bp").alias("p"), F.sum("_bn").alias("n")).alias("t")).scalar()
    big_p, big_n = totals.getField("p"), totals.getField("n")
    inside = Window.partitionBy("_b").orderBy(F.col("score").desc())
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    pts = (pts.join(F.broadcast(offsets), "_b")
           .withColumn("tp", F.col("_op") + F.sum("pos").over(upto))
           .withColumn("fp", F.col("_on") + F.sum("neg").over(upto)))
    rate = {"tpr": ("tp", big_p), "fpr": ("fp", big_n)}
    for name, (num, den) in rate.items():
        pts = pts.withColumn(name, F.coalesce(F.try_divide(F.col(num).cast("double"), den), F.lit(0.0)))
    prev_tpr = F.coalesce(F.lag("tpr").over(inside), F.coalesce(F.try_divide(F.col("_op").cast("double"), big_p),
                                                                F.lit(0.0)))
    prev_fpr = F.coalesce(F.lag("fpr").over(inside), F.coalesce(F.try_divide(F.col("_on").cast("double"), big_n),
                                                                F.lit(0.0)))
    pts = pts.withColumn("_a", (F.col("fpr") - prev_fpr) * (F.col("tpr") + prev_tpr) / 2.0)
    area = pts.agg(F.sum("_a")).scalar()
    auc = F.when((big_p > 0) & (big_n > 0), area)
    return pts.select("score", "fpr", "tpr", auc.alias("auc"))


def auc_by_key(scored: DataFrame, keys: Sequence[str] = (), score: str = "score", label: str = "label",
               ranges: int = 1024) -> DataFrame:
    """The exact area under the ROC curve of each key, null unless both classes occur.

    It is the share of positive-negative pairs that the score puts in order, ties counting
    half. Scores between 0 and 1 are summed in ``ranges`` of equal width first, so no task
    orders all of a key's distinct scores.
    """
    counts = score_counts(scored, score, label, keys).withColumn(
        "_range", F.floor(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("score"))) * ranges))
    lower = Window.partitionBy(*keys, "_range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(lower), F.lit(0)) + F.col("neg") / 2
    sums = counts.withColumn("_pairs", F.col("pos") * below).groupBy(*keys, "_range").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.sum("_pairs").alias("_pairs"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    pairs = F.col("_pairs") + F.col("pos") * F.coalesce(F.sum("neg").over(earlier), F.lit(0))
    return sums.withColumn("_pairs", pairs).groupBy(*keys).agg(
        F.try_divide(F.sum("_pairs"), (F.sum("pos") * F.sum("neg")).cast("double")).alias("auc"))


def binned_auc(scored: DataFrame, score: str = "score", label: str = "label", bins: int = 10000) -> DataFrame:
    """Area under the ROC curve from a fixed number of equal-width score bins.

    Scores are bucketed between their min and max with a partial aggregate, so
    the curve has at most ``bins + 1`` points whatever the table size. Moving a
    positive-negative pair into one bin changes the area by at most the mass of
    that bin, so the error shrinks with ``bins``.
    """
    s = F.col(score).cast("double")
    rng = scored.agg(F.struct(F.min(s).alias("lo"), F.max(s).alias("hi"))).scalar()
    lo, hi = rng.getField("lo"), rng.getField("hi")
    b = F.when(hi > lo, F.least(F.floor((s - lo) / (hi - lo) * bins), F.lit(bins - 1))).otherwise(0)
    binned = scored.select(b.cast("double").alias("score"), F.col(label).alias("label"))
    return roc_curve(binned, "score", "label").agg(F.first("auc").alias("auc"))


def rank_within_group(scored: DataFrame, group: str = "material_id", item: str = "outlet_id",
                      score: str = "score", k: int = 20) -> DataFrame:
    """The ``k`` highest (``top``) and lowest (``bottom``) scoring items of every
    group, ties by smaller item id.

    ``row_number() <= k`` is planned with a partial per-task limit before the
    shuffle, so even a group holding a large share of the rows sends only ``k``
    rows per task to its reducer.
    """
    out = None
    for side, order in (("top", F.col(score).desc()), ("bottom", F.col(score).asc())):
        w = Window.partitionBy(group).orderBy(order, F.col(item).asc())
        part = (scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
                .select(group, F.lit(side).alias("side"), "rank", item, score))
        out = part if out is None else out.unionByName(part)
    return out


def forecast_errors(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
                    keys: Sequence[str] = ()) -> DataFrame:
    """n, MAE, MSE, RMSE and WMAPE (sum of absolute errors over sum of absolute
    actuals, null when that is 0) per key."""
    err = F.col(actual).cast("double") - F.col(predicted).cast("double")
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
        F.sum(F.abs(err)).alias("_abs_err"), F.sum(F.abs(F.col(actual))).alias("_abs_act"))
    return agg.select(*keys, "n", "mae", "mse", F.sqrt("mse").alias("rmse"),
                      F.try_divide(F.col("_abs_err"), F.col("_abs_act").cast("double")).alias("wmape"))
