"""Dataset splits that are reproducible under any partitioning: by date ranges,
by seeded hashes of keys, and by held-out groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demand_analytics.functions.hashing import md5_fraction

COHORT_RANGES = {
    "train": ("2020-01-01", "2021-12-31"),
    "validation": ("2022-01-01", "2022-07-31"),
    "test": ("2022-08-01", None),
}


def cohort_label(date: Column, ranges: Mapping[str, tuple] = COHORT_RANGES, other: str = "out_of_range") -> Column:
    """The name of the inclusive date range holding ``date`` (a missing bound is open)."""
    expr = None
    for name, (lo, hi) in ranges.items():
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (date >= F.lit(lo).cast("date"))
        if hi is not None:
            cond = cond & (date <= F.lit(hi).cast("date"))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(other)


def cohort_split(pairs: DataFrame, date_col: str = "first_month",
                 ranges: Mapping[str, tuple] = COHORT_RANGES) -> DataFrame:
    return pairs.withColumn("split", cohort_label(F.col(date_col), ranges))


def random_split(pairs: DataFrame, keys: Sequence[str] = ("outlet_id", "material_id"), seed: int = 42,
                 test_fraction: float = 0.2) -> DataFrame:
    """Test when md5 of ``'k1:k2:seed'`` (first 8 hex digits over 16^8) is below the fraction."""
    text = F.concat_ws(":", *[F.col(k).cast("string") for k in keys], F.lit(str(seed)))
    return pairs.withColumn("split", F.when(md5_fraction(text) < test_fraction, "test").otherwise("train"))


def group_split(rows: DataFrame, group: str = "material_id", seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Hold out ``ceil(fraction * groups)`` whole groups, chosen by the order of
    the md5 of ``'seed:group'``; every row of a held-out group is test.

    Only the distinct group ids are ranked (a small table); the rows are then
    labelled with a broadcast-sized semi join.
    """
    groups = rows.select(group).distinct()
    order = Window.orderBy(F.md5(F.concat(F.lit(f"{seed}:"), F.col(group).cast("string"))), F.col(group))
    n = groups.agg(F.count(F.lit(1))).scalar()
    held = groups.withColumn("_r", F.row_number().over(order)).filter(
        F.col("_r") <= F.ceil(n * F.lit(test_fraction))).select(group)
    flagged = held.withColumn("_test", F.lit(True))
    return (rows.join(flagged, group, "left")
            .withColumn("split", F.when(F.col("_test"), "test").otherwise("train")).drop("_test"))


def class_balance(labels: DataFrame, label: str = "success") -> DataFrame:
    """Per label value: count, percent and the balanced weight total / (classes * count)."""
    counts = labels.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy()
    total = F.sum("n").over(whole)
    classes = F.count(F.lit(1)).over(whole)
    return counts.select("label", "n", (100.0 * F.col("n") / total).alias("pct"),
                         (total / (classes * F.col("n"))).alias("weight"))
