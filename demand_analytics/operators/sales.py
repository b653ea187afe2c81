"""Monthly sales of products to outlets: month parsing, purchase histories,
adoption labels, outlet profiles, category shares and outlet demographics.

The fact table is ``monthly_volumes(outlet_id, material_id, calmonth,
volume_boxes)``. Aggregations are keyed by outlet and product, so the shuffles
spread over many keys; per-pair month lists are bounded by the number of
calendar months in the data. Grids over a small fixed domain (calendar months,
product categories, product attribute levels) are produced by exploding a
bounded array inside each row instead of cross-joining tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demand_analytics.functions.dates import parse_month_int
from demand_analytics.sources.tables import AMENITY_COLUMNS, POPULATION_BANDS, SCHOOL_COLUMNS

PAIR = ("outlet_id", "material_id")
MONTH_NAMES_FORMAT = "MMMM"


def with_month(df: DataFrame, calmonth: str = "calmonth") -> DataFrame:
    """Add ``month_start`` (first day of the ``yyyyMM`` month, null when invalid)."""
    return df.withColumn("month_start", parse_month_int(calmonth))


def valid_months(df: DataFrame, require_volume: bool = False, drop_year: int | None = None) -> DataFrame:
    """Rows with a valid ``yyyyMM`` month (as ``month_start``), optionally with a
    non-null volume and without one year."""
    out = with_month(df).filter(F.col("month_start").isNotNull())
    if require_volume:
        out = out.filter(F.col("volume_boxes").isNotNull())
    if drop_year is not None:
        out = out.filter(F.year("month_start") != drop_year)
    return out


def parse_sales_month(df: DataFrame, drop_year: int | None = 2019) -> DataFrame:
    """Typed sales months: ``month_start``, ``month_num`` and, on every row, the
    number of input rows whose month was invalid."""
    parsed = with_month(df)
    invalid = parsed.agg(F.count_if(F.col("month_start").isNull())).scalar()
    out = parsed.filter(F.col("month_start").isNotNull())
    if drop_year is not None:
        out = out.filter(F.year("month_start") != drop_year)
    return out.select("outlet_id", "material_id", "month_start", F.month("month_start").alias("month_num"),
                      "volume_boxes", invalid.alias("invalid"))


def monthly_pair_volumes(df: DataFrame, drop_year: int | None = 2019) -> DataFrame:
    """One row per outlet, product and month: rows with a valid month outside
    ``drop_year`` and a volume, exact copies counted once, volumes summed."""
    rows = valid_months(df, require_volume=True, drop_year=drop_year)
    # Within one (outlet, product, month) identical rows differ in nothing but
    # the volume, so counting identical rows once is a sum of distinct volumes.
    # Hashing the rows on the pair once satisfies this aggregate and the
    # per-pair aggregates that follow, so the whole label build shuffles once.
    return (rows.select(*PAIR, "month_start", "volume_boxes").repartition(*PAIR)
            .groupBy(*PAIR, "month_start").agg(F.sum_distinct("volume_boxes").alias("volume")))


def consecutive_months(months: Column, start: int, length: int) -> Column:
    """True when ``length`` entries from 0-based ``start`` are each one calendar
    month after the previous."""
    return F.forall(
        F.sequence(F.lit(start + 1), F.lit(start + length - 1)),
        lambda i: F.add_months(F.element_at(months, i), 1) == F.element_at(months, i + 1))


def adoption_labels(pair_months: DataFrame, streak: int = 5) -> DataFrame:
    """Per outlet and product: total volume, ascending distinct months, first
    month and ``success`` = 1 when its ``streak`` earliest months are
    consecutive calendar months."""
    agg = pair_months.groupBy(*PAIR).agg(
        F.sum("volume").alias("total_volume"),
        F.array_sort(F.collect_list("month_start")).alias("months"))
    success = (F.size("months") >= streak) & consecutive_months(F.col("months"), 0, streak)
    return agg.select(*PAIR, "total_volume", "months", F.element_at("months", 1).alias("first_month"),
                      F.coalesce(success, F.lit(False)).cast("int").alias("success"))


def purchase_history(rows: DataFrame) -> DataFrame:
    """Per pair: total volume and every purchase month ascending, repeats kept."""
    return rows.groupBy(*PAIR).agg(
        F.sum("volume_boxes").alias("total_volume"),
        F.array_sort(F.collect_list("month_start")).alias("months"))


def opening_streak_label(rows: DataFrame, streak: int = 5) -> DataFrame:
    """1 when the pair's ``streak`` earliest rows fall in consecutive months (a
    repeated month breaks the streak)."""
    months = rows.groupBy(*PAIR).agg(F.array_sort(F.collect_list("month_start")).alias("m"))
    label = (F.size("m") >= streak) & consecutive_months(F.col("m"), 0, streak)
    return months.select(*PAIR, F.coalesce(label, F.lit(False)).cast("int").alias("label"))


def later_streak_label(rows: DataFrame, skip: int = 2, run: int = 3) -> DataFrame:
    """1 when, after the ``skip`` earliest rows, any ``run`` adjacent entries are
    consecutive months."""
    months = rows.groupBy(*PAIR).agg(F.array_sort(F.collect_list("month_start")).alias("m"))
    rest = F.slice(F.col("m"), skip + 1, F.size("m"))
    starts = F.sequence(F.lit(1), F.size(rest) - (run - 1))
    found = F.when(F.size(rest) >= run, F.exists(starts, lambda i: F.forall(
        F.sequence(F.lit(0), F.lit(run - 2)),
        lambda j: F.add_months(F.element_at(rest, i + j), 1) == F.element_at(rest, i + j + 1))))
    return months.select(*PAIR, F.coalesce(found, F.lit(False)).cast("int").alias("label"))


def minmax_array(values: Column) -> Column:
    """Scale an array to (v - min) / (max - min); all 0 when max equals min."""
    lo, hi = F.array_min(values), F.array_max(values)
    return F.when(hi > lo, F.transform(values, lambda v: (v - lo) / (hi - lo))).otherwise(
        F.transform(values, lambda v: F.lit(0.0)))


def monthly_profile(rows: DataFrame, key: str = "outlet_id") -> DataFrame:
    """Per outlet: volume per calendar month pooled over years (``m01..m12``,
    0 if none) and the per-outlet min-max scaled array ``scaled``."""
    month = F.month("month_start")
    sums = [F.coalesce(F.sum(F.when(month == i, F.col("volume_boxes"))), F.lit(0.0)).alias(f"m{i:02d}")
            for i in range(1, 13)]
    prof = rows.groupBy(key).agg(*sums)
    return prof.withColumn("scaled", minmax_array(F.array(*[F.col(f"m{i:02d}") for i in range(1, 13)])))


def outlet_product_counts(rows: DataFrame) -> DataFrame:
    """Distinct products per outlet, repeated on each of its pairs."""
    pairs = rows.select(*PAIR).distinct()
    return pairs.withColumn("n_products", F.count(F.lit(1)).over(Window.partitionBy("outlet_id")))


def product_categories(products: DataFrame) -> DataFrame:
    return products.select("material_id", F.trim("product_category").alias("category"))


def category_mix(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Per outlet: share of its distinct products in each category (null for
    products missing from the product table)."""
    pairs = rows.select(*PAIR).distinct().join(product_categories(products), "material_id", "left")
    counts = pairs.groupBy("outlet_id", "category").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("outlet_id", "category",
                         (F.col("n") / F.sum("n").over(Window.partitionBy("outlet_id"))).alias("share"))


def category_volume_share(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Per outlet and every category in the output: the category's share of the
    outlet's volume, 0 when absent or when the total is 0.

    Categories come from the fixed product table, so their list is small. It is
    computed once as a scalar array and each outlet row expands over it.
    """
    vols = (rows.join(product_categories(products), "material_id", "left")
            .groupBy("outlet_id", "category").agg(F.sum("volume_boxes").alias("v")))
    cats = vols.select("category").distinct().agg(
        F.array_sort(F.collect_list(F.struct("category"))).alias("c")).scalar()
    per_outlet = vols.groupBy("outlet_id").agg(
        F.collect_list(F.struct("category", "v")).alias("entries"), F.sum("v").alias("total"))

    expanded = per_outlet.select("outlet_id", "entries", "total", F.explode(cats).alias("c"))
    v = F.aggregate(F.filter(F.col("entries"), lambda e: e["category"].eqNullSafe(F.col("c.category"))),
                    F.lit(0.0), lambda acc, e: acc + e["v"])
    return expanded.select("outlet_id", F.col("c.category").alias("category"),
                           F.coalesce(F.try_divide(v, F.col("total")), F.lit(0.0)).alias("share"))


def retention(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """How many of the outlet-product pairs that start in a month still buy in each later one.

    ``pairs`` has ``first_month`` and the distinct ``months`` of each pair. Every product
    category and first month gets a row for each ``age`` in months up to the latest month
    of any pair. Unknown products form a category of their own, null.
    """
    start = pairs.join(products.select("material_id", F.trim("product_category").alias("product_category")),
                       "material_id", "left").select("product_category", "first_month", "months")

    def months_after(month):
        return F.months_between(month, F.col("first_month")).cast("int")

    latest = pairs.agg(F.max(F.array_max("months"))).scalar()
    key = ["product_category", "first_month"]
    cohorts = start.groupBy(*key).agg(F.count(F.lit(1)).alias("pairs")).withColumn(
        "age", F.explode(F.sequence(F.lit(0), months_after(latest))))
    active = start.select(*key, F.explode("months").alias("month")).groupBy(*key, months_after(F.col("month")).alias("age")).agg(
        F.count(F.lit(1)).alias("active"))
    same = [cohorts[c].eqNullSafe(active[c]) for c in (*key, "age")]
    return cohorts.join(active, same, "left").select(
        cohorts.product_category, cohorts.first_month, cohorts.age, "pairs", F.coalesce("active", F.lit(0)).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("pairs")).alias("share"))


def product_affinity(pairs: DataFrame) -> DataFrame:
    """For every two products that some outlet buys both of: how many outlets buy each and
    both, and the lift over chance.

    An outlet holds at most one entry per catalogue product, so its product list is short;
    counts of product pairs are summed in each task before they are shuffled.
    """
    bought = pairs.select(*PAIR).distinct()
    outlets = bought.agg(F.count_distinct("outlet_id")).scalar()
    buyers = bought.groupBy("material_id").agg(F.count(F.lit(1)).alias("outlets"))
    lists = bought.groupBy("outlet_id").agg(F.array_sort(F.collect_list("material_id")).alias("m"))
    both = lists.select("m", F.posexplode("m").alias("i", "material_a")).select(
        "material_a", F.explode(F.slice("m", F.col("i") + 2, F.size("m"))).alias("material_b")).groupBy(
        "material_a", "material_b").agg(F.count(F.lit(1)).alias("outlets_both"))
    for side in ("a", "b"):
        both = both.join(buyers.withColumnsRenamed({"material_id": f"material_{side}", "outlets": f"outlets_{side}"}),
                         f"material_{side}")
    lift = F.col("outlets_both") * outlets / (F.col("outlets_a") * F.col("outlets_b"))
    return both.select("material_a", "material_b", "outlets_a", "outlets_b", "outlets_both", lift.alias("lift"))


def outlet_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("outlet_id").agg(F.sum("volume_boxes").alias("total"))


def top_outlets(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` outlets with the largest totals (ties by smaller id) and their
    shares of the top-``k`` total (null when that is 0). ``orderBy().limit()`` plans as a per-task
    top-k followed by a merge, with no global sort."""
    top = outlet_totals(rows).orderBy(F.col("total").desc(), F.col("outlet_id")).limit(k)
    w = Window.orderBy(F.col("total").desc(), F.col("outlet_id"))
    return top.select(F.row_number().over(w).alias("rank"), "outlet_id", "total",
                      F.try_divide("total", F.sum("total").over(Window.partitionBy())).alias("share"))


def sales_share_with_other(rows: DataFrame, chosen: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Totals of the chosen outlets; those under ``threshold`` of the subset
    total merge into one ``Other`` label. With a subset total of 0 nothing merges
    and shares are null."""
    totals = outlet_totals(rows.join(chosen.select("outlet_id").distinct(), "outlet_id", "left_semi"))
    subset = totals.agg(F.sum("total")).scalar()
    label = F.when(F.try_divide(F.col("total"), subset) < threshold, F.lit("Other")).otherwise(F.col("outlet_id").cast("string"))
    return (totals.groupBy(label.alias("label")).agg(F.sum("total").alias("total"))
            .withColumn("share", F.try_divide(F.col("total"), subset)))


def _sum0(cols: Iterable[str]) -> Column:
    out = F.lit(0).cast("bigint")
    for c in cols:
        out = out + F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return out


AGE_GROUPS = {
    "pop_0_14": ("00_04", "05_09", "10_14"),
    "pop_15_29": ("15_19", "20_24", "25_29"),
    "pop_30_44": ("30_44",),
    "pop_45_59": ("45_59",),
    "pop_60_up": ("60_74", "75_up"),
}
AMENITY_FLAGS = {"any_park": "parks", "any_supermarket": "supermarkets", "any_hospital": "hospitals",
                 "any_worship": "places_of_worship"}


def binarize(c: str, threshold: float = 1) -> Column:
    """1 when the value is at least ``threshold``, otherwise 0 (null included)."""
    return F.when(F.col(c) >= threshold, 1).otherwise(0)


def outlet_demographics(outlets: DataFrame) -> DataFrame:
    """School totals, five population bands, amenity flags and household counts
    imputed by their mean and scaled by one common min and max."""
    base = outlets.select(
        "outlet_id", _sum0(SCHOOL_COLUMNS).alias("schools"),
        *[_sum0([f"pop_{s}_{b}" for b in bands for s in ("f", "m")]).alias(name) for name, bands in AGE_GROUPS.items()],
        *[binarize(src).alias(flag) for flag, src in AMENITY_FLAGS.items()],
        F.col("households").cast("double").alias("households"),
        F.col("households_with_car").cast("double").alias("households_with_car"))
    means = base.agg(F.struct(F.avg("households").alias("h"), F.avg("households_with_car").alias("c"))).scalar()
    filled = base.withColumns({"households": F.coalesce("households", means.getField("h")),
                               "households_with_car": F.coalesce("households_with_car", means.getField("c"))})
    rng = filled.agg(F.struct(F.least(F.min("households"), F.min("households_with_car")).alias("lo"),
                              F.greatest(F.max("households"), F.max("households_with_car")).alias("hi"))).scalar()
    lo, hi = rng.getField("lo"), rng.getField("hi")

    def scale(c):
        return F.when(hi > lo, (F.col(c) - lo) / (hi - lo)).otherwise(F.lit(0.0))

    return filled.withColumns({"households": scale("households"), "households_with_car": scale("households_with_car")})


def one_hot_levels(products: DataFrame, columns: Iterable[str] = ("container", "product_type", "product_category"),
                   key: str = "material_id") -> DataFrame:
    """Long indicator table: every product with every level of each column
    (``column=level``), 1 when the product has it. Levels are distinct trimmed
    values; a null attribute gives 0 on all its levels."""
    columns = list(columns)
    levels = products.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("src"), F.trim(F.col(c)).alias("level")) for c in columns])).alias("l")).select(
        "l.*").filter(F.col("level").isNotNull()).distinct()
    all_levels = levels.agg(F.array_sort(F.collect_list(F.struct("src", "level")))).scalar()
    values = F.map_from_arrays(F.array(*[F.lit(c) for c in columns]), F.array(*[F.trim(F.col(c)) for c in columns]))
    expanded = products.select(key, values.alias("_vals"), F.explode(all_levels).alias("lv"))
    lv = F.col("lv")
    return expanded.select(
        key, F.concat(lv["src"], F.lit("="), lv["level"]).alias("column"),
        F.coalesce((F.element_at(F.col("_vals"), lv["src"]) == lv["level"]).cast("int"), F.lit(0)).alias("value"))


def first_month_features(rows: DataFrame, excluded_month: str | None = "2019-09-01") -> DataFrame:
    """Per pair: first purchase month, its number and English name, and twelve
    indicators (all 0 when the first month is ``excluded_month``)."""
    first = rows.groupBy(*PAIR).agg(F.min("month_start").alias("first_month"))
    num = F.month("first_month")
    excluded = F.lit(False) if excluded_month is None else (F.col("first_month") == F.lit(excluded_month).cast("date"))
    dummies = F.transform(F.sequence(F.lit(1), F.lit(12)),
                          lambda i: F.when((i == num) & ~excluded, 1).otherwise(0))
    return first.select(*PAIR, "first_month", num.alias("month_num"),
                        F.date_format("first_month", MONTH_NAMES_FORMAT).alias("month_name"),
                        dummies.alias("dummies"))


def pair_features(labels: DataFrame, products: DataFrame, outlets: DataFrame, profile: DataFrame) -> DataFrame:
    """Model input per labelled pair: product attributes, outlet surroundings,
    the outlet's scaled monthly profile and its product count, and the month of
    first purchase. Pairs stay when the product or outlet is unknown (their
    attributes are then null). Lifetime pair volume is left out: it is measured
    over the same months as the label."""
    prod = products.select("material_id", "ml_size", F.trim("container").alias("container"),
                           F.trim("product_type").alias("product_type"),
                           F.trim("product_category").alias("product_category"))
    outl = outlets.select(
        "outlet_id", F.trim("sub_channel").alias("sub_channel"), _sum0(SCHOOL_COLUMNS).alias("schools"),
        _sum0([f"pop_{s}_{b}" for b in POPULATION_BANDS for s in ("f", "m")]).alias("population"),
        *[binarize(src).alias(flag) for flag, src in AMENITY_FLAGS.items()])
    out = (labels.join(prod, "material_id", "left").join(outl, "outlet_id", "left")
           .join(profile, "outlet_id", "left")
           .withColumn("first_month_num", F.month("first_month"))
           .withColumn("n_products", F.count(F.lit(1)).over(Window.partitionBy("outlet_id"))))
    return out.select(
        "outlet_id", "material_id", "success", "ml_size", "container", "product_type", "product_category",
        "sub_channel", "first_month_num", "n_products", "schools", "population", "any_park", "any_supermarket",
        "any_hospital", "any_worship", "profile", "first_month")
