"""Sales and product-adoption jobs over ``monthly_volumes``, ``products`` and
``outlets``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_analytics.operators import encode, sales, splits
from demand_analytics.session import scratch_path
from demand_analytics.sources.files import parquet_roundtrip, write_parquet
from demand_analytics.sources.tables import read_table


def _volumes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "monthly_volumes")


def _counted_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows with a valid month and a volume, repeats included."""
    return sales.valid_months(_volumes(spark, root), require_volume=True)


def parse_sales_month(spark: SparkSession, root: str, drop_year: int | None = 2019) -> DataFrame:
    return sales.parse_sales_month(_volumes(spark, root), drop_year)


def labelled_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Outlet-product pairs with total volume, months, first month and success label."""
    return sales.adoption_labels(sales.monthly_pair_volumes(_volumes(spark, root)))


def adoption_label_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Label each outlet-product pair and write the labelled pairs as Parquet."""
    output = output or scratch_path(spark, "adoption-labels")
    write_parquet(labelled_pairs(spark, root), output)
    return spark.read.parquet(output)


def purchase_history(spark: SparkSession, root: str) -> DataFrame:
    return sales.purchase_history(_counted_rows(spark, root))


def opening_streak_label(spark: SparkSession, root: str) -> DataFrame:
    return sales.opening_streak_label(sales.valid_months(_volumes(spark, root)))


def later_streak_label(spark: SparkSession, root: str) -> DataFrame:
    return sales.later_streak_label(sales.valid_months(_volumes(spark, root)))


def monthly_profile(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_profile(_counted_rows(spark, root))


def outlet_product_counts(spark: SparkSession, root: str) -> DataFrame:
    return sales.outlet_product_counts(_counted_rows(spark, root))


def category_mix(spark: SparkSession, root: str) -> DataFrame:
    return sales.category_mix(_counted_rows(spark, root), read_table(spark, root, "products"))


def category_volume_share(spark: SparkSession, root: str) -> DataFrame:
    return sales.category_volume_share(_counted_rows(spark, root), read_table(spark, root, "products"))


def adoption_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """What share of outlets still buys a product each month after first buying it."""
    return sales.retention(labelled_pairs(spark, root), read_table(spark, root, "products"))


def product_affinity_job(spark: SparkSession, root: str) -> DataFrame:
    """Products that the same outlets buy more often than chance."""
    return sales.product_affinity(labelled_pairs(spark, root))


def label_encode_products(spark: SparkSession, root: str, codes: str | None = None) -> DataFrame:
    """Integer codes of each product's container and type; the fitted codes are stored at ``codes``."""
    products, columns = read_table(spark, root, "products"), ["container", "product_type"]
    fitted = parquet_roundtrip(spark, encode.fit_codes(products, columns), codes or scratch_path(spark, "product-codes"))
    return encode.apply_codes(products, fitted, columns).select("material_id", "container_code", "product_type_code")


def top_outlets(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return sales.top_outlets(_counted_rows(spark, root), k)


def sales_share_with_other(spark: SparkSession, root: str, sub_channel: str = "traditional",
                           threshold: float = 0.02) -> DataFrame:
    outlets = read_table(spark, root, "outlets")
    chosen = outlets.filter(F.lower(F.trim("sub_channel")) == sub_channel)
    return sales.sales_share_with_other(_counted_rows(spark, root), chosen, threshold)


def outlet_demographics(spark: SparkSession, root: str) -> DataFrame:
    return sales.outlet_demographics(read_table(spark, root, "outlets"))


def one_hot_products(spark: SparkSession, root: str) -> DataFrame:
    return sales.one_hot_levels(read_table(spark, root, "products"))


def first_month_features(spark: SparkSession, root: str, excluded_month: str | None = "2019-09-01") -> DataFrame:
    return sales.first_month_features(sales.valid_months(_volumes(spark, root)), excluded_month)


def cohort_split(spark: SparkSession, root: str) -> DataFrame:
    rows = sales.valid_months(_volumes(spark, root))
    first = rows.groupBy(*sales.PAIR).agg(F.min("month_start").alias("first_month"))
    return splits.cohort_split(first)


def group_split(spark: SparkSession, root: str, before: str = "2022-08-01") -> DataFrame:
    rows = sales.valid_months(_volumes(spark, root)).filter(F.col("month_start") < F.lit(before).cast("date"))
    pairs = rows.select(*sales.PAIR).distinct()
    return splits.group_split(pairs).select(*sales.PAIR, "split")


def random_split(spark: SparkSession, root: str) -> DataFrame:
    pairs = _volumes(spark, root).select(*sales.PAIR).distinct()
    return splits.random_split(pairs)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return splits.class_balance(labelled_pairs(spark, root))


def product_launches(spark: SparkSession, root: str, start: str = "2022-06-01",
                     end: str = "2022-08-31") -> DataFrame:
    """Products first sold in ``[start, end]`` (inclusive) with the number of
    outlets that bought them and their catalogue attributes.

    The first month and buyer count come from one aggregate over the labelled
    pairs (one row per outlet and product); the product table is small and fixed,
    so the attribute join is a broadcast.
    """
    first = labelled_pairs(spark, root).groupBy("material_id").agg(
        F.min("first_month").alias("first_month"), F.count(F.lit(1)).alias("pairs"))
    kept = first.filter(F.col("first_month").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    products = read_table(spark, root, "products").select("material_id", "product_type", "ml_size", "container")
    return kept.join(products, "material_id", "left").select(
        "material_id", "first_month", "pairs", "product_type", "ml_size", "container")


def pair_features(spark: SparkSession, root: str) -> DataFrame:
    """Model input per labelled pair, as a lazy plan."""
    labels = labelled_pairs(spark, root)
    products = read_table(spark, root, "products")
    outlets = read_table(spark, root, "outlets")
    profile = sales.monthly_profile(_counted_rows(spark, root)).select("outlet_id", F.col("scaled").alias("profile"))
    return sales.pair_features(labels, products, outlets, profile)


def adoption_feature_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Build the model input per outlet-product pair and write it as Parquet."""
    output = output or scratch_path(spark, "adoption-features")
    write_parquet(pair_features(spark, root).drop("first_month"), output)
    return spark.read.parquet(output)


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what several of the queries above return; the tests compare each
# query with its statement. ``v`` holds every sales row with its month parsed
# strictly (six digits, month 01-12) and ``c`` the rows that count for volume
# summaries: a valid month and a volume.

SALES_ROWS_SQL = """
WITH v AS (
  SELECT *, CASE WHEN regexp_full_match(calmonth::VARCHAR, '[0-9]{6}') AND calmonth % 100 BETWEEN 1 AND 12
                 THEN make_date(calmonth // 100, calmonth % 100, 1) END AS month_start
  FROM monthly_volumes),
c AS (SELECT * FROM v WHERE month_start IS NOT NULL AND volume_boxes IS NOT NULL),
m AS (SELECT outlet_id, material_id,
             list_sort(list(year(month_start) * 12 + month(month_start))) AS idx
      FROM v WHERE month_start IS NOT NULL GROUP BY ALL)
"""

PARSE_SALES_MONTH_SQL = SALES_ROWS_SQL + """
SELECT outlet_id, material_id, month_start, month(month_start) AS month_num, volume_boxes,
       (SELECT count(*) FROM v WHERE month_start IS NULL) AS invalid
FROM v WHERE month_start IS NOT NULL AND year(month_start) <> 2019
"""

ADOPTION_LABELS_SQL = SALES_ROWS_SQL + """,
d AS (SELECT DISTINCT outlet_id, material_id, month_start, volume_boxes FROM c WHERE year(month_start) <> 2019),
pm AS (SELECT outlet_id, material_id, month_start, sum(volume_boxes) AS volume FROM d GROUP BY ALL),
p AS (SELECT outlet_id, material_id, sum(volume) AS total_volume, list_sort(list(month_start)) AS months
      FROM pm GROUP BY ALL)
SELECT outlet_id, material_id, total_volume, months, months[1] AS first_month,
  CASE WHEN len(months) >= 5 AND len(list_filter(range(1, 5), lambda i:
         year(months[i + 1]) * 12 + month(months[i + 1]) - year(months[i]) * 12 - month(months[i]) = 1)) = 4
       THEN 1 ELSE 0 END AS success
FROM p
"""

PRODUCT_LAUNCHES_SQL = """
WITH l AS ({labels}),
f AS (SELECT material_id, min(first_month) AS first_month, count(*) AS pairs FROM l GROUP BY 1)
SELECT f.material_id, f.first_month, f.pairs, p.product_type, p.ml_size, p.container
FROM f LEFT JOIN products p USING (material_id)
WHERE f.first_month BETWEEN DATE '2022-06-01' AND DATE '2022-08-31'
"""

PURCHASE_HISTORY_SQL = SALES_ROWS_SQL + """
SELECT outlet_id, material_id, sum(volume_boxes) AS total_volume, list_sort(list(month_start)) AS months
FROM c GROUP BY ALL
"""

OPENING_STREAK_LABEL_SQL = SALES_ROWS_SQL + """
SELECT outlet_id, material_id,
  CASE WHEN len(idx) >= 5 AND len(list_filter(range(1, 5), lambda i: idx[i + 1] - idx[i] = 1)) = 4
       THEN 1 ELSE 0 END AS label
FROM m
"""

LATER_STREAK_LABEL_SQL = SALES_ROWS_SQL + """
SELECT outlet_id, material_id,
  CASE WHEN len(list_filter(range(3, len(idx) - 1),
                            lambda i: idx[i + 1] - idx[i] = 1 AND idx[i + 2] - idx[i + 1] = 1)) > 0
       THEN 1 ELSE 0 END AS label
FROM m
"""

MONTHLY_PROFILE_SQL = SALES_ROWS_SQL + """,
p AS (SELECT outlet_id,
  coalesce(sum(volume_boxes) FILTER (WHERE month(month_start) = 1), 0) AS m01,
  coalesce(sum(volume_boxes) FILTER (WHERE month(month_start) = 2), 0) AS m02,
  coalesce(sum(volume_boxes) FILTER (WHERE month(month_start) = 3), 0) AS m03,
  coalesce(sum(volume_boxes) FILTER (WHERE month(month_start) = 4), 0) AS m04,
  coalesce(sum(volume_boxes) FILTER (WHERE month(month_start) = 5), 0) AS m05,
  coalesce(sum(volume_boxes) FILTER (WHERE month(month_start) = 6), 0) AS m06,
  coalesce(sum(volume_boxes) FILTER (WHERE month(month_start) = 7), 0) AS m07,
  coalesce(sum(volume_boxes) FILTER (WHERE month(month_start) = 8), 0) AS m08,
  coalesce(sum(volume_boxes) FILTER (WHERE month(month_start) = 9), 0) AS m09,
  coalesce(sum(volume_boxes) FILTER (WHERE month(month_start) = 10), 0) AS m10,
  coalesce(sum(volume_boxes) FILTER (WHERE month(month_start) = 11), 0) AS m11,
  coalesce(sum(volume_boxes) FILTER (WHERE month(month_start) = 12), 0) AS m12
  FROM c GROUP BY outlet_id),
a AS (SELECT *, [m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12] AS vals FROM p)
SELECT outlet_id, m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12,
  list_transform(vals, lambda x: CASE WHEN list_max(vals) = list_min(vals) THEN 0.0
                                      ELSE (x - list_min(vals)) / (list_max(vals) - list_min(vals)) END) AS scaled
FROM a
"""

OUTLET_PRODUCT_COUNTS_SQL = SALES_ROWS_SQL + """,
n AS (SELECT outlet_id, count(DISTINCT material_id) AS n_products FROM c GROUP BY 1)
SELECT DISTINCT outlet_id, material_id, n_products FROM c JOIN n USING (outlet_id)
"""

PAIR_CATEGORIES_SQL = SALES_ROWS_SQL + """,
pc AS (SELECT DISTINCT c.outlet_id, c.material_id, trim(p.product_category) AS category
       FROM c LEFT JOIN products p USING (material_id))
"""

CATEGORY_MIX_SQL = PAIR_CATEGORIES_SQL + """
SELECT outlet_id, category, count(*) / sum(count(*)) OVER (PARTITION BY outlet_id) AS share
FROM pc GROUP BY outlet_id, category
"""

CATEGORY_VOLUME_SHARE_SQL = SALES_ROWS_SQL + """,
vc AS (SELECT c.outlet_id, trim(p.product_category) AS category, c.volume_boxes
       FROM c LEFT JOIN products p USING (material_id)),
cats AS (SELECT DISTINCT category FROM vc),
outs AS (SELECT outlet_id, sum(volume_boxes) AS total FROM vc GROUP BY 1),
cv AS (SELECT outlet_id, category, sum(volume_boxes) AS s FROM vc GROUP BY ALL)
SELECT o.outlet_id, k.category,
       coalesce(CASE WHEN o.total = 0 THEN 0 ELSE cv.s / o.total END, 0) AS share
FROM outs o CROSS JOIN cats k
LEFT JOIN cv ON cv.outlet_id = o.outlet_id AND cv.category IS NOT DISTINCT FROM k.category
"""

TOP_OUTLETS_SQL = SALES_ROWS_SQL + """,
t AS (SELECT outlet_id, sum(volume_boxes) AS total FROM c GROUP BY 1 ORDER BY total DESC, outlet_id LIMIT 10)
SELECT (row_number() OVER (ORDER BY total DESC, outlet_id))::INTEGER AS rank, outlet_id, total,
       total / sum(total) OVER () AS share
FROM t
"""

FIRST_MONTH_FEATURES_SQL = SALES_ROWS_SQL + """,
f AS (SELECT outlet_id, material_id, min(month_start) AS first_month FROM v
      WHERE month_start IS NOT NULL GROUP BY ALL)
SELECT outlet_id, material_id, first_month, month(first_month) AS month_num, monthname(first_month) AS month_name,
       list_transform(range(1, 13), lambda i: CASE WHEN first_month = DATE '2019-09-01' THEN 0
                                                   WHEN i = month(first_month) THEN 1 ELSE 0 END) AS dummies
FROM f
"""

COHORT_SPLIT_SQL = SALES_ROWS_SQL + """,
f AS (SELECT outlet_id, material_id, min(month_start) AS first_month FROM v
      WHERE month_start IS NOT NULL GROUP BY ALL)
SELECT outlet_id, material_id, first_month,
  CASE WHEN first_month BETWEEN DATE '2020-01-01' AND DATE '2021-12-31' THEN 'train'
       WHEN first_month BETWEEN DATE '2022-01-01' AND DATE '2022-07-31' THEN 'validation'
       WHEN first_month >= DATE '2022-08-01' THEN 'test' ELSE 'out_of_range' END AS split
FROM f
"""

RANDOM_SPLIT_SQL = """
SELECT outlet_id, material_id,
  CASE WHEN ('0x' || substr(md5(outlet_id::VARCHAR || ':' || material_id::VARCHAR || ':42'), 1, 8))::UBIGINT
            / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT outlet_id, material_id FROM monthly_volumes)
"""

CLASS_BALANCE_SQL = """
WITH l AS ({labels}),
n AS (SELECT success AS label, count(*) AS n FROM l GROUP BY 1)
SELECT label, n, 100.0 * n / sum(n) OVER () AS pct, sum(n) OVER () / (count(*) OVER () * n) AS weight FROM n
""".format(labels=ADOPTION_LABELS_SQL.strip())

PRODUCT_LAUNCHES_SQL = PRODUCT_LAUNCHES_SQL.format(labels=ADOPTION_LABELS_SQL.strip())

LABEL_ENCODE_PRODUCTS_SQL = """
WITH c AS (SELECT DISTINCT trim(container, ' ') AS v FROM products WHERE container IS NOT NULL),
t AS (SELECT DISTINCT trim(product_type, ' ') AS v FROM products WHERE product_type IS NOT NULL)
SELECT material_id,
       CASE WHEN container IS NOT NULL THEN (SELECT count(*) FROM c WHERE v < trim(p.container, ' ')) END::INTEGER AS container_code,
       CASE WHEN product_type IS NOT NULL THEN (SELECT count(*) FROM t WHERE v < trim(p.product_type, ' ')) END::INTEGER
         AS product_type_code
FROM products p
"""

PRODUCT_AFFINITY_SQL = """
WITH l AS (SELECT DISTINCT outlet_id, material_id FROM ({labels})),
n AS (SELECT material_id, count(*) AS outlets FROM l GROUP BY 1),
b AS (SELECT x.material_id AS a, y.material_id AS b, count(*) AS n_both
      FROM l x JOIN l y ON x.outlet_id = y.outlet_id AND x.material_id < y.material_id GROUP BY ALL)
SELECT b.a AS material_a, b.b AS material_b, p.outlets AS outlets_a, q.outlets AS outlets_b, n_both AS outlets_both,
       n_both * (SELECT count(DISTINCT outlet_id) FROM l) / (p.outlets * q.outlets) AS lift
FROM b JOIN n p ON p.material_id = b.a JOIN n q ON q.material_id = b.b
""".format(labels=ADOPTION_LABELS_SQL.strip())

ADOPTION_RETENTION_SQL = """
WITH l AS (SELECT l.*, trim(p.product_category, ' ') AS product_category
           FROM ({labels}) l LEFT JOIN products p USING (material_id)),
m AS (SELECT product_category, first_month, unnest(months) AS month FROM l),
g AS (SELECT product_category, first_month, count(*) AS pairs FROM l GROUP BY ALL),
s AS (SELECT *, unnest(range(0, date_diff('month', first_month, (SELECT max(month) FROM m)) + 1))::INTEGER AS age FROM g),
a AS (SELECT product_category, first_month, date_diff('month', first_month, month)::INTEGER AS age, count(*) AS active
      FROM m GROUP BY ALL)
SELECT s.product_category, s.first_month, s.age, s.pairs, coalesce(a.active, 0) AS active, coalesce(a.active, 0) / s.pairs AS share
FROM s LEFT JOIN a ON a.age = s.age AND a.first_month = s.first_month AND a.product_category IS NOT DISTINCT FROM s.product_category
""".format(labels=ADOPTION_LABELS_SQL.strip())
