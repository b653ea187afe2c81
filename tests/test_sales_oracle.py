"""Sales and adoption queries against the DuckDB statements that state their results."""

from __future__ import annotations

import os

import pytest

from demand_analytics.plans import adoption as ad

from oracle import compare

CASES = {
    "parse_sales_month": (ad.parse_sales_month, ad.PARSE_SALES_MONTH_SQL),
    "adoption_label_job": (ad.adoption_label_job, ad.ADOPTION_LABELS_SQL),
    "purchase_history": (ad.purchase_history, ad.PURCHASE_HISTORY_SQL),
    "opening_streak_label": (ad.opening_streak_label, ad.OPENING_STREAK_LABEL_SQL),
    "later_streak_label": (ad.later_streak_label, ad.LATER_STREAK_LABEL_SQL),
    "monthly_profile": (ad.monthly_profile, ad.MONTHLY_PROFILE_SQL),
    "outlet_product_counts": (ad.outlet_product_counts, ad.OUTLET_PRODUCT_COUNTS_SQL),
    "category_mix": (ad.category_mix, ad.CATEGORY_MIX_SQL),
    "category_volume_share": (ad.category_volume_share, ad.CATEGORY_VOLUME_SHARE_SQL),
    "top_outlets": (ad.top_outlets, ad.TOP_OUTLETS_SQL),
    "first_month_features": (ad.first_month_features, ad.FIRST_MONTH_FEATURES_SQL),
    "cohort_split": (ad.cohort_split, ad.COHORT_SPLIT_SQL),
    "random_split": (ad.random_split, ad.RANDOM_SPLIT_SQL),
    "class_balance": (ad.class_balance, ad.CLASS_BALANCE_SQL),
    "adoption_retention_job": (ad.adoption_retention_job, ad.ADOPTION_RETENTION_SQL),
    "product_affinity_job": (ad.product_affinity_job, ad.PRODUCT_AFFINITY_SQL),
    "label_encode_products": (ad.label_encode_products, ad.LABEL_ENCODE_PRODUCTS_SQL),
    "product_launches": (ad.product_launches, ad.PRODUCT_LAUNCHES_SQL),
}


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, name, root_name):
    root = os.path.join(data_root, root_name)
    query, sql = CASES[name]
    ok, detail = compare(query(spark, root), sql, root, digits=4)
    assert ok, detail
