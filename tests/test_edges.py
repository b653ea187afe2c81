"""Edge values of small built inputs, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from demand_analytics.operators import classify, cleaning, encode, kpis, sales

D = dt.date


def sales_rows(spark, months, outlet=1, volume=1.0):
    return spark.createDataFrame([(outlet, 7, m, volume) for m in months],
                                 "outlet_id long, material_id long, month_start date, volume_boxes double")


def test_later_streak_at_the_very_end(spark):
    alternate = [D(2000 + i // 6, 1 + 2 * (i % 6), 1) for i in range(60)]
    for tail, label in (([D(2011, 1, 1), D(2011, 2, 1), D(2011, 3, 1)], 1), ([D(2011, 1, 1), D(2011, 2, 1)], 0)):
        assert sales.later_streak_label(sales_rows(spark, alternate + tail)).first().label == label


def test_histogram_edges_open_the_next_bin(spark):
    values = spark.createDataFrame([(v,) for v in (0, 23, 46)], "v long")
    full = {r.bin: r["count"] for r in kpis.equal_width_histogram(values, "v", 30).collect() if r["count"]}
    assert full == {1: 1, 16: 1, 30: 1}


def test_shares_of_a_zero_total_are_null(spark):
    rows = sales_rows(spark, [D(2020, 1, 1)], 1, 5.0).unionByName(sales_rows(spark, [D(2020, 1, 1)], 2, -5.0))
    assert [r.share for r in sales.top_outlets(rows).collect()] == [None, None]
    shares = sales.sales_share_with_other(rows, rows.select("outlet_id")).collect()
    assert sorted(r.label for r in shares) == ["1", "2"] and {r.share for r in shares} == {None}


def test_stored_preparation_keeps_the_order_of_features(spark):
    train = spark.createDataFrame([("b", "z", 1.0, 5.0), ("a", "y", 3.0, 9.0)], "kind string, area string, size double, age double")
    spec = classify.fit_features(train, categorical=("kind", "area"), numeric=("size", "age"))
    again = classify.FeatureSpec.from_frame(spec.to_frame(spark).repartition(5))
    assert again.feature_names == spec.feature_names
    assert classify.transform_features(train, again).collect() == classify.transform_features(train, spec).collect()


def test_balanced_weights(spark):
    rows = spark.createDataFrame([(1,), (0,), (0,), (0,)], "success int")
    assert sorted(r.weight for r in classify.with_balanced_weight(rows).collect()) == pytest.approx([2 / 3] * 3 + [2.0])


def test_codes_follow_code_points_and_refuse_new_values(spark):
    rows = spark.createDataFrame([("Cola",), ("COLA ",), ("é",), (None,), ("",), ("Cola",)], "kind string")
    codes = encode.fit_codes(rows, ["kind"])
    assert [r.kind_code for r in encode.apply_codes(rows, codes, ["kind"]).orderBy("kind_code").collect()] == [None, 0, 1, 2, 2, 3]
    with pytest.raises(PySparkException, match="unknown kind: Lime"):
        encode.apply_codes(spark.createDataFrame([("Lime",)], "kind string"), codes, ["kind"]).collect()


def test_ids_from_text(spark):
    texts = {" 12 ": 12, "12.0": 12, "12.": 12, "-3": -3, "12.5": None, "n/a": None, "": None, "1 2": None, "9" * 25: None, "007": 7}
    rows = spark.createDataFrame([(t,) for t in texts], "id string")
    assert {r.id: r.n for r in rows.select("id", cleaning.coerce_id("id").alias("n")).collect()} == texts


def test_booking_pace_by_hand(spark):
    rows = spark.createDataFrame([(1, D(2020, 1, 1), D(2020, 1, 31), D(2020, 2, 2), 2), (1, D(2020, 2, 1), D(2020, 2, 1), D(2020, 2, 2), 1),
                                  (1, None, D(2020, 1, 1), D(2020, 1, 5), 9)],
                                 "property_id long, booked_on date, check_in date, check_out date, rooms int")
    found = {(r.month.month, r.days_ahead): (r.room_nights, r.share) for r in kpis.booking_pace(rows).collect()}
    assert len(found) == 12 and found[1, 0] == found[1, 30] == (2, 1.0) and found[1, 60] == (0, 0.0)
    assert found[2, 0] == (3, 1.0) and found[2, 7] == found[2, 30] == (2, pytest.approx(2 / 3))
