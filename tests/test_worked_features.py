"""Features, slices and profiles of small hand-built tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from demand_analytics.operators import cleaning, evaluate, kpis, sales, series, stays
from demand_analytics.sources import tables

D = dt.date


def days(spark, values, start=D(2021, 1, 1), kind="double"):
    rows = [(start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"ds date, rooms {kind}")


def column(df, name, order="ds"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_lags_stay_within_their_series(spark):
    rows = [(k, D(2021, 1, d), 10 * k + d) for k in (1, 2) for d in (1, 2, 3)]
    out = series.add_lag_features(spark.createDataFrame(rows, "k int, ds date, rooms int"), ["k"], lags=(1, 2))
    found = {(r.k, r.ds.day): (r.lag_1, r.lag_2) for r in out.collect()}
    assert found == {(1, 1): (None, None), (1, 2): (11, None), (1, 3): (12, 11),
                     (2, 1): (None, None), (2, 2): (21, None), (2, 3): (22, 21)}


def test_rolling_means_and_deviations_need_full_frames(spark):
    df = days(spark, [1.0, 3.0, 8.0, 4.0])
    out = series.add_rolling_features(df, means=(2,), stds=(3,))
    assert column(out, "mean_2") == [None, 2.0, 5.5, 6.0]
    # Squared distances from the mean: 9 + 1 + 16 around 4, then 4 + 9 + 1 around 5.
    assert column(out, "std_3") == [None, None, pytest.approx(math.sqrt(13)), pytest.approx(math.sqrt(7))]
    assert column(series.add_rolling_features(df, means=(2,), stds=(), include_current=False), "mean_2") == [
        None, None, 2.0, 5.5]


def test_trend_is_the_distance_from_the_weekly_mean(spark):
    out = series.add_rolling_features(days(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 15.0]), means=(7,), stds=())
    assert column(out, "trend") == [None] * 6 + [3.0, 9.0]


def test_forward_fill(spark):
    assert column(series.forward_fill(days(spark, [None, 1.0, None, None, 2.0, None]), "rooms"), "rooms") == [
        None, 1.0, 1.0, 1.0, 2.0, 2.0]


def test_calendar_and_holiday_features(spark):
    # 1 January 2021 was a Friday; 2020 was a leap year.
    df = spark.createDataFrame([(D(2020, 12, 31),), (D(2021, 1, 1),), (D(2021, 1, 2),)], "ds date")
    holidays = spark.createDataFrame([(D(2021, 1, 1),), (D(2021, 1, 1),), (D(2021, 5, 1),)], "holiday_date date")
    out = series.add_holiday_flag(series.add_calendar_features(df), holidays).orderBy("ds").collect()
    assert [(r.weekday, r.month, r.day_of_year, r.is_weekend, r.is_holiday) for r in out] == [
        (3, 12, 366, 0, 0), (4, 1, 1, 0, 1), (5, 1, 2, 1, 0)]
    for r in out[:2]:  # day 366 is one day past the full circle of 365
        assert (r.doy_sin, r.doy_cos) == (pytest.approx(0.0172134, abs=1e-6), pytest.approx(0.9998518, abs=1e-6))


def test_latest_rows_then_required_values(spark):
    df = days(spark, [1.0, 2.0, None, 4.0])
    assert column(series.latest_rows(df, 3), "rooms") == [2.0, None, 4.0]
    assert column(series.latest_rows(df, 3, required=["rooms"]), "rooms") == [2.0, 4.0]


def test_future_frame_carries_the_last_regressors(spark):
    df = days(spark, [5.0, 6.0]).withColumns({"lag_7": F.when(F.col("ds") == D(2021, 1, 1), 3.0), "mean_7": F.lit(None)})
    holidays = spark.createDataFrame([(D(2021, 1, 4),)], "holiday_date date")
    out = series.future_frame(df, holidays, horizon=2).orderBy("ds").collect()
    assert [(r.ds.day, r.rooms, r.is_weekend, r.is_holiday, r.lag_7, r.mean_7) for r in out] == [
        (1, 5.0, 0, 0, 3.0, 0.0), (2, 6.0, 1, 0, 3.0, 0.0), (3, None, 1, 0, 3.0, 0.0), (4, None, 0, 1, 3.0, 0.0)]


def test_occupancy_is_clipped_after_gaps_are_filled(spark):
    rows = [(7, D(2021, 1, 1), D(2021, 1, 3), 2, 3), (7, D(2021, 1, 5), D(2021, 1, 6), 1, None),
            (None, D(2021, 1, 4), D(2021, 1, 5), 9, 9)]
    df = spark.createDataFrame(rows, "property_id long, check_in date, check_out date, rooms int, guests int")
    out = stays.daily_occupancy(df, measures=["rooms", "guests"], start="2021-01-02", end="2021-01-05")
    assert sorted((r.ds.day, r.rooms, r.guests) for r in out.collect()) == [(2, 2, 3), (3, 0, 0), (4, 0, 0), (5, 1, 0)]


def test_slices_of_bookings(spark):
    rows = [(1, D(2021, 1, 1), 1, 5, 9), (2, D(2021, 1, 31), 2, 5, 9), (3, D(2021, 2, 1), 1, 6, 9), (4, None, 1, None, 9)]
    df = spark.createDataFrame(rows, "booking_id long, check_in date, property_id long, channel_id long, agency_id long")
    ids = lambda **limits: column(cleaning.slice_bookings(df, **limits), "booking_id", "booking_id")
    assert ids() == ids(property_ids=[]) == [1, 2, 3, 4]
    assert ids(start="2021-01-31") == [2, 3] and ids(end="2021-01-31") == [1, 2]
    assert ids(channel_ids=[5], property_ids=[1]) == [1] and ids(agency_ids=[8]) == []


def test_slicer_choices(spark):
    bookings = spark.createDataFrame([(D(2021, 3, 4), 1, 5, None), (D(2021, 3, 1), 1, 6, 2)],
                                     "check_in date, property_id long, channel_id long, agency_id long")
    names = lambda kind, rows: spark.createDataFrame(rows, f"{kind}_id long, {kind}_name string")
    out = kpis.slice_domains(bookings, names("property", [(1, " Bay "), (2, "Hill")]), names("channel", [(5, "web")]),
                             names("agency", [(2, "Sun")]))
    assert {tuple(r) for r in out.collect()} == {("latest_check_in", None, "2021-03-04"), ("property", 1, "Bay"),
                                                 ("channel", 5, "web"), ("channel", 6, None), ("agency", 2, "Sun")}


def test_profile_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1, float("nan")), (None, 2.0), (3, None)], "a int, b double")
    assert [tuple(r) for r in kpis.table_profile(df).collect()] == [("a", 3, 1), ("b", 3, 2)]


def test_conform_casts_orders_and_names_what_is_missing(spark):
    df = spark.createDataFrame([("7", "x", 1)], "b string, extra string, a int")
    schema = spark.createDataFrame([], "a double, b long").schema
    out = tables.conform(df, schema)
    assert out.schema == schema and tuple(out.first()) == (1.0, 7)
    with pytest.raises(tables.MissingColumnsError, match="a"):
        tables.conform(df.drop("a"), schema)


def outlets(spark, *rows):
    """Outlets with the given values and nothing else around them."""
    schema = tables.SCHEMAS["outlets"]
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in rows], schema)


def test_outlet_surroundings(spark):
    school = list(sales.SCHOOL_COLUMNS)
    df = outlets(spark,
                 {"outlet_id": 1, school[0]: 2, school[-1]: 3, "pop_f_00_04": 10, "pop_m_10_14": 5, "pop_f_75_up": 1,
                  "parks": 2, "hospitals": 0, "households": 10, "households_with_car": 0},
                 {"outlet_id": 2, "households": 30, "households_with_car": 8},
                 {"outlet_id": 3, "supermarkets": 1})
    a, b, c = sales.outlet_demographics(df).orderBy("outlet_id").collect()
    assert (a.schools, a.pop_0_14, a.pop_15_29, a.pop_60_up) == (5, 15, 0, 1)
    assert (a.any_park, a.any_supermarket, a.any_hospital, c.any_supermarket) == (1, 0, 0, 1)
    # Missing counts become the means 20 and 4; both columns share the range 0 to 30.
    assert [r.households for r in (a, b, c)] == [pytest.approx(x) for x in (1 / 3, 1, 2 / 3)]
    assert [r.households_with_car for r in (a, b, c)] == [pytest.approx(x) for x in (0, 8 / 30, 4 / 30)]


def test_one_hot_levels(spark):
    df = spark.createDataFrame([(1, " Can ", "Cola"), (2, "Glass", None)], "material_id long, container string, kind string")
    out = sales.one_hot_levels(df, ["container", "kind"])
    assert {(r.material_id, r.column): r.value for r in out.collect()} == {
        (1, "container=Can"): 1, (1, "container=Glass"): 0, (1, "kind=Cola"): 1,
        (2, "container=Can"): 0, (2, "container=Glass"): 1, (2, "kind=Cola"): 0}


def test_pairs_keep_unknown_products_and_outlets(spark):
    labels = spark.createDataFrame([(1, 10, 1, D(2021, 4, 1)), (1, 11, 0, D(2021, 5, 1)), (2, 10, 0, D(2021, 6, 1))],
                                   "outlet_id long, material_id long, success int, first_month date")
    products = spark.createDataFrame([(10, 600.0, "Can ", "Cola", "Soft")], "material_id long, ml_size double, "
                                     "container string, product_type string, product_category string")
    profile = spark.createDataFrame([(1, [0.5] * 12)], "outlet_id long, profile array<double>")
    near = outlets(spark, {"outlet_id": 1, "sub_channel": " Bar", "pop_f_30_44": 4, "parks": 1})
    out = {(r.outlet_id, r.material_id): r for r in sales.pair_features(labels, products, near, profile).collect()}
    assert len(out) == 3
    known, no_product, no_outlet = out[1, 10], out[1, 11], out[2, 10]
    assert (known.container, known.sub_channel, known.population, known.any_park) == ("Can", "Bar", 4, 1)
    assert (known.first_month_num, known.n_products, known.profile) == (4, 2, [0.5] * 12)
    assert (no_product.container, no_product.ml_size, no_product.sub_channel) == (None, None, "Bar")
    assert (no_outlet.sub_channel, no_outlet.n_products, no_outlet.profile, no_outlet.container) == (None, 1, None, "Can")


def test_scorers_side_by_side(spark):
    df = spark.createDataFrame([(1, 0.9, 0.4), (1, 0.4, 0.4), (0, 0.6, 0.1), (0, 0.1, 0.1)], "label int, a double, b double")
    out = {(r.metric, r.scorer): r.value for r in evaluate.model_comparison(df, ["a", "b"], thresholds=[0.5]).collect()}
    assert out == {("accuracy", "a"): 0.5, ("recall", "a"): 0.5, ("f1", "a"): 0.5,
                   ("accuracy", "b"): 0.5, ("recall", "b"): 0.0, ("f1", "b"): 0.0}
