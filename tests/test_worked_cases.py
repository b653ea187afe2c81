"""Small hand-built inputs with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demand_analytics.operators import cleaning, evaluate, kpis, sales, series, stays

D = dt.date


def _approx(x, digits=4):
    return round(float(x), digits)


@pytest.fixture
def kpi_bookings(spark):
    # Four bookings from January 2020 with capacity 10: a 3-night stay from a
    # Saturday, a cancelled night, a no-show night and a zero-night row.
    rows = [
        (1, D(2020, 1, 4), 3, 2, 600.0, 9),
        (2, D(2020, 1, 5), 1, 1, 150.0, 2),
        (3, D(2020, 1, 9), 1, 1, 90.0, 3),
        (4, D(2020, 1, 9), 0, 1, 50.0, 9),
    ]
    return spark.createDataFrame(rows, "booking_id long, check_in date, nights int, rooms int, fare double, "
                                       "status_id long")


def test_daily_rooms_and_revenue(kpi_bookings):
    daily = {r.ds: (r.room_nights, _approx(r.revenue)) for r in kpis.daily_kpis(kpi_bookings, 10).collect()}
    assert daily == {D(2020, 1, 4): (2, 200.0), D(2020, 1, 5): (3, 350.0), D(2020, 1, 6): (2, 200.0),
                     D(2020, 1, 9): (1, 90.0)}


def test_weekly_and_monthly_kpis(kpi_bookings):
    daily = kpis.daily_kpis(kpi_bookings, 10)
    weeks = {r.period_end: r for r in kpis.period_kpis(daily, "W", 10).collect()}
    w1, w2 = weeks[D(2020, 1, 5)], weeks[D(2020, 1, 12)]
    assert (w1.room_nights, _approx(w1.occupancy_pct), _approx(w1.adr), _approx(w1.revpar)) == (5, 7.1429, 110.0, 7.8571)
    assert (w2.room_nights, _approx(w2.occupancy_pct), _approx(w2.adr), _approx(w2.revpar)) == (3, 4.2857, 96.6667, 4.1429)
    (m,) = kpis.period_kpis(daily, "M", 10).collect()
    assert (m.period_end, m.room_nights, _approx(m.occupancy_pct), _approx(m.adr), _approx(m.revpar)) == (
        D(2020, 1, 31), 8, 2.5806, 105.0, 2.7097)


def test_daily_periods_fill_empty_days_with_zero(kpi_bookings):
    days = kpis.period_kpis(kpis.daily_kpis(kpi_bookings, 10), "D", 10).orderBy("period_end").collect()
    assert [r.room_nights for r in days] == [2, 3, 2, 0, 0, 1]


def test_summary_and_status_rates(spark, kpi_bookings):
    (s,) = kpis.summary_kpis(kpi_bookings, 10).collect()
    assert (s.bookings, s.room_nights, s.span_days) == (3, 8, 6)
    assert (_approx(s.occupancy_pct), _approx(s.adr), _approx(s.revpar), _approx(s.mean_nights)) == (
        13.3333, 105.0, 14.0, 1.6667)
    statuses = spark.createDataFrame([(2, " Cancelled "), (3, "NO SHOW"), (9, "checked out")],
                                     "status_id long, status_name string")
    (r,) = kpis.status_rates(kpi_bookings, statuses).collect()
    assert (r.rows, _approx(r.cancel_pct), _approx(r.no_show_pct)) == (3, 33.3333, 33.3333)


def test_summary_of_nothing_is_zeros(spark):
    empty = spark.createDataFrame([], "booking_id long, check_in date, nights int, rooms int, fare double")
    (s,) = kpis.summary_kpis(empty, 10).collect()
    assert (s.bookings, s.room_nights, s.span_days, s.occupancy_pct, s.adr, s.revpar, s.mean_nights) == (
        0, 0, 0, 0.0, 0.0, 0.0, 0.0)


def test_dedupe_runs_before_validity_filter(spark):
    rows = [(7, "2021-01-01 00:00:00", 1, 1, 1, 1, -1), (7, "2021-02-01 00:00:00", 1, 1, 0, 1, 2)]
    df = spark.createDataFrame(rows, "booking_id long, snapshot_at string, guests int, adults int, "
                                     "children int, nights int, rooms int")
    assert cleaning.filter_non_negative(cleaning.dedupe_first(df)).count() == 0
    assert cleaning.dedupe_latest(df).collect()[0].rooms == 2


def test_null_snapshot_sorts_last(spark):
    rows = [(1, None, 5), (1, "2022-03-01 10:00:00", 6), (1, "garbage", 7)]
    df = spark.createDataFrame(rows, "booking_id long, snapshot_at string, rooms int")
    assert [r.rooms for r in cleaning.dedupe_first(df).collect()] == [6]


def test_trim_outliers_bounds(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "x int")
    kept, bounds = cleaning.trim_outliers(df, ["x"], pct=0.5)
    (b,) = bounds.collect()
    assert (b.lo, b.hi) == (1.75, 4.75)
    assert sorted(r.x for r in kept.collect()) == [2, 3]
    kept_a, _ = cleaning.trim_outliers(df, ["x"], pct=0.5, approximate=True)
    assert kept_a.count() >= 1


def test_repair_guest_count(spark):
    df = spark.createDataFrame([(1, 2, 1), (5, 2, 1), (None, 1, 1), (1, None, 0)],
                               "guests int, adults int, children int")
    assert [r.guests for r in cleaning.repair_guest_count(df).collect()] == [3, 5, None, 1]


def test_normalize_city_keys(spark):
    df = spark.createDataFrame([(1, " Cd. Juárez, "), (2, "cd juarez"), (3, None), (4, "")],
                               "agency_id long, city_name string")
    out = {r.agency_id: r.city_key for r in cleaning.normalize_city(df, {"CD.JUÁREZ": "JUAREZ"}).collect()}
    assert out[1] == "JUAREZ"
    assert out[3] is None


def test_valid_bookings_filter(spark):
    rows = [(1, 0, 9, D(2020, 1, 1), D(2020, 1, 2)), (2, 1, 2, None, D(2020, 1, 2)),
            (3, 1, 2, D(2020, 1, 1), D(2020, 1, 2)), (4, 1, None, None, None), (5, None, 2, D(2020, 1, 1), None)]
    df = spark.createDataFrame(rows, "booking_id long, rooms int, status_id long, check_in date, check_out date")
    assert sorted(r.booking_id for r in cleaning.filter_valid_bookings(df).collect()) == [3, 4]


def test_expand_stays_drops_reversed_and_empty(spark):
    rows = [(1, D(2020, 1, 1), D(2020, 1, 3), 2), (2, D(2020, 1, 5), D(2020, 1, 5), 1),
            (3, D(2020, 1, 9), D(2020, 1, 7), 1), (4, None, D(2020, 1, 7), 1)]
    df = spark.createDataFrame(rows, "booking_id long, check_in date, check_out date, rooms int")
    out = sorted((r.booking_id, r.ds) for r in stays.expand_stays(df).collect())
    assert out == [(1, D(2020, 1, 1)), (1, D(2020, 1, 2))]


def test_interpolate_linear(spark):
    rows = [(i, D(2020, 1, 1 + i), v) for i, v in enumerate([None, 1.0, None, 3.0, None])]
    df = spark.createDataFrame(rows, "i int, ds date, y double")
    out = [r.y for r in series.interpolate_linear(df, "y").orderBy("ds").collect()]
    assert out == [None, 1.0, 2.0, 3.0, 3.0]


def test_warmup_then_interpolate(spark):
    rows = [(D(2020, 1, 1) + dt.timedelta(days=i), None if i < 30 else 60.0) for i in range(31)]
    df = spark.createDataFrame(rows, "ds date, lag_1 double")
    out = [r.lag_1 for r in series.impute_warmup(df, ["lag_1"]).orderBy("ds").collect()]
    assert out == [0.0] * 25 + [10.0, 20.0, 30.0, 40.0, 50.0, 60.0]


def test_sliding_windows_and_expanding_split(spark):
    rows = [(D(2019, 2, 13) + dt.timedelta(days=i), float(i)) for i in range(390)]
    df = spark.createDataFrame(rows, "ds date, rooms double")
    samples = series.sliding_windows(df, ["rooms"], "rooms", window=60, horizon=90)
    first = samples.filter("sample = 0").collect()[0]
    assert [v[0] for v in first.features] == [float(i) for i in range(60)]
    assert first.target == 149.0
    split = series.expanding_split(samples, 6)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 207, "test": 34}


def _months(spark, *ym):
    rows = [(1, 10, D(y, m, 1)) for y, m in ym]
    return spark.createDataFrame(rows, "outlet_id long, material_id long, month_start date")


def test_opening_streak_across_year_end(spark):
    rows = _months(spark, (2020, 11), (2020, 12), (2021, 1), (2021, 2), (2021, 3))
    assert sales.opening_streak_label(rows).collect()[0].label == 1


def test_opening_streak_repeated_month_fails(spark):
    rows = _months(spark, (2021, 1), (2021, 1), (2021, 2), (2021, 3), (2021, 4), (2021, 5))
    assert sales.opening_streak_label(rows).collect()[0].label == 0


def test_later_streak(spark):
    rows = _months(spark, (2021, 1), (2021, 3), (2021, 6), (2021, 7), (2021, 8))
    assert sales.later_streak_label(rows).collect()[0].label == 1
    rows = _months(spark, (2021, 1), (2021, 2), (2021, 3), (2021, 5), (2021, 7))
    assert sales.later_streak_label(rows).collect()[0].label == 0


def test_forecast_errors(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 16.0)], "actual double, predicted double")
    (r,) = evaluate.forecast_errors(df).collect()
    assert (_approx(r.mae), _approx(r.rmse), _approx(r.wmape)) == (3.0, 3.1623, 0.2)


def test_roc_auc(spark):
    df = spark.createDataFrame([(0, 0.2), (1, 0.3), (0, 0.6), (1, 0.9)], "label int, score double")
    areas = {r.auc for r in evaluate.roc_curve(df).collect()}
    assert areas == {0.75}
    (b,) = evaluate.binned_auc(df, bins=1000).collect()
    assert abs(b.auc - 0.75) < 1e-9


def test_threshold_sweep_precision_when_nothing_predicted(spark):
    df = spark.createDataFrame([(0, 0.05), (1, 0.05)], "label int, score double")
    sweep = {round(r.threshold, 1): r for r in evaluate.threshold_sweep(df).collect()}
    assert sweep[0.9].precision == 1.0
    assert sweep[0.9].recall == 0.0
