"""Properties that must hold for any input: conservation, disjoint splits,
exact round trips, idempotent merges and agreement with brute force."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from demand_analytics.operators import kpis, series, splits, stays
from demand_analytics.operators.cleaning import parse_booking_dates
from demand_analytics.plans import bookings as bk
from demand_analytics.plans import models, streams
from demand_analytics.session import scratch_path
from demand_analytics.sources.files import read_csv, read_json_records, write_csv, write_json_records
from demand_analytics.sources.tables import SCHEMAS, read_table

D = dt.date


def test_expansion_conserves_room_nights(spark, sf001):
    bookings = parse_booking_dates(read_table(spark, sf001, "bookings"))
    valid = stays.counts_for_kpis(bookings)
    expected = valid.agg(F.sum(F.col("nights").cast("bigint") * F.col("rooms"))).first()[0]
    nights = stays.prorate_revenue(bookings)
    (got_rooms, got_rev) = nights.agg(F.sum("rooms"), F.sum("revenue")).first()
    assert got_rooms == expected
    fare = valid.agg(F.sum("fare")).first()[0]
    assert got_rev == pytest.approx(fare, rel=1e-9)


def test_period_totals_agree(spark, sf001):
    daily = kpis.daily_kpis(parse_booking_dates(read_table(spark, sf001, "bookings")), 735)
    totals = {}
    for freq in ("D", "W", "M"):
        row = kpis.period_kpis(daily, freq).agg(F.sum("room_nights"), F.sum("revenue")).first()
        totals[freq] = (row[0], round(row[1], 4))
    assert totals["D"] == totals["W"] == totals["M"]


def test_daily_occupancy_is_gap_free(spark, sf001):
    occ = bk.daily_occupancy(spark, sf001)
    per = occ.groupBy("property_id").agg(F.count(F.lit(1)).alias("n"), F.min("ds").alias("lo"),
                                         F.max("ds").alias("hi"), F.count_distinct("ds").alias("d"))
    for r in per.collect():
        assert r.n == r.d == (r.hi - r.lo).days + 1


def test_gap_fill_by_month_and_week(spark):
    rows = [(1, D(2020, 1, 31), 5), (1, D(2020, 4, 30), 7), (2, D(2020, 2, 29), 1)]
    df = spark.createDataFrame(rows, "k long, period_end date, v long")
    out = sorted((r.k, r.period_end, r.v) for r in stays.fill_calendar(df, ["k"], ["v"], "period_end", "M").collect())
    assert out == [(1, D(2020, 1, 31), 5), (1, D(2020, 2, 29), 0), (1, D(2020, 3, 31), 0),
                   (1, D(2020, 4, 30), 7), (2, D(2020, 2, 29), 1)]
    weeks = spark.createDataFrame([(D(2020, 1, 5), 1), (D(2020, 1, 26), 2)], "period_end date, v long")
    got = [r.v for r in stays.fill_calendar(weeks, [], ["v"], "period_end", "W").orderBy("period_end").collect()]
    assert got == [1, 0, 0, 2]


def test_random_and_group_splits_are_disjoint_and_stable(spark):
    pairs = spark.range(2000).select((F.col("id") % 97).alias("outlet_id"), F.floor(F.col("id") / 97).alias("material_id"))
    a = splits.random_split(pairs)
    b = splits.random_split(pairs.repartition(7))
    assert a.exceptAll(b).count() == 0
    frac = a.filter("split = 'test'").count() / a.count()
    assert 0.15 < frac < 0.25
    g = splits.group_split(pairs, "material_id")
    mixed = g.groupBy("material_id").agg(F.count_distinct("split").alias("s")).filter("s > 1").count()
    assert mixed == 0


def test_standard_scaling_inverts(spark):
    rows = [(k, D(2020, 1, 1) + dt.timedelta(days=i), float((i * 7 + k) % 11)) for k in (1, 2) for i in range(40)]
    rows.append((3, D(2020, 1, 1), 4.0))
    df = spark.createDataFrame(rows, "k long, ds date, y double")
    scaler = series.fit_standard_scaler(df, "y", ["k"])
    scaled = series.apply_standard_scaler(df, scaler, "y", ["k"])
    back = scaled.withColumn("back", series.invert_standard_scaler(F.col("scaled"), F.col("mean"), F.col("sd")))
    worst = back.filter("k != 3").agg(F.max(F.abs(F.col("back") - F.col("y")))).first()[0]
    assert worst < 1e-9
    assert back.filter("k = 3").first().scaled == 0.0


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up agency rows with padding, doubled quotes, accents, an empty and a null city.
    rows = [(100, "001", "000123", '  Viajes "El Sol"  ', "Cd. Juárez, ", "CH", "MX", None, 5),
            (101, "001", "000124", "Tours, Inc.", "", "JA", "mx ", 14, None),
            (102, "002", "000125", "Línea\nDos", None, None, "XX", None, None)]
    df = spark.createDataFrame(rows, SCHEMAS["agencies"])
    path = str(tmp_path / "agencies")
    write_csv(df, path)
    back = read_csv(spark, path, SCHEMAS["agencies"])
    assert sorted(back.collect()) == sorted(df.collect())


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_agencies_round_trip_matches_table(spark, data_root, root_name):
    from demand_analytics.plans import exchange
    from oracle import compare
    root = os.path.join(data_root, root_name)
    ok, detail = compare(exchange.agencies_csv_roundtrip(spark, root), exchange.AGENCIES_CSV_ROUNDTRIP_SQL, root)
    assert ok, detail


def test_json_records_round_trip(spark, tmp_path):
    rows = [(1, D(2020, 1, 2), float("nan"), 3), (2, None, 2.5, None), (3, D(2021, 12, 31), float("inf"), 1)]
    df = spark.createDataFrame(rows, "booking_id long, check_in date, fare double, rooms int")
    path = str(tmp_path / "records")
    write_json_records(df, path)
    back = {r.booking_id: r for r in read_json_records(spark, path, df.schema).collect()}
    assert back[1].check_in == D(2020, 1, 2) and back[1].fare is None
    assert back[2].check_in is None and back[2].fare == 2.5 and back[2].rooms is None
    assert back[3].fare is None


def test_json_records_take_little_space(spark, tmp_path):
    df = spark.range(20_000).selectExpr("id AS booking_id", "id % 7 AS a_long_column_name", "id % 3 AS another_long_column_name")
    write_json_records(df, str(tmp_path / "records"))
    size = sum(f.stat().st_size for f in (tmp_path / "records").glob("part-*"))
    assert size < 20_000 * 20
    assert read_json_records(spark, str(tmp_path / "records"), df.schema).exceptAll(df).isEmpty()


def test_clustering_reads_few_partitions(spark, tmp_path):
    rows = [(outlet, 1, 202001 + outlet % 12, float(outlet)) for outlet in range(60)]
    spark.createDataFrame(rows, "outlet_id long, material_id long, calmonth int, volume_boxes double").write.parquet(
        str(tmp_path / "monthly_volumes.parquet"))
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        points = models._profiles(spark, str(tmp_path)).persist()
        assert points.count() == 60
        assert points.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        points.unpersist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_snapshot_upsert_is_idempotent(spark, odd):
    target = scratch_path(spark, "upsert-test")
    first = streams.bookings_snapshot_upsert(spark, odd, target=target)
    state = {r.booking_id: (r.snapshot_at, r.status_id) for r in first.collect()}
    raw = read_table(spark, odd, "bookings")
    assert len(state) == raw.select("booking_id").distinct().count()
    again = streams.bookings_snapshot_upsert(spark, odd, target=target)
    assert {r.booking_id: (r.snapshot_at, r.status_id) for r in again.collect()} == state


def test_approximate_neighbours_mostly_agree(spark, sf001):
    exact = {(r.outlet_id, r.material_id): r.predicted for r in bk_models().knn_adoption_exact(spark, sf001).collect()}
    approx = {(r.outlet_id, r.material_id): r.predicted for r in bk_models().knn_adoption_approx(spark, sf001).collect()}
    assert set(approx) == set(exact)
    same = sum(approx[key] == exact[key] for key in exact)
    assert same >= 0.9 * len(exact)


def bk_models():
    from demand_analytics.plans import models
    return models


@pytest.mark.parametrize("name", ["sf0.01"])
def test_trailing_window_holds_181_dates(spark, data_root, name):
    out = bk.trailing_180_days(spark, os.path.join(data_root, name))
    lo, hi = out.agg(F.min("check_in"), F.max("check_in")).first()
    assert (hi - lo).days <= 180


def test_streamed_state_matches_batch_answer(spark, odd):
    from demand_analytics.streaming.bookings import latest_extracts, occupying_nights

    latest = latest_extracts(read_table(spark, odd, "bookings")).select("booking_id", "latest.*")
    expected_status = {r.status_id: r["count"] for r in latest.groupBy("status_id").count().collect()}
    got_status = {r.status_id: r.bookings for r in streams.bookings_stream_latest_state(spark, odd).collect()}
    assert got_status == expected_status
    expected_nights = sorted((tuple(r) for r in occupying_nights(latest).groupBy("property_id", "ds").agg(
        F.sum("rooms"), F.count("*")).collect()), key=str)
    got_nights = sorted((tuple(r) for r in streams.occupancy_stream_by_night(spark, odd).collect()), key=str)
    assert got_nights == expected_nights


def test_streamed_volumes_match_batch_answer(spark, odd):
    from demand_analytics.streaming.volumes import partial_sums

    parts = partial_sums(read_table(spark, odd, "monthly_volumes"))
    expected = sorted(((r.material_id, r.month, round(r.total, 6), r.rows, r.outlets) for r in parts.groupBy(
        "material_id", "month").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows"),
                                    F.count(F.lit(1)).alias("outlets")).collect()), key=str)
    got = sorted(((r.material_id, r.month, round(r.total, 6), r.rows, r.outlets)
                  for r in streams.volume_stream_monthly(spark, odd).collect()), key=str)
    assert got == expected


def test_forecasts_align_to_actuals(spark, sf001):
    from demand_analytics.plans import forecasting
    out = forecasting.forecast_vs_actual(spark, sf001)
    per = out.groupBy("model", "property_id").agg(F.count(F.lit(1)).alias("n"), F.min("step").alias("lo"),
                                                  F.max("step").alias("hi"), F.count("actual").alias("with_actual"))
    rows = per.collect()
    assert {r.model for r in rows} == {"seasonal_regression", "seasonal_arima"}
    for r in rows:
        assert r.lo == 1 and r.hi == r.n <= 90
        assert r.with_actual == r.n


def test_roc_area_matches_rank_statistic(spark):
    from demand_analytics.operators import evaluate
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, size=3000)
    # Rounded scores so that many ties cross the range cuts.
    scores = np.round(rng.normal(labels * 0.7, 1.0), 2)
    df = spark.createDataFrame([(int(y), float(s)) for y, s in zip(labels, scores)], "label int, score double")
    pos, neg = scores[labels == 1], scores[labels == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    expected = wins / (len(pos) * len(neg))
    curve = evaluate.roc_curve(df, buckets=16)
    assert curve.count() == len(set(scores.tolist())) + 1
    (auc,) = {r.auc for r in curve.collect()}
    assert auc == pytest.approx(expected, abs=1e-12)
    last = curve.orderBy("score").first()
    assert (last.fpr, last.tpr) == (1.0, 1.0)
