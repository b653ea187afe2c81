"""Booking queries against the DuckDB statements that state their results."""

from __future__ import annotations

import os

import pytest

from demand_analytics.plans import bookings as bk

from oracle import compare

CASES = {
    "parse_booking_dates": (bk.parse_booking_dates, bk.PARSE_BOOKING_DATES_SQL),
    "non_negative_bookings": (bk.non_negative_bookings, bk.NON_NEGATIVE_BOOKINGS_SQL),
    "repair_guest_count": (bk.repair_guest_count, bk.REPAIR_GUEST_COUNT_SQL),
    "valid_bookings_filter": (bk.valid_bookings_filter, bk.VALID_BOOKINGS_FILTER_SQL),
    "sanitize_fares": (bk.sanitize_fares, bk.SANITIZE_FARES_SQL),
    "enrich_bookings": (bk.enrich_bookings, bk.ENRICH_BOOKINGS_SQL),
    "expand_stay_nights": (bk.expand_stay_nights, bk.EXPAND_STAY_NIGHTS_SQL),
    "prorate_booking_revenue": (bk.prorate_booking_revenue, bk.PRORATE_BOOKING_REVENUE_SQL),
    "daily_occupancy": (bk.daily_occupancy, bk.DAILY_OCCUPANCY_SQL),
    "daily_kpis": (bk.daily_kpis, bk.DAILY_KPIS_SQL),
    "period_kpis": (bk.period_kpis, bk.PERIOD_KPIS_SQL),
    "summary_kpis": (bk.summary_kpis, bk.SUMMARY_KPIS_SQL),
    "status_rates": (bk.status_rates, bk.STATUS_RATES_SQL),
    "booking_volume": (bk.booking_volume, bk.BOOKING_VOLUME_SQL),
    "trailing_180_days": (bk.trailing_180_days, bk.TRAILING_180_DAYS_SQL),
    "stay_length_summary": (bk.stay_length_summary, bk.STAY_LENGTH_SUMMARY_SQL),
    "trim_booking_outliers": (bk.trim_booking_outliers, bk.TRIM_BOOKING_OUTLIERS_SQL),
    "kpi_dashboard_job": (bk.kpi_dashboard_job, bk.KPI_DASHBOARD_SQL),
    "property_monthly_kpis": (bk.property_monthly_kpis, bk.PROPERTY_MONTHLY_KPIS_SQL),
}


# With repeated extracts at one snapshot time, which row is first is a free
# choice; the SQL and Spark may pick different ones, so those queries are
# compared only on tables without such ties.
TIE_DEPENDENT = {"kpi_dashboard_job", "property_monthly_kpis"}


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, name, root_name):
    if root_name == "odd" and name in TIE_DEPENDENT:
        pytest.skip("first-row choice among tied extracts is free")
    root = os.path.join(data_root, root_name)
    query, sql = CASES[name]
    ok, detail = compare(query(spark, root), sql, root, digits=4)
    assert ok, detail
