"""Incremental jobs: booking extracts merged into a current-state table and sales
rows summed per month, both from files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demand_analytics.session import scratch_path
from demand_analytics.sources.tables import read_table, table_path
from demand_analytics.streaming.bookings import BookingStateStream
from demand_analytics.streaming.volumes import MonthlyVolumeStream


def bookings_snapshot_upsert(spark: SparkSession, root: str, target: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Merge the extract files that ``target`` has not seen yet and return the current
    row of every reservation. Running the job again changes nothing."""
    job = BookingStateStream(spark, target or scratch_path(spark, "bookings-current"))
    job.run(table_path(root, "bookings"), files_per_batch)
    return job.current()


def _booking_stream(spark: SparkSession, root: str, workdir: str | None) -> BookingStateStream:
    job = BookingStateStream(spark, workdir or scratch_path(spark, "booking-stream"))
    job.run(table_path(root, "bookings"))
    return job


def bookings_stream_latest_state(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Reservations per current status, from the bookings read as a stream."""
    return _booking_stream(spark, root, workdir).status_counts(read_table(spark, root, "booking_statuses"))


def occupancy_stream_by_night(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Rooms and reservations per property and night, revised as reservations change."""
    return _booking_stream(spark, root, workdir).nights_by_property()


def volume_stream_monthly(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Monthly totals, row counts and distinct outlets per product, from a stream."""
    job = MonthlyVolumeStream(spark, workdir or scratch_path(spark, "volume-stream"))
    job.run(table_path(root, "monthly_volumes"))
    return job.monthly()
