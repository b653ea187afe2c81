"""Exchange formats: agencies as CSV files and cleaned bookings as JSON records
for a serving interface."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demand_analytics.plans.bookings import CLEAN_COLUMNS, cleaned_bookings
from demand_analytics.session import scratch_path
from demand_analytics.sources.files import read_csv, read_json_records, to_json_records, write_csv, write_json_records
from demand_analytics.sources.tables import SCHEMAS, read_table


def agencies_csv_roundtrip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the agencies as CSV and read them back with the declared schema."""
    path = path or scratch_path(spark, "agencies-csv")
    write_csv(read_table(spark, root, "agencies"), path)
    return read_csv(spark, path, SCHEMAS["agencies"]).select("agency_id", "agency_name", "city_name")


def bookings_json_records(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Cleaned bookings as JSON records (dates as ``yyyyMMdd`` text, snapshot as
    ``yyyy-MM-dd HH:mm:ss``, non-finite numbers as null), written as JSON lines
    and read back with the cleaned schema; one record per booking."""
    path = path or scratch_path(spark, "bookings-json")
    clean = cleaned_bookings(spark, root).select(*CLEAN_COLUMNS)
    write_json_records(clean, path)
    back = read_json_records(spark, path, clean.schema)
    return to_json_records(back, "booking_id")


# Reference SQL (DuckDB): the round trip returns the agencies unchanged.
AGENCIES_CSV_ROUNDTRIP_SQL = """
SELECT agency_id, agency_name, city_name FROM agencies
"""
