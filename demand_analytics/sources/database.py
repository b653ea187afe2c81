"""Parallel reads from the operational booking database over JDBC.

Bookings are read in ``num_partitions`` parallel range queries on the booking
id, with the check-in cutoff pushed into the database as a ``WHERE`` clause on
a typed date (never a text comparison). Dimension tables are read whole, with
only the projected columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSION_COLUMNS = {
    "channels": ("channel_id", "channel_code", "channel_name"),
    "properties": ("property_id", "property_code", "property_name", "rooms_total"),
    "agencies": ("agency_id", "agency_name", "city_name", "country_code"),
    "booking_statuses": ("status_id", "status_code", "status_name"),
}


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]) -> tuple[int, int]:
    """The id range used to split the parallel reads (one small query)."""
    row = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                          properties=dict(properties)).first()
    return int(row["LO"] if "LO" in row else row["lo"] or 0), int(row["HI"] if "HI" in row else row["hi"] or 0)


def read_bookings(spark: SparkSession, url: str, cutoff: str, properties: Mapping[str, str],
                  table: str = "bookings", columns: Sequence[str] | None = None, num_partitions: int = 64,
                  check_in_expr: str = "check_in") -> DataFrame:
    """Bookings with check-in before ``cutoff``, read in parallel by id range.

    ``check_in_expr`` is the database expression giving the check-in as a date
    (for text ``yyyyMMdd`` columns, a conversion function of that database).
    """
    cols = ", ".join(columns) if columns else "*"
    query = f"(SELECT {cols} FROM {table} WHERE {check_in_expr} < DATE '{cutoff}') q"
    lo, hi = id_bounds(spark, url, table, "booking_id", properties)
    return spark.read.jdbc(url, query, column="booking_id", lowerBound=lo, upperBound=hi + 1,
                           numPartitions=num_partitions, properties=dict(properties))


def read_dimensions(spark: SparkSession, url: str, properties: Mapping[str, str]) -> dict[str, DataFrame]:
    """The four booking dimensions, projected to the columns the jobs use."""
    out = {}
    for table, cols in DIMENSION_COLUMNS.items():
        out[table] = spark.read.jdbc(url, table, properties=dict(properties)).select(
            *[F.col(c) for c in cols])
    return out
