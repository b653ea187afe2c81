"""Declared schemas of the raw tables and a reader that enforces them.

Each table lives as ``<root>/<name>.parquet``. Reading checks that every declared
column is present (a missing column is an error, not a silent null) and casts each
to its declared type, so downstream operators never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _I, _S, _D, _DT = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POPULATION_BANDS = ["00_04", "05_09", "10_14", "15_19", "20_24", "25_29", "30_44", "45_59", "60_74", "75_up"]
SCHOOL_COLUMNS = ["schools_preschool", "schools_primary", "schools_secondary", "schools_high", "schools_college"]
AMENITY_COLUMNS = ["parks", "supermarkets", "hospitals", "places_of_worship"]
POPULATION_COLUMNS = [f"pop_{sex}_{band}" for band in POPULATION_BANDS for sex in ("f", "m")]

SCHEMAS: dict[str, T.StructType] = {
    "bookings": _schema(
        ("booking_id", _L), ("snapshot_at", _S), ("booked_on", _L), ("check_in", _S),
        ("registered_on", _S), ("check_out", _S), ("guests", _I), ("adults", _I),
        ("children", _I), ("nights", _I), ("rooms", _I), ("fare", _D), ("property_id", _L),
        ("channel_id", _L), ("agency_id", _L), ("status_id", _L), ("program_id", _L),
        ("package_id", _L), ("segment_id", _L), ("room_type_id", _L), ("origin_country_id", _L),
    ),
    "properties": _schema(
        ("property_id", _L), ("property_code", _S), ("property_name", _S), ("rooms_total", _I),
        ("class_id", _L), ("franchise", _S),
    ),
    "channels": _schema(("channel_id", _L), ("channel_code", _S), ("channel_name", _S)),
    "booking_statuses": _schema(("status_id", _L), ("status_code", _S), ("status_name", _S)),
    "agencies": _schema(
        ("agency_id", _L), ("hotel_code", _S), ("agency_code", _S), ("agency_name", _S),
        ("city_name", _S), ("state_code", _S), ("country_code", _S), ("state_id", _L),
        ("seller_id", _L),
    ),
    "holiday_calendar": _schema(("holiday_date", _DT), ("holiday_name", _S)),
    "products": _schema(
        ("material_id", _L), ("ml_size", _D), ("container", _S), ("product_type", _S),
        ("product_category", _S), ("brand_group", _S), ("flavor", _S), ("size_label", _S),
        ("returnability", _S),
    ),
    "outlets": _schema(
        ("outlet_id", _L), ("sub_channel", _S),
        *[(c, _I) for c in SCHOOL_COLUMNS + AMENITY_COLUMNS + POPULATION_COLUMNS],
        ("households", _I), ("households_with_car", _I),
    ),
    "monthly_volumes": _schema(
        ("outlet_id", _L), ("material_id", _L), ("calmonth", _I), ("volume_boxes", _D),
    ),
}

BOOKING_DIMENSIONS = ("channels", "properties", "agencies", "booking_statuses")


class MissingColumnsError(ValueError):
    """A table lacks columns that its declared schema requires."""


def require_columns(df: DataFrame, columns, table: str = "input") -> None:
    """Raise when any of ``columns`` is absent from ``df``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} is missing required columns: {missing}")


def conform(df: DataFrame, schema: T.StructType, table: str = "input") -> DataFrame:
    """Select the declared columns in declared order, cast to declared types."""
    require_columns(df, schema.fieldNames(), table)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and conform it to the declared schema.

    Only the columns a query later uses are read: the projection is pushed into
    the Parquet scan by column pruning.
    """
    df = spark.read.parquet(table_path(root, name))
    return conform(df, SCHEMAS[name], name)


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
