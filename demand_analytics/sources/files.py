"""File sinks and sources: Parquet stages, CSV exchange files and JSON records.

All writers go through Spark's committers, so a task lost mid-write is retried
without leaving partial files in the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write ``df`` as Parquet; rerunning replaces the previous output."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def parquet_roundtrip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Save a stage and read it back: the reread plan starts from the files."""
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header, UTF-8, inner quotes doubled, no trimming.

    Null is written as an empty field and empty text as ``""`` so the two stay
    distinct on reading.
    """
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` (or any RFC 4180 file with a header,
    optionally starting with a byte-order mark) with a declared schema."""
    options = dict(CSV_OPTIONS)
    options["mode"] = "FAILFAST"
    # An unquoted empty field is null and a quoted one (``""``) is empty text.
    # The parser reports the first as ``nullValue`` and the second as
    # ``emptyValue``, so on reading they must differ: null gets a marker that
    # cannot occur in text and empty text stays empty.
    options["nullValue"] = "\u0000"
    options["emptyValue"] = ""
    return spark.read.schema(schema).options(**options).csv(path)


def _json_ready(df: DataFrame, date_format: str = "yyyyMMdd",
                ts_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Dates and timestamps as text, non-finite floating values as null."""
    cols = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if dtype == "date":
            c = F.date_format(c, date_format)
        elif dtype.startswith("timestamp"):
            c = F.date_format(c, ts_format)
        elif dtype in ("double", "float"):
            c = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
        cols.append(c.alias(name))
    return df.select(*cols)


def to_json_records(df: DataFrame, key: str | None = None, date_format: str = "yyyyMMdd",
                    ts_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """One JSON object per row with every column present (null as JSON null)."""
    ready = _json_ready(df, date_format, ts_format)
    record = F.to_json(F.struct(*[F.col(c) for c in ready.columns]), {"ignoreNullFields": "false"})
    return ready.select(*([key] if key else []), record.alias("record"))


#: Most records in one file of JSON lines.
JSON_RECORDS = 500_000


def write_json_records(df: DataFrame, path: str, date_format: str = "yyyyMMdd",
                       ts_format: str = "yyyy-MM-dd HH:mm:ss") -> None:
    """JSON lines, nulls kept as explicit ``null`` fields.

    Every record repeats the column names, so files are compressed. A reader cannot split
    them, which is why each holds a bounded number of records.
    """
    (_json_ready(df, date_format, ts_format).write.mode("overwrite").option("ignoreNullFields", "false")
     .option("compression", "gzip").option("maxRecordsPerFile", JSON_RECORDS).json(path))


def read_json_records(spark: SparkSession, path: str, schema: T.StructType,
                      date_format: str = "yyyyMMdd", ts_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Read JSON lines written by ``write_json_records`` back to ``schema``."""
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.DateType, T.TimestampType,
                                                                         T.TimestampNTZType)) else f.dataType)
        for f in schema.fields])
    raw = spark.read.schema(text_schema).option("mode", "FAILFAST").json(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = F.to_date(c, date_format)
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = F.to_timestamp_ntz(c, F.lit(ts_format))
        elif isinstance(f.dataType, T.TimestampType):
            c = F.to_timestamp(c, ts_format)
        cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def parse_json_records(records: DataFrame, column: str, schema: T.StructType) -> DataFrame:
    """Parse a column holding a JSON array of objects into rows of ``schema``."""
    return records.select(F.inline(F.from_json(F.col(column), T.ArrayType(schema))))
