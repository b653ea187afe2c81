"""Integer codes for text columns, fitted once and reused on new rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fit_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Number each column's distinct values 0, 1, 2, ... in order of their code points.

    Spaces at the ends of values are ignored and null gets no code. Returns the table
    ``(column, value, code)``, which can be stored and applied to other rows.
    """
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.trim(c).alias("value")) for c in columns]))
                       .alias("v")).select("v.*").where("value is not null").distinct()
    return values.withColumn("code", F.row_number().over(Window.partitionBy("column").orderBy("value")) - 1)


def apply_codes(df: DataFrame, codes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_code`` for each column; a value without a code is an error, null stays null."""
    out = df
    for c in columns:
        own = codes.where(F.col("column") == c).select(F.col("value").alias("_value"), F.col("code").alias(f"{c}_code"))
        message = F.concat(F.lit(f"unknown {c}: "), F.trim(c))
        out = out.join(own, F.trim(F.col(c)) == F.col("_value"), "left").drop("_value").withColumn(
            f"{c}_code", F.when(F.col(c).isNull() | F.col(f"{c}_code").isNotNull(), F.col(f"{c}_code"))
            .otherwise(F.raise_error(message).cast("int")))
    return out
