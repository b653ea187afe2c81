"""Run tracking and model storage as plain tables.

A training run appends long rows ``(run_id, model, kind, name, step, value)``
to one Parquet table: parameters (as text), metrics and per-step forecasts.
Fitted per-series scalers and coefficient models are stored as Parquet tables
keyed by series, so scoring is a join and a reload is a read.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_LOG_SCHEMA = "run_id string, model string, kind string, name string, step int, value double, text string"


def new_run_id() -> str:
    return uuid.uuid4().hex[:16]


def params_rows(spark: SparkSession, run_id: str, model: str, params: Mapping) -> DataFrame:
    rows = [(run_id, model, "param", str(k), None, None, str(v)) for k, v in sorted(params.items())]
    return spark.createDataFrame(rows, RUN_LOG_SCHEMA)


def metric_rows(run_id: str, metrics: DataFrame, model_col: str = "model", metric_col: str = "metric",
                value_col: str = "value") -> DataFrame:
    return metrics.select(F.lit(run_id).alias("run_id"), F.col(model_col).alias("model"),
                          F.lit("metric").alias("kind"), F.col(metric_col).alias("name"),
                          F.lit(None).cast("int").alias("step"), F.col(value_col).cast("double").alias("value"),
                          F.lit(None).cast("string").alias("text"))


def forecast_rows(run_id: str, forecasts: DataFrame, model_col: str = "model", step_col: str = "step",
                  value_col: str = "yhat", date_col: str = "ds") -> DataFrame:
    return forecasts.select(F.lit(run_id).alias("run_id"), F.col(model_col).alias("model"),
                            F.lit("forecast").alias("kind"), F.lit("yhat").alias("name"),
                            F.col(step_col).cast("int").alias("step"), F.col(value_col).cast("double").alias("value"),
                            F.date_format(date_col, "yyyy-MM-dd").alias("text"))


def append_run(log: DataFrame, path: str) -> None:
    """Append rows to the run table; earlier runs stay untouched."""
    log.select(*[c.split()[0] for c in RUN_LOG_SCHEMA.split(", ")]).write.mode("append").parquet(path)


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(path)


def save_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
