"""Monthly product volumes from sales rows arriving as a stream.

Rows for any month may arrive at any time, so no watermark closes a month. The state has one
row for each product, month and outlet, from which totals and distinct outlets follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_analytics.functions.dates import parse_month_int
from demand_analytics.sources.tables import SCHEMAS
from demand_analytics.streaming.state import KeyedStream

KEYS = ("material_id", "month", "outlet_id")


def partial_sums(batch: DataFrame) -> DataFrame:
    """Valid rows (month 01-12, volume present) summed per material, month and outlet."""
    rows = batch.select("material_id", "outlet_id", "volume_boxes", parse_month_int("calmonth").alias("month"))
    return (rows.filter(F.col("month").isNotNull() & F.col("volume_boxes").isNotNull()).groupBy(*KEYS)
            .agg(F.sum("volume_boxes").alias("total"), F.count(F.lit(1)).alias("rows")))


class MonthlyVolumeStream:
    def __init__(self, spark: SparkSession, root: str):
        self.partials = KeyedStream(spark, root, partial_sums, KEYS)

    def run(self, source: str, max_files_per_trigger: int | None = None) -> None:
        """Process every file of the table at ``source`` that earlier runs have not processed."""
        self.partials.run(source, SCHEMAS["monthly_volumes"], max_files_per_trigger)

    def monthly(self) -> DataFrame:
        return self.partials.current().groupBy("material_id", "month").agg(
            F.sum("total").alias("total"), F.sum("rows").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("outlets"))
