"""Status versions of reservations from their extracts, in whatever order these arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demand_analytics.functions.dates import parse_snapshot_ts


def observed_statuses(extracts: DataFrame) -> DataFrame:
    """``booking_id``, ``seen_at`` and ``status_id``: the status that each extract time shows.

    Rows without a readable time are left out. Where rows of one time differ, the greatest
    status counts, null being lowest. The result is the same for repeated rows.
    """
    seen = extracts.select("booking_id", parse_snapshot_ts("snapshot_at").alias("seen_at"), "status_id")
    return seen.where("seen_at is not null").groupBy("booking_id", "seen_at").agg(F.max("status_id").alias("status_id"))


def status_versions(observed: DataFrame) -> DataFrame:
    """One row for each stretch of time in which a reservation kept its status.

    Versions count from 1 in order of time. ``valid_to`` is the start of the next version and
    null for the last one, so every moment since the first extract has exactly one status.
    """
    own = Window.partitionBy("booking_id").orderBy("seen_at")
    merged = observed.groupBy("booking_id", "seen_at").agg(F.max("status_id").alias("status_id"))
    starts = merged.withColumn("_starts", (F.row_number().over(own) == 1) | ~F.col("status_id").eqNullSafe(
        F.lag("status_id").over(own))).where("_starts")
    return starts.select("booking_id", F.row_number().over(own).alias("version"), "status_id", F.col("seen_at").alias("valid_from"),
                         F.lead("seen_at").over(own).alias("valid_to"))
