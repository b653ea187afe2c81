"""Current reservation state and nightly occupancy from booking extracts that arrive over time.

Every extract row carries a snapshot time; a reservation's current row is the one with the
latest snapshot, whatever order the extracts come in. Occupancy is counted from the current
rows, so a later cancellation takes its nights back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_analytics.functions.dates import parse_snapshot_ts, parse_yyyymmdd
from demand_analytics.operators.cleaning import CANCELLED_STATUS, NO_SHOW_STATUS
from demand_analytics.sources.tables import SCHEMAS
from demand_analytics.streaming.state import KeyedStream

BOOKINGS = SCHEMAS["bookings"]


def latest_extracts(extracts: DataFrame) -> DataFrame:
    """``booking_id`` and its ``latest`` row: the greatest readable snapshot, ties by the other columns."""
    others = [c for c in BOOKINGS.fieldNames() if c not in ("booking_id", "snapshot_at")]
    return extracts.groupBy("booking_id").agg(
        F.max(F.struct(parse_snapshot_ts("snapshot_at").alias("snapshot_at"), *others)).alias("latest"))


def occupying_nights(current: DataFrame) -> DataFrame:
    """Nights occupied by counting current rows: both stay dates parse,
    check-in before check-out, rooms > 0, not cancelled and not a no-show."""
    ci, co = parse_yyyymmdd("check_in"), parse_yyyymmdd("check_out")
    rows = current.select("property_id", "rooms", "status_id", ci.alias("ci"), co.alias("co")).filter(
        F.col("ci").isNotNull() & F.col("co").isNotNull() & (F.col("ci") < F.col("co")) & (F.col("rooms") > 0)
        & ~F.coalesce(F.col("status_id").isin(CANCELLED_STATUS, NO_SHOW_STATUS), F.lit(False)))
    return rows.select("property_id", F.explode(F.sequence("ci", F.date_sub("co", 1))).alias("ds"), "rooms")


class BookingStateStream:
    """Maintains every reservation's current row under ``root`` from a stream of extract files."""

    def __init__(self, spark: SparkSession, root: str):
        self.state = KeyedStream(spark, root, latest_extracts, ["booking_id"])

    def run(self, source: str, max_files_per_trigger: int | None = None) -> None:
        """Process every file of the table at ``source`` that earlier runs have not processed."""
        self.state.run(source, BOOKINGS, max_files_per_trigger)

    def current(self) -> DataFrame:
        """One row per reservation, in the columns of the extracts with a typed ``snapshot_at``."""
        return self.state.current().select("booking_id", "latest.*").select(*BOOKINGS.fieldNames())

    def status_counts(self, statuses: DataFrame) -> DataFrame:
        """Reservations per current status with the status name (null status kept)."""
        counts = self.current().groupBy("status_id").agg(F.count(F.lit(1)).alias("bookings"))
        return counts.join(statuses.select("status_id", "status_name"), "status_id", "left").select(
            "status_id", "status_name", "bookings")

    def nights_by_property(self) -> DataFrame:
        """Rooms and reservations of every property and night."""
        return occupying_nights(self.current()).groupBy("property_id", "ds").agg(
            F.sum("rooms").alias("rooms"), F.count(F.lit(1)).alias("bookings"))
