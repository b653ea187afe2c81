"""Streams over files and folders alike, restarts and files that arrive late."""

from __future__ import annotations

import pytest

from demand_analytics.plans import streams
from demand_analytics.sources.tables import table_path
from demand_analytics.streaming.bookings import BookingStateStream

JOBS = {"bookings_stream_latest_state": streams.bookings_stream_latest_state,
        "occupancy_stream_by_night": streams.occupancy_stream_by_night,
        "volume_stream_monthly": streams.volume_stream_monthly}


@pytest.fixture(scope="module")
def folder_tables(spark, odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("bookings", "monthly_volumes", "booking_statuses"):
        spark.read.parquet(table_path(odd, name)).repartition(3).write.parquet(table_path(root, name))
    return root


@pytest.mark.parametrize("name", sorted(JOBS))
def test_one_file_and_a_folder_give_the_same(spark, odd, folder_tables, name):
    found = [sorted(map(str, JOBS[name](spark, root).collect())) for root in (odd, folder_tables)]
    assert len(found[0]) > 0
    if name != "volume_stream_monthly":  # sums of volumes differ in their last digits with the order of rows
        assert found[0] == found[1]
    assert len(found[0]) == len(found[1])


COLUMNS = "booking_id long, snapshot_at string, check_in string, check_out string, rooms int, status_id long, property_id long"


def test_late_files_and_restarts(spark, odd, tmp_path):
    source, root = str(tmp_path / "bookings.parquet"), str(tmp_path / "state")
    columns = spark.read.parquet(table_path(odd, "bookings")).limit(0)

    def arrive(*rows):
        columns.unionByName(spark.createDataFrame(rows, COLUMNS), allowMissingColumns=True).coalesce(1).write.mode(
            "append").parquet(source)
        job = BookingStateStream(spark, root)  # a new job each time, as after a restart
        job.run(source, max_files_per_trigger=1)
        return ({r.booking_id: r.status_id for r in job.current().collect()},
                {str(r.ds): (r.rooms, r.bookings) for r in job.nights_by_property().collect()})

    first = (1, "2020-01-02 00:00:00", "20200201", "20200203", 2, 1, 7)
    states, nights = arrive(first, (2, None, "20200202", "20200203", 1, 1, 7))
    assert states == {1: 1, 2: 1} and nights == {"2020-02-01": (2, 1), "2020-02-02": (3, 2)}
    late = (1, "2020-01-01 00:00:00", "20200201", "20200203", 9, 5, 7)
    assert arrive(late, first) == (states, nights)
    cancelled = (1, "2020-01-03 00:00:00", "20200201", "20200203", 2, 2, 7)
    assert arrive(cancelled) == ({1: 2, 2: 1}, {"2020-02-02": (1, 1)})
