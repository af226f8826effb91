"""Stream programs with several outputs, restarts and late rides.  All messages are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from oracle import assert_same
from ridelake.schemas import MESSAGE
from ridelake.streaming import programs

START = dt.datetime(2020, 1, 6, 8, tzinfo=dt.timezone.utc)
CASES = [(programs.ride_stream_program, programs.RIDE_STREAM_PROGRAM_SQL), (programs.zone_pickup_streaks, programs.ZONE_PICKUP_STREAKS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("table", ["sf", "odd"])
def test_matches_sql(spark, request, table, job, sql):
    folder = request.getfixturevalue(table)
    assert_same(job(spark, folder), folder, sql)


def send(spark, path: str, topic: str, values: list[tuple[int, str]]) -> None:
    rows = [(topic, None, v.encode(), START, 0, offset) for offset, v in values]
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(path)


def ride(zone: int, seconds: int) -> str:
    at = int((START + dt.timedelta(seconds=seconds)).timestamp() * 1000)
    return json.dumps({"PULocationID": zone, "DOLocationID": 1, "trip_distance": 1.0, "total_amount": 9.5, "tpep_pickup_datetime": at})


def vendor_ride(vendor: int, minute: int) -> str:
    return f"{vendor}, 2020-01-06 08:{minute:02d}:00, 2020-01-06 09:00:00, 1, 2.0, 1, 10.0"


def test_restarted_program_publishes_only_what_is_new(spark, tmp_dir):
    source = f"{tmp_dir}/in"
    send(spark, source, "rides_csv", [(i, vendor_ride(1 + i % 2, i)) for i in range(10)])

    def run():
        return {r.output_name: (r.rows_out, r.trips) for r in programs.run_vendor_program(spark, source, f"{tmp_dir}/out", "1 second").collect()}

    first = run()
    assert first["rides"] == (10, 10) and first["vendor_counts"] == (2, 10) and first["windowed_counts"][1] == 20
    assert run() == first
    send(spark, source, "rides_csv", [(10, vendor_ride(7, 3))])
    later = run()
    assert later["rides"] == (11, 11) and later["vendor_counts"] == (3, 11)
    assert later["windowed_counts"] == (first["windowed_counts"][0] + 2, 22)


def test_streaks_do_not_depend_on_order_or_batches(spark, tmp_dir):
    """300 seconds belong to a streak and 301 do not; the last file joins two streaks."""
    rides = [(1, 0), (1, 300), (1, 601), (1, 601), (2, 0), (2, 290), (2, 870), (3, 50), (2, 580)]
    expected = {(1, 0, 600, 2), (1, 601, 901, 2), (2, 0, 1170, 4), (3, 50, 350, 1)}
    for case, seed in enumerate((None, 1, 2)):
        order = list(enumerate(rides))
        if seed:
            random.Random(seed).shuffle(order)
        source = f"{tmp_dir}/in{case}"
        for part in (order[:4], order[4:8], order[8:]):
            send(spark, source, "rides", [(i, ride(*r)) for i, r in part])
        found = programs.run_pickup_streaks(spark, source, f"{tmp_dir}/out{case}", max_files_per_trigger=1 if seed != 2 else None)
        assert {(r.PULocationID, int(r.streak_start.timestamp() - START.timestamp()), int(r.streak_end.timestamp() - START.timestamp()), r.num_trips)
                for r in found.collect()} == expected


def test_replayed_batches_are_reported_and_not_stored_twice(spark, tmp_dir):
    failed = set()

    def fail_once(batch_id: int) -> None:
        if batch_id != 1 and batch_id not in failed:
            failed.add(batch_id)
            raise RuntimeError("stopped after the write, as the test asks")

    source = f"{tmp_dir}/in"
    job = programs.RideTableJob(spark, source, f"{tmp_dir}/out", fail_once)
    parts = [[(0, ride(1, 0)), (1, ride(1, 5)), (1, ride(1, 5))], [(2, ride(2, 0))], [(3, "no ride")], [(1, ride(1, 5)), (4, ride(3, 1))]]
    for part in parts:
        send(spark, source, "rides", part)
        try:
            job.run()
        except Exception as stopped:
            assert "as the test asks" in str(stopped)
            job.run()
    found = [tuple(r) for r in job.restarts().orderBy("restart_no").collect()]
    day = START.date()
    assert found == [(1, day, 1, 2, 2), (2, day, 1, 0, 3), (3, day, 1, 1, 4)]
    assert job.rides().count() == 4
