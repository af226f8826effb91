"""Stream operators on messages built here: golden cases, late data, restarts and routing."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ridelake.schemas import MESSAGE
from ridelake.sources.messages import read_topic_stream
from ridelake.streaming import codecs, jobs
from ridelake.streaming.sinks import DedupAppendTable, drain, rows_dropped_by_watermark, start_query

T0 = dt.datetime(2020, 1, 6, 0, 0, 0)


def msg(topic, key, value, ts, partition=0, offset=0):
    k = None if key is None else str(key).encode()
    v = value if isinstance(value, bytes) else str(value).encode()
    return (topic, k, v, ts, partition, offset)


def test_changelog_golden_cases(spark):
    rows = [msg("rides_json", 75, "{}", T0, 0, 0),
            msg("rides_json", 100, "{}", T0, 1, 0), msg("rides_json", 200, "{}", T0, 2, 0),
            msg("rides_json", 100, "{}", T0, 1, 1)]
    df = spark.createDataFrame(rows, MESSAGE)
    want = [("100", 0, 1), ("100", 1, 2), ("200", 0, 1), ("75", 0, 1)]
    assert sorted(tuple(r) for r in jobs.count_changelog(df).collect()) == want
    assert sorted(tuple(r) for r in jobs.count_changelog(df, bucket=1).collect()) == want


def test_changelog_stream_equals_batch(spark, tmp_dir):
    rows = [msg("rides_json", k, "{}", T0, 0, i) for i, k in enumerate([5, 5, None, 7, 5, None, 7, 5])]
    src = f"{tmp_dir}/src"
    for i in range(0, len(rows), 3):
        spark.createDataFrame(rows[i:i + 3], MESSAGE).coalesce(1).write.mode("append").parquet(src)
    stream = read_topic_stream(spark, src, "rides_json", max_files_per_trigger=1)
    drain(start_query(jobs.count_changelog_stream(stream), f"{tmp_dir}/ck", fmt="parquet",
                      path=f"{tmp_dir}/out", available_now=True))
    got = sorted(map(tuple, spark.read.parquet(f"{tmp_dir}/out").collect()), key=str)
    want = sorted(map(tuple, jobs.count_changelog(spark.createDataFrame(rows, MESSAGE)).collect()), key=str)
    assert got == want


def _ride(vendor, dropoff):
    return json.dumps({"VendorID": str(vendor), "tpep_dropoff_datetime": dropoff.strftime("%Y-%m-%d %H:%M:%S")})


def _pickup(zone, pickup):
    return json.dumps({"PULocationID": zone, "tpep_pickup_datetime": pickup.strftime("%Y-%m-%d %H:%M:%S")})


def test_join_golden_and_bounds(spark):
    s = dt.timedelta(seconds=1)
    rides = spark.createDataFrame([
        msg("rides_json", 75, _ride(1, T0), T0),
        msg("rides_json", 80, _ride(2, T0), T0),
        msg("rides_json", 81, _ride(3, T0), T0),
        msg("rides_json", 82, _ride(4, T0), T0),
    ], MESSAGE)
    pickups = spark.createDataFrame([
        msg("pickup_locations", 75, _pickup(75, T0), T0),
        msg("pickup_locations", 80, _pickup(80, T0 + 659 * s), T0),
        msg("pickup_locations", 80, _pickup(80, T0 + 660 * s), T0),
        msg("pickup_locations", 81, _pickup(81, T0), T0 + 1200 * s),
        msg("pickup_locations", 82, _pickup(82, T0), T0 + 1201 * s),
    ], MESSAGE)
    pairs = jobs.dropoff_pickup_pairs(jobs.rides_by_dropoff(rides), jobs.pickups_by_zone(pickups), watermark=False)
    got = sorted((r.key, r.VendorID, r.pickupTime) for r in pairs.collect())
    assert got == [("75", "1", T0), ("80", "2", T0 + 659 * s), ("81", "3", T0)]


def test_watermark_drops_late_rows_between_batches(spark, tmp_dir):
    src = f"{tmp_dir}/src"
    batches = [[1, 2], [30], [31], [3, 32]]
    off = 0
    for secs in batches:
        rows = []
        for sec in secs:
            rows.append(msg("rides_json", 1, "{}", T0 + dt.timedelta(seconds=sec), 0, off))
            off += 1
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(src)

    def run(watermark, name):
        stream = read_topic_stream(spark, src, "rides_json", max_files_per_trigger=1)
        keyed = stream.select(F.col("key").cast("string").alias("key"), "timestamp")
        counts = jobs.windowed_counts(keyed, "timestamp", ["key"], "10 seconds", watermark=watermark)
        out = jobs.UpsertTable(f"{tmp_dir}/{name}", ["key", "window_start"])
        query = drain(start_query(counts, f"{tmp_dir}/{name}_ck", output_mode="update",
                                  foreach_batch=out.write_batch, available_now=True))
        dropped[name] = rows_dropped_by_watermark(query)
        return {r.window_start.second: r["count"] for r in out.read(spark).collect()}

    dropped = {}
    assert run("5 seconds", "wm") == {0: 2, 30: 3}
    assert run(None, "nowm") == {0: 3, 30: 3}
    assert dropped == {"wm": 1, "nowm": 0}


def test_branch_threshold_and_bad_amounts(spark):
    vals = ['{"total_amount": 39.99}', '{"total_amount": 40.00}', '{"total_amount": null}',
            '{"total_amount": "abc"}', '{"other": 1}', "not json"]
    df = spark.createDataFrame([msg("rides_json", 1, v, T0, 0, i) for i, v in enumerate(vals)], MESSAGE)
    got = [r.target_topic for r in codecs.branch_by_amount(df).orderBy("offset").collect()]
    assert got == ["low_amount", "high_amount", "low_amount", "low_amount", "low_amount", "low_amount"]


def test_ride_event_decoding_and_quarantine(spark):
    vals = ['{"PULocationID": 1, "DOLocationID": 2, "trip_distance": 1.5, "total_amount": "9.5", '
            '"tpep_pickup_datetime": 1578268965891.9}',
            '{"PULocationID": 3, "tpep_pickup_datetime": 1578268965000}',
            '{"PULocationID": 4, "DOLocationID": 2, "trip_distance": 1.5, "total_am',  # truncated on purpose
            '{"DOLocationID": 2, "tpep_pickup_datetime": 1578268965000}',
            '[1, 2]']
    df = spark.createDataFrame([msg("rides", None, v, T0, 0, i) for i, v in enumerate(vals)], MESSAGE)
    good, bad = codecs.split_ride_events(df)
    g = good.orderBy("offset").collect()
    assert [r.offset for r in g] == [0, 1]
    assert g[0].total_amount == 9.5 and g[0].event_timestamp == dt.datetime(2020, 1, 6, 0, 2, 45, 891000)
    assert g[1].DOLocationID is None and g[1].total_amount is None
    assert sorted(r.offset for r in bad.collect()) == [2, 3, 4]


def test_only_finite_numbers_and_whole_objects_count(spark):
    """Values broken on purpose: names of numbers, type suffixes, text after the object."""
    amounts = ['"NaN"', '"50d"', '"Infinity"', "1e999", '"4.5e1"', "50"]
    df = spark.createDataFrame([msg("rides_json", 1, f'{{"total_amount": {v}}}', T0, 0, i) for i, v in enumerate(amounts)], MESSAGE)
    assert [r.target_topic for r in codecs.branch_by_amount(df).orderBy("offset").collect()] == ["low_amount"] * 4 + ["high_amount"] * 2
    ride = '{"PULocationID": %s, "tpep_pickup_datetime": 1578268965000}%s'
    vals = [ride % ("7", ""), ride % ('"NaN"', ""), ride % ("7", " x"), ride % ("7", "}"), ride % ("7", ",{}"), ride % ("7", "  ")]
    good, bad = codecs.split_ride_events(spark.createDataFrame([msg("rides", None, v, T0, 0, i) for i, v in enumerate(vals)], MESSAGE))
    assert sorted(r.offset for r in good.collect()) == [0, 5] and sorted(r.offset for r in bad.collect()) == [1, 2, 3, 4]
    vendors = ['{"vendorId": 4.5}', '{"vendorId": 4.0}', '{"vendorId": "4"}', '{"vendorId": "4"} x']
    good, aside = codecs.conform_versions(spark.createDataFrame([msg("ride_records", 1, v, T0, 0, i) for i, v in enumerate(vendors)], MESSAGE))
    assert [r.offset for r in good.collect()] == [2] and sorted(r.offset for r in aside.collect()) == [0, 1, 3]


def test_delimited_roundtrip_and_short_records(spark):
    trips = spark.createDataFrame(
        [(1, T0, T0 + dt.timedelta(minutes=5), 2, 1.5, 1, 12.25), (None, T0, None, None, 1e8, None, -3.0)],
        "VendorID int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, passenger_count int, "
        "trip_distance double, payment_type int, total_amount double")
    from ridelake.streaming.messages import DELIMITED_VALUE

    msgs = codecs.encode_delimited(trips, DELIMITED_VALUE, "VendorID", "rides_csv")
    values = [r.value.decode() for r in msgs.collect()]
    assert values[0] == "1, 2020-01-06 00:00:00, 2020-01-06 00:05:00, 2, 1.5, 1, 12.25"
    assert values[1] == ", 2020-01-06 00:00:00, , , 100000000.0, , -3.0"
    extra = spark.createDataFrame([msg("rides_csv", 1, "2, 2020-01-06 00:00:00, n/a", T0, 0, 9)], MESSAGE)
    decoded = codecs.decode_delimited(msgs.withColumns({"partition": F.lit(0), "offset": F.lit(0).cast("bigint")})
                                      .unionByName(extra.select(*msgs.columns, "partition", "offset"),
                                                   allowMissingColumns=True))
    rows = decoded.orderBy("offset", "vendor_id").collect()
    short = [r for r in rows if r.offset == 9][0]
    assert short.vendor_id == 2 and short.tpep_dropoff_datetime is None and short.total_amount is None


def test_conform_versions_sets_numeric_vendor_aside(spark):
    vals = ['{"vendor_id": "1", "passenger_count": 2, "trip_distance": 1.0}',
            '{"vendorId": "2", "passenger_count": 1, "trip_distance": 3.5, "pu_location_id": 12}',
            '{"vendorId": "3", "passenger_count": 1, "trip_distance": 3.5, "pu_location_id": null}',
            '{"vendorId": 4, "passenger_count": 1, "trip_distance": 2.0}']
    df = spark.createDataFrame([msg("ride_records", 1, v, T0, 0, i) for i, v in enumerate(vals)], MESSAGE)
    good, aside = codecs.conform_versions(df)
    got = [tuple(r) for r in good.orderBy("offset").collect()]
    assert got == [(0, 0, 1, "1", 2, 1.0, None), (0, 1, 2, "2", 1, 3.5, 12), (0, 2, 2, "3", 1, 3.5, None)]
    assert [r.offset for r in aside.collect()] == [3]


def test_stream_to_table_survives_restart_and_redelivery(spark, tmp_dir):
    src = f"{tmp_dir}/src"
    ev = lambda i: json.dumps({"PULocationID": i, "DOLocationID": 1, "trip_distance": 1.0, "total_amount": 2.0,
                               "tpep_pickup_datetime": 1578268965000 + i})
    first = [msg("rides", None, ev(i), T0, 0, i) for i in range(4)]
    spark.createDataFrame(first + [first[1]], MESSAGE).coalesce(1).write.mode("append").parquet(src)
    table = DedupAppendTable(f"{tmp_dir}/table", ["topic", "partition", "offset"])

    def run():
        stream = read_topic_stream(spark, src, "rides")
        drain(start_query(stream, f"{tmp_dir}/ck", foreach_batch=jobs.ride_events_to_table(table, f"{tmp_dir}/q"),
                          available_now=True))

    run()
    second = [msg("rides", None, ev(i), T0, 0, i) for i in range(3, 6)]  # offset 3 delivered again
    spark.createDataFrame(second, MESSAGE).coalesce(1).write.mode("append").parquet(src)
    run()
    run()
    got = sorted(r.offset for r in table.read(spark).collect())
    assert got == [0, 1, 2, 3, 4, 5]
    assert os.path.isdir(f"{tmp_dir}/ck")


def test_late_rows_match_a_sequential_scan(spark):
    import random

    rng = random.Random(9)
    rows, t = [], T0
    for i in range(300):
        t = t + dt.timedelta(seconds=rng.randint(0, 40))
        event = t - dt.timedelta(seconds=rng.choice([0, 0, 2, 4, 8, 20, 3600]))
        rows.append((i, t, event))
    rows += [rows[40]] * 3 + [rows[41]] * 2  # redelivered copies sit next to their original
    rows.sort(key=lambda r: (r[1], r[0]))
    df = spark.createDataFrame(rows, "offset bigint, record_time timestamp, event_time timestamp")
    got = sorted((r.delay_seconds, r.offset) for r in jobs.late_rows(
        df, "event_time", ["record_time", "offset"], [1, 5, 15], bucket_seconds=60, buckets_per_group=7).collect())
    want = []
    for delay in (1, 5, 15):
        best = None
        for off, _, ev in rows:
            if best is not None and ev < best - dt.timedelta(seconds=delay):
                want.append((delay, off))
            best = ev if best is None else max(best, ev)
    assert got == sorted(want)


def test_upsert_window_counts_survive_restart(spark, tmp_dir):
    src = f"{tmp_dir}/src"
    out = jobs.UpsertTable(f"{tmp_dir}/table", ["key", "window_start"])

    def add(secs, first_offset):
        rows = [msg("rides_json", 1, "{}", T0 + dt.timedelta(seconds=s), 0, first_offset + i) for i, s in enumerate(secs)]
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(src)

    def run():
        stream = read_topic_stream(spark, src, "rides_json", max_files_per_trigger=1)
        keyed = stream.select(F.col("key").cast("string").alias("key"), "timestamp")
        counts = jobs.windowed_counts(keyed, "timestamp", ["key"], "1 minute")
        drain(start_query(counts, f"{tmp_dir}/ck", output_mode="update", foreach_batch=out.write_batch,
                          available_now=True))

    add([1, 2, 3], 0)
    run()
    add([4, 70], 3)
    run()
    run()
    assert {r.window_start.minute: r["count"] for r in out.read(spark).collect()} == {0: 4, 1: 1}


def test_stream_join_finds_pairs_across_batches(spark, tmp_dir):
    src = f"{tmp_dir}/src"
    m = dt.timedelta(minutes=1)
    batches = [
        [msg("rides_json", 40, _ride(1, T0), T0, 0, 0),
         msg("pickup_locations", 41, _pickup(41, T0), T0, 1, 0)],
        [msg("pickup_locations", 40, _pickup(40, T0 + 2 * m), T0 + 15 * m, 1, 1),
         msg("rides_json", 41, _ride(2, T0 + 5 * m), T0 + 19 * m, 0, 1)],
        [msg("rides_json", 42, _ride(3, T0 + 60 * m), T0 + 60 * m, 0, 2)],
        [msg("pickup_locations", 40, _pickup(40, T0 + 3 * m), T0 + 10 * m, 1, 2)],  # 50 minutes behind: may be dropped
    ]
    for rows in batches:
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(src)
    rides = jobs.rides_by_dropoff(read_topic_stream(spark, src, "rides_json", max_files_per_trigger=1))
    pickups = jobs.pickups_by_zone(read_topic_stream(spark, src, "pickup_locations", max_files_per_trigger=1))
    drain(start_query(jobs.dropoff_pickup_pairs(rides, pickups), f"{tmp_dir}/ck", fmt="parquet",
                      path=f"{tmp_dir}/out", available_now=True))
    got = sorted((r.key, r.VendorID, r.pickupTime) for r in spark.read.parquet(f"{tmp_dir}/out").collect())
    must = [("40", "1", T0 + 2 * m), ("41", "2", T0)]
    assert all(p in got for p in must)
    assert set(got) <= set(must + [("40", "1", T0 + 3 * m)])


def test_sinks_start_from_an_empty_batch(spark, tmp_dir):
    table = DedupAppendTable(f"{tmp_dir}/t", ["topic", "partition", "offset"])
    empty = spark.createDataFrame([], "topic string, partition int, offset bigint, v int")
    table.write_batch(empty, 0)
    table.write_batch(spark.createDataFrame([("a", 0, 1, 5), ("a", 0, 1, 5)], empty.schema), 1)
    assert [tuple(r)[:4] for r in table.read(spark).collect()] == [("a", 0, 1, 5)]
    upsert = jobs.UpsertTable(f"{tmp_dir}/u", ["k"])
    upsert.write_batch(spark.createDataFrame([], "k int, n bigint"), 0)
    assert upsert.read(spark).count() == 0


def test_changelog_with_many_copies_of_one_record(spark):
    rows = [msg("rides_json", 9, "{}", T0, 0, 5)] * 50 + [msg("rides_json", 9, "{}", T0, 0, o) for o in (1, 7, 8)]
    df = spark.createDataFrame(rows, MESSAGE)
    got = sorted(tuple(r) for r in jobs.count_changelog(df, bucket=4, chunk=7).collect())
    want = sorted([("9", 1, 1)] + [("9", 5, c) for c in range(2, 52)] + [("9", 7, 52), ("9", 8, 53)])
    assert got == want


def test_changelog_stream_matches_batch_on_lake_records(spark, sf, tmp_dir):
    path = f"{sf}/ride_messages.parquet"
    stream = read_topic_stream(spark, path, "rides_json")
    drain(start_query(jobs.count_changelog_stream(stream), f"{tmp_dir}/ck", fmt="parquet",
                      path=f"{tmp_dir}/out", available_now=True))
    got = sorted(map(tuple, spark.read.parquet(f"{tmp_dir}/out").collect()), key=str)
    want = sorted(map(tuple, jobs.count_changelog(spark.read.parquet(path).filter("topic = 'rides_json'")).collect()),
                  key=str)
    assert got == want and len(got) > 0


def test_keyed_table_stays_small_however_many_batches(spark, tmp_dir):
    """Every batch changes one of five keys; batches run again after a stop change nothing."""
    def batch(i: int):
        return spark.createDataFrame([(i % 5, i)], "k int, n bigint").coalesce(1)

    sizes = []
    for i in range(40):
        # A restart brings a new object every ten batches, and replays the last batch.
        table = jobs.UpsertTable(f"{tmp_dir}/u", ["k"], merge_every=4) if i % 10 == 0 else table
        if i % 10 == 0 and i:
            table.write_batch(batch(i - 1), i - 1)
        table.write_batch(batch(i), i)
        if i in (2, 3, 7, 19, 20, 39):
            assert sorted(map(tuple, table.read(spark).collect())) == sorted({j % 5: j for j in range(i + 1)}.items())
        sizes.append(sum(f.endswith(".parquet") for _, _, files in os.walk(f"{tmp_dir}/u") for f in files))
    assert max(sizes[20:]) <= max(sizes[8:20])


@pytest.mark.parametrize("value", ['{"vendorId": true}', '{"vendorId": {"a": 1}}', '{"vendorId": 7}', '{"vendorId": null}', "[]", "7",
                                   '{"vendorId": "1"}], [{"vendorId": "2"}', '{"vendorId": "1"}, "b": {"vendorId": "2"}', '{"vendorId": "1"} x'])
def test_records_of_no_known_version_are_set_aside(spark, value):
    good, aside = codecs.conform_versions(spark.createDataFrame([msg("ride_records", None, value, T0, 0, 1)], MESSAGE))
    assert good.count() == 0 and aside.count() == 1


@pytest.mark.parametrize("zone,pickup", [(3_000_000_000, 1578268965891), (7, 10**30), (None, 1578268965891)])
def test_ride_events_that_no_column_can_hold_are_set_aside(spark, zone, pickup):
    value = json.dumps({"PULocationID": zone, "tpep_pickup_datetime": pickup})
    two = value + "], [" + json.dumps({"PULocationID": 1, "tpep_pickup_datetime": 1578268965891})
    rows = [msg("rides", None, v, T0, 0, i) for i, v in enumerate([value, two])]
    good, bad = codecs.split_ride_events(spark.createDataFrame(rows, MESSAGE))
    assert good.count() == 0 and bad.count() == 2
