"""Table layout, merges, increments, loads and backfills on small rows built here."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from ridelake.operators.tables import (
    first_load_wins, incremental_rows, merge_insert_new, merge_upsert, partition_stats, write_partitioned,
)


def test_insert_only_merge_twice(spark, tmp_dir):
    target = f"{tmp_dir}/t"
    spark.createDataFrame([("a", 1)], "id string, v int").write.parquet(target)
    source = spark.createDataFrame([("a", 9), ("b", 2), ("b", 2)], "id string, v int")
    merge_insert_new(spark, source, target, "id")
    merge_insert_new(spark, source, target, "id")
    got = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert got == [("a", 1), ("b", 2), ("b", 2)]


def test_incremental_rows_strictly_newer(spark):
    t = lambda h, m: dt.datetime(2020, 1, 1, h, m)
    target = spark.createDataFrame([(t(10, 0),)], "ts timestamp")
    source = spark.createDataFrame([(t(9, 59),), (t(10, 0),), (t(10, 1),)], "ts timestamp")
    assert [r[0] for r in incremental_rows(source, target, "ts").collect()] == [t(10, 1)]
    empty = spark.createDataFrame([], "ts timestamp")
    assert incremental_rows(source, empty, "ts").count() == 3
    assert incremental_rows(source, None, "ts").count() == 3


def test_upsert_replaces_and_adds_columns(spark, tmp_dir):
    target = f"{tmp_dir}/t"
    spark.createDataFrame([(1, "a", "m1"), (2, "b", "m1"), (3, "c", "m2")], "k int, v string, p string") \
        .write.partitionBy("p").parquet(target)
    src = spark.createDataFrame([(2, "B", "m1", 1.0), (4, "d", "m2", 2.0)], "k int, v string, p string, extra double")
    merge_upsert(spark, src, target, ["k"], partition_col="p")
    got = sorted(tuple(r) for r in spark.read.option("mergeSchema", "true").parquet(target)
                 .select("k", "v", "extra", "p").collect())
    assert got == [(1, "a", None, "m1"), (2, "B", 1.0, "m1"), (3, "c", None, "m2"), (4, "d", 2.0, "m2")]
    with pytest.raises(ValueError):
        merge_upsert(spark, src.unionByName(src), target, ["k"], partition_col="p")


def test_first_load_wins_equals_sequential_loads(spark):
    rows = [("x", "f1"), ("x", "f1"), ("y", "f1"), ("x", "f2"), ("z", "f2"), ("y", "f3"), ("z", "f3")]
    df = spark.createDataFrame(rows, "id string, f string")
    got = sorted(tuple(r) for r in first_load_wins(df, "id", "f").collect())
    assert got == [("x", "f1"), ("x", "f1"), ("y", "f1"), ("z", "f2")]


def test_partitioned_write_and_stats(spark, tmp_dir):
    df = spark.createDataFrame([(d, v) for d in ("2020-01-01", "2020-01-02") for v in range(3)] + [("2020-01-02", 9)],
                               "day string, v int")
    write_partitioned(df, f"{tmp_dir}/p", ["day"], ["v"], num_partitions=2)
    stats = [tuple(r) for r in partition_stats(spark, f"{tmp_dir}/p", "day").collect()]
    assert [(str(d), n) for d, n in stats] == [("2020-01-02", 4), ("2020-01-01", 3)]


def test_incremental_fact_runs_add_only_newer_trips(spark, tiny, tmp_dir):
    from ridelake.plans import models

    full = models.build_fct_trips(spark, tiny)
    cut = "2020-07-01 00:00:00"
    first = full.filter(F.col("pickup_datetime") < F.lit(cut).cast("timestamp"))
    table = f"{tmp_dir}/fact"
    models.run_fct_trips_incremental(spark, first, table)
    n_first = spark.read.parquet(table).count()
    latest = first.agg(F.max("pickup_datetime")).first()[0]
    newer = full.filter(F.col("pickup_datetime") > F.lit(latest)).count()
    # The new rows carry a column the table does not have yet; it is appended.
    with_note = full.withColumn("note", F.lit("made up for the test"))
    grown = models.run_fct_trips_incremental(spark, with_note, table)
    after = grown.count()
    assert after == n_first + newer and newer > 0
    assert "note" in grown.columns
    assert grown.filter(F.col("note").isNull()).count() == n_first
    assert models.run_fct_trips_incremental(spark, full, table).count() == after
    assert set(models.FCT_TRIPS.fieldNames()) <= set(grown.columns)
    with pytest.raises(Exception):
        models.run_fct_trips_incremental(spark, full.drop("ehail_fee"), table)
