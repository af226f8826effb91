"""Opened files, even files and restated months, each against facts taken from the tables themselves."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from oracle import rows_of_spark, rows_of_sql
from ridelake.plans import lake_layout

IN_RANGE = "SELECT count(*) FROM yellow_trips WHERE CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) BETWEEN DATE '2019-06-01' AND DATE '{}'"


def test_partitioned_queries_open_only_their_days(spark, sf):
    rows = {(r.query_name, r.layout): r for r in lake_layout.partition_pruning_report(spark, sf).collect()}
    assert len(rows) == 4
    total = rows_of_sql(sf, "SELECT count(*) FROM yellow_trips")[0][0]
    for name, last in (("vendors", "2019-06-30"), ("vendor_1_trips", "2020-12-31")):
        plain, days = rows[name, "unpartitioned"], rows[name, "partitioned"]
        assert plain.files_read == plain.files_total and plain.bytes_read == plain.bytes_total and plain.rows_in_files_read == total
        assert days.files_read < days.files_total and days.bytes_read < days.bytes_total
        assert days.rows_in_files_read == rows_of_sql(sf, IN_RANGE.format(last))[0][0]
    assert rows["vendors", "partitioned"].files_read < rows["vendor_1_trips", "partitioned"].files_read


def test_layouts_answer_alike_and_unread_files_do_not_count(spark, tmp_dir):
    """A file without a row in the range counts as opened where nothing rules it out beforehand."""
    trips = spark.sql("""SELECT timestamp'2018-03-01 10:00:00' + make_dt_interval(int(80 * id)) AS tpep_pickup_datetime,
                                int(id % 3) AS VendorID FROM range(12)""").withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    trips.repartition(6).write.parquet(f"{tmp_dir}/plain")
    trips.write.partitionBy("pickup_date").parquet(f"{tmp_dir}/days")
    found = lake_layout.measured_queries(spark, {"unpartitioned": f"{tmp_dir}/plain", "partitioned": f"{tmp_dir}/days"}).collect()
    rows = {(r.query_name, r.layout): r for r in found}
    for name, last in (("vendors", "2019-06-30"), ("vendor_1_trips", "2020-12-31")):
        inside = trips.filter(F.col("pickup_date").between("2019-06-01", last))
        plain, days = rows[name, "unpartitioned"], rows[name, "partitioned"]
        assert plain.answer == days.answer and plain.files_read == plain.files_total == len(glob.glob(f"{tmp_dir}/plain/*.parquet"))
        assert (days.files_total, days.files_read, days.rows_in_files_read) == (12, inside.count(), inside.count())


def test_files_are_even_whatever_repeats(spark, sf, tmp_dir):
    trips = spark.read.parquet(f"{sf}/fhv_trips.parquet").withColumn("SR_Flag", F.lit("1"))
    same = trips.limit(1).crossJoin(spark.range(5000)).drop("id")
    for n_files, rows in ((24, trips), (24, trips), (7, same)):
        back = lake_layout.rewritten_evenly(rows, f"{tmp_dir}/out", n_files)
        sizes = [r["count"] for r in back.groupBy("file_no").count().collect()]
        share = rows.count() / n_files
        assert len(sizes) == n_files == len(glob.glob(f"{tmp_dir}/out/*.parquet"))
        assert all(abs(n - share) <= max(50, share / 10) for n in sizes)
        assert back.dtypes[:-1] == rows.dtypes and rows_of_spark(back.drop("file_no")) == rows_of_spark(rows)
