"""Day-partitioned, key-clustered copies of the trip tables and the queries that prune them.

Spark cannot partition Parquet by an expression, so the copies store the day as
a column (``pickup_date`` / ``dropoff_date``) and the queries filter on it; the
scan then lists and opens only the matching day folders.  Rows are sorted by the
cluster key inside each partition, so Parquet min/max statistics let the scan
skip row groups for key filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.tables import data_files, is_done, mark_done, partition_stats, source_stamp, write_parquet_sized, write_partitioned
from ridelake.session import named_path, scratch_path
from ridelake.sources.tables import read_table, table_path


def day_partitioned_copy(spark: SparkSession, data_dir: str, table: str, day_of: str, day_col: str,
                         cluster_col: str, tiebreak: str) -> str:
    """Path of the copy of ``table`` partitioned by the UTC date of ``day_of`` and clustered
    by ``cluster_col``; written once per version of the source and reused after."""
    source = table_path(data_dir, table)
    path = named_path(spark, "layouts", f"{table}_by_{day_col}_{cluster_col}", source_stamp(spark, source))
    if not is_done(spark, path):
        rows = read_table(spark, data_dir, table).withColumn(day_col, F.to_date(day_of))
        write_partitioned(rows, path, [day_col], [cluster_col], [tiebreak])
        mark_done(spark, path)
    return path


def yellow_by_pickup_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips partitioned by pickup day and clustered by vendor."""
    path = day_partitioned_copy(spark, data_dir, "yellow_trips", "tpep_pickup_datetime", "pickup_date",
                                "VendorID", "tpep_pickup_datetime")
    return spark.read.parquet(path)


def fhv_by_dropoff_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips partitioned by dropoff day and clustered by dispatching base."""
    path = day_partitioned_copy(spark, data_dir, "fhv_trips", "dropoff_datetime", "dropoff_date",
                                "dispatching_base_num", "pickup_datetime")
    return spark.read.parquet(path)


def _date_range(col: str, first: str, last: str) -> F.Column:
    return F.col(col).between(F.lit(dt.date.fromisoformat(first)), F.lit(dt.date.fromisoformat(last)))


def yellow_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions of the day-partitioned yellow table ('YYYYMMDD') with their row counts, largest first."""
    path = day_partitioned_copy(spark, data_dir, "yellow_trips", "tpep_pickup_datetime", "pickup_date",
                                "VendorID", "tpep_pickup_datetime")
    stats = partition_stats(spark, path, "pickup_date")
    return (stats.select(F.date_format("pickup_date", "yyyyMMdd").alias("partition_id"), "total_rows")
            .orderBy(F.col("total_rows").desc(), F.col("partition_id").asc()))


YELLOW_PARTITION_STATS_SQL = """
SELECT strftime(CAST(timezone('UTC', tpep_pickup_datetime) AS DATE), '%Y%m%d') AS partition_id,
       count(*) AS total_rows
FROM yellow_trips GROUP BY 1 ORDER BY total_rows DESC, partition_id
"""


def vendors_in_date_range(spark: SparkSession, data_dir: str, first: str = "2019-06-01",
                          last: str = "2019-06-30") -> DataFrame:
    """Distinct yellow vendors with pickups between two dates, reading only those day partitions."""
    trips = yellow_by_pickup_day(spark, data_dir)
    return trips.filter(_date_range("pickup_date", first, last)).select("VendorID").distinct()


VENDORS_IN_DATE_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'
"""


def vendor_trip_count_range(spark: SparkSession, data_dir: str, vendor: int = 1,
                            first: str = "2019-06-01", last: str = "2020-12-31") -> DataFrame:
    """Trips of one vendor picked up between two dates, over the partitioned, clustered table."""
    trips = yellow_by_pickup_day(spark, data_dir)
    return (trips.filter(_date_range("pickup_date", first, last) & (F.col("VendorID") == vendor))
            .agg(F.count(F.lit(1)).alias("trip_count")))


VENDOR_TRIP_COUNT_RANGE_SQL = """
SELECT count(*) AS trip_count FROM yellow_trips
WHERE VendorID = 1
  AND CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2020-12-31'
"""

#: Bases counted by the partitioned for-hire query.
FHV_BASES = ["B03404", "B00024", "B00030"]


def fhv_partitioned_base_count(spark: SparkSession, data_dir: str, first: str = "2019-01-01",
                               last: str = "2019-03-31", bases: list[str] = FHV_BASES) -> DataFrame:
    """For-hire trips of some bases dropped off between two dates, over the day-partitioned,
    base-clustered copy."""
    trips = fhv_by_dropoff_day(spark, data_dir)
    return (trips.filter(_date_range("dropoff_date", first, last) & F.col("dispatching_base_num").isin(bases))
            .agg(F.count(F.lit(1)).alias("trip_count")))


FHV_PARTITIONED_BASE_COUNT_SQL = """
SELECT count(*) AS trip_count FROM fhv_trips
WHERE CAST(timezone('UTC', dropoff_datetime) AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2019-03-31'
  AND dispatching_base_num IN ('B03404', 'B00024', 'B00030')
"""


# --- what partitioning saves -------------------------------------------------------------------

def unpartitioned_copy(spark: SparkSession, data_dir: str, table: str) -> str:
    """Path of a plain copy of ``table``, written once per version of the source and reused after."""
    path = named_path(spark, "layouts", f"{table}_unpartitioned", source_stamp(spark, table_path(data_dir, table)))
    if not is_done(spark, path):
        read_table(spark, data_dir, table).write.mode("overwrite").parquet(path)
        mark_done(spark, path)
    return path


def opened_files(trips: DataFrame, day: F.Column, first: str, last: str) -> DataFrame:
    """One row per file that a scan of ``trips`` opens, with the file's part of two answers.

    Spark names the file beside every row it reads, so files that the scan leaves out do not
    show.  The range picks the rows inside the aggregates: a filter there would hide opened
    files without a matching row.  Returns size, rows, vendors in the range, and the range's
    trips of vendor 1.
    """
    inside = day.between(F.lit(dt.date.fromisoformat(first)), F.lit(dt.date.fromisoformat(last)))
    return trips.groupBy("_metadata.file_path").agg(
        F.first("_metadata.file_size").alias("size"), F.count(F.lit(1)).alias("rows"),
        F.collect_set(F.when(inside, F.col("VendorID"))).alias("vendors"), F.count_if(inside & (F.col("VendorID") == 1)).alias("vendor_1"))


#: Name, first and last pickup date, and the part of ``opened_files`` that answers the query.
RANGE_QUERIES = (("vendors", "2019-06-01", "2019-06-30", "array_sort(array_distinct(flatten(collect_list(vendors))))"),
                 ("vendor_1_trips", "2019-06-01", "2020-12-31", "array(sum(vendor_1))"))


def measured_queries(spark: SparkSession, layouts: dict[str, str]) -> DataFrame:
    """Both range queries over both layouts: the files and bytes that each opened, and its answer."""
    found = None
    for layout, path in layouts.items():
        trips = spark.read.parquet(path)
        n_files, n_bytes = data_files(spark, path).agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
        for name, first, last, answer in RANGE_QUERIES:
            if layout == "partitioned":
                scan = opened_files(trips.filter(_date_range("pickup_date", first, last)), F.col("pickup_date"), first, last)
            else:
                scan = opened_files(trips, F.to_date("tpep_pickup_datetime"), first, last)
            read = scan.agg(F.count(F.lit(1)).alias("files_read"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes_read"),
                            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_in_files_read"), F.expr(answer).alias("answer"))
            row = read.select(
                F.lit(name).alias("query_name"), F.lit(layout).alias("layout"), F.lit(n_files).cast("bigint").alias("files_total"),
                "files_read", F.lit(n_bytes).cast("bigint").alias("bytes_total"), "bytes_read", "rows_in_files_read", "answer")
            found = row if found is None else found.union(row)
    return found


def partition_pruning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes that two date-range queries open with and without day partitions."""
    layouts = {"unpartitioned": unpartitioned_copy(spark, data_dir, "yellow_trips"),
               "partitioned": day_partitioned_copy(spark, data_dir, "yellow_trips", "tpep_pickup_datetime", "pickup_date",
                                                   "VendorID", "tpep_pickup_datetime")}
    return measured_queries(spark, layouts).drop("answer")


# --- a chosen number of files -------------------------------------------------------------------

def rewritten_evenly(rows: DataFrame, path: str, n_files: int) -> DataFrame:
    """Replace what ``path`` holds by the rows in ``n_files`` equal files, and read them back with their ``file_no``."""
    spark = rows.sparkSession
    write_parquet_sized(rows, path, n_files)
    names = sorted(r[0].rsplit("/", 1)[-1] for r in data_files(spark, path).select("path").collect())
    numbers = spark.createDataFrame(list(enumerate(names, 1)), "file_no int, file_name string")
    back = spark.read.schema(rows.schema).parquet(path).select("*", F.col("_metadata.file_name").alias("file_name"))
    return back.join(numbers, "file_name").select(*rows.columns, "file_no")


def write_fhv_files(spark: SparkSession, data_dir: str, n_files: int = 24) -> DataFrame:
    """All for-hire trips as ``n_files`` evenly filled files, and which file holds each trip."""
    return rewritten_evenly(read_table(spark, data_dir, "fhv_trips"), scratch_path(spark, "fhv_files"), n_files)
