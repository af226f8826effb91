"""Reports over high-volume for-hire trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.scalars import base_id, concat_label, duration_seconds
from ridelake.operators.relational import top_k
from ridelake.sources.csv import external_table
from ridelake.sources.tables import read_table, table_path


def _day_bounds(day: str) -> tuple[F.Column, F.Column]:
    start = dt.date.fromisoformat(day)
    end = start + dt.timedelta(days=1)
    return (F.lit(f"{start} 00:00:00").cast("timestamp"), F.lit(f"{end} 00:00:00").cast("timestamp"))


def trips_on_day(trips: DataFrame, day: str, ts_col: str = "pickup_datetime") -> DataFrame:
    """Rows whose ``ts_col`` falls on the UTC date ``day``, as a range the scan can push down."""
    lo, hi = _day_bounds(day)
    return trips.filter((F.col(ts_col) >= lo) & (F.col(ts_col) < hi))


def fhv_trips_on_day(spark: SparkSession, data_dir: str, day: str = "2020-02-15") -> DataFrame:
    """Count for-hire trips that started on one calendar day."""
    trips = read_table(spark, data_dir, "fhv_trips", ["pickup_datetime"])
    return trips_on_day(trips, day).agg(F.count(F.lit(1)).alias("trip_count"))


FHV_TRIPS_ON_DAY_SQL = """
SELECT count(*) AS trip_count FROM fhv_trips
WHERE CAST(timezone('UTC', pickup_datetime) AS DATE) = DATE '2020-02-15'
"""


def max_duration_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest for-hire trip of every pickup day, in elapsed seconds (days without one left out)."""
    trips = read_table(spark, data_dir, "fhv_trips", ["pickup_datetime", "dropoff_datetime"])
    return (trips.groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.max(duration_seconds("pickup_datetime", "dropoff_datetime")).alias("max_duration_seconds"))
            .filter(F.col("max_duration_seconds").isNotNull()))


MAX_DURATION_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date,
       max(epoch(dropoff_datetime)::BIGINT - epoch(pickup_datetime)::BIGINT) AS max_duration_seconds
FROM fhv_trips GROUP BY 1 HAVING max_duration_seconds IS NOT NULL
"""


def longest_trip_days(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` pickup days whose longest trip is longest, in elapsed seconds."""
    per_day = max_duration_by_day(spark, data_dir)
    return top_k(per_day, [F.col("max_duration_seconds").desc(), F.col("pickup_date").asc()], k)


def longest_trip_days_minutes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The same ranking in fractional minutes, top ``k``."""
    trips = read_table(spark, data_dir, "fhv_trips", ["pickup_datetime", "dropoff_datetime"])
    per_day = (trips.groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
               .agg(F.max(duration_seconds("pickup_datetime", "dropoff_datetime") / 60).alias("max_duration_minutes"))
               .filter(F.col("max_duration_minutes").isNotNull()))
    return top_k(per_day, [F.col("max_duration_minutes").desc(), F.col("pickup_date").asc()], k)


LONGEST_TRIP_DAYS_SQL = """
SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date,
       max(epoch(dropoff_datetime)::BIGINT - epoch(pickup_datetime)::BIGINT) AS max_duration_seconds
FROM fhv_trips GROUP BY 1 HAVING max_duration_seconds IS NOT NULL
ORDER BY max_duration_seconds DESC, pickup_date ASC LIMIT 5
"""


def top_dispatching_bases(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` dispatching bases with the most trips (exact text; null is a group)."""
    trips = read_table(spark, data_dir, "fhv_trips", ["dispatching_base_num"])
    counts = trips.groupBy("dispatching_base_num").agg(F.count(F.lit(1)).alias("trip_count"))
    return top_k(counts, [F.col("trip_count").desc(), F.col("dispatching_base_num").asc_nulls_last()], k)


TOP_DISPATCHING_BASES_SQL = """
SELECT dispatching_base_num, count(*) AS trip_count FROM fhv_trips GROUP BY 1
ORDER BY trip_count DESC, dispatching_base_num ASC NULLS LAST LIMIT 5
"""


def zone_pair_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per 'pickup name / dropoff name' pair; an unknown or null id makes the pair null.

    Trips are first counted per (pickup id, dropoff id) map-side, so the zone
    lookups join a few thousand id pairs instead of every trip.
    """
    by_ids = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n"))
    z = zones.select("locationid", "zone")
    pu = z.select(F.col("locationid").alias("pu_id"), F.col("zone").alias("pu_zone"))
    do = z.select(F.col("locationid").alias("do_id"), F.col("zone").alias("do_zone"))
    named = (by_ids.join(pu, by_ids["PULocationID"] == pu["pu_id"], "left")
             .join(do, by_ids["DOLocationID"] == do["do_id"], "left"))
    pairs = named.select(concat_label("pu_zone", "do_zone", sep=" / ").alias("pu_do_pair"), "n")
    return pairs.groupBy("pu_do_pair").agg(F.sum("n").alias("trip_count"))


def top_zone_pairs(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most common pickup / dropoff zone-name pairs among for-hire trips."""
    trips = read_table(spark, data_dir, "fhv_trips", ["PULocationID", "DOLocationID"])
    counts = zone_pair_counts(trips, read_table(spark, data_dir, "zones"))
    return top_k(counts, [F.col("trip_count").desc(), F.col("pu_do_pair").asc_nulls_last()], k)


TOP_ZONE_PAIRS_SQL = """
SELECT pz.zone || ' / ' || dz.zone AS pu_do_pair, count(*) AS trip_count
FROM fhv_trips t
LEFT JOIN zones pz ON t.PULocationID = pz.locationid
LEFT JOIN zones dz ON t.DOLocationID = dz.locationid
GROUP BY 1 ORDER BY trip_count DESC, pu_do_pair ASC NULLS LAST LIMIT 5
"""


def base_id_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded base id for every for-hire trip, with pickup and dropoff dates and zone ids."""
    trips = read_table(spark, data_dir, "fhv_trips")
    return trips.select(base_id("dispatching_base_num").alias("base_id"),
                        F.to_date("pickup_datetime").alias("pickup_date"),
                        F.to_date("dropoff_datetime").alias("dropoff_date"),
                        "PULocationID", "DOLocationID")


BASE_ID_CODES_SQL = """
WITH t AS (
  SELECT TRY_CAST(substr(dispatching_base_num, 2) AS BIGINT) AS n, pickup_datetime, dropoff_datetime,
         PULocationID, DOLocationID FROM fhv_trips)
SELECT CASE WHEN n IS NULL THEN NULL
            ELSE (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END)
                 || lpad(lower(to_hex(n)), CAST(greatest(3, length(to_hex(n))) AS INTEGER), '0') END AS base_id,
       CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date,
       CAST(timezone('UTC', dropoff_datetime) AS DATE) AS dropoff_date,
       PULocationID, DOLocationID
FROM t
"""


def fhv_external_table_counts(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Trips and distinct dispatching bases of one year's files, over a table defined on the files in place."""
    table = external_table(spark, "fhv_tripdata_external", table_path(data_dir, "fhv_trips"))
    rows = table.filter(F.col("source_file").contains(f"_{year}-"))
    return rows.agg(F.count(F.lit(1)).alias("trip_count"),
                    F.count_distinct("dispatching_base_num").alias("distinct_bases"))


FHV_EXTERNAL_TABLE_COUNTS_SQL = """
SELECT count(*) AS trip_count, count(DISTINCT dispatching_base_num) AS distinct_bases
FROM fhv_trips WHERE source_file LIKE '%\\_2019-%' ESCAPE '\\'
"""


LONGEST_TRIP_DAYS_MINUTES_SQL = """
SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date,
       max((epoch(dropoff_datetime)::BIGINT - epoch(pickup_datetime)::BIGINT) / 60.0) AS max_duration_minutes
FROM fhv_trips GROUP BY 1 HAVING max_duration_minutes IS NOT NULL
ORDER BY max_duration_minutes DESC, pickup_date ASC LIMIT 10
"""
