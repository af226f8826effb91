"""Batch revenue reports over raw green and yellow trips."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.relational import union_common_columns
from ridelake.session import named_path, prepare
from ridelake.sources.tables import read_table, utc_timestamps

#: Amount columns summed by the monthly revenue job, in report order.
MONTHLY_SUM_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                       "improvement_surcharge", "total_amount", "congestion_surcharge"]
_SUM_ALIASES = ["fare", "extra", "mta_tax", "tip_amount", "tolls_amount",
                "improvement_surcharge", "total_amount", "congestion_surcharge"]


def _standard_times(df: DataFrame, service: str) -> DataFrame:
    prefix = "lpep" if service == "green" else "tpep"
    return df.withColumnsRenamed({f"{prefix}_pickup_datetime": "pickup_datetime",
                                  f"{prefix}_dropoff_datetime": "dropoff_datetime"})


def trips_union(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Raw green and yellow trips on their shared columns, tagged 'green' / 'yellow'."""
    return union_common_columns({"green": _standard_times(green, "green"),
                                 "yellow": _standard_times(yellow, "yellow")})


def exact_mean(col: str, scale: int = 3) -> F.Column:
    """Mean of the non-null values from an exact sum (64-bit integers for whole numbers,
    decimals otherwise), so it does not depend on the order partitions are combined in."""
    exact = F.col(col).cast("bigint") if scale == 0 else F.col(col).cast(f"decimal(38,{scale})")
    return F.sum(exact).cast("double") / F.count(col)


def monthly_revenue(trips: DataFrame) -> DataFrame:
    """Per pickup zone id, month and service: eight amount sums and two averages."""
    sums = [F.sum(c).alias(f"revenue_monthly_{a}") for c, a in zip(MONTHLY_SUM_COLUMNS, _SUM_ALIASES)]
    return (trips.groupBy(F.col("PULocationID").alias("revenue_zone"),
                          F.date_trunc("month", "pickup_datetime").alias("revenue_month"),
                          "service_type")
            .agg(*sums,
                 exact_mean("passenger_count", 0).alias("avg_monthly_passenger_count"),
                 exact_mean("trip_distance").alias("avg_monthly_trip_distance")))


def run_monthly_revenue_job(spark: SparkSession, input_green: str, input_yellow: str, output: str,
                            n_files: int | None = None, warehouse_table: str | None = None,
                            warehouse_format: str | None = None) -> DataFrame:
    """The batch revenue job: read both inputs, build the report, replace ``output``.

    ``n_files`` fixes the number of output files (no single-file default).  The
    report may also be written to a warehouse table through a connector format.
    """
    prepare(spark)  # months are UTC months
    green = utc_timestamps(spark.read.parquet(input_green))
    yellow = utc_timestamps(spark.read.parquet(input_yellow))
    report = monthly_revenue(trips_union(green, yellow))
    out = report.coalesce(n_files) if n_files else report
    out.write.mode("overwrite").parquet(output)
    if warehouse_table and warehouse_format:
        report.write.format(warehouse_format).option("table", warehouse_table).mode("overwrite").save()
    return spark.read.parquet(output)


def report_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Stable folder of a report built from ``data_dir``; each run replaces it."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return named_path(spark, "reports", f"{name}_{key}")


def monthly_revenue_by_zone_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per pickup zone id and service over all raw trips, written as Parquet."""
    return run_monthly_revenue_job(spark, f"{data_dir}/green_trips.parquet",
                                   f"{data_dir}/yellow_trips.parquet",
                                   report_path(spark, "monthly_revenue_by_zone_id", data_dir))


MONTHLY_REVENUE_BY_ZONE_ID_SQL = """
WITH trips AS (
  SELECT PULocationID, lpep_pickup_datetime AS pickup_datetime, passenger_count, trip_distance,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, 'green' AS service_type FROM green_trips
  UNION ALL
  SELECT PULocationID, tpep_pickup_datetime, passenger_count, trip_distance,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, 'yellow' FROM yellow_trips)
SELECT PULocationID AS revenue_zone,
       date_trunc('month', timezone('UTC', pickup_datetime)) AS revenue_month,
       service_type,
       sum(fare_amount) AS revenue_monthly_fare, sum(extra) AS revenue_monthly_extra,
       sum(mta_tax) AS revenue_monthly_mta_tax, sum(tip_amount) AS revenue_monthly_tip_amount,
       sum(tolls_amount) AS revenue_monthly_tolls_amount,
       sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       sum(total_amount) AS revenue_monthly_total_amount,
       sum(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
       CAST(sum(CAST(passenger_count AS BIGINT)) AS DOUBLE) / count(passenger_count)
         AS avg_monthly_passenger_count,
       CAST(sum(CAST(trip_distance AS DECIMAL(38,3))) AS DOUBLE) / count(trip_distance) AS avg_monthly_trip_distance
FROM trips GROUP BY 1, 2, 3
"""


def trips_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per service in the raw green and yellow union."""
    green = read_table(spark, data_dir, "green_trips").select(F.lit("green").alias("service_type"))
    yellow = read_table(spark, data_dir, "yellow_trips").select(F.lit("yellow").alias("service_type"))
    return green.unionByName(yellow).groupBy("service_type").agg(F.count(F.lit(1)).alias("trip_count"))


TRIPS_PER_SERVICE_SQL = """
SELECT 'green' AS service_type, count(*) AS trip_count FROM green_trips
UNION ALL SELECT 'yellow', count(*) FROM yellow_trips
"""

#: Hourly reports keep pickups from this instant on.
HOURLY_FROM = "2020-01-01 00:00:00"


def hourly_revenue(trips: DataFrame, pickup_col: str, since: str = HOURLY_FROM,
                   amount_alias: str = "amount", count_alias: str = "number_records") -> DataFrame:
    """Revenue and trip count per pickup hour and zone, for pickups at or after ``since``.

    The map-and-reduce form of the same report names its columns revenue and
    count; pass them as the aliases.  Partial aggregation plays the reducer's part.
    """
    return (trips.filter(F.col(pickup_col) >= F.lit(since).cast("timestamp"))
            .groupBy(F.date_trunc("hour", pickup_col).alias("hour"), F.col("PULocationID").alias("zone"))
            .agg(F.sum("total_amount").alias(amount_alias), F.count(F.lit(1)).alias(count_alias)))


def _hourly_reports(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    reports = {}
    for service, pickup in (("green", "lpep_pickup_datetime"), ("yellow", "tpep_pickup_datetime")):
        trips = read_table(spark, data_dir, f"{service}_trips")
        path = f"{out_dir}/{service}"
        hourly_revenue(trips, pickup).write.mode("overwrite").parquet(path)
        reports[service] = spark.read.parquet(path)
    return reports


def hourly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue per pickup zone for each service from 2020 on; one report folder per service."""
    reports = _hourly_reports(spark, data_dir, report_path(spark, "hourly_zone_revenue", data_dir))
    return reports["green"].withColumn("service_type", F.lit("green")).unionByName(
        reports["yellow"].withColumn("service_type", F.lit("yellow"))
    ).select("service_type", "hour", "zone", "amount", "number_records")


HOURLY_ZONE_REVENUE_SQL = """
SELECT 'green' AS service_type, date_trunc('hour', timezone('UTC', lpep_pickup_datetime)) AS hour,
       PULocationID AS zone, sum(total_amount) AS amount, count(*) AS number_records
FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMPTZ '2020-01-01 00:00:00+00' GROUP BY 2, 3
UNION ALL
SELECT 'yellow', date_trunc('hour', timezone('UTC', tpep_pickup_datetime)), PULocationID,
       sum(total_amount), count(*)
FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMPTZ '2020-01-01 00:00:00+00' GROUP BY 2, 3
"""


def green_yellow_side_by_side(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Full outer join of the hourly reports on (hour, zone), then zone names by inner lookup."""
    g = green.select("hour", "zone", F.col("amount").alias("green_amount"),
                     F.col("number_records").alias("green_number_records"))
    y = yellow.select("hour", "zone", F.col("amount").alias("yellow_amount"),
                      F.col("number_records").alias("yellow_number_records"))
    both = g.join(y, ["hour", "zone"], "full")
    z = zones.select("locationid", "borough", F.col("zone").alias("zone_name"), "service_zone")
    named = both.join(z, both["zone"] == z["locationid"], "inner")
    return named.select("hour", "green_amount", "green_number_records", "yellow_amount",
                        "yellow_number_records", "borough", F.col("zone_name").alias("zone"),
                        "service_zone")


def hourly_revenue_green_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow hourly revenue side by side per zone, with zone names; written as Parquet."""
    out_dir = report_path(spark, "hourly_revenue_green_yellow", data_dir)
    reports = _hourly_reports(spark, data_dir, out_dir)
    joined = green_yellow_side_by_side(reports["green"], reports["yellow"],
                                       read_table(spark, data_dir, "zones"))
    joined.write.mode("overwrite").parquet(f"{out_dir}/joined")
    return spark.read.parquet(f"{out_dir}/joined")


HOURLY_REVENUE_GREEN_YELLOW_SQL = """
WITH g AS (
  SELECT date_trunc('hour', timezone('UTC', lpep_pickup_datetime)) AS hour, PULocationID AS zone,
         sum(total_amount) AS amount, count(*) AS n
  FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMPTZ '2020-01-01 00:00:00+00' GROUP BY 1, 2),
y AS (
  SELECT date_trunc('hour', timezone('UTC', tpep_pickup_datetime)) AS hour, PULocationID AS zone,
         sum(total_amount) AS amount, count(*) AS n
  FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMPTZ '2020-01-01 00:00:00+00' GROUP BY 1, 2),
j AS (
  SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.zone, y.zone) AS zone,
         g.amount AS green_amount, g.n AS green_number_records,
         y.amount AS yellow_amount, y.n AS yellow_number_records
  FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone)
SELECT j.hour, green_amount, green_number_records, yellow_amount, yellow_number_records,
       z.borough, z.zone, z.service_zone
FROM j JOIN zones z ON j.zone = z.locationid
"""


def hourly_green_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly green revenue per pickup zone from 2020 on, with columns hour, zone, revenue, count.

    The same report as the green half of ``hourly_zone_revenue`` in the layout of
    the map-and-reduce job: partial aggregation on each task does the reducer's work.
    """
    trips = read_table(spark, data_dir, "green_trips", ["lpep_pickup_datetime", "PULocationID", "total_amount"])
    out = hourly_revenue(trips, "lpep_pickup_datetime", amount_alias="revenue", count_alias="count")
    return out.withColumn("count", F.col("count").cast("int"))


HOURLY_GREEN_REVENUE_SQL = """
SELECT date_trunc('hour', timezone('UTC', lpep_pickup_datetime)) AS hour, PULocationID AS zone,
       sum(total_amount) AS revenue, CAST(count(*) AS INTEGER) AS count
FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMPTZ '2020-01-01 00:00:00+00' GROUP BY 1, 2
"""
