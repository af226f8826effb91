"""Warehouse models: staging, union, dedup, star schema and the monthly zone revenue report.

The models are chained functions, so a whole chain is one Catalyst plan; a table
is written only where a model is materialized.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.scalars import code_to_label, duration_minutes, safe_cast, surrogate_key
from ridelake.operators.quality import enforce_contract
from ridelake.operators.relational import (
    dedup_keep_first, join_lookup_default, join_zone_names, union_with_defaults,
)
from ridelake.operators.tables import incremental_rows, merge_upsert, partition_values
from ridelake.plans.revenue import exact_mean
from ridelake.schemas import FCT_TRIPS, MONEY, VENDOR_NAMES, ZONES
from ridelake.session import named_path, prepare
from ridelake.sources.csv import load_seed
from ridelake.sources.tables import read_table, table_path

_DEC = MONEY.simpleString()
_AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
            "improvement_surcharge", "total_amount"]

#: Development runs keep only pickups in this half-open range.
DEV_WINDOW = ("2019-01-01 00:00:00", "2019-02-01 00:00:00")


def _dev_filter(df: DataFrame, dev_window: tuple[str, str] | None) -> DataFrame:
    if not dev_window:
        return df
    lo, hi = dev_window
    return df.filter((F.col("pickup_datetime") >= F.lit(lo).cast("timestamp"))
                     & (F.col("pickup_datetime") < F.lit(hi).cast("timestamp")))


def stg_yellow(raw: DataFrame, dev_window: tuple[str, str] | None = None) -> DataFrame:
    """Rename and type raw yellow trips; drop rows without a vendor (all casts strict)."""
    staged = raw.filter(F.col("VendorID").isNotNull()).select(
        F.col("VendorID").cast("int").alias("vendor_id"),
        F.col("RatecodeID").cast("int").alias("rate_code_id"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("tpep_pickup_datetime").cast("timestamp").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").cast("timestamp").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance").cast(_DEC).alias("trip_distance"),
        *[F.col(c).cast(_DEC).alias(c) for c in _AMOUNTS],
        F.col("payment_type").cast("int").alias("payment_type"),
    )
    return _dev_filter(staged, dev_window)


def stg_green(raw: DataFrame, dev_window: tuple[str, str] | None = None) -> DataFrame:
    """Rename and type raw green trips; drop rows without a vendor.

    Rate code, trip type and payment type are converted leniently (a bad value
    becomes null); every other conversion is strict.
    """
    staged = raw.filter(F.col("VendorID").isNotNull()).select(
        F.col("VendorID").cast("int").alias("vendor_id"),
        safe_cast("RatecodeID", "int").alias("rate_code_id"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("lpep_pickup_datetime").cast("timestamp").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").cast("timestamp").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance").cast(_DEC).alias("trip_distance"),
        *[F.col(c).cast(_DEC).alias(c) for c in _AMOUNTS],
        safe_cast("payment_type", "int").alias("payment_type"),
        safe_cast("trip_type", "int").alias("trip_type"),
        F.col("ehail_fee").cast(_DEC).alias("ehail_fee"),
    )
    return _dev_filter(staged, dev_window)


#: Column order of the unioned trips.
UNIONED_COLUMNS = ["vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
                   "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
                   "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
                   "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type"]


def trips_unioned(green_staged: DataFrame, yellow_staged: DataFrame) -> DataFrame:
    """Bag union tagged 'Green' / 'Yellow'; yellow gets trip_type 1 and ehail_fee 0."""
    return union_with_defaults(
        {"Green": green_staged, "Yellow": yellow_staged}, UNIONED_COLUMNS,
        defaults={"Yellow": {"trip_type": F.lit(1).cast("int"), "ehail_fee": F.lit(0).cast(_DEC)}})


#: Natural key of a trip: one row is kept per value.
TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

INT_TRIPS_COLUMNS = ["trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
                     "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
                     "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax",
                     "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
                     "payment_type", "payment_type_description"]


def int_trips_model(unioned: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Keep the earliest-dropoff row per natural key, add the trip id and the payment label."""
    coded = unioned.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0)))
    ordered = coded.select(*TRIP_KEY, "dropoff_datetime",
                           *[c for c in INT_TRIPS_COLUMNS if c not in TRIP_KEY
                             and c not in ("trip_id", "dropoff_datetime", "payment_type_description")])
    kept = dedup_keep_first(ordered, TRIP_KEY, ["dropoff_datetime"])
    labelled = join_lookup_default(kept, payment_types, "payment_type", "payment_type",
                                   "description", "payment_type_description")
    return labelled.withColumn("trip_id", surrogate_key(TRIP_KEY)).select(*INT_TRIPS_COLUMNS)


def fct_trips_model(int_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip fact: zone names for both ends and the trip duration, in the 27-column contract order."""
    with_pu = join_zone_names(int_trips, zones, "pickup_location_id", "pickup")
    with_do = join_zone_names(with_pu, zones, "dropoff_location_id", "dropoff")
    fact = with_do.withColumn("trip_duration_minutes",
                              duration_minutes("pickup_datetime", "dropoff_datetime"))
    return fact.select(*FCT_TRIPS.fieldNames())


def fct_trips_from_raw(green: DataFrame, yellow: DataFrame, payment_types: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip fact straight from raw trips; a filter on pickup time reaches the raw scans."""
    unioned = trips_unioned(stg_green(green), stg_yellow(yellow))
    return fct_trips_model(int_trips_model(unioned, payment_types), zones)


def dim_zones_model(zones: DataFrame) -> DataFrame:
    """Zone dimension: the lookup with its id renamed to location_id."""
    return zones.select(F.col("locationid").cast("int").alias("location_id"), "borough", "zone", "service_zone")


def dim_vendors_model(fct: DataFrame) -> DataFrame:
    """Vendors seen in the fact with their names."""
    return (fct.select("vendor_id").distinct()
            .withColumn("vendor_name", code_to_label("vendor_id", VENDOR_NAMES)))


def monthly_zone_revenue_model(fct: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone name and service."""
    sums = {"fare": "fare_amount", "extra": "extra", "mta_tax": "mta_tax", "tip_amount": "tip_amount",
            "tolls_amount": "tolls_amount", "ehail_fee": "ehail_fee",
            "improvement_surcharge": "improvement_surcharge", "total_amount": "total_amount"}
    return (fct.groupBy(F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone"),
                        F.trunc(F.to_date("pickup_datetime"), "month").alias("revenue_month"),
                        "service_type")
            .agg(*[F.sum(c).cast(_DEC).alias(f"revenue_monthly_{a}") for a, c in sums.items()],
                 F.count(F.lit(1)).alias("total_monthly_trips"),
                 exact_mean("passenger_count", 0).alias("avg_monthly_passenger_count"),
                 exact_mean("trip_distance").alias("avg_monthly_trip_distance")))


# --- jobs over the lake tables ---------------------------------------------------------------

def stg_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow trips."""
    return stg_yellow(read_table(spark, data_dir, "yellow_trips"))


def stg_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged green trips."""
    return stg_green(read_table(spark, data_dir, "green_trips"))


def int_trips_unioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged green and yellow trips in one bag."""
    return trips_unioned(stg_green_trips(spark, data_dir), stg_yellow_trips(spark, data_dir))


def int_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated trips with trip id and payment label."""
    return int_trips_model(int_trips_unioned(spark, data_dir), read_table(spark, data_dir, "payment_types"))


def build_fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip fact built in full from the raw tables, checked against its contract."""
    fact = fct_trips_model(int_trips(spark, data_dir), read_table(spark, data_dir, "zones"))
    enforce_contract(fact, FCT_TRIPS)
    return fact


def write_fct_trips(fact: DataFrame, path: str) -> DataFrame:
    """Check the contract, then replace the fact table at ``path``."""
    enforce_contract(fact, FCT_TRIPS)
    fact.write.mode("overwrite").parquet(path)
    return fact.sparkSession.read.parquet(path)


def _table_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Stable location of a model table built from ``data_dir``; each run replaces it."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return named_path(spark, "tables", f"{name}_{key}")


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip fact table (first, full run), written under its enforced contract."""
    return write_fct_trips(build_fct_trips(spark, data_dir), _table_path(spark, "fct_trips", data_dir))


def run_fct_trips_incremental(spark: SparkSession, source_fact: DataFrame, table_path: str,
                              lookback_seconds: int = 0, append_new_columns: bool = True) -> DataFrame:
    """One incremental run: upsert by trip_id the rows picked up after the table's latest pickup.

    An absent or empty table is a first run.  The declared columns must be present
    with their types; new source columns are appended to the table schema (older
    rows read them as null) unless ``append_new_columns`` is False.  Rerunning
    with the same source adds nothing.
    """
    enforce_contract(source_fact, FCT_TRIPS, allow_new_columns=append_new_columns)
    candidates = incremental_rows(source_fact, _latest_partition(spark, table_path), "pickup_datetime",
                                  lookback_seconds)
    staged = candidates.withColumn(FACT_PARTITION, F.date_format("pickup_datetime", "yyyy-MM"))
    merge_upsert(spark, staged, table_path, ["trip_id"], partition_col=FACT_PARTITION)
    return spark.read.option("mergeSchema", "true").parquet(table_path).drop(FACT_PARTITION)


#: Storage partition of the incremental fact table.  It follows from trip_id (which
#: hashes the pickup time), so an upsert rewrites only the months its rows fall in.
FACT_PARTITION = "pickup_month"


def _latest_partition(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest month of the fact table (enough to find its latest pickup), or None."""
    months = [m for m in partition_values(spark, table_path, FACT_PARTITION) if not m.startswith("__")]
    if not months:
        return None
    return spark.read.parquet(f"{table_path}/{FACT_PARTITION}={max(months)}")


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone dimension, from the zone lookup loaded as a typed seed."""
    prepare(spark)
    return dim_zones_model(load_seed(spark, table_path(data_dir, "zones"), ZONES))


def dim_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor dimension over the trip fact."""
    return dim_vendors_model(build_fct_trips(spark, data_dir))


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue report per pickup zone name and service; the report table is replaced."""
    report = monthly_zone_revenue_model(build_fct_trips(spark, data_dir))
    path = _table_path(spark, "monthly_zone_revenue", data_dir)
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- the same models in DuckDB SQL, to check the Spark plans against -------------------------

_STG_YELLOW_CTE = """
stg_yellow AS (
  SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
         CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
         timezone('UTC', tpep_pickup_datetime) AS pickup_datetime,
         timezone('UTC', tpep_dropoff_datetime) AS dropoff_datetime,
         store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
         CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
         CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount, CAST(extra AS DECIMAL(18,3)) AS extra,
         CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
         CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount,
         CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
         CAST(total_amount AS DECIMAL(18,3)) AS total_amount, CAST(payment_type AS INTEGER) AS payment_type
  FROM yellow_trips WHERE VendorID IS NOT NULL)"""

_STG_GREEN_CTE = """
stg_green AS (
  SELECT CAST(VendorID AS INTEGER) AS vendor_id, TRY_CAST(RatecodeID AS INTEGER) AS rate_code_id,
         CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
         timezone('UTC', lpep_pickup_datetime) AS pickup_datetime,
         timezone('UTC', lpep_dropoff_datetime) AS dropoff_datetime,
         store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
         CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
         CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount, CAST(extra AS DECIMAL(18,3)) AS extra,
         CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
         CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount,
         CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
         CAST(total_amount AS DECIMAL(18,3)) AS total_amount, TRY_CAST(payment_type AS INTEGER) AS payment_type,
         TRY_CAST(trip_type AS INTEGER) AS trip_type, CAST(ehail_fee AS DECIMAL(18,3)) AS ehail_fee
  FROM green_trips WHERE VendorID IS NOT NULL)"""

_UNIONED_CTE = """
unioned AS (
  SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime,
         store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra, mta_tax,
         tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type,
         'Green' AS service_type FROM stg_green
  UNION ALL
  SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime,
         store_and_fwd_flag, passenger_count, trip_distance, 1, fare_amount, extra, mta_tax,
         tip_amount, tolls_amount, CAST(0 AS DECIMAL(18,3)), improvement_surcharge, total_amount, payment_type,
         'Yellow' FROM stg_yellow)"""

_INT_TRIPS_CTE = """
ranked AS (
  SELECT *, coalesce(payment_type, 0) AS payment_code,
         row_number() OVER (PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
           ORDER BY dropoff_datetime NULLS LAST, rate_code_id NULLS LAST, dropoff_location_id NULLS LAST,
                    store_and_fwd_flag NULLS LAST, passenger_count NULLS LAST, trip_distance NULLS LAST,
                    trip_type NULLS LAST, fare_amount NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST,
                    tip_amount NULLS LAST, tolls_amount NULLS LAST, ehail_fee NULLS LAST,
                    improvement_surcharge NULLS LAST, total_amount NULLS LAST,
                    coalesce(payment_type, 0) NULLS LAST) AS rn
  FROM unioned),
int_trips AS (
  SELECT md5(concat_ws('-', coalesce(CAST(vendor_id AS VARCHAR), '_null_'),
                       coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_null_'),
                       coalesce(CAST(pickup_location_id AS VARCHAR), '_null_'),
                       coalesce(service_type, '_null_'))) AS trip_id,
         vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
         dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra,
         mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
         payment_code AS payment_type, coalesce(p.description, 'Unknown') AS payment_type_description
  FROM ranked LEFT JOIN payment_types p ON ranked.payment_code = p.payment_type
  WHERE rn = 1)"""

_FCT_TRIPS_CTE = """
fct AS (
  SELECT t.trip_id, t.vendor_id, t.service_type, t.rate_code_id,
         t.pickup_location_id, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
         t.dropoff_location_id, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
         t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count, t.trip_distance,
         t.trip_type, datediff('minute', t.pickup_datetime, t.dropoff_datetime) AS trip_duration_minutes,
         t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee,
         t.improvement_surcharge, t.total_amount, t.payment_type, t.payment_type_description
  FROM int_trips t
  LEFT JOIN zones pz ON t.pickup_location_id = pz.locationid
  LEFT JOIN zones dz ON t.dropoff_location_id = dz.locationid)"""

_CHAIN = ",".join([_STG_YELLOW_CTE, _STG_GREEN_CTE, _UNIONED_CTE, _INT_TRIPS_CTE, _FCT_TRIPS_CTE])

STG_YELLOW_TRIPS_SQL = f"WITH {_STG_YELLOW_CTE} SELECT * FROM stg_yellow"
STG_GREEN_TRIPS_SQL = f"WITH {_STG_GREEN_CTE} SELECT * FROM stg_green"
INT_TRIPS_UNIONED_SQL = f"WITH {_STG_YELLOW_CTE},{_STG_GREEN_CTE},{_UNIONED_CTE} SELECT * FROM unioned"
INT_TRIPS_SQL = f"WITH {_CHAIN} SELECT * FROM int_trips"
FCT_TRIPS_SQL = f"WITH {_CHAIN} SELECT * FROM fct"
DIM_ZONES_SQL = "SELECT locationid AS location_id, borough, zone, service_zone FROM zones"
DIM_VENDORS_SQL = f"""WITH {_CHAIN}
SELECT DISTINCT vendor_id, CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies'
  WHEN 2 THEN 'VeriFone Inc.' WHEN 4 THEN 'Unknown/Other' END AS vendor_name FROM fct"""
MONTHLY_ZONE_REVENUE_SQL = f"""WITH {_CHAIN}
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
       CAST(sum(fare_amount) AS DECIMAL(18,3)) AS revenue_monthly_fare,
       CAST(sum(extra) AS DECIMAL(18,3)) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DECIMAL(18,3)) AS revenue_monthly_mta_tax,
       CAST(sum(tip_amount) AS DECIMAL(18,3)) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DECIMAL(18,3)) AS revenue_monthly_tolls_amount,
       CAST(sum(ehail_fee) AS DECIMAL(18,3)) AS revenue_monthly_ehail_fee,
       CAST(sum(improvement_surcharge) AS DECIMAL(18,3)) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DECIMAL(18,3)) AS revenue_monthly_total_amount,
       count(*) AS total_monthly_trips,
       CAST(sum(CAST(passenger_count AS BIGINT)) AS DOUBLE) / count(passenger_count)
         AS avg_monthly_passenger_count,
       CAST(sum(CAST(trip_distance AS DECIMAL(38,3))) AS DOUBLE) / count(trip_distance) AS avg_monthly_trip_distance
FROM fct GROUP BY 1, 2, 3"""
