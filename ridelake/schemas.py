"""Declared record schemas of the trip files, lookups and the trip fact."""

from __future__ import annotations

from pyspark.sql import types as T

_INT, _DBL, _STR, _TS = T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType()
MONEY = T.DecimalType(18, 3)


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


#: Raw yellow-cab trip file, 18 columns in file order.
YELLOW_RAW = _struct([
    ("VendorID", _INT), ("tpep_pickup_datetime", _TS), ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _INT), ("trip_distance", _DBL), ("RatecodeID", _INT),
    ("store_and_fwd_flag", _STR), ("PULocationID", _INT), ("DOLocationID", _INT),
    ("payment_type", _INT), ("fare_amount", _DBL), ("extra", _DBL), ("mta_tax", _DBL),
    ("tip_amount", _DBL), ("tolls_amount", _DBL), ("improvement_surcharge", _DBL),
    ("total_amount", _DBL), ("congestion_surcharge", _DBL),
])

#: Raw green-cab trip file, 20 columns in file order.
GREEN_RAW = _struct([
    ("VendorID", _INT), ("lpep_pickup_datetime", _TS), ("lpep_dropoff_datetime", _TS),
    ("store_and_fwd_flag", _STR), ("RatecodeID", _INT), ("PULocationID", _INT),
    ("DOLocationID", _INT), ("passenger_count", _INT), ("trip_distance", _DBL),
    ("fare_amount", _DBL), ("extra", _DBL), ("mta_tax", _DBL), ("tip_amount", _DBL),
    ("tolls_amount", _DBL), ("ehail_fee", _DBL), ("improvement_surcharge", _DBL),
    ("total_amount", _DBL), ("payment_type", _INT), ("trip_type", _INT),
    ("congestion_surcharge", _DBL),
])

#: High-volume for-hire trip file.
FHV_RAW = _struct([
    ("hvfhs_license_num", _STR), ("dispatching_base_num", _STR), ("pickup_datetime", _TS),
    ("dropoff_datetime", _TS), ("PULocationID", _INT), ("DOLocationID", _INT), ("SR_Flag", _STR),
])

RAW_SCHEMAS = {"yellow": YELLOW_RAW, "green": GREEN_RAW, "fhv": FHV_RAW}

#: Pickup and dropoff column of each service's raw file.
PICKUP_COLUMN = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime", "fhv": "pickup_datetime"}
DROPOFF_COLUMN = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime", "fhv": "dropoff_datetime"}

ZONES = _struct([("locationid", _INT), ("borough", _STR), ("zone", _STR), ("service_zone", _STR)])
PAYMENT_TYPES = _struct([("payment_type", _INT), ("description", _STR)])

#: The trip fact's enforced 27-column contract.
FCT_TRIPS = _struct([
    ("trip_id", _STR), ("vendor_id", _INT), ("service_type", _STR), ("rate_code_id", _INT),
    ("pickup_location_id", _INT), ("pickup_borough", _STR), ("pickup_zone", _STR),
    ("dropoff_location_id", _INT), ("dropoff_borough", _STR), ("dropoff_zone", _STR),
    ("pickup_datetime", _TS), ("dropoff_datetime", _TS), ("store_and_fwd_flag", _STR),
    ("passenger_count", _INT), ("trip_distance", MONEY), ("trip_type", _INT),
    ("trip_duration_minutes", T.LongType()), ("fare_amount", MONEY), ("extra", MONEY),
    ("mta_tax", MONEY), ("tip_amount", MONEY), ("tolls_amount", MONEY), ("ehail_fee", MONEY),
    ("improvement_surcharge", MONEY), ("total_amount", MONEY), ("payment_type", _INT),
    ("payment_type_description", _STR),
])

#: Vendor codes and their names; any other code has no name.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown/Other"}

#: The Kafka record columns that topic files carry.
MESSAGE = _struct([
    ("topic", _STR), ("key", T.BinaryType()), ("value", T.BinaryType()),
    ("timestamp", _TS), ("partition", _INT), ("offset", T.LongType()),
])
