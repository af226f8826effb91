"""Batch jobs that publish trips as messages and decode topic records into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.scalars import epoch_millis
from ridelake.session import scratch_path
from ridelake.sources.messages import read_topic
from ridelake.sources.tables import read_table
from ridelake.streaming.codecs import (
    conform_versions, decode_delimited, encode_delimited, encode_json, split_ride_events,
)

MESSAGES = "ride_messages.parquet"


def publish(messages: DataFrame, topic_dir: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Write messages to a topic: Kafka when ``fmt='kafka'``, else a folder with Kafka's columns."""
    if fmt == "kafka":
        messages.write.format("kafka").options(**(options or {})).save()
        return messages
    messages.write.mode("append").format(fmt).save(topic_dir)
    return messages.sparkSession.read.format(fmt).load(topic_dir)


def ride_events(trips: DataFrame) -> DataFrame:
    """Yellow trips as unkeyed JSON ride events on topic 'rides' (pickup in epoch milliseconds)."""
    return encode_json(trips, [F.col("PULocationID"), F.col("DOLocationID"), F.col("trip_distance"),
                               F.col("total_amount"),
                               epoch_millis("tpep_pickup_datetime").alias("tpep_pickup_datetime")], "rides")


def publish_rides_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every yellow trip to the 'rides' topic as a JSON event."""
    trips = read_table(spark, data_dir, "yellow_trips")
    return publish(ride_events(trips), scratch_path(spark, "topic_rides")).select("topic", "key", "value")


#: Fields of a delimited ride value, in order, with their types.
DELIMITED_VALUE = [("VendorID", "int"), ("tpep_pickup_datetime", "timestamp"),
                   ("tpep_dropoff_datetime", "timestamp"), ("passenger_count", "int"),
                   ("trip_distance", "double"), ("payment_type", "int"), ("total_amount", "double")]


def publish_rides_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every yellow trip to 'rides_csv', keyed by vendor, with a ', '-joined value."""
    trips = read_table(spark, data_dir, "yellow_trips")
    msgs = encode_delimited(trips, DELIMITED_VALUE, "VendorID", "rides_csv")
    return publish(msgs, scratch_path(spark, "topic_rides_csv")).select("topic", "key", "value")


def decode_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ride events of the 'rides' topic; undecodable records go to a quarantine folder."""
    msgs = read_topic(spark, f"{data_dir}/{MESSAGES}", "rides")
    good, bad = split_ride_events(msgs)
    bad.write.mode("overwrite").parquet(scratch_path(spark, "rides_quarantine"))
    return good


def decode_delimited_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the delimited 'rides_csv' topic, cast by position."""
    return decode_delimited(read_topic(spark, f"{data_dir}/{MESSAGES}", "rides_csv"))


def conform_ride_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride records of all compatible schema versions in one schema; incompatible ones set aside."""
    good, aside = conform_versions(read_topic(spark, f"{data_dir}/{MESSAGES}", "ride_records"))
    aside.write.mode("overwrite").parquet(scratch_path(spark, "ride_records_set_aside"))
    return good


# --- the same questions in DuckDB SQL, to check the jobs against ------------------------------

DELIMITED_RIDES_CTE = """
d AS (
  SELECT "partition", "offset", "timestamp", string_split(decode(value), ', ') AS p
  FROM ride_messages WHERE topic = 'rides_csv'),
rides_csv AS (
  SELECT "partition", "offset", "timestamp",
         TRY_CAST(nullif(p[1], '') AS INTEGER) AS vendor_id,
         try_strptime(nullif(p[2], ''), '%Y-%m-%d %H:%M:%S') AS tpep_pickup_datetime,
         try_strptime(nullif(p[3], ''), '%Y-%m-%d %H:%M:%S') AS tpep_dropoff_datetime,
         TRY_CAST(nullif(p[4], '') AS INTEGER) AS passenger_count,
         TRY_CAST(nullif(p[5], '') AS FLOAT) AS trip_distance,
         TRY_CAST(nullif(p[6], '') AS INTEGER) AS payment_type,
         TRY_CAST(nullif(p[7], '') AS FLOAT) AS total_amount
  FROM d)"""

DECODE_DELIMITED_RIDES_SQL = f"""WITH {DELIMITED_RIDES_CTE}
SELECT "partition", "offset", vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, payment_type, total_amount FROM rides_csv"""

RIDE_EVENTS_CTE = """
r AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS v FROM ride_messages WHERE topic = 'rides'),
o AS (
  SELECT "partition", "offset", "timestamp", CASE WHEN json_valid(v) THEN v END AS v FROM r),
t AS (
  SELECT "partition", "offset", "timestamp",
         TRY_CAST(json_extract_string(v, '$.PULocationID') AS DOUBLE) AS pu,
         TRY_CAST(json_extract_string(v, '$.DOLocationID') AS DOUBLE) AS dol,
         TRY_CAST(json_extract_string(v, '$.trip_distance') AS DOUBLE) AS dist,
         TRY_CAST(json_extract_string(v, '$.total_amount') AS DOUBLE) AS amount,
         TRY_CAST(json_extract_string(v, '$.tpep_pickup_datetime') AS DOUBLE) AS ms
  FROM o WHERE json_type(v) = 'OBJECT'),
rides AS (
  SELECT "partition", "offset", "timestamp", CAST(trunc(pu) AS INTEGER) AS PULocationID,
         CAST(trunc(dol) AS INTEGER) AS DOLocationID, dist AS trip_distance, amount AS total_amount,
         epoch_ms(CAST(trunc(ms) AS BIGINT)) AS event_timestamp
  FROM t WHERE pu IS NOT NULL AND ms IS NOT NULL)"""

DECODE_RIDE_EVENTS_SQL = f"""WITH {RIDE_EVENTS_CTE}
SELECT "partition", "offset", PULocationID, DOLocationID, trip_distance, total_amount, event_timestamp FROM rides"""

CONFORM_RIDE_VERSIONS_SQL = """
WITH r AS (SELECT "partition", "offset", decode(value) AS v FROM ride_messages WHERE topic = 'ride_records'),
o AS (SELECT "partition", "offset", CASE WHEN json_valid(v) THEN v END AS v FROM r),
k AS (SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN json_keys(v) END AS keys FROM o),
t AS (
  SELECT *, CASE WHEN list_contains(keys, 'vendor_id') THEN 1
                 WHEN list_contains(keys, 'vendorId')
                      AND json_type(v, '$.vendorId') = 'VARCHAR' THEN 2 END AS schema_version
  FROM k)
SELECT "partition", "offset", schema_version,
       CASE WHEN schema_version = 1 THEN json_extract_string(v, '$.vendor_id')
            ELSE json_extract_string(v, '$.vendorId') END AS vendor_id,
       TRY_CAST(json_extract_string(v, '$.passenger_count') AS INTEGER) AS passenger_count,
       TRY_CAST(json_extract_string(v, '$.trip_distance') AS DOUBLE) AS trip_distance,
       TRY_CAST(json_extract_string(v, '$.pu_location_id') AS BIGINT) AS pu_location_id
FROM t WHERE schema_version IS NOT NULL
"""

PUBLISH_RIDES_DELIMITED_SQL = """
SELECT 'rides_csv' AS topic, encode(CAST(VendorID AS VARCHAR)) AS key,
       encode(concat_ws(', ', coalesce(CAST(VendorID AS VARCHAR), ''),
                        coalesce(strftime(timezone('UTC', tpep_pickup_datetime), '%Y-%m-%d %H:%M:%S'), ''),
                        coalesce(strftime(timezone('UTC', tpep_dropoff_datetime), '%Y-%m-%d %H:%M:%S'), ''),
                        coalesce(CAST(passenger_count AS VARCHAR), ''),
                        coalesce(CAST(trip_distance AS VARCHAR), ''),
                        coalesce(CAST(payment_type AS VARCHAR), ''),
                        coalesce(CAST(total_amount AS VARCHAR), ''))) AS value
FROM yellow_trips
"""

PUBLISH_RIDES_JSON_SQL = """
SELECT 'rides' AS topic, CAST(NULL AS BLOB) AS key,
       encode(CAST(json_object('PULocationID', PULocationID, 'DOLocationID', DOLocationID,
                               'trip_distance', trip_distance, 'total_amount', total_amount,
                               'tpep_pickup_datetime', epoch_ms(tpep_pickup_datetime)) AS VARCHAR)) AS value
FROM yellow_trips
"""
