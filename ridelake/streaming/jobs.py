"""Streaming jobs over ride messages.

Each job is a function of a message stream (or batch) plus a sink.  The
``(spark, data_dir)`` entry points read the ``ride_messages`` records as a file
stream (Kafka in production), drain them with an ``availableNow`` trigger into
their sinks under the shared folder, and return the resulting table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ridelake.operators.relational import replicate_rows
from ridelake.schemas import GREEN_RAW
from ridelake.session import scratch_path, ship_package
from ridelake.sources.messages import read_topic, read_topic_stream
from ridelake.streaming.codecs import (
    branch_by_amount, decode_all_strings, decode_delimited, decode_ride_events, encode_json, ride_event_columns,
    split_ride_events, value_text,
)
from ridelake.streaming.messages import DELIMITED_RIDES_CTE, RIDE_EVENTS_CTE
from ridelake.streaming.sinks import DedupAppendTable, UpsertTable, drain, start_query

MESSAGES = "ride_messages.parquet"


def _messages(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/{MESSAGES}"


# --- aggregates over windows ------------------------------------------------------------------

def windowed_counts(events: DataFrame, time_col: str, keys: list[str], size: str, slide: str | None = None,
                    watermark: str | None = None, aggs: list | None = None) -> DataFrame:
    """Per key and event-time window: ``aggs`` (default: ``count``), with window_start / window_end.

    With ``watermark``, rows whose window has closed behind the watermark are
    dropped and the window's state is released; without it every row counts and
    state is kept.
    """
    src = events.withWatermark(time_col, watermark) if watermark else events
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    out = src.groupBy(win.alias("w"), *keys).agg(*(aggs or [F.count(F.lit(1)).alias("count")]))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys,
                      *[c for c in out.columns if c not in ("w", *keys)])


def _run_upsert(stream: DataFrame, keys: list[str], label: str, spark: SparkSession,
                available_now: bool = True, processing_time: str | None = None,
                topic_key: str | None = None, base: str | None = None) -> DataFrame:
    """Run an update-mode aggregate into a keyed table; with ``topic_key`` each batch's
    updates are also published as keyed JSON messages to a topic folder.

    ``base`` holds the table, the topic and the checkpoint; pass the same folder
    again to resume after a stop.  Without ``available_now`` the call returns only
    when the query stops.
    """
    base = base or scratch_path(spark, label)
    table = UpsertTable(f"{base}/table", keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        if not topic_key:
            table.write_batch(batch, batch_id)
            return
        batch = batch.persist()  # the aggregate is computed once for the table and the topic
        try:
            table.write_batch(batch, batch_id)
            msgs = encode_json(batch, [F.col(c) for c in batch.columns], label, F.col(topic_key))
            (msgs.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{base}/topic"))
        finally:
            batch.unpersist()

    drain(start_query(stream, f"{base}/checkpoint", output_mode="update", foreach_batch=write,
                      available_now=available_now, processing_time=processing_time))
    return table.read(spark)


def running_vendor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbounded running count of delimited rides per vendor, kept as updates in a keyed table."""
    rides = decode_delimited(read_topic_stream(spark, _messages(data_dir), "rides_csv"))
    counts = rides.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("count"))
    return _run_upsert(counts, ["vendor_id"], "running_vendor_count", spark).select("vendor_id", "count")


def zone_revenue_windows(events: DataFrame, size: str = "1 hour", watermark: str | None = "5 seconds") -> DataFrame:
    """Trips and revenue per pickup zone per tumbling window of event time."""
    return windowed_counts(events, "event_timestamp", ["PULocationID"], size, watermark=watermark,
                           aggs=[F.count(F.lit(1)).alias("num_trips"),
                                 F.sum("total_amount").alias("total_revenue")]).drop("window_end")


def stream_zone_revenue_hourly(spark: SparkSession, data_dir: str, watermark: str | None = "5 seconds",
                               checkpoint_interval: str = "10 seconds", available_now: bool = True,
                               base: str | None = None) -> DataFrame:
    """Hourly trips and revenue per pickup zone from ride events, upserted by (window_start, zone).

    Runs on ``checkpoint_interval`` triggers when not draining; a restart with the
    same ``base`` folder resumes from its checkpoint without counting a batch twice.
    """
    events = decode_ride_events(read_topic_stream(spark, _messages(data_dir), "rides"))
    report = zone_revenue_windows(events, watermark=watermark)
    return _run_upsert(report, ["window_start", "PULocationID"], "stream_zone_revenue_hourly", spark,
                       available_now, checkpoint_interval, base=base)


def tumbling_count_grace(spark: SparkSession, data_dir: str, size: str = "10 seconds",
                         grace: str = "5 seconds") -> DataFrame:
    """Records per message key per 10-second window of record time, accepting rows 5 seconds late."""
    msgs = read_topic_stream(spark, _messages(data_dir), "rides_json")
    keyed = msgs.select(F.col("key").cast("string").alias("key"), "timestamp")
    counts = windowed_counts(keyed, "timestamp", ["key"], size, watermark=grace)
    out = _run_upsert(counts, ["key", "window_start"], "tumbling_count_grace", spark, topic_key="key")
    return out.select("key", "window_start", "window_end", "count")


def minute_counts_expiring(spark: SparkSession, data_dir: str, state_ttl: str = "1 hour") -> DataFrame:
    """Delimited rides per vendor per minute of record time; window state is kept for ``state_ttl``."""
    rides = decode_delimited(read_topic_stream(spark, _messages(data_dir), "rides_csv"),
                             keep=("partition", "offset", "timestamp"))
    counts = windowed_counts(rides, "timestamp", ["vendor_id"], "1 minute", watermark=state_ttl)
    out = _run_upsert(counts, ["vendor_id", "window_start"], "minute_counts_expiring", spark)
    return out.select("vendor_id", "window_start", "window_end", "count")


def minute_hit_counts(spark: SparkSession, data_dir: str, watermark: str = "1 second") -> DataFrame:
    """Ride events per pickup zone per minute of payload time, upserted by (window_start, zone)."""
    events = decode_ride_events(read_topic_stream(spark, _messages(data_dir), "rides"))
    hits = windowed_counts(events, "event_timestamp", ["PULocationID"], "1 minute", watermark=watermark,
                           aggs=[F.count(F.lit(1)).alias("num_hits")]).drop("window_end")
    return _run_upsert(hits, ["window_start", "PULocationID"], "minute_hit_counts", spark)


def sliding_vendor_counts(rides: DataFrame, size: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Rides per vendor in sliding windows of pickup time, with the keyed message to publish."""
    counts = windowed_counts(rides.filter(F.col("tpep_pickup_datetime").isNotNull()), "tpep_pickup_datetime",
                             ["vendor_id"], size, slide=slide)
    return counts.select("window_start", "window_end", "vendor_id", "count",
                         F.col("vendor_id").cast("string").alias("key"),
                         F.concat_ws(", ", F.date_format("window_start", "yyyy-MM-dd HH:mm:ss"),
                                     F.col("count").cast("string")).alias("value"))


def sliding_vendor_counts_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 10-minute vendor counts in complete mode, published as keyed messages to a counts topic."""
    rides = decode_delimited(read_topic_stream(spark, _messages(data_dir), "rides_csv"))
    counts = sliding_vendor_counts(rides)
    base = scratch_path(spark, "sliding_vendor_counts")
    topic = f"{base}/topic"

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode re-emits the whole result; the topic folder holds the latest emission.
        batch.write.mode("overwrite").parquet(topic)

    drain(start_query(counts, f"{base}/checkpoint", output_mode="complete", foreach_batch=publish,
                      available_now=True))
    return spark.read.parquet(topic)


# --- per-record changelog ---------------------------------------------------------------------

CHANGELOG_SCHEMA = "key string, offset bigint, count bigint"
#: Offsets per bucket when a key's running count is split across tasks.
CHANGELOG_BUCKET = 1 << 16


#: Counts generated per task when one record was delivered many times.
CHANGELOG_CHUNK = 1 << 16


def count_changelog(messages: DataFrame, bucket: int = CHANGELOG_BUCKET, chunk: int = CHANGELOG_CHUNK) -> DataFrame:
    """Running count per message key after every record, in offset order (batch form).

    Copies of one record are first counted map-side, so a record delivered a
    huge number of times is one row until the end.  A key's records are cut into
    offset buckets: each bucket is ranked in its own task and offset by the counts
    of the key's earlier buckets, so a key holding a large share of the records
    is spread over many tasks.  The output rows of a repeated record are generated
    in chunks of ``chunk`` counts spread over the tasks.
    """
    records = (messages.select(F.col("key").cast("string").alias("key"), "offset")
               .groupBy("key", "offset").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_bucket", F.floor(F.col("offset") / bucket)))
    sizes = records.groupBy("key", "_bucket").agg(F.sum("_n").alias("_size"))
    earlier = Window.partitionBy("key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select(F.col("key").alias("_key"), F.col("_bucket").alias("_b"),
                         F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_base"))
    before = Window.partitionBy("key", "_bucket").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    ranked = records.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    placed = ranked.join(bases, ranked["key"].eqNullSafe(bases["_key"]) & (ranked["_bucket"] == bases["_b"]))
    start = F.col("_base") + F.col("_before")
    pieces = placed.select("key", "offset", start.alias("_start"), "_n",
                           F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / chunk))).alias("_c"))
    spread = pieces.repartition("key", "offset", "_c")
    lo = F.col("_start") + F.col("_c") * chunk + 1
    hi = F.col("_start") + F.least((F.col("_c") + 1) * chunk, F.col("_n"))
    return spread.select("key", "offset", F.explode(F.sequence(lo.cast("bigint"), hi.cast("bigint"))).alias("count"))


def _changelog_state(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = state.get[0] if state.exists else 0
    rows = pd.concat(list(batches), ignore_index=True).sort_values("offset", kind="stable")
    counts = seen + pd.RangeIndex(1, len(rows) + 1)
    state.update((int(counts[-1]),))
    yield pd.DataFrame({"key": rows["key"].to_numpy(), "offset": rows["offset"].to_numpy(),
                        "count": counts.to_numpy()})


def count_changelog_stream(messages: DataFrame) -> DataFrame:
    """Running count per message key emitted for every record of a stream (state per key)."""
    ship_package(messages.sparkSession)
    keyed = messages.select(F.col("key").cast("string").alias("key"), "offset")
    return keyed.groupBy("key").applyInPandasWithState(
        _changelog_state, CHANGELOG_SCHEMA, "count bigint", "append", GroupStateTimeout.NoTimeout)


def zone_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-record running count of rides per dropoff-zone key, written to a count topic."""
    msgs = read_topic(spark, _messages(data_dir), "rides_json")
    path = scratch_path(spark, "zone_count_changelog")
    count_changelog(msgs).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- stream-stream join ------------------------------------------------------------------------

#: Record-time window of the dropoff / pickup join, and how late a record may still join.
JOIN_WINDOW_MINUTES = 20
JOIN_GRACE_MINUTES = 5
#: Largest payload gap kept, in seconds: ten whole minutes.
JOIN_MAX_GAP_SECONDS = 660


def rides_by_dropoff(messages: DataFrame) -> DataFrame:
    fields = F.from_json(value_text(), "VendorID string, tpep_dropoff_datetime string")
    return messages.select(F.col("key").cast("string").alias("key"), F.col("timestamp").alias("ride_ts"),
                           fields["VendorID"].alias("VendorID"),
                           F.try_to_timestamp(fields["tpep_dropoff_datetime"], F.lit("yyyy-MM-dd HH:mm:ss"))
                           .alias("lastDropoffTime"))


def pickups_by_zone(messages: DataFrame) -> DataFrame:
    fields = F.from_json(value_text(), "PULocationID string, tpep_pickup_datetime string")
    zone = fields["PULocationID"].try_cast("bigint")
    return messages.select(zone.cast("string").alias("pickup_key"), F.col("timestamp").alias("pickup_ts"),
                           zone.alias("PULocationID"),
                           F.try_to_timestamp(fields["tpep_pickup_datetime"], F.lit("yyyy-MM-dd HH:mm:ss"))
                           .alias("pickupTime"))


def dropoff_pickup_pairs(rides: DataFrame, pickups: DataFrame, window_minutes: int = JOIN_WINDOW_MINUTES,
                         grace_minutes: int = JOIN_GRACE_MINUTES, max_gap_seconds: int = JOIN_MAX_GAP_SECONDS,
                         watermark: bool = True) -> DataFrame:
    """Pair rides and pickups of the same zone key whose record times are at most
    ``window_minutes`` apart and whose payload times differ by less than ``max_gap_seconds``.

    Both sides also join on a record-time bucket as wide as the window (pickups
    are copied into the three buckets their window touches), so a busy zone is
    spread over many tasks and each pair is found exactly once.  Watermarks of
    window plus grace bound the join state.
    """
    width = window_minutes * 60
    if watermark:
        delay = f"{window_minutes + grace_minutes} minutes"
        rides = rides.withWatermark("ride_ts", delay)
        pickups = pickups.withWatermark("pickup_ts", delay)
    r = rides.withColumn("_bucket", F.floor(F.unix_seconds("ride_ts") / width))
    p = pickups.withColumn("_bucket", F.explode(F.sequence(
        F.floor(F.unix_seconds("pickup_ts") / width) - 1, F.floor(F.unix_seconds("pickup_ts") / width) + 1)))
    span = F.expr(f"INTERVAL {window_minutes} MINUTES")
    cond = ((r["key"] == p["pickup_key"]) & (r["_bucket"] == p["_bucket"])
            & (r["ride_ts"] >= p["pickup_ts"] - span) & (r["ride_ts"] <= p["pickup_ts"] + span))
    pairs = r.join(p, cond, "inner")
    gap = F.abs(F.unix_seconds("pickupTime") - F.unix_seconds("lastDropoffTime"))
    return pairs.filter(gap < max_gap_seconds).select(
        r["key"], "VendorID", "PULocationID", "pickupTime", "lastDropoffTime")


def stream_dropoff_pickup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides paired with pickups in their dropoff zone, joined as two keyed streams; written to a topic."""
    path = _messages(data_dir)
    rides = rides_by_dropoff(read_topic_stream(spark, path, "rides_json"))
    pickups = pickups_by_zone(read_topic_stream(spark, path, "pickup_locations"))
    base = scratch_path(spark, "stream_dropoff_pickup_join")
    drain(start_query(dropoff_pickup_pairs(rides, pickups), f"{base}/checkpoint", fmt="parquet",
                      path=f"{base}/topic", available_now=True))
    return spark.read.parquet(f"{base}/topic")


# --- tables fed by streams --------------------------------------------------------------------

TABLE_COLUMNS = ["PULocationID", "DOLocationID", "trip_distance", "total_amount", "pickup_datetime"]


def ride_events_to_table(table: DedupAppendTable, quarantine: str):
    """foreachBatch body: decode, set undecodable records aside, append each record once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read once for its offsets, its rows and its undecodable records
        try:
            good, bad = split_ride_events(batch)
            rows = good.withColumn("topic", F.lit("rides")).withColumnRenamed("event_timestamp", "pickup_datetime")
            table.write_batch(rows.select("topic", "partition", "offset", *TABLE_COLUMNS), batch_id)
            (bad.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine))
        finally:
            batch.unpersist()

    return write


def stream_to_table(spark: SparkSession, data_dir: str, table_path: str | None = None,
                    checkpoint: str | None = None) -> DataFrame:
    """Pass-through job: decode ride events and append them to a table, once per delivered record.

    Progress lives in the checkpoint; a restart resumes there, and replayed or
    redelivered records are not stored twice.
    """
    base = scratch_path(spark, "stream_to_table")
    table = DedupAppendTable(table_path or f"{base}/table", ["topic", "partition", "offset"])
    stream = read_topic_stream(spark, _messages(data_dir), "rides")
    drain(start_query(stream, checkpoint or f"{base}/checkpoint",
                      foreach_batch=ride_events_to_table(table, f"{base}/quarantine"), available_now=True))
    return table.read(spark).select(*TABLE_COLUMNS)


GREEN_FIELDS = [(f.name, f.dataType.simpleString()) for f in GREEN_RAW.fields]


def decode_green_events(spark: SparkSession, data_dir: str, watermark: str = "1 hour") -> DataFrame:
    """Green trips sent with every field as text, typed and appended to a table of green trips."""
    msgs = read_topic_stream(spark, _messages(data_dir), "green_events")
    trips = decode_all_strings(msgs, GREEN_FIELDS).withWatermark("lpep_pickup_datetime", watermark)
    base = scratch_path(spark, "decode_green_events")
    drain(start_query(trips, f"{base}/checkpoint", fmt="parquet", path=f"{base}/table", available_now=True))
    return spark.read.schema(GREEN_RAW).parquet(f"{base}/table")


def branch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route JSON rides to a high- or low-amount topic folder by total_amount."""
    routed = branch_by_amount(read_topic_stream(spark, _messages(data_dir), "rides_json"))
    base = scratch_path(spark, "branch_by_amount")
    drain(start_query(routed, f"{base}/checkpoint", fmt="parquet", path=f"{base}/topics",
                      partition_by=["target_topic"], available_now=True))
    return spark.read.parquet(f"{base}/topics").select("partition", "offset", "total_amount", "target_topic",
                                                        "key", "value")


def stream_distinct_vendors(spark: SparkSession, data_dir: str, table_name: str = "ride_vendors") -> DataFrame:
    """Count distinct vendors of the delimited ride stream through a named in-memory table.

    The stream keeps one row per vendor (an aggregate), so the in-memory table
    stays as small as the vendor list, not the stream.
    """
    rides = decode_delimited(read_topic_stream(spark, _messages(data_dir), "rides_csv"))
    vendors = rides.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("records"))
    base = scratch_path(spark, "stream_distinct_vendors")
    drain(start_query(vendors, f"{base}/checkpoint", output_mode="complete", fmt="memory",
                      query_name=table_name, available_now=True))
    n = spark.sql(f"SELECT count(vendor_id) AS distinct_vendors FROM {table_name}").first()[0]
    return spark.createDataFrame([(int(n),)], "distinct_vendors bigint")


# --- late data --------------------------------------------------------------------------------

def late_rows(events: DataFrame, time_col: str, order_cols: list[str], delays_seconds: list[int],
              bucket_seconds: int = 60, buckets_per_group: int = 1440) -> DataFrame:
    """Rows an event-time watermark of each delay drops: their time is behind the largest
    event time of all earlier rows (in ``order_cols`` order) minus the delay.

    The running maximum is a two-level scan: rows are ranked inside their arrival
    bucket, each bucket carries the maximum of the earlier buckets of its group
    (a day of minutes by default), and each group the maximum of the earlier
    groups.  Only the per-group summary, one row per group, is ordered in a
    single task.  Identical rows share one verdict, so copies are counted
    map-side first and expanded again at the end.  Returns one row per (delay,
    late row) with the watermark it fell behind.
    """
    bucket = F.floor(F.unix_seconds(F.col(order_cols[0])) / bucket_seconds)
    distinct = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("_copies"))
    rows = distinct.withColumn("_b", bucket).withColumn("_g", F.floor(F.col("_b") / buckets_per_group))
    per_bucket = rows.groupBy("_g", "_b").agg(F.max(time_col).alias("_bmax"))
    in_group = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bucket_carry = per_bucket.withColumn("_cb", F.max("_bmax").over(in_group))
    groups = per_bucket.groupBy("_g").agg(F.max("_bmax").alias("_gmax"))
    before = Window.orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)
    group_carry = groups.select("_g", F.max("_gmax").over(before).alias("_cg"))
    carried = bucket_carry.join(group_carry, "_g").select("_b", F.greatest("_cb", "_cg").alias("_carry"))
    within = Window.partitionBy("_b").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("_local", F.max(time_col).over(within)).join(carried, "_b")
    seen = seen.withColumn("_max_before", F.greatest("_local", "_carry"))
    delays = F.explode(F.array(*[F.lit(d) for d in delays_seconds])).alias("delay_seconds")
    out = seen.select(delays, "*")
    watermark = F.col("_max_before") - F.make_dt_interval(secs=F.col("delay_seconds"))
    late = (out.filter(F.col(time_col) < watermark)
            .select("delay_seconds", *[c for c in events.columns], watermark.alias("watermark"), "_copies"))
    return replicate_rows(late, "_copies")


def watermark_late_rows(spark: SparkSession, data_dir: str, delays_seconds: tuple[int, ...] = (1, 5, 15)) -> DataFrame:
    """Ride events that a watermark of 1, 5 or 15 seconds drops as too late, in arrival order."""
    msgs = read_topic(spark, _messages(data_dir), "rides")
    decoded = msgs.withColumns(ride_event_columns(value_text())).filter(F.col("decodable"))
    typed = decoded.select("partition", "offset", F.col("timestamp").alias("record_time"), "PULocationID",
                           "total_amount", "event_timestamp")
    return late_rows(typed, "event_timestamp", ["record_time", "partition", "offset"], list(delays_seconds))


# --- the same questions in DuckDB SQL, to check the jobs against ------------------------------

RUNNING_VENDOR_COUNT_SQL = f"""WITH {DELIMITED_RIDES_CTE}
SELECT vendor_id, count(*) AS count FROM rides_csv GROUP BY 1"""

STREAM_DISTINCT_VENDORS_SQL = f"""WITH {DELIMITED_RIDES_CTE}
SELECT count(DISTINCT vendor_id) AS distinct_vendors FROM rides_csv"""

MINUTE_COUNTS_EXPIRING_SQL = f"""WITH {DELIMITED_RIDES_CTE},
w AS (SELECT vendor_id, date_trunc('minute', timezone('UTC', "timestamp")) AS window_start FROM rides_csv)
SELECT vendor_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end, count(*) AS count
FROM w GROUP BY 1, 2"""

SLIDING_VENDOR_COUNTS_TO_TOPIC_SQL = f"""WITH {DELIMITED_RIDES_CTE},
b AS (SELECT vendor_id, to_timestamp(floor(epoch(tpep_pickup_datetime) / 300) * 300) AS s
      FROM rides_csv WHERE tpep_pickup_datetime IS NOT NULL),
w AS (SELECT vendor_id, timezone('UTC', s) AS window_start FROM b
      UNION ALL SELECT vendor_id, timezone('UTC', s) - INTERVAL 5 MINUTE FROM b),
c AS (SELECT window_start, vendor_id, count(*) AS count FROM w GROUP BY 1, 2)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, vendor_id, count,
       CAST(vendor_id AS VARCHAR) AS key,
       strftime(window_start, '%Y-%m-%d %H:%M:%S') || ', ' || CAST(count AS VARCHAR) AS value
FROM c"""

TUMBLING_COUNT_GRACE_SQL = """
WITH w AS (SELECT decode(key) AS key,
                  timezone('UTC', to_timestamp(floor(epoch("timestamp") / 10) * 10)) AS window_start
           FROM ride_messages WHERE topic = 'rides_json')
SELECT key, window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS count
FROM w GROUP BY 1, 2"""

MINUTE_HIT_COUNTS_SQL = f"""WITH {RIDE_EVENTS_CTE}
SELECT date_trunc('minute', event_timestamp) AS window_start, PULocationID, count(*) AS num_hits
FROM rides GROUP BY 1, 2"""

STREAM_ZONE_REVENUE_HOURLY_SQL = f"""WITH {RIDE_EVENTS_CTE}
SELECT date_trunc('hour', event_timestamp) AS window_start, PULocationID, count(*) AS num_trips,
       sum(total_amount) AS total_revenue
FROM rides GROUP BY 1, 2"""

STREAM_TO_TABLE_SQL = f"""WITH {RIDE_EVENTS_CTE},
once AS (SELECT DISTINCT "partition", "offset", PULocationID, DOLocationID, trip_distance, total_amount,
                event_timestamp FROM rides)
SELECT PULocationID, DOLocationID, trip_distance, total_amount, event_timestamp AS pickup_datetime FROM once"""

BRANCH_BY_AMOUNT_SQL = """
WITH r AS (SELECT "partition", "offset", key, value, decode(value) AS v FROM ride_messages WHERE topic = 'rides_json'),
j AS (SELECT "partition", "offset", key, value, CASE WHEN json_valid(v) THEN v END AS v FROM r),
a AS (SELECT *, CASE WHEN json_type(v) = 'OBJECT'
                     THEN TRY_CAST(json_extract_string(v, '$.total_amount') AS DOUBLE) END AS total_amount FROM j)
SELECT "partition", "offset", total_amount,
       CASE WHEN total_amount >= 40 THEN 'high_amount' ELSE 'low_amount' END AS target_topic, key, value
FROM a"""

ZONE_COUNT_CHANGELOG_SQL = """
SELECT decode(key) AS key, "offset",
       row_number() OVER (PARTITION BY decode(key) ORDER BY "offset") AS count
FROM ride_messages WHERE topic = 'rides_json'"""

STREAM_DROPOFF_PICKUP_JOIN_SQL = """
WITH r AS (
  SELECT decode(key) AS key, "timestamp" AS rts,
         CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v
  FROM ride_messages WHERE topic = 'rides_json'),
rides AS (
  SELECT key, rts, json_extract_string(v, '$.VendorID') AS VendorID,
         try_strptime(json_extract_string(v, '$.tpep_dropoff_datetime'), '%Y-%m-%d %H:%M:%S') AS dropoff
  FROM r WHERE json_type(v) = 'OBJECT'),
p AS (
  SELECT "timestamp" AS pts, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v
  FROM ride_messages WHERE topic = 'pickup_locations'),
pickups AS (
  SELECT pts, TRY_CAST(json_extract_string(v, '$.PULocationID') AS BIGINT) AS zone,
         try_strptime(json_extract_string(v, '$.tpep_pickup_datetime'), '%Y-%m-%d %H:%M:%S') AS pickup
  FROM p WHERE json_type(v) = 'OBJECT')
SELECT rides.key, VendorID, zone AS PULocationID, pickup AS pickupTime, dropoff AS lastDropoffTime
FROM rides JOIN pickups ON rides.key = CAST(pickups.zone AS VARCHAR)
 AND rides.rts BETWEEN pickups.pts - INTERVAL 20 MINUTE AND pickups.pts + INTERVAL 20 MINUTE
WHERE abs(epoch(pickup) - epoch(dropoff)) < 660"""

_GREEN_TYPES = {"int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR"}


def _green_sql() -> str:
    cols = []
    for name, dtype in GREEN_FIELDS:
        raw = f"nullif(json_extract_string(v, '$.{name}'), '')"
        if dtype == "timestamp":
            expr = f"try_strptime({raw}, '%Y-%m-%d %H:%M:%S')"
        elif dtype == "string":
            expr = raw
        else:
            expr = f"TRY_CAST({raw} AS {_GREEN_TYPES[dtype]})"
        cols.append(f"CASE WHEN ok THEN {expr} END AS {name}")
    return ("WITH r AS (SELECT decode(value) AS v FROM ride_messages WHERE topic = 'green_events'),\n"
            "j AS (SELECT CASE WHEN json_valid(v) THEN v END AS v FROM r),\n"
            "o AS (SELECT v, coalesce(json_type(v) = 'OBJECT', false) AS ok FROM j)\n"
            "SELECT " + ",\n       ".join(cols) + "\nFROM o")


DECODE_GREEN_EVENTS_SQL = _green_sql()
