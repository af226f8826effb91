"""Stream programs: several outputs of one ride stream at once, pickup streaks, and a job that tells what its restarts replayed."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from ridelake.session import scratch_path
from ridelake.sources.messages import read_topic_stream
from ridelake.sources.tables import table_path
from ridelake.streaming.codecs import decode_delimited, decode_ride_events
from ridelake.streaming.jobs import TABLE_COLUMNS, ride_events_to_table, sliding_vendor_counts
from ridelake.streaming.messages import DELIMITED_RIDES_CTE, RIDE_EVENTS_CTE
from ridelake.streaming.sinks import DedupAppendTable, LatestResult, WriteLog, drain, start_query

#: Rows that the console shows of one batch; every row of a batch passes through Spark's
#: console sink, so large sources need a limit on what one batch reads.
ALL_ROWS = str(2**31 - 2)


class SentRows(StreamingQueryListener):
    """Counts what queries send out, from the metrics ``rows`` and ``trips`` that they observe as ``sent``."""

    def __init__(self) -> None:
        self._batches: dict[str, dict[int, tuple[int, int]]] = {}
        self._ended: dict[str, threading.Event] = {}

    def _end(self, run: str) -> threading.Event:
        return self._ended.setdefault(str(run), threading.Event())

    def onQueryStarted(self, event) -> None:
        self._end(event.runId)

    def onQueryProgress(self, event) -> None:
        sent = event.progress.observedMetrics.get("sent")
        if sent is not None:
            self._batches.setdefault(str(event.progress.runId), {})[event.progress.batchId] = (sent["rows"], sent["trips"] or 0)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._end(event.runId).set()

    def batches(self, query: StreamingQuery, wait_seconds: float = 60) -> list[tuple[int, int]]:
        """(rows, trips) of every batch of a stopped query; reports arrive in order, the end last."""
        if not self._end(query.runId).wait(wait_seconds):
            raise TimeoutError("the end of the stream was not reported")
        return [sent for _, sent in sorted(self._batches.get(str(query.runId), {}).items())]


def run_vendor_program(spark: SparkSession, messages: str, base: str, every: str = "5 seconds",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Print rides and running vendor counts while publishing windowed counts, until the stream is drained.

    The three outputs run side by side on triggers of ``every``: each decoded ride is printed
    once, all counts per vendor after every batch, and the sliding windows' counts go to the
    topic in ``base``.  Only the published output keeps its progress, in a checkpoint of its
    own there: a program started again prints everything anew and publishes only what is new.
    Returns one row per output: ``rows_out``, and ``trips``, the rides these rows stand for.
    """
    rides = decode_delimited(read_topic_stream(spark, messages, "rides_csv", max_files_per_trigger=max_files_per_trigger))
    counts = rides.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("count"))
    rows = F.count(F.lit(1)).alias("rows")
    topic, sent = LatestResult(f"{base}/topic"), SentRows()
    shown = {"truncate": "false", "numRows": ALL_ROWS}
    spark.streams.addListener(sent)
    running: list[StreamingQuery] = []
    try:
        scratch = scratch_path(spark, "printed")
        running.append(start_query(rides.observe("sent", rows, F.count(F.lit(1)).alias("trips")), f"{scratch}/rides",
                                   fmt="console", options=shown, processing_time=every))
        running.append(start_query(counts.observe("sent", rows, F.sum("count").alias("trips")), f"{scratch}/counts",
                                   output_mode="complete", fmt="console", options=shown, processing_time=every))
        running.append(start_query(sliding_vendor_counts(rides), f"{base}/checkpoint", output_mode="complete",
                                   foreach_batch=topic.write_batch, processing_time=every))
        for query in running:
            query.processAllAvailable()
    finally:
        for query in running:
            query.stop()
        printed = [sent.batches(q) for q in running[:2]] if len(running) == 3 else []
        spark.streams.removeListener(sent)
    published = topic.read(spark).agg(F.count(F.lit(1)), F.coalesce(F.sum("count"), F.lit(0))).first()
    return spark.createDataFrame([("rides", *map(sum, zip((0, 0), *printed[0], strict=True))), ("vendor_counts", *[(0, 0), *printed[1]][-1]),
                                  ("windowed_counts", *published)], "output_name string, rows_out bigint, trips bigint")


def ride_stream_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor stream program over all delimited rides, with what each output sent."""
    return run_vendor_program(spark, table_path(data_dir, "ride_messages"), scratch_path(spark, "ride_stream_program"))


RIDE_STREAM_PROGRAM_SQL = f"""WITH {DELIMITED_RIDES_CTE},
starts AS (SELECT vendor_id, floor(epoch(tpep_pickup_datetime) / 300) AS s FROM rides_csv WHERE tpep_pickup_datetime IS NOT NULL),
windows AS (SELECT vendor_id, s FROM starts UNION ALL SELECT vendor_id, s - 1 FROM starts),
windowed AS (SELECT count(*) AS n FROM windows GROUP BY vendor_id, s)
SELECT 'rides' AS output_name, count(*) AS rows_out, count(*) AS trips FROM rides_csv
UNION ALL SELECT 'vendor_counts', (SELECT count(*) FROM (SELECT DISTINCT vendor_id FROM rides_csv)), count(*) FROM rides_csv
UNION ALL SELECT 'windowed_counts', count(*), coalesce(sum(n), 0) FROM windowed
"""


def pickup_streaks(events: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Runs of rides in one zone that start at most ``gap_minutes`` after one another: zone, start, end, rides.

    A late ride lengthens a streak or joins two, as no state expires.
    """
    streak = F.session_window("event_timestamp", f"{gap_minutes} minutes")
    found = events.groupBy(streak.alias("streak"), "PULocationID").agg(F.count(F.lit(1)).alias("num_trips"))
    return found.select("PULocationID", F.col("streak.start").alias("streak_start"), F.col("streak.end").alias("streak_end"), "num_trips")


def run_pickup_streaks(spark: SparkSession, messages: str, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaks of all rides that have arrived; call again with the same ``base`` to go on from there."""
    events = decode_ride_events(read_topic_stream(spark, messages, "rides", max_files_per_trigger=max_files_per_trigger))
    result = LatestResult(f"{base}/table")
    drain(start_query(pickup_streaks(events), f"{base}/checkpoint", output_mode="complete", foreach_batch=result.write_batch,
                      available_now=True))
    return result.read(spark)


def zone_pickup_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken pickup streaks per zone: no gap between rides is longer than five minutes."""
    return run_pickup_streaks(spark, table_path(data_dir, "ride_messages"), scratch_path(spark, "zone_pickup_streaks"))


ZONE_PICKUP_STREAKS_SQL = f"""WITH {RIDE_EVENTS_CTE},
marked AS (SELECT PULocationID, event_timestamp, coalesce(event_timestamp > lag(event_timestamp) OVER zone + INTERVAL 5 MINUTE, true) AS fresh
           FROM rides WINDOW zone AS (PARTITION BY PULocationID ORDER BY event_timestamp)),
numbered AS (SELECT *, sum(fresh::INTEGER) OVER (PARTITION BY PULocationID ORDER BY event_timestamp ROWS UNBOUNDED PRECEDING) AS streak FROM marked)
SELECT PULocationID, min(event_timestamp) AS streak_start, max(event_timestamp) + INTERVAL 5 MINUTE AS streak_end, count(*) AS num_trips
FROM numbered GROUP BY PULocationID, streak
"""


class RideTableJob:
    """The job that appends ride events to a table, restartable from ``base``, with a log of its writes.

    ``after_write(batch_id)`` is called when a batch's rows are stored and its progress is not
    yet; if it raises, the job stops there and replays the batch when it runs again.
    """

    def __init__(self, spark: SparkSession, messages: str, base: str, after_write: Callable[[int], None] | None = None):
        self.spark, self.messages, self.base, self.after_write = spark, messages, base, after_write
        self.table = DedupAppendTable(f"{base}/table", ["topic", "partition", "offset"])
        self.log = WriteLog(f"{base}/writes")

    def run(self) -> None:
        """Append what has arrived since the last completed batch."""
        append = ride_events_to_table(self.table, f"{self.base}/quarantine")

        def write(batch: DataFrame, batch_id: int) -> None:
            append(batch, batch_id)
            self.log.add(batch, batch_id)
            if self.after_write:
                self.after_write(batch_id)

        drain(start_query(read_topic_stream(self.spark, self.messages, "rides"), f"{self.base}/checkpoint",
                          foreach_batch=write, available_now=True))

    def rides(self) -> DataFrame:
        return self.table.read(self.spark).select(*TABLE_COLUMNS)

    def restarts(self) -> DataFrame:
        """Per restart: the replayed batch's date and rows, and the table's rows after it."""
        return self.log.replays(self.spark, self.table.read(self.spark))
