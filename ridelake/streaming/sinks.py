"""Idempotent sinks and a helper that runs a streaming query to the end of its input.

``foreachBatch`` is at-least-once: a batch may run again after a failure.  The
sinks here key every write by its batch id, so a replay rewrites the same
partition instead of adding rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridelake.operators.tables import is_done, mark_done, path_exists

BATCH_COLUMN = "batch_id"


def start_query(stream: DataFrame, checkpoint: str, *, output_mode: str = "append",
                foreach_batch: Callable[[DataFrame, int], None] | None = None,
                fmt: str | None = None, path: str | None = None, query_name: str | None = None,
                processing_time: str | None = None, available_now: bool = False,
                partition_by: Sequence[str] = (), options: dict[str, str] | None = None) -> StreamingQuery:
    """Start a streaming query with its own checkpoint folder.

    ``available_now`` drains what the source holds and stops; otherwise the
    query runs on ``processing_time`` triggers until stopped.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if options:
        writer = writer.options(**options)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    elif fmt:
        writer = writer.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(path) if path else writer.start()


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _stored(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame:
    """Rows a sink stored so far; with a known schema, an empty or missing table reads as no rows."""
    if schema is None:
        return spark.read.parquet(path)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class UpsertTable:
    """A table keyed by ``keys`` that a streaming query updates batch by batch.

    The table is a base and the changes since.  Each micro-batch's rows go to one of a fixed
    ring of folders, so a replay rewrites the same folder; every ``merge_every`` batches the
    changes are merged into a new base, before their folders are used again.  So the number of
    files stays bounded however long the stream runs.  Readers take, per key, the row of the
    latest batch.
    """

    def __init__(self, path: str, keys: Sequence[str], merge_every: int = 50):
        self.path = path
        self.keys = list(keys)
        self.merge_every = merge_every
        self.schema: T.StructType | None = None

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        self.schema = stamped.schema
        stamped.write.mode("overwrite").parquet(f"{self.path}/changes/slot={batch_id % (2 * self.merge_every)}")
        if (batch_id + 1) % self.merge_every == 0:
            self._merge(batch.sparkSession, batch_id)

    def _merge(self, spark: SparkSession, batch_id: int) -> None:
        """Write the table up to ``batch_id`` as the new base, beside the one before it."""
        merged, base = self._base(spark)
        if merged < batch_id:
            folder = f"{self.path}/base/{batch_id // self.merge_every % 2}"
            self._latest(spark, merged, base).withColumn("merged", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(folder)
            mark_done(spark, folder)

    def _base(self, spark: SparkSession) -> tuple[int, DataFrame | None]:
        """The newest complete base, and the last batch that it holds."""
        found: list[tuple[int, DataFrame | None]] = [(-1, None)]
        for folder in (f"{self.path}/base/0", f"{self.path}/base/1"):
            if is_done(spark, folder):
                rows = spark.read.parquet(folder)
                merged = rows.agg(F.max("merged")).first()[0]
                found.append((-1 if merged is None else merged, rows.drop("merged")))
        return max(found, key=lambda f: f[0])

    def _latest(self, spark: SparkSession, merged: int, base: DataFrame | None) -> DataFrame:
        rows = _stored(spark, f"{self.path}/changes", self.schema).drop("slot").filter(F.col(BATCH_COLUMN) > merged)
        rows = rows if base is None else rows.unionByName(base)
        values = [c for c in rows.columns if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])

    def read(self, spark: SparkSession) -> DataFrame:
        """The current row per key."""
        return self._latest(spark, *self._base(spark)).drop(BATCH_COLUMN)


class DedupAppendTable:
    """Append-only table that stores each record once, by a record key, across replays and restarts.

    A batch drops its own repeats, then the keys already stored by earlier
    batches (looking only inside its own offset ranges); its rows go under its
    batch id, so re-running the batch rewrites that partition with the same rows.
    """

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path
        self.keys = list(keys)
        self.schema: T.StructType | None = None

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(self.keys)
        self.schema = fresh.withColumn(BATCH_COLUMN, F.lit(0).cast("bigint")).schema
        if path_exists(spark, self.path):
            earlier = _stored(spark, self.path, self.schema).filter(F.col(BATCH_COLUMN) != batch_id)
            earlier = earlier.filter(self._offset_ranges(fresh)).select(*self.keys)
            fresh = fresh.join(earlier, self.keys, "left_anti")
        (fresh.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(self.path))

    def _offset_ranges(self, batch: DataFrame):
        """Only stored rows inside the batch's offset range of each topic partition can repeat it.

        The predicate reaches the Parquet scan, whose min/max statistics skip the
        files of batches with other offset ranges, so the check does not read
        the whole table.
        """
        if not {"topic", "partition", "offset"} <= set(self.keys):
            return F.lit(True)
        ranges = batch.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
        cond = F.lit(False)
        for r in ranges.collect():
            cond = cond | ((F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"])
                           & F.col("offset").between(r["lo"], r["hi"]))
        return cond

    def read(self, spark: SparkSession) -> DataFrame:
        return _stored(spark, self.path, self.schema)


def run_side_by_side(spark: SparkSession, queries: list[StreamingQuery], timeout_seconds: float | None = None) -> None:
    """Wait while several queries, each with its own checkpoint, run in one application.

    Returns when all have stopped (or at the timeout); the first failure is raised.
    """
    import time

    deadline = None if timeout_seconds is None else time.time() + timeout_seconds
    while any(q.isActive for q in queries):
        left = None if deadline is None else max(0.0, deadline - time.time())
        if left == 0.0:
            break
        spark.streams.awaitAnyTermination(left)
        spark.streams.resetTerminated()
        for q in queries:
            if q.exception() is not None:
                raise q.exception()


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late, over its recent progress reports."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark
            total += int(value or 0)
    return total


class LatestResult:
    """The newest full result of a complete-mode query; a reader never sees half of one.

    Results alternate between two folders, so the earlier one stays whole while the next is
    written, however often a batch is replayed, and the table never holds more than two.
    """

    def __init__(self, path: str):
        self.path = path
        self.schema: T.StructType | None = None

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        self.schema = stamped.schema
        stamped.write.mode("overwrite").parquet(f"{self.path}/slot={batch_id % 2}")

    def read(self, spark: SparkSession) -> DataFrame:
        rows = _stored(spark, self.path, self.schema)
        newest = rows.agg(F.max(BATCH_COLUMN)).first()[0]
        return rows.filter(F.col(BATCH_COLUMN) == newest).drop(BATCH_COLUMN, "slot")


class WriteLog:
    """Every attempt at writing a micro-batch: its batch id and its earliest record's time."""

    def __init__(self, path: str):
        self.path = path

    def add(self, batch: DataFrame, batch_id: int) -> None:
        (batch.agg(F.min("timestamp").alias("first_record")).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(self.path))

    def replays(self, spark: SparkSession, table: DataFrame) -> DataFrame:
        """One row per replayed attempt, in order, with the rows that a sink without batch ids would have added again.

        ``table`` holds the rows written, with their batch ids.
        """
        attempts = spark.read.parquet(self.path).groupBy(BATCH_COLUMN).agg(
            F.min("first_record").alias("first_record"), F.count(F.lit(1)).alias("attempts"))
        rows = table.groupBy(BATCH_COLUMN).agg(F.count(F.lit(1)).alias("rows"))
        per_batch = attempts.join(rows, BATCH_COLUMN, "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
        # One row per batch, not per record, is put in order here.
        so_far = per_batch.withColumn("table_rows", F.sum("rows").over(Window.orderBy(BATCH_COLUMN)))
        again = so_far.filter("attempts > 1").withColumn("attempt", F.explode(F.sequence(F.lit(2), "attempts")))
        return again.select(
            F.row_number().over(Window.orderBy(BATCH_COLUMN, "attempt")).alias("restart_no"), F.to_date("first_record").alias("record_date"),
            F.lit(1).cast("bigint").alias("batches_replayed"), F.col("rows").alias("rows_replayed"), "table_rows")
