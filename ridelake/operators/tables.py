"""Table layout and loading on Parquet: sized and partitioned writes, partition statistics,
insert-only and upsert merges, high-water-mark increments and month backfills.

Parquet has no ``MERGE``; merges here compute the new content of the partitions a
batch touches and overwrite just those (dynamic partition overwrite).  That is not
atomic across partitions, and each target needs a single writer at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ridelake.session import scratch_path


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; only for one that the caller itself made in the same run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


#: Marker file a completed table build leaves behind.
DONE_MARKER = "_BUILD_DONE"


def mark_done(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/{DONE_MARKER}")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(marker, True).close()


def is_done(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/{DONE_MARKER}")


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a partition column, from the folder names alone (no data file is opened)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{column}="
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append(jvm.java.net.URLDecoder.decode(name[len(prefix):], "UTF-8"))
    return out


def write_parquet_sized(df: DataFrame, path: str, n_files: int | None = None, mode: str = "overwrite",
                        compression: str | None = None, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet as exactly ``n_files`` files with equal numbers of rows, whatever values repeat.

    Rows are dealt out in turn, not by a key.  Fewer rows than files leave some files out.
    """
    writer = (df.repartition(n_files) if n_files else df).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def laid_out(df: DataFrame, partition_cols: Sequence[str], cluster_cols: Sequence[str] = (),
             tiebreak: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned on (partition, cluster, tiebreak) columns and sorted by
    (partition, cluster) inside each task, ready for a partitioned write."""
    keys = [*partition_cols, *cluster_cols, *tiebreak]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*partition_cols, *cluster_cols)


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                      cluster_cols: Sequence[str] = (), tiebreak: Sequence[str] = (),
                      num_partitions: int | None = None, mode: str = "overwrite") -> None:
    """Write a table partitioned by ``partition_cols`` and ordered by ``cluster_cols`` inside
    each partition, so Parquet min/max statistics skip row groups on the cluster key.

    Rows are range-partitioned on (partition, cluster, tiebreak) columns: each task
    writes a contiguous key range (few files per partition), and a hot partition or
    cluster value is split across tasks by the tiebreak columns instead of landing
    in a single task.
    """
    laid = laid_out(df, partition_cols, cluster_cols, tiebreak, num_partitions)
    writer = laid.write.mode(mode).partitionBy(*partition_cols)
    # In a table that exists, only the partitions written are replaced; a new one needs no staging for that.
    exists = path_exists(df.sparkSession, path)
    writer.option("partitionOverwriteMode", "dynamic" if exists else "static").parquet(path)


def partition_stats(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """Partitions of a table with their row counts, largest first.

    Only the partition column is selected, so rows are counted from Parquet
    footers without reading data pages.
    """
    return (spark.read.parquet(path).groupBy(partition_col).agg(F.count(F.lit(1)).alias("total_rows"))
            .orderBy(F.col("total_rows").desc(), F.col(partition_col).asc()))


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet data files under a folder: path and length in bytes; no file is opened."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
            .load(path).select("path", "length"))


def create_table_if_absent(spark: SparkSession, path: str, schema: T.StructType,
                           partition_cols: Sequence[str] = ()) -> bool:
    """Create an empty typed Parquet table at ``path`` unless one exists; True when created."""
    if path_exists(spark, path):
        return False
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return True


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType | None = None,
                   comments: dict[str, str] | None = None) -> None:
    """Name a Parquet folder as a catalog table, with optional column descriptions."""
    if schema is not None:
        cols = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}"
            + (f" COMMENT '{comments[f.name]}'" if comments and f.name in comments else "")
            for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({cols}) USING parquet LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` USING parquet LOCATION '{path}'")


def materialize(df: DataFrame, view: str | None = None, path: str | None = None) -> DataFrame:
    """Keep a query as a temporary view, or replace a table at ``path`` with its result."""
    if path is not None:
        df.write.mode("overwrite").parquet(path)
        out = df.sparkSession.read.parquet(path)
    else:
        out = df
    if view:
        out.createOrReplaceTempView(view)
    return out


def merge_insert_new(spark: SparkSession, source: DataFrame, target_path: str, key: str,
                     partition_col: str | None = None,
                     lay_out: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Append the source rows whose ``key`` the target lacks; never update.

    Equal new rows in one batch are all inserted, as an insert-only ``MERGE``
    does.  With ``partition_col`` (a column that follows from the key) only the
    target partitions the batch touches are read.  ``lay_out`` arranges the new
    rows for the write in place of the usual range partitioning, and may drop
    some.  Returns the rows appended.
    """
    # The target shares the source's columns; an empty target has no files to infer them from.
    target = spark.read.schema(source.schema).parquet(target_path)
    if partition_col:
        touched = [r[0] for r in source.select(partition_col).distinct().collect()]
        target = target.filter(F.col(partition_col).isin(touched) | F.col(partition_col).isNull())
    new = source.join(target.select(key).distinct(), [key], "left_anti")
    if lay_out:
        new = lay_out(new)
    if partition_col and not lay_out:
        write_partitioned(new, target_path, [partition_col], tiebreak=[key], mode="append")
    else:
        _write_partitions(new, target_path, partition_col, mode="append")
    return new


def merge_upsert(spark: SparkSession, source: DataFrame, target_path: str, keys: Sequence[str],
                 partition_col: str | None = None) -> None:
    """Replace target rows whose ``keys`` match a source row, insert the rest, keep the others.

    The source is evaluated once, into a staging copy that goes when the merge is done.  If
    no key is in the table yet, its rows are appended; else the new content of the touched
    partitions is staged too and then written over those partitions only, so the partition
    column must follow from the key.  New source columns are added to the table (older rows
    read them as null).  Duplicate source keys are refused.
    """
    staging = scratch_path(spark, "merge")
    try:
        source.write.parquet(f"{staging}/source")
        rows = spark.read.schema(source.schema).parquet(f"{staging}/source")
        part = F.col(partition_col) if partition_col else F.lit(None)
        most, touched = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(part).alias("_part"))
                         .agg(F.max("_n"), F.collect_set("_part")).first())
        if most is None:
            return
        if most > 1:
            raise ValueError("merge_upsert: the source repeats a key")
        if not path_exists(spark, target_path):
            _write_partitions(rows, target_path, partition_col, "static")
            return
        target = spark.read.option("mergeSchema", "true").parquet(target_path)
        if partition_col:
            target = target.filter(F.col(partition_col).isin(touched))
        if target.join(rows.select(*keys), list(keys), "left_semi").isEmpty():
            _write_partitions(rows, target_path, partition_col, mode="append")
            return
        merged = target.join(rows.select(*keys), list(keys), "left_anti").unionByName(rows, allowMissingColumns=True)
        merged.write.parquet(f"{staging}/merged")
        _write_partitions(spark.read.schema(merged.schema).parquet(f"{staging}/merged"), target_path, partition_col,
                          "dynamic" if partition_col else "static")
    finally:
        remove_folder(spark, staging)


def _write_partitions(rows: DataFrame, path: str, partition_col: str | None, overwrite: str = "static", mode: str = "overwrite") -> None:
    writer = rows.write.mode(mode).option("partitionOverwriteMode", overwrite)
    (writer.partitionBy(partition_col) if partition_col else writer).parquet(path)


def high_water_mark(target: DataFrame | None, ts_col: str):
    """The target's newest ``ts_col`` (one value), or None for a missing or empty table."""
    if target is None:
        return None
    return target.agg(F.max(ts_col)).first()[0]


def incremental_rows(source: DataFrame, target: DataFrame | None, ts_col: str,
                     lookback_seconds: int = 0) -> DataFrame:
    """Source rows strictly newer than the target's newest ``ts_col``.

    A missing or empty target loads everything (a first run).  ``lookback_seconds``
    widens the window for late rows; the default is the strict test.
    """
    latest = high_water_mark(target, ts_col)
    if latest is None:
        return source
    bound = F.lit(latest).cast("timestamp")
    if lookback_seconds:
        bound = bound - F.make_dt_interval(secs=F.lit(lookback_seconds))
    return source.filter(F.col(ts_col) > bound)


def resent_keys(df: DataFrame, key: str, load_order_col: str) -> DataFrame:
    """Keys that several loads carry, each with the first of these loads as ``_first``.

    Aggregating map-side keeps a hot key from reaching a single task whole.
    """
    loads = df.groupBy(key).agg(F.min(load_order_col).alias("_first"), F.max(load_order_col).alias("_last"))
    return loads.filter("_first < _last").select(F.col(key).alias("_key"), "_first")


def first_load_wins(df: DataFrame, key: str, load_order_col: str, resent: DataFrame | None = None) -> DataFrame:
    """Rows that an insert-only merge keeps when loads arrive in ``load_order_col`` order.

    A row survives when no earlier load carried its key; repeats inside the first
    load all survive.  ``resent``: the table of ``resent_keys``, if it is stored already;
    Spark then knows its size and, while it is small, moves no other row for it.
    """
    resent = resent_keys(df, key, load_order_col) if resent is None else resent
    whole = df.filter(F.col(key).isNotNull() & F.col(load_order_col).isNotNull())
    return whole.join(resent, (F.col(key) == F.col("_key")) & (F.col(load_order_col) > F.col("_first")), "left_anti")


def first_load_laid_out(df: DataFrame, key: str, load_order_col: str, near: F.Column) -> DataFrame:
    """The rows of ``first_load_wins``, range-partitioned by (``near``, ``key``) for a partitioned write.

    One shuffle serves both, however many keys were sent again.  ``near`` must follow from the
    key; if it also tells the partition of nearly all rows, each task writes few partitions.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = df.filter(F.col(key).isNotNull() & F.col(load_order_col).isNotNull()).withColumn("_near", near)
    load = F.rank().over(Window.partitionBy("_near", key).orderBy(load_order_col))
    return whole.repartitionByRange(n, "_near", key).withColumn("_load", load).filter("_load = 1").drop("_near", "_load")


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def source_stamp(spark: SparkSession, path: str) -> str:
    """Changes whenever the files under ``path`` do; names what is derived from them."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    st = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    raw = f"{path}|{st.getLength()}|{st.getFileCount()}|{status.getModificationTime()}"
    return hashlib.sha1(raw.encode()).hexdigest()[:16]
