"""Topic records with Kafka's columns (topic, key, value, timestamp, partition, offset).

In production the source is ``format("kafka")``; the same jobs accept a folder or
table of records with those columns, read as a batch or as a file stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.schemas import MESSAGE
from ridelake.session import prepare
from ridelake.sources.tables import utc_timestamps


def _topics(df: DataFrame, topics: Sequence[str] | str | None) -> DataFrame:
    if topics is None:
        return df
    topics = [topics] if isinstance(topics, str) else list(topics)
    return df.filter(F.col("topic").isin(topics))


def read_topic(spark: SparkSession, path: str, topics: Sequence[str] | str | None = None,
               fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Read topic records as a batch."""
    prepare(spark)
    if fmt == "kafka":
        df = spark.read.format("kafka").options(**(options or {})).load()
    else:
        df = utc_timestamps(spark.read.format(fmt).options(**(options or {})).load(path))
    return _topics(df, topics)


def _stream_glob(path: str) -> str:
    """A file source needs a folder or a pattern; a single file becomes a one-name pattern."""
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        head, _, tail = path.rpartition("/")
        return f"{head}/{{{tail}}}"
    return path


def read_topic_stream(spark: SparkSession, path: str, topics: Sequence[str] | str | None = None,
                      fmt: str = "parquet", options: dict[str, str] | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read topic records as a stream (Kafka, or files with Kafka's columns)."""
    prepare(spark)
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        df = reader.load()
    else:
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = utc_timestamps(reader.schema(MESSAGE).load(_stream_glob(path)))
    return _topics(df, topics)
