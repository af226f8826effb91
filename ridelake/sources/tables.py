"""Parquet lake tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.session import prepare


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read the Parquet table ``name`` under ``base_dir``; timestamps come back in UTC.

    The session is pinned to UTC first, so day, hour and month cuts are UTC cuts
    whatever session the caller brings.
    """
    prepare(spark)
    df = utc_timestamps(spark.read.parquet(table_path(base_dir, name)))
    return df.select(*columns) if columns else df


def scan_parquet_glob(spark: SparkSession, *globs: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read many Parquet folders by wildcard, optionally keeping a column subset."""
    df = utc_timestamps(spark.read.parquet(*globs))
    return df.select(*columns) if columns else df


def utc_timestamps(df: DataFrame) -> DataFrame:
    """Cast zoneless timestamps to instants so watermarks and epoch arithmetic accept them."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({name: F.col(name).cast("timestamp") for name in ntz})
