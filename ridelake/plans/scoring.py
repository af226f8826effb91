"""Batch scoring of trips with a replaceable model applied to Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridelake.session import ship_package
from ridelake.sources.tables import read_table

Model = Callable[[pd.DataFrame], pd.Series]


def stand_in_duration_model(batch: pd.DataFrame) -> pd.Series:
    """Stand-in duration model: five times the trip distance."""
    return batch["trip_distance"] * 5


def score_in_batches(df: DataFrame, model: Model, columns: Sequence[str],
                     output: str = "predicted_duration", output_type: T.DataType = T.DoubleType()) -> DataFrame:
    """Add ``output`` by calling ``model`` on pandas batches of ``columns`` (Arrow transfer)."""
    ship_package(df.sparkSession)
    kept = df.select(*columns)
    schema = T.StructType(list(kept.schema.fields) + [T.StructField(output, output_type, True)])

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(**{output: model(batch)})

    return kept.mapInPandas(apply, schema)


def score_trip_durations(spark: SparkSession, data_dir: str, model: Model = stand_in_duration_model) -> DataFrame:
    """Score every green trip's duration with ``model``."""
    trips = read_table(spark, data_dir, "green_trips")
    return score_in_batches(trips, model, ["VendorID", "lpep_pickup_datetime", "PULocationID",
                                           "DOLocationID", "trip_distance"])


SCORE_TRIP_DURATIONS_SQL = """
SELECT VendorID, timezone('UTC', lpep_pickup_datetime) AS lpep_pickup_datetime, PULocationID, DOLocationID,
       trip_distance, trip_distance * 5 AS predicted_duration FROM green_trips
"""
