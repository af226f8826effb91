"""Readers: Parquet lake tables, typed and untyped CSV, JSON documents, seeds and topic files."""

from ridelake.sources.tables import read_table, scan_parquet_glob, utc_timestamps
from ridelake.sources.csv import (
    external_table, infer_csv_schema, load_seed, scan_csv_strings, scan_csv_typed,
)
from ridelake.sources.json import explode_json_records, json_field_or_default
from ridelake.sources.messages import read_topic, read_topic_stream

__all__ = [
    "load_seed", "read_table", "scan_parquet_glob", "utc_timestamps", "external_table", "infer_csv_schema",
    "scan_csv_strings", "scan_csv_typed", "explode_json_records", "json_field_or_default",
    "read_topic", "read_topic_stream",
]
