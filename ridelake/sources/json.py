"""JSON documents whose nested arrays become rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_json_records(df: DataFrame, json_col: str, array_field: str,
                         keep: Sequence[str] = (), alias: str = "record") -> DataFrame:
    """One row per element of ``json_col``'s top-level array ``array_field``.

    Each element stays raw JSON text in column ``alias`` so that callers can tell
    a missing key from an explicit null.
    """
    parsed = F.from_json(F.col(json_col), f"`{array_field}` array<string>")
    return df.select(*keep, F.explode(parsed[array_field]).alias(alias))


def json_field_or_default(record: Column, field: str, default: str | None = "N/A") -> Column:
    """A field of a JSON object as text; a missing key gives ``default``, a JSON null stays null."""
    present = F.array_contains(F.json_object_keys(record), field)
    return F.when(present, F.get_json_object(record, f"$.{field}")).otherwise(F.lit(default))
