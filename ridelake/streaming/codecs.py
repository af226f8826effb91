"""Message codecs: JSON and delimited ride records to typed rows and back, schema versions,
and registry-framed Avro.  Messages carry Kafka's columns; values are UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.scalars import parse_timestamp

#: Separator of delimited ride values.
DELIMITER = ", "
#: Text layout of times inside messages.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def value_text(col: str = "value") -> Column:
    return F.col(col).cast("string")


#: A finite decimal number; names such as NaN and type suffixes such as 50d are no numbers.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _number(text: Column) -> Column:
    number = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def is_json_object(text: Column) -> Column:
    """Whether the text is one JSON object and nothing else.

    It must be the only item of a list and also the only field of an object: text that closes
    the list to go on behind it, as in ``{}], [{}``, does not fit into the object.
    """
    in_list = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))) == 1
    return F.coalesce(in_list & in_object, F.lit(False)) & F.json_object_keys(text).isNotNull()


# --- ride events (JSON, epoch-millisecond pickup) ---------------------------------------------

_RIDE_EVENT_TEXT = ("PULocationID string, DOLocationID string, trip_distance string, "
                    "total_amount string, tpep_pickup_datetime string")


def ride_event_columns(value: Column) -> dict[str, Column]:
    """Typed ride-event fields and a ``decodable`` flag.

    Numbers may arrive as JSON numbers or as numeric text; fractional epoch
    milliseconds are cut to whole milliseconds.  A record is undecodable when the
    value is not a JSON object or the pickup zone or pickup time is missing, not
    numeric or too large for its type.
    """
    parsed = F.from_json(value, _RIDE_EVENT_TEXT)
    pu = _number(parsed["PULocationID"])
    ts = _number(parsed["tpep_pickup_datetime"])
    zone, time = pu.try_cast("int"), ts.try_cast("bigint")
    return {
        "PULocationID": zone,
        "DOLocationID": _number(parsed["DOLocationID"]).try_cast("int"),
        "trip_distance": _number(parsed["trip_distance"]),
        "total_amount": _number(parsed["total_amount"]),
        "event_timestamp": F.timestamp_millis(time),
        "decodable": is_json_object(value) & zone.isNotNull() & time.isNotNull(),
    }


RIDE_EVENT_COLUMNS = ["partition", "offset", "PULocationID", "DOLocationID", "trip_distance",
                      "total_amount", "event_timestamp"]


def split_ride_events(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode ride events into (decoded rows, quarantined records with their offsets)."""
    cols = ride_event_columns(value_text())
    tagged = messages.withColumns(cols)
    good = tagged.filter(F.col("decodable")).select(*RIDE_EVENT_COLUMNS)
    bad = tagged.filter(~F.col("decodable")).select("topic", "partition", "offset", "timestamp", "value")
    return good, bad


def decode_ride_events(messages: DataFrame) -> DataFrame:
    """Decoded ride events; undecodable records are left out (see ``split_ride_events``)."""
    return split_ride_events(messages)[0]


# --- delimited rides --------------------------------------------------------------------------

DELIMITED_FIELDS = [("vendor_id", "int"), ("tpep_pickup_datetime", "timestamp"),
                    ("tpep_dropoff_datetime", "timestamp"), ("passenger_count", "int"),
                    ("trip_distance", "float"), ("payment_type", "int"), ("total_amount", "float")]


def decode_delimited(messages: DataFrame, fields: Sequence[tuple[str, str]] = DELIMITED_FIELDS,
                     keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Split values on ', ' and cast by position; a missing, empty or unparsable field is null."""
    parts = F.split(value_text(), DELIMITER)
    cols = []
    for i, (name, dtype) in enumerate(fields):
        raw = F.get(parts, i)
        raw = F.when(raw != "", raw)
        typed = parse_timestamp(raw, MESSAGE_TIME_FORMAT) if dtype == "timestamp" else raw.try_cast(dtype)
        cols.append(typed.alias(name))
    return messages.select(*keep, *cols)


def _plain_number_text(c: Column) -> Column:
    """Shortest round-trip text of a double, never in exponent form, with a digit after the point."""
    text = c.cast("string")
    plain = F.regexp_replace(F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), "0+$", ""),
                             r"\.$", ".0")
    return F.when(text.contains("E") & plain.isNotNull(), plain).otherwise(text)


def field_text(c: Column, dtype: str) -> Column:
    """One delimited field: times as yyyy-MM-dd HH:mm:ss, numbers as plain text, null as empty."""
    if dtype == "timestamp":
        text = F.date_format(c, MESSAGE_TIME_FORMAT)
    elif dtype in ("double", "float"):
        text = _plain_number_text(c.cast("double"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def encode_delimited(rows: DataFrame, value_columns: Sequence[tuple[str, str]], key_column: str | None,
                     topic: str) -> DataFrame:
    """Rows to messages: key is ``key_column`` as text, value the fields joined by ', '."""
    value = F.concat_ws(DELIMITER, *[field_text(F.col(c), t) for c, t in value_columns])
    key = F.col(key_column).cast("string").cast("binary") if key_column else F.lit(None).cast("binary")
    return rows.select(F.lit(topic).alias("topic"), key.alias("key"), value.cast("binary").alias("value"))


def encode_json(rows: DataFrame, fields: Sequence[Column], topic: str, key: Column | None = None) -> DataFrame:
    """Rows to JSON messages; null fields are written as JSON null."""
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    k = key.cast("string").cast("binary") if key is not None else F.lit(None).cast("binary")
    return rows.select(F.lit(topic).alias("topic"), k.alias("key"), value.cast("binary").alias("value"))


# --- green trips sent as strings --------------------------------------------------------------

def decode_all_strings(messages: DataFrame, fields: Sequence[tuple[str, str]],
                       time_format: str = MESSAGE_TIME_FORMAT) -> DataFrame:
    """JSON objects whose every field is text, cast to the declared types.

    An empty string, a missing key or text that does not parse gives null;
    undecodable JSON gives a row of nulls.  No other column is kept.
    """
    schema = ", ".join(f"`{name}` string" for name, _ in fields)
    parsed = F.from_json(value_text(), schema)
    cols = []
    for name, dtype in fields:
        raw = parsed[name]
        raw = F.when(raw != "", raw)
        if dtype == "timestamp":
            typed = parse_timestamp(raw, time_format)
        elif dtype == "string":
            typed = raw
        else:
            typed = raw.try_cast(dtype)
        cols.append(typed.alias(name))
    return messages.select(*cols)


# --- record versions --------------------------------------------------------------------------

CONFORMED_COLUMNS = ["partition", "offset", "schema_version", "vendor_id", "passenger_count",
                     "trip_distance", "pu_location_id"]


def conform_versions(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read ride records of three schema versions into one schema: (conformed, set aside).

    Version 1 names the vendor ``vendor_id`` (text); version 2 renames it
    ``vendorId`` (text) and may add ``pu_location_id`` (defaults to null).  A
    ``vendorId`` sent as a JSON number is the incompatible version and is set
    aside with its offset, as is one of any other type and anything that is not a
    JSON object with a vendor.
    """
    text = value_text()
    keys = F.when(is_json_object(text), F.json_object_keys(text))
    fields = F.from_json(text, "vendor_id string, vendorId string, passenger_count string, "
                               "trip_distance string, pu_location_id string")
    vendor_type = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), "$.vendorId", "variant"))
    has_v1 = F.array_contains(keys, "vendor_id")
    has_v2 = F.array_contains(keys, "vendorId")
    version = (F.when(has_v1, F.lit(1)).when(has_v2 & (vendor_type == "STRING"), F.lit(2)))
    tagged = messages.select(
        "partition", "offset", "topic", "timestamp", "value",
        version.alias("schema_version"),
        F.when(has_v1, fields["vendor_id"]).otherwise(fields["vendorId"]).alias("vendor_id"),
        fields["passenger_count"].try_cast("int").alias("passenger_count"),
        fields["trip_distance"].try_cast("double").alias("trip_distance"),
        fields["pu_location_id"].try_cast("bigint").alias("pu_location_id"))
    good = tagged.filter(F.col("schema_version").isNotNull()).select(*CONFORMED_COLUMNS)
    aside = tagged.filter(F.col("schema_version").isNull()).select("topic", "partition", "offset",
                                                                   "timestamp", "value")
    return good, aside


# --- routing ----------------------------------------------------------------------------------

#: Amount at and above which a ride goes to the high branch.
HIGH_AMOUNT = 40.0


def branch_by_amount(messages: DataFrame, threshold: float = HIGH_AMOUNT,
                     high: str = "high_amount", low: str = "low_amount") -> DataFrame:
    """Tag each record with the topic it goes to; a null or non-numeric amount goes low."""
    amount = _number(F.from_json(value_text(), "total_amount string")["total_amount"])
    return messages.select("partition", "offset", amount.alias("total_amount"),
                           F.when(amount >= threshold, F.lit(high)).otherwise(F.lit(low)).alias("target_topic"),
                           "key", "value")


# --- registry-framed Avro ---------------------------------------------------------------------

def to_registry_avro(col: Column, schema_json: str, schema_id: int) -> Column:
    """Avro-encode a struct column behind the registry header (magic byte 0, 4-byte schema id)."""
    from pyspark.sql.avro.functions import to_avro

    header = F.unhex(F.lit("00" + format(schema_id, "08x")))
    return F.concat(header, to_avro(col, schema_json))


def from_registry_avro(col: Column, schema_json: str) -> Column:
    """Decode a registry-framed Avro value: drop the 5-byte header, then read with ``schema_json``."""
    from pyspark.sql.avro.functions import from_avro

    return from_avro(F.substring(col, 6, 2**31 - 1), schema_json)
