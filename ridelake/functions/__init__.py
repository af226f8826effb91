"""Column expressions: casts, hashes, labels, time arithmetic and coded ids."""

from ridelake.functions.scalars import (
    base_id, code_to_label, concat_label, duration_minutes, duration_seconds, epoch_millis,
    fill_nulls, from_epoch_millis, parse_timestamp, row_fingerprint, safe_cast, strict_cast,
    surrogate_key, truncate_time,
)

__all__ = [
    "base_id", "code_to_label", "concat_label", "duration_minutes", "duration_seconds",
    "epoch_millis", "fill_nulls", "from_epoch_millis", "parse_timestamp", "row_fingerprint",
    "safe_cast", "strict_cast", "surrogate_key", "truncate_time",
]
