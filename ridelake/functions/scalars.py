"""Scalar column functions.  All are built-in Spark expressions, so they stay inside
whole-stage code generation; none calls back into Python."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_cast(c: ColumnLike, dtype: str) -> Column:
    """Cast that fails the job on a bad value (ANSI mode)."""
    return _col(c).cast(dtype)


def safe_cast(c: ColumnLike, dtype: str) -> Column:
    """Cast that gives null on a bad value instead of failing."""
    return _col(c).try_cast(dtype)


def fill_nulls(c: ColumnLike, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def _as_text(c: ColumnLike, null_text: str) -> Column:
    return F.coalesce(_col(c).cast("string"), F.lit(null_text))


def row_fingerprint(columns: Sequence[ColumnLike], sep: str = "", binary: bool = False) -> Column:
    """MD5 of the fields as text joined by ``sep`` (none by default), null as empty text.

    Returns 32 lower-case hex characters, or the 16 raw bytes when ``binary``.
    """
    digest = F.md5(F.concat_ws(sep, *[_as_text(c, "") for c in columns]))
    return F.unhex(digest) if binary else digest


#: Text that stands for a null field inside a surrogate key.
NULL_KEY_MARKER = "_null_"


def surrogate_key(columns: Sequence[ColumnLike]) -> Column:
    """Hex MD5 of the fields joined by '-', with a fixed marker for null."""
    return F.md5(F.concat_ws("-", *[_as_text(c, NULL_KEY_MARKER) for c in columns]))


def code_to_label(c: ColumnLike, labels: Mapping[int | str, str]) -> Column:
    """Map codes to labels with a ``CASE`` chain; any other code gives null."""
    col = _col(c)
    expr = None
    for code, label in labels.items():
        expr = (F.when(col == F.lit(code), F.lit(label)) if expr is None
                else expr.when(col == F.lit(code), F.lit(label)))
    return expr if expr is not None else F.lit(None).cast("string")


def concat_label(*parts: ColumnLike | str, sep: str | None = None) -> Column:
    """Join strings; null if any part is null (unlike ``concat_ws``)."""
    cols = [_col(p) for p in parts]
    if sep is not None:
        joined = []
        for i, c in enumerate(cols):
            if i:
                joined.append(F.lit(sep))
            joined.append(c)
        cols = joined
    return F.concat(*cols)


def truncate_time(c: ColumnLike, unit: str) -> Column:
    """Cut a timestamp to 'day' (a date), or to 'hour' / 'month' (timestamps)."""
    if unit == "day":
        return F.to_date(_col(c))
    return F.date_trunc(unit, _col(c))


def duration_minutes(start: ColumnLike, end: ColumnLike) -> Column:
    """Minute boundaries crossed between two times (00:00:59 to 00:01:01 is 1)."""
    a = F.unix_seconds(F.date_trunc("minute", _col(start)))
    b = F.unix_seconds(F.date_trunc("minute", _col(end)))
    return ((b - a) / F.lit(60)).cast("bigint")


def duration_seconds(start: ColumnLike, end: ColumnLike) -> Column:
    """Elapsed whole seconds between two times (negative when ``end`` is earlier)."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def epoch_millis(c: ColumnLike) -> Column:
    """Timestamp to integer epoch milliseconds."""
    return F.unix_millis(_col(c))


def from_epoch_millis(c: ColumnLike) -> Column:
    """Epoch milliseconds (integer, fractional or numeric text) to a timestamp; fractions are cut."""
    millis = _col(c).cast("string").try_cast("double").try_cast("bigint")
    return F.timestamp_millis(millis)


def parse_timestamp(c: ColumnLike, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to timestamp by exact pattern; text that does not match gives null."""
    return F.try_to_timestamp(_col(c), F.lit(pattern))


def base_id(c: ColumnLike) -> Column:
    """Coded dispatching-base id.

    Drops the first character and reads the rest as an integer n; the prefix is
    's/' when n divides by 7, else 'a/' when by 3, else 'e/'; then n in lower-case
    hex with at least three digits ('B02884' gives 's/b44').  Null or a rest that is
    not an integer gives null.
    """
    n = F.substring(_col(c), 2, 1 << 30).try_cast("bigint")
    prefix = (F.when(n % 7 == 0, F.lit("s/")).when(n % 3 == 0, F.lit("a/")).otherwise(F.lit("e/")))
    return F.when(n.isNotNull(), F.concat(prefix, F.format_string("%03x", n)))
