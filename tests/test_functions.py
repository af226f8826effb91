"""Scalar functions on small rows built here, including nulls and edge values."""

from __future__ import annotations

import datetime as dt

import pytest

from ridelake.functions import (
    base_id, code_to_label, concat_label, duration_minutes, duration_seconds, from_epoch_millis,
    parse_timestamp, row_fingerprint, safe_cast, strict_cast, surrogate_key,
)
from ridelake.schemas import VENDOR_NAMES


def test_base_id_examples(spark):
    df = spark.createDataFrame([("B02884",), ("B00003",), ("B00001",), (None,), ("Bxx12",), ("B03404 ",)], "b string")
    got = [r[0] for r in df.select(base_id("b")).collect()]
    assert got == ["s/b44", "a/003", "e/001", None, None, "e/d4c"]


def test_duration_minutes_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 0, 0, 59), dt.datetime(2020, 1, 1, 0, 1, 1)),
                                (dt.datetime(2020, 1, 1, 0, 5, 0), dt.datetime(2020, 1, 1, 0, 3, 30)),
                                (None, dt.datetime(2020, 1, 1))], "a timestamp, b timestamp")
    got = [r[0] for r in df.select(duration_minutes("a", "b")).collect()]
    assert got == [1, -2, None]
    secs = [r[0] for r in df.select(duration_seconds("a", "b")).collect()]
    assert secs == [2, -90, None]


def test_vendor_labels(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "v int")
    got = [r[0] for r in df.select(code_to_label("v", VENDOR_NAMES)).collect()]
    assert got == ["Creative Mobile Technologies", "VeriFone Inc.", None, "Unknown/Other", None]


def test_concat_label_propagates_null(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None)], "a string, b string")
    assert [r[0] for r in df.select(concat_label("a", "b", sep=" / ")).collect()] == ["A / B", None]


def test_row_fingerprint_null_is_empty_and_hex(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (2, None, "x")], "a int, b string, c string")
    ids = [r[0] for r in df.select(row_fingerprint(["a", "b", "c"])).collect()]
    assert ids[0] == ids[1] and ids[0] != ids[2]
    assert all(len(i) == 32 and i == i.lower() for i in ids)
    raw = df.select(row_fingerprint(["a", "b", "c"], binary=True)).first()[0]
    assert len(raw) == 16


def test_surrogate_key_separates_fields(spark):
    df = spark.createDataFrame([(1, 23), (12, 3), (None, 3)], "a int, b int")
    keys = [r[0] for r in df.select(surrogate_key(["a", "b"])).collect()]
    assert len(set(keys)) == 3


def test_epoch_millis_and_patterns(spark):
    df = spark.createDataFrame([("1578268965891.7",), ("1578268965891",), ("abc",), (None,)], "v string")
    got = [r[0] for r in df.select(from_epoch_millis("v")).collect()]
    assert got[0] == got[1] == dt.datetime(2020, 1, 6, 0, 2, 45, 891000)
    assert got[2] is None and got[3] is None
    ts = spark.createDataFrame([("2020-01-06 00:00:01",), ("2020-01-06T00:00:01",)], "s string")
    assert [r[0] for r in ts.select(parse_timestamp("s")).collect()] == [dt.datetime(2020, 1, 6, 0, 0, 1), None]


def test_strict_cast_fails_and_safe_cast_nulls(spark):
    df = spark.createDataFrame([("7",), ("x",)], "s string")
    assert [r[0] for r in df.select(safe_cast("s", "int")).collect()] == [7, None]
    with pytest.raises(Exception, match="CAST"):
        df.select(strict_cast("s", "int")).collect()
