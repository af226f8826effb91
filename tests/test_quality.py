"""Every data test catches a fault planted in rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from ridelake.operators.quality import (
    ContractError, check_accepted_values, check_freshness, check_not_null, check_relationships, check_unique,
    check_unique_combination, contract_problems, enforce_contract,
)
from ridelake.plans.data_tests import DECLARED_TESTS


def test_suite_has_33_tests():
    assert len(DECLARED_TESTS) == 33
    kinds = [t.kind for t in DECLARED_TESTS]
    assert kinds.count("not_null") == 22 and kinds.count("unique") == 5
    assert kinds.count("accepted_values") == 3 and kinds.count("relationships") == 2


def test_checks_find_planted_faults(spark):
    df = spark.createDataFrame([("a", 1, "Green"), ("a", None, "Yellow"), (None, 3, "green"), ("b", 4, None)],
                               "id string, zone int, service string")
    assert sorted(tuple(r) for r in check_not_null(df, ["id", "zone"], "id").collect()) == [("id", None), ("zone", "a")]
    assert [tuple(r) for r in check_unique(df, "id").collect()] == [("a", 2)]
    assert [tuple(r) for r in check_accepted_values(df, "service", ["Green", "Yellow"]).collect()] == [("green", 1)]
    parents = spark.createDataFrame([(1,), (4,)], "locationid int")
    orphans = check_relationships(df, "zone", parents, "locationid", "id").collect()
    assert [(r.id, r.value) for r in orphans] == [(None, 3)]
    dup = spark.createDataFrame([(None, 1), (None, 1), (2, 1)], "a int, b int")
    assert [tuple(r) for r in check_unique_combination(dup, ["a", "b"]).collect()] == [(None, 1, 2)]


def test_freshness_statuses(spark):
    as_of = "2021-01-02 00:00:00"
    for newest, status in ((dt.datetime(2021, 1, 1, 0, 0), "pass"), (dt.datetime(2020, 12, 31, 12), "warn"),
                           (dt.datetime(2020, 12, 30), "error"), (dt.datetime(2031, 1, 1), "pass")):
        df = spark.createDataFrame([(newest,)], "ts timestamp")
        assert check_freshness(df, "ts", as_of, "s").first().status == status
    empty = spark.createDataFrame([], "ts timestamp")
    row = check_freshness(empty, "ts", as_of, "s").first()
    assert row.status == "error" and row.max_loaded_at is None


def test_contract_problems():
    declared = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    same = T.StructType([T.StructField("B", T.StringType(), False), T.StructField("A", T.IntegerType())])
    assert contract_problems(same, declared) == []
    wrong = T.StructType([T.StructField("a", T.LongType()), T.StructField("c", T.StringType())])
    assert len(contract_problems(wrong, declared)) == 3


def test_enforce_contract_refuses(spark):
    declared = T.StructType([T.StructField("a", T.IntegerType())])
    with pytest.raises(ContractError):
        enforce_contract(spark.createDataFrame([(1,)], "a bigint"), declared)
    enforce_contract(spark.createDataFrame([(1,)], "a int"), declared)
