"""Relational operators against brute-force answers on rows built here."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ridelake.operators.relational import (
    dedup_keep_first, join_lookup_default, top_k, union_common_columns, union_with_defaults,
)


def _brute_first(rows, key_idx, order_idx):
    def sort_key(r):
        return tuple((r[i] is None, r[i] if r[i] is not None else 0) for i in order_idx)

    best = {}
    for r in rows:
        k = tuple(r[i] for i in key_idx)
        if k not in best or sort_key(r) < sort_key(best[k]):
            best[k] = r
    return sorted(best.values(), key=lambda r: str(r))


def test_dedup_keep_first_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(400):
        rows.append((rng.choice([1, 2, None]), rng.choice([10, 11]),
                     rng.choice([None, dt.datetime(2020, 1, 1, 0, rng.randint(0, 3))]),
                     rng.choice([None, 1.5, 2.5, 0.0]), rng.choice(["a", "b", None])))
    rows += [rows[0], rows[0]]  # exact repeats
    df = spark.createDataFrame(rows, "k1 int, k2 int, drop_ts timestamp, amount double, flag string")
    got = dedup_keep_first(df, ["k1", "k2"], ["drop_ts"]).collect()
    want = _brute_first(rows, [0, 1], [2, 3, 4])
    assert sorted((tuple(r) for r in got), key=str) == want
    assert dedup_keep_first(df, ["k1", "k2"], ["drop_ts"]).columns == df.columns


def test_dedup_plan_combines_map_side(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    plan = dedup_keep_first(df, ["a"], ["b"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan


def test_union_common_columns_keeps_left_order(spark):
    g = spark.createDataFrame([(1, "x", 5.0)], "a int, only_green string, c double")
    y = spark.createDataFrame([(2.0, 7)], "c double, a int")
    out = union_common_columns({"green": g, "yellow": y})
    assert out.columns == ["a", "c", "service_type"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 5.0, "green"), (7, 2.0, "yellow")]


def test_union_with_defaults_fills_missing(spark):
    g = spark.createDataFrame([(1, 2)], "a int, t int")
    y = spark.createDataFrame([(3,)], "a int")
    out = union_with_defaults({"G": g, "Y": y}, ["a", "t"], {"Y": {"t": F.lit(1)}})
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2, "G"), (3, 1, "Y")]


def test_lookup_default_null_and_missing_codes(spark):
    trips = spark.createDataFrame([(None,), (7,), (1,)], "payment_type int")
    lookup = spark.createDataFrame([(0, "Unknown"), (1, "Credit card")], "payment_type int, description string")
    out = join_lookup_default(trips, lookup, "payment_type", "payment_type", "description", "label")
    assert sorted(tuple(r) for r in out.collect()) == [(0, "Unknown"), (1, "Credit card"), (7, "Unknown")]


def test_lookup_joins_leave_the_size_check_to_spark(spark):
    trips, lookup = spark.range(50).withColumnRenamed("id", "code"), spark.range(50).selectExpr("id", "string(id) AS label")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_lookup_default(trips, lookup, "code", "id", "label", "out")
        assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_top_k_is_bounded_sort(spark):
    df = spark.range(100).withColumn("v", F.col("id") % 7)
    out = top_k(df, [F.col("v").desc(), F.col("id").asc()], 3)
    assert [tuple(r) for r in out.collect()] == [(6, 6), (13, 6), (20, 6)]
    assert "TakeOrderedAndProject" in out._jdf.queryExecution().executedPlan().toString()
