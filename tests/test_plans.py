"""Physical plans: filters reach the scans, partitions are pruned, lookups are broadcast,
projections are pruned and the warehouse chain stays inside the JVM."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridelake.plans import fhv, lake_layout, models, revenue
from ridelake.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed_to_the_scan(spark, sf):
    plan = plan_of(fhv.fhv_trips_on_day(spark, sf))
    assert "PushedFilters: [IsNotNull(pickup_datetime), GreaterThanOrEqual(pickup_datetime" in plan
    assert "ReadSchema: struct<pickup_datetime:timestamp>" in plan


def test_day_partitions_are_pruned(spark, sf):
    plan = plan_of(lake_layout.vendors_in_date_range(spark, sf))
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    assert "ReadSchema: struct<VendorID:int>" in plan
    assert "(pickup_date#" in plan and "<= 2019-06-30)" in plan


def test_cluster_key_filter_is_pushed(spark, sf):
    plan = plan_of(lake_layout.vendor_trip_count_range(spark, sf))
    assert "PushedFilters: [IsNotNull(VendorID), EqualTo(VendorID,1)]" in plan


def test_monthly_revenue_prunes_columns(spark, sf):
    green = read_table(spark, sf, "green_trips")
    yellow = read_table(spark, sf, "yellow_trips")
    plan = plan_of(revenue.monthly_revenue(revenue.trips_union(green, yellow)))
    assert "source_file" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "partial_sum" in plan


def test_fact_uses_broadcast_lookups_and_no_python(spark, sf):
    plan = plan_of(models.build_fct_trips(spark, sf))
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_zone_pairs_aggregate_before_joining(spark, sf):
    plan = plan_of(fhv.top_zone_pairs(spark, sf))
    assert "TakeOrderedAndProject" in plan
    first_agg = plan.rfind("partial_count")
    assert first_agg > plan.rfind("BroadcastHashJoin")


def test_loads_move_no_row_for_a_few_resent_ones(spark, tmp_dir):
    from ridelake.operators.tables import first_load_wins, resent_keys

    rows = spark.createDataFrame([("a", "1"), ("a", "1"), ("a", "2"), ("b", "2"), (None, "1")], "id string, f string")
    resent_keys(rows, "id", "f").write.parquet(f"{tmp_dir}/resent")
    kept = first_load_wins(rows, "id", "f", spark.read.parquet(f"{tmp_dir}/resent"))
    assert "Exchange hashpartitioning" not in plan_of(kept)
    assert sorted(map(tuple, kept.collect())) == [("a", "1"), ("a", "1"), ("b", "2")]


def test_loads_shuffle_rows_once_to_drop_resent_ones_and_to_write(spark):
    from ridelake.operators.tables import first_load_laid_out

    rows = spark.createDataFrame([("a", "2"), ("a", "1"), ("a", "1"), ("b", "2"), (None, "1"), ("c", None)], "id string, f string")
    kept = first_load_laid_out(rows, "id", "f", F.substring("id", 1, 1))
    plan = plan_of(kept)
    assert plan.count("Exchange") == 1 and "Exchange rangepartitioning(_near" in plan and "Join" not in plan
    assert sorted(map(tuple, kept.collect())) == [("a", "1"), ("a", "1"), ("b", "2")]


def test_lake_copies_are_range_partitioned(spark):
    from ridelake.operators.tables import laid_out

    df = spark.range(100).selectExpr("id % 3 AS day", "id AS v")
    plan = plan_of(laid_out(df, ["day"], ["v"], tiebreak=["v"], num_partitions=4))
    assert "rangepartitioning(day" in plan and "Sort [day" in plan


def test_monthly_revenue_cuts_utc_months_in_any_session(spark, tiny):
    want = {tuple(r) for r in revenue.monthly_revenue_by_zone_id(spark, tiny).selectExpr("revenue_zone", "unix_seconds(revenue_month)").collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = revenue.monthly_revenue_by_zone_id(spark, tiny).selectExpr("revenue_zone", "unix_seconds(revenue_month)").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {tuple(r) for r in found} == want
