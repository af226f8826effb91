"""The warehouse build with failing models, and the fact table updated month by month."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, rows_of_sql
from ridelake.plans import data_tests, models, warehouse
from ridelake.sources.tables import read_table

MODEL_SQL = {"stg_green_trips": models.STG_GREEN_TRIPS_SQL, "stg_yellow_trips": models.STG_YELLOW_TRIPS_SQL, "dim_zones": models.DIM_ZONES_SQL,
             "int_trips_unioned": models.INT_TRIPS_UNIONED_SQL, "int_trips": models.INT_TRIPS_SQL, "fct_trips": models.FCT_TRIPS_SQL}


@pytest.mark.parametrize("table", ["sf", "odd"])
def test_loss_report_matches_sql(spark, request, table):
    folder = request.getfixturevalue(table)
    assert_same(warehouse.incremental_loss_report(spark, folder), folder, warehouse.INCREMENTAL_LOSS_REPORT_SQL)


def test_models_agree_with_their_own_queries_and_tests(spark, sf):
    found = {r.model: r for r in warehouse.build_trip_warehouse(spark, sf).collect()}
    assert list(found) == [m.name for m in warehouse.TRIP_MODELS]
    failures = {}
    for row in data_tests.trip_model_tests(spark, sf).collect():
        failures[row.model] = failures.get(row.model, 0) + (row.failures > 0)
    for model in warehouse.TRIP_MODELS:
        row = found[model.name]
        if any(found[n].status != "passed" for n in model.needs):
            assert (row.status, row.row_count, row.failed_tests) == ("skipped", None, None)
            continue
        assert row.failed_tests == failures.get(model.tested_as, 0) and row.status == ("failed" if row.failed_tests else "passed")
        if model.name in MODEL_SQL:
            assert row.row_count == rows_of_sql(sf, f"SELECT count(*) FROM ({MODEL_SQL[model.name]})")[0][0]


def tables(spark, sf):
    """Only trips between known zones, so that every test passes."""
    found = {t: read_table(spark, sf, t) for t in warehouse.SOURCES}
    for t in ("yellow_trips", "green_trips"):
        found[t] = found[t].filter(F.col("PULocationID").between(1, 265) & F.col("DOLocationID").between(1, 265)).limit(500)
    return found


def test_sound_sources_pass_everywhere(spark, sf, tmp_dir):
    rows = warehouse.build_warehouse(spark, tables(spark, sf), tmp_dir).collect()
    assert {r.status for r in rows} == {"passed"} and all(r.row_count > 0 and r.failed_tests == 0 for r in rows)


def test_what_needs_a_broken_model_is_skipped(spark, sf, tmp_dir):
    """A payment code that stands twice breaks the lookup, and with it all models that join it."""
    found = tables(spark, sf)
    found["payment_types"] = found["payment_types"].union(found["payment_types"].limit(1))
    report = {r.model: r.status for r in warehouse.build_warehouse(spark, found, tmp_dir).collect()}
    assert report.pop("payment_types") == "failed"
    assert {m for m, s in report.items() if s == "skipped"} == {"int_trips", "fct_trips", "dim_vendors", "monthly_zone_revenue"}
    assert {s for s in report.values()} == {"skipped", "passed"}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{tmp_dir}/int_trips")
