"""Readers on small files built here: seeds, CSV inference, JSON pages and tables over files."""

from __future__ import annotations

import os

from ridelake.plans.products import avg_price_by_brand, product_rows
from ridelake.schemas import ZONES
from ridelake.sources import external_table, infer_csv_schema, load_seed


def test_seed_keeps_na_text(spark, tmp_dir):
    path = os.path.join(tmp_dir, "zones.csv")
    with open(path, "w") as fh:
        fh.write("locationid,borough,zone,service_zone\n1,EWR,Newark Airport,EWR\n264,Unknown,NV,N/A\n"
                 "265,N/A,NA,N/A\n")
    rows = [tuple(r) for r in load_seed(spark, path, ZONES).orderBy("locationid").collect()]
    assert rows[-1] == (265, "N/A", "NA", "N/A")
    assert rows[1] == (264, "Unknown", "NV", "N/A")


def test_infer_rules(spark, tmp_dir):
    path = os.path.join(tmp_dir, "trips.csv")
    lines = ["a,b,c,d,e,f"]
    lines += ["1,1.5,x,,2020-01-01 00:00:00,7"] * 5
    lines += ["2,,y,,2020-01-01 00:00:01,"]
    lines += ["3,4,oops,,2020-01-02 00:00:00,8"]
    lines += ["zzz,zzz,zzz,zzz,zzz,zzz"] * 3  # past the sample, ignored
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    got = {r.column_name: r.inferred_type for r in infer_csv_schema(spark, path, sample_rows=7).collect()}
    assert got == {"a": "bigint", "b": "double", "c": "string", "d": "double", "e": "string", "f": "double"}
    positions = [r.position for r in infer_csv_schema(spark, path, sample_rows=7).orderBy("position").collect()]
    assert positions == [1, 2, 3, 4, 5, 6]


def test_products_missing_and_null_brand(spark):
    bodies = ['{"products": [{"brand": "Acme", "price": 10.0}, {"price": 20.0}, {"brand": null, "price": 4},'
              ' {"brand": " acme", "price": 1.005}, {"brand": "Acme"}], "total": 5}',
              '{"products": [{"brand": "Acme", "price": 20.0}]}', '{"total": 0}']
    feeds = spark.createDataFrame([(b,) for b in bodies], "body string")
    rows = product_rows(feeds).collect()
    assert sorted((r.brand or "<null>") for r in rows) == [" acme", "<null>", "Acme", "Acme", "Acme", "N/A"]
    got = {r.brand: r.avg_price for r in avg_price_by_brand(product_rows(feeds)).collect()}
    assert got == {"Acme": 15.0, "N/A": 20.0, None: 4.0, " acme": 1.01}


def test_external_table_reads_in_place(spark, tmp_dir):
    path = os.path.join(tmp_dir, "ext")
    spark.createDataFrame([(1, "x"), (2, "y")], "a int, b string").write.parquet(path)
    df = external_table(spark, "ext_case", path)
    assert df.count() == 2 and spark.table("ext_case").count() == 2
