"""The command line runs the monthly revenue job end to end on the small tables."""

from __future__ import annotations

import os

from ridelake import cli


def test_monthly_revenue_command(spark, tiny, tmp_dir):
    out = os.path.join(tmp_dir, "revenue")
    cli.main(["monthly-revenue", "--input_green", f"{tiny}/green_trips.parquet",
              "--input_yellow", f"{tiny}/yellow_trips.parquet", "--output", out, "--files", "2"])
    written = spark.read.parquet(out)
    assert written.count() > 0
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) <= 2
    assert "revenue_monthly_total_amount" in written.columns


def test_zone_revenue_stream_command_resumes(spark, sf, tmp_dir):
    base = os.path.join(tmp_dir, "zone_revenue")
    cli.main(["zone-revenue-stream", "--data", sf, "--base", base, "--drain"])
    first = sorted(map(tuple, spark.read.parquet(f"{base}/table").drop("batch_id").collect()))
    cli.main(["zone-revenue-stream", "--data", sf, "--base", base, "--drain"])
    again = sorted(map(tuple, spark.read.parquet(f"{base}/table").drop("batch_id").collect()))
    assert first and again == first
