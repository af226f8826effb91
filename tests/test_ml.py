"""Tip regression, exact statistics and retrieval against known answers and brute force."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ridelake.ml import tips
from ridelake.operators.stats import exact_median, kth_smallest


def test_exact_median_matches_numpy(spark):
    rng = random.Random(5)
    for n in (1, 2, 7, 1000, 1001):
        vals = [float(rng.choice([0.5, 1.25, 3.0, rng.random() * 100])) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
        assert exact_median(df, "x") == float(np.median(vals))
    vals = [rng.random() for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    assert kth_smallest(df, 1234, fetch_limit=50, bins=8) == sorted(vals)[1234]


def _synthetic(spark, n=3000):
    rng = random.Random(11)
    rows = []
    for _ in range(n):
        fare = round(rng.uniform(3, 60), 2)
        tolls = rng.choice([0.0, 0.0, 6.12])
        pay = rng.choice(["1", "2", None])
        tip = 0.2 * fare + 1.0 * tolls + (1.5 if pay == "1" else 0.0)
        rows.append((rng.randint(1, 4), round(rng.uniform(0.5, 10), 2), str(rng.randint(1, 5)),
                     str(rng.randint(1, 5)), pay, fare, tolls, round(tip, 6)))
    return spark.createDataFrame(rows, "passenger_count bigint, trip_distance double, PULocationID string, "
                                       "DOLocationID string, payment_type string, fare_amount double, "
                                       "tolls_amount double, tip_amount double")


def test_fit_recovers_known_relation_and_explanations_add_up(spark):
    rows = _synthetic(spark)
    model = tips.fit(rows)
    scored = tips.explain(model, rows)
    err = scored.agg(F.max(F.abs(F.col("tip_amount") - F.col("predicted_tip_amount")))).first()[0]
    assert err < 0.01
    sample = scored.limit(50).collect()
    for r in sample:
        assert len(r.top_feature_attributions) == 3
        mags = [abs(a.attribution) for a in r.top_feature_attributions]
        assert mags == sorted(mags, reverse=True)
    full = tips.explain(model, rows, top_k=7).limit(50).collect()
    for r in full:
        total = sum(a.attribution for a in r.top_feature_attributions)
        assert abs(total - (r.predicted_tip_amount - r.baseline_prediction_value)) <= 1e-6 * max(1.0, abs(total))


def test_holdout_is_deterministic(spark):
    rows = _synthetic(spark, 500)
    a = rows.filter(tips.is_holdout()).count()
    b = rows.repartition(7).filter(tips.is_holdout()).count()
    assert a == b and 50 < a < 150


def test_metrics_against_numpy(spark):
    rows = _synthetic(spark, 400)
    scored = tips.stand_in_tip_model(rows)
    m = tips.regression_metrics(scored, "tip_amount", "predicted_tip_amount").first()
    pdf = scored.toPandas()
    e = pdf.tip_amount - pdf.predicted_tip_amount
    assert abs(m.mean_absolute_error - e.abs().mean()) < 1e-9
    assert abs(m.median_absolute_error - float(np.median(e.abs()))) < 1e-12
    assert abs(m.explained_variance - (1 - e.var(ddof=0) / pdf.tip_amount.var(ddof=0))) < 1e-9


def test_tip_model_quality_bars(spark, sf):
    rows = tips.training_rows(spark, sf)
    n = rows.count()
    trained = tips.tip_model_train(spark, sf).first()
    assert trained.n_train + trained.n_eval == n
    assert trained.eval_mae <= 0.8 * trained.baseline_mae
    scored = tips.tip_model_predict(spark, sf)
    assert scored.count() == n
    mean_label = rows.agg(F.avg("tip_amount")).first()[0]
    m = scored.agg(F.avg(F.abs(F.col("tip_amount") - F.col("predicted_tip_amount"))).alias("mae"),
                   F.avg(F.abs(F.col("tip_amount") - F.lit(mean_label))).alias("base")).first()
    assert m.mae <= 0.8 * m.base
    explained = tips.explain(tips.load_or_train(spark, sf), rows, top_k=7).limit(200).collect()
    for r in explained:
        total = sum(a.attribution for a in r.top_feature_attributions)
        gap = r.predicted_tip_amount - r.baseline_prediction_value
        assert abs(total - gap) <= 1e-6 * max(1.0, abs(gap))


def test_tuning_beats_the_mean(spark, sf):
    table = tips.tip_model_tune(spark, sf).collect()
    assert sorted(r.trial_id for r in table) == [1, 2, 3, 4, 5]
    assert sum(r.is_optimal for r in table) == 1
    assert all(0 <= r.l1_reg <= 20 and r.l2_reg in (0.0, 0.1, 1.0, 10.0) for r in table)
    rows = tips.training_rows(spark, sf).withColumn("_eval", tips.is_holdout())
    train_mean = rows.filter(~F.col("_eval")).agg(F.avg("tip_amount")).first()[0]
    base_mse = rows.filter(F.col("_eval")).agg(F.avg((F.col("tip_amount") - F.lit(train_mean)) ** 2)).first()[0]
    best = [r for r in table if r.is_optimal][0]
    assert best.eval_loss <= base_mse
    assert best.eval_loss == min(r.eval_loss for r in table)


def test_feature_info_against_sql(spark, sf):
    from oracle import duck

    got = {r.input: r for r in tips.tip_feature_info(spark, sf).collect()}
    con = duck(sf)
    base = ("FROM yellow_trips WHERE fare_amount IS NOT NULL AND fare_amount <> 0 AND tip_amount IS NOT NULL")
    for c in tips.NUMERIC:
        mn, mx, mean, sd, nulls, n = con.execute(
            f"SELECT min({c}), max({c}), avg({c}), stddev_samp({c}), count(*) - count({c}), count({c}) {base}").fetchall()[0]
        r = got[c]
        assert (r.min, r.max, r.null_count) == (mn, mx, nulls)
        assert abs(r.mean - mean) < 1e-9 * max(1, abs(mean)) and abs(r.stddev - sd) < 1e-6 * max(1, sd)
        lo, hi = con.execute(
            f"SELECT count(*) FILTER (WHERE {c} < {r.median}), count(*) FILTER (WHERE {c} <= {r.median}) {base}"
        ).fetchall()[0]
        middle = (n - 1) / 2
        assert lo - 0.01 * n <= middle <= hi + 0.01 * n
    for c in tips.CATEGORICAL:
        cats, nulls = con.execute(f"SELECT count(DISTINCT {c}), count(*) - count({c}) {base}").fetchall()[0]
        assert (got[c].category_count, got[c].null_count) == (cats, nulls)


def test_features_follow_the_trips(spark, sf, tmp_dir):
    trips = spark.read.parquet(f"{sf}/yellow_trips.parquet")
    path = f"{tmp_dir}/yellow_trips.parquet"
    trips.limit(100).write.parquet(path)
    before = tips.training_rows(spark, tmp_dir).count()
    trips.limit(1000).write.mode("overwrite").parquet(path)
    assert before <= 100 < tips.training_rows(spark, tmp_dir).count()


def test_features_left_half_written_are_built_again(spark, tiny):
    """A write that broke off leaves a folder without the mark of a finished one."""
    path = tips.feature_table_path(spark, tiny)
    spark.createDataFrame([(1,)], "made_up int").write.mode("overwrite").parquet(path)
    assert set(tips.FEATURE_COLUMNS) <= set(tips.training_rows(spark, tiny).columns)
