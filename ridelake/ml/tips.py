"""Tip regression: feature table, training with a deterministic holdout, feature statistics,
evaluation metrics, scoring, per-row explanations and penalty tuning.

The model is a Spark ML pipeline (mean imputation, category indexing with null as
its own category, one-hot encoding, linear regression).  With a few hundred
features the solver uses the normal equations: one distributed pass over the rows.
"""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.stats import exact_median
from ridelake.operators.tables import is_done, mark_done, source_stamp
from ridelake.session import named_path, scratch_path
from ridelake.sources.tables import read_table, table_path

NUMERIC = ["passenger_count", "trip_distance", "fare_amount", "tolls_amount"]
CATEGORICAL = ["PULocationID", "DOLocationID", "payment_type"]
LABEL = "tip_amount"
FEATURE_COLUMNS = ["passenger_count", "trip_distance", "PULocationID", "DOLocationID", "payment_type",
                   "fare_amount", "tolls_amount", "tip_amount"]
#: Share of rows held out for evaluation, chosen by a hash of the row's values.
HOLDOUT_PERCENT = 20


def tip_features(yellow: DataFrame) -> DataFrame:
    """Feature rows from yellow trips with a non-zero fare; zone and payment codes become text categories."""
    return yellow.filter(F.col("fare_amount").isNotNull() & (F.col("fare_amount") != 0)).select(
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("PULocationID").cast("string").alias("PULocationID"),
        F.col("DOLocationID").cast("string").alias("DOLocationID"),
        F.col("payment_type").cast("string").alias("payment_type"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("tolls_amount").cast("double").alias("tolls_amount"),
        F.col("tip_amount").cast("double").alias("tip_amount"))


def _data_key(spark: SparkSession, data_dir: str) -> str:
    """Names features and models by the trips they come from, so new trips never meet old ones."""
    return source_stamp(spark, table_path(data_dir, "yellow_trips"))


def feature_table_path(spark: SparkSession, data_dir: str) -> str:
    return named_path(spark, "tables", f"tip_features_{_data_key(spark, data_dir)}")


def tip_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from yellow trips and replace the stored one."""
    path = feature_table_path(spark, data_dir)
    tip_features(read_table(spark, data_dir, "yellow_trips")).write.mode("overwrite").parquet(path)
    mark_done(spark, path)
    return spark.read.parquet(path)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with a known label (the feature table, built unless a complete one is there)."""
    path = feature_table_path(spark, data_dir)
    features = spark.read.parquet(path) if is_done(spark, path) else tip_feature_table(spark, data_dir)
    return features.filter(F.col(LABEL).isNotNull())


def is_holdout(percent: int = HOLDOUT_PERCENT) -> Column:
    """True for about ``percent``% of rows, decided by a hash of the row's own values."""
    h = F.xxhash64(*[F.col(c) for c in FEATURE_COLUMNS])
    return F.pmod(h, F.lit(100)) < percent


def tip_pipeline(reg_param: float, elastic_net: float = 0.0) -> Pipeline:
    imputed = [f"{c}_imp" for c in NUMERIC]
    stages = [
        Imputer(inputCols=[f"{c}_d" for c in NUMERIC], outputCols=imputed, strategy="mean"),
        StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                      handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                      dropLast=True),
        VectorAssembler(inputCols=imputed + [f"{c}_vec" for c in CATEGORICAL], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                         regParam=reg_param, elasticNetParam=elastic_net),
    ]
    return Pipeline(stages=stages)


def _model_input(df: DataFrame) -> DataFrame:
    return df.withColumns({f"{c}_d": F.col(c).cast("double") for c in NUMERIC})


#: A tiny ridge penalty makes the fit unique: the one-hot columns of a feature add up to the
#: intercept column, so without it the weights of a category set are not identified.
DEFAULT_RIDGE = 1e-4


def fit(train: DataFrame, reg_param: float = DEFAULT_RIDGE, elastic_net: float = 0.0) -> PipelineModel:
    return tip_pipeline(reg_param, elastic_net).fit(_model_input(train))


def predict(model: PipelineModel, rows: DataFrame, out: str = "predicted_tip_amount") -> DataFrame:
    """Rows with ``out`` added; the input columns are kept unchanged."""
    scored = model.transform(_model_input(rows))
    return scored.select(*rows.columns, F.col("prediction").alias(out))


def model_path(spark: SparkSession, name: str) -> str:
    return named_path(spark, "models", name)


def save_model(model: PipelineModel, spark: SparkSession, name: str) -> None:
    model.write().overwrite().save(model_path(spark, name))
    mark_done(spark, model_path(spark, name))


def _metrics(scored: DataFrame, label: str, pred: str, train_mean: float) -> dict:
    e = F.col(label) - F.col(pred)
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
                     F.sum(e * e).alias("sse"), F.var_pop(label).alias("var"),
                     F.avg(F.abs(F.col(label) - F.lit(train_mean))).alias("baseline_mae"),
                     F.avg((F.col(label) - F.lit(train_mean)) ** 2).alias("baseline_mse")).first()
    n = row["n"] or 0
    r2 = 1 - row["sse"] / (row["var"] * n) if n and row["var"] else None
    return {"n": n, "mae": row["mae"], "mse": (row["sse"] / n) if n else None, "r2": r2,
            "baseline_mae": row["baseline_mae"], "baseline_mse": row["baseline_mse"]}


def default_model_name(spark: SparkSession, data_dir: str) -> str:
    return f"tip_model_{_data_key(spark, data_dir)}"


def train_tip_model(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Fit the tip regression on the non-held-out rows, report held-out quality, save it by name."""
    rows = training_rows(spark, data_dir).withColumn("_eval", is_holdout())
    train, held = rows.filter(~F.col("_eval")).drop("_eval"), rows.filter(F.col("_eval")).drop("_eval")
    model = fit(train)
    save_model(model, spark, name or default_model_name(spark, data_dir))
    counts = rows.groupBy("_eval").count().collect()
    n_eval = sum(r["count"] for r in counts if r["_eval"])
    n_train = sum(r["count"] for r in counts if not r["_eval"])
    train_mean = train.agg(F.avg(LABEL)).first()[0]
    m = _metrics(predict(model, held), LABEL, "predicted_tip_amount", train_mean)
    return spark.createDataFrame([(n_train, n_eval, m["mae"], m["r2"], m["baseline_mae"])],
                                 "n_train bigint, n_eval bigint, eval_mae double, eval_r2 double, baseline_mae double")


def tip_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store the tip model; one row of held-out quality figures."""
    return train_tip_model(spark, data_dir)


def load_or_train(spark: SparkSession, data_dir: str, name: str | None = None) -> PipelineModel:
    name = name or default_model_name(spark, data_dir)
    if not is_done(spark, model_path(spark, name)):
        train_tip_model(spark, data_dir, name)
    return PipelineModel.load(model_path(spark, name))


def tip_model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every training row with the stored tip model."""
    return predict(load_or_train(spark, data_dir), training_rows(spark, data_dir))


def feature_info(rows: DataFrame) -> DataFrame:
    """Per feature: min, max, mean, median, sample stddev (numeric) or distinct categories, and nulls.

    The numeric statistics come from one aggregation (means from exact decimal
    sums; the median is approximate, rank error below 0.01% of the rows).  The
    categorical columns are stacked into (feature, value) rows and counted in
    one grouped distinct aggregation, instead of one distinct pass per column.
    """
    aggs = []
    for c in NUMERIC:
        x = F.col(c).cast("double")
        exact_sum = F.sum(F.col(c).cast("decimal(38,6)")).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
                 (exact_sum / F.count(x)).alias(f"{c}__mean"),
                 F.percentile_approx(x, 0.5, 10000).cast("double").alias(f"{c}__median"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.count_if(x.isNull()).alias(f"{c}__nulls")]
    stats = rows.agg(*aggs)
    numeric = stats.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("input"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__median").alias("median"),
                 F.col(f"{c}__stddev").alias("stddev"), F.lit(None).cast("bigint").alias("category_count"),
                 F.col(f"{c}__nulls").cast("bigint").alias("null_count")) for c in NUMERIC])))
    stacked = rows.select(F.inline(F.array(*[F.struct(F.lit(c).alias("input"), F.col(c).cast("string").alias("value"))
                                             for c in CATEGORICAL])))
    none = F.lit(None).cast("double")
    categorical = stacked.groupBy("input").agg(
        F.count_distinct("value").alias("category_count"), F.count_if(F.col("value").isNull()).alias("null_count"))
    categorical = categorical.select("input", none.alias("min"), none.alias("max"), none.alias("mean"),
                                     none.alias("median"), none.alias("stddev"),
                                     F.col("category_count").cast("bigint").alias("category_count"),
                                     F.col("null_count").cast("bigint").alias("null_count"))
    return numeric.unionByName(categorical)


def tip_feature_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each feature over the training rows."""
    return feature_info(training_rows(spark, data_dir))


def regression_metrics(scored: DataFrame, label: str, pred: str) -> DataFrame:
    """MAE, MSE, MSLE, exact median absolute error, R2 and explained variance, as one row."""
    e = F.col(label) - F.col(pred)
    log_gap = F.log1p(F.greatest(F.col(pred), F.lit(0.0))) - F.log1p(F.greatest(F.col(label), F.lit(0.0)))
    row = scored.agg(F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"), F.avg(log_gap * log_gap).alias("msle"),
                     F.sum(e * e).alias("sse"), F.var_pop(label).alias("var_label"),
                     F.var_pop(e).alias("var_err"), F.count(F.lit(1)).alias("n")).first()
    median_abs = exact_median(scored.select(F.abs(e).alias("abs_err")), "abs_err",
                              stage_path=scratch_path(scored.sparkSession, "abs_errors"))
    r2 = 1 - row["sse"] / (row["var_label"] * row["n"]) if row["n"] and row["var_label"] else None
    ev = 1 - row["var_err"] / row["var_label"] if row["var_label"] else None
    return scored.sparkSession.createDataFrame(
        [(row["mae"], row["mse"], row["msle"], median_abs, r2, ev)],
        "mean_absolute_error double, mean_squared_error double, mean_squared_log_error double, "
        "median_absolute_error double, r2_score double, explained_variance double")


def stand_in_tip_model(rows: DataFrame) -> DataFrame:
    """A fixed stand-in model: 15% of the fare."""
    return rows.withColumn("predicted_tip_amount", F.col("fare_amount") * 0.15)


def tip_model_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression metrics of the stand-in tip model over the training rows."""
    return regression_metrics(stand_in_tip_model(training_rows(spark, data_dir)), LABEL, "predicted_tip_amount")


def _coefficients(model: PipelineModel) -> tuple[float, dict[str, float], dict[str, float], dict[str, dict[str, float]]]:
    imputer, indexer, _, _, lr = model.stages
    means = imputer.surrogateDF.first().asDict()
    coef = lr.coefficients.toArray()
    numeric = {c: float(coef[i]) for i, c in enumerate(NUMERIC)}
    mean_of = {c: float(means[f"{c}_d"]) for c in NUMERIC}
    offset = len(NUMERIC)
    categorical = {}
    for c, labels in zip(CATEGORICAL, indexer.labelsArray):
        categorical[c] = {lab: float(coef[offset + i]) for i, lab in enumerate(labels)}
        offset += len(labels)
    return float(lr.intercept), numeric, mean_of, categorical


def explain(model: PipelineModel, rows: DataFrame, top_k: int = 3) -> DataFrame:
    """Add the prediction, the baseline prediction and each row's ``top_k`` largest feature contributions.

    A numeric feature contributes weight * (value - training mean), with a
    missing value imputed by the mean; a category contributes its one-hot weight
    (zero for the reference category, null or unseen).  The baseline is the
    prediction at the training means and reference categories, so contributions
    add up to prediction minus baseline.
    """
    intercept, numeric, means, categorical = _coefficients(model)
    baseline = intercept + sum(numeric[c] * means[c] for c in NUMERIC)
    parts = []
    for c in NUMERIC:
        x = F.coalesce(F.col(c).cast("double"), F.lit(means[c]))
        parts.append(F.struct(F.lit(c).alias("feature"), (F.lit(numeric[c]) * (x - F.lit(means[c]))).alias("attribution")))
    for c in CATEGORICAL:
        weights = F.create_map(*[v for lab, w in categorical[c].items() for v in (F.lit(lab), F.lit(w))])
        w = F.coalesce(F.element_at(weights, F.col(c)), F.lit(0.0)) if categorical[c] else F.lit(0.0)
        parts.append(F.struct(F.lit(c).alias("feature"), w.alias("attribution")))
    ranked = F.array_sort(F.array(*parts), lambda a, b: F.when(F.abs(a["attribution"]) > F.abs(b["attribution"]), -1)
                          .when(F.abs(a["attribution"]) < F.abs(b["attribution"]), 1)
                          .when(a["feature"] < b["feature"], -1).when(a["feature"] > b["feature"], 1).otherwise(0))
    scored = predict(model, rows)
    return scored.select(*rows.columns, "predicted_tip_amount",
                         F.lit(baseline).alias("baseline_prediction_value"),
                         F.slice(ranked, 1, top_k).alias("top_feature_attributions"))


def tip_model_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the stored tip model and list each row's three largest feature contributions."""
    return explain(load_or_train(spark, data_dir), training_rows(spark, data_dir))


#: Tuning space: L1 drawn from [0, 20], L2 from these candidates.
L1_RANGE = (0.0, 20.0)
L2_CANDIDATES = [0.0, 0.1, 1.0, 10.0]


def penalties(l1: float, l2: float, n_rows: int) -> tuple[float, float]:
    """Map summed-loss L1 / L2 penalties to Spark's per-row (regParam, elasticNetParam)."""
    a = l1 / (2 * n_rows)
    b = l2 / n_rows
    reg = a + b
    if not reg:
        return DEFAULT_RIDGE, 0.0
    return reg, a / reg


def tune(rows: DataFrame, trials: int = 5, parallel: int = 2, seed: int = 7) -> tuple[DataFrame, PipelineModel]:
    """Fit ``trials`` penalty settings (``parallel`` at a time) and score each by held-out MSE."""
    spark = rows.sparkSession
    tagged = rows.withColumn("_eval", is_holdout())
    train, held = tagged.filter(~F.col("_eval")).drop("_eval"), tagged.filter(F.col("_eval")).drop("_eval")
    n_train = train.count()
    rng = random.Random(seed)
    settings = [(i + 1, round(rng.uniform(*L1_RANGE), 4), rng.choice(L2_CANDIDATES)) for i in range(trials)]

    def run(setting):
        trial, l1, l2 = setting
        reg, mix = penalties(l1, l2, max(n_train, 1))
        model = fit(train, reg, mix)
        loss = predict(model, held).agg(F.avg((F.col(LABEL) - F.col("predicted_tip_amount")) ** 2)).first()[0]
        return trial, l1, l2, float(loss), model

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        results = list(pool.map(run, settings))
    best = min(results, key=lambda r: (r[3], r[0]))
    table = spark.createDataFrame([(t, float(l1), float(l2), loss, t == best[0]) for t, l1, l2, loss, _ in results],
                                  "trial_id int, l1_reg double, l2_reg double, eval_loss double, is_optimal boolean")
    return table, best[4]


def tip_model_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the tip regression's penalties over five trials, two at a time; store the best model."""
    table, best = tune(training_rows(spark, data_dir))
    save_model(best, spark, f"{default_model_name(spark, data_dir)}_tuned")
    return table


TIP_FEATURE_TABLE_SQL = """
SELECT CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
       CAST(PULocationID AS VARCHAR) AS PULocationID, CAST(DOLocationID AS VARCHAR) AS DOLocationID,
       CAST(payment_type AS VARCHAR) AS payment_type, fare_amount, tolls_amount, tip_amount
FROM yellow_trips WHERE fare_amount IS NOT NULL AND fare_amount <> 0
"""

TIP_MODEL_EVALUATE_SQL = """
WITH s AS (SELECT tip_amount AS label, fare_amount * 0.15 AS pred FROM yellow_trips
           WHERE fare_amount IS NOT NULL AND fare_amount <> 0 AND tip_amount IS NOT NULL),
e AS (SELECT label, pred, label - pred AS err FROM s)
SELECT avg(abs(err)) AS mean_absolute_error, avg(err * err) AS mean_squared_error,
       avg(power(ln(1 + greatest(pred, 0)) - ln(1 + greatest(label, 0)), 2)) AS mean_squared_log_error,
       median(abs(err)) AS median_absolute_error,
       1 - sum(err * err) / (var_pop(label) * count(*)) AS r2_score,
       1 - var_pop(err) / var_pop(label) AS explained_variance
FROM e
"""
