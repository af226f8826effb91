"""The declared data tests of the trip models and seeds, and source freshness."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.quality import (
    check_accepted_values, check_freshness, check_not_null, check_relationships, check_unique,
    check_unique_combination,
)
from ridelake.plans import models
from ridelake.session import scratch_path
from ridelake.sources.tables import read_table

SERVICE_TYPES = ["Green", "Yellow"]
FCT_REQUIRED = ["trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"]


@dataclass(frozen=True)
class DataTest:
    """One declared test: its kind, the model and column(s) it reads, and its arguments."""

    model: str
    kind: str
    columns: tuple[str, ...]
    args: dict = field(default_factory=dict)

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.model}_{'__'.join(self.columns)}"


def _nn(model, *cols):
    return [DataTest(model, "not_null", (c,)) for c in cols]


#: The 33 declared tests of the staging, intermediate, mart and reporting models and seeds.
DECLARED_TESTS: list[DataTest] = [
    *_nn("stg_green_tripdata", "vendor_id", "pickup_datetime"),
    *_nn("stg_yellow_tripdata", "vendor_id", "pickup_datetime"),
    DataTest("int_trips", "unique", ("trip_id",)),
    *_nn("int_trips", "trip_id", "vendor_id", "service_type"),
    DataTest("int_trips", "accepted_values", ("service_type",), {"values": SERVICE_TYPES}),
    *_nn("int_trips", "pickup_datetime", "total_amount"),
    DataTest("dim_zones", "unique", ("location_id",)),
    *_nn("dim_zones", "location_id"),
    DataTest("dim_vendors", "unique", ("vendor_id",)),
    *_nn("dim_vendors", "vendor_id"),
    DataTest("fct_trips", "unique", ("trip_id",)),
    *_nn("fct_trips", "trip_id", "vendor_id"),
    DataTest("fct_trips", "accepted_values", ("service_type",), {"values": SERVICE_TYPES}),
    *_nn("fct_trips", "service_type"),
    DataTest("fct_trips", "relationships", ("pickup_location_id",), {"to": "dim_zones", "field": "location_id"}),
    DataTest("fct_trips", "relationships", ("dropoff_location_id",), {"to": "dim_zones", "field": "location_id"}),
    *_nn("fct_trips", "pickup_datetime", "total_amount"),
    DataTest("fct_monthly_zone_revenue", "unique_combination_of_columns",
             ("pickup_zone", "revenue_month", "service_type")),
    *_nn("fct_monthly_zone_revenue", "pickup_zone", "revenue_month", "service_type"),
    DataTest("fct_monthly_zone_revenue", "accepted_values", ("service_type",), {"values": SERVICE_TYPES}),
    *_nn("fct_monthly_zone_revenue", "revenue_monthly_total_amount", "total_monthly_trips"),
    DataTest("payment_type_lookup", "unique", ("payment_type",)),
    *_nn("payment_type_lookup", "payment_type"),
]


def build_models(spark: SparkSession, data_dir: str, materialize: bool = True) -> dict[str, DataFrame]:
    """All trip models by name; the table-materialized ones are written once and read back,
    so tests over them do not recompute the chain."""
    out_dir = scratch_path(spark, "trip_models")
    zones = read_table(spark, data_dir, "zones")
    payments = read_table(spark, data_dir, "payment_types")
    built = {
        "stg_green_tripdata": models.stg_green_trips(spark, data_dir),
        "stg_yellow_tripdata": models.stg_yellow_trips(spark, data_dir),
        "dim_zones": models.dim_zones_model(zones),
        "payment_type_lookup": payments,
    }

    def keep(name: str, df: DataFrame) -> DataFrame:
        if not materialize:
            return df
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    unioned = models.trips_unioned(built["stg_green_tripdata"], built["stg_yellow_tripdata"])
    built["int_trips"] = keep("int_trips", models.int_trips_model(unioned, payments))
    built["fct_trips"] = keep("fct_trips", models.fct_trips_model(built["int_trips"], zones))
    built["dim_vendors"] = models.dim_vendors_model(built["fct_trips"])
    built["fct_monthly_zone_revenue"] = keep("fct_monthly_zone_revenue",
                                             models.monthly_zone_revenue_model(built["fct_trips"]))
    return built


def failing_rows(test: DataTest, built: dict[str, DataFrame]) -> DataFrame:
    df = built[test.model]
    if test.kind == "not_null":
        return check_not_null(df, test.columns)
    if test.kind == "unique":
        return check_unique(df, test.columns[0])
    if test.kind == "accepted_values":
        return check_accepted_values(df, test.columns[0], test.args["values"])
    if test.kind == "relationships":
        return check_relationships(df, test.columns[0], built[test.args["to"]], test.args["field"])
    if test.kind == "unique_combination_of_columns":
        return check_unique_combination(df, test.columns)
    raise ValueError(f"unknown test kind {test.kind}")


def _failures_in_scan(test: DataTest) -> F.Column | None:
    """Failing rows of a test that looks at one row at a time, as an aggregate; None for other tests."""
    value = F.col(test.columns[0])
    if test.kind == "not_null":
        return F.count_if(value.isNull())
    if test.kind == "accepted_values":
        return F.count_if(value.isNotNull() & ~value.isin(test.args["values"]))
    return None


def run_data_tests(built: dict[str, DataFrame], tests: list[DataTest] = DECLARED_TESTS) -> DataFrame:
    """One row per test with its failure count and status, computed in a single job.

    All tests of a model that look at one row at a time share one scan.
    """
    def outcome(test: DataTest, failures: F.Column) -> F.Column:
        texts = {"test_name": test.name, "model": test.model, "test_type": test.kind, "column_name": ",".join(test.columns)}
        return F.struct(*[F.lit(v).alias(k) for k, v in texts.items()], failures.cast("bigint").alias("failures"))

    parts = []
    for model in dict.fromkeys(t.model for t in tests):
        own = [t for t in tests if t.model == model]
        scanned = [outcome(t, failures) for t in own if (failures := _failures_in_scan(t)) is not None]
        if scanned:
            parts.append(built[model].agg(F.array(*scanned).alias("tests")).select(F.inline("tests")))
        for test in own:
            if _failures_in_scan(test) is None:
                failures = F.count(F.lit(1)) if test.kind == "relationships" else F.coalesce(F.sum("n_records"), F.lit(0))
                parts.append(failing_rows(test, built).agg(outcome(test, failures).alias("test")).select("test.*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def trip_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 33 declared data tests over freshly built trip models and seeds."""
    return run_data_tests(build_models(spark, data_dir))


def check_fct_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null values in the trip fact's required columns, with the row's trip_id."""
    return check_not_null(models.build_fct_trips(spark, data_dir), FCT_REQUIRED, "trip_id")


def check_trip_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """trip_id values repeated in the trip fact."""
    return check_unique(models.build_fct_trips(spark, data_dir), "trip_id")


def check_trip_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural-key combinations repeated among the unioned trips, before deduplication."""
    return check_unique_combination(models.int_trips_unioned(spark, data_dir), models.TRIP_KEY)


def check_service_type_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """service_type values other than Green / Yellow in int_trips, fct_trips and the revenue report."""
    built = build_models(spark, data_dir)
    checks = [check_accepted_values(built[src], "service_type", SERVICE_TYPES, name)
              for name, src in (("int_trips", "int_trips"), ("fct_trips", "fct_trips"),
                                ("monthly_zone_revenue", "fct_monthly_zone_revenue"))]
    return checks[0].unionByName(checks[1]).unionByName(checks[2])


def check_zone_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and dropoff zone ids of the trip fact that have no zone row."""
    fact = models.build_fct_trips(spark, data_dir)
    zones = read_table(spark, data_dir, "zones")
    sides = [check_relationships(fact, c, zones, "locationid", "trip_id")
             for c in ("pickup_location_id", "dropoff_location_id")]
    return sides[0].unionByName(sides[1]).select("column_name", "trip_id",
                                                 F.col("value").cast("int").alias("location_id"))


def check_revenue_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (pickup_zone, revenue_month, service_type) in the monthly revenue report."""
    report = models.monthly_zone_revenue_model(models.build_fct_trips(spark, data_dir))
    return check_unique_combination(report, ["pickup_zone", "revenue_month", "service_type"])


#: Freshness is judged against this instant unless another is given.
FRESHNESS_AS_OF = "2021-01-02 00:00:00"


def source_freshness(spark: SparkSession, data_dir: str, as_of: str = FRESHNESS_AS_OF) -> DataFrame:
    """Age of the newest pickup of each raw source: pass within 24 h, warn within 48 h, else error."""
    yellow = check_freshness(read_table(spark, data_dir, "yellow_trips", ["tpep_pickup_datetime"]),
                             "tpep_pickup_datetime", as_of, "yellow_tripdata")
    green = check_freshness(read_table(spark, data_dir, "green_trips", ["lpep_pickup_datetime"]),
                            "lpep_pickup_datetime", as_of, "green_tripdata")
    return yellow.unionByName(green)


CHECK_FCT_NOT_NULL_SQL = f"""WITH {models._CHAIN}
SELECT c.column_name, f.trip_id FROM fct f,
  (VALUES ('trip_id'), ('vendor_id'), ('service_type'), ('pickup_datetime'), ('total_amount')) c(column_name)
WHERE (c.column_name = 'trip_id' AND f.trip_id IS NULL) OR (c.column_name = 'vendor_id' AND f.vendor_id IS NULL)
   OR (c.column_name = 'service_type' AND f.service_type IS NULL)
   OR (c.column_name = 'pickup_datetime' AND f.pickup_datetime IS NULL)
   OR (c.column_name = 'total_amount' AND f.total_amount IS NULL)"""

CHECK_TRIP_ID_UNIQUE_SQL = f"""WITH {models._CHAIN}
SELECT trip_id, count(*) AS n_records FROM fct WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

CHECK_TRIP_KEY_UNIQUE_SQL = f"""WITH {models._STG_YELLOW_CTE},{models._STG_GREEN_CTE},{models._UNIONED_CTE}
SELECT vendor_id, pickup_datetime, pickup_location_id, service_type, count(*) AS n_records
FROM unioned GROUP BY 1, 2, 3, 4 HAVING count(*) > 1"""

CHECK_ZONE_RELATIONSHIPS_SQL = f"""WITH {models._CHAIN}
SELECT 'pickup_location_id' AS column_name, trip_id, pickup_location_id AS location_id FROM fct
WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT locationid FROM zones)
UNION ALL
SELECT 'dropoff_location_id', trip_id, dropoff_location_id FROM fct
WHERE dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT locationid FROM zones)"""

CHECK_REVENUE_KEY_UNIQUE_SQL = f"""WITH {models._CHAIN},
report AS (SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
                  CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type
           FROM fct GROUP BY 1, 2, 3)
SELECT pickup_zone, revenue_month, service_type, count(*) AS n_records FROM report
GROUP BY 1, 2, 3 HAVING count(*) > 1"""

CHECK_SERVICE_TYPE_VALUES_SQL = f"""WITH {models._CHAIN}
SELECT 'int_trips' AS model_name, service_type AS value, count(*) AS n_records FROM int_trips
WHERE service_type IS NOT NULL AND service_type NOT IN ('Green', 'Yellow') GROUP BY 2
UNION ALL
SELECT 'fct_trips', service_type, count(*) FROM fct
WHERE service_type IS NOT NULL AND service_type NOT IN ('Green', 'Yellow') GROUP BY 2"""

SOURCE_FRESHNESS_SQL = """
WITH m AS (
  SELECT 'yellow_tripdata' AS source_name, max(timezone('UTC', tpep_pickup_datetime)) AS max_loaded_at FROM yellow_trips
  UNION ALL
  SELECT 'green_tripdata', max(timezone('UTC', lpep_pickup_datetime)) FROM green_trips),
a AS (SELECT source_name, max_loaded_at,
             (epoch_us(TIMESTAMP '2021-01-02 00:00:00') - epoch_us(max_loaded_at)) / 3600000000.0 AS age_hours FROM m)
SELECT source_name, max_loaded_at, age_hours,
       CASE WHEN max_loaded_at IS NULL THEN 'error' WHEN age_hours <= 24 THEN 'pass'
            WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status FROM a"""
