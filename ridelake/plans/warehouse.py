"""The trip warehouse built model by model, each tested before anything is built on it, and the
trip fact updated month by month as files arrive."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.tables import materialize
from ridelake.plans import data_tests, models
from ridelake.session import scratch_path
from ridelake.sources.tables import read_table

SOURCES = ("yellow_trips", "green_trips", "zones", "payment_types")


@dataclass(frozen=True)
class Model:
    """A model, what it needs, and how it is built from the sources and the models built so far.

    ``tested_as`` is its name in the declared data tests.  A ``stored`` model is written as a
    table; others are views.
    """

    name: str
    needs: tuple[str, ...]
    build: Callable[[dict[str, DataFrame]], DataFrame]
    tested_as: str | None = None
    stored: bool = True


#: Every model stands after those it needs.
TRIP_MODELS = (
    Model("stg_green_trips", (), lambda t: models.stg_green(t["green_trips"]), "stg_green_tripdata", stored=False),
    Model("stg_yellow_trips", (), lambda t: models.stg_yellow(t["yellow_trips"]), "stg_yellow_tripdata", stored=False),
    Model("dim_zones", (), lambda t: models.dim_zones_model(t["zones"]), "dim_zones"),
    Model("payment_types", (), lambda t: t["payment_types"], "payment_type_lookup"),
    Model("int_trips_unioned", ("stg_green_trips", "stg_yellow_trips"),
          lambda t: models.trips_unioned(t["stg_green_trips"], t["stg_yellow_trips"]), stored=False),
    Model("int_trips", ("int_trips_unioned", "payment_types"),
          lambda t: models.int_trips_model(t["int_trips_unioned"], t["payment_types"]), "int_trips"),
    Model("fct_trips", ("int_trips", "dim_zones"), lambda t: models.fct_trips_model(t["int_trips"], t["zones"]), "fct_trips"),
    Model("dim_vendors", ("fct_trips",), lambda t: models.dim_vendors_model(t["fct_trips"]), "dim_vendors"),
    Model("monthly_zone_revenue", ("fct_trips",), lambda t: models.monthly_zone_revenue_model(t["fct_trips"]), "fct_monthly_zone_revenue"),
)


def build_warehouse(spark: SparkSession, sources: dict[str, DataFrame], out_dir: str,
                    trip_models: Sequence[Model] = TRIP_MODELS) -> DataFrame:
    """Build the models in order of need under ``out_dir``, testing each as soon as it stands.

    A model whose tests fail stays for inspection, but nothing that needs it is built.
    Returns one row per model: ``status`` (passed, failed or skipped), ``row_count`` and
    ``failed_tests``, both null for a skipped model.
    """
    built, report, tested = dict(sources), {}, {}
    for model in trip_models:
        if any(report[n][0] != "passed" for n in model.needs):
            report[model.name] = ("skipped", None, None)
            continue
        rows = materialize(model.build(built), path=f"{out_dir}/{model.name}" if model.stored else None)
        built[model.name] = rows
        tests = [t for t in data_tests.DECLARED_TESTS if t.model == model.tested_as]
        tested[model.tested_as] = rows
        failed = data_tests.run_data_tests(tested, tests).filter("failures > 0").count() if tests else 0
        report[model.name] = ("failed" if failed else "passed", rows.count(), failed)
    return spark.createDataFrame([(name, *outcome) for name, outcome in report.items()],
                                 "model string, status string, row_count bigint, failed_tests bigint")


def build_trip_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trip models built in order of need, each tested at once; what needs a failed one is skipped."""
    return build_warehouse(spark, {t: read_table(spark, data_dir, t) for t in SOURCES}, scratch_path(spark, "trip_warehouse"))


# --- the fact table while files arrive ---------------------------------------------------------

def arrival_month() -> F.Column:
    """The month that a trip file's name ends with, as 'YYYY-MM'."""
    return F.regexp_extract("source_file", r"_(\d{4}-\d{2})\.csv$", 1)


def update_by_month(spark: SparkSession, green: DataFrame, yellow: DataFrame, payment_types: DataFrame, zones: DataFrame,
                    table_path: str) -> DataFrame:
    """The fact table after one incremental update for each month of files, in order; both services arrive together.

    Every update sees all rows that have arrived and adds the trips picked up after the
    table's latest pickup.  That bound reaches the raw scans, so old rows are not built again.
    """
    months = sorted(r[0] for r in green.select(arrival_month()).union(yellow.select(arrival_month())).distinct().collect())
    table = None
    for month in months:
        arrived = [rows.filter(arrival_month() <= month) for rows in (green, yellow)]
        table = models.run_fct_trips_incremental(spark, models.fct_trips_from_raw(*arrived, payment_types, zones), table_path)
    return table


def lost_trips(full: DataFrame, table: DataFrame) -> DataFrame:
    """What an updated fact table lacks of a full build, by service and pickup month: trips and their revenue."""
    held = table.select("trip_id", F.lit(True).alias("held"))
    lost = F.col("held").isNull()
    return (full.join(held, "trip_id", "left")
            .groupBy("service_type", F.trunc(F.to_date("pickup_datetime"), "month").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("full_trips"), F.count_if(lost).alias("missing_trips"),
                 F.sum(F.when(lost, F.col("total_amount"))).cast("decimal(18,3)").alias("missing_revenue")))


def incremental_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue that the fact table misses when it is only ever updated with newer pickups.

    Late trips are lost, and one trip dated in the future blocks all months after it.
    """
    yellow, green, zones, payment_types = (read_table(spark, data_dir, t) for t in SOURCES)
    base = scratch_path(spark, "incremental_loss")
    table = update_by_month(spark, green, yellow, payment_types, zones, f"{base}/updated")
    full = models.write_fct_trips(models.fct_trips_from_raw(green, yellow, payment_types, zones), f"{base}/full")
    return lost_trips(full, table)


#: A trip is in the table if one of its rows came with a file whose month began with no later pickup.
INCREMENTAL_LOSS_REPORT_SQL = f"""WITH full_build AS ({models.FCT_TRIPS_SQL}),
arrived AS (
  SELECT 'Green' AS service_type, VendorID AS vendor_id, timezone('UTC', lpep_pickup_datetime) AS pickup_datetime,
         PULocationID AS pickup_location_id, regexp_extract(source_file, '_(\\d{{4}}-\\d{{2}})\\.csv$', 1) AS month
  FROM green_trips WHERE VendorID IS NOT NULL
  UNION ALL
  SELECT 'Yellow', VendorID, timezone('UTC', tpep_pickup_datetime), PULocationID, regexp_extract(source_file, '_(\\d{{4}}-\\d{{2}})\\.csv$', 1)
  FROM yellow_trips WHERE VendorID IS NOT NULL),
months AS (SELECT month, max(pickup_datetime) AS newest FROM arrived GROUP BY month),
marks AS (SELECT month, max(newest) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM months),
held AS (SELECT DISTINCT service_type, vendor_id, pickup_datetime, pickup_location_id, true AS held
         FROM arrived JOIN marks USING (month) WHERE mark IS NULL OR pickup_datetime > mark)
SELECT f.service_type, CAST(date_trunc('month', f.pickup_datetime) AS DATE) AS pickup_month, count(*) AS full_trips,
       count(*) FILTER (h.held IS NULL) AS missing_trips, sum(f.total_amount) FILTER (h.held IS NULL) AS missing_revenue
FROM full_build f LEFT JOIN held h ON f.service_type = h.service_type AND f.vendor_id = h.vendor_id
 AND f.pickup_datetime = h.pickup_datetime AND f.pickup_location_id IS NOT DISTINCT FROM h.pickup_location_id
GROUP BY 1, 2
"""
