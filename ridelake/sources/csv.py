"""CSV files: typed scans, all-string scans, schema inference and tables over files in place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text layout of timestamps in the monthly trip files.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def scan_csv_typed(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                   timestamp_format: str = TIMESTAMP_FORMAT, mode: str = "FAILFAST") -> DataFrame:
    """Read header CSV (plain or gzip) with a declared schema; a malformed field fails the job."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (spark.read.schema(schema)
            .option("header", True)
            .option("timestampFormat", timestamp_format)
            .option("mode", mode)
            .option("enforceSchema", False)
            .csv(paths))


def scan_csv_strings(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read header CSV with every column a string."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.option("header", True).csv(paths)


_INTEGER = r"^[+-]?[0-9]+$"


def infer_csv_schema(spark: SparkSession, path: str, sample_rows: int = 1000) -> DataFrame:
    """Infer each column's type from the first ``sample_rows`` data rows of a header CSV.

    A column is ``bigint`` when every sampled field is a non-empty integer literal,
    ``double`` when every non-empty field is a number (and some field is empty or
    fractional, or all are empty), else ``string``.  Times are not recognised.
    Returns one row per column: position (1-based), column_name, inferred_type.
    """
    raw = scan_csv_strings(spark, path)
    names = raw.columns
    # File order is kept by ordering on the generated id (partition index, then row).
    sample = (raw.withColumn("_row", F.monotonically_increasing_id())
              .orderBy("_row").limit(sample_rows).drop("_row"))
    aggs = []
    for i, name in enumerate(names):
        c = F.col(f"`{name}`")
        is_int = c.isNotNull() & c.rlike(_INTEGER)
        is_num = c.isNull() | F.expr(f"try_cast(`{name}` as double)").isNotNull()
        aggs += [F.bool_and(is_int).alias(f"i{i}"), F.bool_and(is_num).alias(f"n{i}")]
    stats = sample.agg(*aggs)
    rows = []
    for i, name in enumerate(names):
        kind = (F.when(F.col(f"i{i}"), F.lit("bigint"))
                .when(F.col(f"n{i}"), F.lit("double"))
                .when(F.col(f"i{i}").isNull(), F.lit("double"))
                .otherwise(F.lit("string")))
        rows.append(F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"),
                             kind.alias("inferred_type")))
    return stats.select(F.inline(F.array(*rows)))


def external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Name a table over files left in place (no copy) and return it.

    CSV tables skip the header line and ignore surplus fields, as an external
    warehouse table over raw files does.
    """
    opts = {"path": path, **(options or {})}
    if fmt == "csv":
        opts.setdefault("header", "true")
    rendered = ", ".join(f"`{k}` '{v}'" for k, v in opts.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` USING {fmt} OPTIONS ({rendered})")
    return spark.table(name)


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A small lookup file (header CSV or Parquet) read with its declared column types.

    Text such as 'N/A' or 'NA' stays text: only an empty CSV field is null.
    """
    if path.endswith(".csv") or path.endswith(".csv.gz"):
        return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
                .option("nullValue", "").option("nanValue", "\u0000NaN").csv(path))
    raw = spark.read.parquet(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
