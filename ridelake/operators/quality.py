"""Data tests.  Each check returns the failing rows (no rows is a pass), so a failure
can be inspected, counted or stored like any other result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T



def check_not_null(df: DataFrame, columns: Sequence[str], id_col: str | None = None) -> DataFrame:
    """One row per (row, column) whose value is null: column_name and the row's id.

    All columns are tested in a single scan.
    """
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    ident = F.col(id_col) if id_col else F.lit(None).cast("string")
    return (df.select(ident.alias("_id"), F.explode(F.array_compact(names)).alias("column_name"))
            .select("column_name", F.col("_id").alias(id_col or "row_id")))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values that occur more than once, with n_records."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` that occur more than once (null equals null), with n_records."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence, model_name: str | None = None) -> DataFrame:
    """Non-null values outside ``values``, with n_records (and the model's name when given)."""
    bad = (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
           .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_records")))
    if model_name is not None:
        bad = bad.select(F.lit(model_name).alias("model_name"), "value", "n_records")
    return bad


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                        id_col: str | None = None) -> DataFrame:
    """Child rows whose non-null ``column`` has no parent row: column_name, id, location value."""
    keys = parent.select(F.col(parent_column).alias("_pk")).distinct()
    kids = child.filter(F.col(column).isNotNull())
    orphans = kids.join(keys, kids[column] == keys["_pk"], "left_anti")
    cols = [F.lit(column).alias("column_name")]
    if id_col:
        cols.append(F.col(id_col))
    return orphans.select(*cols, F.col(column).alias("value"))


def check_freshness(df: DataFrame, ts_col: str, as_of: str, source_name: str,
                    warn_after_hours: float = 24, error_after_hours: float = 48) -> DataFrame:
    """The newest ``ts_col`` against ``as_of``: pass, warn or error by age in hours."""
    latest = df.agg(F.max(ts_col).alias("max_loaded_at"))
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("max_loaded_at")) / F.lit(3_600_000_000)
    status = (F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
              .when(F.col("age_hours") <= warn_after_hours, F.lit("pass"))
              .when(F.col("age_hours") <= error_after_hours, F.lit("warn"))
              .otherwise(F.lit("error")))
    return (latest.select(F.lit(source_name).alias("source_name"), "max_loaded_at",
                          age.cast("double").alias("age_hours"))
            .withColumn("status", status))


def contract_problems(schema: T.StructType, declared: T.StructType) -> list[str]:
    """Differences between a schema and its declaration: missing, mistyped and undeclared columns.

    Names compare without case; order and nullability are ignored.
    """
    have = {f.name.lower(): f.dataType for f in schema.fields}
    want = {f.name.lower(): f.dataType for f in declared.fields}
    problems = []
    for name, dtype in want.items():
        if name not in have:
            problems.append(f"missing column {name}")
        elif have[name] != dtype:
            problems.append(f"column {name} is {have[name].simpleString()}, declared {dtype.simpleString()}")
    problems += [f"undeclared column {name}" for name in have if name not in want]
    return problems


class ContractError(ValueError):
    """A table's columns or types differ from its declared contract."""


def enforce_contract(df: DataFrame, declared: T.StructType, allow_new_columns: bool = False) -> DataFrame:
    """Refuse (raise) a table whose column names or types differ from ``declared``.

    With ``allow_new_columns`` undeclared extra columns pass (they are appended to
    the table); declared columns must still be present with their types.
    """
    problems = contract_problems(df.schema, declared)
    if allow_new_columns:
        problems = [p for p in problems if not p.startswith("undeclared column")]
    if problems:
        raise ContractError("; ".join(problems))
    return df
