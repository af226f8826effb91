"""Relational building blocks: unions, lookups, first-row-per-group and top-k."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_common_columns(frames: Mapping[str, DataFrame], tag_column: str = "service_type") -> DataFrame:
    """Bag union on the columns all inputs share (in the first input's order), tagged by key."""
    items = list(frames.items())
    common = [c for c in items[0][1].columns
              if all(c in df.columns for _, df in items[1:])]
    out = None
    for tag, df in items:
        part = df.select(*common, F.lit(tag).alias(tag_column))
        out = part if out is None else out.unionByName(part)
    return out


def union_with_defaults(frames: Mapping[str, DataFrame], columns: Sequence[str],
                        defaults: Mapping[str, Mapping[str, Column]] | None = None,
                        tag_column: str = "service_type") -> DataFrame:
    """Bag union of several inputs on one column list; a missing column takes the given default."""
    defaults = defaults or {}
    out = None
    for tag, df in frames.items():
        fill = defaults.get(tag, {})
        cols = [fill[c].alias(c) if c in fill else F.col(c) for c in columns]
        part = df.select(*cols, F.lit(tag).alias(tag_column))
        out = part if out is None else out.unionByName(part)
    return out


def _nulls_last_key(cols: Sequence[str]) -> Column:
    fields = []
    for c in cols:
        fields += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(f"_v_{c}")]
    return F.struct(*fields)


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys``: the smallest by ``order`` (ascending, nulls last),
    then by the remaining columns in their order.

    Expressed as an aggregate of ``min(struct)`` rather than a window, so the
    partial aggregation combines rows map-side: a key holding a large share of
    the rows is reduced before the shuffle instead of being sorted in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    sort_cols = list(order) + rest
    best = df.groupBy(*keys).agg(F.min(_nulls_last_key(sort_cols)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._v_{c}").alias(c) for c in sort_cols]).select(*df.columns)


def join_lookup_default(df: DataFrame, lookup: DataFrame, code_col: str, lookup_key: str,
                        label_col: str, out_label: str, null_code=0, missing_label: str = "Unknown") -> DataFrame:
    """Left lookup: a null code becomes ``null_code``; a code without a row gets ``missing_label``."""
    lk = lookup.select(F.col(lookup_key).alias("_lk"), F.col(label_col).alias("_label"))
    coded = df.withColumn(code_col, F.coalesce(F.col(code_col), F.lit(null_code)))
    joined = coded.join(lk, coded[code_col] == lk["_lk"], "left")
    return joined.withColumn(out_label, F.coalesce(F.col("_label"), F.lit(missing_label))).drop("_lk", "_label")


def join_zone_names(df: DataFrame, zones: DataFrame, id_col: str, prefix: str,
                    fields: Sequence[str] = ("borough", "zone")) -> DataFrame:
    """Left-join the zone lookup on ``id_col``, adding ``{prefix}_{field}`` columns."""
    z = zones.select(F.col("locationid").alias(f"_{prefix}_id"), *[F.col(f).alias(f"{prefix}_{f}") for f in fields])
    return df.join(z, df[id_col] == z[f"_{prefix}_id"], "left").drop(f"_{prefix}_id")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; Spark plans this as a bounded top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def replicate_rows(df: DataFrame, count_col: str, chunk: int = 1 << 16) -> DataFrame:
    """Each row repeated ``count_col`` times (the column is dropped).

    Counts are cut into chunks of at most ``chunk`` copies that are spread over
    the tasks before they are expanded, so a row standing for a huge number of
    copies is not expanded in a single task.
    """
    cols = [c for c in df.columns if c != count_col]
    pieces = df.select(*cols, F.col(count_col).alias("_n"),
                       F.explode(F.sequence(F.lit(0), F.floor((F.col(count_col) - 1) / chunk))).alias("_c"))
    size = F.least(F.col("_n") - F.col("_c") * chunk, F.lit(chunk))
    spread = pieces.repartition(*cols, "_c")
    return spread.select(*cols, F.explode(F.sequence(F.lit(1), size.cast("int"))).alias("_copy")).drop("_copy")
