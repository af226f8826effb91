"""Exact order statistics computed by distributed selection.

The exact median is found by repeatedly histogramming the values that can still
hold the wanted rank (one aggregation per round, at most ``bins`` groups) until
few enough remain to fetch; no task or driver ever holds the whole column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values fetched to the driver once the candidate range is this small.
SELECT_FETCH_LIMIT = 50_000
SELECT_BINS = 1024


def kth_smallest(values: DataFrame, k: int, col: str = "v", bins: int = SELECT_BINS,
                 fetch_limit: int = SELECT_FETCH_LIMIT) -> float | None:
    """The value of 0-based rank ``k`` among the non-null ``col`` values."""
    cand = values.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    below = 0
    bounds = cand.agg(F.min("v"), F.max("v"), F.count(F.lit(1))).first()
    lo, hi, n = bounds
    if n is None or n == 0 or k >= n:
        return None
    while True:
        if lo == hi:
            return float(lo)
        if n <= fetch_limit:
            ordered = sorted(r[0] for r in cand.collect())
            return float(ordered[k - below])
        width = (hi - lo) / bins
        bucket = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
        hist = (cand.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"),
                                                      F.max("v").alias("hi")).orderBy("b").collect())
        for row in hist:
            if below + row["n"] > k:
                cand = cand.filter(bucket == row["b"])
                lo, hi, n = row["lo"], row["hi"], row["n"]
                break
            below += row["n"]


def exact_median(df: DataFrame, col: str, stage_path: str | None = None) -> float | None:
    """Median of the non-null values; the mean of the two middle values for an even count.

    With ``stage_path`` the single column is written there first, so the few
    selection passes read a narrow stored table instead of recomputing ``df``.
    """
    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    if stage_path:
        values.write.mode("overwrite").parquet(stage_path)
        values = df.sparkSession.read.parquet(stage_path)
    n = values.count()
    if n == 0:
        return None
    lo = kth_smallest(values, (n - 1) // 2)
    hi = lo if n % 2 else kth_smallest(values, n // 2)
    return (lo + hi) / 2
