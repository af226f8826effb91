"""Product catalogue pages: flatten the fetched JSON and report prices per brand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.json import explode_json_records, json_field_or_default
from ridelake.sources.tables import read_table


def product_rows(feeds: DataFrame, columns: Sequence[str] = ("brand", "price"),
                 default: str = "N/A") -> DataFrame:
    """One row per product in every fetched page, keeping ``columns`` as text.

    A missing key gives ``default``; an explicit JSON null stays null.
    """
    records = explode_json_records(feeds, "body", "products")
    return records.select(*[json_field_or_default(F.col("record"), c, default).alias(c) for c in columns])


def avg_price_by_brand(products: DataFrame) -> DataFrame:
    """Mean price per brand rounded to 2 places (half away from zero), highest first."""
    priced = products.withColumn("price", F.col("price").try_cast("double"))
    return (priced.groupBy("brand").agg(F.round(F.avg("price"), 2).alias("avg_price"))
            .orderBy(F.col("avg_price").desc_nulls_last(), F.col("brand").asc_nulls_last()))


def product_avg_price_by_brand(spark: SparkSession, data_dir: str,
                               columns: Sequence[str] = ("brand", "price")) -> DataFrame:
    """Average product price per brand over all fetched catalogue pages."""
    feeds = read_table(spark, data_dir, "product_feeds", ["body"])
    return avg_price_by_brand(product_rows(feeds, columns))


PRODUCT_AVG_PRICE_BY_BRAND_SQL = """
WITH p AS (SELECT unnest(CAST(json_extract(body, '$.products') AS JSON[])) AS rec FROM product_feeds),
f AS (
  SELECT CASE WHEN json_exists(rec, '$.brand') THEN json_extract_string(rec, '$.brand') ELSE 'N/A' END AS brand,
         TRY_CAST(json_extract_string(rec, '$.price') AS DOUBLE) AS price
  FROM p)
SELECT brand, round(avg(price), 2) AS avg_price FROM f GROUP BY brand
ORDER BY avg_price DESC NULLS LAST, brand NULLS LAST
"""
