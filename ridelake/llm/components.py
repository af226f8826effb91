"""Connected components and bounded buckets for near-duplicate search."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.tables import remove_folder
from ridelake.session import scratch_path

#: Rows of one bucket that are compared inside one task; larger buckets are split into pairs of blocks.
BLOCK_ROWS = 8192


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_buckets(rows: DataFrame, rows_per_block: int = BLOCK_ROWS) -> DataFrame:
    """Give every row of (bucket, member, ...) the cell or cells in which it is compared.

    A bucket of up to ``rows_per_block`` rows is one cell.  A larger one is dealt into
    blocks by member, and each pair of blocks is a cell, so any two rows still meet while
    no task holds more than two blocks.  Buckets of one row are left out.  Adds ``cell``,
    ``side``: the row's block, and ``across``: whether the cell is for rows of different blocks.
    """
    sizes = rows.groupBy("bucket").count().filter("count > 1")
    # Rows come many to a member, which Spark's size estimate leaves out: without the hint it would broadcast them.
    sized = rows.join(sizes.select(F.col("bucket").alias("_bucket"), F.ceil(F.col("count") / rows_per_block).alias("_blocks")).hint("merge"),
                      F.col("bucket") == F.col("_bucket"))
    side = F.pmod(F.xxhash64("member", F.lit(7)), F.col("_blocks"))
    sized = sized.withColumn("side", side)
    other = F.explode(F.when(F.col("_blocks") == 1, F.array(F.lit(0).cast("long")))
                      .otherwise(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    sized = sized.withColumn("_other", other)
    cell = F.xxhash64("bucket", F.least("side", "_other"), F.greatest("side", "_other"))
    return sized.withColumns({"cell": cell, "across": F.col("side") != F.col("_other")}).drop("_bucket", "_blocks", "_other")


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of the links (a, b): (node, component).

    Each round has two halves.  First the lower end of every link moves on to that node's own
    smallest neighbour; then every node keeps the link to its smallest neighbour and hands its
    other links down to that neighbour.  Paths shorten by a factor in each round, so a chain
    of 10,000 nodes takes about ten.  Once each node has one parent, roots are found by
    doubling.  Every round is written to the shared folder and replaces the one before.
    Links are joined by merging, so they never pass through the driver.
    Nodes without a link to another node are not returned.
    """
    spark = links.sparkSession
    folder = scratch_path(spark, "components")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    for turn in count():
        down = saved(down, f"links-{turn}")
        lowest = saved(down.groupBy("a").agg(F.min("b").alias("parent"), F.count("*").alias("n")), f"parents-{turn}")
        if turn:
            remove_folder(spark, f"{folder}/links-{turn - 1}")
            remove_folder(spark, f"{folder}/parents-{turn - 1}")
        if lowest.filter("n > 1").isEmpty():
            break
        below = lowest.select(F.col("a").alias("_b"), F.col("parent").alias("_below"))
        moved = down.join(below.hint("merge"), F.col("b") == F.col("_b"), "left").select("a", F.coalesce("_below", "b").alias("b"))
        least = moved.groupBy("a").agg(F.min("b").alias("parent"))
        handed = moved.join(least.hint("merge"), "a").filter("b > parent").select(F.col("b").alias("a"), F.col("parent").alias("b"))
        down = handed.union(least).distinct()

    tree, last = lowest.select("a", "parent"), [f"{folder}/links-{turn}", f"{folder}/parents-{turn}"]
    for turn in count():
        up = tree.select(F.col("a").alias("_a"), F.col("parent").alias("_up"))
        jumped = saved(tree.join(up.hint("merge"), F.col("parent") == F.col("_a"), "left")
                       .select("a", F.coalesce("_up", "parent").alias("parent"), F.col("_up").isNotNull().alias("moved")), f"tree-{turn}")
        for path in last:
            remove_folder(spark, path)
        tree, last = jumped.select("a", "parent"), [f"{folder}/tree-{turn}"]
        if jumped.filter("moved").isEmpty():
            break
    roots = tree.select(F.col("parent").alias("a"), "parent").distinct()
    return tree.union(roots).select(F.col("a").alias("node"), F.col("parent").alias("component"))
