"""Benchmark decontamination: size-partitioned MinHash containment search, verified exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.components import stored
from ridelake.llm.texts import chunks, id_and_text, shingle_hashes, utf8, word_hashes
from ridelake.session import ship_package
from ridelake.sources.tables import read_table

#: Words to a shingle, and the share of an item's shingles that a document must hold.
SHINGLE, LEAST = 5, 0.8

#: Bits of the filter (4 MB) through which documents' shingles pass before any shuffle.
FILTER_BITS = 1 << 25


def item_shingles(items: DataFrame, shingle: int = SHINGLE, least: float = LEAST) -> DataFrame:
    """(item_id, hash, size, n, sketched): every item's distinct shingles, their number, and its sketch.

    An item of fewer words than a shingle has one of its own ``size``: all its words.  The
    sketch is the item's MinHash: its lowest hashes.  Items are partitioned by size, by
    powers of two, and all items of a partition keep as many as its largest could lack, plus
    one.  So a document with the ``least`` share of an item's shingles has one of its sketch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, first, _ = word_hashes(*utf8(batch.column("text")))
            n_words = np.diff(first)
            for size in range(1, shingle + 1):
                hashes, row = shingle_hashes(words, first, size)
                own = n_words[row] == size if size < shingle else np.ones(len(row), bool)
                yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(row[own])), pa.array(hashes[own].view(np.int64)),
                                                  pa.array(np.full(own.sum(), size, np.int32))], ["item_id", "hash", "size"])

    rows = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).filter("item_id is not null")
    found = rows.mapInArrow(run, "item_id long, hash long, size int").distinct()
    n = F.count("*").over(Window.partitionBy("item_id"))
    kept = F.floor((1 - least) * F.pow(2, F.floor(F.log2("n")) + 1)) + 1
    place = F.row_number().over(Window.partitionBy("item_id").orderBy("hash", "size"))
    return found.withColumn("n", n).withColumn("sketched", place <= kept)


def hash_bits(hashes: DataFrame) -> np.ndarray:
    """A filter of fixed size that holds all the hashes."""
    slots = hashes.select(F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("slot")).distinct()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in slots.groupBy(F.expr("slot div 8 as byte")).agg(F.expr("sum(1 << int(slot % 8)) as bits")).toLocalIterator():
        bits[row.byte] = row.bits
    return bits


def candidates(seen: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, item_id) where a document holds a shingle of the item's sketch; no other pair can be contained."""
    return seen.join(wanted.filter("sketched").select("hash", "item_id"), "hash").select("doc_id", "item_id").distinct()


def contained_items(docs: DataFrame, items: DataFrame, shingle: int = SHINGLE, least: float = LEAST) -> DataFrame:
    """(doc_id, item_id, containment) where a document holds the ``least`` share of an item's shingles.

    Shingles are runs of ``shingle`` words; case of A-Z and punctuation do not matter.  An item
    with fewer words is found where all of them stand together.  Texts without words, null or
    not, contain nothing and are contained nowhere, and rows without an id are left out.  Rows
    that share a ``doc_id`` are read as one document, and so are items.
    """
    spark = docs.sparkSession
    ship_package(spark)
    wanted = stored(item_shingles(items, shingle, least), "items")
    sizes = [r[0] for r in wanted.select("size").distinct().collect()]
    shared = spark.sparkContext.broadcast(hash_bits(wanted))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in chunks(batches):
            words, first, _ = word_hashes(*utf8(batch.column("text")))
            for size in sizes:
                hashes, row = shingle_hashes(words, first, size)
                slot = hashes & np.uint64(FILTER_BITS - 1)
                found = np.flatnonzero(known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                pairs = np.unique(np.stack((row[found], hashes[found].view(np.int64))), axis=1)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(pairs[0])), pa.array(pairs[1])],
                                                 ["doc_id", "hash"])

    rows = id_and_text(docs).filter("doc_id is not null and text is not null")
    seen = stored(rows.mapInArrow(hits, "doc_id long, hash long"), "shingles").distinct()
    asked = candidates(seen, wanted).join(wanted.select("item_id", "hash", "n"), "item_id")
    shared_by = asked.join(seen, ["doc_id", "hash"]).groupBy("doc_id", "item_id").agg(F.count("*").alias("shared"), F.max("n").alias("n"))
    return (shared_by.withColumn("containment", F.col("shared") / F.col("n"))
            .filter(F.col("containment") >= least).select("doc_id", "item_id", "containment"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (document, benchmark item) where the document contains the item."""
    return contained_items(read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "benchmark"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that contain no benchmark item; each row is judged by its own text, with or without a ``doc_id``."""
    key = F.xxhash64(F.col("text").cast("string"))
    leaked = contained_items(docs.select(key.alias("doc_id"), "text"), items).select("doc_id").distinct()
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(leaked.hint("shuffle_hash"), F.col("key") == F.col("doc_id"), "left_anti").select("row.*")
