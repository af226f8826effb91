"""SimHash near-duplicates, found by covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.components import components, split_buckets, stored
from ridelake.llm.texts import chunks, id_and_text
from ridelake.session import ship_package
from ridelake.sources.tables import read_table

#: Words to a shingle, seed of the shingle hash and greatest number of differing bits.
SHINGLE, SEED, RADIUS = 4, 42, 4


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    begins, stops = [0, *ends[:-1]], ends[shingle - 1:] or ends[-1:]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b - 1], SEED) for a, b in zip(begins, stops, strict=False)])
    n, ones = len(hashes) // 8, np.zeros(64, np.int64)
    for k in range(0, n, 1 << 16):
        part = np.frombuffer(hashes[8 * k:8 * (k + (1 << 16))], np.uint8)
        ones += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, bits): the fingerprint of every text as a signed 64-bit number; no words: 0."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            bits = np.array([fingerprint(t or "", shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, bits long")


def covering_masks(radius: int = RADIUS) -> list[int]:
    """2^(radius+1) - 1 bit masks of which one, at least, avoids any ``radius`` given bits.

    Every bit position has a vector of radius + 1 bits, and every non-zero vector v gives the
    mask of the positions whose vectors have an odd product with v.  Any ``radius`` vectors
    leave some v to which all of them are orthogonal, and that mask holds none of their bits.
    """
    size = 1 << (radius + 1)
    vectors = [1 + (37 * i) % (size - 1) for i in range(64)]
    return [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, size)]


def _forest(values: np.ndarray, nodes: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all values within ``radius`` bits of each other, one fewer than each group has."""
    links, left = [], np.arange(len(values))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(values[left] ^ values[at]) <= radius
            new, left = left[near], left[~near]
            links += [(int(nodes[at]), int(nodes[x])) for x in new]
            reached += new.tolist()
    return links


def near_links(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all nodes (member, bits) whose bits differ in ``radius`` places or fewer."""
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in covering_masks(radius)])
    spread = nodes.select("member", "bits", F.posexplode(masks).alias("table", "mask"))
    cells = split_buckets(spread.select(F.xxhash64("table", F.col("bits").bitwiseAND(F.col("mask"))).alias("bucket"), "member", "bits"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, (member, bits) in runs(batches):
            if found := _forest(bits.view(np.uint64), member, radius):
                a, b = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return (cells.select("cell", "member", "bits").repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(link, "a long, b long"))


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Rows of equal first column, which is sorted, as (its value, the other columns)."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        held = columns if held is None else [np.concatenate(x) for x in zip(held, columns, strict=True)]
        if len(held[0]):
            edges = [0, *(np.flatnonzero(np.diff(held[0])) + 1).tolist()]
            for a, b in zip(edges, edges[1:], strict=False):
                yield int(held[0][a]), [c[a:b] for c in held[1:]]
            held = [c[edges[-1]:] for c in held]
    if held is not None and len(held[0]):
        yield int(held[0][0]), held[1:]


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """(doc_id, bits, component_id) for every row: the smallest doc_id reachable over near fingerprints.

    Texts without words have fingerprint 0 and are linked like any other.  Equal fingerprints
    are one node, so exact copies cost one row.  A row without a ``doc_id`` is in the component
    of its fingerprint's documents; its component is null if no document has a doc_id there.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("member")), "fingerprints")
    found = components(near_links(nodes.filter("member is not null"), radius)).withColumnRenamed("node", "member")
    # These tables grow with the documents; joined by merging, none of them passes through the driver.
    named = stored(nodes.join(found.hint("merge"), "member", "left")
                   .select("bits", F.coalesce("component", "member").alias("component_id")), "fingerprints")
    return prints.join(named.hint("merge"), "bits").select("doc_id", "bits", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the component of near-duplicates it lies in."""
    found = near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest ``doc_id``.

    Rows are told apart by ``doc_id`` and text, so of repeated rows one stays, and rows
    without a ``doc_id`` are grouped like any other; one stays if its group has no ``doc_id``.
    """
    key = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keys = docs.select(key.alias("doc_id"), F.col("doc_id").cast("long").alias("_id"), "text")
    ids = keys.select("doc_id", "_id").distinct()
    first = F.min_by("doc_id", F.struct(F.col("_id").isNull(), "_id", "doc_id"))
    kept = near_duplicates(keys).distinct().join(ids.hint("merge"), "doc_id").groupBy("component_id").agg(first.alias("_kept"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key")).dropDuplicates(["key"])
    return rows.join(kept.select("_kept").hint("shuffle_hash"), F.col("key") == F.col("_kept"), "left_semi").select("row.*")
