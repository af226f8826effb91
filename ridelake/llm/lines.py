"""Removal of lines that repeat across documents, with two Bloom filters before any exact work."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.components import stored
from ridelake.llm.texts import BLANKS, chunks, id_and_text
from ridelake.session import ship_package
from ridelake.sources.tables import read_table

#: Bits of each Bloom filter (16 MB), in segments of 65,536.  More lines than fit well
#: only send more lines on to the exact step; results do not depend on it.
FILTER_BITS, SEGMENT_BITS = 1 << 27, 1 << 16


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """What two lines must share to count as the same: no outer blanks, A-Z as a-z; None if too short."""
    key = line.strip(BLANKS).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def _document_keys(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[tuple[int, set[bytes]]]:
    for batch in chunks(batches):
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            if doc_id is not None and text:
                yield doc_id, {k for x in text.encode().split(b"\n") if (k := line_key(x, min_chars))}


def _slots(keys: list[bytes] | set[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2] & np.uint64(FILTER_BITS - 1)


def repeat_filter(docs: DataFrame, min_chars: int) -> np.ndarray:
    """The bits hit by lines of two or more rows, as bytes of a Bloom filter of fixed size.

    Each task lists the bits its rows hit once and twice; the lists are merged segment by
    segment, and only the finished second filter goes to the driver.
    """
    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_slots(keys) for _, keys in _document_keys(batches, min_chars) if keys]
        slots, n = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
        segments, starts = np.unique(slots // np.uint64(SEGMENT_BITS), return_index=True)
        low, bounds = slots.astype(np.uint16), [*starts.tolist(), len(slots)]
        parts = [(low[a:b].tobytes(), low[a:b][n[a:b] > 1].tobytes()) for a, b in zip(bounds, bounds[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([pa.array(segments.astype(np.int32)), pa.array([p[0] for p in parts], pa.binary()),
                                          pa.array([p[1] for p in parts], pa.binary())], ["segment", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, seen, again in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                once, twice = filters.setdefault(segment, (np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)))
                seen = np.frombuffer(seen, np.uint16)
                twice[seen[once[seen]]] = True
                twice[np.frombuffer(again, np.uint16)] = True
                once[seen] = True
        repeated = {s: np.packbits(t, bitorder="little").tobytes() for s, (_, t) in filters.items() if t.any()}
        yield pa.RecordBatch.from_arrays([pa.array(list(repeated), pa.int32()), pa.array(list(repeated.values()), pa.binary())],
                                         ["segment", "bits"])

    merged = (docs.mapInArrow(hits, "segment int, once binary, twice binary").repartition("segment")
              .mapInArrow(merge, "segment int, bits binary"))
    bits = np.zeros((FILTER_BITS // SEGMENT_BITS, SEGMENT_BITS // 8), np.uint8)
    for row in merged.toLocalIterator():
        bits[row.segment] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """(doc_id, keys): the lines each document loses because a smaller doc_id has them too."""
    ship_package(docs.sparkSession)
    rows = id_and_text(docs)
    shared = docs.sparkSession.sparkContext.broadcast(repeat_filter(rows, min_chars))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for doc_id, keys in _document_keys(batches, min_chars):
            if keys:
                keys = list(keys)
                slots = _slots(keys)
                again = bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1
                if again.any():
                    own = [k for k, x in zip(keys, again, strict=True) if x]
                    yield pa.RecordBatch.from_arrays([pa.array([doc_id] * len(own), pa.int64()), pa.array(own, pa.binary())],
                                                     ["doc_id", "key"])

    lines = stored(rows.mapInArrow(suspects, "doc_id long, key binary"), "lines")
    first = stored(lines.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                   .filter("first < last").select("key", "first"), "lines")
    return lines.join(first, "key").filter("doc_id > first").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Keep each line only in the smallest ``doc_id`` that has it; adds ``n_lines`` and ``n_dropped``.

    Lines are what stands between newlines.  They are compared without outer ASCII blanks
    and with A-Z as a-z; shorter ones than ``min_chars`` characters always stay.  Within the
    first document repeats stay too.  A null text is one empty line and comes back empty.
    Rows sharing a ``doc_id`` are one document; rows without one are returned whole.  All
    other columns are kept; ``n_lines`` and ``n_dropped`` replace columns of these names.
    """
    drops = repeated_lines(docs, min_chars).withColumnRenamed("doc_id", "_doc")
    kept = docs.drop("n_lines", "n_dropped")
    rows = kept.select(F.struct("*").dropFields("text").alias("row") if len(kept.columns) > 1 else F.lit(None).alias("row"),
                       F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    joined = rows.join(drops.hint("shuffle_hash"), F.col("doc_id") == F.col("_doc"), "left").select("row", "text", "keys")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts, n_lines, n_dropped = [], [], []
            for text, keys in zip(batch.column("text").to_pylist(), batch.column("keys").to_pylist(), strict=True):
                text = text or ""
                n_lines.append(text.count("\n") + 1)
                n_dropped.append(0)
                if keys:
                    keys, lines = set(keys), text.encode().split(b"\n")
                    left = [x for x in lines if line_key(x, min_chars) not in keys]
                    n_dropped[-1], text = len(lines) - len(left), b"\n".join(left).decode()
                texts.append(text)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()),
                                              pa.array(n_dropped, pa.int64())], ["row", "text", "n_lines", "n_dropped"])

    row = joined.schema["row"].dataType.simpleString() if len(kept.columns) > 1 else "void"
    done = joined.mapInArrow(rewrite, f"row {row}, text string, n_lines long, n_dropped long")
    return done.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in kept.columns],
                       "n_lines", "n_dropped")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What line deduplication leaves of every document: line counts and the SHA-256 of the kept text."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                            F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents without the lines that an earlier one has; ``n_chars`` follows the new text."""
    columns = docs.columns
    done = drop_repeated_lines(docs).select(*columns)
    return done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else done
