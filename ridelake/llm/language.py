"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.texts import chunks, utf8
from ridelake.session import ship_package
from ridelake.sources.tables import read_table

#: Lengths of the character n-grams and the number of hash buckets they fall into.
ORDERS, BUCKETS = (1, 2, 3), 1 << 16
UNDETERMINED = "und"

#: Bytes of text handled at once; every character takes about 60 bytes while it is scored.
CHUNK_BYTES = 1 << 20


@lru_cache(1)
def _folding() -> np.ndarray:
    """Code point to lower-case letter; every other character becomes a blank."""
    table = np.full(0x110000, 32, np.int32)
    for c in (*range(0xD800), *range(0xE000, 0x33480)):
        if (x := chr(c)).isalpha():
            low = x.lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded characters of all rows and where each row begins: a blank leads each row, and blanks never repeat."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    begins = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    chars = np.insert(_folding()[points], begins[:-1], 32)
    begins = begins + np.arange(len(begins))
    keep = chars != 32
    keep[1:] |= keep[:-1]
    keep[begins[:-1]] = True
    return chars[keep], np.concatenate(([0], np.cumsum(keep)))[begins]


def grams(chars: np.ndarray, begins: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, the bucket of the n-gram ending at every character.

    ``BUCKETS`` stands for an n-gram that would begin in the row before.
    """
    single = chars.astype(np.uint32) * np.uint32(0x9E3779B1)
    code = single
    for k in range(max(ORDERS)):
        if k:
            code = np.concatenate(([np.uint32(0)], code[:-1])) * np.uint32(0x85EBCA6B) + single
        if k + 1 in ORDERS:
            bucket = ((code ^ (code >> np.uint32(15))) * np.uint32(0xC2B2AE35) >> np.uint32(32 - 16)).astype(np.int32)
            for j in range(k):
                edge = begins[:-1] + j
                bucket[edge[edge < len(bucket)]] = BUCKETS
            yield bucket


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in chunks(batches, CHUNK_BYTES):
        chars, begins = letters(*utf8(batch.column("text")))
        langs = batch.column("lang").dictionary_encode()
        names = langs.dictionary.to_pylist()
        row = np.repeat(langs.indices.to_numpy().astype(np.int32) * (BUCKETS + 1), np.diff(begins))
        size = len(names) * (BUCKETS + 1)
        counts = sum(np.bincount(bucket + row, minlength=size) for bucket in grams(chars, begins))
        for lang, own in zip(names, counts.reshape(len(names), -1)[:, :BUCKETS], strict=True):
            totals[lang] = totals.get(lang, 0) + own
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
                                         ["lang", "bucket", "n"])


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and log probabilities by bucket (the last counts nothing) and language, from rows (text, lang).

    All rows count; rows without text or lang are left out.  The table that reaches the
    driver has at most ``BUCKETS`` numbers for each language.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select("text", "lang").filter("text is not null and lang is not null")
    counts = (rows.mapInArrow(_count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    langs = sorted(counts["lang"].unique().to_pylist())
    table = np.full((BUCKETS, max(len(langs), 1)), 0.5)
    for i, lang in enumerate(langs):
        own = counts.filter(pc.equal(counts["lang"], lang))
        table[own["bucket"].to_numpy(), i] += own["n"].to_numpy()
    logs = np.log(table / table.sum(axis=0)).astype(np.float32)
    return langs, np.vstack((logs, np.zeros_like(logs[:1])))


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to rows with a column ``text``.

    Texts that are null or have no letter get ``und`` and score 0, as does everything if the
    model knows no language.  Equal scores go to the language first in the alphabet.  The
    score is the posterior probability, with the evidence of overlapping n-grams divided by
    the number of orders.  Columns of these names in the input are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared: Broadcast = spark.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, table = shared.value
        for batch in chunks(batches, CHUNK_BYTES):
            chars, begins = letters(*utf8(batch.column("text")))
            logs = np.zeros((len(chars), table.shape[1]), np.float32)
            for bucket in grams(chars, begins):
                logs += table[bucket]
            logs = np.add.reduceat(logs, begins[:-1], axis=0, dtype=np.float64)
            some = np.diff(begins) > 1
            best = logs.argmax(axis=1)
            odds = np.exp((logs - logs.max(axis=1, keepdims=True)) / len(ORDERS))
            score = np.where(some & bool(langs), 1 / odds.sum(axis=1), 0.0)
            names = [langs[b] if ok and langs else UNDETERMINED for b, ok in zip(best, some, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(score)],
                                             [*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(label, f"{_ddl(kept)}lang_pred string, score double")


def _ddl(df: DataFrame) -> str:
    return "".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}, " for f in df.schema.fields)


def fold(parts: int) -> F.Column:
    """The remainder of the CRC-32 of ``doc_id`` as text, which deals documents into folds."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    learn = docs.withColumn("_held", fold(4) == 2).filter("not _held")
    rows = docs.select("doc_id", (fold(4) == 2).alias("held_out"), "text")
    return predict(rows, train(learn)).drop("text")


def identified_documents(spark: SparkSession, docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Documents whose language can be told; those without letters or of uncertain language go."""
    columns = docs.columns
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    found = predict(rows, train(docs)).filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score))
    return found.select(*[F.col("row").getField(c).alias(c) for c in columns])
