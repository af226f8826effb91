"""From raw documents to packed training sequences, one stage of ``ridelake.llm`` after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.llm.benchmarks import without_benchmark_items
from ridelake.llm.components import stored
from ridelake.llm.language import identified_documents
from ridelake.llm.lines import without_repeated_lines
from ridelake.llm.packing import packed_sequences
from ridelake.llm.simhash import one_of_each_group
from ridelake.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose language can be told."""
    return identified_documents(spark, docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep a line that several documents share only in the first of them."""
    return without_repeated_lines(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the table ``benchmark``."""
    return without_benchmark_items(spark, docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of one length."""
    return packed_sequences(spark, docs)


STAGES = [
    ("identify_language", identify_language),
    ("drop_repeated_lines", drop_repeated_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
