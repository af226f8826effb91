"""Ranked lexical search of all documents by scanning them for the terms of the searches."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.components import stored
from ridelake.llm.texts import chunks, id_and_text
from ridelake.session import ship_package
from ridelake.sources.tables import read_table

#: Bytes of distinct terms in one automaton (about 100 MB of nodes).  Searches with more
#: terms are dealt into several automata, each with a scan of its own.
AUTOMATON_BYTES = 2 << 20

#: Scores that a task holds at once: documents times searches.
SCORES = 1 << 22

#: ASCII letters and digits, letters in lower case; every other ASCII character is a blank.
TERM_BYTES = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def spaced_terms(text: str) -> bytes:
    """The terms of a text with blanks between and around them.

    A term is a run of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.
    """
    return b" " + text.encode().translate(TERM_BYTES) + b" "


def item_blocks(items: DataFrame, limit: int = AUTOMATON_BYTES) -> Iterator[dict[int, set[str]]]:
    """Terms by item, in blocks whose terms have ``limit`` bytes together; only one block is held at a time."""
    block, size = {}, 0
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    for row in rows.groupBy("item_id").agg(F.collect_list("text").alias("texts")).toLocalIterator():
        terms = {t.decode() for text in row.texts for t in spaced_terms(text).split()}
        own = sum(map(len, terms))
        if block and size + own > limit:
            yield block
            block, size = {}, 0
        if terms:
            block[row.item_id] = terms
            size += own
    if block:
        yield block


def term_counts(docs: DataFrame, automaton: Broadcast) -> DataFrame:
    """(doc_id, n, terms, tf): each document's number of terms, and how often it holds those of the automaton.

    Every pattern is a term with a blank on both sides, so it is found only as a whole term.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = automaton.value
        for batch in chunks(batches):
            lengths, found = [], []
            for text in batch.column("text").to_pylist():
                data = spaced_terms(text or "")
                blank = np.frombuffer(data, np.uint8) == 32
                lengths.append(int(np.count_nonzero(blank[:-1] & ~blank[1:])))
                found.append(Counter(map(itemgetter(1), patterns.iter(data.decode()))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array([list(c) for c in found], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))], ["doc_id", "n", "terms", "tf"])

    return docs.mapInArrow(scan, "doc_id long, n long, terms array<int>, tf array<long>")


def best_documents(counts: DataFrame, items: dict[int, set[str]], terms: dict[str, int], top: int) -> DataFrame:
    """Every task's ``top`` documents for each item: (item_id, doc_id, score)."""
    spark = counts.sparkSession
    n_docs, n_terms = counts.filter("n > 0").agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(terms), np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row.term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["count"] + 1)))
    ids, wanted_by = list(items), defaultdict(list)
    for i, item in enumerate(ids):
        for term in items[item]:
            wanted_by[terms[term]].append(i)
    first = np.cumsum([0, *(len(wanted_by[t]) for t in range(len(terms)))])
    shared = spark.sparkContext.broadcast((weights, first, np.array([i for t in range(len(terms)) for i in wanted_by[t]])))

    def keep_best(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        item, score, doc = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        return item[place < top], score[place < top], doc[place < top]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, first, wanting = shared.value
        least = np.ones(len(ids), np.int64)
        best, step = (np.zeros(0, np.int64),) * 3, max(1, SCORES // len(ids))
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                doc = np.asarray(batch.column("doc_id"))
                norm = np.array([10 + 90 * n * n_docs // n_terms if n else 0 for n in batch.column("n").to_pylist()], np.int64)
                term, tf = (batch.column(c).flatten().to_numpy() for c in ("terms", "tf"))
                row = np.repeat(np.arange(len(doc)), batch.column("terms").value_lengths())
                part = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * norm[row]))
                scores = np.zeros(len(doc) * len(ids), np.int64)
                for a in range(0, len(term), SCORES // 64):  # terms at a time, each passed on to all items that want it
                    t = term[a:a + SCORES // 64]
                    n = first[t + 1] - first[t]
                    at = np.arange(n.sum()) + np.repeat(first[t] - np.cumsum(n) + n, n)
                    np.add.at(scores, np.repeat(row[a:a + len(t)] * len(ids), n) + wanting[at], np.repeat(part[a:a + len(t)], n))
                scores = scores.reshape(len(doc), len(ids))
                rows, cols = np.nonzero(scores >= least)
                best = keep_best([best, (cols, scores[rows, cols], doc[rows])])
                full = np.bincount(best[0], minlength=len(ids)) >= top
                last = np.searchsorted(best[0], np.arange(len(ids)), "right") - 1
                least[full] = best[1][last[full]]
        yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in best[0]], pa.int64()), pa.array(best[2]), pa.array(best[1])],
                                         ["item_id", "doc_id", "score"])

    return counts.filter("size(terms) > 0").mapInArrow(rank, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of every item by term frequency, rarity and length: (item_id, rank, doc_id, score).

    An automaton of all the items' terms reads every document once; no index is built.  Equal
    scores go by ascending ``doc_id``, and documents without any term of an item are not
    listed.  Rows of one ``item_id``, null included, are one item with the terms of all.  Each
    row of ``docs`` is a document; those without a ``doc_id`` are left out and do not count.
    Null and empty texts have no terms.  Other columns do not matter.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows, found = id_and_text(docs).filter("doc_id is not null"), []
    for block in item_blocks(items):
        terms = {t: i for i, t in enumerate(sorted(set().union(*block.values())))}
        automaton = ahocorasick.Automaton()
        for term, i in terms.items():
            automaton.add_word(f" {term} ", i)
        automaton.make_automaton()
        counts = stored(term_counts(rows, spark.sparkContext.broadcast(automaton)), "term_counts")
        found.append(best_documents(counts, block, terms, top))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return (reduce(DataFrame.union, found).withColumn("rank", place).filter(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "benchmark"))
