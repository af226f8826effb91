"""Collocations: phrases whose words stand together far more often than apart, per language."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.components import stored
from ridelake.llm.texts import chunks, mix, span_hashes, utf8
from ridelake.session import ship_package
from ridelake.sources.tables import read_table

#: Longest phrase in words, and how often a phrase must occur.
LONGEST, LEAST = 4, 30

#: Phrases are counted in 2^32 hashed slots before any of them is written out, in segments of
#: 2^22; a filter has one bit for 32 slots (16 MB).  Phrases sharing a slot only add work.
SEGMENT_BITS, SLOTS_A_BIT = 22, 32

#: Phrases end at these characters; blanks and tabs part words.
PIECE_ENDS, WORD_ENDS = b".,;:!?\n\x0b\x0c\r", b" \t"
PIECE_END = re.compile(f"[{PIECE_ENDS.decode()}]")

#: Bytes of text whose words and their hashes a task holds at once.
SLICE_BYTES = 1 << 20

FILTER_ROWS = "segment int, slots binary, counts binary"


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of bounded size: a very long text comes in several, cut where a piece ends."""
    for batch in chunks(batches, SLICE_BYTES):
        text = batch.column("text")[0].as_py() if batch.num_rows == 1 else None
        start = 0
        while text and len(text) - start > SLICE_BYTES and (end := PIECE_END.search(text, start + SLICE_BYTES)):
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([text[start:end.end()]])], ["lang", "text"])
            start = end.end()
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([text[start:]])], ["lang", "text"]) if start else batch


class Words:
    """The words of a batch's texts as spans of its bytes, with hashes of all runs of words."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        data, offsets = utf8(batch.column("text"))
        kind = np.zeros(256, np.uint8)
        kind[list(WORD_ENDS)], kind[list(PIECE_ENDS)] = 1, 2
        lower = np.arange(256, dtype=np.uint8)
        lower[65:91] += 32
        self.data, kinds = lower[data], kind[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        apart = np.concatenate(([True], kinds > 0, [True]))
        inside = kinds == 0
        self.starts = np.flatnonzero(inside & (apart[:-2] | edge[:-1]))
        self.ends = np.flatnonzero(inside & (apart[2:] | edge[1:])) + 1
        row = np.searchsorted(offsets, self.starts, "right") - 1
        self.piece = np.cumsum(kinds == 2)[self.starts] + row
        langs = batch.column("lang").dictionary_encode()
        self.langs, self.lang = langs.dictionary.to_pylist(), langs.indices.to_numpy()[row]
        self.seeds = np.array([xxhash.xxh3_64_intdigest(x) for x in self.langs], np.uint64)[self.lang]
        self.one = span_hashes(self.data, self.starts, self.ends)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, by first word, and which of them lie in one piece."""
        n = max(len(self.one) - size + 1, 0)
        out = self.seeds[:n].copy()
        for k in range(size):
            out = mix(out + self.one[k:k + n])
        return out, self.piece[:n] == self.piece[size - 1:size - 1 + n]

    def phrase(self, first: int, size: int) -> str:
        return b" ".join(self.data[self.starts[first]:self.ends[first + size - 1]].tobytes().split()).decode()


def slot_rows(hashes: np.ndarray, counts_to: int) -> pa.RecordBatch:
    """How often each slot is hit, up to ``counts_to``, by segment."""
    slots, n = np.unique((hashes >> np.uint64(32)).astype(np.uint32), return_counts=True)
    segments, starts = np.unique(slots >> np.uint32(SEGMENT_BITS), return_index=True)
    bounds, n = [*starts.tolist(), len(slots)], np.minimum(n, counts_to).astype(np.uint8)
    spans = list(zip(bounds, bounds[1:], strict=False))
    return pa.RecordBatch.from_arrays(
        [pa.array(segments.astype(np.int32)), pa.array([slots[a:b].tobytes() for a, b in spans], pa.binary()),
         pa.array([n[a:b].tobytes() for a, b in spans], pa.binary())], ["segment", "slots", "counts"])


def bit_filter(rows: DataFrame, least: int) -> np.ndarray:
    """The slots hit ``least`` times or more in all, as bytes of a filter of fixed size."""
    per_bit = SLOTS_A_BIT if least == 1 else 1  # slots that share a count
    in_segment = (1 << SEGMENT_BITS) - 1

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            hit = (total >= least).reshape(-1, SLOTS_A_BIT // per_bit).any(axis=1)
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(hit, bitorder="little").tobytes()])],
                                              ["segment", "bits"])

        current, total = None, np.zeros((in_segment + 1) // per_bit, np.uint32)
        for batch in batches:
            for segment, slots, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if segment != current:
                    if current is not None:
                        yield done()
                    current = segment
                    total[:] = 0
                total[(np.frombuffer(slots, np.uint32) & np.uint32(in_segment)) // np.uint32(per_bit)] += np.frombuffer(counts, np.uint8)
        if current is not None:
            yield done()

    merged = rows.repartition("segment").sortWithinPartitions("segment").mapInArrow(merge, "segment int, bits binary")
    bits = np.zeros((1 << 32 - SEGMENT_BITS, (in_segment + 1) // SLOTS_A_BIT // 8), np.uint8)
    for row in merged.collect():
        bits[row.segment] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(37)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def frequent_filter(docs: DataFrame, least: int) -> np.ndarray:
    """A filter that holds all words and word pairs occurring ``least`` times in a language, and few others."""
    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch)
            pairs, whole = words.runs(2)
            yield slot_rows(np.concatenate((words.runs(1)[0], pairs[whole])), least)

    least = min(least, 255)  # a hit is kept as one byte
    return bit_filter(docs.mapInArrow(hits, FILTER_ROWS), least)


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A filter that holds all the given phrases (lang, phrase), which have one length in words."""
    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, SLICE_BYTES):
            words = Words(batch)
            size = len(words.one) // batch.num_rows
            yield slot_rows(words.runs(size)[0][::size], 1)

    return bit_filter(phrases.select("lang", F.col("phrase").alias("text")).mapInArrow(hits, FILTER_ROWS), 1)


def counted(docs: DataFrame, sizes: tuple[int, ...], frequent: np.ndarray, least: int,
            grown: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """(lang, phrase, size, n): exact counts of all phrases of these sizes that occur ``least`` times.

    Phrases holding a word or pair outside ``frequent`` are passed over.  With ``grown``, so are
    those whose first words are not in its first filter and whose last words are not in its
    second.  Size 0, with an empty phrase, counts all words; it comes with size 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast((frequent, grown))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, grown = shared.value
        for batch in slices(batches):
            words = Words(batch)
            for size in sizes:
                hashes, keep = words.runs(size)
                parts = in_filter(frequent, words.runs(min(size, 2))[0])
                for k in range(max(size - 1, 1)):
                    keep = keep & parts[k:k + len(keep)]
                if grown:
                    shorter = words.runs(size - 1)[0]
                    keep &= in_filter(grown[0], shorter[:len(keep)]) | in_filter(grown[1], shorter[1:])
                at = np.flatnonzero(keep)
                _, first, n = np.unique(hashes[at], return_index=True, return_counts=True)
                first = at[first]
                langs, texts, n = [words.langs[i] for i in words.lang[first]], [words.phrase(i, size) for i in first.tolist()], n.tolist()
                kinds = [size] * len(n)
                if size == 1:
                    langs, texts, kinds = langs + words.langs, texts + [""] * len(words.langs), kinds + [0] * len(words.langs)
                    n += np.bincount(words.lang, minlength=len(words.langs)).tolist()
                yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(texts, pa.string()), pa.array(kinds, pa.int32()),
                                                  pa.array(n, pa.int64())], ["lang", "phrase", "size", "n"])

    rows = docs.mapInArrow(count, "lang string, phrase string, size int, n long")
    return stored(rows.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter(F.col("n") >= least), "phrases")


#: Twice the count of a phrase against the counts of its two parts, in millionths; exact at any count.
SCORE = "(cast({a} as decimal(20,0)) * 2000000) div ({b})"


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Phrases with the cut that scores lowest: (lang, phrase, size, a, l, r, score); -1 if a part has no count."""
    cuts = phrases.withColumnRenamed("n", "a").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "rest", F.expr("substring_index(phrase, ' ', k - size)"))
    for part, n in (("first", "l"), ("rest", "r")):
        known = counts.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_phrase"), F.col("n").alias(n))
        cuts = cuts.join(known, (F.col("lang") == F.col("_lang")) & (F.col(part) == F.col("_phrase")), "left").drop("_lang", "_phrase")
    score = F.coalesce(F.expr(SCORE.format(a="a", b="l + r")), F.lit(-1))
    lowest = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def with_bounds(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """The highest score that any longer phrase can have which begins (``ahead``) or ends (``behind``) with each.

    A longer phrase occurs at most as often, and its cut beside the first (last) word has that
    word's count on one side and at least its own on the other.
    """
    for side, k in (("ahead", 1), ("behind", -1)):
        word = counts.filter("size = 1").select(F.col("lang").alias("_lang"), F.col("phrase").alias("_word"), F.col("n").alias("_n"))
        phrases = (phrases.join(word, (F.col("lang") == F.col("_lang")) & (F.expr(f"substring_index(phrase, ' ', {k})") == F.col("_word")))
                   .withColumn(side, F.expr(SCORE.format(a="n", b="n + _n"))).drop("_lang", "_word", "_n"))
    return phrases


def first_in_language(phrases: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def collocations(docs: DataFrame, top: int = 2000, least: int = LEAST, share: int = 80) -> DataFrame:
    """Each language's ``top`` phrases of two to four words: (lang, rank, phrase, a, l, r, n, score).

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of
    the language.  Phrases that occur fewer than ``least`` times are left out, and so are those
    for which one longer phrase makes up ``share`` percent of the occurrences.  Counts cover
    every row, repeated ones too; null texts are empty, and a null ``lang`` is ``und``.  Other
    columns do not matter.

    Phrases grow best first: a phrase is extended only while the counts of its first or last
    words allow a longer one to reach the floor of its language.  Where fewer than ``top``
    phrases reach the floor in the end, it is lowered and the growth goes on.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    frequent = frequent_filter(rows, least)
    short = counted(rows, (1, 2), frequent, least)
    pairs = stored(scored(short.filter("size = 2"), short), "pairs")
    settled, reach, done = None, 2 * top, []
    while True:
        floors = first_in_language(pairs, reach).groupBy("lang").agg(
            F.when(F.count("*") == reach, F.min("score")).otherwise(0).alias("floor"))
        if settled is not None:
            floors = floors.join(settled, "lang", "left_anti")
        floors = stored(floors, "floors")
        counts = latest = short
        for size in range(3, LONGEST + 1):
            open_ends = with_bounds(latest.filter(F.col("size") == size - 1), short).join(floors, "lang")
            grown = tuple(phrase_filter(open_ends.filter(F.col(side) >= F.col("floor"))) for side in ("ahead", "behind"))
            latest = counted(rows, (size,), frequent, least, grown)
            counts = counts.union(latest)
        longer = counts.filter("size > 2")
        inside = longer.select("lang", F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr(
            "substring_index(phrase, ' ', 1 - size)"))).alias("phrase"), F.col("n").alias("_n")).groupBy("lang", "phrase").agg(F.max("_n").alias("_n"))
        left = (pairs.union(scored(longer, counts)).join(floors, "lang").filter(F.col("score") >= F.col("floor"))
                .join(inside, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("_n") < share * F.col("a"), F.lit(True))))
        best = stored(first_in_language(left, top), "collocations")
        reached = best.groupBy("lang").agg(F.count("*").alias("n"))
        ready = stored(floors.join(reached, "lang", "left").filter((F.col("floor") == 0) | (F.col("n") == top)).select("lang"), "settled")
        done.append(best.join(ready, "lang", "left_semi"))
        settled = ready if settled is None else settled.union(ready)
        if floors.join(ready, "lang", "left_anti").isEmpty():
            break
        reach *= 4
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    words = short.filter("size = 0").select("lang", "n")
    return found.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents", ["lang", "text"]))
