"""Removal of long byte strings that stand earlier in the corpus, by sorting suffixes bucket by bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.components import stored
from ridelake.llm.texts import chunks, mix, span_hashes, utf8
from ridelake.session import ship_package
from ridelake.sources.tables import read_table

#: Bytes of a string that counts as repeated, and of the sampled strings inside it.
MATCH, SAMPLE = 100, 30

#: Bytes on either side of a sampled string that a match around it can reach.
REACH = MATCH - SAMPLE

#: Samples a task sorts at once.
BLOCK = 1 << 20


def _slide(op: Callable[[np.ndarray, np.ndarray], np.ndarray], x: np.ndarray, width: int) -> np.ndarray:
    """``op`` over every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        x, step = op(x[:-step], x[step:]), 2 * step
    return op(x[:len(x) - (width - step)], x[width - step:])


def samples(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the sampled strings, their ranks, and ranks of all that a match around them can hold.

    A position is sampled if its string has the lowest hash in some ``MATCH`` bytes of one
    text.  So every string of that length holds a sample, and equal strings the same ones.
    """
    n = len(data)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    room = ends - np.arange(n)
    if not (room >= MATCH).any():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    at = np.arange(n - SAMPLE + 1)
    ranks = span_hashes(data, at, at + SAMPLE)
    ranks[room[:len(ranks)] < SAMPLE] = np.iinfo(np.uint64).max
    lowest = _slide(np.minimum, ranks, REACH + 1)
    lowest[room[:len(lowest)] < MATCH] = 0
    edge = np.zeros(REACH, np.uint64)
    position = np.flatnonzero((_slide(np.maximum, np.concatenate((edge, lowest, edge)), REACH + 1) == ranks) & (ranks > 0))
    starts = np.repeat(offsets[:-1], np.diff(offsets))[position]
    left = np.minimum(REACH, position - starts)
    around = span_hashes(data, position - left, np.minimum(position + SAMPLE + REACH, ends[position]))
    return position, ranks[position], mix(around + left.astype(np.uint64))


def _fresh(columns: list[np.ndarray]) -> np.ndarray:
    """Which of the sorted rows differ from the row before: a document read twice is no repeat of itself."""
    return np.concatenate(([True], np.any([c[1:] != c[:-1] for c in columns], axis=0))) if len(columns[0]) else np.zeros(0, bool)


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["rank", "around", "doc_id", "stamp", "at"]
    held: list[list[np.ndarray]] = []

    def sort() -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*held, strict=True)]
        order = np.lexsort(columns[::-1])
        columns = [c[order] for c in columns]
        columns = [c[_fresh(columns)] for c in columns]
        again = np.concatenate(([False], (columns[0][1:] == columns[0][:-1]) & (columns[1][1:] == columns[1][:-1])))
        held.clear()
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(again)], [*names, "again"])

    for batch in chunks(batches, 1 << 21):
        data, offsets = utf8(batch.column("text"))
        position, rank, around = samples(data, offsets)
        row = np.searchsorted(offsets, position, "right") - 1
        held.append([rank.view(np.int64), around.view(np.int64), batch.column("doc_id").to_numpy()[row],
                     batch.column("stamp").to_numpy()[row], (position - offsets[row]).astype(np.int32)])
        if sum(len(h[0]) for h in held) > BLOCK:
            yield sort()
    if held:
        yield sort()


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted samples, those that repeat with all around them, and those that repeat in other surroundings (open)."""
    last: list[np.ndarray] | None = None
    settled = True

    def rows(columns: list[np.ndarray], chosen: np.ndarray, is_open: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array(c[chosen]) for c in columns[2:5]), pa.array(is_open[chosen])], ["doc_id", "stamp", "at", "open"])

    for batch in batches:
        again = batch.column("again").to_numpy(zero_copy_only=False)
        columns = [c.to_numpy() for c in batch.columns[:5]]
        if again.any():
            yield rows(columns, again, np.zeros(len(again), bool))
            columns = [c[~again] for c in columns]
        if not len(columns[0]):
            continue
        if last is not None:
            columns = [np.concatenate(x) for x in zip(last, columns, strict=True)]
        columns = [c[_fresh(columns)] for c in columns]
        same = columns[0][1:] == columns[0][:-1]
        whole = np.concatenate(([False], same & (columns[1][1:] == columns[1][:-1])))
        other = np.concatenate(([False], same)) & ~whole
        first = np.flatnonzero(~np.concatenate(([False], same)))
        is_open = other.copy()
        is_open[first] = np.add.reduceat(other.astype(np.int64), first) > 0
        chosen, tail = whole | is_open, first[-1]
        if last is not None and settled:
            chosen[0] = False
        settled = bool(is_open[tail]) or last is not None and settled and tail == 0
        keep = len(same) if settled else tail
        last = [c[keep:keep + 1] for c in columns]
        if chosen.any():
            yield rows(columns, chosen, is_open)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        batch = batch.filter(batch.column("positions").is_valid())
        if not batch.num_rows:
            continue
        data, offsets = utf8(batch.column("text"))
        positions = batch.column("positions")
        row = np.repeat(np.arange(batch.num_rows), np.diff(positions.offsets.to_numpy()))
        at = positions.flatten().to_numpy()
        begin, end = offsets[row] + at, offsets[row + 1]
        left = [data[max(a, b - REACH):b].tobytes() for a, b in zip(offsets[row].tolist(), begin.tolist(), strict=True)]
        right = [data[b + SAMPLE:min(e, b + MATCH)].tobytes() for b, e in zip(begin.tolist(), end.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(span_hashes(data, begin, begin + SAMPLE).view(np.int64)), batch.column("doc_id").take(pa.array(row)),
             batch.column("stamp").take(pa.array(row)), pa.array(at), pa.array(left, pa.binary()), pa.array(right, pa.binary())],
            ["rank", "doc_id", "stamp", "at", "left", "right"])


def _ladders(column: pa.Array, outward: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row, hashes of the 0 to ``REACH`` bytes nearest to the sample, and how many bytes there are."""
    data, offsets = utf8(column.cast(pa.large_binary()).view(pa.large_string()))
    size = np.diff(offsets)
    begin = offsets[:-1] if outward > 0 else offsets[1:] - 1
    out, hashes = np.zeros((REACH + 1, len(size)), np.uint64), np.zeros(len(size), np.uint64)
    for k in range(REACH):
        byte = data[np.clip(begin + outward * k, 0, max(len(data) - 1, 0))] if len(data) else np.zeros(len(size), np.uint8)
        hashes = mix(hashes + byte.astype(np.uint64) + np.uint64(1))
        out[k + 1] = hashes
    return out, size


def _matched(block: pa.RecordBatch) -> pa.RecordBatch:
    """The span of each sample's matches that an earlier row has too; rows are in corpus order for each rank."""
    block = block.filter(pa.array(_fresh([block.column(c).to_numpy() for c in ("rank", "doc_id", "stamp", "at")])))
    rank = mix(block.column("rank").to_numpy().view(np.uint64))
    (left, n_left), (right, n_right) = _ladders(block.column("left"), -1), _ladders(block.column("right"), 1)
    low, high = np.full(len(rank), MATCH), np.full(len(rank), -1)
    for before in range(REACH + 1):
        rows = np.flatnonzero((n_left >= before) & (n_right >= REACH - before))
        suffix = mix(rank[rows] + mix(left[before, rows]) * np.uint64(3) + right[REACH - before, rows])
        order = np.argsort(suffix, kind="stable")
        again = rows[order[1:][suffix[order[1:]] == suffix[order[:-1]]]]
        low[again], high[again] = np.minimum(low[again], before), before
    found = np.flatnonzero(high >= 0)
    at = block.column("at").to_numpy()[found]
    return pa.RecordBatch.from_arrays([block.column("doc_id").take(pa.array(found)), block.column("stamp").take(pa.array(found)),
                                       pa.array((at - high[found]).astype(np.int32)), pa.array((at - low[found] + MATCH).astype(np.int32))],
                                      ["doc_id", "stamp", "begin", "end"])


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted samples a bucket at a time; a bucket holds whole ranks."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        rank = batch.column("rank").to_numpy()
        cut = int(np.searchsorted(rank, rank[-1])) if len(rank) else 0
        if cut and sum(b.num_rows for b in held) + cut > BLOCK // 16:
            yield _matched(pa.concat_batches([*held, batch.slice(0, cut)]))
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield _matched(pa.concat_batches(held))


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, text binary, n_bytes, n_removed, n_spans): documents without the strings that stand earlier.

    A byte goes if it lies in a ``MATCH``-byte string of its text that also starts earlier: in
    a document of smaller doc_id, or before it in the same one.  Strings never cross
    documents.  ``text`` holds the bytes that stay, ``n_spans`` the number of gaps.  Null is
    empty.  Rows without a doc_id stay whole.  Rows that share a doc_id are ordered by a
    checksum of their text; if that is equal too they are one document, returned twice.

    1. Strings sampled by their content are ranked by hash.  Each task sorts its own first,
       so a string that many documents share is compared once for each task.
    2. A sample that repeats together with all that a match around it can hold needs no
       further look.  Only samples that repeat in other surroundings are looked up in the
       texts and sorted, one bucket of ranks at a time.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), (F.crc32(text.cast("binary")) - (1 << 31)).cast("int").alias("stamp"))
    known = rows.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= MATCH))
    found = known.mapInArrow(_sampled, "rank long, around long, doc_id long, stamp int, at int, again boolean")
    # A string known to repeat needs no partner, so it can go anywhere.
    place = F.when(F.col("again"), F.xxhash64("doc_id", "at")).otherwise(F.col("rank"))
    marks = stored(found.repartition(place).sortWithinPartitions("rank", "around", "doc_id", "stamp", "at")
                   .mapInArrow(_marked, "doc_id long, stamp int, at int, open boolean"), "repeats")

    # Both joins shuffle the texts in the same way, so Spark shuffles them once.
    opened = marks.filter("open").groupBy("doc_id", "stamp").agg(F.sort_array(F.collect_list("at")).alias("positions"))
    suffixes = rows.join(opened.hint("shuffle_hash"), ["doc_id", "stamp"], "left").select("doc_id", "stamp", "text", "positions")
    spans = (suffixes.mapInArrow(_surroundings, "rank long, doc_id long, stamp int, at int, left binary, right binary")
             .repartition("rank").sortWithinPartitions("rank", "doc_id", "stamp", "at")
             .mapInArrow(_buckets, "doc_id long, stamp int, begin int, end int"))
    whole = marks.filter("not open").select("doc_id", "stamp", (F.col("at") - REACH).alias("begin"), (F.col("at") + MATCH).alias("end"))
    cuts = spans.union(whole).groupBy("doc_id", "stamp").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("cuts"))
    joined = rows.join(cuts.hint("shuffle_hash"), ["doc_id", "stamp"], "left")
    return (joined.select("doc_id", "text", F.col("cuts.begin").alias("begin"), F.col("cuts.end").alias("end"))
            .mapInArrow(_cut, "doc_id long, text binary, n_bytes long, n_removed long, n_spans long"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans, sorted by their beginning, out of the texts."""
    for batch in chunks(batches):
        rows = []
        for text, begin, end in zip(*(batch.column(c) for c in ("text", "begin", "end")), strict=True):
            text = text.as_py().encode()
            kept, spans, removed = text, 0, 0
            if begin.is_valid:
                begin = np.maximum(begin.values.to_numpy(), 0)
                end = np.minimum(np.maximum.accumulate(end.values.to_numpy()), len(text))
                new = np.flatnonzero(np.concatenate(([True], begin[1:] > end[:-1])))
                first, last = begin[new], np.append(end[new[1:] - 1], end[-1])
                kept = b"".join([text[a:b] for a, b in zip([0, *last.tolist()], [*first.tolist(), len(text)], strict=True)])
                spans, removed = len(new), len(text) - len(kept)
            rows.append((kept, len(text), removed, spans))
        kept, *numbers = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), *(pa.array(n, pa.int64()) for n in numbers)],
                                         ["doc_id", "text", "n_bytes", "n_removed", "n_spans"])


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document when strings that stand earlier are removed, as a SHA-256."""
    found = drop_repeated_strings(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
