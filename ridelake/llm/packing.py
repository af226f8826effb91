"""Packing of tokenised documents into training sequences by bin completion."""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelake.llm.components import stored
from ridelake.llm.texts import chunks, id_and_text
from ridelake.session import ship_package
from ridelake.sources.tables import read_table

#: Tokens to a sequence, and the id that ends each document.
CAPACITY, END_ID = 1024, 2

#: Steps the search for a better packing may take before it keeps the best one found.
SEARCH_STEPS = 20_000


class Run(NamedTuple):
    """Pieces ``first`` to ``last`` - 1 of one length: ``each`` to a sequence, from ``sequence`` on, the first at ``offset``."""

    length: int
    first: int
    last: int
    each: int
    sequence: int
    offset: int


def fillings(largest: int, counts: dict[int, int], room: int) -> Iterator[tuple[int, ...]]:
    """All undominated sets of lengths to put beside the largest, from the least waste on, made as they are asked for.

    A filling is dominated if a spare piece fits into its waste, or could take the place of
    a smaller one in it.
    """
    spare = {s: n - (s == largest) for s, n in counts.items() if s <= room and n > (s == largest)}
    sizes = sorted(spare, reverse=True)
    # Bit t of sums[i]: pieces of the lengths from the i-th on can add up to t.
    sums, mask = [1], (1 << (room + 1)) - 1
    for size in reversed(sizes):
        reached, left, share = sums[-1], min(spare[size], room // size), 1
        while left:
            share = min(share, left)
            reached |= reached << size * share & mask
            left, share = left - share, share * 2
        sums.append(reached)
    sums.reverse()

    def exact(i: int, target: int, waste: int, free: int) -> Iterator[tuple[int, ...]]:
        """Fillings of this sum from the i-th length on; ``free`` is the smallest larger length with a spare piece."""
        if not target:
            rest = next((s for s in reversed(sizes[i:])), free)
            if rest > waste:
                yield ()
            return
        while i < len(sizes) and sums[i] >> target & 1:
            size = sizes[i]
            if free - size > waste:
                for n in range(min(spare[size], target // size), 0, -1):
                    if sums[i + 1] >> target - n * size & 1:
                        for more in exact(i + 1, target - n * size, waste, size if n < spare[size] else free):
                            yield (size,) * n + more
            i, free = i + 1, size

    for waste in range(room + 1):
        if sums[0] >> room - waste & 1:
            yield from exact(0, room - waste, waste, 2 * room + 1)


def fewest_bins(counts: dict[int, int], capacity: int) -> int:
    """A number of bins that no packing can go below.

    Pieces over half a bin need one each.  For every length k, pieces of k or more that are
    no longer than half a bin only fit beside large ones that leave k or more free.
    """
    sizes = np.arange(capacity + 1)
    number = np.array([counts.get(s, 0) for s in range(capacity + 1)], np.int64)
    many, total = np.concatenate(([0], np.cumsum(number))), np.concatenate(([0], np.cumsum(number * sizes)))
    half, least = capacity // 2 + 1, -(-int(total[-1]) // capacity)
    for k in range(1, half):
        beside = int(many[capacity - k + 1] - many[half]) * capacity - int(total[capacity - k + 1] - total[half])
        small = int(total[half] - total[k])
        least = max(least, int(many[-1] - many[half]) + max(0, -(-(small - beside) // capacity)))
    return least


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Put every piece, the longest first, where it leaves the least room; bins of equal content are handled together."""
    rooms: list[int] = []
    bins: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(pattern: tuple[int, ...], n: int) -> None:
        if n:
            room = capacity - sum(pattern)
            if room not in bins:
                insort(rooms, room)
            bins.setdefault(room, []).append((pattern, n))

    for size in sorted(counts, reverse=True):
        n = counts[size]
        while n:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                full, rest = divmod(n, capacity // size)
                put((size,) * (capacity // size), full)
                put((size,) * rest, min(rest, 1))
                break
            pattern, free = bins[rooms[at]].pop()
            used = min(n, free)
            if free > used:
                bins[rooms[at]].append((pattern, free - used))
            elif not bins[rooms[at]]:
                del bins[rooms.pop(at)]
            put((*pattern, size), used)
            n -= used
    return [group for groups in bins.values() for group in groups]


def complete_bins(counts: dict[int, int], capacity: int = CAPACITY, steps: int = SEARCH_STEPS) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``counts[length]`` pieces of each length: patterns of lengths, and how many bins use each.

    Bin completion: the largest piece left opens a bin, all its undominated fillings are
    tried from the least waste on, and a branch ends once its waste rules out fewer bins than the
    best packing so far, at first the best fit.  A filling is used for as many bins at once as the counts allow, so
    the work depends on the number of lengths, not on the number of pieces.  The search ends
    at a packing that provably is the smallest, or after ``steps`` fillings.
    """
    total = sum(s * n for s, n in counts.items())
    bound, best = fewest_bins(counts, capacity), best_fit(counts, capacity)
    used = sum(n for _, n in best)
    left, packed, waste, bins, tried = dict(counts), [], 0, 0, 0
    choices: list[Iterator[tuple[int, ...]]] = []
    while True:
        largest = max((s for s, n in left.items() if n), default=0)
        if not largest:
            if bins < used:
                best, used = list(packed), bins
        elif waste <= (used - 1) * capacity - total:
            if len(choices) == len(packed):
                choices.append(fillings(largest, dict(left), capacity - largest))
            filling = next(choices[-1], None)
            if filling is not None:
                pattern = (largest, *filling)
                n = min(left[s] // pattern.count(s) for s in set(pattern))
                for s in pattern:
                    left[s] -= n
                packed.append((pattern, n))
                waste, bins, tried = waste + n * (capacity - sum(pattern)), bins + n, tried + 1
                continue
            choices.pop()
        if used == bound or tried >= steps or not packed:
            return best
        del choices[len(packed):]
        pattern, n = packed.pop()
        for s in pattern:
            left[s] += n
        waste, bins = waste - n * (capacity - sum(pattern)), bins - n


def layout(patterns: list[tuple[tuple[int, ...], int]]) -> list[Run]:
    """Where the pieces of each length go, in the order of their rank among pieces of that length."""
    runs, done, sequence = [], {}, 0
    for pattern, n in patterns:
        offset = 0
        for length in sorted(set(pattern), reverse=True):
            each, first = pattern.count(length), done.get(length, 0)
            done[length] = first + n * each
            runs.append(Run(length, first, done[length], each, sequence, offset))
            offset += length * each
        sequence += n
    return sorted(runs)


@lru_cache(1)
def encoder(tokenizer: str) -> tiktoken.Encoding:
    """An encoder with the vocabulary of a byte-level BPE file of the ``tokenizers`` library.

    It gives the ids that library gives, several times faster.  The file's own special tokens
    are single ids wherever they stand in a text, as there.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    spec = json.loads(tokenizer)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(names[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(1)
def _reference(tokenizer: str) -> Tokenizer:
    return Tokenizer.from_str(tokenizer)


def token_ids(text: str, tokenizer: str) -> list[int]:
    """The ids of a text; the slower library takes texts with more white space in a row than ``encoder`` can split."""
    try:
        return encoder(tokenizer).encode(text, allowed_special="all")
    except ValueError:
        return _reference(tokenizer).encode(text, add_special_tokens=False).ids


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, with_tokens: bool = True) -> DataFrame:
    """Every document's token ids and ``end_id``, cut from the end into pieces of ``capacity`` ids.

    Returns doc_id, piece, start, length and ids_crc32, ``tokens`` (little-endian 32-bit ids)
    if asked for, and ``task`` and ``rank``, which number the pieces of one length.  A null
    text is empty and has only the end id.  ``tokenizer`` is the content of the file.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec, ranks, task = shared.value, np.zeros(capacity + 1, np.int64).tolist(), TaskContext.get().partitionId()
        for batch in chunks(batches):
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.array([*token_ids(text or "", spec), end_id], "<u4").tobytes()
                n, start = len(ids) // 4, 0
                for k in range(-(-n // capacity)):
                    length = (n - 1) % capacity + 1 if k == 0 else capacity
                    own = ids[4 * start:4 * (start + length)]
                    out.append((doc_id, k, start, length, zlib.crc32(own), own if with_tokens else None, task, ranks[length]))
                    ranks[length] += 1
                    start += length
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "tokens", "task", "rank"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    found = id_and_text(docs).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, tokens binary, task int, rank long")
    return found if with_tokens else found.drop("tokens")


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, with_tokens: bool = True) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` ids: ``pieces`` with sequence_id and offset.

    Only documents longer than a sequence are cut.  Only the number of pieces of each length
    reaches the driver; every piece then finds its place from its rank among its length.
    Every row is a document of its own, also if it repeats another.
    """
    cut = stored(pieces(docs, tokenizer, capacity, end_id, with_tokens), "pieces")
    by_task = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(layout(complete_bins(counts, capacity)), np.int64).reshape(-1, len(Run._fields))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    ahead = by_task.select(F.col("length").alias("_length"), F.col("task").alias("_task"), before.alias("ahead"))
    ranked = cut.join(ahead, (F.col("length") == F.col("_length")) & (F.col("task") == F.col("_task")))
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("ahead")).drop("_length", "_task", "task", "ahead")
    key = runs[:, 0] << 48 | runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = runs[np.searchsorted(key, length << 48 | rank, "right") - 1]
            turn, place = np.divmod(rank - run[:, 1], run[:, 3])
            columns = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(run[:, 4] + turn),
                                              pa.array(run[:, 5] + place * length)], [*columns, "sequence_id", "offset"])

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank"]
    return ranked.mapInArrow(place, ", ".join([*fields, "sequence_id long", "offset long"]))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The content of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return pack(read_table(spark, data_dir, "documents", ["doc_id", "text"]), tokenizer_file(), with_tokens=False)


def packed_sequences(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The packed training sequences of the documents, with their token ids."""
    return pack(docs, tokenizer_file())
