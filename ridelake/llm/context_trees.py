"""Language-model scoring by context-tree weighting over bytes, beside a word-frequency base score."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.components import stored
from ridelake.llm.language import fold
from ridelake.llm.texts import chunks, span_hashes
from ridelake.session import ship_package
from ridelake.sources.tables import read_table

#: Bytes of context at most.
DEPTH = 5

#: Byte sequences and words have a place in the tables that all tasks share from one in so many of
#: all seen on, so each table has at most that many rows.  Rarer ones are looked up by a join.
SEQUENCE_SHARE, WORD_SHARE = 1 << 23, 1 << 21

#: Distinct byte sequences a task gathers before it hands their counts on.
HELD = 1 << 20

_WORD, _BYTES = 0, 1


def byte_stream(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Texts as lower-case words with one blank between, each led by ``DEPTH`` newlines and ended by one; and their starts."""
    lead = b"\n" * DEPTH
    parts = [lead + b" ".join((t or "").encode().lower().split()) + b"\n" for t in texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate(([0], np.cumsum([len(p) for p in parts])))


def byte_sequences(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte after the leads, its context (latest byte first) and itself as one number; and where each text begins."""
    out = data.astype(np.uint64)
    for back in range(1, DEPTH + 1):
        out[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * (DEPTH - back + 1))
    scored = np.ones(len(data), bool)
    for k in range(DEPTH):
        scored[starts[:-1] + k] = False
    return out[scored], starts[:-1] - DEPTH * np.arange(len(starts) - 1)


def words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, 0 for the end of a text, and each text's first token."""
    apart = (data == 32) | (data == 10)
    begins = np.flatnonzero(~apart & np.concatenate(([True], apart[:-1])))
    ends = np.flatnonzero(~apart & np.concatenate((apart[1:], [True]))) + 1
    first = np.searchsorted(begins, starts)
    hashes = np.insert(span_hashes(data, begins, ends), first[1:], 0)
    return hashes, first[:-1] + np.arange(len(starts) - 1)


def _tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {_WORD: [], _BYTES: []}

    def merged(kind: int) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in held[kind]]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([n for _, n in held[kind]])).astype(np.int64)

    def row(kind: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(n)],
                                          ["kind", "key", "n"])

    for batch in chunks(batches, 1 << 21):
        data, starts = byte_stream(batch.column("text").to_pylist())
        for kind, keys in ((_WORD, words(data, starts)[0]), (_BYTES, byte_sequences(data, starts)[0])):
            held[kind].append(np.unique(keys, return_counts=True))
            if len(held[kind]) >= 8:
                held[kind] = [merged(kind)]
                if len(held[kind][0][0]) > HELD:
                    yield row(kind, *held[kind].pop())
    for kind in held:
        if held[kind]:
            yield row(kind, *merged(kind))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function, by Stirling's series at ``x`` + 8."""
    y = x + 8.0
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    return series - np.log(np.prod([x + k for k in range(8)], axis=0))


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The log probability that the Krichevsky-Trofimov estimator gives a sequence of bits."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)


class Level:
    """The bit decisions in all contexts of one length: node keys, counts, own and weighted log probability."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: tuple[np.ndarray, np.ndarray] | None = None):
        self.keys, self.zeros, self.ones = keys, zeros, ones
        own = _estimate(zeros, ones)
        if below is None:
            self.weighted, self.stop = own, np.ones(len(own))
        else:
            longer = np.bincount(np.searchsorted(keys, below[0]), below[1], len(keys))
            self.weighted = np.logaddexp(own, longer) - math.log(2)
            self.stop = np.exp(own - math.log(2) - self.weighted)

    def parents(self) -> np.ndarray:
        """The same decisions with a byte less of context."""
        return self.keys >> np.uint64(16) << np.uint64(8) | self.keys & np.uint64(255)

    def mix(self, gathered: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """P(1) if the context ends here, and what shorter contexts hand on: the estimate gathered and the weight left."""
        one = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        return gathered + left * one, gathered + left * self.stop * one, left * (1 - self.stop)


def levels(sequences: np.ndarray, n: np.ndarray, top: int) -> list[Level]:
    """The levels of context lengths ``DEPTH`` down to ``top`` for counted byte sequences, sorted."""
    found: list[Level] = []
    for depth in range(DEPTH, top - 1, -1):
        pairs = sequences >> np.uint64(8 * (DEPTH - depth + 1)) << np.uint64(8) | sequences & np.uint64(255)
        pairs, at = np.unique(pairs, return_inverse=True)
        total, byte = np.bincount(at, n), pairs & np.uint64(255)
        nodes = np.concatenate([pairs >> np.uint64(8) << np.uint64(8) | (byte | np.uint64(256)) >> np.uint64(8 - k) for k in range(8)])
        bits = np.concatenate([byte >> np.uint64(7 - k) & np.uint64(1) for k in range(8)])
        keys, at = np.unique(nodes, return_inverse=True)
        both, ones = np.bincount(at, np.tile(total, 8)), np.bincount(at, np.tile(total, 8) * bits)
        found.append(Level(keys, both - ones, ones, (found[-1].parents(), found[-1].weighted) if found else None))
    return found


def _blocks(batches: Iterator[pa.RecordBatch], limit: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted (key, n) in blocks that never part sequences with the same two latest bytes."""
    keys, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        keys = np.concatenate((keys, batch.column("key").to_numpy().view(np.uint64)))
        n = np.concatenate((n, batch.column("n").to_numpy()))
        if len(keys) > limit:
            pair = keys >> np.uint64(8 * (DEPTH - 1))
            cut = int(np.searchsorted(pair, pair[-1]))
            if cut:
                yield keys[:cut], n[:cut]
                keys, n = keys[cut:], n[cut:]
    if len(keys):
        yield keys, n


def _parted(counts: DataFrame) -> DataFrame:
    """Byte sequences with the same two latest bytes of context in one task, sorted."""
    return counts.select("key", "n").repartition(F.shiftright("key", 8 * (DEPTH - 1))).sortWithinPartitions("key")


class Top(NamedTuple):
    """The nodes of the two shortest context lengths with P(1) in each, and what the longer of them hand on."""

    nodes: np.ndarray
    p: np.ndarray
    keys: np.ndarray
    gathered: np.ndarray
    left: np.ndarray

    def tree(self, sequences: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nodes and P(1) of these lengths and of all longer contexts in a block of counted sequences, sorted."""
        nodes, chances, above, gathered, left = [self.nodes], [self.p], self.keys, self.gathered, self.left
        for depth, level in zip(range(2, DEPTH + 1), reversed(levels(sequences, n, 2)), strict=True):
            at = np.searchsorted(above, level.parents())
            p, gathered, left = level.mix(gathered[at], left[at])
            above = level.keys
            nodes.append(above | np.uint64(depth << 56))
            chances.append(p)
        return np.concatenate(nodes), np.concatenate(chances)


def top_of_tree(counts: DataFrame) -> Top:
    """The two shortest context lengths, at most 65,536 contexts' nodes, from counted byte sequences (key, n).

    Each task weights the subtrees of the contexts it holds, parted by their two latest bytes;
    the shortest lengths are weighted from the tasks' sums.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _blocks(batches):
            low = levels(keys, n, 2)[-1]
            yield pa.RecordBatch.from_arrays([pa.array(low.parents().view(np.int64)), pa.array(low.weighted), pa.array(low.zeros), pa.array(low.ones)],
                                             ["node", "weighted", "zeros", "ones"])

    one = (_parted(counts).mapInArrow(sums, "node long, weighted double, zeros double, ones double").groupBy("node")
           .agg(*[F.sum(c).alias(c) for c in ("weighted", "zeros", "ones")]).toArrow().sort_by("node"))
    keys = one["node"].to_numpy().view(np.uint64)
    first = Level(keys, one["zeros"].to_numpy(), one["ones"].to_numpy(), (keys, one["weighted"].to_numpy()))
    nodes, at = np.unique(keys & np.uint64(255), return_inverse=True)
    root = Level(nodes, np.bincount(at, first.zeros, len(nodes)), np.bincount(at, first.ones, len(nodes)), (first.parents(), first.weighted))
    shortest, gathered, left = root.mix(np.zeros(len(nodes)), np.ones(len(nodes)))
    short, gathered, left = first.mix(gathered[at], left[at])
    return Top(np.concatenate((nodes, keys | np.uint64(1 << 56))), np.concatenate((shortest, short)), keys, gathered, left)


def weighted_tree(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Node keys with their context length, sorted, and P(1) in each: the whole tree, for corpora whose tree fits the driver."""
    top = top_of_tree(counts)
    shared = counts.sparkSession.sparkContext.broadcast(top)

    def deeper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _blocks(batches):
            nodes, p = (x[len(shared.value.nodes):] for x in shared.value.tree(keys, n))
            yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), pa.array(p)], ["node", "p"])

    deep = _parted(counts).mapInArrow(deeper, "node long, p double").toArrow()
    nodes = np.concatenate((top.nodes, deep["node"].to_numpy().view(np.uint64)))
    order = np.argsort(nodes)
    return nodes[order], np.concatenate((top.p, deep["p"].to_numpy()))[order]


def sequence_scores(counts: DataFrame, top: Broadcast[Top], least: float, asked: DataFrame | None = None) -> DataFrame:
    """(key, score): the log10 probability of the last byte of sequences, computed where their part of the tree lies.

    These are the sequences counted ``least`` times or more or, if given, those ``asked`` for
    by distinct key, which need not be among the counted ones.
    """
    counted = asked is None

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _blocks(batches):
            seen = n > 0
            wanted = keys[n >= least] if counted else keys[~seen]
            if len(wanted):
                found = log_probability(wanted, *top.value.tree(keys[seen], n[seen])) / math.log(10)
                yield pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(found)], ["key", "score"])

    rows = counts if counted else counts.select("key", "n").union(asked.select("key", F.lit(0).cast("long")))
    return _parted(rows).mapInArrow(look_up, "key long, score double")


def log_probability(sequences: np.ndarray, keys: np.ndarray, p: np.ndarray) -> np.ndarray:
    """The natural log probability of each sequence's last byte after the bytes before it."""
    total, byte = np.zeros(len(sequences)), sequences & np.uint64(255)
    for k in range(8):
        node, one = (byte | np.uint64(256)) >> np.uint64(8 - k), (byte >> np.uint64(7 - k) & np.uint64(1)).astype(bool)
        chance, left = np.full(len(sequences), 0.5), np.arange(len(sequences))
        for depth in range(DEPTH if len(keys) else -1, -1, -1):
            wanted = sequences[left] >> np.uint64(8 * (DEPTH - depth + 1)) << np.uint64(8) | node[left] | np.uint64(depth << 56)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            hit = keys[at] == wanted
            chance[left[hit]] = p[at[hit]]
            left = left[~hit]
        total += np.log(np.where(one, chance, 1 - chance))
    return total


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in a sorted table, and whether the value wanted stands there."""
    at = np.minimum(np.searchsorted(table, wanted), max(len(table) - 1, 0))
    return at, table[at] == wanted if len(table) else np.zeros(len(wanted), bool)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score, score and bits_per_byte to (doc_id, text, ...), learning from ``training``.

    A text is read as its words (split at ASCII white space, A-Z as a-z) and one end; null is
    empty.  ``score`` is the log10 probability of that sequence under context-tree weighting
    of its bytes, and ``bits_per_byte`` the code length that follows from it, with one byte
    between words and one for the end.  ``base_score`` is that of a word-frequency model with one added to each
    count; ``n_known`` tokens occur in training, which has ``train_tokens`` tokens.  Without
    training texts all bits are even and no token is known.  All rows stay, repeated ones too.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counts = stored(training.select(F.col("text").cast("string").alias("text")).mapInArrow(_tallies, "kind int, key long, n long")
                    .groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts")
    known = counts.filter(f"kind = {_WORD}").select("key", "n")
    n_all, n_distinct = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = known.filter(F.col("n") * WORD_SHARE >= n_all).toArrow().sort_by("key")
    sequences = counts.filter(f"kind = {_BYTES}").select("key", "n")
    top = spark.sparkContext.broadcast(top_of_tree(sequences))
    n_bytes = sequences.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    usual = sequence_scores(sequences, top, n_bytes / SEQUENCE_SHARE).toArrow().sort_by("key")
    shared = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for table, c in ((common, "key"), (common, "n"), (usual, "key"), (usual, "score"))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, n, usual, scores = shared.value
        for batch in chunks(batches, 1 << 21):
            data, starts = byte_stream(batch.column("text").to_pylist())
            sequences, begins = byte_sequences(data, starts)
            distinct, back = np.unique(sequences.view(np.int64), return_inverse=True)
            at, hit = _find(usual, distinct)
            model = np.zeros(len(distinct))
            model[hit] = scores[at[hit]]
            unusual = ~hit[back]
            ends = np.concatenate(([0], np.cumsum(unusual)))[np.append(begins, len(sequences))]
            tokens, first = words(data, starts)
            tokens = tokens.view(np.int64)
            at, hit = _find(often, tokens)
            base = np.zeros(len(tokens))
            base[hit] = np.log10(n[at[hit]] + 1.0)
            rare = np.concatenate(([0], np.cumsum(~hit)))[np.append(first, len(tokens))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(np.diff(np.append(first, len(tokens)))), pa.array(np.add.reduceat(hit.astype(np.int64), first)),
                 pa.array(np.add.reduceat(base, first)), pa.array(np.add.reduceat(model[back], begins)),
                 pa.array(np.diff(np.append(begins, len(sequences)))),
                 pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(tokens[~hit])),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(distinct[back[unusual]]))],
                ["row", "n_tokens", "n_known", "base", "score", "n_bytes", "rare", "unusual"])

    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
    kept = [c for c in docs.columns if c not in ("text", *added)]
    rows = docs.select(F.struct(F.monotonically_increasing_id().alias("number"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("own")).alias("row"),
                       F.col("text").cast("string").alias("text"))
    types = rows.schema["row"].dataType.simpleString()
    scored = stored(rows.mapInArrow(score, f"row {types}, n_tokens long, n_known long, base double, score double, n_bytes long, rare array<long>, unusual array<long>"), "scores")
    row = F.col("row.number").alias("_row")
    asked = scored.select(row, F.explode("unusual").alias("key"))
    looked_up = stored(sequence_scores(sequences, top, 0, asked.select("key").distinct()), "sequences")
    rare = (scored.select(row, F.explode("rare").alias("key")).join(known, "key")
            .select("_row", F.log10(F.col("n") + 1).alias("_base"), F.lit(1).alias("_known"), F.lit(0.0).alias("_score"))
            .union(asked.join(looked_up, "key").select("_row", F.lit(0.0), F.lit(0), "score"))
            .groupBy("_row").agg(*[F.sum(c).alias(c) for c in ("_base", "_known", "_score")]))
    found = scored.join(rare, F.col("row.number") == F.col("_row"), "left")
    base = F.col("base") + F.coalesce("_base", F.lit(0.0)) - F.col("n_tokens") * math.log10(n_all + n_distinct + 1)
    total = F.col("score") + F.coalesce("_score", F.lit(0.0))
    return found.select(*[F.col("row.own").getField(c).alias(c) for c in kept], "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
                        F.lit(n_all).cast("long").alias("train_tokens"), base.alias("base_score"),
                        total.alias("score"), (-total / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document; a seventh of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    rows = docs.withColumn("held_out", fold(7) == 2)
    return score_texts(rows, rows.filter("not held_out"))
