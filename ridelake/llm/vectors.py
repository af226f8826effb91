"""Near-duplicate vectors, found by cross-polytope hashing and checked by exact cosine."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.components import components, split_buckets, stored
from ridelake.llm.simhash import runs
from ridelake.session import ship_package
from ridelake.sources.tables import read_table

#: Least cosine of a link; hash tables, rotations hashed together in a table, and further buckets probed.
LEAST_COSINE, TABLES, ROTATIONS, PROBES = 0.98, 8, 3, 2

#: Rows of a cell compared with the others at once.
STRIP = 256


@lru_cache(4)
def _signs(size: int) -> np.ndarray:
    return np.random.default_rng(size).choice((-1.0, 1.0), (TABLES, ROTATIONS, 3, size))


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Random sign flips and fast Hadamard transforms, three times; the width is a power of two."""
    for flip in signs:
        vectors, step = vectors * flip, 1
        while step < vectors.shape[1]:
            pairs = vectors.reshape(len(vectors), -1, 2, step)
            vectors = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(vectors.shape)
            step *= 2
    return vectors


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """For every vector and table, the key of its own bucket and of the ``PROBES`` next likely ones.

    A rotation's hash is the axis nearest to the rotated vector, with its sign.  The next
    likely buckets take the second nearest axis where it is almost as near.
    """
    size = 1 << max(1, int(vectors.shape[1] - 1).bit_length())
    wide = np.zeros((len(vectors), size))
    wide[:, :vectors.shape[1]] = vectors
    keys = np.zeros((len(vectors), TABLES, 1 + PROBES), np.int32)
    for table, signs in enumerate(_signs(size)):
        nearest, gaps = [], []
        for flips in signs:
            turned = rotate(wide, flips)
            top = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            height = np.take_along_axis(turned, top, 1)
            order = np.argsort(-np.abs(height), axis=1)
            top, height = np.take_along_axis(top, order, 1), np.take_along_axis(height, order, 1)
            nearest.append(top * 2 + (height < 0))
            gaps.append(np.abs(height[:, 0]) - np.abs(height[:, 1]))
        own = sum(axis[:, 0] * (2 * size) ** k for k, axis in enumerate(nearest))
        other = np.stack([own + (axis[:, 1] - axis[:, 0]) * (2 * size) ** k for k, axis in enumerate(nearest)], 1)
        keys[:, table, 0] = own
        keys[:, table, 1:] = np.take_along_axis(other, np.argsort(np.stack(gaps, 1), axis=1), 1)[:, :PROBES]
    return keys


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("vector")
        sizes = np.diff(lists.offsets.to_numpy())
        for size in np.unique(sizes[sizes > 0]).tolist():
            own = batch.filter(pa.array(sizes == size))
            vectors = own.column("vector").flatten().to_numpy().reshape(-1, size)
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
            keys = bucket_keys(vectors)
            yield pa.RecordBatch.from_arrays(
                [own.column("node"), own.column("label"), own.column("member"), own.column("weight"), pa.array([v.tobytes() for v in vectors], pa.binary()),
                 pa.array([k.tobytes() for k in keys], pa.binary()), pa.array(keys.reshape(len(keys), -1).tolist(), pa.list_(pa.int32()))],
                ["node", "label", "member", "weight", "vector", "keys", "buckets"])


def _first_meeting(a: np.ndarray, b: np.ndarray, table: int, bucket: int) -> np.ndarray:
    """Of pairs of key sets that share this bucket, those that share none earlier."""
    own_a, own_b = a[:, :, 0], b[:, :, 0]
    at_a, at_b = (b == own_a[:, :, None]).any(axis=2), (a == own_b[:, :, None]).any(axis=2)
    fresh = ~(at_a | at_b)[:, :table].any(axis=1)
    here_a, here_b = at_a[:, table] & (own_a[:, table] == bucket), at_b[:, table] & (own_b[:, table] == bucket)
    other_a, other_b = at_a[:, table] & (own_a[:, table] < bucket), at_b[:, table] & (own_b[:, table] < bucket)
    return fresh & (here_a | here_b) & ~other_a & ~other_b


def _linked(member: np.ndarray, weight: np.ndarray, side: np.ndarray, vectors: np.ndarray, keys: np.ndarray,
            table: int, bucket: int, across: bool, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For every row of a cell, the weight of its links that no other cell counts, and the first row of its group."""
    n, group = np.zeros(len(member), np.int64), np.arange(len(member))
    for start in range(0, len(member), STRIP):
        near = vectors[start:start + STRIP] @ vectors[start:].T >= least
        i, j = np.nonzero(near)
        i, j = i[j > i] + start, j[j > i] + start
        if across:
            apart = side[i] != side[j]
            i, j = i[apart], j[apart]
        for at in range(0, len(i), 1 << 16):
            a, b = i[at:at + (1 << 16)], j[at:at + (1 << 16)]
            new = _first_meeting(keys[a], keys[b], table, bucket)
            np.add.at(n, a[new], weight[b[new]])
            np.add.at(n, b[new], weight[a[new]])
            while (group[a] != group[b]).any():
                low = np.minimum(group[a], group[b])
                np.minimum.at(group, group[a], low)
                np.minimum.at(group, group[b], low)
                group = group[group]
    return n, group


def near_vectors(rows: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of (vec_id, embedding, label).

    Two vectors are linked if their labels are equal and their cosine is ``least`` or more;
    ``n_links`` counts a vector's links, copies included, and ``component_id`` is the smallest
    vec_id reachable over links.  Vectors that are null, empty, zero or hold a null or
    non-finite number link with nothing, nor do rows without a label or vec_id.  Rows that
    share a vec_id are one vector as to links and components.

    Equal vectors are one node with a weight.  Nodes meet in the buckets of cross-polytope
    hashes; large buckets are split, every pair is checked by its exact cosine and counted in
    the first bucket it shares, and each bucket returns one row for each node, not pairs.
    """
    ship_package(rows.sparkSession)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
                       F.col("label").cast("string").alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    nodes = stored(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("member"), F.count("*").alias("weight")), "vectors")
    numbered = nodes.withColumn("node", F.xxhash64("label", "vector"))
    hashed = stored(numbered.mapInArrow(_hashed, "node long, label string, member long, weight long, vector binary, keys binary, buckets array<int>"), "vectors")
    spread = (hashed.select(F.col("node").alias("member"), "label", F.length("vector").alias("size"), F.posexplode("buckets").alias("at", "key"))
              .withColumn("table", F.expr(f"int(at div {1 + PROBES})")))
    # Only rows that meet another in their bucket fetch their vector.
    met = split_buckets(spread.select("member", "table", "key", F.xxhash64("label", "size", "table", "key").alias("bucket")))
    cells = met.withColumnRenamed("member", "_node").join(hashed, F.col("_node") == F.col("node"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (across, side, table, key, member, weight, vectors, keys) in runs(batches):
            vectors = np.frombuffer(b"".join(vectors), np.float64).reshape(len(member), -1)
            keys = np.frombuffer(b"".join(keys), np.int32).reshape(len(member), TABLES, 1 + PROBES)
            n, group = _linked(member, weight, side, vectors, keys, table[0], key[0], across[0], least)
            some = (n > 0) | (group != np.arange(len(group)))
            if some.any():
                yield pa.RecordBatch.from_arrays([pa.array(member[some]), pa.array(member[group[some]]), pa.array(n[some])], ["a", "b", "n"])

    columns = ["cell", "across", "side", "table", "key", "member", "weight", "vector", "keys"]
    links = stored(cells.select(*columns).repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long, n long"), "vectors")
    counts = links.groupBy(F.col("a").alias("member")).agg(F.sum("n").alias("n"))
    found = components(links.select("a", "b")).withColumnRenamed("node", "member")
    named = stored(nodes.join(counts, "member", "left").join(found, "member", "left")
                   .select("label", "vector", F.coalesce("component", "member").alias("component_id"),
                           (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links")), "vectors")
    has_id = F.col("vec_id").isNotNull()
    return (rows.join(named, ["label", "vector"], "left")
            .select("vec_id", F.when(has_id, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
                    F.when(has_id, F.coalesce("component_id", "vec_id")).alias("component_id")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and component of every vector of the table, and whether it stays when one of each component is kept."""
    found = near_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"]))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
