"""Grouping of links into components."""

from __future__ import annotations

import glob
import os

import numpy as np
from pyspark.sql import functions as F

from ridelake.llm import components, simhash
from ridelake.session import shared_root


def folded_chain(n: int) -> list[int]:
    """Ids that rise to the middle of the chain and fall again, each side between the ids of the other."""
    return [*range(0, n, 2), *range(1, n, 2)[::-1]]


def test_long_chains_take_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(components, "count", lambda: iter(lambda: rounds.append(0) or len(rounds) - 1, None))
    chain = folded_chain(10_000)
    links = spark.createDataFrame(list(zip(chain, chain[1:], strict=False)), "a long, b long")
    found = components.components(links)
    assert (found.count(), found.filter("component = 0").count()) == (10_000, 10_000)
    assert len(rounds) <= 20


def test_components_match_a_plain_search_and_leave_one_folder(spark):
    random = np.random.default_rng(2)
    links = [(int(a), int(b)) for a, b in random.integers(0, 400, (260, 2))] * 2 + [(900, 900), (1000, 7)]
    root = {x: x for link in links for x in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    before = set(glob.glob(f"{shared_root(spark)}/ridelake/components/*"))
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    del root[900]
    assert sorted((r.node, r.component) for r in found) == sorted(root.items())
    (made,) = set(glob.glob(f"{shared_root(spark)}/ridelake/components/*")) - before
    assert len(os.listdir(made)) == 1


def test_no_links(spark):
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_rows_of_buckets_are_not_broadcast(spark):
    """Spark estimates exploded rows at the size of their table, which would pass for small."""
    rows = spark.range(100).select(F.explode(F.sequence(F.lit(0), F.lit(30))).alias("bucket"), F.col("id").alias("member"))
    plan = components.split_buckets(rows)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_of_documents_are_not_broadcast(spark):
    docs = spark.createDataFrame([(i, f"text number {i // 2} of a few") for i in range(20)], "doc_id long, text string")
    for found, n in ((simhash.near_duplicates(docs), 20), (simhash.one_of_each_group(spark, docs), 10)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
        assert found.count() == n
