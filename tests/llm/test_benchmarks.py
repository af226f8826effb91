"""Benchmark items in documents against exact containment in plain Python.  All texts are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from ridelake.llm import benchmarks

RNG = random.Random(11)
WORDS = [f"word{i}" for i in range(400)]


def prose(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


ITEMS = [(i, prose(RNG.randrange(5, 70))) for i in range(40)] + [
    (100, "Three short words"), (101, "lonely"), (102, None), (103, " ?! "), (104, "same same same same same same same"),
    (7, prose(20)), (None, prose(9))]


def spoiled(text: str, changes: int) -> str:
    words = text.split()
    for i in RNG.sample(range(len(words)), min(changes, len(words))):
        words[i] = "changed"
    return " ".join(words)


DOCS = [(i, f"{prose(RNG.randrange(200))} {spoiled(RNG.choice(ITEMS[:40])[1], RNG.randrange(4))} {prose(30)}") for i in range(300)]
DOCS += [(900, None), (901, ""), (902, "three, SHORT words!"), (903, "three short other words"), (904, "so lonely here"), (905, "same " * 9),
         (906, ITEMS[7][1]), (907, ITEMS[45][1]), (908, f"{ITEMS[7][1]} and {ITEMS[45][1]}")]


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\W_]+", (text or "").lower()))


def runs(own: tuple[str, ...], size: int) -> set[tuple[str, ...]]:
    return {own[i:i + size] for i in range(len(own) - size + 1)}


@pytest.fixture(scope="module")
def tables(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string").repartition(4), spark.createDataFrame(ITEMS, "item_id long, text string")


def test_containment_is_exact_around_the_threshold(tables):
    wanted: dict[int, set] = {}
    for item, text in ITEMS:
        own = words(text)
        if item is not None and own:
            wanted.setdefault(item, set()).update(runs(own, min(5, len(own))))
    expected = {}
    for doc, text in DOCS:
        held = set().union(*(runs(words(text), k) for k in range(1, 6)))
        expected |= {(doc, i): len(s & held) / len(s) for i, s in wanted.items() if len(s & held) >= 0.8 * len(s)}
    found = {(r.doc_id, r.item_id): r.containment for r in benchmarks.contained_items(*tables).collect()}
    assert found == pytest.approx(expected) and max(found.values()) == 1
    assert {(902, 100), (904, 101), (905, 104), (908, 7)} <= set(found) and (906, 7) not in found


def test_sketch_narrows_what_is_verified(spark):
    """Documents share the end of an item with it; only those with a shingle of the sketch are verified."""
    item = prose(60)
    wanted = benchmarks.item_shingles(spark.createDataFrame([(1, item)], "item_id long, text string")).cache()
    hashes = [r.hash for r in wanted.orderBy("hash").collect()]
    seen = spark.createDataFrame([(d, h) for d, h in enumerate(hashes)], "doc_id long, hash long")
    assert len(hashes) == 56 and benchmarks.candidates(seen, wanted).count() == 13


def test_filtered_documents_keep_every_column(spark, tables):
    docs = spark.createDataFrame([(1, ITEMS[3][1], "a", 1), (2, "clean text", "b", 2), (None, None, None, None)],
                                 "doc_id long, text string, _key string, row int")
    kept = benchmarks.without_benchmark_items(spark, docs, tables[1])
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == {(2, "clean text", "b", 2), (None, None, None, None)}
