"""Ranked search against plain Python over texts made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from ridelake.llm import search

RNG = random.Random(3)
WORDS = ["river", "Über", "stone", "a1", "naïve", "x", "NORTH", "north", "cloud", "7"] + [f"t{i}" for i in range(40)]


def prose(n: int) -> str:
    return "".join(RNG.choice(WORDS) + RNG.choice([" ", "-", ", ", "\n", "\x00", "_"]) for _ in range(n))


TEXTS = [None, "", " .\n", "Über", "über", "north", "northern", prose(9000)] + [prose(RNG.randrange(1, 60)) for _ in range(150)]
DOCS = [(i * 3, t) for i, t in enumerate(TEXTS + TEXTS[20:60] + [TEXTS[30]] * 30)]
ITEMS = [(i, prose(RNG.randrange(1, 20))) for i in range(12)] + [(50, None), (51, "?"), (52, "nowhere"), (3, "river cloud"), (None, "stone")]


def expected(docs, items, top: int) -> set[tuple]:
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    found = {d: Counter(terms(t)) for d, t in docs}
    n_docs, length = sum(1 for c in found.values() if c), sum(sum(c.values()) for c in found.values())
    df, wanted, out = Counter(t for c in found.values() for t in c), defaultdict(set), set()
    for item, text in items:
        wanted[item] |= set(terms(text))
    for item, own in wanted.items():
        scores = []
        for d, c in found.items():
            m = 10 + 90 * sum(c.values()) * n_docs // length
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                    for t in own if c[t])
            scores.append((-s, d)) if s > 0 else None
        out |= {(item, i, d, -s) for i, (s, d) in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def tables(spark):
    """Extra columns carry names that the operator uses itself; one document has no id."""
    docs = spark.createDataFrame([(d, t, 1, "r") for d, t in [*DOCS, (None, "stone stone")]], "doc_id long, text string, n int, terms string")
    return docs.repartition(4), spark.createDataFrame([(*i, 9) for i in ITEMS], "item_id long, text string, score int")


def test_search_matches_plain_python(tables):
    found = search.search_documents(*tables)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == expected(DOCS, ITEMS, 10)


def test_many_terms_take_several_scans_and_small_blocks(tables, monkeypatch):
    assert len(list(search.item_blocks(tables[1], 60))) > 3
    monkeypatch.setattr(search.item_blocks, "__defaults__", (60,))
    monkeypatch.setattr(search, "SCORES", 64)
    assert {tuple(r) for r in search.search_documents(*tables, top=4).collect()} == expected(DOCS, ITEMS, 4)


def test_nothing_to_search(spark, tables):
    docs, items = tables
    assert search.search_documents(docs, items.limit(0)).count() == 0
    assert search.search_documents(docs.limit(0), items).count() == 0
    assert search.search_documents(docs.filter("doc_id = 0"), items).count() == 0
