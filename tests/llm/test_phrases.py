"""Collocations against plain Python over texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ridelake.llm import phrases

FIXED = ["New York City", "in spite of", "Über den Wolken", "red  wine\tglass", "salt and pepper", "once upon a time there"]


def made_up(seed: int, n: int) -> list[tuple[str | None, str | None]]:
    rng, words = random.Random(seed), [f"w{i}" for i in range(60)]
    rows: list[tuple[str | None, str | None]] = [(None, None), ("en", None), ("en", ""), ("de", " \n. "), ("fr", "only one line here")]
    for _ in range(n):
        parts = [rng.choice(FIXED) if rng.random() < 0.2 else rng.choice(words[:rng.choice((4, 60))]) for _ in range(40)]
        rows.append((rng.choice(["en", "en", "de", None]), "".join(p + rng.choice([" ", " ", " ", "\t", ". ", ",", "\n"]) for p in parts)))
    return rows + rows[:20]


def expected(rows: list[tuple[str | None, str | None]], top: int, least: int, share: int) -> set[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        kept = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        dropped = {p[i:j] for p, n in kept.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * n >= share * f[p[i:j]]}
        found = []
        for p, a in kept.items():
            if p not in dropped:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, total[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)}
    return out


@pytest.mark.parametrize("top,least", [(2000, 30), (25, 30), (3, 5)])
def test_collocations_match_plain_counts(spark, top, least):
    rows = made_up(top, 400)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(3)
    found = phrases.collocations(docs, top, least)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in found.collect()} == expected(rows, top, least, 80)


def test_floor_is_lowered_until_enough_phrases_survive(spark):
    """Every strong pair stands inside one strong triple and is dropped, so the first floor yields too few phrases."""
    strong = [f"a{i} b{i} c{i}." for i in range(12) for _ in range(40)]
    weak = [f"p{i} q{j}." for i in range(9) for j in range(9) for _ in range(6)]
    rows = [("en", " ".join(strong + weak))]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), 14, 5)
    assert {tuple(r) for r in found.collect()} == expected(rows, 14, 5, 80)


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_very_long_texts_are_read_in_slices(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 50)
    import pyarrow as pa
    text = "one two. three\nfour five six, " * 20
    batch = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([text])], ["lang", "text"])
    parts = [b.column("text")[0].as_py() for b in phrases.slices([batch])]
    assert len(parts) > 5 and "".join(parts) == text and all(p[-1] in ".\n, " for p in parts)
