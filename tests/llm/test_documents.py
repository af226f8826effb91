"""Document operators against plain Python on rows that hold nulls, empty texts, copies and clashing column names.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelake.llm import benchmarks, context_trees, language, licence_texts, licences, lines, packing, repeats, simhash

random.seed(7)
WORDS = ["river", "stone", "Über", "amber", "field", "north", "cloud", "paper", "seven", "light", "glass", "train", "winter", "ocean"]


def prose(n: int) -> str:
    return " ".join(random.choice(WORDS) + str(random.randrange(40)) for _ in range(n))


SHARED, LINE = prose(60), "Read the next chapter here"
LONG = prose(6000)
TEXTS = [prose(80), None, "", "  \n\n ", SHARED, prose(30) + " " + SHARED + " " + prose(30), f"{prose(20)}\n{LINE}\n{prose(9)}\n{LINE}",
         f"  {LINE.upper()} \n{prose(12)}", LONG, LONG, LONG + " end", "ab" * 300, "é" * 150 + SHARED, "one two", prose(90), "x\n" * 50]
ROWS = [(i * 3, t, "row", "keys", i) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns carry names that the operators use themselves."""
    return spark.createDataFrame(random.sample(ROWS, len(ROWS)), "doc_id long, text string, row string, keys string, n_dropped int").repartition(3)


@pytest.fixture(scope="module")
def repeated(spark, docs):
    """Whole rows twice, and rows without an id."""
    return docs.union(docs).union(spark.createDataFrame([(None, SHARED, "a", "b", 1), (None, None, None, None, None)], docs.schema))


def test_lines_match_plain_python(docs):
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for doc_id, text, *_ in ROWS:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    found = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    for doc_id, text, row, *_ in ROWS:
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc_id]
        assert (found[doc_id].text, found[doc_id].n_lines, found[doc_id].n_dropped) == ("\n".join(kept), len(own), len(own) - len(kept))
        assert found[doc_id].row == row


def cut(texts: list[tuple[int, str | None]], size: int = 100) -> dict[int, tuple[bytes, int]]:
    seen, out = set(), {}
    for doc_id, text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - size + 1):
            if data[k:k + size] in seen:
                gone[k:k + size] = True
            seen.add(data[k:k + size])
        out[doc_id] = bytes(b for b, g in zip(data, gone, strict=True) if not g), int((np.diff(gone.astype(int), prepend=0) == 1).sum())
    return out


def test_repeated_strings_match_plain_python(docs):
    want = cut([(r[0], r[1]) for r in ROWS])
    found = {r.doc_id: r for r in repeats.drop_repeated_strings(docs).collect()}
    assert {k: (bytes(r.text), r.n_spans) for k, r in found.items()} == want
    assert sum(r.n_removed for r in found.values()) > 2 * len(LONG.encode())


def test_sorted_samples_may_come_in_any_batches():
    texts = [TEXTS[k] or "" for k in (4, 5, 8, 9, 10)]
    import pyarrow as pa

    whole = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(range(5), pa.int64()), pa.array(range(5), pa.int32())], ["text", "doc_id", "stamp"])
    table = pa.Table.from_batches(repeats._sampled([whole.slice(k, 1) for k in range(5)]))
    table = table.set_column(5, "again", pa.array([False] * len(table))).combine_chunks()
    once = pa.Table.from_batches(repeats._marked(table.to_batches())).sort_by([("doc_id", "ascending"), ("at", "ascending")])
    for size in (1, 2, 7):
        parts = pa.Table.from_batches(repeats._marked(table.to_batches(max_chunksize=size)))
        assert parts.sort_by([("doc_id", "ascending"), ("at", "ascending")]).equals(once)


def test_simhash_links_match_all_pairs(docs):
    def bits(text: str | None) -> int:
        words = [w.lower() for w in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())]
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r[0]: bits(r[1]) for r in ROWS}
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {k: r.bits % (1 << 64) for k, r in found.items()} == prints
    for a in prints:
        near = {b for b in prints if (prints[a] ^ prints[b]).bit_count() <= simhash.RADIUS}
        assert {found[b].component_id for b in near} == {found[a].component_id}
    assert len({r.component_id for r in found.values()}) < len(ROWS)


def test_covering_masks_miss_no_pair():
    masks = simhash.covering_masks()
    for _ in range(3000):
        flips = sum(1 << b for b in random.sample(range(64), simhash.RADIUS))
        assert any(not flips & m for m in masks)


def test_benchmark_items_match_exact_containment(spark, docs):
    items = [(1, SHARED), (2, prose(40)), (3, None), (4, "one two"), (5, " ".join(SHARED.split()[:55]) + " " + prose(5)), (5, None), (None, SHARED)]
    found = {(r.doc_id, r.item_id) for r in benchmarks.contained_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {(r[0], item) for r in ROWS for item in (1, 5) if r[1] and SHARED in r[1]} | {(39, 4)}


def best_fit(sizes: list[int], capacity: int) -> int:
    rooms: list[int] = []
    for size in sorted(sizes, reverse=True):
        fitting = [room for room in rooms if room >= size]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - size)
    return len(rooms)


def test_packing_is_an_exact_round_trip(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(docs, packing.tokenizer_file()).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    total = 0
    for doc_id, text, *_ in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        own = sorted(by_doc[doc_id], key=lambda p: p.piece)
        assert np.frombuffer(b"".join(p.tokens for p in own), "<u4").tolist() == ids
        assert all(p.ids_crc32 == zlib.crc32(p.tokens) for p in own)
        total += len(ids)
    for sequence in by_sequence.values():
        end = 0
        for p in sorted(sequence, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= packing.CAPACITY
    assert -(-total // packing.CAPACITY) <= len(by_sequence) <= best_fit([p.length for p in pieces], packing.CAPACITY)


def test_very_long_white_space_is_tokenised(spark):
    texts = [" " * 1_000_000 + "word", "first" + "\n" * 1_000_000 + "last"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer, found = Tokenizer.from_str(packing.tokenizer_file()), defaultdict(bytes)
    for p in sorted(packing.pieces(docs, packing.tokenizer_file()).collect(), key=lambda p: p.piece):
        found[p.doc_id] += p.tokens
    for k, text in enumerate(texts):
        assert np.frombuffer(found[k], "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID]


@pytest.mark.parametrize("counts", [{6: 2, 5: 2, 4: 2, 3: 2, 2: 2}, {7: 3, 3: 3}, {10: 4}, {9: 1, 8: 2, 2: 2, 1: 1}, {}])
def test_bin_completion_is_optimal_on_small_cases(counts):
    patterns = packing.complete_bins(counts, 10)
    packed = Counter()
    for pattern, n in patterns:
        assert sum(pattern) <= 10
        for size in pattern:
            packed[size] += n
    assert packed == Counter(counts)
    assert sum(n for _, n in patterns) == -(-sum(s * n for s, n in counts.items()) // 10)


def test_context_trees_give_a_probability_distribution(spark):
    counts = Counter(random.choices([b"abcabcabd", b"abcxyz", b"zzzz"], k=200))
    texts = [t.decode() for t in counts.elements()]
    data, starts = context_trees.byte_stream(texts)
    keys, n = np.unique(context_trees.byte_sequences(data, starts)[0], return_counts=True)
    table = spark.createDataFrame(list(zip(keys.view(np.int64).tolist(), n.tolist(), strict=True)), "key long, n long")
    tree = context_trees.weighted_tree(table)
    context = int.from_bytes(b"cba\n\n", "big") << 8
    chances = np.exp(context_trees.log_probability(np.arange(256, dtype=np.uint64) | np.uint64(context), *tree))
    assert abs(chances.sum() - 1) < 1e-9 and chances.argmax() == ord("a")


def test_scores_and_word_counts(docs):
    training = docs.filter("doc_id % 2 = 0")
    known = Counter(w for r in ROWS if r[0] % 2 == 0 for w in [*(r[1] or "").encode().lower().split(), None])
    n, v = sum(known.values()), len(known)
    found = {r.doc_id: r for r in context_trees.score_texts(docs, training).collect()}
    for doc_id, text, *_ in ROWS:
        tokens = [*(text or "").encode().lower().split(), None]
        row = found[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(known[t] > 0 for t in tokens), n)
        assert row.base_score == pytest.approx(sum(np.log10((known[t] + 1) / (n + v + 1)) for t in tokens))
        assert row.score < 0
    assert found[27].score > found[24].score * 1.01


def plain_context_tree(counts: Counter, text: bytes, depth: int = 5) -> float:
    """The log10 probability of ``text`` under the weighted context trees of counted (context, byte) pairs."""
    bits = defaultdict(lambda: [0, 0])
    for (context, byte), n in counts.items():
        for k in range(8):
            for d in range(depth + 1):
                bits[context[depth - d:], (byte | 256) >> (8 - k)][byte >> (7 - k) & 1] += n
    own = {s: math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi) for s, (a, b) in bits.items()}
    weighted, longer = {}, defaultdict(float)
    for context, node in sorted(own, key=lambda s: -len(s[0])):
        s = context, node
        weighted[s] = own[s] if len(context) == depth else np.logaddexp(own[s], longer[s]) - math.log(2)
        longer[context[1:], node] += weighted[s] if context else 0
    total, padded = 0.0, b"\n" * depth + text + b"\n"
    for at in range(depth, len(padded)):
        for k in range(8):
            node, chance, gathered, left = (padded[at] | 256) >> (8 - k), 0.5, 0.0, 1.0
            for d in range(depth + 1):
                s = padded[at - d:at], node
                if s not in own:
                    break
                one = (bits[s][1] + .5) / (sum(bits[s]) + 1)
                chance = gathered + left * one
                stop = 1 if d == depth else math.exp(own[s] - math.log(2) - weighted[s])
                gathered, left = gathered + left * stop * one, left * (1 - stop)
            total += math.log10(chance if padded[at] >> (7 - k) & 1 else 1 - chance)
    return total


def test_rare_contexts_count_in_large_corpora(spark):
    """Contexts seen once among ten million bytes keep their own estimates."""
    line, rare = "the river ran past the old mill ", "quartz jukebox vexing"
    texts = spark.range(800).selectExpr("id as doc_id", f"repeat('{line}', 400) as text").union(
        spark.createDataFrame([(1000, rare)], "doc_id long, text string"))
    counts = Counter()
    for text, n in ((line * 400, 800), (rare, 1)):
        padded = b"\n" * 5 + text.strip().encode() + b"\n"
        for at in range(5, len(padded)):
            counts[padded[at - 5:at], padded[at]] += n
    asked = [rare, "vexing jukebox", "the old quartz", "Zürich", "the river ran"]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in context_trees.score_texts(docs, texts).collect()}
    for k, text in enumerate(asked):
        assert found[k] == pytest.approx(plain_context_tree(counts, re.sub("[A-Z]", lambda m: m[0].lower(), text).encode())), text


def test_language_of_held_out_texts(spark):
    words = {"en": "the of and that with from this have", "de": "der die und nicht mit auch eine werden", "es": "el los que para una como pero está"}
    rows = [(f"{' '.join(random.choices(w.split(), k=12))}", lang) for lang, w in words.items() for _ in range(40)]
    model = language.train(spark.createDataFrame([*rows[::2], ("x", None), (None, "en")], "text string, lang string"))
    tests = spark.createDataFrame([*rows[1::2], (None, None), ("12 !?", None), ("", None)], "text string, score string")
    found = language.predict(tests, model).collect()
    wanted = [*(lang for _, lang in rows[1::2]), "und", "und", "und"]
    assert [r.lang_pred for r in found] == wanted
    assert all(0 <= r.score <= 1 for r in found)


def test_licences_are_found_and_named(spark, docs):
    notices = ["Released under the MIT License.", "Licensed under CC BY-NC 4.0.", "This project is licensed under the BSD License."]
    text = "\n".join([prose(20), notices[0], prose(8), notices[1]])
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(100, text), (101, notices[2])], "doc_id long, text string"))
    found = licences.licence_notices(more, licences.train(more)).filter("family != 'unknown'").collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(100, 1, "MIT"), (100, 3, "CC BY-NC"), (101, 0, "BSD")}


def test_short_licence_lines_are_found(spark, docs):
    text = "\n".join(["MIT License", prose(9), "# SPDX-License-Identifier: MIT", "Apache License 2.0", "one two"])
    found = licences.licence_notices(spark.createDataFrame([(1, text)], "doc_id long, text string"), licences.train(docs)).collect()
    assert {(r.paragraph, r.family) for r in found} == {(0, "MIT"), (2, "MIT"), (3, "Apache")}


def test_licences_in_unseen_sentences(spark, docs):
    """Sentences, plain prose and left-out licences that the classifier has not learnt from."""
    forms = ["The source code is licensed under {}.", "Copyright 2019 Jane Roe. Licensed under {}.", "All files here are released under {}, see LICENSE."]
    named = [(family, form.format(name)) for family, (names, _, _) in licence_texts.FAMILIES.items() for name in names for form in forms]
    named += [(family, text) for family, (_, _, texts) in licence_texts.FAMILIES.items() for text in texts]
    others = ["Licensed under the Zope Public License 2.1.", "Released under the wxWindows Library Licence.", "This work is licensed under the Xnet License.",
              "This software is distributed under the terms of the Beerware License."]
    plain = ["He lost his license after the accident last winter.", "The public library opened its new branch under the bridge.", "See the file for details.",
             "The terms of the treaty were published by the foundation.", "Version 2.0 of the report was released in June.", "The software is free for students.", "mit " * 3000, "licence"]
    want = [*named, *[("unknown", x) for x in others], *[(None, x) for x in plain]]
    rows = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(want)], "doc_id long, text string")
    found = {r.doc_id: r.family for r in licences.licence_notices(rows, licences.train(docs)).collect()}
    right = sum(found.get(k) == family for k, (family, _) in enumerate(want) if family)
    wrong = sum(family != want[k][0] for k, family in found.items())
    assert len(licence_texts.FAMILIES) >= 30
    assert right >= 0.95 * (len(want) - len(plain)) and wrong <= 0.03 * len(found), (right, wrong, len(want))
    assert not any(k in found for k, (family, _) in enumerate(want) if family is None)


def test_columns_named_like_helpers_survive(spark, docs):
    more = docs.select("doc_id", "text", *[F.col("n_dropped").alias(c) for c in ("_row", "number", "own", "_key", "key", "_kept")])
    items = spark.createDataFrame([(1, SHARED)], "item_id long, text string")
    for kept in (simhash.one_of_each_group(spark, more), benchmarks.without_benchmark_items(spark, more, items), lines.without_repeated_lines(spark, more)):
        assert kept.columns == more.columns
        assert kept.filter("_key <=> key and _row * 3 <=> doc_id").count() == kept.count() > 0
    scored = context_trees.score_texts(more, more)
    assert scored.filter("_row * 3 = doc_id and own = number and bits_per_byte between 0 and 16").count() == len(ROWS)


def operators(docs, items):
    return {"lines": lines.drop_repeated_lines(docs), "repeats": repeats.drop_repeated_strings(docs), "simhash": simhash.near_duplicates(docs),
            "benchmarks": benchmarks.contained_items(docs, items), "packing": packing.pack(docs, packing.tokenizer_file()),
            "scores": context_trees.score_texts(docs, docs), "licences": licences.licence_notices(docs, licences.train(docs)),
            "language": language.predict(docs, language.train(docs.selectExpr("text", "'en' as lang")))}


def test_repeated_rows_and_missing_ids(spark, repeated):
    items = spark.createDataFrame([(1, SHARED), (1, SHARED)], "item_id long, text string")
    rows = {name: df.count() for name, df in operators(repeated, items).items()}
    for name in ("lines", "repeats", "simhash", "scores", "language"):
        assert rows[name] == 2 * len(ROWS) + 2, name
    kept = {(r.doc_id, bytes(r.text)) for r in repeats.drop_repeated_strings(repeated).filter("doc_id is not null").collect()}
    assert kept == {(k, t) for k, (t, _) in cut([(r[0], r[1]) for r in ROWS]).items()}


def test_repeated_rows_and_missing_ids_leave_one_clean_row(spark, docs, repeated):
    component = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    alone = prose(70)
    more = repeated.union(spark.createDataFrame([(None, alone, "a", "b", n) for n in range(3)], docs.schema))
    kept = simhash.one_of_each_group(spark, more)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        *sorted((False, k, dict((r[0], r[1]) for r in ROWS)[k] or "") for k in set(component.values())), (True, 0, alone)]
    items = spark.createDataFrame([(1, SHARED)], "item_id long, text string")
    clean = benchmarks.without_benchmark_items(spark, more, items).collect()
    assert len(clean) == more.filter(f"text is null or not contains(text, '{SHARED}')").count()
    assert not any(SHARED in (r.text or "") for r in clean)


def test_empty_tables(spark, docs):
    empty = spark.createDataFrame([], docs.schema)
    for name, df in operators(empty, spark.createDataFrame([], "item_id long, text string")).items():
        assert df.count() == 0, name
