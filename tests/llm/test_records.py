"""URL rules, near-duplicate vectors and the whole pipeline on rows made up for these tests."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest

import corpus_pipeline
from ridelake.llm import urls, vectors


@pytest.mark.parametrize("url,host,path,rule,verdict", [
    ("https://EXAMPLE.com/en/1?x=/de/", "example.com", "/en/1", "example.com/en/", "block"),
    ("http://a.www.example.com/en/2#t", "a.www.example.com", "/en/2", "www.example.com/en/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://shop.net/FR/", "shop.net", "/FR/", None, "allow"), ("http://shop.net/fr/?q", "shop.net", "/fr/", "net/fr/", "block"),
    ("http://a.com", "a.com", "", None, "allow"), ("http://a.org/login/x", "a.org", "/login/x", None, "block"),
    ("http://a.org/x/b.JPG", "a.org", "/x/b.JPG", None, "allow"), ("http://a.org/x/b.jpg?w=3", "a.org", "/x/b.jpg", None, "block"),
    ("http://a.org/b.jpg/x", "a.org", "/b.jpg/x", None, "allow"), ("http://jpg.org/jpg", "jpg.org", "/jpg", None, "allow"),
    ("mailto:x", "", "", None, "allow"), (None, "", "", None, "allow"), ("x://a.org/?u=http://b.com/", "a.org", "/", None, "allow")])
def test_url_verdicts(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "kept"), (1, url, "kept")], "page_id long, url string, token string")
    found = urls.judge_urls(pages, urls.RULES, urls.PATTERNS).select("host", "path", "rule", "verdict", "token").collect()
    assert [tuple(r) for r in found] == [(host, path, rule, verdict, "kept")] * 2


def brute_verdict(url: str) -> tuple[str | None, str]:
    """The verdict of trying every rule and pattern in turn."""
    address = re.match("[^?#]*", url.split("://", 1)[1]).group()
    host, _, path = address.partition("/")
    fitting = [(len(rule), rule, verdict) for verdict, rule in urls.RULES for own, _, folder in [rule.partition("/")]
               if f".{host.lower()}".endswith(f".{own}") and f"/{path}".startswith(f"/{folder}") and "/" in address]
    if fitting:
        return max(fitting)[1:]
    listed = any(f"/{name}/" in f"/{path}" for name in urls.FOLDERS) or any(address.endswith(f".{name}") for name in urls.FILES)
    return None, "block" if listed else "allow"


@pytest.mark.parametrize("shared", [urls.SHARED_RULES, 0])
def test_verdicts_match_trying_every_rule(spark, monkeypatch, shared):
    monkeypatch.setattr(urls, "SHARED_RULES", shared)
    random = np.random.default_rng(4)
    hosts = ["example.com", "www.example.com", "a.www.Example.com", "b.net", "c.d.net", "e.org", "notexample.com"]
    parts = ["en", "es", "fr", "cart", "wp-admin", "login", "loginx", "7", "b.png", "b.pngs", "feed"]
    made = [f"http://{random.choice(hosts)}/{'/'.join(random.choice(parts, random.integers(1, 4)))}{random.choice(['', '/', '?a=/cart/'])}" for _ in range(600)]
    found = urls.judge_urls(spark.createDataFrame([(u,) for u in made], "url string"), urls.RULES, urls.PATTERNS).collect()
    assert sorted((r.url, r.rule or "", r.verdict) for r in found) == sorted((u, rule or "", v) for u in made for rule, v in [brute_verdict(u)])


def test_no_pages_and_no_rules(spark):
    assert urls.judge_urls(spark.createDataFrame([], "url string"), urls.RULES).count() == 0
    assert urls.judge_urls(spark.createDataFrame([("http://a.b/",)], "url string"), []).first().verdict == "allow"


def test_vector_links_match_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(30, 24))
    rows = [(i, (centres[i % 30] + random.normal(size=24) * 0.06 * (i % 4)).tolist(), i % 3) for i in range(240)]
    rows += [(300 + i, rows[5][1], rows[5][2]) for i in range(20)] + [(330, [2 * x for x in rows[5][1]], rows[5][2]), (331, rows[5][1], None)]
    odd = [(340, None, 1), (341, [0.0] * 24, 1), (342, [float("nan")] * 24, 1), (343, [None] * 24, 1), (344, [], 1), (345, [1.0, 2.0], 1), (None, rows[5][1], 2)]
    found = vectors.near_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")).collect()
    table = np.array([r[1] for r in rows])
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    label = np.array([-1 - i if r[2] is None else r[2] for i, r in enumerate(rows)])
    linked = (table @ table.T >= vectors.LEAST_COSINE) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    ids = np.array([r[0] for r in rows])
    root = ids.copy()
    for _ in rows:
        root = np.minimum(root, np.where(linked, root, 1 << 40).min(axis=1))
    want = {int(i): (int(n), int(r)) for i, n, r in zip(ids, linked.sum(axis=1), root, strict=True)} | {r[0]: (0, r[0]) for r in odd}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want
    assert linked.sum() > 500


def test_split_cells_count_each_link_once():
    random = np.random.default_rng(5)
    table = np.ones((40, 16)) + random.normal(size=(40, 16)) * 0.02
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    keys, weight, side = vectors.bucket_keys(table), np.ones(40, np.int64), np.arange(40) % 2
    total = np.zeros(40, np.int64)
    for at in range(vectors.TABLES):
        for bucket in np.unique(keys[:, at]):
            held = np.flatnonzero((keys[:, at] == bucket).any(axis=1))
            for members, across in ((held[side[held] == 0], False), (held[side[held] == 1], False), (held, True)):
                if len(members):
                    total[members] += vectors._linked(members, weight[members], side[members], table[members], keys[members], at, bucket, across, 0.98)[0]
    assert total.tolist() == [39] * 40


def test_vectors_of_an_empty_table(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_pipeline_keeps_clean_documents(spark, tiny):
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny)
        assert docs.columns == columns
    assert 0.8 * before < docs.count() <= before
    packed = corpus_pipeline.run(spark, tiny)
    assert packed.select("doc_id").distinct().count() == docs.count()
