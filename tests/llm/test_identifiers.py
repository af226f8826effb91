"""Identifiers against plain regular expressions.  All addresses, numbers and texts are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ridelake.llm import identifiers

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def expected(text: str) -> list[tuple[int, int, int]]:
    out = []
    for k, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text):
            n = len(re.sub("[^0-9]", "", m[0]))
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= n <= 19 and luhn(re.sub("[^0-9]", "", m[0])) or kind == "phone" and 9 <= n <= 15):
                out.append((m.start(), k, m.end()))
    return sorted(out)


def test_known_forms_match_plain_expressions():
    rng, hits = random.Random(5), set()
    parts = ["a@b.c", "@", ".", "..", "-", " ", "+", "1", "0", "255", "256", "00012", "1.2.3.4", "4111 1111 1111 1111", "é", "x", "(", ")",
             "+1 (555) 010-9999", "a%", "\n", "d.e@f", "4242-4242-4242-4242"]
    for _ in range(30000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        found = identifiers.known_identifiers(text)
        assert found == expected(text), text
        hits |= {k for _, k, _ in found}
    assert hits == {0, 1, 2, 3}


@pytest.mark.parametrize("text", ["a" * 300_000, "1" * 300_000, "@a.b" * 100_000, "a@" * 100_000, "1.2." * 100_000, "+1" + "(" * 300_000])
def test_long_runs_take_linear_time(text):
    spans = identifiers.known_identifiers(text)
    assert len(list(identifiers.other_candidates(text, spans))) <= len(text)


@pytest.fixture(scope="module")
def docs(spark):
    """Phones and addresses in telling surroundings, some in forms that no expression knows."""
    rng = random.Random(1)
    filler = ["plain", "words", "stand", "here", "and", "there"]

    def around(x: str) -> str:
        return " ".join(rng.choices(filler, k=6)) + " " + x + " " + " ".join(rng.choices(filler, k=6))

    rows = [(i, around(f"please call me: +1 555 010 {1000 + i} today")) for i in range(30)]
    rows += [(100 + i, around(f"write to Mail: someone{i}@mail.example today")) for i in range(30)]
    rows += [(200, around("please call me: (555) 010 7777 today")), (201, around("please call me: soon123 today")),
             (202, around("write to mail: someone(at)mail7.example today")), (203, around("the year 20190101 was good")),
             (204, None), (205, ""), (206, "+1 555 010 4444"), (206, "+1 555 010 4444"), (None, "x@y.z")]
    # One number that many copies repeat proves no pattern.
    rows += [(300 + i, "section nine holds +1 555 010 3333 again") for i in range(50)] + [(400, "section nine holds 777 888 999 again")]
    return spark.createDataFrame([(*r, 1, "r") for r in rows], "doc_id long, text string, row int, known string").repartition(4)


def test_patterns_find_identifiers_of_unknown_form(docs):
    rows = identifiers.find_identifiers(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(rows) == docs.count()
    for r in rows:
        base = [(s.start, identifiers.KINDS.index(s.kind), s.end) for s in r.spans if not s.learned]
        assert base == expected(texts[r.doc_id] or "") and all(s.text == texts[r.doc_id][s.start:s.end] for s in r.spans)
    learned = {(r.doc_id, s.kind, s.text) for r in rows for s in r.spans if s.learned}
    assert learned == {(200, "phone", "(555) 010 7777"), (202, "email", "someone(at)mail7.example")}


def test_digest_of_documents(spark, odd):
    rows = identifiers.document_identifiers(spark, odd).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        spans = expected(texts[r.doc_id] or "")
        listed = ",".join(f"{identifiers.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == i for _, k, _ in spans) for i in range(4)]
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_no_rows(spark):
    assert identifiers.find_identifiers(spark.createDataFrame([], "doc_id long, text string")).count() == 0
