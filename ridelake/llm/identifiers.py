"""Personal identifiers in texts: known forms, and others that stand where known ones usually stand."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.components import stored
from ridelake.llm.texts import chunks, id_and_text
from ridelake.session import ship_package
from ridelake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

#: Digits that an identifier of unknown form needs to count as one of each kind.
LEAST_DIGITS = {"email": 0, "ip": 4, "card": 12, "phone": 7}

#: Characters on each side of an identifier that its patterns look at, and the longest
#: identifier of unknown form.
CONTEXT, LONGEST = 60, 64

DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL_PART = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile("[^0-9]+")

#: What an identifier of unknown form is made of: a run without blanks or quotes that has a
#: digit or @; blanks may part groups of digits.
MARK, BEFORE = re.compile("[0-9@]"), re.compile(r"""[^\s"'<>,;|=]*\Z""")
RUN = re.compile(r"""[^\s"'<>,;|=]++(?:(?<=[0-9)]) (?=[0-9(])[^\s"'<>,;|=]++)*+""")

SPAN = "start long, end long, text string"
ROWS = f"doc_id long, known array<struct<kind: int, {SPAN}, patterns: array<string>>>, others array<struct<{SPAN}, patterns: array<string>>>"


def passes_luhn(digits: str) -> bool:
    back = digits[::-1]
    return (sum(map(int, back[::2])) + sum(sum(divmod(2 * int(d), 10)) for d in back[1::2])) % 10 == 0


def known_identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all identifiers of known form; those of one kind do not overlap."""
    found, free = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        before = text[free:m.start()]
        start = free + len(before.rstrip(LOCAL_PART))
        free = m.start() + 1
        if start < m.start():
            found.append((start, 0, m.end()))
            free = m.end()
    if MARK.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(p) < 4 and int(p) < 256 for p in (x.lstrip("0") or "0" for x in m[0].split(".")))]
        found += [(m.start(), 2, m.end()) for m in CARD.finditer(text)
                  if 12 <= len(d := NOT_DIGITS.sub("", m[0])) <= 19 and passes_luhn(d)]
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def other_candidates(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """(start, end) of runs that may be identifiers of unknown form and touch no known one."""
    taken, at = iter([*known, (len(text), 0, len(text))]), 0
    begin, _, end = next(taken)
    while m := MARK.search(text, at):
        window = text[max(at, m.start() - LONGEST):m.start()]
        run = RUN.match(text, m.start() - len(BEFORE.search(window)[0]))
        at = run.end()
        body = run[0].rstrip(".:!?*#%$&)]}-")
        body = body.lstrip("[{:*#" if ")" in body else "([{:*#")
        start = run.start() + run[0].find(body)
        while end <= start and begin < len(text):
            begin, _, end = next(taken)
        if 6 <= len(body) <= LONGEST and start + len(body) <= begin:
            yield start, start + len(body)


def patterns(text: str, start: int, end: int) -> list[str]:
    """The lexical patterns around a span: the two words before it, and the words on both sides."""
    before = ["^", "^", *text[max(0, start - CONTEXT):start].lower().split()][-2:]
    after = [*text[end:end + CONTEXT].lower().split(None, 1), "$"][0]
    return [f"{before[0]} {before[1]} _", f"{before[1]} _ {after}"]


def occurrences(docs: DataFrame) -> DataFrame:
    """Each document's identifiers of known form and its other candidates, all with their patterns."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            known, others = [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                spans = known_identifiers(text)
                known.append([{"kind": k, "start": a, "end": b, "text": text[a:b], "patterns": patterns(text, a, b)} for a, k, b in spans])
                others.append([{"start": a, "end": b, "text": text[a:b], "patterns": patterns(text, a, b)}
                               for a, b in other_candidates(text, spans)])
            span = [("start", pa.int64()), ("end", pa.int64()), ("text", pa.string()), ("patterns", pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(known, pa.list_(pa.struct([("kind", pa.int32()), *span]))),
                 pa.array(others, pa.list_(pa.struct(span)))], ["doc_id", "known", "others"])

    return docs.mapInArrow(scan, ROWS)


def pattern_scores(found: DataFrame, support: int, rounds: int) -> DataFrame:
    """(pattern, kind, score): how surely what stands in a pattern is an identifier of the kind.

    Patterns and the texts found in them form a graph.  Known identifiers count as one.  In
    every round a pattern scores the mean of its distinct texts, and every other text the mean
    of its patterns.  Patterns of fewer than ``support`` known identifiers of a kind are left
    out.  Copies of a document add nothing, as only distinct texts count.
    """
    def texts(column: str, *more: Column) -> DataFrame:
        rows = found.select(F.explode(column).alias("x")).select(F.xxhash64(F.lower("x.text")).alias("text"), "x.patterns", *more)
        return rows.select("text", F.explode("patterns").alias("pattern"), *[c for c in rows.columns if c == "kind"])

    known = stored(texts("known", F.col("x.kind").alias("kind")).distinct(), "known")
    used = stored(known.groupBy("pattern", "kind").count().filter(F.col("count") >= support).select("pattern").distinct(), "patterns")
    links = stored(known.select("text", "pattern").union(texts("others")).join(used, "pattern", "left_semi").distinct(), "links")
    sizes = links.groupBy("pattern").agg(F.count("*").alias("n_texts"))
    degrees = links.groupBy("text").agg(F.count("*").alias("n_patterns"))
    sure = known.select("text", "kind", F.lit(1.0).alias("score")).distinct()
    scores = sure
    for _ in range(rounds):
        total = links.join(scores, "text").groupBy("pattern", "kind").agg(F.sum("score").alias("total"))
        ranked = stored(total.join(sizes, "pattern").select("pattern", "kind", (F.col("total") / (F.col("n_texts") + 1)).alias("score")), "scores")
        mean = links.join(ranked, "pattern").groupBy("text", "kind").agg(F.sum("score").alias("total")).join(degrees, "text")
        scores = sure.union(mean.select("text", "kind", F.col("total") / F.col("n_patterns")).join(sure, ["text", "kind"], "left_anti"))
    return ranked


def find_identifiers(docs: DataFrame, least: float = 0.8, support: int = 5, rounds: int = 3) -> DataFrame:
    """Personal identifiers of every row: (doc_id, spans), spans being (start, kind, end, text, learned) in order.

    E-mail addresses, IP addresses, card numbers and international phone numbers are known by
    their form.  They are the seeds from which patterns of neighbouring words are learned;
    whatever else stands in a pattern of at least the score ``least`` is reported as
    ``learned``.  Positions count code points, ends are exclusive.  Null and empty texts have
    no spans; every row is judged by itself, also repeated ones and those without a
    ``doc_id``.  Other columns do not matter.
    """
    ship_package(docs.sparkSession)
    found = stored(occurrences(id_and_text(docs)).withColumn("row", F.monotonically_increasing_id()), "identifiers")
    good = pattern_scores(found, support, rounds).filter(F.col("score") >= least)
    kind, digits = F.element_at(F.array(*map(F.lit, LEAST_DIGITS.values())), F.col("kind") + 1), F.length(F.regexp_replace("text", "[^0-9]", ""))
    other = found.select("row", F.explode("others").alias("x")).select("row", "x.start", "x.end", "x.text", F.explode("x.patterns").alias("pattern"))
    best = (other.join(good, "pattern").filter(digits >= kind).groupBy("row", "start", "end", "text")
            .agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind")))
    learned = best.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end", "text", F.lit(True).alias("learned"))).alias("learned"))
    base = F.transform("known", lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"),
                                                   x["text"].alias("text"), F.lit(False).alias("learned")))
    spans = F.array_sort(F.concat(base, F.coalesce("learned", F.array())))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(spans, lambda x: x.withField("kind", F.element_at(names, x["kind"] + 1)))
    return found.select("row", "doc_id", "known").join(learned, "row", "left").select("doc_id", named.alias("spans"))


def document_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's identifiers: counts and a digest of those of known form, and where all of them stand."""
    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    found = find_identifiers(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    base = F.filter("spans", lambda x: ~x["learned"])
    kinds = F.transform(base, lambda x: x["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in KINDS]
    counts = [(F.size(kinds) - n).cast("long").alias(f"n_{k}") for k, n in zip(KINDS, counts, strict=True)]
    return found.select("doc_id", *counts, F.sha2(places(base).cast("binary"), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
