"""Licence notices in documents: a trained paragraph classifier whose findings templates confirm."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.licence_texts import FORMS, NOTICES, OTHERS, SHORT_NOTICES
from ridelake.llm.texts import chunks, id_and_text, mix, shingle_hashes, utf8, word_hashes
from ridelake.session import ship_package
from ridelake.sources.tables import read_table

#: What the classifier says of a paragraph that is no licence notice, and of a notice of some other licence.
NONE, UNKNOWN = "none", "unknown"

#: Paragraphs sampled from the corpus as examples without a licence, and their greatest length.
SAMPLE_ROWS, SAMPLE_CHARS = 2000, 2000

#: Buckets of the hashed word n-grams, their lengths, and the words to a shingle when templates are compared.
BUCKETS, ORDERS, SHINGLE = 1 << 15, (1, 2), 5

#: Least probability of a notice that a template confirms and of one that none does, and least similarity to a template.
LEAST_PROBABILITY, LEAST_UNKNOWN, LEAST_SIMILARITY = 0.5, 0.85, 0.8


def paragraphs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each line of the texts begins (and the end of the last), and the text each lies in."""
    lines = np.unique(np.concatenate((offsets, np.flatnonzero(data == 10) + 1)))
    return lines, np.searchsorted(offsets, lines[:-1], "right") - 1


class Classifier:
    """Softmax regression over hashed word n-grams, with a temperature that calibrates its probabilities."""

    def __init__(self, names: list[str]):
        self.names, self.weights, self.temperature = names, np.zeros((BUCKETS, len(names)), np.float32), 1.0
        self.bias = np.zeros(len(names), np.float32)

    @staticmethod
    def features(data: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Buckets of the different n-grams of each line, where each line's begin, and the number of words in each line."""
        words, first, _ = word_hashes(data, lines)
        found = [shingle_hashes(words, first, n) for n in ORDERS]
        buckets, rows = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        found = np.unique(rows * BUCKETS + (buckets % np.uint64(BUCKETS)).astype(np.int64))
        return found % BUCKETS, np.searchsorted(found, np.arange(len(lines)) * BUCKETS), np.diff(first)

    def logits(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(first) - 1, len(self.names)), np.float32)
        some = np.flatnonzero(np.diff(first))
        # A bounded number of n-grams at once; a longer line is taken alone.
        start = 0
        while start < len(some):
            stop = max(start + 1, int(np.searchsorted(first[some + 1], first[some[start]] + (1 << 16), "right")))
            low, high = first[some[start]], first[some[stop - 1] + 1]
            sums[some[start:stop]] = np.add.reduceat(self.weights[buckets[low:high]], first[some[start:stop]] - low, axis=0)
            start = stop
        return sums / np.sqrt(np.maximum(np.diff(first), 1))[:, None] + self.bias

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        odds = np.exp((logits - logits.max(axis=1, keepdims=True)) / self.temperature)
        return odds / odds.sum(axis=1, keepdims=True)

    def fit(self, texts: list[str], labels: list[str], held: list[bool], steps: int = 160, rate: float = 4.0, decay: float = 1e-4) -> None:
        """Learn from the examples that are not held back, an eighth a step, and set the temperature by those that are."""
        parts, rows = 8, np.random.default_rng(0).permutation(np.flatnonzero(~np.array(held)))
        batches = [self._examples([texts[i] for i in rows[k::parts]], [labels[i] for i in rows[k::parts]]) for k in range(parts)]
        speed = np.zeros_like(self.weights)
        for step in range(steps):
            buckets, first, truth = batches[step % parts]
            share = (truth / np.maximum(truth.sum(axis=0), 1)).sum(axis=1) / len(self.names)
            error = (self.probabilities(self.logits(buckets, first)) - truth) * share[:, None]
            scaled = error / np.sqrt(np.maximum(np.diff(first), 1))[:, None]
            row = np.repeat(np.arange(len(truth)), np.diff(first))
            speed = 0.9 * speed + np.stack([np.bincount(buckets, scaled[row, k], BUCKETS) for k in range(len(self.names))], 1) + decay * self.weights
            self.weights -= (rate * speed).astype(np.float32)
            self.bias -= (rate * error.sum(axis=0)).astype(np.float32)
        buckets, first, truth = self._examples([t for t, h in zip(texts, held, strict=True) if h], [x for x, h in zip(labels, held, strict=True) if h])
        logits, losses = self.logits(buckets, first), {}
        for temperature in np.geomspace(0.25, 4, 17):
            self.temperature = temperature
            losses[temperature] = -np.log((self.probabilities(logits) * truth).sum(axis=1) + 1e-12).mean()
        self.temperature = min(losses, key=losses.get)

    def _examples(self, texts: list[str], labels: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        buckets, first, _ = self.features(*utf8(pa.array([t.replace("\n", " ") for t in texts], pa.string())))
        return buckets, first, np.eye(len(self.names))[[self.names.index(x) for x in labels]]


def examples(seed: int = 0, copies: int = 3) -> tuple[list[str], list[str], list[bool]]:
    """Texts, their families, and whether they are held back for calibration.

    Notices come with words left out or put around them, and once more as words in random
    order, which are no notice.  The licences that only calibrate are never learnt from.
    """
    random, texts, labels, held = np.random.default_rng(seed), [], [], []
    around = "copyright the authors all rights reserved see file for details code text data".split()
    others = [(UNKNOWN, form.format(name), k == 1) for k, names in enumerate(OTHERS) for name in names for form in FORMS]
    known = [(family, notice, False) for family, notices in NOTICES.items() for notice in notices]
    for copy in range(copies + 1):
        for family, notice, calibrates in [*known, *others]:
            words = notice.split()
            kept = [w for w in words if len(words) < 8 or random.random() > 0.08]
            lead = random.choice(around, random.integers(0, 3)).tolist()
            texts += [" ".join(lead + kept), " ".join(random.choice(words, max(2, len(words) // 2)))]
            labels += [family, NONE]
            held += [calibrates or copy == copies] * 2
    return texts, labels, held


def train(docs: DataFrame) -> Classifier:
    """A classifier that knows the notices, and the corpus's own prose from a sample of ``SAMPLE_ROWS`` lines.

    All lines are dealt into that many groups by hash, and the lowest hash of each is taken,
    so the sample is the same on every run and no more than that reaches the driver.
    """
    lines = id_and_text(docs).select("doc_id", F.posexplode(F.split("text", "\n")).alias("n", "line"))
    hashed = lines.filter(f"length(line) between 1 and {SAMPLE_CHARS}").select("line", F.xxhash64("doc_id", "n", "line").alias("hash"))
    lowest = hashed.groupBy(F.pmod("hash", F.lit(SAMPLE_ROWS))).agg(F.min("hash").alias("hash")).collect()
    prose = hashed.filter(F.col("hash").isin([r.hash for r in lowest])).dropDuplicates(["hash"]).orderBy("hash").collect()
    templates = Templates()
    prose = [r.line for r in prose if max(templates.similarities(r.line).values(), default=0) < LEAST_SIMILARITY]
    texts, labels, held = examples()
    model = Classifier([NONE, *NOTICES, UNKNOWN])
    model.fit(texts + prose, labels + [NONE] * len(prose), held + [i % 4 == 3 for i in range(len(prose))])
    return model


class Templates:
    """The shingles of every notice; one of fewer words is a single shingle."""

    def __init__(self):
        self.sizes, self.holders, self.lengths = [], {}, {SHINGLE}
        for family, notices in NOTICES.items():
            for notice in notices:
                words = len(word_hashes(*utf8(pa.array([notice])))[0])
                own = self._shingles(notice, min(words, SHINGLE))
                self.lengths.add(min(words, SHINGLE))
                for shingle in own:
                    self.holders.setdefault(shingle, []).append(len(self.sizes))
                self.sizes.append((family, len(own)))

    @staticmethod
    def _shingles(text: str, size: int) -> set[int]:
        words, first, _ = word_hashes(*utf8(pa.array([text.replace("\n", " ")], pa.string())))
        return set(shingle_hashes(words, first, size)[0].tolist())

    def similarities(self, text: str) -> dict[str, float]:
        """For each family, the greatest share of a notice's shingles that the text has, or of the text's that a notice has."""
        own, best = {size: self._shingles(text, size) for size in self.lengths}, {}
        for notice, n in Counter(k for found in own.values() for shingle in found for k in self.holders.get(shingle, ())).items():
            family, size = self.sizes[notice]
            best[family] = max(best.get(family, 0.0), n / min(len(own[SHINGLE]) or 1, size))
        return best


def line_hashes(data: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """A hash of each line's whole word sequence; 0 for lines longer than any short notice."""
    words, first, _ = word_hashes(data, lines)
    n, out = np.diff(first), np.zeros(len(lines) - 1, np.uint64)
    for size in range(1, 10):
        at = np.flatnonzero(n == size)
        for k in range(size):
            out[at] = mix(out[at] + words[first[at] + k])
    return out


def short_notices() -> dict[int, str]:
    """The family of every short notice by the hash of its words."""
    named = [(notice, family) for family, notices in SHORT_NOTICES.items() for notice in notices]
    hashes = line_hashes(*utf8(pa.array([n for n, _ in named]))).tolist()
    return {h: family for h, (_, family) in zip(hashes, named, strict=True) if h}


def licence_notices(docs: DataFrame, model: Classifier, least: float = LEAST_PROBABILITY) -> DataFrame:
    """(doc_id, paragraph, family, probability, similarity) for every paragraph that is a licence notice.

    Paragraphs are lines, counted from 0.  ``probability`` is the classifier's that the line is
    a licence notice, of whatever family.  From ``least`` on, its likeliest family is named if
    one of that family's notices shares ``LEAST_SIMILARITY`` of five-word shingles with the
    line.  Other lines are ``unknown`` from ``LEAST_UNKNOWN`` on, if they have five different words.  A line that is a short
    notice word for word has that notice's family and similarity 1.  Null and empty texts have
    no notices; rows that share a ``doc_id`` are looked at one by one.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, templates, short = shared.value, Templates(), short_notices()
        known = np.array(list(short), np.uint64)
        for batch in chunks(batches, 1 << 20):
            data, offsets = utf8(batch.column("text"))
            if not len(data):
                continue
            lines, text = paragraphs(data, offsets)
            buckets, first, words = model.features(data, lines)
            chances = model.probabilities(model.logits(buckets, first))
            notice, best = 1 - chances[:, 0], 1 + chances[:, 1:].argmax(axis=1)
            whole = line_hashes(data, lines)
            hits = np.flatnonzero((notice >= least) & (words > 0) | np.isin(whole, known))
            rows = []
            for k in hits.tolist():
                place = k - int(np.searchsorted(text, text[k]))
                family, similarity = short.get(int(whole[k])), 1.0
                named = True
                if not family:
                    line, family = data[lines[k]:lines[k + 1]].tobytes().decode(), model.names[best[k]]
                    similarity = templates.similarities(line).get(family, 0.0)
                    if similarity < LEAST_SIMILARITY:
                        family = UNKNOWN
                        named = notice[k] >= LEAST_UNKNOWN and len(set(line.lower().split())) >= SHINGLE
                if named:
                    rows.append((int(text[k]), place, family, float(notice[k]), similarity))
            if rows:
                row, *columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(columns[0], pa.int32()),
                                                  pa.array(columns[1]), pa.array(columns[2]), pa.array(columns[3])],
                                                 ["doc_id", "paragraph", "family", "probability", "similarity"])

    return id_and_text(docs).mapInArrow(find, "doc_id long, paragraph int, family string, probability double, similarity double")


def documents_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return licence_notices(docs, train(docs))
