"""Secrets in texts: candidates by shape, false alarms removed by a random forest.

Any long run of key characters with a digit in it is a candidate: keys and passwords, but also
card numbers, ids and file names. So is whatever is assigned to a secret's name, of any length
and characters: passwords, but also prose and code. The forest learns from labelled findings
what tells them apart: length, mix of characters, how unlike prose the letters follow each
other, how much of it is dictionary words, whether it is part of a path or an expression, and
the words beside it. Known key formats are secrets whatever the forest says. The trees are
trained by Spark's own library and applied in the pass that reads the texts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import settled

#: Findings of each label that a forest is trained on, at most (about; by a hash of their place) ...
MAX_FINDINGS = 20_000
#: ... the words that its dictionary keeps, and those that a task counts before it hands them on.
MAX_WORDS = 20_000
WORDS_AT_ONCE = 500_000
TREES, DEPTH = 20, 6

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}={0,2}")
#: Keys that need no second look, wherever they stand.
KNOWN_KEYS = re.compile(
    r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|sk-(?=[A-Za-z_-]*[0-9])[0-9A-Za-z_-]{20,}"
    r"|xox[abprs]-[0-9A-Za-z-]{10,}|AIza[0-9A-Za-z_-]{35})(?![A-Za-z0-9])"
)
#: A secret's name and the value that it is given: in quotes, or up to the next blank.
ASSIGNED = re.compile(
    r"(?:passw(?:or)?d|pwd|secret|token|api_?key|access_?key)[\"']?\s*[:=]{1,2}>?\s*"
    r"(?:\"(?P<double>(?:[^\"\\\n]|\\.)+)\"|'(?P<single>(?:[^'\\\n]|\\.)+)'|[\"']?(?P<bare>[^\s\"']\S*(?<![\"',;)\]}>])))",
    re.I,
)
#: Each of ASSIGNED's names and KNOWN_KEYS' formats holds one of these, in small letters.
NAMES, FORMATS = ("passw", "pwd", "secret", "token", "key"), ("AKIA", "ASIA", "gh", "sk-", "xox", "AIza")
#: Values without quotes that are code or a placeholder: calls, variables, names of settings.
EXPRESSION = re.compile(r"[A-Za-z_][\w.]*[(\[].*|\$[({].*|\$[A-Z_]+|<[^>]*|\{.*", re.S)
HINTS = frozenset("password passwd pwd secret token key apikey api_key access_key auth bearer credential credentials private".split())

WORD = re.compile(r"[^\W\d_]+")
LETTERS = re.compile(r"[A-Za-z]{3,}")
#: What stood around a candidate: characters before and after it.
AROUND = 40
FEATURES = (
    "length", "digits", "capitals", "small", "other", "switches", "entropy", "unlike_prose", "dictionary", "path", "hint", "assigned",
    "plain",
)


@dataclass(frozen=True)
class Prose:
    """What ordinary text looks like: log-probabilities of letter pairs, and common words."""

    pairs: np.ndarray
    words: frozenset[str]


@dataclass(frozen=True)
class Forest:
    """Trees as arrays: feature (-1 at a leaf), threshold, children and share of secrets."""

    trees: tuple[tuple[np.ndarray, ...], ...]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Mean share of secrets at the leaves that the rows of ``x`` reach."""
        total = np.zeros(len(x))
        for feature, threshold, left, right, share in self.trees:
            at = np.zeros(len(x), int)
            while (inner := feature[at] >= 0).any():
                goes_left = x[np.arange(len(x)), np.maximum(feature[at], 0)] <= threshold[at]
                at = np.where(inner, np.where(goes_left, left[at], right[at]), at)
            total += share[at]
        return total / max(len(self.trees), 1)


def letter_codes(text: str) -> np.ndarray:
    """0 for anything but a letter, else 1 to 26."""
    codes = np.frombuffer(text.encode("ascii", "replace"), np.uint8) | 32
    return np.where((codes >= 97) & (codes <= 122), codes - 96, 0).astype(np.int64)


def describe(text: str, first: int, end: int, prose: Prose) -> list[float]:
    """FEATURES of the candidate ``text[first:end]``."""
    value, before = text[first:end], text[max(first - AROUND, 0) : first]
    n = len(value)
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in value]
    count = Counter(kinds)
    codes = letter_codes(value)
    pairs = (codes[:-1] > 0) & (codes[1:] > 0)
    unlike = -prose.pairs[codes[:-1], codes[1:]][pairs].mean() if pairs.any() else math.log(27 * 27)
    covered = sum(len(run) for run in LETTERS.findall(value) if run.lower() in prose.words)
    near = [w.lower() for w in re.findall(r"[\w]+", before)[-3:]]
    return [
        float(n), count["d"] / n, count["u"] / n, count["l"] / n, count["o"] / n,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        -sum(k / n * math.log2(k / n) for k in Counter(value).values()),
        float(unlike), covered / n,
        float(value.count("/") > 1 or before[-1:] in ("/", ".", "@", "\\") and before != "" or text[end : end + 1] in ("/", "@")),
        float(any(w in HINTS for w in near)), float(before.rstrip("\"' ").endswith(("=", ":"))),
        float(is_plain(text, first, end, prose.words)),
    ]


def candidates(text: str) -> list[tuple[int, int, bool, bool]]:
    """(first character, end, holds a known key, is assigned to a secret's name), apart from each other.

    Where candidates overlap, one takes in all of them.
    """
    spans = [(*m.span(), False, False) for m in CANDIDATE.finditer(text)]
    if any(f in text for f in FORMATS):
        spans += [(*m.span(), True, False) for m in KNOWN_KEYS.finditer(text)]
    small = text.lower()
    if any(name in small for name in NAMES):
        spans += [(*m.span(m.lastgroup), False, True) for m in ASSIGNED.finditer(text)]
    apart: list[tuple[int, int, bool, bool]] = []
    for first, end, known, assigned in sorted(spans):
        if apart and first < apart[-1][1]:
            start, reach, *told = apart.pop()
            first, end, known, assigned = start, max(end, reach), known or told[0], assigned or told[1]
        apart.append((first, end, known, assigned))
    return apart


def is_plain(text: str, first: int, end: int, words: frozenset[str]) -> bool:
    """Whether a value is code or a word of a sentence, so that being assigned to a secret's name makes it none."""
    value, before = text[first:end], text[max(first - 1, 0) : first]
    if before in ("\"", "'"):
        return False
    names = re.split(r"[._]", value.lower())
    if len(names) > 1 and all(map(str.isalpha, names)) and not HINTS.isdisjoint(names):
        return True
    word = value.rstrip(".!?").lower()
    common = word.isalpha() and (word in words or len(word) < 3)
    return bool(EXPRESSION.fullmatch(value)) or common and (before.isspace() or word in HINTS)


def learn_prose(texts: DataFrame) -> Prose:
    """Letter pairs and the (about) MAX_WORDS commonest words of all ``texts`` (one column)."""

    def counted(keys, numbers) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(numbers, pa.int64())], ["key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        pairs = np.zeros(27 * 27, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words.update(WORD.findall(text.lower()))
                codes = letter_codes(text)
                pairs += np.bincount(codes[:-1] * 27 + codes[1:], minlength=27 * 27)
                if len(words) > WORDS_AT_ONCE:
                    yield counted([*words], [*words.values()])
                    words.clear()
        yield counted([*words, *(f"#{i}" for i in range(27 * 27))], [*words.values(), *pairs.tolist()])

    counts = settled(texts.mapInArrow(count, "key string, n long").groupBy("key").agg(F.sum("n").alias("n")))
    pairs = np.ones(27 * 27)
    for key, n in counts.where("key like '#%'").collect():
        pairs[int(key[1:])] += n
    words = counts.where("key not like '#%' and length(key) > 2 and n > 2")
    # Words at the edge are equally common; as many of them as there is room for are taken by their hash.
    edge, room, share = 0, MAX_WORDS, 1.0
    for n, ties in sorted(words.groupBy("n").count().collect(), reverse=True):
        if ties > room:
            edge, share = n, room / ties
            break
        room -= ties
    taken = F.pmod(F.xxhash64("key"), F.lit(2**31)) < int(share * 2**31)
    common = words.where((F.col("n") > edge) | (F.col("n") == edge) & taken).select("key").collect()
    pairs = pairs.reshape(27, 27)
    return Prose(np.log(pairs / pairs.sum(1, keepdims=True)), frozenset(row["key"] for row in common))


def label_findings(documents: DataFrame, prose: Prose) -> DataFrame:
    """``features`` and ``secret`` (0 or 1) of candidates in all ``documents``, for want of reviewed ones.

    Known keys and what is assigned to a secret's name are secrets, but for code and plain words.
    Of a label with more than MAX_FINDINGS candidates, about as many are taken at random.
    """
    shared = documents.sparkSession.sparkContext.broadcast(prose)

    def labelled(text: str) -> Iterator[tuple[int, int, int]]:
        for first, end, known, assigned in candidates(text):
            yield first, end, int(known or assigned and not is_plain(text, first, end, shared.value.words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = Counter(secret for batch in batches for text in batch.column(1).to_pylist() for *_, secret in labelled(text))
        yield pa.RecordBatch.from_pydict({"secret": pa.array([*n], pa.int32()), "n": pa.array([*n.values()], pa.int64())})

    texts = documents.select(F.xxhash64("doc_id").alias("place"), F.col("text").cast("string").alias("text")).where("text is not null")
    counts = texts.mapInArrow(count, "secret int, n long").groupBy("secret").agg(F.sum("n")).collect()
    below = {secret: 2**32 * MAX_FINDINGS / n for secret, n in counts}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"features": describe(text, first, end, shared.value), "secret": secret}
                for place, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for first, end, secret in labelled(text)
                if zlib.crc32(b"%d %d" % (place, first)) < below[secret]
            ]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("features", pa.list_(pa.float64())), ("secret", pa.int32())]))

    return texts.mapInArrow(run, "features array<double>, secret int")


def fit_forest(findings: DataFrame) -> Forest:
    """Train on labelled findings (``features``, ``secret``); with one label only, that is the answer."""
    findings = settled(findings)
    labels = {row[0]: row[1] for row in findings.groupBy("secret").count().collect()}
    if len(labels) < 2:
        leaf = np.array([-1]), np.zeros(1), np.zeros(1, int), np.zeros(1, int), np.array([float(max(labels, default=1))])
        return Forest((leaf,))
    rows = findings.select(array_to_vector("features").alias("features"), F.col("secret").cast("double").alias("label"))
    model = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7).fit(rows)
    return Forest(tuple(_arrays(tree._call_java("rootNode")) for tree in model.trees))


def _arrays(root) -> tuple[np.ndarray, ...]:
    rows, todo = [], [(root, None, 0)]
    while todo:
        node, parent, side = todo.pop()
        if parent is not None:
            rows[parent][side] = len(rows)
        if node.getClass().getSimpleName() == "LeafNode":
            stats = list(node.impurityStats().stats())
            rows.append([-1, 0.0, 0, 0, stats[1] / max(sum(stats), 1e-9)])
        else:
            rows.append([node.split().featureIndex(), node.split().threshold(), 0, 0, 0.0])
            todo += [(node.leftChild(), len(rows) - 1, 2), (node.rightChild(), len(rows) - 1, 3)]
    feature, threshold, left, right, share = zip(*rows)
    return np.array(feature), np.array(threshold), np.array(left), np.array(right), np.array(share)


@dataclass(frozen=True)
class SecretModel:
    prose: Prose
    forest: Forest

    def find(self, text: str | None) -> list[tuple[int, int, float]]:
        """(first character, end, probability of a secret) of every candidate of a whole text; 1 for known keys."""
        spans = candidates(text or "")
        if not spans:
            return []
        scores = self.forest.score(np.array([describe(text, a, b, self.prose) for a, b, *_ in spans]))
        return [(a, b, 1.0 if known else float(s)) for (a, b, known, _), s in zip(spans, scores)]


def fit_secrets(documents: DataFrame, findings: DataFrame | None = None) -> SecretModel:
    """A model for ``documents``; ``findings`` (features, secret) are reviewed ones, if there are any."""
    prose = learn_prose(documents.select(F.col("text").cast("string").alias("text")).where("text is not null"))
    return SecretModel(prose, fit_forest(label_findings(documents, prose) if findings is None else findings))


def find_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """One row per candidate: ``doc_id``, ``first``, ``end``, ``score`` and ``secret`` (from a score of 0.5).

    The value itself is not returned. Null and empty texts have none; repeated rows repeat theirs.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kinds = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"doc_id": doc_id, "first": a, "end": b, "score": score}
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for a, b, score in shared.value.find(text)
            ]
            yield pa.RecordBatch.from_pylist(rows, kinds)

    known = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return known.mapInArrow(run, "doc_id long, first long, end long, score double").withColumn("secret", F.col("score") >= 0.5)


def mask_secrets(documents: DataFrame, model: SecretModel, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask``; all rows and columns stay."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def masked(texts):
        def clean(text):
            kept, at = [], 0
            for a, b, score in shared.value.find(text):
                if score >= 0.5 and b > at:
                    kept += [text[at:a], mask] if a >= at else []
                    at = b
            return "".join([*kept, text[at:]])

        return texts.map(clean, na_action="ignore")

    return documents.withColumn("text", masked(F.col("text").cast("string")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate of all documents with the forest's verdict; see ``find_secrets``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_secrets(documents, fit_secrets(documents))
