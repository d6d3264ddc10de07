"""Toxicity scores from the worst passages of a text.

Labelled documents give every word and word stem a log-odds of standing in a toxic text
(informative Dirichlet prior, so that rare words stay near zero). A linear scan over a
document's words then finds every passage whose summed log-odds cannot be raised by making
it longer or shorter, and extreme-value statistics turn the passages into one score that
does not grow merely because a text is long.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on, at most (about; chosen by a hash of doc_id).
MAX_LABELLED = 20_000
#: A word or stem counts as evidence from this z-score of its log-odds.
LEAST_Z = 2.0
#: ... and from this log-odds, which words that are merely usual in long texts don't reach.
LEAST_LOG_ODDS = 2.5
#: Evidence of one word is held to this log-odds.
MOST_LOG_ODDS = 6.0
#: What a word without evidence takes from a passage.
DRIFT = 0.5
#: Lengths of the word beginnings that stand for all inflections of a word.
STEMS = (4, 5, 7)

WORD = re.compile(r"[^\W\d_]+")


def units(word: str) -> tuple[str, ...]:
    """The word itself and its stems, most specific first: ``("=talked", "talke", "talk")``."""
    return ("=" + word, *(word[:n] for n in sorted(STEMS, reverse=True) if len(word) >= n))


@dataclass(frozen=True)
class ToxicityModel:
    """Documents holding each unit by label, and the calibration of passage scores.

    ``counts``: unit -> (toxic documents, clean documents) with the unit.
    ``rate``: the decay of chance passages with their score; ``size``: how many there are per
    word; ``cut``: the surprise at which a document is as likely toxic as clean.
    """

    counts: dict[str, tuple[int, int]]
    toxic: int
    clean: int
    rate: float = 1.0
    size: float = 1.0
    cut: float = 5.0

    def log_odds(self, unit: str, own: int | None = None) -> float:
        """Log-odds of the unit in toxic against clean documents, less one standard error.

        It is 0 where it is not significant.

        ``own``: the label of a document that the counts hold and that is to be left out.
        """
        if unit not in self.counts:
            return 0.0
        a, b = self.counts[unit]
        n_a, n_b = self.toxic, self.clean
        if own is not None:
            a, b, n_a, n_b = a - own, b - 1 + own, n_a - own, n_b - 1 + own
        if a <= 0:
            return 0.0
        total = 10 + 0.01 * (n_a + n_b)
        prior = total * (a + b) / (n_a + n_b)
        odds = [math.log((k + prior) / max(n + total - k - prior, 1e-9)) for k, n in ((a, n_a), (b, n_b))]
        delta = odds[0] - odds[1]
        spread = math.sqrt(1 / (a + prior) + 1 / (b + prior))
        sure = delta - spread
        return min(sure, MOST_LOG_ODDS) if delta >= LEAST_Z * spread and sure >= LEAST_LOG_ODDS else 0.0

    def weigh(self, word: str, own: int | None = None) -> float:
        """Evidence of the word: its own where clean texts use it, else the best of it and its stems."""
        best = 0.0
        for unit in units(word):
            best = max(best, self.log_odds(unit, own))
            if self.counts.get(unit, (0, 0))[1] > (own == 0):
                break
        return best

    def surprise(self, n_words: int, scores: Iterable[float]) -> float:
        """How far the passages of those scores go beyond chance in ``n_words`` clean words.

        The best chance passage follows an extreme-value law around ``log(size * n_words)`` in
        units of ``rate * score``; each passage adds what it has above that.
        """
        usual = max(math.log(self.size * max(n_words, 1)), 0.0)
        return sum(max(self.rate * s - usual, 0.0) for s in scores)

    def score(self, n_words: int, scores: Iterable[float]) -> float:
        """0 to 1 from the scores of a document's passages; 0.5 at ``cut``."""
        above = self.surprise(n_words, scores) - self.cut
        return 1 / (1 + math.exp(-max(min(above, 30.0), -30.0)))


def best_passages(hits: Iterable[tuple[int, float]], drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal scoring passages as (first word, last word, score), in linear time.

    ``hits``: position and evidence of the words that have some, in order; every other word
    takes ``drift``. A passage is maximal if no passage within it or around it scores more.
    """
    found: list[list[float]] = []  # first, last, sum before it, sum with it
    total, last = 0.0, -1
    for at, weight in hits:
        total -= drift * (at - last - 1)
        last = at
        gain = weight - drift
        before, total = total, total + gain
        if gain <= 0:
            continue
        new = [at, at, before, total]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j -= 1
            if j < 0 or found[j][3] >= new[3]:
                found.append(new)
                break
            new = [found[j][0], at, found[j][2], new[3]]
            del found[j:]
    return [(int(a), int(b), top - low) for a, b, low, top in found]


class _Evidence(dict):
    """Word -> evidence, worked out once for each word that a task meets."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) > 300_000:
            self.clear()
        self[word] = value = self.model.weigh(word)
        return value


def read_passages(text: str | None, evidence: dict[str, float]) -> tuple[int, list[tuple[int, int, float]]]:
    """Number of words of the text, and its maximal passages."""
    words = WORD.findall((text or "").lower())
    weights = list(map(evidence.__getitem__, words))
    return len(words), best_passages((i, w) for i, w in enumerate(weights) if w) if any(weights) else []


def count_units(rows: Iterable[tuple[str | None, int]]) -> tuple[Counter, Counter]:
    """Documents that hold each unit: (clean, toxic)."""
    counts = Counter(), Counter()
    for text, toxic in rows:
        counts[toxic].update({u for w in set(WORD.findall((text or "").lower())) for u in units(w)})
    return counts


def chance_rate(weights: Counter, n_words: int) -> float:
    """The rate at which chance passages thin out: the root of sum(p * exp(rate * score)) = 1.

    ``weights``: how often each evidence occurred in ``n_words`` words of clean documents.
    """
    seen = Counter({MOST_LOG_ODDS: 1}) + weights
    total = n_words + sum(seen.values()) + 1
    rest = 1 - sum(seen.values()) / total

    def excess(rate: float) -> float:
        return rest * math.exp(-rate * DRIFT) + sum(n / total * math.exp(rate * (w - DRIFT)) for w, n in seen.items()) - 1

    low, high = 0.0, 20.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if excess(mid) < 0 else (low, mid)
    return max(low, 1e-3)


def calibrate(model: ToxicityModel, scored: list[tuple[int, int, list[float]]], weights: Counter) -> ToxicityModel:
    """Fit rate, size and cut to left-out documents: (label, words, passage scores) of each."""
    clean = [(n, scores) for toxic, n, scores in scored if not toxic]
    n_words = max(sum(n for n, _ in clean), 1)
    rate = chance_rate(weights, n_words)
    # So many chance passages a word that 99 of 100 clean documents hold none beyond them; the
    # last one may be a copy of a toxic text, which must not set the scale.
    needed = sorted(rate * max(scores) - math.log(n) if scores else -math.inf for n, scores in clean)
    size = max(math.exp(min(needed[int(0.99 * len(needed))], 50.0)), 1 / n_words) if needed else 1 / n_words
    fitted = replace(model, rate=rate, size=size)
    surprises = sorted(((fitted.surprise(n, scores), toxic) for toxic, n, scores in scored), reverse=True)
    # The cut with the fewest errors, halfway between the two documents that it parts.
    errors = best = sum(toxic for _, toxic in surprises)
    cut = surprises[0][0] + 1
    for i, (surprise, toxic) in enumerate(surprises):
        errors += 1 - 2 * toxic
        below = surprises[i + 1][0] if i + 1 < len(surprises) else 0.0
        if errors < best and below < surprise:
            best, cut = errors, (surprise + below) / 2
    return replace(fitted, cut=cut)


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn which words mark toxic texts from ``labels`` (doc_id, toxic) of ``documents``.

    About ``max_labelled`` labelled documents are used, chosen by a hash of their id, so what
    reaches the driver is bounded. Rows whose id or label is null are ignored; a document
    labelled both ways counts as toxic. Without labels of both kinds nothing is toxic.
    """
    known = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("labelled_id"))
        .agg(F.max(F.col("toxic").cast("int")).alias("is_toxic"))
    )
    share = max_labelled / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 62)) < int(share * (1 << 62)))
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    sample = texts.join(F.broadcast(known), F.col("doc_id") == F.col("labelled_id")).select("text", "is_toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = [0, 0], (Counter(), Counter())
        for batch in batches:
            toxic = batch.column(1).to_pylist()
            for kind, counts in enumerate(count_units(zip(batch.column(0).to_pylist(), toxic))):
                sums[kind].update(counts)
                n[kind] += toxic.count(kind)
        names = ["", *{**sums[0], **sums[1]}]
        for start in range(0, len(names), 50_000):
            part = names[start : start + 50_000]
            columns = [[n[kind] if u == "" else sums[kind][u] for u in part] for kind in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array(c, pa.int64()) for c in columns)], ["unit", "toxic", "clean"])

    # A unit needs a few toxic documents to become evidence; without clean ones it may be new.
    table = (
        sample.mapInArrow(count, "unit string, toxic long, clean long")
        .groupBy("unit")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("unit = '' or toxic >= 3 and toxic > 0.02 * clean or toxic + clean >= 50")
        .collect()
    )
    counts = {row["unit"]: (row["toxic"], row["clean"]) for row in table}
    toxic, clean = counts.pop("", (0, 0))
    if not toxic or not clean:
        return ToxicityModel({}, toxic, clean)
    model = ToxicityModel(counts, toxic, clean)

    numbers = pa.list_(pa.float64())
    left_out_schema = pa.schema([("toxic", pa.int32()), ("n_words", pa.int64()), ("scores", numbers), ("hits", numbers)])

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: tuple[dict, dict] = {}, {}
        for batch in batches:
            rows = []
            for text, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = WORD.findall((text or "").lower())
                known = cache[own]
                for w in {*words} - known.keys():
                    known[w] = model.weigh(w, own)
                hits = [(i, known[w]) for i, w in enumerate(words) if known[w]]
                scores = [s for _, _, s in best_passages(hits)]
                rows.append({"toxic": own, "n_words": len(words), "scores": scores, "hits": [] if own else [w for _, w in hits]})
            yield pa.RecordBatch.from_pylist(rows, left_out_schema)

    scored, weights = [], Counter()
    for row in sample.mapInArrow(left_out, "toxic int, n_words long, scores array<double>, hits array<double>").collect():
        scored.append((row["toxic"], row["n_words"], row["scores"]))
        weights.update(round(w, 1) for w in row["hits"])
    return calibrate(model, scored, weights)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``passages`` (first word, last word, score) per row.

    Whole texts are read. A null or empty text has no passage and the lowest score. Rows are
    kept as they are, repeated ids too; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        evidence = _Evidence(fitted)
        for batch in batches:
            found = [read_passages(text.as_py(), evidence) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([fitted.score(n, [s for _, _, s in passages]) for n, passages in found], pa.float64()),
                    pa.array([[dict(zip(("first_word", "last_word", "score"), p)) for p in passages] for _, passages in found], kind),
                ],
                ["doc_id", "score", "passages"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).mapInArrow(
        score, "doc_id long, score double, passages array<struct<first_word:int,last_word:int,score:double>>"
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` without those whose score is 0.5 or more; columns stay, and null and empty texts."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        evidence = _Evidence(shared.value)
        for texts in batches:
            found = (read_passages(text, evidence) for text in texts)
            yield pd.Series([shared.value.score(n, [s for _, _, s in passages]) < 0.5 for n, passages in found], dtype=bool)

    return documents.where(clean(F.col("text").cast("string")))


def _held_out(doc_id: str = "doc_id") -> F.Column:
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def fit_on_tables(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The model of the labelled documents of a folder, a fifth of them held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~_held_out())
    return fit_toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    Returns ``doc_id``, ``held_out`` (the id was kept out of training), ``score``,
    ``predicted`` (1 from a score of 0.5) and the ``passages`` that made the score.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_toxicity(documents, fit_on_tables(spark, data_dir))
    return scored.select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )
