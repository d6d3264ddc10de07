"""Languages of texts by the cross-entropy of character models.

Every language has an interpolated Kneser-Ney model of three characters, counted over all of its
texts. The models lie side by side in sorted arrays: one search for a run of characters finds its
log-probability in every language. A text takes the language that needs the fewest nats per
character. Texts kept out of the counts calibrate how sure that choice is, and from which
cross-entropy on a text is in none of the learned languages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import settled

UNKNOWN = "und"
#: Characters worked on at once.
CHUNK = 1 << 21
#: A language's texts above this share of cross-entropies are taken for another language's.
ACCEPTED = 0.999
#: Factors that turn nats per character into log-odds; the one that fits best is taken.
SHARPNESS = tuple(2.0**i for i in range(-2, 11))
BEYOND = re.compile("[\U00010000-\U0010ffff]")


def _classes() -> np.ndarray:
    """A class from 1 to 255 for each letter below U+10000, and 0 for everything else.

    Latin letters with and without accents keep a class of their own; others share theirs with
    letters of other scripts. So there are at most 2**24 runs of three.
    """
    code = np.arange(1 << 16)
    letter = np.array([chr(c).isalpha() for c in code])
    return np.where(letter, (code ^ (code >> 8)) % 255 + 1, 0).astype(np.uint8)


CLASSES = _classes()


def read_letters(text: str | None) -> np.ndarray:
    """The classes of a text's lower-cased letters, each run of other characters as one 0, a 0 at either end.

    Empty if the text has no letter.
    """
    text = (text or "").lower()
    units = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), np.uint16)
    if len(units) != len(text):  # letters beyond the first 65,536 characters share one class
        text = BEYOND.sub(lambda c: "ª" if c[0].isalpha() else " ", text)
        units = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), np.uint16)
    found = np.concatenate([[0], CLASSES[units], [0]]).astype(np.uint8)
    found = found[np.concatenate([[True], (found[1:] > 0) | (found[:-1] > 0)])]
    return found if len(found) > 1 else found[:0]


def runs_of_three(letters: np.ndarray) -> np.ndarray:
    wide = letters.astype(np.int32)
    return (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]


def count_runs(texts: DataFrame) -> DataFrame:
    """``lang``, ``run`` and ``n``: how often each run of three occurs in the texts of a language.

    ``texts`` has ``text`` and ``lang``. A task adds up its texts before the shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        length: dict[str, int] = {}

        def flush(lang: str) -> pa.RecordBatch:
            n = np.bincount(np.concatenate(waiting.pop(lang)))
            run = np.flatnonzero(n)
            length[lang] = 0
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(run), pa.string()), pa.array(run, pa.int64()), pa.array(n[run], pa.int64())], ["lang", "run", "n"])

        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                letters = read_letters(text.as_py())
                for start in range(0, max(len(letters) - 2, 0), CHUNK):
                    waiting.setdefault(lang, []).append(runs_of_three(letters[start : start + CHUNK + 2]))
                    length[lang] = length.get(lang, 0) + len(waiting[lang][-1])
                    if length[lang] >= CHUNK:
                        yield flush(lang)
        for lang in [*waiting]:
            yield flush(lang)

    counted = texts.select(F.col("text").cast("string"), F.col("lang").cast("string")).mapInArrow(count, "lang string, run long, n long")
    return counted.groupBy("lang", "run").agg(F.sum("n").alias("n"))


def _discounted(counts: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each entry's share of its context after the discount; the contexts, and what each has left for shorter runs."""
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    discount = once / (once + 2 * twice) if once else 0.5
    contexts, own = np.unique(context, return_inverse=True)
    total = np.bincount(own, counts)
    left = discount * np.bincount(own) / total
    return (counts - discount) / total[own], contexts, left


@dataclass(frozen=True)
class LanguageModels:
    """``langs``; for runs of one, two and three the sorted runs with a row of log-probabilities, and what contexts leave."""

    langs: list[str]
    runs: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    left: list[np.ndarray]

    def log_probability(self, runs: np.ndarray, order: int = 2) -> np.ndarray:
        """A row per run with its last character's log-probability after the others in every language."""
        known = self.runs[order]
        at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
        found = self.logs[order][at]
        new = np.flatnonzero(known[at] != runs)
        if len(new):
            context = runs[new] >> 8
            at = np.minimum(np.searchsorted(self.contexts[order], context), len(self.contexts[order]) - 1)
            left = np.where((self.contexts[order][at] == context)[:, None], self.left[order][at], 0.0)
            found[new] = left + (self.log_probability(runs[new] & ((1 << 8 * order) - 1), order - 1) if order else np.log(1 / 256))
        return found

    def cross_entropy(self, text: str | None) -> list[float] | None:
        """Nats per character of the whole text in every language; None for a text without letters."""
        letters = read_letters(text)
        if not len(letters):
            return None
        total = np.zeros(len(self.langs))
        for start in range(0, len(letters) - 2, CHUNK):
            total -= self.log_probability(runs_of_three(letters[start : start + CHUNK + 2])).sum(0, dtype=float)
        return (total / (len(letters) - 2)).tolist()


def fit_models(counts: DataFrame) -> LanguageModels:
    """Kneser-Ney models from ``lang``, ``run`` and ``n``; the table has at most 2**24 runs per language.

    A run of one or two characters counts once for each character seen before it, not for each
    time it occurs. What a discount takes from the runs seen goes to those not seen, in
    proportion to the shorter runs; the shortest ones share theirs evenly.
    """
    table = counts.toPandas().sort_values(["lang", "run"])
    langs = sorted(table["lang"].unique())
    own = {lang: [] for lang in langs}
    for lang, rows in table.groupby("lang"):
        run, n = rows["run"].to_numpy(np.int32), rows["n"].to_numpy(float)
        levels = [(run, n)]
        for order in (1, 0):
            levels.append(np.unique(levels[-1][0] & ((1 << 8 * (order + 1)) - 1), return_counts=True))
        for run, n in reversed(levels):
            own[lang].append((run, *_discounted(n.astype(float), run >> 8)))
    models = LanguageModels(langs, [], [], [], [])
    for order in range(3):
        runs = np.unique(np.concatenate([own[lang][order][0] for lang in langs]))
        contexts = np.unique(np.concatenate([own[lang][order][2] for lang in langs]))
        left = np.zeros((len(contexts), len(langs)), np.float32)
        share = np.zeros((len(runs), len(langs)))
        for i, lang in enumerate(langs):
            run, shares, context, rest = own[lang][order]
            share[np.searchsorted(runs, run), i] = shares
            left[np.searchsorted(contexts, context), i] = np.log(rest)  # a context not seen leaves everything
        if order:
            shorter = np.exp(models.log_probability(runs & ((1 << 8 * order) - 1), order - 1))
        else:
            shorter = np.full((len(runs), len(langs)), 1 / 256)
        after = np.exp(left[np.searchsorted(contexts, runs >> 8)])
        models.runs.append(runs)
        models.contexts.append(contexts)
        models.left.append(left)
        models.logs.append(np.log(share + after * shorter).astype(np.float32))
    return models


def text_entropies(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """``documents`` without ``text``, with ``entropies``: a number per learned language, null without letters."""
    shared = documents.sparkSession.sparkContext.broadcast(models)
    others = [c for c in documents.columns if c != "text"]
    kinds = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in others)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.cross_entropy(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.list_(pa.float64()))], [*others, "entropies"])

    return documents.select(F.col("text").cast("string"), *others).mapInArrow(score, f"{kinds}, entropies array<double>")


def detect_languages(documents: DataFrame, counted: Column, calibrating: Column) -> DataFrame:
    """The language of each row of ``documents`` (``doc_id``, ``text``, ``lang``), learned from the rows themselves.

    ``counted`` rows with a ``lang`` give the models, ``calibrating`` ones the sharpness of the
    scores and the limits; the two should not overlap. Returns ``doc_id``, ``lang_pred``,
    ``score`` (0 to 1, the calibrated chance of ``lang_pred`` among the learned languages) and
    ``accepted``: whether the cross-entropy is one that texts of ``lang_pred`` have. A text
    without letters, and every text if no language could be learned, gives ``und``, 0 and false.
    Rows with null or repeated ids are kept; columns besides the three are not read.
    """
    known = documents.select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    nothing = F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted")
    counts = settled(count_runs(known.where(counted & F.col("lang").isNotNull())))
    if counts.isEmpty():
        return known.select("doc_id", *nothing)
    models = fit_models(counts)
    marked = known.select("doc_id", "text", F.when(calibrating, F.col("lang")).alias("own"))
    scored = settled(text_entropies(marked, models))

    langs = F.array(*map(F.lit, models.langs))
    best = F.array_min("entropies")
    pred = F.element_at(langs, F.array_position("entropies", best).cast("int"))
    # The chance of the best language, and of a text's own, at some sharpness.
    total = lambda k: F.aggregate("entropies", F.lit(0.0), lambda sum, e: sum + F.exp(k * (best - e)))
    own = F.try_element_at("entropies", F.array_position(langs, F.col("own")).cast("int"))
    trial = scored.where("own is not null and entropies is not null").withColumn("own_entropy", own).where("own_entropy is not null")
    fits = [F.sum(F.lit(k) * (best - F.col("own_entropy")) - F.log(total(F.lit(k)))) for k in SHARPNESS]
    fit = trial.agg(*fits).first()
    sharpness = 1.0 if fit[0] is None else max(zip(fit, SHARPNESS))[1]
    limits = {r["own"]: r["most"] for r in trial.groupBy("own").agg(F.percentile_approx("own_entropy", ACCEPTED, 10_000).alias("most")).collect()}
    most = F.array(*[F.lit(limits.get(lang, float("inf"))) for lang in models.langs])
    accepted = best <= F.element_at(most, F.array_position("entropies", best).cast("int"))
    lettered = F.col("entropies").isNotNull()
    return scored.select(
        "doc_id",
        F.when(lettered, pred).otherwise(nothing[0]).alias("lang_pred"),
        F.when(lettered, 1 / total(F.lit(sharpness))).otherwise(0.0).alias("score"),
        F.when(lettered, accepted).otherwise(False).alias("accepted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    Returns ``doc_id``, ``held_out`` (the id was kept out of learning), ``lang_pred``, ``score``
    and ``accepted``.
    """
    part = F.crc32(F.col("doc_id").cast("string"))
    held_out, calibrating = part % 4 == 2, part % 16 == 0
    found = detect_languages(spark.read.parquet(f"{data_dir}/documents.parquet"), ~held_out & ~calibrating, calibrating)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")
