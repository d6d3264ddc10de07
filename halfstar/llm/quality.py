"""Quality rules whose cutoffs are held to a stated share of good texts lost.

Every rule compares one measure of a text with a cutoff. For each stratum (the language) the
cutoffs come from labelled good documents: a rule is tightened only as long as an exact
binomial bound shows that it rejects few enough of them, with the error probability divided
among all strata and rules. A stratum with too few labels gets no cutoff, so nothing is
rejected there on thin evidence.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import settled

#: Share of a stratum's good texts that all rules together may reject ...
LOSS = 0.05
#: ... and the probability, over all strata and rules, that this is exceeded.
RISK = 0.05
#: The measures with a cutoff; each is a share of the text, and more is worse.
RULES = ("repeated", "symbols", "same_lines", "capitals", "shouting")
#: The cutoffs to choose from, loosest first.
CUTOFFS = tuple(round(0.98**i, 4) for i in range(0, 260, 4))
#: Strata up to this number are sent to every task.
MANY_STRATA = 10_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a three-word window which occurs twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    marked = bytearray(len(words))
    for i, window in enumerate(windows):
        if times[window] > 1:
            marked[i : i + 3] = b"\1\1\1"
    return sum(marked)


def measure(text: str | None) -> tuple:
    """COUNTS and RULES of one whole text. Words are runs without blanks, tabs and line ends."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    found = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = int(found.sum() - found[0x80:0xC0].sum())
    word_chars = chars - int(found[9:14].sum() + found[32])
    symbols = int(found[list(b"#*$%&|<>")].sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    same = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    size = max(word_chars, 1)
    return (
        len(words), word_chars, symbols, same, repeats,
        repeats / max(len(words), 1), symbols / size, same / max(len(lines), 1),
        int(found[65:91].sum()) / size, int(found[33]) / size,
    )


def measure_quality(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """``doc_id``, ``stratum``, COUNTS and RULES of every row; null texts have no words."""
    names = ["doc_id", "stratum", *COUNTS, *RULES]
    types = [pa.int64(), pa.string(), *[pa.int64()] * len(COUNTS), *[pa.float64()] * len(RULES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*(measure(t) for t in batch.column(2).to_pylist()))) or [[]] * (len(names) - 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, t) for c, t in zip(columns, types[2:]))], names
            )

    kind = ", ".join(f"{n} {'string' if t == pa.string() else 'long' if t == pa.int64() else 'double'}" for n, t in zip(names, types))
    known = documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text"
    )
    return known.mapInArrow(run, kind)


def within_loss(rejected: int, good: int, loss: float, risk: float) -> bool:
    """Exact binomial test: so few of ``good`` rejected would have a chance of ``risk`` at most, were the share ``loss``."""
    if good <= 0 or rejected >= good * loss:
        return False
    log = (
        math.lgamma(good + 1) - math.lgamma(rejected + 1) - math.lgamma(good - rejected + 1)
        + rejected * math.log(loss) + (good - rejected) * math.log1p(-loss)
    )
    total, term, k = 0.0, math.exp(log), rejected
    while k >= 0 and term > total * 1e-16:
        total += term
        term *= k / (good - k + 1) * (1 - loss) / loss
        k -= 1
    return total <= risk


def tightest(values: list[int], good: int, loss: float, risk: float) -> float | None:
    """The last cutoff of the unbroken run, loosest first, that stays within the loss.

    ``values[i]``: good texts above ``CUTOFFS[i]``. Testing stops at the first failure, so the
    cutoffs of one rule share its risk without dividing it.
    """
    best = None
    for cutoff, rejected in zip(CUTOFFS, values):
        if not within_loss(rejected, good, loss, risk):
            break
        best = cutoff
    return best


def _passes(rule: str) -> Callable[[F.Column], F.Column]:
    return lambda cutoff: F.col(rule) <= cutoff


def choose_cutoffs(measured: DataFrame, labels: DataFrame, loss: float = LOSS, risk: float = RISK) -> DataFrame:
    """One row per stratum with labelled good texts: ``stratum`` and a cutoff (or null) for each rule.

    ``labels``: doc_id and quality; 1 is good. All labelled documents are counted; a document
    labelled both ways is not good. Nulls in either column are ignored.
    """
    good = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("q")).where("q = 1")
    usable = measured.where(~base_failed()).join(good.select("doc_id"), "doc_id", "left_semi")
    steps = F.array(*(F.lit(c) for c in CUTOFFS))
    above = F.stack(
        F.lit(len(RULES)), *(x for r in RULES for x in (F.lit(r), F.size(F.filter(steps, _passes(r)))))
    )
    counts = usable.select("stratum", above).toDF("stratum", "rule", "passed").groupBy("stratum", "rule", "passed").count()
    strata = max(measured.select("stratum").distinct().count(), 1)
    each_loss, each_risk = loss / len(RULES), risk / (strata * len(RULES))

    def choose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = {"stratum": key[0]}
        for rule in RULES:
            own = rows[rows.rule == rule]
            # A text that passes the loosest n cutoffs is rejected by all later ones.
            passed = np.bincount(own.passed, weights=own["count"], minlength=len(CUTOFFS) + 1)
            found[rule] = tightest(np.cumsum(passed)[:-1].astype(int).tolist(), int(passed.sum()), each_loss, each_risk)
        return pd.DataFrame([found]).astype({r: float for r in RULES})

    return counts.groupBy("stratum").applyInPandas(choose, "stratum string, " + ", ".join(f"{r} double" for r in RULES))


def base_failed() -> F.Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge_quality(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed``, ``kept`` and ``failed_rules`` (the rules it breaks)."""
    chosen = cutoffs.select(F.col("stratum").alias("cut_stratum"), *(F.col(r).alias(f"cut_{r}") for r in RULES))
    if chosen.count() <= MANY_STRATA:
        chosen = F.broadcast(chosen)
    failed = F.array_compact(F.array(*(F.when(F.col(r) > F.col(f"cut_{r}"), F.lit(r)) for r in RULES)))
    return (
        measured.join(chosen, F.col("stratum") == F.col("cut_stratum"), "left")
        .withColumn("failed_rules", failed)
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("cut_stratum", *(f"cut_{r}" for r in RULES))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, cutoffs chosen per language from the labels.

    Returns ``doc_id``, COUNTS, ``base_failed``, ``kept`` and ``failed_rules``.
    """
    measured = settled(measure_quality(spark.read.parquet(f"{data_dir}/documents.parquet")))
    cutoffs = settled(choose_cutoffs(measured, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return judge_quality(measured, cutoffs).select("doc_id", *COUNTS, "base_failed", "kept", "failed_rules")
