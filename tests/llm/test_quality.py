"""Quality measures by their definition, and the guarantee of the cutoffs."""

from __future__ import annotations

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import quality


def by_definition(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    same = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), same, len(repeated)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab é#|\n\t \x1c語😀"), max_size=60))
def test_counts_follow_their_definition(text):
    assert quality.measure(text)[:5] == by_definition(text)


def test_exact_binomial_bound():
    def cdf(k: int, n: int, p: float) -> float:
        return sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))

    for n in (10, 200, 900):
        for k in range(0, n // 10 + 1, max(n // 50, 1)):
            assert quality.within_loss(k, n, 0.05, 0.01) == (k < 0.05 * n and cdf(k, n, 0.05) <= 0.01)


def test_cutoffs_lose_few_good_texts_and_reject_bad_ones(spark):
    random_ = random.Random(4)
    rows, labels = [], []
    for i in range(4_000):
        good = random_.random() < 0.8
        words = ["".join(random_.choices("abcdefgh", k=5)) + ("" if good else "$$") for _ in range(60)]
        rows.append((i, " ".join(words), "en" if i % 2 else None, 1))
        labels.append((i, int(good)))
    rows += [(9_001, None, "xx", 1), (9_002, "", None, 1), (9_003, "a b c " * 50_000, "en", 1), (9_003, "a b c " * 50_000, "en", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")
    known = spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, quality int")
    measured = quality.measure_quality(documents)
    judged = quality.judge_quality(measured, quality.choose_cutoffs(measured, known)).collect()
    assert len(judged) == len(rows)
    kept = {r["doc_id"]: r["kept"] for r in judged}
    good = [kept[i] for i, x in labels if x]
    bad = [kept[i] for i, x in labels if not x]
    assert sum(good) >= 0.95 * len(good) and sum(bad) <= 0.05 * len(bad)
    assert not kept[9_001] and not kept[9_002] and not kept[9_003]


def test_few_labels_give_no_cutoff_and_empty_tables_no_rows(spark):
    assert quality.tightest([0] * len(quality.CUTOFFS), 20, 0.01, 0.001) is None
    documents = spark.createDataFrame([(1, "word " * 60, "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for some, marks in ((documents, labels), (documents, labels.limit(0)), (documents.limit(0), labels)):
        measured = quality.measure_quality(some)
        assert quality.judge_quality(measured, quality.choose_cutoffs(measured, marks)).count() == some.count()


@pytest.mark.parametrize("text", ["x", "x y", "x y z", "x y z x y z"])
def test_short_texts_fail_the_base_rules(spark, text):
    measured = quality.measure_quality(spark.createDataFrame([(1, text, "en")], "doc_id long, text string, lang string"))
    assert measured.select(quality.base_failed()).first()[0]
