"""Language models against probabilities worked out text by text, held-out accuracy, and odd rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm import languages

ROWS = "doc_id long, text string, lang string"


def _kneser_ney(texts):
    """The probability of a character after two others, in plain Python; a blank ends words."""
    counts = [Counter(), Counter(), Counter()]
    for text in texts:
        counts[2].update(text[i : i + 3] for i in range(len(text) - 2))
    for order in (1, 0):
        counts[order].update(run[1:] for run in counts[order + 1])
    discounts = []
    for own in counts:
        once, twice = (sum(n == k for n in own.values()) for k in (1, 2))
        discounts.append(once / (once + 2 * twice) if once else 0.5)

    def probability(run):
        if not run:
            return 1 / 256
        own, d = counts[len(run) - 1], discounts[len(run) - 1]
        after = [n for r, n in own.items() if r[:-1] == run[:-1]]
        if not after:
            return probability(run[1:])
        return max(own[run] - d, 0) / sum(after) + d * len(after) / sum(after) * probability(run[1:])

    return probability


def test_cross_entropies_are_those_of_kneser_ney(spark, monkeypatch):
    monkeypatch.setattr(languages, "CHUNK", 7)
    texts = {"a": ["abra cadabra", "Bad, bad cab!", "a"], "b": ["zzyzx zoo", "ooz abz"]}
    rows = [(i, t, lang) for lang, own in texts.items() for i, t in enumerate(own)]
    models = languages.fit_models(languages.count_runs(spark.createDataFrame(rows, ROWS)))
    plain = lambda t: " " + " ".join("".join(c if c.isalpha() else " " for c in t.lower()).split()) + " "
    for text in ("a bad zoo", "Cab 123 new words?", "q"):
        found = models.cross_entropy(text)
        for lang, entropy in zip(models.langs, found):
            p = _kneser_ney([plain(t) for t in texts[lang]])
            runs = [plain(text)[i : i + 3] for i in range(len(plain(text)) - 2)]
            assert entropy == pytest.approx(-sum(math.log(p(r)) for r in runs) / len(runs), rel=1e-5)


@pytest.mark.parametrize("text,letters", [("", 0), (None, 0), ("12 - !", 0), ("\U0001f600", 0), ("a", 3), ("a-\n1b", 5), ("\U0001d504\U0001f600", 3), ("É" * 10, 12)])
def test_letters(text, letters):
    assert len(languages.read_letters(text)) == letters


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = languages.document_languages(spark, folder)
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 20 and found.count() == truth.count()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) >= 0.95
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_labels_outside_the_counts_are_not_used(spark):
    texts = {"en": "the thing then", "fr": "quelle est la"}
    documents = spark.createDataFrame([(i, texts[lang], lang) for i, lang in enumerate(["en", "fr"] * 40)], ROWS)
    part = F.floor(F.col("doc_id") / 2) % 4
    detect = lambda d: sorted(map(tuple, languages.detect_languages(d, part > 1, part == 1).collect()))
    assert detect(documents) == detect(documents.withColumn("lang", F.when(part == 0, "xx").otherwise(F.col("lang"))))


def test_odd_rows(spark):
    rows = [(1, "the thing", "en"), (1, "the thing", "en"), (None, "the", "en"), (3, "la la", "fr"), (4, None, "fr"), (5, "", None), (6, "42", "en"), (7, "the", None), (8, "漢字", None)]
    documents = spark.createDataFrame([(*r, "x") for r in rows], f"{ROWS}, entropies string")
    everything = F.lit(True)
    found = {r["doc_id"]: r for r in languages.detect_languages(documents, everything, everything).collect()}
    assert {d: found[d]["lang_pred"] for d in (1, 3, 4, 5, 6, 7)} == {1: "en", 3: "fr", 4: "und", 5: "und", 6: "und", 7: "en"}
    assert found[8]["lang_pred"] in ("en", "fr")
    assert languages.detect_languages(documents, everything, everything).count() == len(rows)
    assert {r["lang_pred"] for r in languages.detect_languages(documents, F.lit(False), everything).collect()} == {"und"}
    assert languages.detect_languages(documents.limit(0), everything, everything).count() == 0
