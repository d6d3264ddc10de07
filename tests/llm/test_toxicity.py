"""Toxicity: passages by brute force, held-out accuracy on made-up words, odd rows."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import toxicity

#: Made up for the test; they stand for insults.
BAD = ["grolm", "vexid", "snarp", "blorkish"]


def by_definition(weights: list[float], drift: float) -> set[tuple[int, int]]:
    """Maximal scoring passages from their definition: split at the best one, again and again."""
    found: set[tuple[int, int]] = set()

    def split(low: int, high: int) -> None:
        best, span = 0.0, None
        for a in range(low, high):
            total = 0.0
            for b in range(a, high):
                total += weights[b] - drift
                if total > best + 1e-9:
                    best, span = total, (a, b)
        if span:
            found.add(span)
            split(low, span[0])
            split(span[1] + 1, high)

    split(0, len(weights))
    return found


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([0.0, 0.0, 0.0, 1.25, 2.75, 5.875]), max_size=25))
def test_passages_are_the_maximal_ones(weights):
    found = toxicity.best_passages(((i, w) for i, w in enumerate(weights) if w), drift=0.6)
    expected = by_definition(weights, 0.6)
    assert sum(s for _, _, s in found) == pytest.approx(sum(sum(weights[a : b + 1]) - 0.6 * (b - a + 1) for a, b in expected))
    assert len(found) == len(expected)


def made_up(n: int, seed: int) -> list[tuple[int, str, int]]:
    random_ = random.Random(seed)
    usual = ["".join(random_.choices("aeioulnrst", k=random_.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(n):
        toxic = int(random_.random() < 0.2)
        words = random_.choices(usual, k=random_.randint(20, 300))
        for _ in range(3 * toxic):
            words.insert(random_.randrange(len(words)), random_.choice(BAD) + random_.choice(["", "s", "ing"]))
        rows.append((seed * 100_000 + i, " ".join(words), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    known, new = made_up(600, 1), made_up(200, 2)
    documents = spark.createDataFrame([(i, t, "x") for i, t, _ in known + new], "doc_id long, text string, is_toxic string")
    labels = spark.createDataFrame([(i, x) for i, _, x in known], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(documents, model).collect()}
    right = sum((scores[i] >= 0.5) == bool(x) for i, _, x in new)
    assert right >= 0.97 * len(new)
    assert toxicity.drop_toxic(documents, model).columns == documents.columns


def test_odd_rows_have_defined_scores(spark):
    rows = [(1, None), (2, ""), (3, "grolm"), (3, "grolm"), (None, "a " * 200_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (3, 1), (3, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, labels)
    scored = toxicity.score_toxicity(documents, model).collect()
    assert len(scored) == len(rows)
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert {r["score"] for r in scored if r["doc_id"] in (1, 2)} == {min(r["score"] for r in scored)}
    empty = toxicity.fit_toxicity(documents.limit(0), labels.limit(0))
    assert toxicity.score_toxicity(documents, empty).where("score >= 0.5").count() == 0
    assert toxicity.drop_toxic(documents, empty).count() == len(rows)
