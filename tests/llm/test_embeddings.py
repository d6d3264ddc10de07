"""Linked embeddings against all pairs, and odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from halfstar.llm import embeddings


@pytest.mark.parametrize("centres", [1_024, 3])
def test_links_are_those_of_all_pairs(spark, monkeypatch, centres):
    monkeypatch.setattr(embeddings, "LIST", 40)  # many lists
    monkeypatch.setattr(embeddings, "CENTRES", centres)  # on one level or on several
    monkeypatch.setattr(embeddings, "PART", 60)  # several parts to a list
    random = np.random.default_rng(5)
    base = random.normal(size=(60, 32))
    near = base[random.integers(0, 12, 400)] + random.normal(size=(400, 32)) * random.uniform(0.0, 0.3, (400, 1))
    vectors = np.concatenate([base, near, near[:20]])
    labels = random.integers(0, 2, len(vectors))
    rows = [(i, [float(v) for v in x], int(label)) for i, (x, label) in enumerate(zip(vectors, labels))]
    found = {r["vec_id"]: r for r in embeddings.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    x = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    links = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert (links <= linked.sum(1)).all()
    assert links.sum() >= 0.95 * linked.sum()
    assert all(found[r["component_id"]]["kept"] for r in found.values())


def test_lists_keep_their_size_and_neighbours_find_each_other(monkeypatch):
    random = np.random.default_rng(6)
    groups = random.normal(size=(400, 32))
    x = groups[random.integers(0, 400, 8_000)] + random.normal(size=(8_000, 32)) * 0.2
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    monkeypatch.setattr(embeddings, "LIST", 50)
    monkeypatch.setattr(embeddings, "CENTRES", 16)
    for n, levels in ((500, 1), (8_000, 2)):
        index = embeddings.fit_index(x[:n], n)
        own, others = index.file(x[:n], math.sqrt(2 - 2 * 0.93))
        assert len(index.levels) == levels
        assert np.bincount(own).max() < 20 * 50
        a, b = np.nonzero(np.triu(x[:n] @ x[:n].T >= 0.93, 1))
        found = [own[i] == own[j] or own[j] in others[i] or own[i] in others[j] for i, j in zip(a[:20_000], b[:20_000])]
        assert np.mean(found) >= 0.99


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    good = [1.0, 2.0]
    rows = [(1, good, 1), (2, good, 1), (2, good, 1), (3, good, None), (4, None, 1), (5, [0.0, 0.0], 1), (6, [nan, 1.0], 1), (7, [inf, 1.0], 1), (8, [None, 1.0], 1), (9, [], 1), (None, good, 1), (10, [2e200, 4e200], 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, vector string")
    found = [(r["vec_id"], r["n_links"], r["component_id"]) for r in embeddings.link_embeddings(df).collect()]
    assert len(found) == len(rows)
    assert {f for f in found if f[1]} == {(1, 2, 1), (2, 2, 1), (10, 2, 1)}
    assert all(f[0] == f[2] for f in found if not f[1])
    assert embeddings.link_embeddings(df.limit(0)).count() == 0
