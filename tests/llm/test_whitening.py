"""Whitened embeddings against a plain eigendecomposition, and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from halfstar.llm import whitening

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("weigh_repeats", [False, True])
def test_components_are_those_of_the_covariance(spark, weigh_repeats):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(300, 6)) @ random.normal(size=(6, 6))
    vectors = np.concatenate([vectors, vectors[:1].repeat(400, 0), vectors[5:40]])  # a very frequent vector
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    found = whitening.whiten_embeddings(rows.repartition(5), 4, weigh_repeats).toPandas()
    x = np.floor(vectors * 64).astype(int) + 1_000_000
    fit = x if weigh_repeats else np.unique(x, axis=0)
    spread = np.cov(fit.T, bias=True)
    values, directions = np.linalg.eigh(spread)
    assert len(found) == 4 * len(x) and set(found["n"]) == {len(fit)}
    assert found["identity_error"].max() < 1e-9
    for k in range(1, 5):
        own = found[found["component"] == k].sort_values("vec_id")
        want = (x - fit.mean(0)) @ directions[:, -k] / np.sqrt(values[-k])
        want *= np.sign(want[0]) * np.sign(own["whitened"].iloc[0])
        assert np.allclose(own["whitened"], want, atol=1e-9)
        assert own["explained"].iloc[0] == pytest.approx(values[-k] / values.sum())
        assert own["deviation"].tolist() == ((len(fit) * x - fit.sum(0)) ** 2).sum(1).tolist()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 1.0]), (4, [0.0, 0.5])]
    bad = [(6, None), (7, []), (8, [nan, 1.0]), (9, [inf, 1.0]), (10, [None, 1.0]), (11, [1.0, 2.0, 3.0])]
    rows = spark.createDataFrame([(*r, "x", 1) for r in good + bad], f"{SCHEMA}, x string, weight int")
    found = whitening.whiten_embeddings(rows).collect()
    assert sorted((r["vec_id"] or 0, r["component"]) for r in found) == sorted((r[0] or 0, k) for r in good for k in (1, 2))
    assert all(r["n"] == 3 for r in found)
    assert whitening.whiten_embeddings(rows.limit(0)).count() == 0
    assert whitening.whiten_embeddings(rows.where("vec_id = 1")).count() == 0  # equal vectors have no variance
    huge = spark.createDataFrame([(1, [1e300]), (2, [0.0]), (3, [1.0])], SCHEMA)
    assert [r["deviation"] for r in whitening.whiten_embeddings(huge).collect()] == [None] * 3  # larger than a long


def test_a_whole_table(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, f"{data_root}/sf0.001")
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.count() == 16 * table.where("embedding is not null").count()
    assert found.agg({"identity_error": "max"}).first()[0] < 1e-4
