"""The best movies for a user: exact against all products, and for users that the factors have not seen."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from halfstar.operators import factors


def _all_products(p, q, bias, ids, own, k):
    score = p @ q.T + bias
    score[own] = -np.inf
    rows = []
    for u, row in enumerate(score):
        order = np.lexsort((ids, -row))[:k]
        rows += [(u, ids[i], row[i]) for i in order if row[i] > -np.inf]
    return rows


@pytest.mark.parametrize("width", [3, 64, 10_000])
def test_best_products_equal_all_products(width):
    random = np.random.default_rng(5)
    p, q = random.normal(size=(40, 4)), random.normal(size=(500, 4)) * random.pareto(2, (500, 1))
    q[100:200] = q[:100]  # ties
    bias = np.where(np.arange(500) % 100 < 50, 0.0, random.normal(size=500) / 10)
    p[3] = 0
    ids = random.permutation(5_000)[:500]
    own = np.repeat(np.arange(40), 30), np.concatenate([random.permutation(500)[:30] for _ in range(40)])
    own = np.append(own[0], np.full(500, 7)), np.append(own[1], np.arange(500))  # one has rated everything
    row, movie, score, n = factors.best_products(p, q, bias, ids, own, 10, width)
    want = _all_products(p, q, bias, ids, own, 10)
    assert [(u, m) for u, m, _ in want] == [*zip(row, movie)] and np.allclose(score, [s for *_, s in want])
    assert 7 not in row
    assert n <= p.shape[0] * len(q) and (width > 64 or n < 0.7 * p.shape[0] * len(q))


def _model(spark, n_users=6, n_movies=30, rank=3):
    random = np.random.default_rng(2)
    side = lambda n: spark.createDataFrame([(i, float(random.normal()), [float(v) for v in random.normal(size=rank)]) for i in range(n)], "id long, bias double, factors array<double>")
    return factors.FactorModel(3.5, side(n_users), side(n_movies))


def test_a_catalogue_in_parts_gives_the_same_rows(spark):
    model = _model(spark)
    rated = spark.createDataFrame([(u, m) for u in range(6) for m in range(u, 30, 7)] + [(0, 999)], "user_id long, movie_id long")
    found = {parts: sorted(map(tuple, factors.recommend_unrated(model, rated, 5, movies_at_once=parts).collect())) for parts in (7, 100)}
    assert found[7] == found[100] and len(found[7]) == 30
    assert not {(r[0], r[2]) for r in found[7]} & {tuple(r) for r in rated.collect()}


def test_folded_users_solve_their_own_equations(spark):
    model = _model(spark)
    rows = [(u, m, 1.0 + (u * m) % 9 / 2) for u in (50, 51, 52) for m in range(0, 30, 4 + u % 2)] + [(52, 777, 5.0), (53, 777, 5.0)]
    rows += [(60, m, r) for u, m, r in rows if u == 50]
    found = factors.fold_in(model, spark.createDataFrame(rows, "user_id long, movie_id long, rating double"), 0.2)
    users = {r["id"]: r for r in found.users.collect()}
    items = {r["id"]: r for r in model.items.collect()}
    assert users.keys() == {50, 51, 52, 60}
    for user, row in users.items():
        own = [(items[m], r) for u, m, r in rows if u == user and m in items]
        q, left = np.array([i["factors"] for i, _ in own]), np.array([r - 3.5 - i["bias"] for i, r in own])
        bias = left.sum() / (len(own) + factors.BIAS_PENALTY)
        want = np.linalg.solve(q.T @ q + 0.2 * len(own) * np.eye(3), q.T @ (left - bias))
        assert row["bias"] == pytest.approx(bias) and row["factors"] == pytest.approx(want)
    assert users[50]["factors"] == pytest.approx(users[60]["factors"])


def test_a_fit_in_blocks_is_the_plain_one(spark, monkeypatch):
    monkeypatch.setattr(factors, "BLOCK_NUMBERS", 400)
    random = np.random.default_rng(3)
    # Movie 0 is rated by all, most others by few, so both ways to send equations are taken.
    rows = [(u, m, float(random.integers(1, 11)) / 2) for u in range(300) for m in {0, *(1 + random.geometric(0.04, 5)).tolist()}]
    train = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    start = {r["movie"]: r["q"] for r in train.select("movie_id").distinct().select("movie_id", factors.first_factors(train["movie_id"], 3, 1).alias("q")).toDF("movie", "q").collect()}
    model = factors.fit_factors(train, 3, 4, 0.2, 1)

    user, movie, y = (np.array(c) for c in zip(*rows))
    y = y - y.mean()
    bias = np.bincount(movie, y) / (np.bincount(movie) + factors.BIAS_PENALTY)
    y = y - bias[movie]
    y = y - (np.bincount(user, y) / (np.bincount(user) + factors.BIAS_PENALTY))[user]

    def solved(own, seen):
        equations = {i: (seen[own == i], y[own == i]) for i in np.unique(own)}
        return {i: np.linalg.solve(q.T @ q + 0.2 * len(q) * np.eye(3), q.T @ left) for i, (q, left) in equations.items()}

    q = start
    for _ in range(4):
        p = solved(user, np.array([q[m] for m in movie]))
        q = solved(movie, np.array([p[u] for u in user]))
    p = solved(user, np.array([q[m] for m in movie]))
    for side, want in ((model.users, p), (model.items, q)):
        found = {r["id"]: r["factors"] for r in side.collect()}
        assert found.keys() == want.keys() and all(found[i] == pytest.approx(want[i], abs=1e-4) for i in want)


def test_a_block_never_sends_more_than_its_ratings():
    """Movies with one rating each cost a user's factors each, not the sums of a movie's equations."""
    rank, n = 10, 200
    packed = lambda values, kind: np.asarray(values, kind).tobytes()
    block = pd.DataFrame([{
        "block": 0, "users": packed(range(n), np.int64), "n_rated": packed([1] * n, np.int32), "movies": packed(range(n), np.int64),
        "parts": packed([0] * n, np.int32), "movie": packed(range(n), np.int32), "y": packed([1] * n, np.float32),
    }])
    sent = pd.DataFrame({"part": [0], "q": [packed(np.ones((n, rank)), np.float32)]})
    row = factors.block_equations(block, sent, rank, 0.1).iloc[0]
    assert sum(len(row[c]) for c in ("movies", "n_ratings", "summed", "single")) <= n * (12 + 4 * (rank + 1))


def test_a_pass_leaves_the_ratings_where_they_are(spark):
    """Once packed, blocks lie one to a task, and only factors and equations are shuffled to and from them."""
    n = 12
    names = factors.one_to_a_task(spark, n)
    blocks = factors.checkpoint_in_place(spark.createDataFrame([(b, *[b""] * 7) for b in names], factors.BLOCKS).repartition(n, "block"))
    assert blocks.rdd.glom().map(len).collect() == [1] * n
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    sent = spark.createDataFrame([], factors.SENT)
    plan = factors._movie_pass(blocks, sent, 10, 0.1)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2, plan


@pytest.mark.parametrize("n_rated", [1, 2, 5, 9])
def test_few_ratings_give_the_factors_of_the_full_equations(n_rated):
    random = np.random.default_rng(n_rated)
    rank, n_users = 5, 7
    q, y = random.normal(size=(40, rank)).astype(np.float32), random.normal(size=n_users * n_rated).astype(np.float32)
    movie = random.integers(0, 40, n_users * n_rated).astype(np.int32)
    block = pd.Series({"n_rated": np.full(n_users, n_rated, np.int32).tobytes(), "movie": movie.tobytes(), "y": y.tobytes()})
    found = factors.solve_users(block, pd.DataFrame({"part": [0], "q": [q.tobytes()]}), rank, 0.1)
    for user, own in enumerate(np.split(np.arange(len(movie)), n_users)):
        seen = q[movie[own]].astype(float)
        assert found[user] == pytest.approx(np.linalg.solve(seen.T @ seen + 0.1 * n_rated * np.eye(rank), seen.T @ y[own]), rel=1e-9)
