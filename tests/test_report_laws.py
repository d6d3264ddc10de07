"""Reports whose values are learned or approximate, checked by their laws or by brute force.

Small inputs are collected into the test process and solved directly with numpy, so the
distributed operators are compared with a plain statement of what they compute.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from halfstar.jobs import models, prepare, profiles
from halfstar.operators.profile import correlation_tests
from halfstar.operators.effects import STAGES
from halfstar.operators.trend import local_trend

FOLDERS = ["sf0.001", "odd"]


def _pdf(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


@pytest.fixture(scope="module", params=FOLDERS)
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_joint_fit_is_the_penalized_least_squares_minimizer(spark, data_dir):
    feats = _pdf(prepare.feature_table(spark, data_dir))
    train = feats[feats["split"] == "training"].reset_index(drop=True)
    lam = models.best_lambda(spark, data_dir).first()["lam"]
    mu = train["rating"].mean()
    # One column per (stage, key value); a null key is one more group.
    cols, index = [], {}
    for s, (_, key) in enumerate(STAGES):
        for v in train[key].astype(object).where(train[key].notna(), None).unique():
            index[(s + 1, None if v is None else float(v))] = len(cols)
            cols.append((s + 1, v))
    a = np.zeros((len(train), len(cols)))
    for s, (_, key) in enumerate(STAGES):
        for i, v in enumerate(train[key]):
            kv = None if pd.isna(v) else float(v)
            a[i, index[(s + 1, kv)]] = 1.0
    lhs = a.T @ a + lam * np.eye(len(cols))
    rhs = a.T @ (train["rating"].to_numpy() - mu)
    exact = np.linalg.solve(lhs, rhs)

    got = _pdf(models.joint_effects_fit(spark, data_dir))
    assert list(got.columns) == ["stage", "key_name", "key_value", "n", "effect"]
    assert len(got) == len(cols)
    for row in got.itertuples():
        kv = None if pd.isna(row.key_value) else float(row.key_value)
        want = exact[index[(row.stage, kv)]]
        assert abs(row.effect - want) <= max(1e-4, 1e-3 * abs(want)), (row, want)
        assert row.key_name == STAGES[row.stage - 1][1]


def test_factorization_laws(spark, data_dir):
    feats = _pdf(prepare.feature_table(spark, data_dir))
    train = feats[feats["split"] == "training"]
    factors = _pdf(models.factorize(spark, data_dir))
    users = factors[factors["kind"] == "user"]
    movies = factors[factors["kind"] == "movie"]
    assert sorted(users["id"]) == sorted(train["user_id"].unique())
    assert sorted(movies["id"]) == sorted(train["movie_id"].unique())
    assert all(len(f) == 10 and all(math.isfinite(x) for x in f) for f in factors["factors"])

    preds = _pdf(models.factor_predictions(spark, data_dir))
    valid = feats[feats["split"] == "validation"]
    assert len(preds) == len(valid)
    assert np.isfinite(preds["pred"]).all()
    mean_rmse = models.additive_model_scores(spark, data_dir).where("step = 1").first()["rmse"]
    # Factors that are all about zero would leave a model of two biases.
    sizes = factors["factors"].map(lambda f: math.hypot(*f))
    assert (sizes > 1e-3).mean() > 0.9
    report = models.factor_model_report(spark, data_dir).first()
    assert (report["model"], report["factor_rank"], report["passes"]) == ("factorization", 10, 20)
    assert report["n"] == len(valid)
    if len(valid):
        rmse = float(np.sqrt(((preds["rating"] - preds["pred"]) ** 2).mean()))
        assert report["rmse"] == pytest.approx(rmse, rel=1e-9)
        assert report["rmse"] < mean_rmse


def test_recommendations_laws(spark, data_dir):
    feats = _pdf(prepare.feature_table(spark, data_dir))
    train = feats[feats["split"] == "training"]
    rated = set(zip(train["user_id"], train["movie_id"]))
    n_movies = train["movie_id"].nunique()
    recs = _pdf(models.recommend_top_movies(spark, data_dir))
    assert set(recs["user_id"]) <= set(train["user_id"])
    for user, g in recs.groupby("user_id"):
        g = g.sort_values("rank")
        candidates = n_movies - sum(1 for (u, _) in rated if u == user)
        assert len(g) == min(10, candidates)
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert g["movie_id"].is_unique
        assert not any((user, m) in rated for m in g["movie_id"])
        assert (np.diff(g["score"].to_numpy()) <= 1e-12).all()


def test_leaderboard_and_study(spark, data_dir):
    report = _pdf(models.effects_model_report(spark, data_dir)).sort_values("step")
    board = _pdf(models.model_leaderboard(spark, data_dir)).sort_values("step")
    assert list(board["step"]) == list(range(1, 11))
    assert board["model"].iloc[9] == "factorization"
    assert np.allclose(board["rmse"].iloc[:9], report["rmse"], rtol=0, atol=1e-12)
    assert board["rmse"].iloc[9] < board["rmse"].iloc[0]
    order = sorted(zip(board["rmse"], board["step"]))
    assert [s for _, s in order] == list(board.sort_values("rank")["step"])
    assert np.allclose(board["rmse_5"], board["rmse"].round(5))
    study = _pdf(models.rating_study(spark, data_dir)).sort_values("step")
    assert study.reset_index(drop=True).equals(board.reset_index(drop=True))

    imp = _pdf(models.model_improvement(spark, data_dir)).sort_values("step")
    assert pd.isna(imp["improvement_pct"].iloc[0])
    prev, cur = board["rmse"].to_numpy()[:-1], board["rmse"].to_numpy()[1:]
    assert np.allclose(imp["improvement_pct"].to_numpy()[1:], 100 * (prev - cur) / prev)


def test_approximate_profiles_are_within_bounds(spark, data_dir):
    feats = _pdf(prepare.feature_table(spark, data_dir))
    train = feats[feats["split"] == "training"]
    approx = _pdf(profiles.approx_column_profile(spark, data_dir)).set_index("column")
    for col, row in approx.iterrows():
        vals = np.sort(train[col].dropna().astype(float).to_numpy())
        assert row["n"] == len(train)
        assert row["n_null"] == len(train) - len(vals)
        if not len(vals):
            continue
        assert row["min"] == vals[0] and row["max"] == vals[-1]
        assert row["mean"] == pytest.approx(vals.mean(), rel=1e-9)
        assert row["q1"] <= row["median"] <= row["q3"]
        for q, frac in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            lo = np.searchsorted(vals, row[q], "left")
            hi = np.searchsorted(vals, row[q], "right")
            assert hi > lo, (col, q)
            target = frac * len(vals)
            slack = 0.01 * len(vals) + 1
            assert lo - slack <= target <= hi + slack, (col, q, lo, hi, target)

    clean = _pdf(prepare.clean_ratings(spark, data_dir))
    counts = profiles.approx_distinct_counts(spark, data_dir).first()
    assert counts["n_ratings"] == len(clean)
    for col, est in (("user_id", counts["n_users"]), ("movie_id", counts["n_movies"])):
        exact = clean[col].nunique()
        assert est == exact if exact < 1000 else abs(est - exact) <= 0.05 * exact


def test_correlation_pvalues(spark, data_dir):
    rows = _pdf(profiles.correlation_pvalues(spark, data_dir))
    corr = _pdf(profiles.feature_correlations(spark, data_dir))
    assert len(rows) == len(corr)
    for row in rows.itertuples():
        if pd.isna(row.r) or abs(row.r) == 1 or row.n < 3:
            assert pd.isna(row.t) and pd.isna(row.p) and pd.isna(row.significant)
            continue
        t = row.r * math.sqrt((row.n - 2) / (1 - row.r**2))
        assert row.t == pytest.approx(t, rel=1e-9, abs=1e-12)
        assert 0.0 <= row.p <= 1.0
        assert bool(row.significant) == (row.p < 0.05)


def test_pvalue_of_the_stated_example(spark):
    df = spark.createDataFrame([("a", "b", 5, 0.8)], "col_a string, col_b string, n bigint, r double")
    row = correlation_tests(df).first()
    assert row["t"] == pytest.approx(2.309401, abs=1e-6)
    assert row["p"] == pytest.approx(0.104088, abs=1e-6)
    assert row["significant"] is False


def _brute_local_quadratic(x, y, g):
    q = math.ceil(0.75 * len(x))
    d = np.abs(x - g)
    near = np.argsort(d, kind="stable")[:q]
    dmax = d[near].max()
    w = (1 - (d[near] / dmax) ** 3) ** 3 if dmax > 0 else np.ones(q)
    xs = x[near] - g
    design = np.stack([np.ones(q), xs, xs**2], axis=1)
    lhs = design.T @ (w[:, None] * design)
    if np.linalg.matrix_rank(lhs) < 3:
        return None
    return np.linalg.solve(lhs, design.T @ (w * y[near]))[0]


def test_local_trend_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    x = np.concatenate([np.arange(1, 13, dtype=float), [3.0, 3.0, 11.5]])
    y = np.sin(x) + rng.normal(0, 0.1, len(x))
    df = spark.createDataFrame(pd.DataFrame({"k": x, "effect": y}))
    got = _pdf(local_trend(df, "k", "effect")).sort_values("grid_index")
    assert list(got["grid_index"]) == list(range(1, 81))
    grid = np.linspace(x.min(), x.max(), 80)
    assert np.allclose(got["x"], grid)
    for g, fit, lo, hi in zip(grid, got["fit"], got["lower"], got["upper"]):
        want = _brute_local_quadratic(x, y, g)
        assert fit == pytest.approx(want, abs=1e-8)
        assert lo <= fit <= hi


def test_trend_reports_have_bands(spark, data_dir):
    for job in (profiles.month_effect_trend, profiles.weekday_effect_trend, profiles.movie_effect_trend):
        got = _pdf(job(spark, data_dir))
        assert list(got.columns) == ["grid_index", "x", "fit", "se", "lower", "upper"]
        ok = got.dropna()
        assert (ok["lower"] <= ok["fit"] + 1e-12).all() and (ok["fit"] <= ok["upper"] + 1e-12).all()
