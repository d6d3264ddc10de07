"""Similar movies with users whose ratings are paired by several tasks."""

from __future__ import annotations

import numpy as np

from halfstar.operators.similar import similar_movies


def test_split_users_give_the_same_rows(spark):
    random = np.random.default_rng(9)
    rows = [(u, m, float(random.integers(1, 11)) / 2) for u in range(30) for m in range(40) if u == 0 or random.uniform() < 0.3]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    found = sorted(map(tuple, similar_movies(ratings, 5, together=7).collect()))
    assert found == sorted(map(tuple, similar_movies(ratings, 5).collect()))
    # All pairs, from a table of users by movies.
    e = np.full((30, 40), np.nan)
    for u, m, rating in rows:
        e[u, m] = rating
    e -= np.nanmean(e, axis=1, keepdims=True)
    size = np.sqrt(np.nansum(e**2, 0))
    alike = np.nan_to_num(e).T @ np.nan_to_num(e) / size[:, None] / size
    np.fill_diagonal(alike, -1)
    for m in range(40):
        own = [r for r in found if r[0] == m]
        assert [r[1] for r in own] == list(range(1, len(own) + 1))
        assert np.allclose([r[3] for r in own], np.sort(alike[m][alike[m] > 5e-7])[::-1][:5], atol=1e-6)
        assert all(r[4] == (~np.isnan(e[:, m]) & ~np.isnan(e[:, r[2]])).sum() for r in own)
