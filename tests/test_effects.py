"""Additive effects: rows that are dealt by user give the same fit as broadcast tables."""

from __future__ import annotations

import pytest

from halfstar.operators import effects


def test_a_fit_does_not_depend_on_what_is_broadcast(spark):
    rows = [(m, u, 1 + u * m % 12, 0.5 + (u * 7 + m * 3) % 10 / 2) for u in range(1, 60) for m in range(1, 20) if (u + m) % 3]
    train = spark.createDataFrame([*rows, (3, None, 4, 4.5), (4, None, None, 1.0)], "movie_id long, user_id long, rating_month int, rating double")
    written = []

    def keep(name, df):
        written.append(name)
        return df.checkpoint()

    found = {}
    for size in (1 << 25, 600, 0):
        model = effects.fit_effects(train, [0.0, 2.0, 5.0], effects.STAGES[:3], keep, broadcast_bytes=size)
        found[size] = [{r[0]: r[1:] for r in table.collect()} for table in model.tables]
        scored = model.predict(train, 2.0)
        assert scored.columns == [*train.columns, "pred"] and scored.count() == train.count()
    for size in (600, 0):
        for got, want in zip(found[size], found[1 << 25], strict=True):
            assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], abs=1e-12) for k in want)
    # No table of all ratings with a residual for each penalty is written.
    assert not any(name.startswith("residuals_movie") for name in written)


def test_ratings_are_sorted_by_user_before_they_get_residuals(spark):
    rows = spark.range(2_000).selectExpr("id % 37 movie_id", "id % 301 user_id", "cast(id % 12 as int) rating_month", "(id % 10) / 2.0D rating")
    plans = []

    def keep(name, df):
        if name.startswith("residuals"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df.checkpoint()

    effects.fit_effects(rows, [1.0, 2.0, 3.0], effects.STAGES[:3], keep, broadcast_bytes=4_000)
    _, *below = plans[0].split("Sort [")
    assert len(below) == 1 and "resid_" not in below[0]
