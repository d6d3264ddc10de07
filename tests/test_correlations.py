"""Correlations of all pairs of columns against numpy, with nulls, constants and large offsets."""

from __future__ import annotations

import numpy as np
import pytest

from halfstar.operators import profile


def test_pairs_are_complete_and_constants_have_no_correlation(spark):
    random = np.random.default_rng(4)
    rows = [(int(1e9) + i, None if i % 3 else i % 7 + float(random.normal()), 0.1, 0.3 if i % 3 == 0 else float(i), None) for i in range(300)]
    columns = ["id", "some", "same", "same_where_some", "none"]
    schema = "id long, some double, same double, same_where_some double, none double"
    found = {(r.col_a, r.col_b): r for r in profile.correlations(spark.createDataFrame(rows, schema).repartition(5), columns).collect()}
    assert [*found] == [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    data = np.array(rows, float)
    for (a, b), r in found.items():
        x, y = data[:, columns.index(a)], data[:, columns.index(b)]
        both = ~np.isnan(x) & ~np.isnan(y)
        assert r.n == both.sum()
        if r.n and np.ptp(x[both]) and np.ptp(y[both]):
            assert r.r == pytest.approx(np.corrcoef(x[both], y[both])[0, 1], rel=1e-9)
        else:
            assert r.r is None and r.r1 is None
    assert found["some", "same_where_some"].r is None and found["id", "some"].r is not None
    assert [r.n for r in profile.correlations(spark.createDataFrame([], schema), columns).collect()] == [0] * 10


def test_values_are_multiplied_once_for_all_pairs(spark):
    """An aggregate for each pair is too long for compiled code and took most of the time of a profile."""
    plan = profile.correlations(spark.range(9).selectExpr(*[f"id % {i + 2} as c{i}" for i in range(8)]), [f"c{i}" for i in range(8)])
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert "covar_samp" not in text and text.count("MapInArrow") == 1
