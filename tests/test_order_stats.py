"""Exact ranks and quantiles against sorted lists, on values that are unevenly spread."""

from __future__ import annotations

import numpy as np
import pytest

from halfstar.operators.order_stats import exact_quantiles, kth_rows


def _values() -> dict[str, list[float]]:
    random = np.random.default_rng(3)
    return {
        "even": random.uniform(0, 1, 3_000).tolist(),
        "tiny and huge": [*(10.0 ** random.uniform(-300, 300, 2_000)), -1.7e308, 1.7e308, 0.0, 5e-324],
        "one": [7.0],
        "whole": np.arange(-500.0, 700.0).tolist(),
    }


def test_rows_at_given_positions(spark):
    values = _values()
    rows = spark.createDataFrame([(g, v) for g, own in values.items() for v in set(map(float, own))], "g string, v double")
    wanted = [(g, k) for g, own in values.items() for k in {0, 1, 2, len(set(own)) // 3 + 1, len(set(own)), len(set(own)) + 1}]
    # Few parts and few sorted rows, so that the ranges are narrowed many times.
    found = kth_rows(rows, ["g"], ["v"], spark.createDataFrame(wanted, "g string, k bigint"), parts=8, sorted_rows=20)
    want = {(g, k): sorted(set(values[g]))[k - 1] for g, k in wanted if 1 <= k <= len(set(values[g]))}
    assert {(r["g"], r["k"]): r["v"] for r in found.collect()} == want


def test_ties_are_broken_by_the_later_columns(spark):
    rows = spark.createDataFrame([(i % 3, i) for i in range(90)], "a int, b int")
    ranks = spark.createDataFrame([(k,) for k in (1, 30, 31, 90)], "k bigint")
    found = {r["k"]: (r["a"], r["b"]) for r in kth_rows(rows, [], ["a", "b"], ranks, sorted_rows=5).collect()}
    assert found == {1: (0, 0), 30: (0, 87), 31: (1, 1), 90: (2, 89)}


def test_quantiles_interpolate_and_weigh_repeats(spark):
    rows = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4)] + [("b", 5.0)] * 1_000 + [("b", 6.0), ("b", None), ("c", None)], "g string, v double")
    found = {(r["g"], r["p"]): r["q"] for r in exact_quantiles(rows, "v", [0.25, 0.5, 0.75, 1.0], ["g"]).collect()}
    assert found == {
        ("a", 0.25): pytest.approx(1.75), ("a", 0.5): 2.5, ("a", 0.75): pytest.approx(3.25), ("a", 1.0): 4.0,
        ("b", 0.25): 5.0, ("b", 0.5): 5.0, ("b", 0.75): 5.0, ("b", 1.0): 6.0,
    }
