"""Kernel densities from cells against the plain sum of all kernels."""

from __future__ import annotations

import numpy as np
import pytest

from halfstar.operators.density import kernel_density


@pytest.mark.parametrize("shared", [True, False])
def test_cells_give_the_sum_of_all_kernels(spark, shared):
    random = np.random.default_rng(1)
    groups = {"wide": random.uniform(0, 1e6, 3_000), "two heaps": np.concatenate([random.normal(1e5, 30, 500), random.normal(9e5, 3e4, 700)]), "one value": np.full(40, 5e5), "single": np.array([3.0])}
    rows = [(g, float(v)) for g, own in groups.items() for v in own] + [("wide", None), (None, 1.0)]
    found = kernel_density(spark.createDataFrame(rows, "g string, v double"), "v", "g", adjust=2.0, shared=shared).toPandas()
    assert set(found["g"]) == {"wide", "two heaps", "one value"}

    def width(v):
        iqr = np.subtract(*np.quantile(v, [0.75, 0.25])) / 1.34
        return 0.9 * (min(v.std(ddof=1), iqr) or v.std(ddof=1) or abs(v).max()) * len(v) ** -0.2

    widths = {g: width(v) for g, v in groups.items() if len(v) > 1}
    for g, own in found.groupby("g"):
        own = own.sort_values("grid_index")
        h = np.mean([*widths.values()]) if shared else 2 * widths[g]
        z = (own["x"].to_numpy()[:, None] - groups[g]) / h
        want = np.exp(-(z**2) / 2).sum(1) / (np.sqrt(2 * np.pi) * h * len(groups[g]))
        assert len(own) == 512
        assert np.allclose(own["density"], want, rtol=1e-9, atol=want.max() * 1e-60)
