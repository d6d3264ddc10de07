"""Smooth trends of an effect against its key, with a 95% band, on an 80-point grid.

``local_trend`` is a local quadratic regression: at each grid point the ``ceil(0.75 N)``
nearest points get tricube weights and a weighted least-squares quadratic is evaluated
there. Each point is paired with the 80 grid points by an explode, ranked by distance per
grid point, and reduced to weighted moments; the 3x3 solve then runs on the 80 aggregated
rows.

``spline_trend`` is a penalized cubic regression spline with ten basis functions (a cubic
and six truncated-power knots on the unit-scaled ``x``) and the curvature penalty
``int f''(u)^2 du``, chosen by generalized cross-validation. The data enter through one
distributed aggregate, the Gram matrix of the basis; the ten-by-ten solves run on the
driver. Linear functions carry no penalty, so data on a line give that line exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRID = 80
SPAN = 0.75
Z95 = 1.959963984540054
TREND_SCHEMA = "grid_index int, x double, fit double, se double, lower double, upper double"


def _points(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )


def _solve_local(pdf: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for r in pdf.itertuples(index=False):
        fit = se = None
        if r.npos >= 3:
            m = [getattr(r, f"m{k}") for k in range(5)]
            v = [getattr(r, f"v{k}") for k in range(5)]
            a = np.array([[m[i + j] for j in range(3)] for i in range(3)])
            b = np.array([r.t0, r.t1, r.t2])
            if np.linalg.matrix_rank(a) == 3:
                inv = np.linalg.inv(a)
                beta = inv @ b
                fit = float(beta[0])
                vm = np.array([[v[i + j] for j in range(3)] for i in range(3)])
                lnorm2 = float((inv @ vm @ inv)[0, 0])
                rss = max(r.yy - 2 * beta @ b + beta @ a @ beta, 0.0)
                dof = max(r.sw - 3.0, 1.0)
                se = math.sqrt(rss / dof * max(lnorm2, 0.0))
        rows.append((r.grid_index, r.gx, fit, se))
    out = pd.DataFrame(rows, columns=["grid_index", "x", "fit", "se"])
    out = out.astype({"fit": "float64", "se": "float64"})  # without any fit they have no type yet
    out["lower"] = out["fit"] - Z95 * out["se"]
    out["upper"] = out["fit"] + Z95 * out["se"]
    return out.astype({"grid_index": "int32"})


def local_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """Local quadratic trend of ``y`` on ``x`` with a 95% band, ``(grid_index, x, fit, se, lower, upper)``.

    The fit at a grid point is NULL where the weighted quadratic is not unique.
    """
    pts = _points(df, x, y)
    n, lo, hi = pts.agg(F.count(F.lit(1)), F.min("x"), F.max("x")).first()
    spark = df.sparkSession
    if not n:
        return spark.createDataFrame([], TREND_SCHEMA)
    q = math.ceil(SPAN * n)
    step = (hi - lo) / (GRID - 1)
    gx = F.lit(lo) + (F.col("grid_index") - 1).cast("double") * F.lit(step)
    paired = pts.select("x", "y", F.explode(F.sequence(F.lit(1), F.lit(GRID))).alias("grid_index")).withColumn(
        "d", F.col("x") - gx
    )
    near = Window.partitionBy("grid_index").orderBy(F.abs("d"), "x")
    ranked = paired.withColumn("r", F.row_number().over(near)).where(F.col("r") <= q)
    dmax = F.max(F.abs("d")).over(Window.partitionBy("grid_index"))
    weighted = ranked.withColumn("dmax", dmax).withColumn(
        "w",
        F.when(F.col("dmax") > 0, F.pow(1 - F.pow(F.abs("d") / F.col("dmax"), 3), 3)).otherwise(F.lit(1.0)),
    ).withColumn("u", F.when(F.col("dmax") > 0, F.col("d") / F.col("dmax")).otherwise(F.lit(0.0)))
    u, w, yv = F.col("u"), F.col("w"), F.col("y")
    moments = weighted.groupBy("grid_index").agg(
        F.first(gx).alias("gx"),
        F.count_if(w > 0).alias("npos"),
        F.sum(w).alias("sw"),
        *[F.sum(w * F.pow(u, k)).alias(f"m{k}") for k in range(5)],
        *[F.sum(w * w * F.pow(u, k)).alias(f"v{k}") for k in range(5)],
        *[F.sum(w * yv * F.pow(u, k)).alias(f"t{k}") for k in range(3)],
        F.sum(w * yv * yv).alias("yy"),
    )
    # 80 rows of moments: the 3x3 solves run in one small vectorized task.
    return moments.coalesce(1).mapInPandas(lambda it: (_solve_local(p) for p in it), TREND_SCHEMA)


def _basis_np(u: np.ndarray, knots: np.ndarray) -> np.ndarray:
    cols = [np.ones_like(u), u, u**2, u**3] + [np.clip(u - k, 0, None) ** 3 for k in knots]
    return np.stack(cols, axis=-1)


def _second_np(u: np.ndarray, knots: np.ndarray) -> np.ndarray:
    cols = [np.zeros_like(u), np.zeros_like(u), 2 * np.ones_like(u), 6 * u] + [
        6 * np.clip(u - k, 0, None) for k in knots
    ]
    return np.stack(cols, axis=-1)


def curvature_penalty(knots: np.ndarray) -> np.ndarray:
    """``S[i, j] = int_0^1 B_i''(u) B_j''(u) du``, exact: the integrands are piecewise
    quadratic, so two Gauss points per knot interval integrate them exactly."""
    edges = np.concatenate([[0.0], knots, [1.0]])
    g = np.array([-1.0, 1.0]) / math.sqrt(3.0)
    s = np.zeros((4 + len(knots),) * 2)
    for a, b in zip(edges[:-1], edges[1:]):
        if b <= a:
            continue
        u = (a + b) / 2 + (b - a) / 2 * g
        d2 = _second_np(u, knots)
        s += (b - a) / 2 * d2.T @ d2
    return s


def spline_trend(df: DataFrame, x: str, y: str, log10: bool = False, interior_knots: int = 6) -> DataFrame:
    """Penalized regression spline of ``y`` on ``x`` (or ``log10 x``) with a 95% band."""
    spark = df.sparkSession
    src = df.where(F.col(x) > 0) if log10 else df
    xcol = F.log10(F.col(x)) if log10 else F.col(x)
    pts = src.select(xcol.cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    n, lo, hi = pts.agg(F.count(F.lit(1)), F.min("x"), F.max("x")).first()
    if not n:
        return spark.createDataFrame([], TREND_SCHEMA)
    span = (hi - lo) or 1.0
    uq = pts.select(((F.col("x") - F.lit(lo)) / F.lit(span)).alias("u"))
    probs = [(i + 1) / (interior_knots + 1) for i in range(interior_knots)]
    knots = np.array(sorted(set(uq.agg(F.percentile_approx("u", probs, 10000)).first()[0])), dtype=float)
    knots = knots[(knots > 0) & (knots < 1)]
    u = (F.col("x") - F.lit(lo)) / F.lit(span)
    basis = [F.lit(1.0), u, u * u, u * u * u] + [F.pow(F.greatest(u - F.lit(float(k)), F.lit(0.0)), 3) for k in knots]
    p = len(basis)
    gram = pts.select(*[b.alias(f"b{i}") for i, b in enumerate(basis)], "y").agg(
        *[F.sum(F.col(f"b{i}") * F.col(f"b{j}")).alias(f"g{i}_{j}") for i in range(p) for j in range(i, p)],
        *[F.sum(F.col(f"b{i}") * F.col("y")).alias(f"c{i}") for i in range(p)],
        F.sum(F.col("y") * F.col("y")).alias("yy"),
    ).first()
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = gram[f"g{i}_{j}"]
    xty = np.array([gram[f"c{i}"] for i in range(p)])
    yy = gram["yy"]
    s = curvature_penalty(knots)
    scale = np.trace(xtx) / max(np.trace(s), 1e-300)
    best = None
    for lam in scale * np.logspace(-9, 3, 61):
        a = xtx + lam * s
        try:
            beta = np.linalg.solve(a, xty)
            edf = float(np.trace(np.linalg.solve(a, xtx)))
        except np.linalg.LinAlgError:
            continue
        rss = max(yy - 2 * beta @ xty + beta @ xtx @ beta, 0.0)
        if n - edf <= 0:
            continue
        gcv = n * rss / (n - edf) ** 2
        if best is None or gcv < best[0]:
            best = (gcv, lam, beta, edf, rss)
    grid_x = lo + np.arange(GRID) * (hi - lo) / (GRID - 1)
    if best is None:
        rows = [(i + 1, float(gx), None, None, None, None) for i, gx in enumerate(grid_x)]
        return spark.createDataFrame(rows, TREND_SCHEMA)
    _, lam, beta, edf, rss = best
    a_inv = np.linalg.inv(xtx + lam * s)
    sigma2 = rss / max(n - edf, 1.0)
    bg = _basis_np((grid_x - lo) / span, knots)
    fit = bg @ beta
    se = np.sqrt(np.maximum(sigma2 * np.einsum("ij,jk,ik->i", bg, a_inv, bg), 0.0))
    rows = [
        (i + 1, float(grid_x[i]), float(fit[i]), float(se[i]), float(fit[i] - Z95 * se[i]), float(fit[i] + Z95 * se[i]))
        for i in range(GRID)
    ]
    return spark.createDataFrame(rows, TREND_SCHEMA)


def effect_trend(df: DataFrame, x: str, y: str = "effect", log10: bool = False, small: int = 1000) -> DataFrame:
    """Local quadratic trend below ``small`` points, penalized spline otherwise."""
    src = df.where(F.col(x) > 0) if log10 else df
    n = src.where(F.col(x).isNotNull() & F.col(y).isNotNull()).count()
    if n < small:
        if log10:
            src = src.withColumn(x, F.log10(F.col(x)))
        return local_trend(src, x, y)
    return spline_trend(df, x, y, log10=log10)
