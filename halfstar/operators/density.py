"""Grouped Gaussian kernel densities on a 512-point grid.

Rows are added up in cells an eighth of a bandwidth wide. Of each cell only the moments around its
centre are kept: a series in them gives the sum of all its kernels at any grid point, exact to
the last digits of a double. So a row is read once and costs a few sums, and the work on the
grid depends on the cells that hold rows, not on the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.order_stats import BROADCAST_ROWS, exact_quantiles

GRID = 512
#: Bandwidths beyond which a kernel is below the smallest double.
CUTOFF = 40.0
#: Cells to a bandwidth, and moments kept of each. A value lies at most 1/16 of a bandwidth from
#: its cell's centre, which makes the first term left out smaller than 1e-15 within 8 bandwidths.
CELLS, MOMENTS = 8, 15
#: Cells worked on at once.
BATCH = 2_048


def base_bandwidths(df: DataFrame, x: str, group: str) -> DataFrame:
    """``(group, n, h)`` with the rule-of-thumb bandwidth ``0.9 min(sd, IQR/1.34) n^-1/5``.

    If that minimum is 0 the sd is used, then ``|x|`` (the group is then constant), then 1.
    Groups with fewer than two rows are left out.
    """
    stats = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(x).alias("sd"), F.max(F.abs(F.col(x))).alias("most")
    ).where(F.col("n") >= 2)
    q = exact_quantiles(df, x, [0.25, 0.75], [group])
    at = lambda p: F.max(F.when(F.col("p") == p, F.col("q")))
    spread = stats.join(q.groupBy(group).agg(((at(0.75) - at(0.25)) / 1.34).alias("iqr")), group)
    width = F.coalesce(*[F.nullif(c, F.lit(0.0)) for c in (F.least("sd", "iqr"), F.col("sd"), F.col("most"))], F.lit(1.0))
    return spread.select(group, "n", (0.9 * width * F.pow("n", F.lit(-0.2))).alias("h"))


def _kept(df: DataFrame, x: str, group: str) -> DataFrame:
    return df.select(F.col(group), F.col(x).cast("double").alias(x)).where(
        F.col(x).isNotNull() & F.col(group).isNotNull()
    )


def kernel_sums(u: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Sums of the kernels of cells at distances ``u`` (cells by points), in bandwidths from their centres.

    ``exp(-(u - t)^2 / 2)`` is ``exp(-u^2 / 2)`` times the sum over k of ``He_k(u) t^k / k!``, with
    the Hermite polynomials ``He_k``; the sum of ``t^k`` over a cell's rows is its k-th moment.
    """
    before, polynomial = np.zeros_like(u), np.ones_like(u)
    total = polynomial * moments[:, :1]
    for k in range(1, moments.shape[1]):
        before, polynomial = polynomial, u * polynomial - (k - 1) * before
        total += polynomial * (moments[:, k : k + 1] / math.factorial(k))
    return np.exp(-(u**2) / 2) * total


def kernel_density(
    df: DataFrame,
    x: str,
    group: str,
    adjust: float = 1.0,
    shared: bool = True,
) -> DataFrame:
    """Density per group on 512 grid points: ``(group, grid_index, x, density, n)``.

    ``shared``: every group uses the mean of the groups' base bandwidths, and the grid runs
    from ``min x - 3h`` to ``max x + 3h``. Otherwise group ``g`` uses ``adjust`` times its own
    base bandwidth and the grid spans ``[min x, max x]``.
    """
    kept = _kept(df, x, group)
    params = base_bandwidths(kept, x, group).checkpoint()
    found = params.agg(F.count("*").alias("groups"), F.avg("h").alias("h")).first()
    schema = f"{group} {dict(kept.dtypes)[group]}, grid_index int, x double, density double, n bigint"
    if not found["groups"]:
        return df.sparkSession.createDataFrame([], schema)
    params = params.withColumn("h", F.lit(found["h"]) if shared else adjust * F.col("h"))
    sent = F.broadcast(params) if found["groups"] <= BROADCAST_ROWS else params
    rows = kept.join(sent, group)
    start, stop = rows.agg(F.min(x), F.max(x)).first()
    if shared:
        start, stop = start - 3 * found["h"], stop + 3 * found["h"]
    step = (stop - start) / (GRID - 1)

    place = (F.col(x) - F.lit(start)) / F.col("h")
    rows = rows.select(group, "h", place.alias("place"), F.floor(place * CELLS).alias("cell"))
    rows = rows.select(group, "h", "cell", (F.col("place") - (F.col("cell") + 0.5) / CELLS).alias("t"))
    powers = [F.lit(1.0)]
    for _ in range(MOMENTS - 1):
        powers.append(powers[-1] * F.col("t"))
    cells = rows.groupBy(group, "h", "cell").agg(F.array(*map(F.sum, powers)).alias("moments"))

    def on_grid(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        points = step * np.arange(GRID)
        for batch in batches:
            for (name, h), own in batch.groupby([group, "h"]):
                total = np.zeros(GRID)
                for i in range(0, len(own), BATCH):
                    part = own.iloc[i : i + BATCH]
                    u = points / h - (part["cell"].to_numpy()[:, None] + 0.5) / CELLS
                    near = np.abs(u) <= CUTOFF
                    total += np.where(near, kernel_sums(np.where(near, u, 0.0), np.array(part["moments"].tolist())), 0.0).sum(0)
                yield pd.DataFrame({group: name, "grid_index": np.arange(1, GRID + 1, dtype=np.int32), "total": total})

    kind = f"{group} {dict(kept.dtypes)[group]}, grid_index int, total double"
    sums = cells.mapInPandas(on_grid, kind).groupBy(group, "grid_index").agg(F.sum("total").alias("total"))
    return sums.join(sent, group).select(
        group,
        "grid_index",
        (F.lit(start) + (F.col("grid_index") - 1).cast("double") * F.lit(step)).alias("x"),
        (F.greatest("total", F.lit(0.0)) / (math.sqrt(2 * math.pi) * F.col("n") * F.col("h"))).alias("density"),
        "n",
    )


def density_shares(densities: DataFrame, group: str) -> DataFrame:
    """Adds ``share``: each group's density over the sum of all groups' at that grid point."""
    total = F.sum("density").over(Window.partitionBy("grid_index"))
    return densities.withColumn("share", F.when(total != 0, F.col("density") / total))
