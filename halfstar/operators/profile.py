"""Profiles of the feature tables: counts, column summaries, histograms, correlations, shares.

All outputs are small, but every input scan is distributed: wide tables are unpivoted into
``(column, value)`` and aggregated per column, so one pass serves all columns, and repeated
values collapse map-side before any shuffle. Windows only ever run over aggregated rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from halfstar.functions import rating_bucket
from halfstar.operators.order_stats import exact_quantiles

SENTINEL = "(no genres listed)"


def unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value)`` rows, values as doubles, one per input row and column."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value"
    )


def distinct_counts(training: DataFrame) -> DataFrame:
    return training.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
    )


def genre_coverage(exploded: DataFrame) -> DataFrame:
    g = F.col("genre")
    return exploded.agg(
        F.count_distinct(F.when(g != SENTINEL, g)).alias("n_genres"),
        F.count_if(g == SENTINEL).alias("n_sentinel_rows"),
        F.count_if(g.isNull()).alias("n_null_rows"),
    )


def column_profile(df: DataFrame, columns: Sequence[str], exact: bool = True) -> DataFrame:
    """Per column: rows, nulls, min, quartiles, mean and max of the non-null values.

    ``exact`` quartiles interpolate linearly between order statistics without sorting any
    column as a whole; otherwise they come from a mergeable quantile sketch whose rank
    error is at most 1/10000 of the count.
    """
    long = unpivot(df, columns)
    if exact:
        # The rows are read once, for how often each value occurs; the rest works on those counts.
        counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("c")).checkpoint()
        some = F.when(F.col("value").isNotNull(), F.col("c"))
        basic = counts.groupBy("column").agg(
            F.sum("c").alias("n"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("c"))), F.lit(0)).alias("n_null"),
            F.min("value").alias("min"),
            F.try_divide(F.sum(F.col("value") * F.col("c")), F.sum(some)).alias("mean"),
            F.max("value").alias("max"),
        )
        q = exact_quantiles(counts, "value", [0.25, 0.5, 0.75], ["column"], weight="c")
        wide = q.groupBy("column").agg(
            F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q1"),
            F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("median"),
            F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q3"),
        )
        out = basic.join(wide, "column", "left")
    else:
        out = long.groupBy("column").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("value").isNull()).alias("n_null"),
            F.min("value").alias("min"),
            F.avg("value").alias("mean"),
            F.max("value").alias("max"),
            F.percentile_approx("value", [0.25, 0.5, 0.75], 10000).alias("qs"),
        ).select("*", *[F.get("qs", i).alias(name) for i, name in enumerate(("q1", "median", "q3"))])
    order = F.array(*[F.lit(c) for c in columns])
    return out.select(
        "column",
        F.col("n").cast("bigint").alias("n"),
        F.col("n_null").cast("bigint").alias("n_null"),
        "min", "q1", "median", "q3", "mean", "max",
    ).orderBy(F.array_position(order, F.col("column")))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width histograms: ``bins - 1`` widths span each column's range.

    Bin ``j`` covers ``(j w - w/2, j w + w/2]`` and is centred on ``j w``; a minimum lying
    exactly on a boundary opens the bin above it. Empty bins between the lowest and the
    highest are kept. The per-column ranges are a handful of numbers and become literals.
    """
    spark = df.sparkSession
    long = unpivot(df, columns).where(F.col("value").isNotNull())
    ranges = {r.column: (r.lo, r.hi) for r in long.groupBy("column").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
    if not ranges:
        return spark.createDataFrame([], "column string, bin_center double, n bigint")
    x = F.col("value")
    width = F.lit(None).cast("double")
    lo_col = F.lit(None).cast("double")
    for c, (lo, hi) in ranges.items():
        width = F.when(F.col("column") == c, F.lit((hi - lo) / (bins - 1))).otherwise(width)
        lo_col = F.when(F.col("column") == c, F.lit(lo)).otherwise(lo_col)
    u = x / width - 0.5
    j = F.when(width == 0, F.lit(0)).when(
        (u == F.floor(u)) & (x == lo_col), (u + 1)
    ).otherwise(F.ceil(u)).cast("bigint")
    counts = long.select("column", j.alias("j")).groupBy("column", "j").agg(F.count(F.lit(1)).alias("n"))
    grid = []
    for c, (lo, hi) in ranges.items():
        w = (hi - lo) / (bins - 1)
        if w == 0:
            grid.append((c, 0, lo))
            continue

        def index(v, first):
            t = v / w - 0.5
            return int(t + 1) if (t == math.floor(t) and first) else math.ceil(t)

        for k in range(index(lo, True), index(hi, False) + 1):
            grid.append((c, k, k * w))
    bins_df = spark.createDataFrame(grid, "column string, j bigint, bin_center double")
    return bins_df.join(counts, ["column", "j"], "left").select(
        "column", "bin_center", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair (a before b), pairwise-complete.

    Each task adds up the products of all pairs at once, of values less their column's mean, and
    Spark adds up the tasks' sums. ``r`` is NULL for fewer than two rows or a constant column;
    ``r1`` rounds it to one decimal, an exact half to even.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    one, two = np.triu_indices(len(columns), 1)
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    means = np.array([m or 0.0 for m in values.agg(*map(F.avg, columns)).first()])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # In row a and column b: what column a adds up to where column b has a value too.
        n, plain, squares, products = np.zeros((4, len(columns), len(columns)))
        low, high = np.full_like(n, np.inf), np.full_like(n, -np.inf)
        for batch in batches:
            known = np.stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns])
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - means[:, None]
            x = np.where(known, x, 0.0)
            seen = known.astype(float)
            n, plain, squares, products = n + seen @ seen.T, plain + x @ seen.T, squares + x**2 @ seen.T, products + x @ x.T
            for b, own in enumerate(known & known[:, None]):
                low[:, b] = np.minimum(low[:, b], x.min(1, initial=np.inf, where=own))
                high[:, b] = np.maximum(high[:, b], x.max(1, initial=-np.inf, where=own))
        sums = [n[one, two], products[one, two], *(m[i, j] for m in (plain, squares, low, high) for i, j in ((one, two), (two, one)))]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pairs))), *map(pa.array, sums)], ["pair", *names])

    names = ["n", "ab", "a", "b", "aa", "bb", "low_a", "low_b", "high_a", "high_b"]
    merged = [(F.min if name.startswith("low") else F.max if name.startswith("high") else F.sum)(name).alias(name) for name in names]
    totals = values.mapInArrow(add_up, "pair long, " + ", ".join(f"{name} double" for name in names)).groupBy("pair").agg(*merged)
    left = lambda products, a, b: F.col(products) - F.try_divide(F.col(a) * F.col(b), F.col("n"))
    varies = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    r = F.when(varies, F.try_divide(left("ab", "a", "b"), F.sqrt(left("aa", "a", "a")) * F.sqrt(left("bb", "b", "b"))))
    named = df.sparkSession.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "pair long, col_a string, col_b string")
    long = named.join(F.broadcast(totals.select("pair", "n", r.alias("r"))), "pair", "left").orderBy("pair")
    r = F.when((F.col("n") >= 2) & ~F.isnan("r"), F.col("r"))
    return long.select(
        "col_a", "col_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), r.alias("r"), F.bround(r, 1).alias("r1")
    )


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 100000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            return h
    raise ArithmeticError("the incomplete beta function did not converge")


def regularized_beta(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, dof: float) -> float:
    """Two-sided tail probability of Student's t: ``I_{dof/(dof+t^2)}(dof/2, 1/2)``.

    With very many degrees of freedom the logarithms in it lose digits; the tail is then that of
    a normal variable at a corrected t, which is off by a multiple of ``1 / dof^2``.
    """
    if dof > 1e6:
        z = abs(t) * (1 - 1 / (4 * dof)) / math.sqrt(1 + t * t / (2 * dof))
        return math.erfc(z / math.sqrt(2))
    return regularized_beta(dof / 2.0, 0.5, dof / (dof + t * t))


@F.pandas_udf(DoubleType())
def _t_tail(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(
        [None if pd.isna(a) or pd.isna(d) else student_t_two_sided(float(a), float(d)) for a, d in zip(t, dof)],
        dtype="float64",
    )


def correlation_tests(corr: DataFrame) -> DataFrame:
    """t statistic, two-sided p-value and 5% flag for each correlation row.

    The p-value needs the Student-t tail, which Spark SQL lacks; it is evaluated by a small
    vectorized helper over the aggregated rows only (one per column pair).
    """
    r, n = F.col("r"), F.col("n")
    ok = r.isNotNull() & (F.abs(r) != 1) & (n >= 3)
    t = F.when(ok, r * F.sqrt((n - 2) / (1 - r * r)))
    with_t = corr.select("col_a", "col_b", "n", "r", t.alias("t"))
    p = F.when(F.col("t").isNotNull(), _t_tail(F.col("t"), (F.col("n") - 2).cast("double")))
    return with_t.select("*", p.alias("p")).select(
        "col_a", "col_b", "n", "r", "t", "p", (F.col("p") < 0.05).alias("significant")
    )


def genre_ranking(stats: DataFrame) -> DataFrame:
    order = Window.orderBy(F.col("avg_rating"), F.col("genre").asc_nulls_last())
    return stats.select(
        "genre",
        "avg_rating",
        "n",
        F.bround(F.col("n"), -2).cast("bigint").alias("n_hundreds"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def shares(df: DataFrame, group: str, part: str) -> DataFrame:
    """Count per ``(group, part)`` and its share of the group's rows."""
    counts = df.groupBy(group, part).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        group, part, "n", (F.col("n") / F.sum("n").over(Window.partitionBy(group))).alias("share")
    )


def with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("rating_bucket", rating_bucket("rating"))
