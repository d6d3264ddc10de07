"""Exact order statistics without gathering a group into one task.

``kth_rows`` finds, per group, the row at a given position of a total order. It never sorts a
whole group: it counts the rows in equal parts of the group's value range, keeps the part that
holds the wanted position, and counts again within it until few rows are left, which are then
sorted. ``exact_quantiles`` builds linearly interpolated quantiles on top of it after collapsing
repeated values into counts, so a value held by a third of all rows costs one row.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL = "__all_rows"
#: Parts into which a pass cuts a range; a task ranks this many counts at once.
PARTS = 4_096
#: Rows that a task may sort.
SORTED_ROWS = 50_000
#: Rows of a table that may be sent to every task.
BROADCAST_ROWS = 100_000


def _plain(x: Column) -> Column:
    """Half of ``x``, as the width of a range may exceed the largest double."""
    return x / 2


def _logarithmic(x: Column) -> Column:
    """A number that rises with ``x`` and spreads values of very unlike size; logarithms of doubles lie within 800."""
    return F.when(x == 0, 0.0).otherwise(F.signum(x) * (F.log(F.abs(x)) + 800))


def _with_group(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn(ALL, F.lit(0)), [ALL]


def kth_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    ranks: DataFrame,
    proxy: Column | None = None,
    weight: str | None = None,
    bounds: tuple[float, float] | None = None,
    parts: int = PARTS,
    sorted_rows: int = SORTED_ROWS,
) -> DataFrame:
    """Rows at 1-based positions ``k`` of the order ``order`` within each group.

    ``ranks`` holds ``(*by, k)``. With ``weight``, row ``i`` occupies ``weight`` consecutive
    positions. ``proxy`` is a number that never decreases along ``order`` (default: the first
    order column). A pass narrows the range around each position to one of ``parts`` parts; no
    task sorts more than ``sorted_rows`` rows, or those that share one value of ``proxy``. Give
    ``bounds`` if all proxies are known to lie between them; else a pass finds them.
    ``df`` is read once per pass, so give a materialized table. Groups whose key is null are
    left out. Returns ``(*by, k, *order, *weight)`` with one row per wanted position that exists.
    """
    df, keys = _with_group(df, by)
    if not by:
        ranks = ranks.withColumn(ALL, F.lit(0))
    w = F.col(weight) if weight else F.lit(1).cast("bigint")
    p = (proxy if proxy is not None else F.col(order[0])).cast("double")
    rows = df.select(*keys, *order, w.alias("__w"), p.alias("__p"))
    size = [F.count("*").alias("__rows"), F.sum("__w").alias("__held"), F.min("__p").alias("__lo"), F.max("__p").alias("__hi")]

    # Each wanted position, the range of values it lies in, and the positions before that range.
    if bounds:
        known = [F.lit(None).cast("bigint").alias("__rows"), F.lit(None).cast("bigint").alias("__held"), *(F.lit(float(b)).alias(c) for b, c in zip(bounds, ("__lo", "__hi")))]
        spans = ranks.select(*keys, "k", *known)
    else:
        spans = ranks.select(*keys, "k").join(rows.groupBy(*keys).agg(*size), keys)
    spans = spans.withColumn("__before", F.lit(0).cast("bigint")).where("k >= 1 and (__held is null or k <= __held)").checkpoint()
    wide = (F.col("__lo") < F.col("__hi")) & (F.coalesce("__rows", F.lit(sorted_rows + 1)) > sorted_rows)
    for scale in itertools.cycle((_plain, _logarithmic)):
        state = spans.agg(F.count("*").alias("all"), F.count_if(wide).alias("wide")).first()
        sent = F.broadcast if state["all"] <= BROADCAST_ROWS else lambda table: table
        if not state["wide"]:
            break
        inside = rows.join(sent(spans.where(wide).select(*keys, "__lo", "__hi").distinct()), keys).where("__p between __lo and __hi")
        # The ends of a range never share a part, so every pass narrows it.
        at, low, high = (scale(F.col(c)) for c in ("__p", "__lo", "__hi"))
        share = (at - low) / F.greatest(high - low, F.lit(5e-324))
        part = F.when(F.col("__p") == F.col("__hi"), parts - 1).otherwise(F.floor(F.least(share, F.lit(1.0)) * (parts - 2))).cast("int")
        found = inside.select(*keys, F.col("__lo").alias("__from"), part.alias("__part"), "__w", "__p").groupBy(*keys, "__from", "__part").agg(*size)
        earlier = Window.partitionBy(*keys, "__from").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
        found = found.withColumn("__more", F.coalesce(F.sum("__held").over(earlier), F.lit(0))).drop("__part")
        old = spans.where(wide).select(*keys, "k", F.col("__lo").alias("__from"), "__before")
        narrowed = found.join(sent(old), [*keys, "__from"]).withColumn("__before", F.col("__before") + F.col("__more"))
        narrowed = narrowed.where((F.col("k") > F.col("__before")) & (F.col("k") <= F.col("__before") + F.col("__held")))
        spans = spans.where(~wide).unionByName(narrowed.select(*spans.columns)).checkpoint()

    near = rows.join(sent(spans.select(*keys, "__lo", "__hi", "__before").distinct()), keys).where("__p between __lo and __hi")
    upto = Window.partitionBy(*keys, "__lo").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = near.withColumn("__end", F.col("__before") + F.sum("__w").over(upto)).drop("__before", "__hi")
    hit = placed.join(sent(spans.select(*keys, "k", "__lo")), [*keys, "__lo"])
    hit = hit.where((F.col("k") > F.col("__end") - F.col("__w")) & (F.col("k") <= F.col("__end")))
    return hit.select(*by, "k", *order, *([F.col("__w").alias(weight)] if weight else []))


def exact_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group, exact.

    With ``weight``, a row stands for that many equal ones. The values are counted once and
    the counts written, as the search reads them several times.

    With ``n`` non-null values sorted as ``v_1..v_n`` and ``h = (n - 1) p``, the quantile is
    ``v_lo + (h - floor h)(v_hi - v_lo)`` where ``lo = floor(h) + 1`` and ``hi = ceil(h) + 1``
    (so 1, 2, 3, 4 give 1.75, 2.5, 3.25). Returns ``(*by, p, n, q)``.
    """
    keys = list(by)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("__c"))
        .withColumn(value, F.col(value).cast("double"))
        .checkpoint()
    )
    sizes = counts.groupBy(*keys).agg(F.sum("__c").alias("n"))
    h = (F.col("n") - 1) * F.col("p")
    wanted = sizes.select(
        *keys, "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    ).select(
        *keys,
        "n",
        "p",
        (F.floor(h) + 1).cast("bigint").alias("lo"),
        (F.ceil(h) + 1).cast("bigint").alias("hi"),
        (h - F.floor(h)).alias("frac"),
    )
    ranks = wanted.select(*keys, F.explode(F.array("lo", "hi")).alias("k")).distinct()
    values = kth_rows(counts, keys, [value], ranks, weight="__c").select(*keys, "k", value)
    lo = values.select(*keys, F.col("k").alias("lo"), F.col(value).alias("v_lo"))
    hi = values.select(*keys, F.col("k").alias("hi"), F.col(value).alias("v_hi"))
    return (
        wanted.join(lo, [*keys, "lo"])
        .join(hi, [*keys, "hi"])
        .select(
            *keys,
            "p",
            "n",
            (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("q"),
        )
    )
