"""Repeatable stratified hold-outs.

Rows are stratified by the quartiles of the rating and ordered within a stratum by the MD5 of
``'<seed>:<user_id>:<movie_id>'``; the first ``ceil(p * n)`` rows of each stratum are held
out. The order depends only on the ids, so the split is the same whatever the partitioning
or row order. Working out MD5s takes longer than all else that is done with the rows. They are spread
evenly, so it is known within narrow limits how far the held-out rows reach. One pass keeps all rows up
to there, and the quota boundary is found among them: no stratum is ever sorted as a whole, and the
other rows are told by a handful of literal thresholds.

A hold-out then drops cold rows: a held-out row is kept for scoring only if its movie and
its user each also occur outside the hold-out (two separate checks). ``cold="return"``
gives cold rows back to the training side; ``cold="drop"`` discards them.
"""

from __future__ import annotations

import itertools
import math
from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions import seeded_order_key
from halfstar.operators.order_stats import exact_quantiles, kth_rows

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
#: Hex digits by which the rows of a stratum are counted.
DIGITS = 3
#: Standard deviations from its expected place within which a quota's boundary is looked for first.
DEVIATIONS = 6


def stratum_breaks(df: DataFrame, label: str = "rating") -> list[float]:
    """Distinct 0, 25, 50, 75 and 100% quantiles of ``label``, ascending."""
    rows = exact_quantiles(df, label, QUARTILES).collect()
    return sorted({r.q for r in rows})


def stratum_column(breaks: list[float], label: str = "rating") -> Column:
    """Stratum j holds values in (b_j, b_j+1]; the lowest break belongs to stratum 1."""
    below = sum((F.col(label) > F.lit(b)).cast("int") for b in breaks) if breaks else F.lit(0)
    return F.greatest(F.lit(1), below).cast("int")


def quota(n: int, p: float) -> int:
    """``ceil(p * n)`` in decimal arithmetic, so 0.1 * 30 is 3, not 4."""
    return int((Decimal(str(p)) * n).to_integral_value(rounding=ROUND_CEILING))


def _order_proxy(key: Column) -> Column:
    # The first 13 hex digits (52 bits) as a number; it never decreases along the hex order.
    return F.conv(F.substring(key, 1, 13), 16, 10).cast("double")


def stratified_sample(
    df: DataFrame,
    p: float,
    seed: int,
    label: str = "rating",
    user: str = "user_id",
    item: str = "movie_id",
) -> DataFrame:
    """Adds ``stratum`` and ``held_out``: exactly ``ceil(p * n)`` rows per stratum held out.

    ``df`` must have one row per ``(user, item)``; pass a materialized table, since it is
    scanned a few times. The held-out rows are written, so to read them alone takes no look at ``df``.
    """
    breaks = stratum_breaks(df, label)
    rows = df.withColumn("stratum", stratum_column(breaks, label))
    keyed = rows.withColumn("__key", seeded_order_key(seed, user, item))
    sizes = {r.stratum: r["count"] for r in rows.groupBy("stratum").count().collect()}
    first, counts = _first_rows(keyed, sizes, p)
    start = F.substring("__key", 1, DIGITS)
    near, ranks = F.lit(False), []
    for stratum, own in itertools.groupby(counts, key=lambda r: r.stratum):
        left = quota(sizes[stratum], p)
        for r in own if left > 0 else []:
            if left <= r["count"]:
                near = near | ((F.col("stratum") == stratum) & (start == r.start))
                ranks.append((stratum, left))
                break
            left -= r["count"]
    ranks = df.sparkSession.createDataFrame(ranks, "stratum int, k bigint")
    closest = first.where(near).select("stratum", "__key", user, item).checkpoint()
    cut = kth_rows(closest, ["stratum"], ["__key", user, item], ranks, proxy=_order_proxy(F.col("__key"))).collect()
    # Held out: rows at or before the stratum's boundary row in (key, user, item) order.
    held = F.lit(False)
    types = dict(keyed.dtypes)
    row = F.struct(F.col("__key"), F.col(user), F.col(item))
    for c in cut:
        bound = F.struct(
            F.lit(c["__key"]),
            F.lit(c[user]).cast(types[user]),
            F.lit(c[item]).cast(types[item]),
        )
        held = F.when(F.col("stratum") == c.stratum, row <= bound).otherwise(held)
    sides = [side.withColumn("held_out", F.lit(is_held)).drop("__key") for side, is_held in ((first.where(held), True), (keyed.where(~held), False))]
    return sides[0].unionByName(sides[1])


def _first_rows(keyed: DataFrame, sizes: dict[int, int], p: float) -> tuple[DataFrame, list]:
    """The first rows of each stratum, at least the share ``p`` of it, and their counts by stratum and first digits."""
    deviations = DEVIATIONS
    while True:
        ends = {s: math.ceil(16**DIGITS * (p + deviations * math.sqrt(p * (1 - p) / n))) for s, n in sizes.items()}
        is_first = F.lit(False)
        for s, end in ends.items():
            # No key is above a "g".
            is_first = F.when(F.col("stratum") == s, F.col("__key") < (f"{end:0{DIGITS}x}" if end < 16**DIGITS else "g")).otherwise(is_first)
        first = keyed.where(is_first).checkpoint()
        counts = first.groupBy("stratum", F.substring("__key", 1, DIGITS).alias("start")).count().orderBy("stratum", "start").collect()
        found = dict.fromkeys(sizes, 0)
        for r in counts:
            found[r.stratum] += r["count"]
        if all(found[s] >= quota(n, p) for s, n in sizes.items()):
            return first, counts
        # Rows that share a key can lie further off.
        deviations = 4 * deviations + 1


def mark_warm(
    sampled: DataFrame, user: str = "user_id", item: str = "movie_id", rows: DataFrame | None = None
) -> DataFrame:
    """Adds ``user_seen`` and ``item_seen``: whether the id occurs among rows not held out.

    Both are NULL-free booleans. An id is seen if it has more rows than held-out ones, so only the
    few held-out rows are joined. The ids are counted in ``rows``, those that were sampled, so the
    order of all rows is not worked out once more for each id.
    """
    rows = sampled if rows is None else rows
    held = sampled.where(F.col("held_out")).withColumn("held_out", F.lit(True))
    flagged = held
    for key, seen in ((item, "item_seen"), (user, "user_seen")):
        out = held.groupBy(key).agg(F.count("*").alias("__out"))
        ids = rows.groupBy(key).agg(F.count("*").alias("__all")).join(out, key).where("__all > __out")
        flagged = flagged.join(ids.select(key, F.lit(True).alias(seen)), key, "left").withColumn(seen, F.coalesce(seen, F.lit(False)))
    rest = sampled.where(~F.col("held_out")).withColumns({"held_out": F.lit(False), "user_seen": F.lit(True), "item_seen": F.lit(True)})
    return rest.unionByName(flagged.select(*rest.columns))


def holdout(
    df: DataFrame,
    p: float,
    seed: int,
    cold: str,
    names: tuple[str, str] = ("training", "validation"),
    label: str = "rating",
    user: str = "user_id",
    item: str = "movie_id",
) -> DataFrame:
    """Splits rows into ``names[0]`` and ``names[1]`` with a ``split`` column.

    Held-out rows whose user and item are both warm form ``names[1]``. With
    ``cold="return"`` the cold held-out rows join ``names[0]``, so no row is lost; with
    ``cold="drop"`` they are removed.
    """
    if cold not in ("return", "drop"):
        raise ValueError("cold must be 'return' or 'drop'")
    marked = mark_warm(stratified_sample(df, p, seed, label, user, item), user, item, df)
    warm = F.col("held_out") & F.col("user_seen") & F.col("item_seen")
    out = marked.withColumn("split", F.when(warm, names[1]).otherwise(names[0]))
    if cold == "drop":
        out = out.where(~F.col("held_out") | warm)
    return out


def cold_rows(marked: DataFrame) -> DataFrame:
    """Held-out rows with an unseen user or item, and which side is unseen."""
    return marked.where(F.col("held_out") & ~(F.col("user_seen") & F.col("item_seen"))).select(
        "*",
        (~F.col("user_seen")).alias("user_unseen"),
        (~F.col("item_seen")).alias("movie_unseen"),
    )
