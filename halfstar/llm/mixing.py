"""Documents of several sources interleaved to target weights.

Each source's documents form blocks of equal size, dealt out in PARTS turns each. Which source
a slot belongs to is told by a binary tree over the sources: a branch with the share ``w`` of
its parent's slots has ``w * n`` of the first ``n``, rounded. So the slot of any turn follows
from its number and the source's way up the tree, with no schedule to work out or to repeat,
and the given weights hold however long the mix is.

No branch of several sources has more than two thirds of its parent's slots, unless it is a
bundle. A branch is off its share by half a turn and by its part of what its parent is off:
1.5 turns at most for a branch, 2 for a source or a bundle and 2.5 for a source within a
bundle, which is less than one block at any point of the order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from halfstar.llm.common import settled

#: Bytes of text in a block, and the turns in which it is dealt out.
BLOCK_BYTES = 1 << 16
PARTS = 3
#: What a share is rounded up from is 1 less this. At one half, common fractions would fall on the
#: edge, and an error in their last digit would give a slot to both branches or to none.
ROUND = 0.4999683
#: A source's default weight is its size to this power: below 1, small sources gain.
TEMPER = 0.7
#: Sources that one tree takes; more of them are bundled, with a tree for each bundle.
MOST_SOURCES = 2_000
#: Rows of a source that one task puts in order.
RUN = 2_000


def routes(weights: dict[str, float]) -> dict[str, list[float]]:
    """Each source's way up the tree: its branches' shares of their parents, less than 0 on the right."""
    names = sorted(weights, key=lambda name: (-weights[name], name))
    sizes = np.array([weights[name] for name in names], float)
    rest = np.append(np.cumsum(sizes[::-1])[::-1], 0.0)
    found: dict[str, list[float]] = {}
    todo: list[tuple[int, int, list[float]]] = [(0, len(names), [])] if names else []
    while todo:
        first, end, route = todo.pop()
        if end - first == 1:
            found[names[first]] = route
            continue
        total = rest[first] - rest[end]
        # The largest alone if it has a third, else the cut nearest to one half.
        cut = first + 1
        if sizes[first] < total / 3:
            cut += int(np.abs(rest[first] - rest[first + 1 : end] - total / 2).argmin())
        share = float((rest[first] - rest[cut]) / total)
        todo += [(first, cut, [share, *route]), (cut, end, [share - 1, *route])]
    return found


def slot_of(turn: Column, route: Column) -> Column:
    """The slot of a source's turn (from 0), from the source's route."""

    def up(n: Column, share: Column) -> Column:
        left = F.ceil((n + 1 - ROUND) / share) - 1
        return F.when(share > 0, left).otherwise(F.floor((n + ROUND) / -share)).cast("double")

    return F.least(F.aggregate(route, turn.cast("double"), up), F.lit(2.0**62)).cast("long")


def _routed(sources: DataFrame) -> DataFrame:
    """``source_name`` and ``route`` of every row of ``sources`` (source_name, mixed_source, weight)."""
    bundles = {r[0]: r[1] for r in sources.groupBy("mixed_source").agg(F.sum("weight")).collect()}
    outer = routes(bundles)

    def run(bundle: pd.DataFrame) -> pd.DataFrame:
        inner = routes(dict(zip(bundle["source_name"], bundle["weight"])))
        above = outer[bundle["mixed_source"].iloc[0]]
        return pd.DataFrame({"source_name": [*inner], "route": [[*route, *above] for route in inner.values()]})

    return sources.groupBy("mixed_source").applyInPandas(run, "source_name string, route array<double>")


def mix_sources(
    documents: DataFrame, weights: dict[str, float] | None = None, block_bytes: int = BLOCK_BYTES, size: Column | None = None
) -> DataFrame:
    """Every row of ``documents`` with its place in the mix.

    Returns ``document`` (the row as it came, a struct), ``mixed_source`` (the source, or its
    bundle where there are more than MOST_SOURCES), ``size`` (bytes of text), ``block`` (within the source), ``slot`` (sort by it, then by ``before``), ``before``
    (bytes of the source ahead of the row) and ``balanced``: whether all sources still had
    blocks at that slot, up to where the weights hold. Later slots keep the weights of the
    sources that are left. No row is dropped or repeated. A null source is one of its own,
    named ''; a null text has size 0. ``weights`` maps sources to target weights above 0, in any unit;
    a source without one gets the least that is given, and without any the weight is the
    source's size to the power TEMPER. ``size`` replaces the bytes of ``text``, where that
    column is not there.
    """
    if weights and not all(0 < w < float("inf") for w in weights.values()):
        raise ValueError("every weight must be above 0 and finite; leave a source's documents out to give it none")
    size = F.coalesce(F.octet_length("text") if size is None else size, F.lit(0)).cast("long")
    rows = documents.select(
        F.struct(*(documents[c] for c in documents.columns)).alias("document"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source_name"),
        size.alias("size"),
        F.pmod(F.xxhash64("doc_id", size), F.lit(2**31)).alias("place"),
    )
    session = documents.sparkSession
    sources = settled(rows.groupBy("source_name").agg(F.sum("size").alias("total"), F.count("*").alias("n")))
    n_sources, n_rows = sources.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    bundle = F.pmod(F.xxhash64("source_name"), F.lit(MOST_SOURCES)).cast("string")
    weight = F.pow(F.greatest("total", F.lit(1)), F.lit(TEMPER))
    weighted = sources
    if weights:
        given = session.createDataFrame([(k, float(v)) for k, v in weights.items()], "source_name string, given double")
        weighted, weight = sources.join(given, "source_name", "left"), F.coalesce("given", F.lit(float(min(weights.values()))))
    weighted = weighted.select(
        "source_name", "total", (F.col("source_name") if n_sources <= MOST_SOURCES else bundle).alias("mixed_source"), weight.alias("weight")
    )
    shares = settled(_routed(weighted).join(weighted.drop("weight"), "source_name"))
    turn_bytes = block_bytes / PARTS
    last = F.floor(F.greatest(F.col("total") - 1, F.lit(0)) / turn_bytes)
    balanced = shares.agg(F.min(slot_of(last, F.col("route")))).first()[0] or 0

    # Runs of a source follow each other in the order of ``place``; each is put in order by one task.
    runs = max(n_rows // RUN, 1)
    rows = rows.withColumn("run", F.floor(F.col("place") * runs / 2**31))
    ahead = Window.partitionBy("source_name").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("source_name", "run").agg(F.sum("size").alias("bytes"))
        .select("source_name", "run", F.coalesce(F.sum("bytes").over(ahead), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("source_name", "run").orderBy("place", "document.doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("source_name", "mixed_source", "route")
    return (
        rows.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts, ["source_name", "run"])
        .withColumn("before", F.col("start") + F.col("within"))
        .withColumn("block", F.floor(F.col("before") / block_bytes))
        .join(F.broadcast(shares) if n_sources <= MOST_SOURCES else shares, "source_name")
        .withColumn("slot", slot_of(F.floor(F.col("before") / turn_bytes), F.col("route")))
        .select("document", "mixed_source", "size", "block", "slot", "before", (F.col("slot") <= balanced).alias("balanced"))
    )


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The documents alone, sorted into the order of the mix."""
    return mixed.orderBy("slot", "before").select("document.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources, in its order.

    Returns ``doc_id``, ``source``, ``n_bytes``, ``block``, ``slot`` and ``balanced``.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = documents.select("doc_id", "source", F.octet_length("text").alias("n_bytes"))
    mixed = mix_sources(sized, size=F.col("n_bytes"))
    return mixed.orderBy("slot", "before").select(
        "document.doc_id", "document.source", F.col("size").alias("n_bytes"), "block", "slot", "balanced"
    )
