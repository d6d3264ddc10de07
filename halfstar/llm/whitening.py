"""Whitened embeddings: components without correlation and with equal variance.

Vectors are rounded to a grid, so that repeats and near-repeats become equal and sums are exact.
Each distinct vector is kept once with its multiplicity, which weighs it in the fit or not. Its
covariance is added up from matrix products of centred vectors; its eigenvectors whiten each
distinct vector once, and the result is joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import settled

#: Steps of the grid from one whole number to the next, and the number that zero becomes.
STEPS, ZERO = 64, 1_000_000
#: Entries beyond this are moved to it, so that whole numbers hold them.
LARGEST = float(1 << 40)
COMPONENTS = 16
#: A vector with at least this share of all rows is joined by broadcast; there are at most as many as it goes into 1.
FREQUENT = 0.001
#: Vectors multiplied at once.
BATCH = 4_096


def on_grid(vector: Column) -> Column:
    """Each entry as a whole number of steps; null if the vector or an entry is null or not finite."""
    entry = lambda c: c.cast("double")
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(entry(c)) < float("inf"), F.lit(False)))
    step = lambda c: F.floor(F.greatest(F.least(entry(c) * STEPS, F.lit(LARGEST)), F.lit(-LARGEST))) + ZERO
    return F.when(finite, F.transform(vector, step))


def _matrices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            part = batch.slice(start, BATCH)
            values = part.column(part.schema.get_field_index(column))
            yield part, values.flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def covariance(vectors: DataFrame, column: str, centre: np.ndarray, total: float) -> np.ndarray:
    """Weighted covariance of an array column around ``centre``; ``vectors`` also has ``weight``, which adds up to ``total``.

    A task gives one matrix, whatever the number of its vectors; Spark adds them up cell by cell.
    """
    size = len(centre)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((size, size))
        for part, x in _matrices(batches, column):
            off = x - centre
            found += (off * part.column(1).to_numpy()[:, None]).T @ off
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(found.ravel())], ["cell", "total"])

    cells = vectors.select(column, F.col("weight").cast("double")).mapInArrow(products, "cell int, total double")
    found = np.zeros(size * size)
    for row in cells.groupBy("cell").agg(F.sum("total").alias("total")).collect():
        found[row["cell"]] = row["total"]
    return found.reshape(size, size) / total


@dataclass(frozen=True)
class Whitening:
    """Number and sums of the fitted vectors, unit eigenvectors as columns, and their eigenvalues and shares."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The leading components of ``x``, each row counting ``weight`` times; None without rows.

    Components without variance are left out, so there may be fewer than asked for.
    """
    sums = distinct.select("weight", F.posexplode("x").alias("at", "value")).groupBy("at")
    sums = sums.agg(F.sum(F.col("value") * F.col("weight")).alias("total"), F.sum("weight").alias("n")).orderBy("at").collect()
    if not sums:
        return None
    n, totals = sums[0]["n"], np.array([r["total"] for r in sums], np.int64)
    spread = covariance(distinct, "x", totals / n, n)
    values, vectors = np.linalg.eigh(spread)
    order = np.argsort(-values)[:components]
    order = order[values[order] > max(values[-1], 0) * len(values) * np.finfo(float).eps]
    return Whitening(n, totals, vectors[:, order], values[order], values[order] / max(np.trace(spread), np.finfo(float).tiny))


def whiten(distinct: DataFrame, fitted: Whitening) -> DataFrame:
    """``distinct`` without ``x``, with ``whitened`` (an array) and ``deviation``.

    ``deviation`` is the sum of ``(n * x - sums) ** 2``, exact; null if it exceeds a long.
    """
    others = [c for c in distinct.columns if c != "x"]
    kinds = ", ".join(f"{c} {distinct.schema[c].dataType.simpleString()}" for c in others)
    scaled = fitted.directions / np.sqrt(fitted.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, "x"):
            whitened = (x - fitted.sums / fitted.n) @ scaled
            rough = ((x - fitted.sums / fitted.n) ** 2).sum(1) * float(fitted.n) ** 2
            off = x.astype(object if rough.max() > 2.0**62 else np.int64) * fitted.n - fitted.sums
            deviation = [int(d) if d < 1 << 63 else None for d in (off**2).sum(1)]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in others), pa.array([*whitened], pa.list_(pa.float64())), pa.array(deviation, pa.int64())], [*others, "whitened", "deviation"]
            )

    return distinct.select(*others, "x").mapInArrow(project, f"{kinds}, whitened array<double>, deviation long")


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS, weigh_repeats: bool = False) -> DataFrame:
    """Whitened components of the rows of ``embeddings`` (``vec_id``, ``embedding``).

    With ``weigh_repeats`` a vector counts in the fit as often as it occurs, otherwise once. Rows
    are kept as they are, with null and repeated ids, but for those without a finite vector and
    those whose vector is empty or has another length than most (the longest on a tie); they have
    no place in the fit either. Returns per row and component: ``vec_id``, ``component`` from 1 by
    falling variance, ``n`` (vectors fitted), ``deviation``, ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error`` (how far the covariance of the whitened vectors
    is from the identity at most). No rows if all vectors are equal. Other columns are not read.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = embeddings.select(F.col("vec_id").cast("long"), on_grid(F.col("embedding")).alias("x")).where("size(x) > 0")
    # Two hashes stand for the vector in the join, so that only they move with the rows.
    rows = rows.withColumns({"a": F.xxhash64("x"), "b": F.xxhash64(F.lit(1), "x")})
    counted = settled(rows.groupBy("x", "a", "b").agg(F.count("*").alias("copies")))
    lengths = counted.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows")).orderBy(F.desc("rows"), F.desc("length")).first()
    if lengths is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    distinct = counted.where(F.size("x") == lengths["length"]).withColumn("weight", F.col("copies") if weigh_repeats else F.lit(1).cast("long"))
    fitted = fit_whitening(distinct, components)
    if not len(fitted.variances):
        return embeddings.sparkSession.createDataFrame([], schema)
    done = settled(whiten(distinct, fitted))
    size = len(fitted.variances)
    error = float(np.abs(covariance(done, "whitened", np.zeros(size), fitted.n) - np.eye(size)).max())

    keys, out = rows.select("vec_id", "a", "b"), done.select("a", "b", "copies", "whitened", "deviation")
    often = F.col("copies") >= FREQUENT * lengths["rows"]
    frequent = F.broadcast(out.where(often))  # at most 1 / FREQUENT rows
    joined = keys.join(frequent, ["a", "b"]).union(keys.join(frequent.select("a", "b"), ["a", "b"], "left_anti").join(out.where(~often), ["a", "b"]))
    explained = F.array(*map(F.lit, fitted.explained.tolist()))
    return joined.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen leading whitened components of all embeddings of a folder, each distinct vector fitted once."""
    return whiten_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
