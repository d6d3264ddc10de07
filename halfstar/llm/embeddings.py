"""Near-duplicate embeddings by product quantisation, confirmed by exact cosines.

A bounded sample gives the centres of coarse lists and, for what is left of a vector after its
centre is taken away, small codebooks for groups of its components. Where one level of centres
gives too few lists for the number of vectors, each list is divided by the centres of what is
left, and so on; the lists keep their size however many vectors there are. Every vector is filed
in the list of its nearest centres and looks into lists that could hold a vector within the
linking distance; of two neighbours in different lists, the one nearer to the border looks. There a table of distances to the codebook entries gives its distance to
each filed code; pairs that the code's own error cannot rule out get an exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import settled
from halfstar.llm.graph import components

#: Vectors of one label are linked from this cosine.
LINKED = 0.93
#: Vectors that the index is fitted on, at most (about; by a hash of the vector).
SAMPLE = 20_000
#: Vectors in a list on average, and centres on one level at most.
LIST, CENTRES = 2_000, 1_024
#: Groups of components with a codebook each, and its entries.
GROUPS, ENTRIES = 16, 64
#: A neighbour lies in a random direction; its step across the border between two centres is
#: taken to be so many standard deviations at most.
STEPS = 3.5
#: Vectors of one part of a list; two parts meet in a task.
PART = 4_096


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(x @ centres.T - (centres**2).sum(1) / 2, axis=1)


def centres_of(x: np.ndarray, n: int, seed: int, rounds: int = 12) -> np.ndarray:
    """``n`` centres of the rows of ``x`` (k-means; an empty one takes a random row)."""
    random = np.random.default_rng(seed)
    centres = x[random.choice(len(x), n, replace=len(x) < n)]
    for _ in range(rounds):
        own = nearest(x, centres)
        count = np.bincount(own, minlength=n)
        sums = np.stack([np.bincount(own, weights=column, minlength=n) for column in x.T], 1)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], x[random.choice(len(x), n)])
    return centres


@dataclass(frozen=True)
class Index:
    """Coarse centres by level, and for each group of components its columns and codebook.

    The centres of a level divide what those of the levels before it leave of a vector. A list
    is a choice of one centre on each level, numbered like the digits of a number.
    """

    levels: list[np.ndarray]
    columns: list[np.ndarray]
    books: list[np.ndarray]

    def centre(self, lists: np.ndarray) -> np.ndarray:
        """The sum of the centres that each list stands for."""
        total = 0.0
        for centres in reversed(self.levels):
            lists, at = np.divmod(lists, len(centres))
            total = total + centres[at]
        return total

    def file(self, x: np.ndarray, distance: float = 0.0) -> tuple[np.ndarray, list[np.ndarray]]:
        """The list of each row, and the others in which it looks for vectors within ``distance``.

        Two neighbours on different sides of a border are together no further from it than
        their step across, so one of them is within half of that, and looks. In a list that is
        not its own it looks alone, and so up to the whole step.
        """
        step = STEPS * distance / math.sqrt(x.shape[1])
        rows, lists, rest, home = np.arange(len(x)), np.zeros(len(x), np.int64), x, np.ones(len(x), bool)
        for centres in self.levels:
            square = (centres**2).sum(1)
            score = rest @ centres.T - square / 2
            best = score.argmax(1)
            apart = np.sqrt(np.maximum(square[:, None] + square - 2 * centres @ centres.T, 1e-24))
            border = (score[np.arange(len(rest)), best][:, None] - score) / apart[best]
            near = border <= np.where(home, step / 2, step)[:, None] if distance else np.zeros(score.shape, bool)
            near[np.arange(len(rest)), best] = True
            at, to = np.nonzero(near)
            rows, lists, rest, home = rows[at], lists[at] * len(centres) + to, rest[at] - centres[to], home[at] & (to == best[at])
        ends = np.searchsorted(rows[~home], np.arange(1, len(x)))
        return lists[home], np.split(lists[~home], ends)

    def encode(self, x: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the rows, and their distance to what the codes say."""
        rest = x - self.centre(own)
        codes = np.stack([nearest(rest[:, c], book) for c, book in zip(self.columns, self.books)], 1)
        error = sum(((rest[:, c] - book[codes[:, g]]) ** 2).sum(1) for g, (c, book) in enumerate(zip(self.columns, self.books)))
        return codes.astype(np.uint8), np.sqrt(error)

    def distances(self, x: np.ndarray, filed: int, codes: np.ndarray) -> np.ndarray:
        """From every row of ``x`` to every code of the list ``filed``, by table lookup."""
        rest = x - self.centre(np.array([filed]))
        total = np.zeros((len(x), len(codes)))
        for g, (c, book) in enumerate(zip(self.columns, self.books)):
            table = ((rest[:, c][:, None] - book) ** 2).sum(2)
            total += table[:, codes[:, g]]
        return np.sqrt(total)


def fit_index(vectors: np.ndarray, n_vectors: int) -> Index:
    """An index for ``n_vectors`` vectors from a sample of them (rows of length 1)."""
    levels, rest, wanted = [], vectors, n_vectors // LIST
    while wanted > 1 or not levels:
        n = max(1, min(CENTRES, wanted, len(vectors) // 8))
        levels.append(centres_of(rest, n, seed=1))
        rest = rest - levels[-1][nearest(rest, levels[-1])]
        # A sample too small for several centres cannot divide the lists further.
        wanted = math.ceil(wanted / n) if n > 1 else 1
    columns = [c for c in np.array_split(np.arange(vectors.shape[1]), GROUPS) if len(c)]
    return Index(levels, columns, [centres_of(rest[:, c], ENTRIES, seed=2) for c in columns])


def unit(values: list | None) -> np.ndarray | None:
    """The vector scaled to length 1; None for a null, empty, zero or not wholly finite one."""
    if not values or None in values:
        return None
    x = np.array(values, np.float64)
    length = np.linalg.norm(x / m) * m if np.isfinite(x).all() and (m := np.abs(x).max()) > 0 else 0.0
    return x / length if length else None


def read_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (bytes of unit length numbers) of the rows that may link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [unit(v) for v in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([None if v is None else v.tobytes() for v in found], pa.binary())],
                ["vec_id", "label", "vector"],
            )

    known = embeddings.where("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding"
    )
    return known.mapInArrow(run, "vec_id long, label string, vector binary").where("vector is not null")


def file_vectors(sets: DataFrame, index: Index, distance: float) -> DataFrame:
    """A row for each list that a vector is filed in or looks into, with its code."""
    shared = sets.sparkSession.sparkContext.broadcast(index)
    names = ["label", "set_id", "copies", "vector", "own", "probes", "code", "error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        width = fitted.levels[0].shape[1]
        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                part = batch.slice(start, 250)
                x = np.stack([np.frombuffer(v, np.float64)[:width] for v in part.column(3).to_pylist()])
                own, probes = fitted.file(x, distance)
                codes, error = fitted.encode(x, own)
                made = pa.array(own, pa.int64()), pa.array([p.tolist() for p in probes], pa.list_(pa.int64())), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)
                yield pa.RecordBatch.from_arrays([*part.columns, *made], names)

    kinds = "label string, set_id long, copies long, vector binary, own long, probes array<long>, code binary, error double"
    filed = sets.select("label", "set_id", "copies", "vector").mapInArrow(run, kinds)
    return filed.withColumn("list", F.explode(F.concat(F.array("own"), "probes")))


def count_links(filed: pd.DataFrame, index: Index, linked: float) -> pd.DataFrame:
    """Links among the vectors that meet in one task, each pair once.

    Columns: ``set_id``, ``copies``, ``vector``, ``own`` (its list), ``probes`` (the others it
    looks into), ``code``, ``error``, ``list`` (the one at hand), ``side`` (0, 1: only pairs
    across; 2: all). Returns rows (a, b, n): with b null, ``a`` has links to ``n`` vectors more;
    else a link that is needed to hold the linked ones together.
    """
    at = int(filed["list"].iloc[0])
    filed = filed.drop_duplicates("set_id").reset_index(drop=True)
    ids, copies, own, side = (filed[c].to_numpy() for c in ("set_id", "copies", "own", "side"))
    width = min(len(v) for v in filed.vector)
    x = np.stack([np.frombuffer(v[:width], np.float64) for v in filed.vector])
    home = np.flatnonzero(own == at)
    if not len(home):
        return pd.DataFrame({"a": [], "b": [], "n": []})
    codes = np.stack([np.frombuffer(c, np.uint8) for c in filed.code.iloc[home]])
    reach = math.sqrt(2 - 2 * linked) + filed.error.to_numpy()[home] + 1e-9
    # A pair that both lists would find counts in the smaller one.
    looks = {o: np.array([o in p for p in filed.probes.iloc[home]]) for o in np.unique(own[own < at])}
    n_links, links = np.zeros(len(ids), np.int64), []
    group = np.arange(len(ids))
    for start in range(0, len(ids), 256):
        rows = np.arange(start, min(start + 256, len(ids)))
        near = index.distances(x[rows], at, codes) <= reach
        some = np.flatnonzero(near.any(0))
        if not len(some):
            continue
        exact = near[:, some] & (x[rows] @ x[home[some]].T >= linked)
        for i, hits in zip(rows[exact.any(1)], exact[exact.any(1)]):
            others = home[some[hits]]
            if own[i] == at:
                others = others[others > i]
            elif own[i] < at:
                others = others[~looks[own[i]][some[hits]]]
            if side[i] != 2:
                others = others[side[others] != side[i]]
            if not len(others):
                continue
            n_links[i] += copies[others].sum()
            n_links[others] += copies[i]
            found, first = np.unique(group[others], return_index=True)
            apart = found != group[i]
            links += [(ids[i], ids[o]) for o in others[first[apart]]]
            if apart.any():
                group[np.isin(group, found)] = group[i]
    some = np.flatnonzero(n_links)
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pd.DataFrame(
        {
            "a": np.concatenate([ids[some], ends[:, 0]]),
            "b": pd.array([None] * len(some) + ends[:, 1].tolist(), "Int64"),
            "n": np.concatenate([n_links[some], np.zeros(len(ends), np.int64)]),
        }
    )


def link_embeddings(embeddings: DataFrame, linked: float = LINKED) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``embeddings``.

    Two vectors are linked if their labels are equal and their cosine is ``linked`` or more;
    every link is confirmed, and a link is missed only where a list was not searched.
    Vectors without a label, and null, zero or partly null or infinite ones, link with nothing.
    Equal vectors are compared once. Rows that repeat an id and vector are one vector; all
    rows are returned. Vectors of unequal length are compared on the shorter one's components.
    """
    known = settled(read_vectors(embeddings).distinct())
    sets = settled(known.groupBy("label", "vector").agg(F.min("vec_id").alias("set_id"), F.count("*").alias("copies")))
    n_sets = sets.count()
    share = SAMPLE / max(n_sets, 1)
    sample = sets if share >= 1 else sets.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 62)) < int(share * (1 << 62)))
    rows = [np.frombuffer(row[0], np.float64) for row in sample.select("vector").collect()]
    width = min(map(len, rows), default=1)
    index = fit_index(np.stack([row[:width] for row in rows]), n_sets) if rows else Index([np.zeros((1, 1))], [], [])
    parts = F.ceil(F.count("*") / PART).cast("int").alias("parts")
    filed = settled(file_vectors(sets, index, math.sqrt(2 - 2 * linked)))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    dealt = (
        filed.join(filed.groupBy("label", "list").agg(parts), ["label", "list"])
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("one", F.least("part", "other"))
        .withColumn("two", F.greatest("part", "other"))
        .withColumn("side", F.when(F.col("one") == F.col("two"), 2).otherwise((F.col("part") == F.col("two")).cast("int")))
    )
    shared = embeddings.sparkSession.sparkContext.broadcast(index)
    pairs = settled(
        dealt.groupBy("label", "list", "one", "two").applyInPandas(
            lambda rows: count_links(rows, shared.value, linked), "a long, b long, n long"
        )
    )
    counts = pairs.where("b is null").groupBy(F.col("a").alias("counted")).agg(F.sum("n").alias("n"))
    joined = components(pairs.where("b is not null").select("a", "b"))
    found = (
        sets.join(counts, F.col("set_id") == F.col("counted"), "left")
        .join(joined, F.col("set_id") == F.col("node"), "left")
        .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "set_id").alias("reached"))
    )
    by_id = known.join(found, ["label", "vector"]).groupBy(F.col("vec_id").alias("id")).agg(F.max("n").alias("n"), F.min("reached").alias("reached"))
    component = F.coalesce("reached", "vec_id")
    return (
        embeddings.select(F.col("vec_id").cast("long").alias("vec_id"))
        .join(by_id, F.col("vec_id") == F.col("id"), "left")
        .select(
            "vec_id",
            F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings of equal label, from a cosine of 0.93.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept``.
    """
    return link_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
