"""Matrix factorization by alternating least squares.

A rating is modelled as ``mu + b_user + b_movie + p_user . q_movie``: the mean, one shrunken
bias per user and per movie, and a few latent factors each. The biases are the first two
stages of the additive model with a fixed penalty, and the factors are learned from what they
leave. Without the bias terms, factors alone fit this kind of sparse, heavy-tailed log worse
than the mean does.

Ratings lie in blocks by user, and movies are dealt into parts. In a pass every block gets the
factors of the movies that its users rated, solves its users' factors for them and sends each part
what its movies' equations need; the part solves them and sends the movies' factors back to the
blocks that use them. A block adds up a movie's equations where it has many ratings of it and sends
the users' factors where it has few, whichever is shorter; the larger the blocks, the less there is
to send. The blocks stay where they are from pass to pass, one to a task. So the ratings of one movie
never meet in one task, what is sent grows no faster than the ratings, and neither users nor movies
pass through the driver. Predictions are computed from the factor tables with built-in array functions, so a
written model can be scored without a fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BIAS_PENALTY = 5.0
#: Ratings of a block times the rank, about; the ratings of one user stay together.
BLOCK_NUMBERS = 40_000_000
#: Ratings for which a block of its own pays, while there are cores without one.
LEAST_ROWS = 25_000
#: The ratings of some users, in the order of the users; ``movie`` is a rating's place among the block's movies, which lie part by part.
BLOCKS = "block long, users binary, bias binary, n_rated binary, movies binary, parts binary, movie binary, y binary"
#: What a block knows of a part's movies: summed equations of those with many ratings, single ratings of the others.
EQUATIONS = "part long, block long, movies binary, n_ratings binary, summed binary, single binary"
#: The factors of a part's movies in the order in which ``block`` has them; without a block, those of all its ``movies``.
SENT = "part long, block long, movies binary, q binary"
#: Passes between two checkpoints.
PASSES_AT_ONCE = 5
#: Users that are compared with movies, and ratings whose equations are set up, at once.
USERS_AT_ONCE = 4_096
RATINGS_AT_ONCE = 50_000
#: Movies whose factors are sent to every task together: some 50 MB at rank 10.
MOVIES_AT_ONCE = 500_000


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v * v))


@dataclass
class FactorModel:
    """Learned model: ``mu`` and ``users``/``items`` as ``(id, bias, factors array<double>)``."""

    mu: float
    users: DataFrame
    items: DataFrame

    def factor_rows(self) -> DataFrame:
        """``(kind, id, factors)`` with kind ``'user'`` or ``'movie'``."""
        return self.users.select(F.lit("user").alias("kind"), "id", "factors").unionByName(
            self.items.select(F.lit("movie").alias("kind"), "id", "factors")
        )

    def predict(self, rows: DataFrame, user: str = "user_id", item: str = "movie_id") -> DataFrame:
        """``rows`` plus ``pred``: mean, both biases and the factors' dot product.

        NULL when the user or the movie has no factors.
        """
        u = self.users.select(F.col("id").alias(user), F.col("bias").alias("__ub"), F.col("factors").alias("__uf"))
        i = self.items.select(F.col("id").alias(item), F.col("bias").alias("__ib"), F.col("factors").alias("__if"))
        score = F.lit(self.mu) + F.col("__ub") + F.col("__ib") + dot(F.col("__uf"), F.col("__if"))
        return (
            rows.join(u, user, "left")
            .join(i, item, "left")
            .withColumn("pred", score)
            .drop("__ub", "__uf", "__ib", "__if")
        )


def rating_blocks(rows: DataFrame, bias_penalty: float) -> DataFrame:
    """Rows ``(block, user, movie, part, y)`` packed into one row of BLOCKS per block; the users' biases are taken from ``y``."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("user", kind="stable")
        users, first, n_rated = np.unique(rows["user"].to_numpy(np.int64), return_index=True, return_counts=True)
        y = rows["y"].to_numpy(float)
        bias = np.add.reduceat(y, first) / (n_rated + bias_penalty)
        movies, place, movie = np.unique(rows["movie"].to_numpy(np.int64), return_index=True, return_inverse=True)
        parts = rows["part"].to_numpy(np.int32)[place]
        order = np.argsort(parts, kind="stable")
        packed = users, bias, n_rated.astype(np.int32), movies[order], parts[order], np.argsort(order)[movie].astype(np.int32), (y - np.repeat(bias, n_rated)).astype(np.float32)
        return pd.DataFrame([[rows["block"].iloc[0], *(p.tobytes() for p in packed)]], columns=["block", "users", "bias", "n_rated", "movies", "parts", "movie", "y"])

    return rows.groupBy("block").applyInPandas(pack, BLOCKS)


def one_to_a_task(spark: SparkSession, n: int) -> list[int]:
    """``n`` numbers that fall into different ones of ``n`` partitions by hash."""
    partition = F.pmod(F.hash("id"), F.lit(n))
    return [r["id"] for r in spark.range(64 * n).groupBy(partition).agg(F.min("id").alias("id")).collect()]


def checkpoint_in_place(df: DataFrame) -> DataFrame:
    """A checkpoint that Spark knows to be partitioned as ``df`` is, which it forgets of adaptive plans."""
    setting = "spark.sql.adaptive.enabled"
    before = df.sparkSession.conf.get(setting)
    df.sparkSession.conf.set(setting, "false")
    try:
        return df.checkpoint()
    finally:
        df.sparkSession.conf.set(setting, before)


def with_equal_numbers(n_ratings: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Users or movies that have equally many ratings, whose equations have one shape, and a row of places of each one's ratings."""
    first = np.cumsum(n_ratings) - n_ratings
    by_number = np.argsort(n_ratings, kind="stable")
    for alike in np.split(by_number, np.flatnonzero(np.diff(n_ratings[by_number])) + 1):
        n = int(n_ratings[alike[0]]) if len(alike) else 0
        for some in np.array_split(alike, len(alike) * n // RATINGS_AT_ONCE + 1) if n else []:
            yield some, first[some][:, None] + np.arange(n)


def solve_users(block, sent: pd.DataFrame, rank: int, reg: float) -> np.ndarray:
    """The factors of a block's users that fit the movie factors ``sent`` to it best."""
    q = np.frombuffer(b"".join(sent.sort_values("part")["q"]), np.float32).reshape(-1, rank).astype(float)
    n_rated, movie, y = np.frombuffer(block.n_rated, np.int32), np.frombuffer(block.movie, np.int32), np.frombuffer(block.y, np.float32)
    p = np.zeros((len(n_rated), rank))
    for some, rows in with_equal_numbers(n_rated):
        seen, left, n = q[movie[rows]], y[rows][:, :, None].astype(float), rows.shape[1]
        turned = seen.transpose(0, 2, 1)
        # With fewer ratings than factors, one equation for each rating gives the same factors.
        if n < rank and reg > 0:
            found = turned @ np.linalg.solve(seen @ turned + reg * n * np.eye(n), left)
        else:
            found = np.linalg.solve(turned @ seen + reg * n * np.eye(rank), turned @ left)
        p[some] = found[:, :, 0]
    return p


def sum_equations(ratings: np.ndarray, n_ratings: np.ndarray) -> np.ndarray:
    """Per movie the sums of its users' products and of their factors times ``y``.

    ``ratings`` has the users' factors and ``y`` of ``n_ratings`` ratings of each movie, one movie after the other.
    """
    rank = ratings.shape[1] - 1
    upper = np.triu_indices(rank)
    total = np.zeros((len(n_ratings), len(upper[0]) + rank))
    for some, rows in with_equal_numbers(n_ratings):
        own = ratings[rows].astype(float)
        products = own.transpose(0, 2, 1) @ own
        total[some] = np.hstack([products[:, upper[0], upper[1]], products[:, :rank, rank]])
    return total


def are_many(n_ratings: np.ndarray, rank: int) -> np.ndarray:
    """Whether the sums of a movie's equations are shorter than its ratings with their users' factors."""
    return n_ratings * (rank + 1) > rank * (rank + 3) // 2


def block_equations(block: pd.DataFrame, sent: pd.DataFrame, rank: int, reg: float) -> pd.DataFrame:
    """Rows of EQUATIONS of a block, once its users' factors fit the movie factors ``sent`` to it."""
    block = block.iloc[0]
    ratings = np.pad(solve_users(block, sent, rank, reg).astype(np.float32), [(0, 0), (0, 1)])
    movies, parts, movie = np.frombuffer(block.movies, np.int64), np.frombuffer(block.parts, np.int32), np.frombuffer(block.movie, np.int32)
    # Ratings in the order of their movies, so that each movie's lie in one stretch. Numbers sort faster than their places.
    order = np.sort(movie.astype(np.int64) << 32 | np.arange(len(movie))) & 0xFFFFFFFF
    ratings = ratings[np.repeat(np.arange(len(ratings)), np.frombuffer(block.n_rated, np.int32))[order]]
    ratings[:, -1] = np.frombuffer(block.y, np.float32)[order]
    n_ratings = np.bincount(movie, minlength=len(movies)).astype(np.int32)
    ends, found = np.cumsum(n_ratings), []
    starts = np.flatnonzero(np.diff(parts, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(parts)]):
        own, n = ratings[ends[start] - n_ratings[start] : ends[stop - 1]], n_ratings[start:stop]
        is_many = are_many(n, rank)
        in_many = np.repeat(is_many, n)
        summed = sum_equations(own[in_many], n[is_many]).astype(np.float32)
        found.append([parts[start], block.block, *(a.tobytes() for a in (movies[start:stop], n, summed, own[~in_many]))])
    return pd.DataFrame(found, columns=["part", "block", "movies", "n_ratings", "summed", "single"])


def _movie_pass(blocks: DataFrame, sent: DataFrame, rank: int, reg: float) -> DataFrame:
    """Rows of SENT with the movie factors that fit best, once the users' factors fit those ``sent`` to the blocks."""
    upper = np.triu_indices(rank)
    n_squares = len(upper[0])
    n_sums = n_squares + rank

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        named = [np.frombuffer(m, np.int64) for m in rows["movies"]]
        movies, place = np.unique(np.concatenate(named), return_inverse=True)
        places = np.split(place, np.cumsum([len(m) for m in named])[:-1])
        total, n_total = np.zeros((len(movies), n_sums)), np.zeros(len(movies))
        for at, row in zip(places, rows.itertuples()):
            n = np.frombuffer(row.n_ratings, np.int32)
            is_many = are_many(n, rank)
            n_total[at] += n
            total[at[is_many]] += np.frombuffer(row.summed, np.float32).reshape(-1, n_sums)
            total[at[~is_many]] += sum_equations(np.frombuffer(row.single, np.float32).reshape(-1, rank + 1), n[~is_many])
        squares = np.zeros((len(movies), rank, rank))
        squares[:, upper[0], upper[1]] = squares[:, upper[1], upper[0]] = total[:, :n_squares]
        squares += np.maximum(reg * n_total, 1e-9)[:, None, None] * np.eye(rank)
        q = np.linalg.solve(squares, total[:, n_squares:, None])[:, :, 0].astype(np.float32)
        part = rows["part"].iloc[0]
        back = [[part, block, None, q[at].tobytes()] for block, at in zip(rows["block"], places)]
        return pd.DataFrame([*back, [part, None, movies.tobytes(), q.tobytes()]], columns=["part", "block", "movies", "q"]).astype({"block": "Int64"})

    to_blocks = sent.where("block is not null").groupBy("block")
    equations = blocks.groupBy("block").cogroup(to_blocks).applyInPandas(lambda block, sent: block_equations(block, sent, rank, reg), EQUATIONS)
    return equations.repartition(blocks.rdd.getNumPartitions(), "part").groupBy("part").applyInPandas(solve, SENT)


def first_factors(movie: Column, rank: int, seed: int) -> Column:
    """``rank`` normal numbers with a deviation of 0.1, drawn from hashes of the movie's id."""
    even = lambda k, part: (F.pmod(F.xxhash64(movie, F.lit(seed), k, F.lit(part)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    normal = lambda k: 0.1 * F.sqrt(-2 * F.log(even(k, 1))) * F.cos(2 * np.pi * even(k, 2))
    return F.transform(F.sequence(F.lit(1), F.lit(rank)), normal)


def fit_factors(
    train: DataFrame,
    rank: int = 10,
    passes: int = 20,
    reg: float = 0.1,
    seed: int = 1,
    user: str = "user_id",
    item: str = "movie_id",
    label: str = "rating",
    bias_penalty: float = BIAS_PENALTY,
) -> FactorModel:
    """Fits biases and factors on ``train``; ``reg`` counts once for each rating of a user or movie.

    Some passes are run together and then checkpointed, so a lost executor costs these at most.
    """
    mu = train.agg(F.avg(label)).first()[0]
    residual = F.col(label) - F.lit(mu)
    item_bias = train.groupBy(item).agg((F.sum(residual) / (F.count("*") + F.lit(bias_penalty))).alias("item_bias")).checkpoint()
    n_rows = train.count()
    spark = train.sparkSession
    cores = max(spark.sparkContext.defaultParallelism, 1)
    n_blocks = -(-n_rows * rank // BLOCK_NUMBERS)
    # With many blocks every core gets equally many, so that none is waited for.
    n_blocks = -(-n_blocks // cores) * cores if n_blocks > cores else max(n_blocks, min(cores, n_rows // LEAST_ROWS), 1)
    names = F.array(*map(F.lit, one_to_a_task(spark, n_blocks)))
    dealt = lambda key: F.get(names, F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int"))
    known = F.broadcast(item_bias) if item_bias.count() <= MOVIES_AT_ONCE else item_bias
    left = train.select(user, item, residual.alias("left")).join(known, item)
    blocks = checkpoint_in_place(rating_blocks(left.select(
        dealt(user).alias("block"), F.col(user).alias("user"), F.col(item).alias("movie"), dealt(item).cast("int").alias("part"), (F.col("left") - F.col("item_bias")).alias("y")
    ).repartition(n_blocks, "block"), bias_penalty).repartition(n_blocks, "block"))

    def name_movies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, movies in zip(batch["block"], batch["movies"]):
                yield pd.DataFrame({"block": block, "movie": np.frombuffer(movies, np.int64)}).reset_index(names="place")

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, own in batch.groupby("block"):
                yield pd.DataFrame([[own["place"].iloc[0], block, None, np.array(own["q"].tolist(), np.float32).tobytes()]], columns=["part", "block", "movies", "q"])

    named = blocks.select("block", "movies").mapInPandas(name_movies, "place long, block long, movie long")
    sent = named.select("block", "place", first_factors(F.col("movie"), rank, seed).alias("q")).mapInPandas(send, SENT)
    for done in range(1, passes + 1):
        sent = _movie_pass(blocks, sent, rank, reg)
        if done % PASSES_AT_ONCE == 0 or done == passes:
            sent = sent.checkpoint()

    def of_users(block: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
        block = block.iloc[0]
        return pd.DataFrame({"id": np.frombuffer(block.users, np.int64), "bias": np.frombuffer(block.bias, float), "factors": [*solve_users(block, sent, rank, reg)]})

    def of_movies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for movies, q in zip(batch["movies"], batch["q"]):
                yield pd.DataFrame({"id": np.frombuffer(movies, np.int64), "factors": [*np.frombuffer(q, np.float32).reshape(-1, rank).astype(float)]})

    users = blocks.groupBy("block").cogroup(sent.where("block is not null").groupBy("block")).applyInPandas(of_users, "id long, bias double, factors array<double>")
    movies = sent.where("block is null").select("movies", "q").mapInPandas(of_movies, "id long, factors array<double>")
    return FactorModel(mu, users, movies.join(item_bias.withColumnRenamed(item, "id"), "id").select("id", F.col("item_bias").alias("bias"), "factors"))


def best_products(
    p: np.ndarray, q: np.ndarray, bias: np.ndarray, ids: np.ndarray, own: tuple[np.ndarray, np.ndarray], k: int, width: int = 1_024
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """For each row of ``p`` the ``k`` highest ``p . q + bias``, equal ones by ascending id, without its ``own``.

    ``own`` holds pairs of a row of ``p`` and a place in ``q`` to leave out. Long factors come first,
    ``width`` at a time. No product exceeds the lengths' product, so a row is done once its ``k``-th
    best is above what the longest factors left could still give. Returns rows, ids and scores in
    rank order, and the number of products worked out.
    """
    length = np.linalg.norm(q, axis=1)
    reach = np.linalg.norm(p, axis=1)
    order = np.argsort(-(length * np.median(reach) + bias), kind="stable")
    q, bias, ids, length = q[order], bias[order], ids[order], length[order]
    longest, highest = (np.maximum.accumulate(v[::-1])[::-1] for v in (length, bias))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    own_row, own_place = own[0], place[own[1]]
    by_place = np.argsort(own_place, kind="stable")
    own_row, own_place = own_row[by_place], own_place[by_place]

    best, who = np.full((len(p), k), -np.inf), np.zeros((len(p), k), np.int64)
    n_products = 0
    for start in range(0, len(q), width):
        # The slack covers rounding in the products.
        open_rows = np.flatnonzero(best[:, -1] <= reach * longest[start] + highest[start] + 1e-9)
        if not len(open_rows):
            break
        stop = min(start + width, len(q))
        score = p[open_rows] @ q[start:stop].T + bias[start:stop]
        n_products += score.size
        mine = slice(*np.searchsorted(own_place, [start, stop]))
        at = np.searchsorted(open_rows, own_row[mine])
        is_open = open_rows[np.minimum(at, len(open_rows) - 1)] == own_row[mine]
        score[at[is_open], own_place[mine][is_open] - start] = -np.inf
        score = np.hstack([best[open_rows], score])
        named = np.hstack([who[open_rows], np.broadcast_to(ids[start:stop], (len(open_rows), stop - start))])
        least = np.partition(score, -k, axis=1)[:, [-k]]
        row, column = np.nonzero((score >= least) & (score > -np.inf))
        ranked = np.lexsort((named[row, column], -score[row, column], row))
        row, column = row[ranked], column[ranked]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        row, column, rank = row[rank < k], column[rank < k], rank[rank < k]
        best[open_rows] = -np.inf
        best[open_rows[row], rank], who[open_rows[row], rank] = score[row, column], named[row, column]
    row, rank = np.nonzero(best > -np.inf)
    return row, who[row, rank], best[row, rank], n_products


def recommend_unrated(
    model: FactorModel, train: DataFrame, k: int = 10, user: str = "user_id", item: str = "movie_id", movies_at_once: int = MOVIES_AT_ONCE
) -> DataFrame:
    """The ``k`` best movies of each user of the model among its movies that the user has not rated in ``train``.

    Tasks get the factors of ``movies_at_once`` movies at most; a larger catalogue is dealt into
    parts, and the best of each part are ranked together. Only the best leave a task. Returns
    ``(user_id, rank, movie_id, score)``; equal scores rank by movie id.
    """
    sc = train.sparkSession.sparkContext
    rated = train.groupBy(F.col(user).alias("id")).agg(F.collect_set(item).alias("rated"))
    n_parts = -(-model.items.count() // movies_at_once)
    users = model.users.join(rated, "id")
    if n_parts > 1:
        users = users.checkpoint()
    schema = f"{user} bigint, {item} bigint, score double"

    def of_part(part: int) -> DataFrame:
        movies = model.items.where(F.pmod(F.xxhash64("id"), F.lit(n_parts)) == part).orderBy("id").toPandas()
        shared = sc.broadcast((movies.id.to_numpy(np.int64), movies.bias.to_numpy(float), np.array(movies.factors.tolist()).reshape(len(movies), -1)))
        mu = model.mu

        def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ids, bias, q = shared.value
            for batch in batches:
                for start in range(0, len(batch) if len(ids) else 0, USERS_AT_ONCE // 8):
                    some = batch.iloc[start : start + USERS_AT_ONCE // 8]
                    row = np.repeat(np.arange(len(some)), some.rated.str.len())
                    own = np.concatenate(some.rated.to_numpy()).astype(np.int64)
                    at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
                    here = ids[at] == own
                    row, movie, score, _ = best_products(np.array(some.factors.tolist()), q, bias, ids, (row[here], at[here]), k)
                    yield pd.DataFrame({user: some.id.to_numpy()[row], item: movie, "score": mu + some.bias.to_numpy(float)[row] + score})

        return users.mapInPandas(best, schema)

    if not n_parts:
        return train.sparkSession.createDataFrame([], f"{user} bigint, rank int, {item} bigint, score double")
    found = reduce(DataFrame.unionByName, map(of_part, range(n_parts)))
    order = Window.partitionBy(user).orderBy(F.desc("score"), item)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(user, "rank", item, "score")


def fold_in(model: FactorModel, ratings: DataFrame, reg: float, bias_penalty: float = BIAS_PENALTY) -> FactorModel:
    """The model with the users of ``ratings`` in place of its own; ``mu`` and the movies stay as they are.

    Each user's bias and factors are those that fit the user's own ratings ``(user_id, movie_id,
    rating)`` of the model's movies best, with the penalties of ``fit_factors``. Spark adds up the
    equations, so a user may have any number of ratings. Users without such ratings are left out.
    """
    rank = model.items.select(F.size("factors")).first()
    if rank is None:
        return FactorModel(model.mu, model.items.limit(0), model.items)
    rank = rank[0]
    upper = np.triu_indices(rank)
    q = [F.col("factors")[i] for i in range(rank)]
    left = F.col("rating") - F.lit(model.mu) - F.col("bias")
    rows = ratings.join(model.items, F.col("movie_id") == F.col("id")).select("user_id", left.alias("left"), *[c.alias(f"q{i}") for i, c in enumerate(q)])
    total = lambda *columns: F.sum(reduce(lambda a, b: a * b, map(F.col, columns)))
    sums = rows.groupBy("user_id").agg(
        F.count("*").alias("n"), F.sum("left").alias("left"),
        F.array(*[total(f"q{a}", f"q{b}") for a, b in zip(*upper)]).alias("squares"),
        F.array(*[total(f"q{i}", "left") for i in range(rank)]).alias("sides"),
        F.array(*[total(f"q{i}") for i in range(rank)]).alias("plain"),
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            n = batch["n"].to_numpy(float)
            bias = batch["left"].to_numpy(float) / (n + bias_penalty)
            squares = np.zeros((len(batch), rank, rank))
            squares[:, upper[0], upper[1]] = squares[:, upper[1], upper[0]] = np.array(batch["squares"].tolist())
            squares += (reg * n)[:, None, None] * np.eye(rank)
            sides = np.array(batch["sides"].tolist()) - bias[:, None] * np.array(batch["plain"].tolist())
            yield pd.DataFrame({"id": batch["user_id"], "bias": bias, "factors": [*np.linalg.solve(squares, sides[:, :, None])[:, :, 0]]})

    return FactorModel(model.mu, sums.mapInPandas(solve, "id long, bias double, factors array<double>"), model.items)
