"""Movies that nobody has rated yet, matched to users by the genres they have liked."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions import genre_pieces
from halfstar.operators.similar import deviations

#: Genre sets that are sent to every task together; more of them are matched in parts.
SETS_AT_ONCE = 20_000
#: Scores that a task works out at once.
SCORES_AT_ONCE = 4_000_000


def real_genres(genres: str = "genres") -> Column:
    """The distinct genres of a movie in order, without empty ones and the sentinel for none."""
    return F.array_sort(F.array_distinct(F.filter(genre_pieces(genres), lambda g: ~g.isin("", "(no genres listed)"))))


def genre_likings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``(user_id, genre, liking)``: by how much the user's ratings of the genre exceed the user's mean, summed."""
    genres = movies.select("movie_id", real_genres().alias("genres"))
    rated = deviations(ratings).where("e <> 0").join(genres, "movie_id").select("user_id", "e", F.explode("genres").alias("genre"))
    return rated.groupBy("user_id", "genre").agg(F.sum("e").alias("liking")).where(F.abs("liking") >= 1e-9)


def best_sets(likings: DataFrame, sets: DataFrame, k: int, sets_at_once: int = SETS_AT_ONCE) -> DataFrame:
    """``(user_id, first_id, score)`` of the sets that may be among a user's ``k`` best, to six decimals; equal ones count by first id.

    ``sets`` has ``genres`` and ``first_id``. A task compares users with all sets of a part and lets only
    the best leave, so no row is made for every user and set.
    """
    n_parts = -(-sets.count() // sets_at_once)
    tastes = likings.groupBy("user_id").agg(F.collect_list("genre").alias("genres"), F.collect_list("liking").alias("likings"))
    if n_parts > 1:
        tastes = tastes.checkpoint()
    schema = "user_id long, first_id long, score double"

    def of_part(part: int) -> DataFrame:
        own = sets.where(F.pmod(F.xxhash64("first_id"), F.lit(n_parts)) == part).select("first_id", "genres").orderBy("first_id").toPandas()
        ids, sizes = own["first_id"].to_numpy(np.int64), own["genres"].str.len().to_numpy(np.int64)
        codes, genres = pd.factorize(own["genres"].explode())
        has = np.zeros((len(genres), len(ids)))
        has[codes, np.repeat(np.arange(len(ids)), sizes)] = 1
        shared = likings.sparkSession.sparkContext.broadcast((ids, sizes, pd.Index(genres), has))

        def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ids, sizes, genres, has = shared.value
            step = SCORES_AT_ONCE // max(len(ids), 1) + 1
            for batch in batches:
                for start in range(0, len(batch) if len(ids) else 0, step):
                    some = batch.iloc[start : start + step]
                    row, liking = np.repeat(np.arange(len(some)), some["likings"].str.len()), np.concatenate(some["likings"].to_numpy())
                    code = genres.get_indexer(np.concatenate(some["genres"].to_numpy()))
                    taste = np.zeros((len(some), len(genres)))
                    taste[row[code >= 0], code[code >= 0]] = liking[code >= 0]
                    score = taste @ has / np.sqrt(sizes * np.bincount(row, liking * liking)[:, None])
                    # The order of the rounded scores and ids as one number, at least and at most, as rounding may go either way.
                    at = np.arange(len(ids))[::-1]
                    low, high = (np.floor(score * 1e6 + 0.5 + slack) * len(ids) + at for slack in (-1e-4, 1e-4))
                    least = np.partition(low, -k, axis=1)[:, [-k]] if len(ids) > k else -np.inf
                    user, found = np.nonzero((high >= least) & (high >= len(ids)))
                    yield pd.DataFrame({"user_id": some["user_id"].to_numpy()[user], "first_id": ids[found], "score": score[user, found]})

        return tastes.mapInPandas(best, schema)

    if not n_parts:
        return likings.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, map(of_part, range(n_parts)))


def recommend_by_genre(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """For each user the ``k`` unrated movies whose genres match the user's likings best.

    The score is the cosine of the user's likings and the movie's genres, to six decimals; only
    scores above 0 count, and equal ones rank by movie id. Movies of the same genres score the same,
    so users are matched with sets of genres, each with its ``k`` lowest ids, not with movies.
    Returns ``(user_id, rank, movie_id, score)``.
    """
    new = movies.select("movie_id", real_genres().alias("genres")).where(F.size("genres") > 0)
    new = new.join(ratings.select("movie_id").distinct(), "movie_id", "left_anti")
    in_set = Window.partitionBy("genres").orderBy("movie_id")
    lowest = new.withColumn("place", F.row_number().over(in_set)).where(F.col("place") <= k)
    sets = lowest.groupBy("genres").agg(F.array_sort(F.collect_list("movie_id")).alias("ids")).checkpoint()

    matched = best_sets(genre_likings(ratings, movies), sets.select(F.col("ids")[0].alias("first_id"), "genres"), k)
    scored = matched.select("user_id", "first_id", F.round("score", 6).alias("score")).where("score > 0")

    # A set that k others precede, by score and then by lowest id, has no movie among the first k.
    of_user = Window.partitionBy("user_id").orderBy(F.desc("score"), "first_id")
    few = scored.withColumn("place", F.row_number().over(of_user)).where(F.col("place") <= k)
    found = few.join(sets.select(F.col("ids")[0].alias("first_id"), "ids"), "first_id").select("user_id", "score", F.explode("ids").alias("movie_id"))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "movie_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "rank", "movie_id", "score")
