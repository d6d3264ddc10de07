"""Feature derivation: calendar and release features and the multi-label genre encoding.

The genre score of a movie is the best mean training rating among its genres. It depends
only on the movie, so genre statistics are computed at movie grain: training ratings are
summed per movie, the catalogue is exploded into genre pieces, and each genre's mean is
``sum(sums) / sum(counts)``. No rating row is ever exploded to compute it, and the score is
learned on training rows only, so validation ratings never leak into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions import genre_pieces, release_year, utc_month, utc_weekday, utc_year

#: Movies whose features go to every task, some 100 MB; a larger catalogue is joined by a shuffle.
BROADCAST_MOVIES = 3_000_000

FEATURE_COLUMNS = [
    "user_id",
    "movie_id",
    "genre_score",
    "rating",
    "rating_month",
    "rating_weekday",
    "release_year",
    "years_lapsed",
]


def time_features(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Adds ``rating_year``, ``rating_month`` and ``rating_weekday`` (Monday 1) in UTC."""
    return df.withColumns(
        {
            "rating_year": utc_year(ts),
            "rating_month": utc_month(ts),
            "rating_weekday": utc_weekday(ts),
        }
    )


def release_years(movies: DataFrame) -> DataFrame:
    """``(movie_id, title, release_year)``: the year read from the end of each title."""
    return movies.select("movie_id", "title", release_year("title").alias("release_year"))


def movie_pieces(movies: DataFrame) -> DataFrame:
    """``(movie_id, pieces)``: each movie's genre pieces as an array (NULL for NULL genres)."""
    return movies.select("movie_id", genre_pieces("genres").alias("pieces"))


def rating_sums(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, movie_id, s, c)``: sum and number of each movie's ratings."""
    return ratings.groupBy(*by, "movie_id").agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("c"))


def genre_statistics(training: DataFrame, movies: DataFrame, by: Sequence[str] = (), summed: bool = False) -> DataFrame:
    """``(*by, genre, avg_rating, n)`` over training ratings, a rating counting once per piece.

    A movie absent from the catalogue, or with NULL genres, contributes one NULL piece. With
    ``summed``, ``training`` has the ``rating_sums`` of the ratings instead.
    """
    per_movie = training if summed else rating_sums(training, by)
    exploded = per_movie.join(movie_pieces(movies), "movie_id", "left").select(
        *by, "s", "c", F.explode_outer("pieces").alias("genre")
    )
    return exploded.groupBy(*by, "genre").agg(
        (F.sum("s") / F.sum("c")).alias("avg_rating"), F.sum("c").cast("bigint").alias("n")
    )


def movie_genre_scores(training: DataFrame, movies: DataFrame, stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, movie_id, genre_score)`` for every movie with training rows.

    The score is the largest genre mean among the movie's pieces, rounded to one decimal
    with an exact half to even. The genre statistics table has one row per distinct genre,
    so it is small next to the catalogue; Spark picks the join strategy at run time.
    """
    rated = training.select(*by, "movie_id").distinct()
    pieces = rated.join(movie_pieces(movies), "movie_id", "left").select(
        *by, "movie_id", F.explode_outer("pieces").alias("genre")
    )
    s = stats.select(*[F.col(c).alias(f"__{c}") for c in by], F.col("genre").alias("__g"), "avg_rating")
    same = [F.col(c) == F.col(f"__{c}") for c in by]
    best = (
        pieces.join(s, [F.col("genre").eqNullSafe(F.col("__g")), *same], "left")
        .groupBy(*by, "movie_id")
        .agg(F.max("avg_rating").alias("best"))
    )
    return best.select(*by, "movie_id", F.bround("best", 1).alias("genre_score"))


def movie_features(movies: DataFrame, scores: DataFrame) -> DataFrame:
    """``(movie_id, release_year, genre_score)`` for every movie with training rows.

    ``scores`` is a written table, so counting it is cheap. Unless there are very many movies, the
    result is broadcast, and no rating is shuffled to get its features.
    """
    found = scores.join(release_years(movies).drop("title"), "movie_id", "left")
    return F.broadcast(found) if scores.count() <= BROADCAST_MOVIES else found


def feature_rows(rows: DataFrame, per_movie: DataFrame) -> DataFrame:
    """The eight feature columns (plus any ``split``) for rating rows ``(user_id, movie_id,
    rating, ts)``; movies without training rows get NULL release year and genre score.
    """
    extra = [c for c in ("split",) if c in rows.columns]
    joined = time_features(rows).join(per_movie, "movie_id", "left")
    return joined.select(
        *extra,
        "user_id",
        "movie_id",
        "genre_score",
        "rating",
        "rating_month",
        "rating_weekday",
        "release_year",
        (F.col("rating_year") - F.col("release_year")).alias("years_lapsed"),
    )


def explode_genres(training_features: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per training rating and genre piece of its movie, with its features.

    The catalogue is joined at one row per movie and exploded after the join, so the join
    input stays at rating grain.
    """
    return (
        training_features.drop("genre_score", "split")
        .join(movie_pieces(movies), "movie_id", "left")
        .select(
            "user_id",
            "movie_id",
            "rating",
            "rating_month",
            "rating_weekday",
            "release_year",
            "years_lapsed",
            F.explode_outer("pieces").alias("genre"),
        )
    )
