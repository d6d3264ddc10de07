"""Movies that the catalogue lists under several ids, brought together under the lowest."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def plain_title(titles: pd.Series) -> pd.Series:
    """Titles in normal form C and lower case, with single blanks; Spark has no function for normal forms."""
    return titles.map(lambda title: None if title is None else " ".join(unicodedata.normalize("NFC", title).lower().split()))


def replaced_movies(movies: DataFrame) -> DataFrame:
    """``(movie_id, kept_id)`` of the movies that go; ``kept_id`` is the lowest id of the same movie.

    Movies are the same if their plain titles are equal and end in a year. Titles without one match
    nothing, as remakes share names.
    """
    titled = movies.select("movie_id", plain_title("title").alias("plain")).where(F.col("plain").rlike(r"\([0-9]{4}\)$"))
    lowest = titled.groupBy("plain").agg(F.min("movie_id").alias("kept_id"), F.count("*").alias("n")).where("n > 1")
    return titled.join(lowest, "plain").where("movie_id <> kept_id").select("movie_id", "kept_id")


def merged_catalogue(movies: DataFrame, replaced: DataFrame) -> DataFrame:
    """The catalogue without the movies that others replace."""
    return movies.join(replaced, "movie_id", "left_anti")


def merged_ratings(ratings: DataFrame, replaced: DataFrame) -> DataFrame:
    """Ratings under the ids that stay: ``(user_id, movie_id, rating, ts, original_movie_id)``.

    Of a user's ratings of one movie the latest stays, at equal times that of the lowest original id.
    """
    named = ratings.join(replaced, "movie_id", "left").withColumn("kept_id", F.coalesce("kept_id", "movie_id"))
    last = F.max(F.struct("ts", (-F.col("movie_id")).alias("before"), "rating")).alias("last")
    return named.groupBy("user_id", F.col("kept_id").alias("movie_id")).agg(last).select(
        "user_id", "movie_id", "last.rating", "last.ts", (-F.col("last.before")).alias("original_movie_id")
    )
