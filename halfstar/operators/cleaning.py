"""Validation of the rating log: usable rows, quarantine, quality checks and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions import release_year, utc_year

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def usable_condition():
    r = F.col("rating")
    return r.isNotNull() & (r >= 0.5) & (r <= 5.0)


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """One row per distinct usable rating: rating present and within [0.5, 5].

    Exact copies count once. Ratings are dealt by user before copies are dropped: few rows have a
    copy, so a task that read a large file would otherwise keep nearly all its rows in memory. The
    ratings of a user also end up in one file, and later sums per user need little shuffling.
    """
    return ratings.select(*RATING_COLUMNS).where(usable_condition()).repartition("user_id").distinct()


def rating_quarantine(ratings: DataFrame) -> DataFrame:
    """Unusable log rows, as they are, with reason ``null_rating`` or ``rating_out_of_range``."""
    return ratings.select(*RATING_COLUMNS).where(~F.coalesce(usable_condition(), F.lit(False))).withColumn(
        "reason",
        F.when(F.col("rating").isNull(), "null_rating").otherwise("rating_out_of_range"),
    )


QUALITY_CHECKS = (
    "rows",
    "repeated_row",
    "null_rating",
    "rating_out_of_scale",
    "unknown_movie",
    "no_release_year",
    "rated_before_release",
)


def rating_log_quality(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Number of log rows failing each data-quality check, one row per check.

    Rows are first grouped by their full value, which both counts copies and shrinks the
    input to the catalogue join; the remaining checks are weighted by the copy count.
    """
    grouped = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    known = movies.select(
        "movie_id", F.lit(True).alias("known"), release_year("title").alias("release_year")
    )
    rows = grouped.join(known, "movie_id", "left")
    r = F.col("rating")
    c = F.col("copies")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, c)), F.lit(0)).cast("bigint")

    off_scale = r.isNotNull() & ((r < 0.5) | (r > 5.0) | (r * 2 != F.floor(r * 2)))
    totals = rows.agg(
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(c - 1), F.lit(0)).cast("bigint").alias("repeated_row"),
        weighted(r.isNull()).alias("null_rating"),
        weighted(off_scale).alias("rating_out_of_scale"),
        weighted(F.col("known").isNull()).alias("unknown_movie"),
        weighted(F.col("known") & F.col("release_year").isNull()).alias("no_release_year"),
        weighted(utc_year("ts") < F.col("release_year")).alias("rated_before_release"),
    )
    pairs = ", ".join(f"'{name}', {name}" for name in QUALITY_CHECKS)
    return totals.select(F.expr(f"stack({len(QUALITY_CHECKS)}, {pairs}) as (check, n)"))


def orphan_ratings(usable: DataFrame, movies: DataFrame) -> DataFrame:
    """Usable ratings of movies missing from the catalogue, summarized per movie id."""
    return (
        usable.join(movies.select("movie_id"), "movie_id", "left_anti")
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("rating").alias("avg_rating"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )


def enrich_ratings(usable: DataFrame, movies: DataFrame) -> DataFrame:
    """Each usable rating with its movie's title and genres; NULL for an unknown movie."""
    return usable.join(movies.select("movie_id", "title", "genres"), "movie_id", "left").select(
        *RATING_COLUMNS, "title", "genres"
    )
