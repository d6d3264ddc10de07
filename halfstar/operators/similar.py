"""Movies rated alike: cosines of two movies' ratings over the users they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Movies of one user that a task pairs with all the user's others.
TOGETHER = 1_000


def deviations(ratings: DataFrame) -> DataFrame:
    """``(user_id, movie_id, e, n)``: a rating minus its user's mean, 0 within 1e-9, and the user's ratings."""
    users = ratings.groupBy("user_id").agg(F.avg("rating").alias("mean"), F.count("*").alias("n"))
    e = F.col("rating") - F.col("mean")
    return ratings.join(users, "user_id").select("user_id", "movie_id", F.when(F.abs(e) < 1e-9, 0.0).otherwise(e).alias("e"), "n")


def similar_movies(ratings: DataFrame, k: int = 10, together: int = TOGETHER) -> DataFrame:
    """The ``k`` movies most alike to each movie: ``(movie_id, rank, similar_movie_id, similarity, n_users)``.

    ``ratings`` has one row per user and movie. Only movies with a user in common are paired, and
    the products are added up by pair before and after the shuffle, so a movie with very many
    ratings is spread over tasks. The pairs of a user with very many ratings are too: each task
    takes ``together`` of the user's movies and pairs them with the rest.
    """
    rows = deviations(ratings).withColumn("parts", F.ceil(F.col("n") / together)).checkpoint()
    sizes = rows.groupBy("movie_id").agg(F.sum(F.col("e") * F.col("e")).alias("size"))
    one = rows.select("user_id", F.pmod(F.xxhash64("movie_id"), "parts").alias("part"), F.col("movie_id").alias("a"), F.col("e").alias("ea"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    other = rows.select("user_id", others, F.col("movie_id").alias("b"), F.col("e").alias("eb"))
    pairs = one.join(other, ["user_id", "part"]).where("a < b").groupBy("a", "b")
    pairs = pairs.agg(F.sum(F.col("ea") * F.col("eb")).alias("product"), F.count("*").alias("n_users")).where("product > 0")
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("movie_id").alias(side), F.col("size").alias(f"size_{side}")), side)
    alike = F.round(F.col("product") / F.sqrt(F.col("size_a") * F.col("size_b")), 6)
    pairs = pairs.select("a", "b", alike.alias("similarity"), "n_users").where("similarity > 0")
    both = F.explode(F.array(F.struct(F.col("a").alias("movie_id"), F.col("b").alias("similar_movie_id")), F.struct(F.col("b").alias("movie_id"), F.col("a").alias("similar_movie_id"))))
    order = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "similar_movie_id")
    ranked = pairs.select(both.alias("pair"), "similarity", "n_users").select("pair.*", "similarity", "n_users").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("movie_id", "rank", "similar_movie_id", "similarity", "n_users")
