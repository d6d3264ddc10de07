"""Exploratory reports over the training features: profiles, shares, densities and trends.

Each job takes ``(spark, data_dir)`` and returns a small DataFrame computed from the whole
training feature table (or its exploded genres). ``profile_report`` writes all of them as
stage tables. The ``*_SQL`` constants state the deterministic ones in DuckDB SQL, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions import rating_bucket
from halfstar.jobs.context import study
from halfstar.jobs.prepare import FEATURE_CTES
from halfstar.operators import density, profile, trend
from halfstar.operators.features import FEATURE_COLUMNS

HISTOGRAM_COLUMNS = [c for c in FEATURE_COLUMNS if c != "rating"]

TRAINING_CTE = "train AS (SELECT * EXCLUDE (split) FROM feats WHERE split = 'training')"
EXPLODED_CTE = """exploded AS (
  SELECT f.user_id, f.movie_id, f.rating, f.rating_month, f.rating_weekday, f.release_year,
         f.years_lapsed, p.genre
  FROM train f LEFT JOIN pieces p ON f.movie_id = p.movie_id
)"""
PROFILE_CTES = f"{FEATURE_CTES},\n{TRAINING_CTE},\n{EXPLODED_CTE}"

LONG_FEATURES_CTE = "long AS (\n" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c}::DOUBLE AS value FROM train" for c in FEATURE_COLUMNS
) + "\n)"

PREVIEW_ROWS_SQL = f"""WITH {FEATURE_CTES}
SELECT * FROM feats WHERE split = 'training' ORDER BY user_id, movie_id LIMIT 6"""

DISTINCT_COUNTS_SQL = f"""WITH {PROFILE_CTES}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM train"""

GENRE_COVERAGE_SQL = f"""WITH {PROFILE_CTES}
SELECT count(DISTINCT genre) FILTER (WHERE genre <> '(no genres listed)') AS n_genres,
       count(*) FILTER (WHERE genre = '(no genres listed)') AS n_sentinel_rows,
       count(*) FILTER (WHERE genre IS NULL) AS n_null_rows
FROM exploded"""

COLUMN_PROFILE_SQL = f"""WITH {PROFILE_CTES},
{LONG_FEATURES_CTE}
SELECT "column", count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS n_null, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, avg(value) AS mean, max(value) AS max
FROM long GROUP BY "column\""""

RATING_VALUE_COUNTS_SQL = f"""WITH {PROFILE_CTES}
SELECT rating, count(*) AS n FROM train GROUP BY rating"""

FEATURE_HISTOGRAMS_SQL = f"""WITH {PROFILE_CTES},
{LONG_FEATURES_CTE},
vals AS (SELECT * FROM long WHERE value IS NOT NULL AND "column" <> 'rating'),
rng AS (SELECT "column", min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 29 AS w
        FROM vals GROUP BY "column"),
binned AS (
  SELECT v."column",
         CASE WHEN r.w = 0 THEN 0
              WHEN v.value / r.w - 0.5 = floor(v.value / r.w - 0.5) AND v.value = r.lo
                THEN v.value / r.w - 0.5 + 1
              ELSE ceil(v.value / r.w - 0.5) END::BIGINT AS j
  FROM vals v JOIN rng r ON v."column" = r."column"
),
counts AS (SELECT "column", j, count(*) AS n FROM binned GROUP BY ALL),
span AS (SELECT "column", min(j) AS j0, max(j) AS j1 FROM binned GROUP BY "column"),
grid AS (SELECT s."column", unnest(range(s.j0, s.j1 + 1)) AS j FROM span s)
SELECT g."column", CASE WHEN r.w = 0 THEN r.lo ELSE g.j * r.w END AS bin_center,
       coalesce(c.n, 0) AS n
FROM grid g JOIN rng r ON g."column" = r."column"
LEFT JOIN counts c ON g."column" = c."column" AND g.j = c.j"""

GENRE_RATING_BUCKET_COUNTS_SQL = f"""WITH {PROFILE_CTES}
SELECT genre, round_even(rating, 0)::INTEGER AS rating_bucket, count(*) AS n
FROM exploded GROUP BY ALL"""

_PAIRS = [(a, b) for i, a in enumerate(FEATURE_COLUMNS) for b in FEATURE_COLUMNS[i + 1 :]]
FEATURE_CORRELATIONS_SQL = f"WITH {PROFILE_CTES},\ncorr_pairs AS (\n" + "\n  UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"corr({a}::DOUBLE, {b}::DOUBLE) AS r FROM train"
    for a, b in _PAIRS
) + """
)
SELECT col_a, col_b, n, CASE WHEN n >= 2 AND NOT isnan(r) THEN r END AS r,
       round_even(CASE WHEN n >= 2 AND NOT isnan(r) THEN r END, 1) AS r1
FROM corr_pairs"""

GENRE_RANKING_SQL = f"""WITH {FEATURE_CTES}
SELECT genre, avg_rating, n,
       (CASE WHEN n % 100 = 50 THEN (n // 100 + (n // 100) % 2) * 100
             ELSE round(n / 100.0) * 100 END)::BIGINT AS n_hundreds,
       row_number() OVER (ORDER BY avg_rating, genre NULLS LAST)::INTEGER AS rank
FROM gstats"""

GENRE_SHARES_BY_BUCKET_SQL = f"""WITH {PROFILE_CTES},
c AS (SELECT round_even(rating, 0)::INTEGER AS rating_bucket, genre, count(*) AS n FROM exploded GROUP BY ALL)
SELECT rating_bucket, genre, n, n / sum(n) OVER (PARTITION BY rating_bucket) AS share FROM c"""

GENRE_SHARES_BY_WEEKDAY_SQL = f"""WITH {PROFILE_CTES},
c AS (SELECT rating_weekday, genre, count(*) AS n FROM exploded GROUP BY ALL)
SELECT rating_weekday, genre, n, n / sum(n) OVER (PARTITION BY rating_weekday) AS share FROM c"""

DENSITY_CTE = """src AS (SELECT {g} AS g, ({x})::DOUBLE AS x FROM {table} WHERE ({x}) IS NOT NULL AND {g} IS NOT NULL),
gstat AS (
  SELECT g, count(*) AS n, stddev_samp(x) AS sd,
         quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr, max(abs(x)) AS absx
  FROM src GROUP BY g HAVING count(*) >= 2
),
gbw AS (
  SELECT g, n, 0.9 * (CASE WHEN least(sd, iqr / 1.34) > 0 THEN least(sd, iqr / 1.34)
                           WHEN sd > 0 THEN sd WHEN absx > 0 THEN absx ELSE 1 END)
                   * power(n, -0.2) AS b
  FROM gstat
),
kept AS (SELECT * FROM src WHERE g IN (SELECT g FROM gbw)),
rng AS (SELECT min(x) AS lo, max(x) AS hi FROM kept),
params AS ({params}),
grid AS (SELECT p.*, t.i AS grid_index, p.start + (t.i - 1) * p.step AS gx
         FROM params p, range(1, 513) t(i)),
cnt AS (SELECT g, x, count(*) AS c FROM kept GROUP BY g, x),
dens AS (
  SELECT gr.g, gr.grid_index::INTEGER AS grid_index, gr.gx AS x, gr.n,
         sum(c.c * exp(-0.5 * power((gr.gx - c.x) / gr.h, 2))) / sqrt(2 * pi()) / (gr.n * gr.h)
           AS density
  FROM grid gr JOIN cnt c ON gr.g = c.g
  GROUP BY gr.g, gr.grid_index, gr.gx, gr.n, gr.h
)"""

SHARED_PARAMS = """SELECT b.g, b.n, h.h, r.lo - 3 * h.h AS start,
         ((r.hi + 3 * h.h) - (r.lo - 3 * h.h)) / 511 AS step
  FROM gbw b, (SELECT avg(b) AS h FROM gbw) h, rng r"""
OWN_PARAMS = """SELECT b.g, b.n, {adjust} * b.b AS h, r.lo AS start, (r.hi - r.lo) / 511 AS step
  FROM gbw b, rng r"""

BUCKET = "round_even(rating, 0)::INTEGER"
RATING_YEAR = "release_year + years_lapsed"


def _density_sql(g, x, table, out, adjust=None, kind="density"):
    params = SHARED_PARAMS if adjust is None else OWN_PARAMS.format(adjust=adjust)
    cte = DENSITY_CTE.format(g=g, x=x, table=table, params=params)
    head = f"WITH {PROFILE_CTES},\n{cte}\n"
    if kind == "density":
        return head + f"SELECT g AS {out}, grid_index, x, density FROM dens"
    if kind == "count":
        return head + f"SELECT g AS {out}, grid_index, x, density, n * density AS count_density FROM dens"
    return head + (
        f"SELECT g AS {out}, grid_index, x, density, "
        f"CASE WHEN sum(density) OVER (PARTITION BY grid_index) <> 0 "
        f"THEN density / sum(density) OVER (PARTITION BY grid_index) END AS share FROM dens"
    )


RATING_YEAR_DENSITY_BY_BUCKET_SQL = _density_sql(BUCKET, RATING_YEAR, "train", "rating_bucket")
RATING_DENSITY_BY_MONTH_SQL = _density_sql("rating_month", "rating", "train", "rating_month")
RATING_DENSITY_BY_WEEKDAY_SQL = _density_sql("rating_weekday", "rating", "train", "rating_weekday")
MONTH_DENSITY_BY_GENRE_SQL = _density_sql("genre", "rating_month", "exploded", "genre")
RATING_YEAR_DENSITY_COUNTS_BY_GENRE_SQL = _density_sql(
    "genre", RATING_YEAR, "exploded", "genre", adjust=7, kind="count"
)
RELEASE_YEAR_SHARES_BY_BUCKET_SQL = _density_sql(
    BUCKET, "release_year", "train", "rating_bucket", adjust=7, kind="share"
)
YEARS_LAPSED_SHARES_BY_BUCKET_SQL = _density_sql(
    BUCKET, "years_lapsed", "train", "rating_bucket", adjust=7, kind="share"
)
RELEASE_YEAR_SHARES_BY_GENRE_SQL = _density_sql(
    "genre", "release_year", "exploded", "genre", adjust=7, kind="share"
)
MOVIE_ID_SHARES_BY_BUCKET_SQL = _density_sql(BUCKET, "movie_id", "train", "rating_bucket", adjust=1, kind="share")
USER_ID_SHARES_BY_BUCKET_SQL = _density_sql(BUCKET, "user_id", "train", "rating_bucket", adjust=1, kind="share")


def _training(spark, data_dir) -> DataFrame:
    return study(spark, data_dir).training().drop("split")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first six training feature rows in (user_id, movie_id) order."""
    return study(spark, data_dir).training().orderBy("user_id", "movie_id").limit(6)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ratings, distinct users and distinct movies, exact."""
    return profile.distinct_counts(_training(spark, data_dir))


def genre_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real genres carried by training ratings, and rows with the sentinel or no genre."""
    return profile.genre_coverage(study(spark, data_dir).exploded())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, min, exact quartiles, mean and max of each training feature column."""
    return profile.column_profile(_training(spark, data_dir), FEATURE_COLUMNS)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile with sketch-based quartiles, for very large tables."""
    return profile.column_profile(_training(spark, data_dir), FEATURE_COLUMNS, exact=False)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and movies of the usable ratings from HyperLogLog++ sketches.

    The sketches have a 1% relative standard error; estimates below 2,000 are replaced by
    exact counts, which are cheap at such small cardinalities.
    """
    u = study(spark, data_dir).usable()
    est = u.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("user_id", 0.01).alias("n_users"),
        F.approx_count_distinct("movie_id", 0.01).alias("n_movies"),
    ).first()
    n_users, n_movies = est.n_users, est.n_movies
    if n_users < 2000:
        n_users = u.select("user_id").distinct().count()
    if n_movies < 2000:
        n_movies = u.select("movie_id").distinct().count()
    return spark.createDataFrame(
        [(est.n_ratings, n_users, n_movies)], "n_ratings bigint, n_users bigint, n_movies bigint"
    )


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rating value occurs in training."""
    return profile.value_counts(_training(spark, data_dir), "rating")


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin equal-width histogram of each non-rating training feature column."""
    return profile.histograms(_training(spark, data_dir), HISTOGRAM_COLUMNS)


def genre_rating_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of training genre rows by genre and whole-star rating bucket."""
    e = profile.with_bucket(study(spark, data_dir).exploded())
    return e.groupBy("genre", "rating_bucket").agg(F.count(F.lit(1)).alias("n"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the eight training feature columns."""
    s = study(spark, data_dir)
    return s.store.table("feature_correlations", lambda: profile.correlations(_training(spark, data_dir), FEATURE_COLUMNS))


def correlation_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """t statistic, two-sided p-value and 5% flag of each feature correlation."""
    return profile.correlation_tests(feature_correlations(spark, data_dir))


def genre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres ranked by mean training rating, with counts rounded to hundreds."""
    return profile.genre_ranking(study(spark, data_dir).genre_stats())


def genre_shares_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each genre among the genre rows of each whole-star rating bucket."""
    e = profile.with_bucket(study(spark, data_dir).exploded())
    return profile.shares(e, "rating_bucket", "genre")


def genre_shares_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each genre among the genre rows of each rating weekday."""
    return profile.shares(study(spark, data_dir).exploded(), "rating_weekday", "genre")


def _with_density_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "rating_bucket": rating_bucket("rating"),
            "rating_year": F.col("release_year") + F.col("years_lapsed"),
        }
    )


def _shared_density(df: DataFrame, x: str, group: str) -> DataFrame:
    return density.kernel_density(df, x, group, shared=True).drop("n")


def _shares(df: DataFrame, x: str, group: str, adjust: float) -> DataFrame:
    d = density.kernel_density(df, x, group, adjust=adjust, shared=False).drop("n")
    return density.density_shares(d, group)


def rating_year_density_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of the rating year within each rating bucket, shared bandwidth."""
    return _shared_density(_with_density_columns(_training(spark, data_dir)), "rating_year", "rating_bucket")


def rating_density_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of the rating within each rating month, shared bandwidth."""
    return _shared_density(_training(spark, data_dir), "rating", "rating_month")


def rating_density_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of the rating within each rating weekday, shared bandwidth."""
    return _shared_density(_training(spark, data_dir), "rating", "rating_weekday")


def month_density_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of the rating month within each genre, shared bandwidth."""
    return _shared_density(study(spark, data_dir).exploded(), "rating_month", "genre")


def rating_year_density_counts_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of the rating year per genre, seven-fold bandwidth, scaled by the genre's rows."""
    e = _with_density_columns(study(spark, data_dir).exploded())
    d = density.kernel_density(e, "rating_year", "genre", adjust=7.0, shared=False)
    return d.select("genre", "grid_index", "x", "density", (F.col("n") * F.col("density")).alias("count_density"))


def release_year_shares_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked density shares of release year across rating buckets, seven-fold bandwidth."""
    return _shares(_with_density_columns(_training(spark, data_dir)), "release_year", "rating_bucket", 7.0)


def years_lapsed_shares_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked density shares of years lapsed across rating buckets, seven-fold bandwidth."""
    return _shares(_with_density_columns(_training(spark, data_dir)), "years_lapsed", "rating_bucket", 7.0)


def release_year_shares_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked density shares of release year across genres, seven-fold bandwidth."""
    return _shares(study(spark, data_dir).exploded(), "release_year", "genre", 7.0)


def movie_id_shares_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked density shares of movie id across rating buckets."""
    return _shares(_with_density_columns(_training(spark, data_dir)), "movie_id", "rating_bucket", 1.0)


def user_id_shares_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked density shares of user id across rating buckets."""
    return _shares(_with_density_columns(_training(spark, data_dir)), "user_id", "rating_bucket", 1.0)


def _effect_trend(spark, data_dir, stage: int, log10: bool = False, small: int | None = None) -> DataFrame:
    s = study(spark, data_dir)
    model = s.fitted([0.0], stage + 1)
    key = model.stages[stage][1]
    table = model.effect_table(stage, 0.0)
    if small is None:
        return trend.local_trend(table, key, "effect")
    return trend.effect_trend(table, key, "effect", log10=log10, small=small)


def month_effect_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local quadratic trend of the month effect against the rating month."""
    return _effect_trend(spark, data_dir, 2)


def weekday_effect_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local quadratic trend of the weekday effect against the rating weekday."""
    return _effect_trend(spark, data_dir, 3)


def release_year_effect_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local quadratic trend of the release-year effect against the release year."""
    return _effect_trend(spark, data_dir, 4)


def years_lapsed_effect_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local quadratic trend of the years-lapsed effect against years lapsed."""
    return _effect_trend(spark, data_dir, 5)


def genre_score_effect_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local quadratic trend of the genre-score effect against the genre score."""
    return _effect_trend(spark, data_dir, 6)


def movie_effect_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend of the movie effect against log10 of the movie id (spline from 1,000 movies)."""
    return _effect_trend(spark, data_dir, 0, log10=True, small=1000)


def user_effect_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend of the user effect against the user id (spline from 1,000 users)."""
    return _effect_trend(spark, data_dir, 1, small=1000)


PROFILE_TABLES = (
    "distinct_counts", "genre_coverage", "column_profile", "rating_value_counts",
    "feature_histograms", "genre_rating_bucket_counts", "feature_correlations",
    "correlation_pvalues", "genre_ranking", "genre_shares_by_bucket", "genre_shares_by_weekday",
    "rating_year_density_by_bucket", "rating_density_by_month", "rating_density_by_weekday",
    "month_density_by_genre", "rating_year_density_counts_by_genre",
    "release_year_shares_by_bucket", "years_lapsed_shares_by_bucket",
    "release_year_shares_by_genre", "movie_id_shares_by_bucket", "user_id_shares_by_bucket",
    "month_effect_trend", "weekday_effect_trend", "release_year_effect_trend",
    "years_lapsed_effect_trend", "genre_score_effect_trend", "movie_effect_trend",
    "user_effect_trend",
)


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole exploratory stage: writes every profile table and lists them with row counts."""
    s = study(spark, data_dir)
    rows = []
    for name in PROFILE_TABLES:
        job = globals()[name]
        table = s.store.table(f"profile_{name}", lambda job=job: job(spark, data_dir))
        rows.append((name, s.store.path(f"profile_{name}"), table.count()))
    return spark.createDataFrame(rows, "table_name string, path string, n_rows bigint")
