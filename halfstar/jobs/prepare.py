"""Reports of the first stage: cleaning, splitting and feature derivation.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds ``ratings.parquet`` and
``movies.parquet``, and returns a DataFrame. Jobs share one ``Study`` per input, so the
written stages (usable ratings, the validation split, features) are computed once.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named after the
tables; they serve as reference results in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs.context import study
from halfstar.operators import cleaning, duplicates, features, history, split
from halfstar.plans.study import SPLIT_COLUMNS, TUNING_P, TUNING_SEED, VALIDATION_P, VALIDATION_SEED

# Reference SQL building blocks (DuckDB), shared by the reports' SQL below.
USABLE_RATINGS_CTE = """usable AS (
  SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
  WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5
)"""

STRATIFIED_SAMPLE_CTE = """{name}_breaks AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS br
  FROM {source}
),
{name}_keyed AS (
  SELECT s.*, greatest(1, len(list_filter(b.br, lambda x: x < s.rating)))::INTEGER AS stratum,
         md5('{seed}:' || s.user_id || ':' || s.movie_id) AS hkey
  FROM {source} s, {name}_breaks b
),
{name} AS (
  SELECT * EXCLUDE (hkey, rn, n), rn <= ceil(n * {p}) AS held_out FROM (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY hkey, user_id, movie_id) AS rn,
           count(*) OVER (PARTITION BY stratum) AS n
    FROM {name}_keyed
  )
)"""

VALIDATION_SAMPLE_CTE = STRATIFIED_SAMPLE_CTE.format(
    name="vsample", source="usable", p=VALIDATION_P, seed=VALIDATION_SEED
)

VALIDATION_SPLIT_CTE = """split AS (
  SELECT v.user_id, v.movie_id, v.rating, v.ts,
         CASE WHEN v.held_out
                   AND v.movie_id IN (SELECT movie_id FROM vsample WHERE NOT held_out)
                   AND v.user_id IN (SELECT user_id FROM vsample WHERE NOT held_out)
              THEN 'validation' ELSE 'training' END AS split
  FROM vsample v
)"""

GENRE_PIECES_CTE = """pieces AS (
  SELECT movie_id,
         unnest(CASE WHEN genres IS NULL THEN [NULL::VARCHAR] ELSE string_split(genres, '|') END)
           AS genre
  FROM movies
)"""

RELEASE_YEAR_CTE = """ryear AS (
  SELECT movie_id, title,
         CASE WHEN length(title) >= 5
                   AND regexp_full_match(substr(title, length(title) - 4, 4), '[0-9]{4}')
              THEN CAST(substr(title, length(title) - 4, 4) AS INTEGER) END AS release_year
  FROM movies
)"""

GENRE_STATS_CTE = """gstats AS (
  SELECT p.genre, avg(t.rating) AS avg_rating, count(*) AS n
  FROM split t LEFT JOIN pieces p ON t.movie_id = p.movie_id
  WHERE t.split = 'training'
  GROUP BY p.genre
)"""

MOVIE_SCORE_CTE = """mscore AS (
  SELECT tm.movie_id, round_even(max(g.avg_rating), 1) AS genre_score
  FROM (SELECT DISTINCT movie_id FROM split WHERE split = 'training') tm
  LEFT JOIN pieces p ON tm.movie_id = p.movie_id
  LEFT JOIN gstats g ON p.genre IS NOT DISTINCT FROM g.genre
  GROUP BY tm.movie_id
)"""

FEATURES_CTE = """feats AS (
  SELECT s.split, s.user_id, s.movie_id, ms.genre_score, s.rating,
         month(s.d)::INTEGER AS rating_month, isodow(s.d)::INTEGER AS rating_weekday,
         ry.release_year, (year(s.d) - ry.release_year)::INTEGER AS years_lapsed
  FROM (SELECT *, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS d FROM split) s
  LEFT JOIN mscore ms ON s.movie_id = ms.movie_id
  LEFT JOIN ryear ry ON s.movie_id = ry.movie_id
)"""

FEATURE_CTES = ",\n".join(
    [
        USABLE_RATINGS_CTE,
        VALIDATION_SAMPLE_CTE,
        VALIDATION_SPLIT_CTE,
        GENRE_PIECES_CTE,
        RELEASE_YEAR_CTE,
        GENRE_STATS_CTE,
        MOVIE_SCORE_CTE,
        FEATURES_CTE,
    ]
)

CLEAN_RATINGS_SQL = f"WITH {USABLE_RATINGS_CTE} SELECT * FROM usable"

RATING_LOG_QUALITY_SQL = f"""WITH {RELEASE_YEAR_CTE},
r AS (
  SELECT r.*, ry.movie_id IS NOT NULL AS known, ry.release_year
  FROM ratings r LEFT JOIN ryear ry ON r.movie_id = ry.movie_id
),
copies AS (SELECT count(*) - count(DISTINCT (user_id, movie_id, rating, ts)) AS n FROM ratings)
SELECT 'rows' AS "check", count(*) AS n FROM r
UNION ALL SELECT 'repeated_row', (SELECT n FROM copies)
UNION ALL SELECT 'null_rating', count(*) FILTER (WHERE rating IS NULL) FROM r
UNION ALL SELECT 'rating_out_of_scale',
  count(*) FILTER (WHERE rating IS NOT NULL
                   AND (rating < 0.5 OR rating > 5 OR rating * 2 <> floor(rating * 2))) FROM r
UNION ALL SELECT 'unknown_movie', count(*) FILTER (WHERE NOT known) FROM r
UNION ALL SELECT 'no_release_year', count(*) FILTER (WHERE known AND release_year IS NULL) FROM r
UNION ALL SELECT 'rated_before_release',
  count(*) FILTER (WHERE year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER))
                         < release_year) FROM r"""

ORPHAN_RATINGS_SQL = f"""WITH {USABLE_RATINGS_CTE}
SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating, min(ts) AS first_ts,
       max(ts) AS last_ts, count(DISTINCT user_id) AS n_users
FROM usable WHERE movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id"""

ENRICH_RATINGS_SQL = f"""WITH {USABLE_RATINGS_CTE}
SELECT u.user_id, u.movie_id, u.rating, u.ts, m.title, m.genres
FROM usable u LEFT JOIN movies m ON u.movie_id = m.movie_id"""

STRATIFIED_SAMPLE_SQL = f"""WITH {USABLE_RATINGS_CTE},
{VALIDATION_SAMPLE_CTE}
SELECT user_id, movie_id, rating, stratum, held_out FROM vsample"""

VALIDATION_SPLIT_SQL = f"""WITH {USABLE_RATINGS_CTE},
{VALIDATION_SAMPLE_CTE},
{VALIDATION_SPLIT_CTE}
SELECT * FROM split"""

COLD_START_ROWS_SQL = f"""WITH {USABLE_RATINGS_CTE},
{VALIDATION_SAMPLE_CTE},
flags AS (
  SELECT v.*,
         v.user_id NOT IN (SELECT user_id FROM vsample WHERE NOT held_out) AS user_unseen,
         v.movie_id NOT IN (SELECT movie_id FROM vsample WHERE NOT held_out) AS movie_unseen
  FROM vsample v WHERE v.held_out
)
SELECT user_id, movie_id, rating, user_unseen, movie_unseen FROM flags
WHERE user_unseen OR movie_unseen"""

RATING_TIME_FEATURES_SQL = f"""WITH {USABLE_RATINGS_CTE}
SELECT user_id, movie_id, ts, year(d)::INTEGER AS rating_year, month(d)::INTEGER AS rating_month,
       isodow(d)::INTEGER AS rating_weekday
FROM (SELECT *, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS d FROM usable)"""

RELEASE_YEARS_SQL = f"WITH {RELEASE_YEAR_CTE} SELECT * FROM ryear"

FEATURE_TABLE_SQL = f"WITH {FEATURE_CTES} SELECT * FROM feats"

PREPARE_FEATURES_SQL = FEATURE_TABLE_SQL

EXPLODE_GENRES_SQL = f"""WITH {FEATURE_CTES}
SELECT f.user_id, f.movie_id, f.rating, f.rating_month, f.rating_weekday, f.release_year,
       f.years_lapsed, p.genre
FROM feats f LEFT JOIN pieces p ON f.movie_id = p.movie_id
WHERE f.split = 'training'"""

GENRE_STATS_SQL = f"WITH {FEATURE_CTES} SELECT * FROM gstats"

MOVIE_GENRE_SCORE_SQL = f"WITH {FEATURE_CTES} SELECT * FROM mscore"

TUNING_SAMPLE_CTE = STRATIFIED_SAMPLE_CTE.format(
    name="tsample",
    source="(SELECT * FROM feats WHERE split = 'training')",
    p=TUNING_P,
    seed=TUNING_SEED,
)

TUNING_SPLIT_CTE = """tsplit AS (
  SELECT t.* EXCLUDE (split, held_out, stratum),
         CASE WHEN NOT t.held_out THEN 'tuning_fit' ELSE 'tuning_test' END AS split
  FROM tsample t
  WHERE NOT t.held_out
     OR (t.movie_id IN (SELECT movie_id FROM tsample WHERE NOT held_out)
         AND t.user_id IN (SELECT user_id FROM tsample WHERE NOT held_out))
)"""

TUNING_SPLIT_SQL = f"""WITH {FEATURE_CTES},
{TUNING_SAMPLE_CTE},
{TUNING_SPLIT_CTE}
SELECT user_id, movie_id, rating, split FROM tsplit"""


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings: rating present and in [0.5, 5], exact copies counted once."""
    s = study(spark, data_dir)
    s.quarantine()
    return s.usable()


def rating_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the rating log failing each data-quality check."""
    s = study(spark, data_dir)
    return cleaning.rating_log_quality(s.ratings(), s.movies())


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings of movies missing from the catalogue, per missing movie."""
    s = study(spark, data_dir)
    return cleaning.orphan_ratings(s.usable(), s.movies())


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings with their movie's title and genres."""
    s = study(spark, data_dir)
    return cleaning.enrich_ratings(s.usable(), s.movies())


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 10% sample of usable ratings, stratified by rating quartile."""
    m = study(spark, data_dir).validation_marked()
    return m.select("user_id", "movie_id", "rating", "stratum", "held_out")


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """90/10 split of usable ratings; cold held-out rows return to training."""
    return study(spark, data_dir).split_rows()


def cold_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings whose user or movie never occurs outside the hold-out."""
    m = study(spark, data_dir).validation_marked()
    return split.cold_rows(m).select("user_id", "movie_id", "rating", "user_unseen", "movie_unseen")


def tuning_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of the training rows for tuning the penalty; cold held-out rows dropped."""
    return study(spark, data_dir).tuning().select("user_id", "movie_id", "rating", "split")


def rating_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC year, month and weekday of every usable rating."""
    u = study(spark, data_dir).usable()
    return features.time_features(u).select(
        "user_id", "movie_id", "ts", "rating_year", "rating_month", "rating_weekday"
    )


def release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year of each catalogue movie, read from the end of its title."""
    return features.release_years(study(spark, data_dir).movies())


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per training rating and genre piece of its movie."""
    return study(spark, data_dir).exploded()


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating and count per genre piece."""
    return study(spark, data_dir).genre_stats()


def movie_genre_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best genre mean of each movie with training rows, rounded to one decimal."""
    return study(spark, data_dir).genre_scores()


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight feature columns of every usable rating, with its split."""
    return study(spark, data_dir).features()


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole first stage: quarantine, split, features, genre statistics and exploded genres.

    Writes every table of the stage and returns the feature rows.
    """
    s = study(spark, data_dir)
    s.quarantine()
    s.genre_stats()
    s.exploded()
    return s.features().select(*SPLIT_COLUMNS)


MERGE_DUPLICATE_MOVIES_SQL = rf"""WITH {USABLE_RATINGS_CTE},
plain AS (SELECT movie_id, trim(regexp_replace(lower(nfc_normalize(title)), '\s+', ' ', 'g')) AS t FROM movies),
kept AS (SELECT movie_id, min(movie_id) OVER (PARTITION BY t) AS kept_id FROM plain WHERE regexp_matches(t, '\([0-9]{{4}}\)$'))
SELECT u.user_id, coalesce(k.kept_id, u.movie_id) AS movie_id, u.rating, u.ts, u.movie_id AS original_movie_id
FROM usable u LEFT JOIN kept k USING (movie_id)
QUALIFY row_number() OVER (PARTITION BY u.user_id, coalesce(k.kept_id, u.movie_id) ORDER BY u.ts DESC, u.movie_id) = 1"""


def merge_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of movies that are listed under several ids, brought together under the lowest.

    Writes the catalogue without the replaced movies.
    """
    s = study(spark, data_dir)
    replaced = s.store.table("replaced_movies", lambda: duplicates.replaced_movies(s.movies()))
    s.store.table("merged_catalogue", lambda: duplicates.merged_catalogue(s.movies(), replaced))
    return s.store.table("merged_ratings", lambda: duplicates.merged_ratings(s.usable(), replaced))


RATING_HISTORY_FEATURES_SQL = f"""WITH {USABLE_RATINGS_CTE},
{GENRE_PIECES_CTE},
dealt AS (SELECT u.movie_id, u.ts, u.rating, p.genre FROM usable u LEFT JOIN pieces p ON u.movie_id = p.movie_id),
running AS (
  SELECT movie_id, ts, avg(rating) OVER (PARTITION BY genre ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM dealt
),
best AS (SELECT movie_id, ts, max(m) AS genre_mean FROM running GROUP BY ALL)
SELECT user_id, u.movie_id, rating, u.ts, count(*) OVER own AS user_n, avg(rating) OVER own AS user_mean,
       u.ts - max(u.ts) OVER own AS seconds_since_last, count(*) OVER seen AS movie_n, avg(rating) OVER seen AS movie_mean, genre_mean
FROM usable u JOIN best b ON u.movie_id = b.movie_id AND u.ts = b.ts
WINDOW own AS (PARTITION BY user_id ORDER BY u.ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       seen AS (PARTITION BY u.movie_id ORDER BY u.ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def rating_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable rating with what was known about its user, movie and genres just before it."""
    s = study(spark, data_dir)
    return s.store.table("rating_history", lambda: history.history_features(s.usable(), s.movies()))
