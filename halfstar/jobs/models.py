"""Reports of the model stages: additive effects, tuning, factorization and the leaderboard.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; they share one ``Study`` per
input, so effect tables, the sweep and the factors are fitted once and read back after.
The ``*_SQL`` constants state the deterministic results in DuckDB SQL, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.jobs.context import study
from halfstar.jobs.prepare import FEATURE_CTES, TUNING_SAMPLE_CTE, TUNING_SPLIT_CTE
from halfstar.operators import evaluate, factors
from halfstar.operators.effects import STAGES
from halfstar.operators.joint import MODEL_SCHEMA, fit_joint_effects
from halfstar.plans.study import MODEL_NAMES

EFFECT_KEYS = [key for _, key in STAGES]


def _effect_chain_sql(source: str, prefix: str) -> str:
    """CTEs ``<prefix>e1..e7``: the sequential pass over ``source`` rows, grouped by ``lam``."""
    parts = [
        f"{prefix}mu AS (SELECT avg(rating) AS mu FROM {source})",
        f"{prefix}r0 AS (SELECT s.*, s.rating - m.mu AS r FROM {source} s, {prefix}mu m)",
    ]
    for i, key in enumerate(EFFECT_KEYS, 1):
        parts.append(
            f"{prefix}e{i} AS (SELECT lam, {key} AS k, count(*) AS n, "
            f"sum(r) / (count(*) + lam) AS e FROM {prefix}r{i - 1} GROUP BY lam, {key})"
        )
        parts.append(
            f"{prefix}r{i} AS (SELECT t.* REPLACE (t.r - e.e AS r) FROM {prefix}r{i - 1} t "
            f"JOIN {prefix}e{i} e ON t.lam = e.lam AND t.{key} IS NOT DISTINCT FROM e.k)"
        )
    return ",\n".join(parts)


def _scored_sql(rows: str, prefix: str) -> str:
    """CTE ``<prefix>scored``: ``rows`` with the effect of each stage, e1..e7 (NULL if unseen)."""
    joins = "\n".join(
        f"  LEFT JOIN {prefix}e{i} ON v.lam = {prefix}e{i}.lam "
        f"AND v.{key} IS NOT DISTINCT FROM {prefix}e{i}.k"
        for i, key in enumerate(EFFECT_KEYS, 1)
    )
    cols = ", ".join(f"{prefix}e{i}.e AS e{i}" for i in range(1, len(EFFECT_KEYS) + 1))
    return (
        f"{prefix}scored AS (SELECT v.*, m.mu, {cols} FROM {rows} v CROSS JOIN {prefix}mu m\n"
        f"{joins})"
    )


def _prefix_pred(k: int) -> str:
    return " + ".join(["mu"] + [f"e{i}" for i in range(1, k + 1)])


def _rmse_sql(pred: str) -> str:
    return (
        f"CASE WHEN count({pred}) = count(*) AND count(*) > 0 "
        f"THEN sqrt(avg(power(rating - ({pred}), 2))) END"
    )


TRAINING_LAM0 = "(SELECT *, 0.0::DOUBLE AS lam FROM feats WHERE split = 'training')"
VALIDATION_LAM0 = "(SELECT *, 0.0::DOUBLE AS lam FROM feats WHERE split = 'validation')"
SEQUENTIAL_EFFECTS_CTES = FEATURE_CTES + ",\n" + _effect_chain_sql(TRAINING_LAM0, "")
VALIDATION_SCORED_CTES = SEQUENTIAL_EFFECTS_CTES + ",\n" + _scored_sql(VALIDATION_LAM0, "")

ADDITIVE_MODEL_SCORES_SQL = f"WITH {VALIDATION_SCORED_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT {k + 1} AS step, '{MODEL_NAMES[k]}' AS model, {_rmse_sql(_prefix_pred(k))} AS rmse, "
    f"count(*) AS n, count({_prefix_pred(k)}) AS n_scored FROM scored"
    for k in range(len(EFFECT_KEYS) + 1)
)

MOVIE_USER_EFFECTS_RMSE_SQL = f"WITH {VALIDATION_SCORED_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT {k + 1} AS step, '{MODEL_NAMES[k]}' AS model, 0.0::DOUBLE AS lam, "
    f"{_rmse_sql(_prefix_pred(k))} AS rmse, count(*) AS n, count({_prefix_pred(k)}) AS n_scored "
    f"FROM scored"
    for k in range(3)
)

GLOBAL_MEAN_RATING_SQL = f"""WITH {FEATURE_CTES}
SELECT avg(rating) AS mu, count(*) AS n FROM feats WHERE split = 'training'"""

MEAN_MODEL_SQL = f"""WITH {FEATURE_CTES}
SELECT v.user_id, v.movie_id, v.rating, m.mu AS pred
FROM feats v, (SELECT avg(rating) AS mu FROM feats WHERE split = 'training') m
WHERE v.split = 'validation'"""


def _effect_table_sql(i: int) -> str:
    key = EFFECT_KEYS[i - 1]
    return f"WITH {SEQUENTIAL_EFFECTS_CTES}\nSELECT k AS {key}, n, e AS effect FROM e{i}"


MOVIE_EFFECT_SQL = _effect_table_sql(1)
USER_EFFECT_SQL = _effect_table_sql(2)
MONTH_EFFECT_SQL = _effect_table_sql(3)
WEEKDAY_EFFECT_SQL = _effect_table_sql(4)
RELEASE_YEAR_EFFECT_SQL = _effect_table_sql(5)
YEARS_LAPSED_EFFECT_SQL = _effect_table_sql(6)
GENRE_SCORE_EFFECT_SQL = _effect_table_sql(7)

PREDICT_RATINGS_SQL = f"""WITH {VALIDATION_SCORED_CTES}
SELECT user_id, movie_id, rating, {_prefix_pred(len(EFFECT_KEYS))} AS pred FROM scored"""

SWEEP_CTES = (
    FEATURE_CTES
    + ",\n"
    + TUNING_SAMPLE_CTE
    + ",\n"
    + TUNING_SPLIT_CTE
    + ",\nlams AS (SELECT unnest(range(1, 11))::DOUBLE AS lam),\n"
    + _effect_chain_sql("(SELECT * FROM tsplit, lams WHERE split = 'tuning_fit')", "t")
    + ",\n"
    + _scored_sql("(SELECT * FROM tsplit, lams WHERE split = 'tuning_test')", "t")
)

LAMBDA_SWEEP_SQL = f"""WITH {SWEEP_CTES}
SELECT lam, {_rmse_sql(_prefix_pred(len(EFFECT_KEYS)))} AS rmse, count(*) AS n,
       count({_prefix_pred(len(EFFECT_KEYS))}) AS n_scored
FROM tscored GROUP BY lam"""

BEST_LAMBDA_SQL = f"""WITH sweep AS ({LAMBDA_SWEEP_SQL})
SELECT lam, rmse FROM sweep WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1"""

TUNED_CTES = (
    FEATURE_CTES
    + ",\n"
    + TUNING_SAMPLE_CTE
    + ",\n"
    + TUNING_SPLIT_CTE
    + ",\nlams AS (SELECT unnest(range(1, 11))::DOUBLE AS lam),\n"
    + _effect_chain_sql("(SELECT * FROM tsplit, lams WHERE split = 'tuning_fit')", "t")
    + ",\n"
    + _scored_sql("(SELECT * FROM tsplit, lams WHERE split = 'tuning_test')", "t")
    + ",\nsweep AS (SELECT lam, "
    + _rmse_sql(_prefix_pred(len(EFFECT_KEYS)))
    + " AS rmse FROM tscored GROUP BY lam),\n"
    + "best AS (SELECT lam FROM sweep WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1),\n"
    + _effect_chain_sql("(SELECT f.*, b.lam FROM feats f, best b WHERE f.split = 'training')", "b")
    + ",\n"
    + _scored_sql("(SELECT f.*, b.lam FROM feats f, best b WHERE f.split = 'validation')", "b")
)

TUNED_MODEL_SQL = f"""WITH {TUNED_CTES}
SELECT lam, {_rmse_sql(_prefix_pred(len(EFFECT_KEYS)))} AS rmse, count(*) AS n,
       count({_prefix_pred(len(EFFECT_KEYS))}) AS n_scored
FROM bscored GROUP BY lam"""

REGULARIZED_EFFECTS_SQL = f"WITH {TUNED_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT {i} AS stage, '{key}' AS key_name, CAST(k AS DOUBLE) AS key_value, n, e AS effect "
    f"FROM be{i}"
    for i, key in enumerate(EFFECT_KEYS, 1)
)

EFFECTS_MODEL_REPORT_SQL = (
    f"WITH {TUNED_CTES},\n{_effect_chain_sql(TRAINING_LAM0, '')},\n{_scored_sql(VALIDATION_LAM0, '')}\n"
    + "\nUNION ALL\n".join(
        f"SELECT {k + 1} AS step, '{MODEL_NAMES[k]}' AS model, 0.0::DOUBLE AS lam, "
        f"{_rmse_sql(_prefix_pred(k))} AS rmse, count(*) AS n, count({_prefix_pred(k)}) AS n_scored "
        f"FROM scored"
        for k in range(len(EFFECT_KEYS) + 1)
    )
    + f"\nUNION ALL\nSELECT 9, 'regularized', lam, {_rmse_sql(_prefix_pred(len(EFFECT_KEYS)))}, "
    + f"count(*), count({_prefix_pred(len(EFFECT_KEYS))}) FROM bscored GROUP BY lam"
)


# CTE ``steps``: every validation row with the prediction of each additive model, steps 1 to 9.
STEP_PREDICTIONS_CTES = (
    f"{TUNED_CTES},\n{_effect_chain_sql(TRAINING_LAM0, '')},\n{_scored_sql(VALIDATION_LAM0, '')},\nsteps AS (\n"
    + "\nUNION ALL\n".join(
        [f"SELECT {k + 1} AS step, user_id, rating, {_prefix_pred(k)} AS pred FROM scored" for k in range(len(EFFECT_KEYS) + 1)]
        + [f"SELECT 9, user_id, rating, {_prefix_pred(len(EFFECT_KEYS))} FROM bscored"]
    )
    + ")"
)


def movie_user_effects_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the mean, movie and user models (penalty 0)."""
    return study(spark, data_dir).effects_report().where(F.col("step") <= 3)


def global_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating ``mu`` and the number of training rows."""
    s = study(spark, data_dir)
    s.mu
    return s.store.read("global_mean")


def mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every validation rating predicted by the mean training rating."""
    s = study(spark, data_dir)
    return s.validation().select("user_id", "movie_id", "rating", F.lit(s.mu).alias("pred"))


def movie_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual per movie after the global mean."""
    return study(spark, data_dir).fitted([0.0], 1).effect_table(0, 0.0)


def user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual per user after the mean and the movie effect."""
    return study(spark, data_dir).fitted([0.0], 2).effect_table(1, 0.0)


def month_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual per rating month after the mean, movie and user effects."""
    return study(spark, data_dir).fitted([0.0], 3).effect_table(2, 0.0)


def weekday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual per rating weekday after the earlier stages."""
    return study(spark, data_dir).fitted([0.0], 4).effect_table(3, 0.0)


def release_year_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual per release year after the earlier stages."""
    return study(spark, data_dir).fitted([0.0], 5).effect_table(4, 0.0)


def years_lapsed_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual per age of the movie when rated, after the earlier stages."""
    return study(spark, data_dir).fitted([0.0], 6).effect_table(5, 0.0)


def genre_score_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual per rounded genre score after the earlier stages."""
    return study(spark, data_dir).fitted([0.0], 7).effect_table(6, 0.0)


def regularized_effects(spark: SparkSession, data_dir: str, lam: float | None = None) -> DataFrame:
    """All seven stages at one shared penalty (default: the tuned one), stacked."""
    s = study(spark, data_dir)
    if lam is not None:
        return s.fitted([float(lam)]).stacked(float(lam))
    if s.best_lam is None:  # no penalty could be scored
        return spark.createDataFrame([], MODEL_SCHEMA)
    return s.final.stacked(s.best_lam)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows scored by the full seven-stage model at penalty 0."""
    s = study(spark, data_dir)
    return s.fitted([0.0]).predict(s.validation(), 0.0).select("user_id", "movie_id", "rating", "pred")


def additive_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the eight unregularized additive models."""
    r = study(spark, data_dir).effects_report()
    return r.where(F.col("step") <= 8).select("step", "model", "rmse", "n", "n_scored")


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuning RMSE of the regularized seven-stage model for penalties 1 to 10."""
    return study(spark, data_dir).sweep()


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """The penalty with the lowest tuning RMSE (the smaller one on a tie)."""
    return study(spark, data_dir).best()


def tuned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model refitted on all training rows at the best penalty, scored on validation."""
    return study(spark, data_dir).effects_report().where(F.col("step") == 9).select("lam", "rmse", "n", "n_scored")


def effects_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole second stage: nine additive models scored on validation.

    Writes the penalty sweep and the seven tuned effect tables.
    """
    s = study(spark, data_dir)
    s.sweep()
    s.final
    return s.effects_report()


def joint_effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven effects fitted jointly by penalized least squares at the tuned penalty."""
    s = study(spark, data_dir)
    if s.best_lam is None:  # no penalty could be scored
        return spark.createDataFrame([], MODEL_SCHEMA)
    return s.store.table("joint_effects", lambda: fit_joint_effects(s.training(), s.best_lam, s.mu))


def factorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten latent factors for every training user and movie."""
    return study(spark, data_dir).factor_model.factor_rows()


def factor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation pairs scored with the learned biases and factors."""
    return study(spark, data_dir).factor_predictions().select("user_id", "movie_id", "rating", "pred")


def factor_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole third stage: factorization fitted on training and scored on validation."""
    return study(spark, data_dir).factor_report()


def recommend_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten unrated movies per training user from the learned factors."""
    s = study(spark, data_dir)
    return s.store.table(
        "recommendations",
        lambda: factors.recommend_unrated(s.factor_model, s.training(), k=10),
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten models ranked by validation RMSE."""
    return study(spark, data_dir).leaderboard()


def model_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage RMSE improvement of each model over the one built before it."""
    return evaluate.improvement(study(spark, data_dir).leaderboard().select("step", "model", "rmse"))


def rating_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: clean, split, derive features, fit all ten models and rank them."""
    s = study(spark, data_dir)
    s.quarantine()
    s.genre_stats()
    s.exploded()
    s.sweep()
    s.final
    return s.leaderboard()
